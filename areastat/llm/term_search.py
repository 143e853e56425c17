"""Ranked search for many texts at once, sharing what their terms have in common.

Each item asks for the documents in which its terms are frequent, rare terms counting more. Items share
terms, so sets of terms that stand in several items are mined first: pairs of neighbours in each item's terms,
most used first, become a node when they occur again, and nodes pair up further. In this graph
a document's score for a set is the sum of two nodes' scores, reckoned once for all items that hold the set.

Documents are counted in one pass, of which the items' terms alone are kept. A task evaluates the graph
for many documents at a time and hands on only its best for each item.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areastat.llm.storage import saved
from areastat.llm.words import text_bytes
from areastat.sources.tables import read_table

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"      # letters, digits and all beyond ASCII
_CELLS = 1 << 22        # scores held at a time: nodes x documents
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(read_table(spark, data_dir, "benchmark"), read_table(spark, data_dir, "documents"))


def best_documents(items: DataFrame, documents: DataFrame, best: int = 10, block_terms: int = 200_000) -> DataFrame:
    """``item_id, rank, doc_id, score``: for each of ``items`` (``item_id, text``) its ``best`` of ``documents``
    (``doc_id, text``) with a score above 0, equal scores by rising ``doc_id``.

    Terms ignore the case of A-Z. Null texts have none. Rows that repeat an ``item_id`` are one item with all their terms; one of the
    ids may be null. Documents without an id count for the rarity of terms but are not returned; those that repeat one
    are ranked one by one. Items go to the executors in blocks of about ``block_terms`` terms, and each block reads the documents once.
    """
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = items.select("item_id", F.explode(F.regexp_extract_all(lowered, F.lit(TERM), 0)).alias("term")).distinct()
    terms = saved(terms, "item-terms")
    blocks = max(1, math.ceil(terms.count() / block_terms))
    found = None
    for block in range(blocks):
        own = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        part = _block(own.groupBy("item_id").agg(F.collect_list("term").alias("terms")).collect(), documents, best)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("item_id", "rank", "doc_id", "score"))


def _block(items: list, documents: DataFrame, best: int) -> DataFrame:
    number = {term: i for i, term in enumerate(sorted({t for item in items for t in item["terms"]}), 1)}
    names = {term.encode(): i for term, i in number.items()}
    counted = saved(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _counted(batches, names), "doc_id long, n long, terms array<int>, times array<int>"), "term-counts")
    size = counted.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    held = np.zeros(len(number) + 1, np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * size["documents"] + 2) / (2 * n + 1))) for n in held.tolist()])
    levels, sums = sharing([[number[t] for t in item["terms"]] for item in items], len(number) + 1)
    ids = [item["item_id"] for item in items]
    return counted.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(
        lambda batches: _best(batches, ids, weights, levels, sums, size["documents"], size["terms"], best),
        "item_id long, doc_id long, score long")


def sharing(items: list[list[int]], nodes: int) -> tuple[list[tuple[np.ndarray, np.ndarray]], list[list[int]]]:
    """Sets that several ``items`` share, as levels of joins of two nodes, and the nodes that add up to each item.

    Terms are nodes below ``nodes``; each join is the next node.
    """
    uses = Counter(term for item in items for term in item)
    rows = [sorted(item, key=lambda t: (-uses[t], t)) for item in items]
    levels = []
    while True:
        pairs = Counter(pair for row in rows for pair in zip(row, row[1:]))
        joined: dict[tuple[int, int], int] = {}
        for r, row in enumerate(rows):
            out, i = [], 0
            while i < len(row):
                pair = tuple(row[i:i + 2])
                if pairs[pair] > 1:
                    out.append(joined.setdefault(pair, nodes + len(joined)))
                    i += 2
                else:
                    out.append(row[i])
                    i += 1
            rows[r] = out
        if not joined:
            return levels, rows
        left, right = zip(*joined)
        levels.append((np.array(left), np.array(right)))
        nodes += len(joined)


def _counted(batches: Iterator[pa.RecordBatch], names: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Each document's number of terms, and how often it holds each of the named ones."""
    for batch in batches:
        data, bounds = text_bytes(batch.column(1))
        sizes, ends, terms, times = [], [0], [], []
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            words = data[start:end].tobytes().translate(_FOLDED).split()
            own, n = np.unique(np.fromiter(filter(None, map(names.get, words)), np.int32), return_counts=True)
            sizes.append(len(words))
            ends.append(ends[-1] + len(own))
            terms.append(own)
            times.append(n.astype(np.int32))
        flat = [np.concatenate(x) if x else np.zeros(0, np.int32) for x in (terms, times)]
        lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in flat]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists],
                                         ["doc_id", "n", "terms", "times"])


def _best(batches: Iterator[pa.RecordBatch], ids: list, weights: np.ndarray, levels: list, sums: list[list[int]],
          documents: int, length: int, best: int) -> Iterator[pa.RecordBatch]:
    if not ids:
        return
    nodes = len(weights) + sum(len(left) for left, _ in levels)
    parts = np.concatenate(sums)
    starts = np.cumsum([0, *map(len, sums)])[:-1]
    step = max(1, _CELLS // (nodes + len(parts)))
    top = np.zeros((3, 0), np.int64)        # item, document, score
    floor = np.ones(len(ids), np.int64)
    for batch in batches:
        docs, n = batch.column("doc_id").to_numpy(), batch.column("n").to_numpy()
        spread = 10 + 90 * n * documents // length
        for at in range(0, len(docs), step):
            part = batch.slice(at, step)
            terms, times = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
            doc = np.repeat(np.arange(len(part)), part.column("terms").value_lengths().to_numpy())
            scores = np.zeros((nodes, len(part)), np.int64)
            scores[terms, doc] = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * spread[at + doc]))
            end = len(weights)
            for left, right in levels:
                scores[end:end + len(left)] = scores[left] + scores[right]
                end += len(left)
            totals = np.add.reduceat(scores[parts], starts, axis=0)
            item, doc = np.nonzero(totals >= floor[:, None])
            top = np.concatenate([top, [item, docs[at + doc], totals[item, doc]]], axis=1)
            top = top[:, np.lexsort((top[1], -top[2], top[0]))]
            place = np.arange(top.shape[1]) - np.searchsorted(top[0], top[0])
            top = top[:, place < best]
            last = top[:, place[place < best] == best - 1]
            floor[last[0]] = last[2]
    yield pa.RecordBatch.from_arrays([pa.array([ids[i] for i in top[0].tolist()], pa.int64()), pa.array(top[1]),
                                      pa.array(top[2])], ["item_id", "doc_id", "score"])
