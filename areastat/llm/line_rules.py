"""Quality rules for documents, with the lines that many documents of one host share.

Lines are compared by their words. A line is boilerplate when more than a share of a host's
documents hold it, and more than a fixed number. Documents with the same lines count as one, so the lines
of a much copied article are no boilerplate. Boilerplate lines are removed, and a document
with too few words left is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.llm.storage import numbered, saved
from areastat.llm.words import Words, mix, places, word_slices
from areastat.sources.tables import read_table

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_LEAD = (np.arange(256) & 0xC0) != 0x80       # bytes that begin a character
_BLANK = " \t\n\v\f\r"


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures and whether it is kept; ``source`` is taken as the host."""
    documents = read_table(spark, data_dir, "documents")
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("source").alias("host"), "text",
                            F.col("doc_id").alias("key"))
    return verdicts(rows).select(F.col("key").alias("doc_id"), *MEASURES, "base_failed", "kept")


def good_documents(documents: DataFrame) -> DataFrame:
    """The kept documents, without their boilerplate lines; ``n_chars`` follows the text."""
    documents = numbered(documents, "documents")
    found = verdicts(documents.select("row", F.col("doc.source").alias("host"), F.col("doc.text").alias("text"),
                                      F.lit(None).cast("long").alias("key")))
    kept = documents.join(found.where("kept").select("row", "removed"), "row")
    whole = kept.where("removed IS NULL").select("doc.*")
    cut = kept.where("removed IS NOT NULL").select("removed", "doc.*")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in whole.schema)
    return whole.union(cut.mapInArrow(_without_lines, columns))


def verdicts(rows: DataFrame, limit: int = 20, share: float = 0.01, least_words: int = 10,
             repeat_percent: int = 20) -> DataFrame:
    """The measures, ``base_failed``, ``kept`` and ``removed`` lines of each row ``(row, host, text, key)``.

    Boilerplate stands in more than ``limit`` documents of a host and more than ``share`` of them. ``row`` tells rows apart; ``key`` is passed on. Null and empty texts have no words and
    fail. Rows with a null host form one host. Repeated rows are judged alike.
    ``removed`` holds line hashes, or null where nothing is removed.
    """
    measured = saved(rows.select("row", "key", "host", "text").mapInArrow(
        _measured, "row long, key long, host long, " + ", ".join(f"{m} long" for m in MEASURES)
        + ", lines array<struct<line: long, words: long>>"), "quality")
    content = F.xxhash64("lines.line")      # the same for documents with the same lines
    lines = measured.select("row", "host", content.alias("content"), F.inline("lines"))
    frequent = lines.groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") > limit).select("line")
    shared = saved(lines.join(frequent, "line"), "shared-lines")
    hosts = measured.where("size(lines) > 0").groupBy("host").agg(F.countDistinct(content).alias("documents"))
    boilerplate = (shared.groupBy("line", "host").agg(F.countDistinct("content").alias("n")).where(F.col("n") > limit)
                   .join(hosts, "host").where(F.col("n") > share * F.col("documents")).select("line"))
    removed = shared.join(boilerplate, "line").groupBy("row").agg(
        F.sum("words").alias("removed_words"), F.collect_list("line").alias("removed"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > repeat_percent * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("removed_words", F.lit(0))
    return (measured.drop("lines", "host").join(removed, "row", "left")
            .withColumn("base_failed", failed).withColumn("kept", ~failed & (left >= least_words)))


def _line_hashes(part: Words, host: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and number of words of each line with a word; ``host`` has a number for each text."""
    breaks = np.flatnonzero(part.data == 10) + 1
    line = np.searchsorted(breaks, part.start, "right")     # each word's line; texts also end lines
    first = np.flatnonzero(np.r_[True, (line[1:] != line[:-1]) | (part.text[1:] != part.text[:-1])][:len(line)])
    if not len(first):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    words = np.diff(first, append=len(line))
    place = places(int(words.max()), 5)[np.arange(len(line)) - np.repeat(first, words)]
    text = part.text[first]
    return text, mix(np.add.reduceat(part.hash * place, first) + host[text]).view(np.int64), words


def _hosts(column: pa.Array) -> np.ndarray:
    """A number for each text's host name, the same in every task; that of null is 0."""
    codes = column.dictionary_encode()
    numbers = [int.from_bytes(blake2b(name.encode(), digest_size=8).digest()) for name in codes.dictionary.to_pylist()]
    at = codes.indices.fill_null(len(numbers)).to_numpy(zero_copy_only=False)
    return np.array([*numbers, 0], np.uint64)[at]


def _repeated(part: Words, n: int = 5) -> np.ndarray:
    """Whether each word stands in an n-gram that its text has twice or more."""
    at, grams = part.ngrams(n)
    grams = mix(grams + part.text[at].astype(np.uint64))
    order = np.argsort(grams)
    same = grams[order][1:] == grams[order][:-1]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    edges = np.zeros(len(part.hash) + n, np.int64)
    np.add.at(edges, at[twice], 1)
    np.add.at(edges, at[twice] + n, -1)
    return np.cumsum(edges)[:len(part.hash)] > 0


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row, key, host, column = batch.columns
        hosts = _hosts(host)
        counts = np.zeros((5, len(batch)), np.int64)
        found = []
        for part in word_slices(column, fold=False):
            texts = slice(part.first, part.first + part.texts)
            bounds = part.word_bounds()
            sums = lambda flags, at: np.diff(np.r_[0, np.cumsum(flags)][at])
            counts[0, texts] = np.diff(bounds)
            in_word = np.zeros(len(part.data) + 1, np.int8)
            in_word[part.start] += 1
            in_word[part.end] -= 1
            counts[1, texts] = sums((np.cumsum(in_word[:-1], dtype=np.int8) > 0) & _LEAD[part.data], part.bounds)
            counts[2, texts] = sums(_SYMBOL[part.data], part.bounds)
            counts[4, texts] = sums(_repeated(part), bounds)
            found.append(_line_hashes(part, hosts))
        for i, text in enumerate(column.to_pylist()):
            if text and "\n" in text:
                lines = [line for line in text.split("\n") if line.strip(_BLANK)]
                counts[3, i] = len(lines) - len(set(lines))
        yield pa.RecordBatch.from_arrays([row, key, pa.array(hosts.view(np.int64)), *map(pa.array, counts),
                                          _line_lists(found, len(batch))], ["row", "key", "host", *MEASURES, "lines"])


def _line_lists(found: list[tuple], texts: int) -> pa.Array:
    """Each text's distinct lines with all the words they have there."""
    text, line, words = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (list(zip(*found)) or [()] * 3))
    order = np.lexsort((line, text))
    text, line, words = text[order], line[order], words[order]
    first = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (line[1:] != line[:-1])][:len(text)])
    words = np.add.reduceat(words, first) if len(first) else words
    items = pa.StructArray.from_arrays([pa.array(line[first]), pa.array(words)], ["line", "words"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text[first], np.arange(texts + 1)), pa.int32()), items)


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = batch.schema.names[1:]
        columns = dict(zip(names, batch.columns[1:]))
        hosts = _hosts(columns["source"])
        texts = columns["text"].to_pylist()
        drop = [set(x) for x in batch.column(0).to_pylist()]
        gone = [set() for _ in texts]       # numbers of the lines to leave out
        for part in word_slices(columns["text"], fold=False):
            breaks = np.flatnonzero(part.data == 10) + 1
            text, line, words = _line_hashes(part, hosts)
            first = part.start[np.r_[0, np.cumsum(words)[:-1]]] if len(words) else words
            number = (np.searchsorted(breaks, first, "right")
                      - np.searchsorted(breaks, part.bounds[text - part.first], "right"))
            for t, h, n in zip(text.tolist(), line.tolist(), number.tolist()):
                if h in drop[t]:
                    gone[t].add(n)
        texts = ["\n".join(x for n, x in enumerate(t.split("\n")) if n not in g) for t, g in zip(texts, gone)]
        columns["text"] = pa.array(texts, columns["text"].type)
        if "n_chars" in columns:
            columns["n_chars"] = pa.array(map(len, texts), columns["n_chars"].type)
        yield pa.RecordBatch.from_arrays(list(columns.values()), names)
