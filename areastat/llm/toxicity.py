"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

The weights are learned with FTRL-proximal steps: every coordinate has its own rate, and
the L1 term keeps most weights at exactly zero, so the model is small enough to
send to every task. Whole texts are scored. Words that appear in a text count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.llm.words import distinct, word_slices
from areastat.sources.tables import read_table

BITS = 20
GRAMS = ((1, 0), (2, 0), (2, 1))        # n-gram size and words skipped after the first
TOXIC = 0.3


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity; the labels of the held-out quarter of ids are not learned from."""
    documents = read_table(spark, data_dir, "documents")
    weights = _learned(spark, data_dir, documents)
    scored = score(documents.select("doc_id", "text"), weights)
    return scored.select("doc_id", _held_out().alias("held_out"), "score", _toxic().alias("predicted"))


def civil_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not toxic, scored by a model learned from ``labels`` of them."""
    rows = documents.select(F.struct("*").alias("doc"), "text")
    return score(rows, learn(documents, labels.where(~_held_out()))).where(_toxic() == 0).select("doc.*")


def _learned(spark: SparkSession, data_dir: str, documents: DataFrame) -> np.ndarray:
    return learn(documents, read_table(spark, data_dir, "labels").where(~_held_out()))


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def _toxic() -> Column:
    return (F.col("score") >= TOXIC).cast("int")


def learn(documents: DataFrame, labels: DataFrame, sample: int = 8_000, rounds: int = 3) -> np.ndarray:
    """Weights from at most ``sample`` labelled documents, chosen by a hash of their ids.

    Labels that are null, and those of unknown documents, are left out. Without any label
    all weights are zero, and every score is 0.5.
    """
    place = F.xxhash64("doc_id")
    chosen = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
              .select("doc_id", F.col("toxic").cast("double").alias("label"), place.alias("place"))
              .orderBy("place", "doc_id", "label").limit(sample))
    texts = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")       # bounded by ``sample``
             .select("place", "label", "text").repartition(1).sortWithinPartitions("place", "label", "text"))
    found = texts.mapInArrow(lambda batches: _trained(batches, rounds), "at int, weight float").toArrow()
    weights = np.zeros((1 << BITS) + 1, np.float32)
    weights[found.column("at").to_numpy()] = found.column("weight").to_numpy()
    return weights


def score(rows: DataFrame, weights: np.ndarray) -> DataFrame:
    """``rows`` with ``score`` instead of ``text``; null and empty texts get the score of no words."""
    at = np.flatnonzero(weights).astype(np.int32)
    sparse = (at, weights[at])
    others = [c for c in rows.columns if c != "text"]
    schema = rows.select(*others, F.lit(0.0).alias("score")).schema

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros((1 << BITS) + 1, np.float32)
        weights[sparse[0]] = sparse[1]
        for batch in batches:
            sums = np.full(len(batch), weights[-1], np.float64)
            for text, at in _features(batch.column("text"), weights != 0):
                sums += np.bincount(text, weights[at], len(batch))
            columns = [batch.column(c) for c in others]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(_chance(sums))], [*others, "score"])

    return rows.mapInArrow(scored, schema)


def _chance(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _features(column: pa.Array, wanted: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text number and coordinate of each feature that a text has, slice by slice."""
    for part in word_slices(column):
        pairs = []
        for n, skip in GRAMS:
            at, grams = part.ngrams(n, skip)
            place = (grams >> np.uint64(64 - BITS)).astype(np.int64)
            text = part.text[at]
            if wanted is not None:
                keep = wanted[place]
                place, text = place[keep], text[keep]
            pairs.append(text << BITS | place)
        found = distinct(np.concatenate(pairs))
        yield found >> BITS, found & ((1 << BITS) - 1)


def _trained(batches: Iterator[pa.RecordBatch], rounds: int, rate: float = 1.0, smooth: float = 1.0,
             l1: float = 4.0, l2: float = 1.0, least_texts: int = 3) -> Iterator[pa.RecordBatch]:
    examples, labels = [], []
    for batch in batches:
        labels += batch.column("label").to_pylist()
        bias = np.array([1 << BITS], np.int32)
        own = [bias] * len(batch)
        for text, at in _features(batch.column("text")):
            first, last = (int(text[0]), int(text[-1])) if len(text) else (0, -1)
            bounds = np.searchsorted(text, np.arange(first, last + 2))
            for i in range(first, last + 1):
                own[i] = np.r_[at[bounds[i - first]:bounds[i - first + 1]].astype(np.int32), bias]
        examples += own
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    texts = np.zeros((1 << BITS) + 1, np.int32)
    for at in examples:
        texts[at] += 1
    texts[-1] = least_texts     # the bias always counts
    examples = [at[texts[at] >= least_texts] for at in examples]

    def weight(z, n):
        return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((smooth + np.sqrt(n)) / rate + l2))

    for _ in range(rounds):
        for at, label in zip(examples, labels):
            own, seen = weight(z[at], n[at]), n[at]
            slope = _chance(own.sum()) - label
            more = seen + slope * slope
            z[at] += slope - (np.sqrt(more) - np.sqrt(seen)) / rate * own
            n[at] = more
    weights = weight(z, n).astype(np.float32)
    at = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(weights[at])], ["at", "weight"])
