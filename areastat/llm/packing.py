"""Packing documents into training sequences, in order, by dynamic programming.

The documents' tokens form one stream, which is cut into sequences. Cuts between
documents are free; a cut at the end of a sentence costs something, one inside a long
sentence more, and so does each token of padding. For every possible cut, the cheapest
way there comes from the cuts at most one sequence before it. Where all cuts together cost less
than a sequence, the fewest sequences are the cheapest, so whole sequences of possible cuts are
decided at once; else a monotone queue keeps them in order. Either way, the time is in proportion to
the number of possible cuts.

Each task packs the documents it reads, in their order, through a buffer of fixed size.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from areastat.llm.tokens import END, encoder, vocabulary
from areastat.sources.tables import read_table

SENTENCE_CUT = 8        # in tokens of padding
INNER_CUT = 16
INNER_STEP = 16         # possible cuts inside a sentence, in tokens
BUFFER = 64             # sequences

_PIECES = "key long, start long, ids binary, doc_tokens long, sequence int, offset long"


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of at most 4096 tokens."""
    return piece_digests(packed(read_table(spark, data_dir, "documents")))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their tokens."""
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed(documents: DataFrame, length: int = 4096, tokenizer: str | None = None) -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``start`` in it, token ``ids``, ``sequence_id`` and ``offset`` there.

    ``ids`` are little-endian 32-bit numbers. Every document ends with an end token, so null and empty texts
    have that alone. Rows are packed one by one, also where ids are null or repeated. Sequences are
    padded to ``length``, or to no more than themselves where their size is a power of two: what a task has left at its
    end goes to such sequences if that wastes less. ``tokenizer`` is a file on the driver, by default
    ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``.
    """
    words = vocabulary(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = documents.select(F.col("doc_id").cast(LongType()), "text")
    pieces = rows.mapInArrow(lambda batches: _pack(batches, words, length), _PIECES)
    # A task's number in the high bits, its sequence in the low ones.
    sequence = F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col("sequence")
    return pieces.select(F.col("key").alias("doc_id"), "start", "ids", "doc_tokens",
                         sequence.alias("sequence_id"), "offset")


def cuts(ends: np.ndarray, costs: np.ndarray, length: int) -> list[int]:
    """The cheapest chain of cuts from 0 to the last of ``ends``, with at most ``length`` tokens between two.

    ``ends`` are the possible cuts, rising, no gap above ``length``; ``costs`` is what each costs beside padding.
    """
    most = 2 * int(ends[-1]) // length + 2      # sequences; two in a row hold more than one's length
    place, came = (_by_sequence if most * int(costs.max()) < length else _by_queue)(ends, costs, length)
    chain, j = [], len(ends)
    while j:
        chain.append(int(place[j]))
        j = came[j]
    return chain[::-1]


def _by_sequence(ends: np.ndarray, costs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Each cut's place and the number of the cut before it, for the cuts that one more sequence reaches at a time."""
    place = np.r_[0, ends]
    n, came = len(place), np.zeros(len(place), np.int64)
    start, stop, best = 0, 1, np.zeros(1, np.int64)     # the cuts reached last, and what leads there costs
    while stop < n:
        reach = int(np.searchsorted(place, place[stop - 1] + length, "right"))
        cheapest = np.minimum.accumulate((best * n - np.arange(start, stop))[::-1])[::-1]    # of equal ones, the last
        chosen = cheapest[np.searchsorted(place[start:stop], place[stop:reach] - length)]
        came[stop:reach] = -chosen % n
        best = (chosen + came[stop:reach]) // n + costs[stop - 1:reach - 1]
        start, stop = stop, reach
    return place, came


def _by_queue(ends: np.ndarray, costs: np.ndarray, length: int) -> tuple[list[int], list[int]]:
    """The same, one cut at a time, for any costs."""
    best, place, came = [0], [0, *ends.tolist()], [0]
    queue: deque[tuple[int, int]] = deque([(0, 0)])     # (cost to a cut + its place, its number), rising
    for j, (end, cost) in enumerate(zip(ends.tolist(), costs.tolist()), 1):
        while place[queue[0][1]] < end - length:
            queue.popleft()
        value, i = queue[0]
        total = value + length - end + cost
        best.append(total)
        came.append(i)
        while queue and queue[-1][0] >= total + end:
            queue.pop()
        queue.append((total + end, j))
    return place, came


class _Stream:
    """Documents waiting to be packed: their tokens, and where each begins in them."""

    def __init__(self, length: int, sentence_end: np.ndarray):
        self.length, self.sentence_end = length, sentence_end
        self.parts: list[np.ndarray] = []
        self.documents: list[tuple] = []        # key, start of the part in its document, tokens of the document
        self.size = self.sequence = 0

    def add(self, key, start: int, ids: np.ndarray, of: int) -> None:
        self.parts.append(ids)
        self.documents.append((key, start, of))
        self.size += len(ids)

    def pack(self, last: bool) -> Iterator[tuple]:
        """The pieces of all sequences, but the last one if more documents follow."""
        if not self.parts:
            return
        ids = np.concatenate(self.parts)
        bounds = np.cumsum([0, *map(len, self.parts)])
        cost = np.full(len(ids) + 1, -1, np.int64)
        step = min(INNER_STEP, self.length)
        cost[step::step] = INNER_CUT
        cost[1:][self.sentence_end[ids]] = SENTENCE_CUT
        cost[bounds[1:]] = 0
        ends = np.flatnonzero(cost[1:] >= 0) + 1
        chain = cuts(ends, cost[ends], self.length)
        if last:
            rest = chain[-1] - (chain[-2] if len(chain) > 1 else 0)
            powers = [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]
            if INNER_CUT * (len(powers) - 1) < self.length - rest:
                start = chain.pop() - rest
                chain += (start + np.cumsum(powers)).tolist()
        else:
            chain.pop()
        packed, documents, parts, i = 0, self.documents, self.parts, 0
        for end in chain:
            at = packed
            while at < end:
                to = min(end, int(bounds[i + 1]))
                key, start, of = documents[i]
                yield key, start + at - int(bounds[i]), ids[at:to].tobytes(), of, self.sequence, at - packed
                i += to == bounds[i + 1]
                at = to
            packed = end
            self.sequence += 1
        self.parts, self.documents, self.size = [], [], 0
        if packed < len(ids):
            key, start, of = documents[i]
            self.add(key, start + packed - int(bounds[i]), ids[packed:bounds[i + 1]], of)
            for part, (key, start, of) in zip(parts[i + 1:], documents[i + 1:]):
                self.add(key, start, part, of)


def _pack(batches: Iterator[pa.RecordBatch], words: str, length: int) -> Iterator[pa.RecordBatch]:
    encode, sentence_end = encoder(words)
    stream = _Stream(length, sentence_end)
    kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int32(), pa.int64())
    names = ["key", "start", "ids", "doc_tokens", "sequence", "offset"]

    def rows(pieces: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        if found := list(pieces):
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)

    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = np.append(encode(text.as_py() or ""), END)
            stream.add(key, 0, ids, len(ids))
            if stream.size >= BUFFER * length:
                yield from rows(stream.pack(last=False))
    yield from rows(stream.pack(last=True))
