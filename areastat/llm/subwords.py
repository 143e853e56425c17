"""Encoding texts with a merge-type SentencePiece model, exactly, and decoding them back.

The model joins neighbouring pieces, best score first. The same result comes from
a search over the text: take the longest piece at each place (one Aho-Corasick pass finds them
all), keep it if it stands beside the piece before it when the two are merged anew, else try the
next shorter one, and step back where none fits. Places from which nothing fits are
marked, so none is tried twice and the time is in proportion to the text.

No piece reaches over the start of a word or the end of a line, so texts are cut there, and a worker
encodes each distinct part once.
"""

from __future__ import annotations

import functools
import os
import re
import string
import struct
from collections.abc import Callable, Iterator
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from areastat.sources.tables import read_table

SPACE = "▁"        # stands for a space in pieces
_KNOWN = 300_000        # words, and pairs of pieces, that a worker remembers at a time


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of pieces, and digests of their ids and of the text that they decode to."""
    pieces = encoded(read_table(spark, data_dir, "documents"), "doc_id", "text")
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded(pieces).select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                                  F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def model_bytes(path: str | None) -> bytes:
    """The model file's content, which goes to the executors with the task."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encoded(texts: DataFrame, key: str, text: str, model: str | None = None) -> DataFrame:
    """``(key, ids array<int>)`` for each row of ``texts``, without begin and end ids.

    Null and empty texts have no ids. Rows are encoded one by one, also where keys are null or repeated; other
    columns are ignored. ``model`` is a file on the driver, by default ``piece_bpe_32k.model`` in
    the folder ``TOKENIZER_DIR``.
    """
    content = model_bytes(model)
    rows = texts.select(F.col(key), F.col(text).alias("ids"))
    key_type = rows.schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(content)
        for batch in batches:
            found = [encode(t or "") for t in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], batch.schema.names)

    return rows.mapInArrow(run, f"`{key}` {key_type}, ids array<int>")


def decoded(pieces: DataFrame, ids: str = "ids", model: str | None = None) -> DataFrame:
    """``pieces`` with the text ``decoded`` that their ``ids`` stand for; no ids give an empty text."""
    content = model_bytes(model)
    schema = pieces.withColumn("decoded", F.lit("")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = processor(content)
        for batch in batches:
            own = batch.column(ids)
            sizes = own.value_lengths().fill_null(0).to_numpy()
            parts = np.split(own.flatten().to_numpy(), np.cumsum(sizes)[:-1]) if len(own) else []
            texts = [library.decode(part.tolist()) if len(part) else "" for part in parts]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, "decoded"])

    return pieces.mapInArrow(run, schema)


@functools.lru_cache(maxsize=1)
def processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


@functools.lru_cache(maxsize=1)
def encoder(model: bytes) -> Callable[[str], bytes]:
    """A function from text to 32-bit piece ids, for models that keep white space and write unknown characters as bytes."""
    known = _Parts(processor(model))
    # White space that is in no piece ends a part, like the start of a word.
    marks = "".join({*"\t\n\v\f\r"}.difference(*known.ids))
    cut = re.compile(f" +[{marks}]*[^ {marks}]*|[{marks}]+[^ {marks}]*").findall

    def encode(text: str) -> bytes:
        if not text:
            return b""
        if len(known) > _KNOWN:
            known.clear()
        return b"".join(map(known.__getitem__, cut(" " + text.replace(SPACE, " "))))

    return encode


class _Parts(dict):
    """The ids of parts of texts, found when first asked for."""

    def __init__(self, library: SentencePieceProcessor):
        super().__init__()
        score: dict[str, float] = {}
        self.ids: dict[str, bytes] = {}
        self.octets: dict[str, bytes] = {}
        for i in range(library.get_piece_size()):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                self.octets[piece] = struct.pack("=i", i)
            elif not (library.is_control(i) or library.is_unknown(i)):
                score[piece], self.ids[piece] = library.get_score(i), struct.pack("=i", i)
        if len(self.octets) != 256 or any(SPACE in p.lstrip(SPACE) or not score.keys() >= set(p) for p in score):
            raise ValueError("the model needs byte pieces, one piece per character, and pieces that end before a space")
        self.search = _searcher(score)
        # No piece has these after a letter or digit, so words are encoded without those at their end.
        self.stops = "".join(set(string.punctuation).difference(b for p in score for a, b in zip(p, p[1:]) if a.isalnum()))

    def __missing__(self, part: str) -> bytes:
        start = part.rstrip(self.stops)
        if len(start) < len(part) and start[-1:].isalnum():
            found = self[start] + self[part[len(start):]]
        else:
            word = part.replace(" ", SPACE)
            try:
                found = b"".join([self.ids[p] for p in self.search(word)])
            except KeyError:        # a character that is in no piece
                found = b"".join(b"".join(map(self.ids.__getitem__, self.search("".join(run)))) if own else
                                 b"".join(self.octets[f"<0x{b:02X}>"] for b in "".join(run).encode())
                                 for own, run in groupby(word, self.ids.__contains__))
        self[part] = found
        return found


def merged(text: str, score: dict[str, float]) -> list[str]:
    """The pieces of a short text by joining neighbours, best score first and then the leftmost."""
    parts = list(text)
    while True:
        best, at = None, -1
        for i in range(len(parts) - 1):
            value = score.get(parts[i] + parts[i + 1])
            if value is not None and (best is None or value > best):
                best, at = value, i
        if best is None:
            return parts
        parts[at:at + 2] = [parts[at] + parts[at + 1]]


def _searcher(score: dict[str, float]) -> Callable[[str], list[str]]:
    """A function that finds the pieces of a text without merging all of it; KeyError if it has none."""
    automaton = ahocorasick.Automaton()
    for piece in score:
        automaton.add_word(piece, (len(piece) - 1, piece))
    automaton.make_automaton()
    shorter = _shorter(score)
    stable: dict[tuple[str, str], bool] = {}        # whether two pieces stay as they are when merged anew

    def search(text: str) -> list[str]:
        longest = [""] * (len(text) + 1)
        for end, (before, piece) in automaton.iter(text):
            longest[end - before] = piece       # later ends belong to longer pieces
        failed = bytearray(len(text) + 1)       # places from which no piece fits
        out = [""]
        at, piece = 0, longest[0]
        while at < len(text):
            last = out[-1]
            while piece:
                fits = stable.get((last, piece))
                if fits is None:
                    if len(stable) > _KNOWN:
                        stable.clear()
                    fits = stable[last, piece] = merged(last + piece, score) == ([last, piece] if last else [piece])
                if fits and not failed[at + len(piece)]:
                    break
                piece = shorter[piece]
            if piece:
                out.append(piece)
                at += len(piece)
                piece = longest[at]
            elif last:
                failed[at] = 1
                piece = out.pop()
                at -= len(piece)
            else:
                raise KeyError(text)
        return out[1:]

    return search


def _shorter(pieces: dict[str, float]) -> dict[str, str]:
    """For each piece the longest one that it begins with, or an empty text."""
    found = {}
    for piece in pieces:
        start = piece[:-1]
        while start and start not in pieces:
            start = start[:-1]
        found[piece] = start
    return found
