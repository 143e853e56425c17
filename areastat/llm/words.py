"""Hashes of words and word n-grams, taken from the bytes of whole Arrow text columns.

A word is a run of characters other than space and the controls tab to carriage
return. Hashes ignore the case of A-Z unless asked to keep it. Work is done in slices
of whole texts, so memory follows the longest text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    factor = np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * factor
    x = (x ^ (x >> np.uint64(32))) * factor
    return x ^ (x >> np.uint64(32))


def distinct(x: np.ndarray) -> np.ndarray:
    """The values of ``x`` once each, rising; sorting large integers is faster than np.unique."""
    x = np.sort(x)
    return x[np.r_[True, x[1:] != x[:-1]][:len(x)]]


def places(n: int, seed: int) -> np.ndarray:
    """``n`` odd factors that tell the places of a sequence apart."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(2 * seed + 1)) | np.uint64(1)


_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE = np.where(_SPACE, np.uint64(0), places(256, 1))
_FOLDED = np.where(_SPACE, np.uint64(0), places(256, 1)[_LOWER])
_PLACE = places(64, 2)


@dataclass
class Words:
    """The words of consecutive texts: ``text`` numbers each word's text from ``first``."""

    first: int
    texts: int
    data: np.ndarray      # bytes of the slice
    text: np.ndarray      # per word
    start: np.ndarray     # per word, first byte
    end: np.ndarray       # per word, byte after the last
    hash: np.ndarray      # per word
    bounds: np.ndarray    # texts + 1 byte offsets

    def word_bounds(self) -> np.ndarray:
        """``texts + 1`` offsets of the texts' words."""
        return np.searchsorted(self.text, np.arange(self.first, self.first + self.texts + 1))

    def ngrams(self, n: int, skip: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each n-gram; ``skip`` words are left out after its first."""
        reach = n - 1 + skip
        if len(self.hash) <= reach:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(self.text[reach:] == self.text[:len(self.text) - reach])
        out = self.hash[at] * _PLACE[0]
        for j in range(1, n):
            out += self.hash[at + j + skip] * _PLACE[j]
        return at, mix(out + np.uint64(n + 64 * skip))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its texts in them; null texts are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, values = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8), bounds


def word_counts(column: pa.Array) -> np.ndarray:
    """The number of words of each text."""
    data, bounds = text_bytes(column)
    counts = np.zeros(len(bounds) - 1, np.int64)
    for i, (start, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        word = ~_SPACE[data[start:end]]
        if len(word):
            counts[i] = np.count_nonzero(word[1:] & ~word[:-1]) + word[0]
    return counts


def word_slices(column: pa.Array, fold: bool = True) -> Iterator[Words]:
    """The words of a text column, slice by slice; null texts have none."""
    data, bounds = text_bytes(column)
    i = 0
    while i < len(bounds) - 1:
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + SLICE_BYTES, "right")) - 1)
        yield _words(data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i], i, _FOLDED if fold else _BYTE)
        i = j


def _words(data: np.ndarray, bounds: np.ndarray, first: int, values: np.ndarray) -> Words:
    texts = len(bounds) - 1
    word = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.empty(len(data), bool)   # a space or another text stands before
    after = np.empty(len(data), bool)
    if len(data):
        before[0], after[-1] = True, True
        before[1:], after[:-1] = ~word[:-1], ~word[1:]
        before |= edge[:-1]
        after |= edge[1:]
    start, end = np.flatnonzero(word & before), np.flatnonzero(word & after) + 1
    if len(start):
        place = places(max(64, int((end - start).max())), 3)
        at = np.arange(len(data))
        at[start[0]:] -= np.repeat(start, np.diff(start, append=len(data)))
        np.minimum(at, len(place) - 1, out=at)   # spaces after a word count as zero
        hashes = mix(np.add.reduceat(values[data] * place[at], start))
    else:
        hashes = np.zeros(0, np.uint64)
    text = np.searchsorted(bounds, start, "right") - 1 + first
    return Words(first, texts, data, text, start, end, hashes, bounds)
