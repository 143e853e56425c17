"""Fast encoding with a word-wise tokenizer: a worker encodes each distinct word once."""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Callable

import numpy as np
from tokenizers import Tokenizer

END = np.uint32(2)      # stands after each document
_KNOWN = 1_000_000      # words remembered at a time
_ODD = re.compile("[\x1c-\x1f]")      # white space to Python, not to the tokenizer
_LETTERS = "".join(map(chr, [*range(97, 123), *range(224, 247), *range(248, 256)]))
_MARKS = ".,;:!?"
_PLAIN = re.compile(f"([{_LETTERS}]+)([{_MARKS}]*)")      # the tokenizer parts such words from their punctuation


def vocabulary(path: str) -> str:
    """The tokenizer file's text, which goes to the executors with the task."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@functools.lru_cache(maxsize=1)
def encoder(words: str) -> tuple[Callable[[str], np.ndarray], np.ndarray]:
    """A function from text to token ids, and for each id whether it ends a sentence.

    The tokenizer never joins what white space parts, so a text's ids are those of its words in turn.
    """
    tokenizer = Tokenizer.from_str(words)
    model = tokenizer.model
    spelled = str.maketrans({c: tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in _LETTERS + _MARKS})
    between, mark = max((i, token.content) for i, token in tokenizer.get_added_tokens_decoder().items())
    known: dict[str, bytes] = {}
    parts: dict[str, bytes] = {"": b""}

    def ids_of(text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def part(text: str) -> bytes:
        """The ids of letters or marks alone, which the tokenizer hands to its model whole."""
        return array("I", [token.id for token in model.tokenize(text.translate(spelled))]).tobytes()

    def add(words: list[str]) -> None:
        """Encode words in one call, with a special token between them."""
        own = [w for w in words if mark in w]
        words = [w for w in words if mark not in w]
        known.update((w, ids_of(w).tobytes()) for w in own)
        if words:
            ids = ids_of(mark.join(words))
            ends = [*(np.flatnonzero(ids == between) * 4).tolist(), len(ids) * 4]
            found, start = ids.tobytes(), 0
            for word, end in zip(words, ends):
                known[word] = found[start:end]
                start = end + 4

    def learn(words: set[str]) -> None:
        plain = {w: m.groups() for w in words if (m := _PLAIN.fullmatch(w.lower()))}
        parts.update((p, part(p)) for p in {p for pair in plain.values() for p in pair if p not in parts})
        known.update((w, parts[a] + parts[b]) for w, (a, b) in plain.items())
        add([w for w in words if w not in plain])

    def encode(text: str) -> np.ndarray:
        if _ODD.search(text):
            return ids_of(text)
        words = text.split()
        new = {w for w in words if w not in known}
        if new:
            if len(known) > _KNOWN:
                known.clear()
                parts.clear()
                parts[""] = b""
                new = set(words)
            learn(new)
        return np.frombuffer(b"".join(map(known.__getitem__, words)), np.uint32)

    stops = np.zeros(max(tokenizer.get_vocab().values()) + 1, bool)
    for token, i in tokenizer.get_vocab().items():
        stops[i] = token.removesuffix("</w>").endswith((".", "!", "?"))
    return encode, stops
