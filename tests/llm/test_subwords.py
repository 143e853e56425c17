"""Subword encoding: the same ids as the SentencePiece library gives, and the texts come back."""

import os
import random

import numpy as np
import pytest

from areastat.llm import subwords


@pytest.fixture(scope="module")
def model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return subwords.model_bytes(None)


def test_ids_equal_the_librarys(model):
    rng = random.Random(3)
    encode, library = subwords.encoder(model), subwords.processor(model)
    parts = ["a", "b", "e", "t", "h", " ", "  ", "\n", "é", "ñ", "中", "▁", "x", "\U0001f600", "the", "ing", "1", "00", ".",
             "\t", "\r", "\0", "<s>", " " * 20]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(5000)] + ["a" * 50_000, " " * 5000 + "the"]
    assert [np.frombuffer(encode(t), np.int32).tolist() for t in texts] == [library.encode(t) for t in texts]


def test_search_steps_back():
    score = {p: -i for i, p in enumerate(["a", "b", "c", "d", "bc", "ab", "abc", "cd"])}
    search = subwords._searcher(score)
    for text in ("abcd", "abcabcd", "bcdab", "abab", "d"):
        assert search(text) == subwords.merged(text, score)


def test_documents(documents, odd_texts, model):
    library = subwords.processor(model)
    rows = subwords.decoded(subwords.encoded(documents, "doc_id", "text")).collect()
    assert len(rows) == documents.count()
    for row in rows:
        text = "a text without an id" if row["doc_id"] is None else odd_texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode(text)
        assert row["decoded"] == library.decode(row["ids"]) == text
    assert subwords.encoded(documents.limit(0), "doc_id", "text").count() == 0
