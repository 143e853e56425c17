"""Small made-up tables for the text-preparation operators."""

import random
import re

import pytest

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="session")
def odd_texts():
    """Invented texts with odd cases: null, empty, blank, very long, repeated, other scripts and control characters."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    long = prose(30_000)
    copy = prose(300)
    return [None, "", " \n\t ", "one", "one two three four", long, copy, copy, copy + " more", "\n".join(["a b c"] * 40),
            "Ça va été\x1c\x1f ÀÉ ß 中文 \U0001f600 x\u0085y", "#*$ %& |<> " * 9, prose(12) + "\r\n" + prose(30),
            *[prose(rng.randint(1, 200)) for _ in range(40)]]


@pytest.fixture(scope="session")
def documents(spark, odd_texts):
    """The odd texts as documents, with a repeated row, a null id, a null source and columns with clashing names."""
    rows = [(i, t, "en", f"s{i % 4}" if i % 7 else None, len(t or ""), i, "x") for i, t in enumerate(odd_texts)]
    rows += [rows[6], (None, "a text without an id", None, None, None, None, None)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars int, row long, key string").repartition(3)
