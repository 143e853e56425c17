"""Spelling variants: the same neighbours as comparing all pairs of words gives."""

import random

from areastat.llm import spelling


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_neighbours_equal_all_pairs(spark):
    rng = random.Random(8)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 9))) for _ in range(600)}
    words |= {"a" * n for n in range(1, 12)} | {"x" * 3000, "x" * 3001, "x" * 1500 + "y" + "x" * 1499}
    found = spelling.neighbours(spark.createDataFrame([(w,) for w in words | {None}], "word string")).collect()
    pairs = [frozenset(r) for r in found]
    words = sorted(words)
    want = {frozenset((a, b)) for i, a in enumerate(words) for b in words[i + 1:] if one_apart(a, b)}
    assert len(pairs) == len(set(pairs)) and set(pairs) == want


def test_forms_lead_to_the_last(spark):
    counts = {"colour": 1000, "colours": 100, "coloours": 10, "kolour": 99, "colonr": 101, "other": 5, "bolour": 1}
    rows = {r["word"]: r for r in spelling.variant_forms(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert {w: (r["form"], r["root"]) for w, r in rows.items()} == {
        "colour": (None, "colour"), "colours": ("colour", "colour"), "coloours": ("colours", "colour"),
        "kolour": ("colour", "colour"), "colonr": (None, "colonr"), "other": (None, "other"), "bolour": ("colour", "colour")}
    assert rows["bolour"]["form_n"] == 1000 and rows["bolour"]["n_near"] == 2 and rows["other"]["n_near"] == 0


def test_words_of_documents(spark, documents):
    texts = spark.createDataFrame([("Straßen STRASSEN strassen ÀBCDEFG",), ("strassen àbcdefg x",), (None,), ("",)], "text string")
    assert {tuple(r) for r in spelling.word_counts(texts, "text").collect()} == {("strassen", 3)}
    assert spelling.spelling_forms(texts.limit(0)).count() == 0
    assert spelling.spelling_forms(documents).count() == spelling.word_counts(documents, "text").count()
