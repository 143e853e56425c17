"""Ranked search: the same documents and scores as a plain loop over all items and documents gives."""

import math
import re
from collections import Counter

from areastat.llm import term_search

TERM = re.compile("[0-9a-z\u0080-\U0010ffff]+")


def terms_of(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def ranking(items, documents, best):
    docs = [(i, Counter(terms_of(t))) for i, t in documents]
    size, length = sum(1 for _, c in docs if c), sum(sum(c.values()) for _, c in docs)
    held = Counter(t for _, c in docs for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * size + 2) / (2 * held[t] + 1)))
    for item, terms in items.items():
        scores = []
        for i, c in docs:
            m = 10 + 90 * sum(c.values()) * size // length
            score = sum(weight(t) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if t in c)
            if score > 0 and i is not None:
                scores.append((-score, i))
        yield from ((item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:best], 1))


def test_equals_a_plain_loop(spark, documents, odd_texts):
    texts = [odd_texts[5][:300], odd_texts[6][:200], "w1 W2 w3 w4", "w1 w2 w3 w5", "w1 w2 w9 ÀÉ", None, "", "no-such-word", "w1 w2 w3 w4"]
    items = spark.createDataFrame([*enumerate(texts), (2, "W2 w7"), (None, "w8")], "item_id long, text string")
    terms = {i: set(terms_of(t)) for i, t in enumerate(texts)} | {2: set(terms_of("w1 w2 w3 w4 w7")), None: {"w8"}}
    rows = [(r["doc_id"], r["text"]) for r in documents.collect()]
    want = sorted(ranking(terms, rows, 4), key=repr)
    for block in (200_000, 20):
        found = term_search.best_documents(items, documents, 4, block)
        assert sorted(map(tuple, found.collect()), key=repr) == want


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "w1 w2"), (2, None)], "item_id long, text string")
    assert term_search.best_documents(items.limit(0), documents).count() == 0
    assert term_search.best_documents(items, documents.limit(0)).count() == 0


def test_shared_sets_are_reckoned_once():
    items = [[1, 2, 3, 4], [1, 2, 3, 5], [1, 2, 6], [7]]
    levels, sums = term_search.sharing(items, 10)
    content = {i: [i] for i in range(10)}
    for left, right in levels:
        content |= {len(content) + k: content[a] + content[b] for k, (a, b) in enumerate(zip(left.tolist(), right.tolist()))}
    assert [sorted(t for node in own for t in content[node]) for own in sums] == items
    assert sum(len(left) for left, _ in levels) + sum(len(own) - 1 for own in sums) < sum(len(own) - 1 for own in items)
