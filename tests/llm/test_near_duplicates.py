"""Near-duplicate documents against all pairs of word n-gram sets."""

import random

from areastat.llm import ngram_join

from .conftest import WORD


def sets_of(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def groups(rows):
    """The smallest id reachable over links, by comparing all pairs."""
    sets = [(i, sets_of(t)) for i, t in rows]
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for at, (i, a) in enumerate(sets):
        for j, b in sets[at + 1:]:
            if a and 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in sets}


def found(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in df.where("doc_id IS NOT NULL").collect()}


def test_odd_documents(documents, odd_texts):
    got = ngram_join.near_duplicate_groups(documents, "doc_id", "text")
    assert found(got) == groups(list(enumerate(odd_texts)))
    assert got.count() == documents.count()


def test_pairs_at_the_limit(spark):
    """Pairs of long texts (invented words) that differ as much as links allow, and a little more."""
    rng = random.Random(1)
    rows = []
    for i in range(150):
        words = [str(rng.random()) for _ in range(rng.randint(60, 1500))]
        other = list(words)
        edits = int(len(words) / 9 / 5) + (i % 3 == 0)      # each edit changes five n-grams of either text
        for at in range(edits):
            other[5 + at * (len(words) - 10) // edits] = "edited"
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(other))]
    want = groups(rows)
    assert 150 < len({root for _, root in want.values()}) < 300      # some pairs link, some don't
    assert found(ngram_join.near_duplicate_groups(
        spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text")) == want


def test_large_family_and_common_passage(spark):
    """Many near copies, and a passage (invented) that many other texts quote."""
    rng = random.Random(2)
    prose = lambda n: [str(rng.randint(0, 10 ** 9)) for _ in range(n)]
    base, passage = prose(120), prose(60)
    rows = []
    for i in range(90):
        copy = list(base)
        copy[rng.randrange(120)] = f"x{i}"
        rows.append((i, " ".join(copy)))
        rows.append((1000 + i, " ".join(prose(60) + passage)))
    assert found(ngram_join.near_duplicate_groups(
        spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text")) == groups(rows)


def test_unlike_texts_of_a_large_group_are_not_paired(spark, monkeypatch):
    """Invented texts that share half of their words with all others, but link with none."""
    rng = random.Random(3)
    prose = lambda n: [str(rng.randint(0, 10 ** 9)) for _ in range(n)]
    common = [prose(20) for _ in range(12)]
    rows = [(i, " ".join(w for part in rng.sample(common, 6) for w in part + prose(12))) for i in range(200)]
    paired, sketched = [], ngram_join._sketched
    monkeypatch.setattr(ngram_join, "_sketched", lambda pairs, *rest: paired.append(pairs.count()) or sketched(pairs, *rest))
    got = found(ngram_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text"))
    assert got == groups(rows)
    assert sum(paired) < len(rows)


def test_one_of_each_group_stays(documents):
    kept = ngram_join.one_per_group(documents)
    assert kept.columns == documents.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert len(ids) == len(set(ids)) and None in ids
    assert {6, 7, 8} & set(ids) == {6}


def test_empty_table(documents):
    assert ngram_join.one_per_group(documents.limit(0)).count() == 0
