"""Source mixing: targets against a plain water-filling, and copies against their expectation."""

from collections import defaultdict

import pytest

from areastat.llm import mixing

from .conftest import WORD


def targets(sizes, weights=(1, 2, 3), most=3):
    """Shares by weight; what a source can't take goes to the others."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(most * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        got = {s: most * sizes[s] if s in full else left * weight[s] / open_weight for s in names}
        over = {s for s in names if s not in full and got[s] > most * sizes[s]}
        if not over:
            return got
        full |= over


def as_rows(documents):
    return documents.selectExpr("monotonically_increasing_id() AS row", "doc_id AS key", "source", "text")


def test_targets_and_copies(documents):
    got = mixing.mixed(as_rows(documents)).collect()
    text = {r["doc_id"]: r["text"] for r in documents.collect()}
    assert len(got) == documents.count()
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in got:
        assert r["size"] == len(WORD.findall(text[r["key"]] or ""))
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
    want = targets(sizes)
    for r in got:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(want[r["source"]])
        assert abs(r["copies"] - r["target"] / r["source_size"]) < 1 and r["copies"] <= 3
    for source, words in taken.items():
        assert abs(words - want[source]) <= largest[source] + 1


def test_many_blocks_and_reruns(spark):
    """Sources in many blocks keep their target; other partitions change nothing."""
    rows = spark.range(6000).selectExpr(
        "id AS row", "id AS key", "if(id % 3 = 0, 'small', 'large') AS source",
        "repeat('word ', CAST(1 + pmod(xxhash64(id), 50) AS int)) AS text")
    first, again = (mixing.mixed(r, block=100) for r in (rows, rows.repartition(7)))
    found = {r["key"]: r["copies"] for r in first.collect()}
    assert found == {r["key"]: r["copies"] for r in again.collect()}
    for r in first.groupBy("source").agg({"target": "max"}).collect():
        words = first.where(first["source"] == r[0]).selectExpr("sum(size * copies)").first()[0]
        assert words == pytest.approx(r[1], rel=0.01)


def test_mixed_documents(documents):
    mix = mixing.mixed_documents(documents)
    assert mix.columns == documents.columns
    want = sum(r["copies"] for r in mixing.mixed(as_rows(documents)).collect())
    assert abs(mix.count() - want) <= 1         # the repeated row may swap its copies
    assert mixing.mixed_documents(documents.limit(0)).count() == 0
