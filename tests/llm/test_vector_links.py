"""Near-duplicate vectors against all pairs."""

import math

import numpy as np
import pytest

from areastat.llm import vector_links


@pytest.fixture(scope="module")
def vectors():
    """Families of close vectors, copies, single ones, and odd rows."""
    rng = np.random.default_rng(1)
    rows = []
    for _ in range(40):
        middle = rng.normal(size=32)
        rows += [(middle + rng.normal(size=32) * s).tolist() for s in (0, 0.1, 0.2, 0.3, 0.4)]
    rows += [rng.normal(size=32).tolist() for _ in range(300)]
    rows += [rows[-1]] * 60 + [[2 * x for x in rows[5]]]
    rows += [None, [], [0.0] * 32, [1.0, None] * 16, [float("nan")] * 32, [float("inf")] * 32, [1.0, 2.0], [1.0, 2.1]]
    return [(i, v) for i, v in enumerate(rows)]


def compared(vectors, least=0.9):
    """Links and groups by comparing every pair."""
    links, root = {i: 0 for i, _ in vectors}, {i: i for i, _ in vectors}
    usable = [(i, np.array(v)) for i, v in vectors if v and None not in v and np.isfinite(v).all() and any(v)]
    for size in {len(v) for _, v in usable}:
        ids = [i for i, v in usable if len(v) == size]
        x = np.stack([v for _, v in usable if len(v) == size])
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        near = x @ x.T >= least
        changed = True
        for at, i in enumerate(ids):
            links[i] = int(near[at].sum()) - 1
        while changed:
            changed = False
            for at, i in enumerate(ids):
                low = min(root[ids[j]] for j in np.flatnonzero(near[at]))
                if low < root[i]:
                    root[i], changed = low, True
    return {i: (links[i], root[i]) for i in links}


@pytest.mark.parametrize("cell", [1024, 16])
def test_all_pairs(spark, vectors, monkeypatch, cell):
    """Also where large buckets are dealt to many cells."""
    monkeypatch.setattr(vector_links, "CELL", cell)
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").repartition(3)
    got = {r["vec_id"]: (r["n_links"], r["component_id"])
           for r in vector_links.near_vectors(table, "vec_id", "embedding").collect()}
    want = compared(vectors)
    assert got.keys() == want.keys()
    assert all(got[i][0] <= want[i][0] for i in want)          # none below the limit
    found, true = sum(n for n, _ in got.values()), sum(n for n, _ in want.values())
    assert found >= 0.98 * true
    assert sum(got[i] == want[i] for i in want) >= 0.97 * len(want)
    assert all(got[i] == want[i] for i, v in vectors if not v or i >= len(vectors) - 8)


def test_pairs_at_the_limit(spark):
    """Short vectors in pairs just above the limit: the stated share of them is missed, not more."""
    rng = np.random.default_rng(4)
    x, y = rng.normal(size=(2, 3000, 12))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(1, keepdims=True) * x
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    both = np.concatenate([x, 0.901 * x + math.sqrt(1 - 0.901 ** 2) * y])
    table = spark.createDataFrame(list(enumerate(both.tolist())), "k long, v array<double>")
    found = sum(r["n_links"] for r in vector_links.near_vectors(table, "k", "v").collect())
    assert 0.97 * ((both @ both.T >= 0.9).sum() - len(both)) <= found


def test_repeated_and_missing_keys(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [1.0, 0.1]), (2, [0.0, 1.0])]
    got = vector_links.near_vectors(spark.createDataFrame(rows, "k long, v array<float>"), "k", "v")
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(1, 2, 1), (1, 2, 1), (None, 2, None), (2, 0, 2)], key=str)
    assert vector_links.near_vectors(spark.createDataFrame([], "k long, v array<float>"), "k", "v").count() == 0
