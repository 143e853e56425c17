"""Variable index saves, refreshes and nearest-neighbour search."""

import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from areastat.functions.vectors import normalize
from areastat.operators import topk
from areastat.plans import index as I
from areastat.sources.tables import read_table


def _rows(df):
    return sorted((r["entry_id"], r["search_text"], tuple(r["embedding"])) for r in df.collect())


def test_store_reuses_complete_save_and_ignores_partial(spark, sf001):
    loc = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # a folder left by an interrupted save: data but no _SUCCESS marker (made up for the test)
    os.makedirs(os.path.join(loc, "v=7"))
    open(os.path.join(loc, "v=7", "part-0.parquet"), "wb").close()
    first = I.index_store(spark, sf001, loc)
    assert I.latest_complete(spark, loc).endswith("/v=8")
    second = I.index_store(spark, sf001, loc)
    assert _rows(first) == _rows(second)
    norms = [float(np.linalg.norm(r["embedding"])) for r in first.collect()]
    assert all(abs(n - 1) < 1e-5 or n == 0 for n in norms)


def test_refresh_equals_full_build(spark, sf001):
    info = read_table(spark, sf001, "info_columns")
    loc = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    older = info.where(F.col("ordinal_position") % 3 != 0).withColumn(
        "column_name", F.when(F.col("ordinal_position") == 4, F.concat("column_name", F.lit("_old")))
        .otherwise(F.col("column_name")))
    I.save_version(spark, I.build_index(older), loc)
    refreshed = I.refresh_index(spark, info, loc)
    assert _rows(refreshed) == _rows(I.build_index(info))


def test_exact_top_k_brute_force(spark, sf01):
    e = read_table(spark, sf01, "embeddings")
    got = {}
    for r in topk.exact_top_k(e, 5, block_rows=128).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["neighbor_id"]))
    pdf = e.toPandas()
    ok = [i for i, v in enumerate(pdf["embedding"]) if v is not None and len(v) == 64 and np.linalg.norm(v) > 0]
    ids = pdf["vec_id"].to_numpy()[ok]
    x = np.stack([np.asarray(pdf["embedding"][i], dtype=float) for i in ok])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    s = x @ x.T
    np.fill_diagonal(s, -np.inf)
    for qi, q in enumerate(ids):
        want = list(ids[np.lexsort((ids, -s[qi]))[:5]])
        assert [n for _, n in sorted(got[q])] == want


def test_approx_recall(spark, sf01):
    e = read_table(spark, sf01, "embeddings")
    exact = {(r[0], r[1]) for r in topk.exact_top_k(e, 5).select("query_id", "neighbor_id").collect()}
    approx = topk.approx_top_k(e, 5).collect()
    got = {(r["query_id"], r["neighbor_id"]) for r in approx}
    assert len(exact & got) / len(exact) >= 0.9
    assert all(r["query_id"] != r["neighbor_id"] for r in approx)
    # every participating query returns min(5, others) rows with true cosines in rank order
    pdf = e.toPandas()
    vec = {int(i): np.asarray(v, dtype=float) for i, v in zip(pdf["vec_id"], pdf["embedding"])
           if v is not None and len(v) == 64 and np.linalg.norm(v) > 0}
    per = {}
    for r in approx:
        per.setdefault(r["query_id"], []).append(r)
    assert set(per) == set(vec)
    for q, rs in per.items():
        assert len(rs) == min(5, len(vec) - 1)
        rs = sorted(rs, key=lambda r: r["rank"])
        assert [r["rank"] for r in rs] == list(range(1, len(rs) + 1))
        assert all(a["score"] >= b["score"] for a, b in zip(rs, rs[1:]))
        for r in rs:
            a, b = vec[q], vec[r["neighbor_id"]]
            assert abs(r["score"] - a @ b / np.linalg.norm(a) / np.linalg.norm(b)) < 1e-6


def test_normalize_odd_vectors(spark):
    # made-up vectors: zero, NULL element, empty, NULL
    df = spark.createDataFrame([(1, [3.0, 4.0]), (2, [0.0, 0.0]), (3, [1.0, None]), (4, []), (5, None)],
                               "vec_id long, embedding array<float>")
    got = {r["vec_id"]: (r["unit"], r["norm"]) for r in normalize(df, "embedding").collect()}
    assert got[1][1] == 5.0 and [round(v, 6) for v in got[1][0]] == [0.6, 0.8]
    assert got[2] == ([0.0, 0.0], 0.0)
    assert got[3] == (None, None) and got[5] == (None, None)
    assert got[4] == ([], 0.0)


def test_block_scores_need_little_memory():
    import tracemalloc

    import numpy as np
    import pandas as pd

    from areastat.operators import topk

    vecs = np.random.default_rng(1).normal(size=(16384, 8))
    left = pd.DataFrame({"id": np.arange(1024), "v": list(vecs[:1024])})
    right = pd.DataFrame({"cid": np.arange(16384), "cv": list(vecs)})
    tracemalloc.start()
    found = topk._local_topk(5)(left, right)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 5 * 1024 and peak < 60e6


def test_arrow_blocks_make_no_object_per_vector():
    import tracemalloc

    import pandas as pd
    import pyarrow as pa

    vecs = np.random.default_rng(2).normal(size=(8192, 16)).astype(np.float32)
    column = pa.ListArray.from_arrays(np.arange(0, vecs.size + 1, 16, dtype=np.int32), vecs.ravel())
    left, right = pa.table({"id": np.arange(512), "v": column[:512]}), pa.table({"cid": np.arange(8192), "cv": column})
    tracemalloc.start()
    found = topk._local_topk_arrow(5)(left, right).to_pandas()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 25e6
    pd.testing.assert_frame_equal(found, topk._local_topk(5)(left.to_pandas(), right.to_pandas()))
