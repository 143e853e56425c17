"""Nearest neighbours by cosine similarity, exact and approximate.

Exact search splits the vectors into blocks and scores every block of queries
against every block of candidates in a co-grouped ``applyInPandas`` step, where
NumPy multiplies the two blocks as matrices and keeps only the k best per query.
No pair is ever emitted as a row: each (query block, candidate block) group
returns at most k rows per query, and a final ``row_number() <= k`` per query
(over at most blocks * k rows) merges them.

Approximate search clusters the vectors (k-means, centroids broadcast: their
number is capped), sends each query only to the candidates of its ``nprobe``
nearest clusters, and scores those exactly. ``nprobe`` is calibrated on a
held-out sample of queries against exact answers until the requested recall is
met, so the loss of recall is measured, not guessed.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.vectors import l2_norm

RESULT_SCHEMA = "query_id long, neighbor_id long, score double"


def usable_vectors(vecs: DataFrame, id_col: str = "vec_id", vec_col: str = "embedding") -> DataFrame:
    """Vectors that take part: not NULL, not empty, no NULL element, not all zero,
    and of the most common length. Returns (id, v)."""
    d = vecs.select(F.col(id_col).alias("id"), F.col(vec_col).alias("v")).where(
        F.col("v").isNotNull() & (F.size("v") > 0))
    d = d.withColumn("_n", l2_norm(F.col("v"))).where(F.col("_n").isNotNull() & (F.col("_n") > 0))
    d = d.withColumn("_len", F.size("v"))
    # the most common length (ties: the shorter); a one-row table, broadcast
    mode = d.groupBy("_len").count().orderBy(F.desc("count"), F.asc("_len")).select("_len").limit(1)
    return d.join(F.broadcast(mode), "_len", "left_semi").select("id", "v")


def _local_topk(k: int, scores: int = 1 << 21):
    """Per (query block, candidate block) group: the k best candidates of each query.

    Queries are scored in chunks that make about ``scores`` scores each, so memory does not grow with
    the product of the blocks.
    """
    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "neighbor_id": [], "score": []})
        # columns by name: (id, v) on the query side, (cid, cv) on the candidate side
        queries = left["v"].to_numpy()
        return pd.DataFrame(_best(left["id"].to_numpy(dtype=np.int64), lambda start, end: np.stack(queries[start:end]),
                                  right["cid"].to_numpy(dtype=np.int64), np.stack(right["cv"].to_numpy()), k, scores))
    return run


def _local_topk_arrow(k: int, scores: int = 1 << 20):
    """As :func:`_local_topk`, on Arrow tables: vectors are read where they lie, with no Python object for each."""
    def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
        return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "neighbor_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        queries = left["v"]
        return pa.table(_best(left["id"].to_numpy(), lambda start, end: matrix(queries[start:end]),
                              right["cid"].to_numpy(), matrix(right["cv"]), k, scores))
    return run


def _best(qid_all: np.ndarray, queries: Callable[[int, int], np.ndarray], cid: np.ndarray, candidates: np.ndarray,
          k: int, scores: int) -> dict[str, np.ndarray]:
    """The k best candidates of each query; ``queries`` gives the vectors from one place to another."""
    c = candidates.astype(np.float64)
    c /= np.linalg.norm(c, axis=1, keepdims=True)
    kk = min(k, len(cid))
    chunk = max(1, scores // len(cid))
    out_q, out_c, out_s = [], [], []
    for start in range(0, len(qid_all), chunk):
        qid = qid_all[start:start + chunk]
        q = queries(start, start + len(qid)).astype(np.float64)
        q /= np.linalg.norm(q, axis=1, keepdims=True)
        s = q @ c.T
        s[qid[:, None] == cid[None, :]] = -np.inf
        for i in range(len(qid)):
            row = s[i]
            if kk < len(cid):
                part = np.argpartition(-row, kk - 1)[:kk]
                # widen to every candidate tied with the k-th score, then order exactly
                part = np.nonzero(row >= row[part].min())[0]
            else:
                part = np.arange(len(cid))
            part = part[np.isfinite(row[part])]
            sel = part[np.lexsort((cid[part], -row[part]))[:kk]]
            out_q.append(np.full(len(sel), qid[i]))
            out_c.append(cid[sel])
            out_s.append(row[sel])
    return {"query_id": np.concatenate(out_q), "neighbor_id": np.concatenate(out_c), "score": np.concatenate(out_s)}


def _rank(cands: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("neighbor_id"))
    return (cands.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "neighbor_id", "score"))


def exact_top_k(vecs: DataFrame, k: int = 5, id_col: str = "vec_id", vec_col: str = "embedding",
                block_rows: int = 16384) -> DataFrame:
    """For each usable vector, its k most cosine-similar other vectors (ties: smaller id)."""
    v = usable_vectors(vecs, id_col, vec_col)
    n = v.count()
    blocks = max(1, math.ceil(n / block_rows))
    blk = F.pmod(F.xxhash64("id"), F.lit(blocks))
    q = v.select(blk.alias("qb"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("cb"), "id", "v")
    c = v.select(blk.alias("cb"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("qb"),
                 F.col("id").alias("cid"), F.col("v").alias("cv"))
    cands = q.groupBy("qb", "cb").cogroup(c.groupBy("qb", "cb")).applyInPandas(_local_topk(k), RESULT_SCHEMA)
    return _rank(cands, k)


# ---------------------------------------------------------------------------
# Approximate search
# ---------------------------------------------------------------------------

def _kmeans(v: DataFrame, clusters: int, iterations: int, seed: int, n: int,
            max_train: int = 200_000) -> np.ndarray:
    """Spherical k-means trained on a sample of at most about ``max_train`` vectors.

    Each step assigns on the executors with the centroids broadcast (clusters x
    dim floats) and averages with a grouped aggregate.
    """
    spark = v.sparkSession
    if n > max_train:
        v = v.sample(fraction=max_train / n, seed=seed)
    init = v.orderBy(F.xxhash64(F.col("id"), F.lit(seed))).limit(clusters).select("v").collect()
    cent = np.array([r["v"] for r in init], dtype=np.float64)
    cent /= np.linalg.norm(cent, axis=1, keepdims=True)
    for _ in range(iterations):
        bc = spark.sparkContext.broadcast(cent)
        assigned = v.select("v", _nearest(bc, 1)(F.col("v"))[0].alias("c"))
        dim = cent.shape[1]
        sums = assigned.groupBy("c").agg(
            *[F.sum(F.col("v")[j]).alias(f"s{j}") for j in range(dim)]).collect()
        new = cent.copy()
        for r in sums:
            vec = np.array([r[f"s{j}"] for j in range(dim)], dtype=np.float64)
            nrm = np.linalg.norm(vec)
            if nrm > 0:
                new[int(r["c"])] = vec / nrm
        cent = new
        bc.unpersist()
    return cent


def _nearest(bc, p: int):
    @F.pandas_udf("array<int>")
    def nearest(s: pd.Series) -> pd.Series:
        if len(s) == 0:
            return pd.Series([], dtype=object)
        x = np.stack(s.to_numpy()).astype(np.float64)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        order = []
        for start in range(0, len(x), 512):     # a few MB of scores at once, not a batch's
            idx = np.argsort(-(x[start:start + 512] @ bc.value.T), axis=1)[:, :p]
            order += list(idx.astype(np.int32))
        return pd.Series(order)
    return nearest


def _calibrate(home: DataFrame, ranked: DataFrame, k: int, clusters: int, target_recall: float,
               sample_queries: int, seed: int) -> int:
    """Smallest nprobe whose recall on held-out sample queries reaches the target.

    The sample (bounded by ``sample_queries``) is broadcast; executors score it
    against their vectors and return, per sample query and probe rank of the
    vector's cluster, only the k best - so the driver receives at most
    sample x clusters x k rows, whatever the data size.
    """
    spark = home.sparkSession
    sample = ranked.orderBy(F.xxhash64(F.col("id"), F.lit(seed + 1))).limit(sample_queries).collect()
    if not sample:
        return clusters
    qid = np.array([r["id"] for r in sample], dtype=np.int64)
    qv = np.stack([np.asarray(r["v"], dtype=np.float64) for r in sample])
    qv /= np.linalg.norm(qv, axis=1, keepdims=True)
    # rank_of[i, c] = position of cluster c in query i's probe order
    rank_of = np.zeros((len(sample), clusters), dtype=np.int32)
    for i, r in enumerate(sample):
        rank_of[i, np.asarray(r["order"], dtype=np.int64)] = np.arange(clusters, dtype=np.int32)
    bq = spark.sparkContext.broadcast((qid, qv, rank_of))

    def per_partition(batches):
        qid_, qv_, rank_ = bq.value
        for pdf in batches:
            if pdf.empty:
                continue
            ids = pdf["id"].to_numpy(dtype=np.int64)
            x = np.stack(pdf["v"].to_numpy()).astype(np.float64)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            cl = pdf["c"].to_numpy(dtype=np.int64)
            sc = qv_ @ x.T
            rows = []
            for i in range(len(qid_)):
                ok = ids != qid_[i]
                rk = rank_[i, cl]
                for r in np.unique(rk[ok]):
                    sel = np.nonzero(ok & (rk == r))[0]
                    top = sel[np.lexsort((ids[sel], -sc[i, sel]))[:k]]
                    rows.append(pd.DataFrame({"q": qid_[i], "r": int(r), "id": ids[top], "score": sc[i, top]}))
            if rows:
                yield pd.concat(rows)

    parts = home.select("id", "v", "c").mapInPandas(per_partition, "q long, r int, id long, score double")
    w = Window.partitionBy("q", "r").orderBy(F.desc("score"), F.asc("id"))
    best = parts.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= k).toPandas()
    bq.unpersist()
    if best.empty:
        return clusters
    for p in range(1, clusters + 1):
        hits = total = 0
        for _, g in best.groupby("q"):
            exact = g.sort_values(["score", "id"], ascending=[False, True]).head(k)
            probed = g[g["r"] < p].sort_values(["score", "id"], ascending=[False, True]).head(k)
            hits += len(set(exact["id"]) & set(probed["id"]))
            total += len(exact)
        if total == 0 or hits / total >= target_recall:
            return p
    return clusters


def approx_top_k(vecs: DataFrame, k: int = 5, id_col: str = "vec_id", vec_col: str = "embedding",
                 target_recall: float = 0.95, sample_queries: int = 200, max_clusters: int = 1024,
                 iterations: int = 3, seed: int = 7, block_rows: int = 16384) -> DataFrame:
    """Approximate k nearest neighbours (same columns and ties as :func:`exact_top_k`).

    Vectors are clustered into about sqrt(n) clusters (at most ``max_clusters``);
    a query is scored against the members of its ``nprobe`` nearest clusters.
    ``nprobe`` is the smallest value whose recall on ``sample_queries`` held-out
    queries reaches ``target_recall``.
    """
    v = usable_vectors(vecs, id_col, vec_col)
    n = v.count()
    clusters = max(1, min(max_clusters, int(math.sqrt(max(n, 1)))))
    cent = _kmeans(v, clusters, iterations, seed, n)
    spark = v.sparkSession
    bc = spark.sparkContext.broadcast(cent)
    ranked = v.select("id", "v", _nearest(bc, clusters)(F.col("v")).alias("order"))
    home = ranked.select("id", "v", F.col("order")[0].alias("c"))

    nprobe = _calibrate(home, ranked, k, clusters, target_recall, sample_queries, seed)
    # Split large clusters into member blocks of at most block_rows, and the
    # queries probing a cluster into query blocks, so that no group holds a hot
    # cluster whole. Cluster sizes are one small aggregate (clusters rows).
    sizes = {int(r["c"]): int(r["count"]) for r in home.groupBy("c").count().collect()}
    mblocks = F.create_map(*[x for c, m in sizes.items()
                             for x in (F.lit(c), F.lit(max(1, math.ceil(m / block_rows))))])
    qsplit = max(1, math.ceil(n * nprobe / max(clusters, 1) / block_rows))
    members = home.select(F.col("id").alias("cid"), F.col("v").alias("cv"), "c",
                          F.pmod(F.xxhash64("id"), mblocks[F.col("c")]).alias("mb"))
    members = members.select("cid", "cv", "c", "mb",
                             F.explode(F.sequence(F.lit(0).cast("long"), F.lit(qsplit - 1).cast("long"))).alias("qb"))
    # every query probes at least nprobe clusters, and more until they hold k
    # other vectors, so each query returns min(k, others) neighbours
    size_arr = "array(" + ", ".join(str(sizes.get(c, 0)) for c in range(clusters)) + ")"
    probes = F.expr(
        f"greatest({nprobe}, aggregate(order, named_struct('n', 0L, 'p', 0), "
        f"(acc, c) -> CASE WHEN acc.n >= {k + 1} THEN acc "
        f"ELSE named_struct('n', acc.n + element_at({size_arr}, c + 1), 'p', acc.p + 1) END).p)")
    queries = ranked.select("id", "v", F.explode(F.slice("order", F.lit(1), probes)).alias("c"))
    queries = queries.select("id", "v", "c", F.pmod(F.xxhash64("id"), F.lit(qsplit)).alias("qb"),
                             F.explode(F.sequence(F.lit(0).cast("long"), (mblocks[F.col("c")] - 1).cast("long"))).alias("mb"))
    keys = ["c", "mb", "qb"]
    cands = queries.groupBy(*keys).cogroup(members.groupBy(*keys)).applyInPandas(
        lambda a, b: _local_topk(k)(a[["id", "v"]], b[["cid", "cv"]]), RESULT_SCHEMA)
    return _rank(cands, k)


def cross_top_k(queries: DataFrame, candidates: DataFrame, k: int = 5, block_rows: int = 16384) -> DataFrame:
    """For each query vector ``(id, v)``, the k most similar candidates ``(cid, cv)`` by cosine.

    Zero and NULL vectors take no part. Both sides are cut into blocks and every
    query block is scored against every candidate block in a co-grouped step;
    each group returns at most k rows per query.
    """
    q = queries.where(F.col("v").isNotNull() & (l2_norm(F.col("v")) > 0))
    c = candidates.where(F.col("cv").isNotNull() & (l2_norm(F.col("cv")) > 0))
    nq, nc = q.count(), c.count()
    qb = max(1, math.ceil(nq / block_rows))
    cb = max(1, math.ceil(nc / block_rows))
    qx = q.select(F.pmod(F.xxhash64("id"), F.lit(qb)).alias("qb"),
                  F.explode(F.sequence(F.lit(0).cast("long"), F.lit(cb - 1).cast("long"))).alias("cb"), "id", "v")
    cx = c.select(F.pmod(F.xxhash64("cid"), F.lit(cb)).alias("cb"),
                  F.explode(F.sequence(F.lit(0).cast("long"), F.lit(qb - 1).cast("long"))).alias("qb"), "cid", "cv")
    cands = qx.groupBy("qb", "cb").cogroup(cx.groupBy("qb", "cb")).applyInArrow(_local_topk_arrow(k), RESULT_SCHEMA)
    return _rank(cands, k)
