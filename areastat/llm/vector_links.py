"""Near-duplicate vectors by cosine, with binary codes of randomly rotated vectors.

The signs of a rotated unit vector are its code, kept with a correction factor: how well the
code points the vector's way. Code and factor give an unbiased estimate of the inner product
with any other vector, and a bound on its error. Vectors on the same side of every plane of a
group of random planes meet; a pair is left out when its estimate and bound stay below the limit, and all
others are computed exactly. All planes are drawn independently, so the chance to meet depends on the angle
alone, not on the vectors' length. There are enough groups for similar vectors to meet in
one at least, and a pair counts only in the first, so nothing is counted twice. Tasks
return counts and links to the smallest vector of each cluster they find, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.llm.components import components
from areastat.llm.storage import saved
from areastat.sources.tables import read_table

CELL = 1024             # vectors of one bucket that meet in one piece
_PAIRS = 1 << 18        # pairs computed at a time
_SURE = 4.0             # standard deviations that the bound allows


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's number of near-duplicates and its group; the smallest id of a group is kept."""
    found = near_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_vectors(vectors: DataFrame, key: str, vector: str, least: float = 0.9, missed: float = 0.02,
                 seed: int = 0) -> DataFrame:
    """``(key, n_links, component_id)`` per row; vectors link from a cosine of ``least`` on.

    Of pairs just at the limit, a share of ``missed`` isn't found; more similar ones are missed
    far less. Null, empty and zero vectors and those with null or non-finite numbers link with nothing, as
    do vectors of unequal length. Equal vectors are compared once. Rows without a key link with others, but
    their own component is null; rows that repeat a key share their component's.
    """
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector"))
    size = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    valid = (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x)) & (size > 0) & (size < math.inf)
    name = F.when(valid, F.xxhash64("vector"))
    rows = saved(rows.select("key", name.alias("id"), F.when(valid, F.col("vector")).alias("vector")), "vectors")
    own = rows.where("id IS NOT NULL").groupBy("id").agg(
        F.count("*").alias("copies"), F.min("key").alias("least"), F.first("vector").alias("vector"))
    own = saved(own, "distinct-vectors")
    n = max(2, own.count())
    bits = max(8, round(math.log2(n)) - 4)
    agree = 1 - math.acos(least) / math.pi          # for a plane and two vectors at the limit
    groups = math.ceil(math.log(missed) / math.log(1 - agree ** bits))

    coded = saved(own.drop("least").mapInArrow(
        lambda batches: _coded(batches, bits, groups, seed),
        f"id long, copies long, vector {dict(own.dtypes)['vector']}, factor double, code binary, buckets array<long>"), "codes")
    met = coded.select("id", "copies", "vector", "factor", "code", F.posexplode("buckets").alias("group", "bucket"))
    sizes = (met.groupBy("group", "bucket").agg(F.count("*").alias("size")).where("size > 1")
             .withColumn("cells", F.ceil(F.col("size") / CELL)))
    # A large bucket is dealt to cells, and every two cells of it meet.
    cell = F.pmod(F.xxhash64("id"), F.col("cells"))
    other = F.explode(F.expr("sequence(0L, cells - 1)"))
    dealt = (met.join(sizes, ["group", "bucket"]).withColumn("cell", cell).withColumn("other", other)
             .select("group", "bucket", F.least("cell", "other").alias("a"), F.greatest("cell", "other").alias("b"),
                     "cell", "id", "copies", "vector", "factor", "code"))
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    meeting = ["group", "bucket", "a", "b"]
    found = saved(dealt.repartition(tasks, *meeting).sortWithinPartitions(*meeting, "id").mapInArrow(
        lambda batches: _linked(batches, bits, least, seed), "id long, links long, root long"), "found")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    clusters = components(found.where("id <> root").select("id", "root").distinct())
    named = own.select("id", "copies", "least").join(
        clusters.select(F.col("node").alias("id"), F.col("root").alias("cluster")), "id", "left")
    named = named.withColumn("cluster", F.coalesce("cluster", "id"))
    smallest = named.groupBy("cluster").agg(F.min("least").alias("component"))
    each = (named.join(smallest, "cluster").join(links, "id", "left")
            .select("id", "component", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return rows.join(each, "id", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("key").isNotNull(), F.coalesce("component", "key")).alias("component_id"))


def _rotation(size: int, seed: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng([seed, size]).normal(size=(size, size)))[0]


def _buckets(x: np.ndarray, bits: int, groups: int, seed: int) -> np.ndarray:
    """Each vector's bucket in each group: its sides of the group's own ``bits`` planes."""
    size = x.shape[1]
    planes = np.random.default_rng([seed, size, 1])
    powers = 1 << np.arange(bits, dtype=np.int64)
    return np.stack([(x @ planes.normal(size=(size, bits)) > 0) @ powers for _ in range(groups)], 1) * 4096 + size % 4096


def _coded(batches: Iterator[pa.RecordBatch], bits: int, groups: int, seed: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.column(2)
        lengths = np.diff(column.offsets.to_numpy())
        for size in np.unique(lengths):
            at = np.flatnonzero(lengths == size)
            part = batch.take(pa.array(at))
            x = part.column(2).flatten().to_numpy().astype(float).reshape(len(at), size)
            turned = x @ _rotation(size, seed)
            turned /= np.linalg.norm(turned, axis=1, keepdims=True)
            sign = turned > 0
            factor = np.abs(turned).sum(1) / math.sqrt(size)     # inner product of vector and code
            buckets = _buckets(x, bits, groups, seed)
            packed = np.packbits(sign, axis=1)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), part.column(2), pa.array(factor),
                 pa.array([p.tobytes() for p in packed], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * groups, pa.int32()), pa.array(buckets.ravel()))],
                ["id", "copies", "vector", "factor", "code", "buckets"])


def _linked(batches: Iterator[pa.RecordBatch], bits: int, least: float, seed: int) -> Iterator[pa.RecordBatch]:
    """For each meeting: every vector's number of links (with copies) and the smallest vector it reaches there."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest else table
        keys = np.stack([table.column(c).to_numpy() for c in ("group", "bucket", "a", "b")])
        starts = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(0)])
        yield from _met(table.slice(0, starts[-1]), starts, bits, least, seed)
        rest = table.slice(starts[-1])      # the last meeting may go on
    if rest:
        yield from _met(rest, np.zeros(1, np.int64), bits, least, seed)


def _met(table: pa.Table, starts: np.ndarray, bits: int, least: float, seed: int) -> Iterator[pa.RecordBatch]:
    n = table.num_rows
    if not n:
        return
    table = table.combine_chunks()
    starts = starts[starts < n]
    column = lambda name: table.column(name).chunk(0)
    ids, copies, cell = (column(c).to_numpy() for c in ("id", "copies", "cell"))
    a, b, group = (column(c).to_numpy() for c in ("a", "b", "group"))
    lengths = np.diff(column("vector").offsets.to_numpy())
    links, root = np.zeros(n, np.int64), np.arange(n)
    pairs: list[np.ndarray] = [np.zeros((2, 0), np.int64)]
    for size in np.unique(lengths):
        own = np.flatnonzero(lengths == size)       # vectors of one length meet only each other
        x = table.take(pa.array(own)).column("vector").combine_chunks().flatten().to_numpy().astype(float).reshape(len(own), size)
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
        turned = x @ _rotation(size, seed)
        sign = turned > 0
        factor = column("factor").to_numpy()[own]
        spread = _SURE * np.sqrt((1 - np.minimum(factor, 1) ** 2) / factor ** 2 / max(1, size - 1))
        meeting = np.searchsorted(starts, own, "right")
        ends = np.searchsorted(meeting, meeting, "right")
        counts = ends - np.arange(len(own)) - 1     # later vectors of the same meeting
        total = np.r_[0, np.cumsum(counts)]
        buckets, known = np.zeros((len(own), int(group[own].max())), np.int64), np.zeros(len(own), bool)
        i = 0
        while i < len(own):
            j = max(i + 1, int(np.searchsorted(total, total[i] + _PAIRS, "right")) - 1)
            left = np.repeat(np.arange(i, j), counts[i:j])
            right = np.arange(total[i], total[j]) - total[left] + left + 1
            u, v = own[left], own[right]
            keep = (a[u] == b[u]) | (cell[u] != cell[v])        # two cells meet once; each meets itself on its own
            left, right = left[keep], right[keep]
            code = np.where(sign[left], 1, -1) / math.sqrt(size)
            guess = np.einsum("ij,ij->i", code, turned[right]) / factor[left]
            keep = guess + spread[left] >= least
            left, right = left[keep], right[keep]
            keep = np.einsum("ij,ij->i", x[left], x[right]) >= least
            left, right = left[keep], right[keep]
            new = np.zeros(len(own), bool)
            new[left] = new[right] = True
            new &= ~known
            if buckets.shape[1] and new.any():      # only linked vectors need their earlier groups
                buckets[new] = _buckets(x[new], bits, buckets.shape[1], seed)
                known |= new
            now, first = group[own[left]], np.ones(len(left), bool)
            for g in range(buckets.shape[1]):       # left to an earlier group if they meet there
                first &= (now <= g) | (buckets[left, g] != buckets[right, g])
            pairs.append(np.stack([own[left[first]], own[right[first]]]))
            i = j
    u, v = np.concatenate(pairs, 1)
    np.add.at(links, u, copies[v])
    np.add.at(links, v, copies[u])
    while True:     # the smallest row reached
        low = np.minimum(root[u], root[v])
        before = root.copy()
        np.minimum.at(root, u, low)
        np.minimum.at(root, v, low)
        root = root[root]
        if (root == before).all():
            break
    keep = links > 0
    yield pa.RecordBatch.from_arrays([pa.array(ids[keep]), pa.array(links[keep]), pa.array(ids[root[keep]])],
                                     ["id", "links", "root"])
