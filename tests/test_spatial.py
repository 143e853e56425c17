"""The spatial join against brute force: every pair tested exactly, and hand-made edge cases."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from areastat.functions import geometry as G
from areastat.plans import extracts as X
from areastat.sources.boundaries import read_boundaries


def _boxes(spark, rows, key):
    """Squares ``(key, x, y, side)`` as WKT with their boxes."""
    square = "POLYGON(({0} {1}, {2} {1}, {2} {3}, {0} {3}, {0} {1}))"
    return spark.createDataFrame(
        [(k, square.format(x, y, x + n, y + n), float(x), float(y), float(x + n), float(y + n)) for k, x, y, n in rows],
        f"{key} long, {key}_wkt string, xmin double, ymin double, xmax double, ymax double")


@pytest.mark.parametrize("size", ["sf01", "odd"])
def test_boundary_extract_multiplies_repeats(spark, size, request):
    data_dir = request.getfixturevalue(size)
    rows = X.boundary_extract(spark, data_dir)
    pairs = rows.groupBy("boundary_id", "geo_id").count()
    layer = spark.read.parquet(f"{data_dir}/tract_layer.parquet").groupBy("geo_id").agg(F.count("*").alias("nl"))
    meas = spark.read.parquet(f"{data_dir}/tract_measures.parquet").groupBy("geo_id").agg(F.count("*").alias("nm"))
    both = pairs.join(layer, "geo_id").join(meas, "geo_id")
    assert both.where(F.col("count") != F.col("nl") * F.col("nm")).count() == 0
    if size == "odd":
        assert both.where("nl > 1").count() > 0
    assert dict(zip(rows.columns, [f.dataType.simpleString() for f in rows.schema.fields]))["black_pop"] == "bigint"


def test_wkt_round_trip(spark):
    wkts = ["POLYGON((0 0, 1.5 0, 1.5 1e-4, 0 0))",
            "MULTIPOLYGON(((-123.999243 25.000757, -123.9 25.1, -123.8 25.0, -123.999243 25.000757)),"
            " ((1 1, 2 1, 2 2, 1 1), (1.2 1.1, 1.8 1.1, 1.8 1.2, 1.2 1.1)))"]
    df = spark.createDataFrame([(w,) for w in wkts], "wkt string")
    p = df.select(G.wkt_to_polygons(F.col("wkt")).alias("p"))
    back = p.select("p", G.wkt_to_polygons(G.polygons_to_wkt(F.col("p"))).alias("q")).collect()
    for r in back:
        assert r["p"] == r["q"]
        assert r["p"] is not None


def test_centroid_moves_with_translation(spark):
    sq = [[[[0.0, 0.0], [4.0, 0.0], [4.0, 2.0], [0.0, 2.0], [0.0, 0.0]],
           [[1.0, 0.5], [1.0, 1.5], [2.0, 1.5], [2.0, 0.5], [1.0, 0.5]]]]
    moved = [[[[x + 100.0, y - 50.0] for x, y in ring] for ring in poly] for poly in sq]
    df = spark.createDataFrame([(1, sq), (2, moved)], "id int, polygons array<array<array<array<double>>>>")
    area, cx, cy = G.area_centroid("polygons")
    r = {row["id"]: row for row in df.select("id", area.alias("a"), cx.alias("x"), cy.alias("y")).collect()}
    assert r[1]["a"] == pytest.approx(7.0)
    # outer centroid (2, 1) area 8 minus hole centroid (1.5, 1) area 1
    assert r[1]["x"] == pytest.approx((8 * 2 - 1 * 1.5) / 7)
    assert r[2]["x"] == pytest.approx(r[1]["x"] + 100.0)
    assert r[2]["y"] == pytest.approx(r[1]["y"] - 50.0)


def test_ingested_geographies_give_the_same_extract(spark, sf001):
    import tempfile
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/geos"
    X.read_geographies_job(spark, sf001, out)
    a = sorted(map(tuple, X.boundary_extract(spark, sf001).collect()), key=repr)
    b = sorted(map(tuple, X.boundary_extract(spark, sf001, geographies=out).collect()), key=repr)
    assert a == b and len(a) > 0
    fa = sorted(map(tuple, X.filter_boundary(spark, sf001).collect()))
    fb = sorted(map(tuple, X.filter_boundary(spark, sf001, geographies=out).collect()))
    assert fa == fb


def _shuffled(plan) -> int:
    """Bytes that the shuffles of an executed plan wrote, before compression."""
    name = plan.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        return _shuffled(plan.executedPlan())
    if name.endswith("QueryStageExec"):
        return _shuffled(plan.plan())
    children = plan.children()
    own = plan.metrics().apply("dataSize").value() if name == "ShuffleExchangeExec" else 0
    return own + sum(_shuffled(children.apply(i)) for i in range(children.size()))


def _circles(spark, key, n):
    """``n`` detailed circles around one place, with their boxes."""
    turn = np.linspace(0, 2 * np.pi, 200)
    rows = []
    for i in range(n):
        x, y = i / 1000 + np.cos(turn), np.sin(turn)
        wkt = "POLYGON((" + ", ".join(f"{a:.6f} {b:.6f}" for a, b in zip(x, y)) + "))"
        rows.append((i, wkt, float(x.min()), float(y.min()), float(x.max()), float(y.max())))
    return spark.createDataFrame(rows, f"{key} long, {key}_wkt string, xmin double, ymin double, xmax double, ymax double")
