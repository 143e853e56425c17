"""Uploaded documents: every valid JSON is read, features one by one, and problems are named. The documents are made up."""

import json

import pytest
from areastat.operators import tagging
from areastat.plans import boundaries as PB
from areastat.plans import extracts as X
from areastat.sources import boundaries as B

RING = [[0, 0, 5], [0, 1, 5], [1, 1, 5], [0, 0, 5]]


def shape(ring=RING):
    return {"type": "Polygon", "coordinates": [ring]}


def documents(spark, **docs):
    return spark.createDataFrame([(k, f"up/{k}.geojson", v) for k, v in docs.items()], "boundary_id string, path string, geojson string")


def test_all_valid_json_is_read(spark):
    feature = '{"type": "Feature", "properties": {"a": 1.50, "a": 1e5, "b": NaN}, "geometry": %s}' % json.dumps(shape())
    files = documents(spark, twice=feature, cut=feature[:-1], number="12", more=feature + "x")
    rows = {r["boundary_id"]: r for r in B.read_boundaries(files).collect()}
    assert rows["twice"]["error"] is None and rows["twice"]["polygons"][0][0] == [[0, 0], [0, 1], [1, 1], [0, 0]]
    assert [rows[k]["error"] for k in ("cut", "number", "more")] == ["invalid_json", "unsupported_type", "invalid_json"]
    text = {r["boundary_id"]: r["raw_text"] for r in B.property_text(files).collect()}
    assert text == {"twice": "1e5 NaN", "cut": None, "number": "", "more": None}


def test_features_keep_their_place(spark):
    features = [{"type": "Feature", "properties": {"name": n}, "geometry": g} for n, g in (("x", shape()), (7, None), ("x", shape()))]
    files = documents(spark, three=json.dumps({"type": "FeatureCollection", "features": features}), bare=json.dumps(shape()),
                      none='{"type": "FeatureCollection", "features": []}', bad="{")
    rows = sorted(tuple(r)[:4] for r in B.read_features(files).collect())
    assert rows == [("bare", 1, None, "Polygon"), ("three", 1, "x", "Polygon"), ("three", 2, None, None), ("three", 3, "x", "Polygon")]


def test_first_feature_has_the_boundarys_totals(spark, sf001):
    first = {r["boundary_id"]: r for r in X.feature_profiles(spark, sf001).where("feature_pos = 1").collect()}
    totals = X.boundary_aggregates(spark, sf001).collect()
    assert totals
    for r in totals:
        own = first[r["boundary_id"]]
        assert all(own[c] == r[c] for c in ("n_areas", "total_pop_sum", "black_pop_sum", "black_share_pct"))


def test_problems_are_named_in_order(spark):
    crs = {"crs": {"type": "name", "properties": {"name": "EPSG:3857"}}}
    docs = {"good": shape() | {}, "open": shape(RING[:3]), "metres": shape([[9e6, 0], [9e6, 9], [8e6, 9], [9e6, 0]]), "named": shape() | crs}
    files = documents(spark, **{k: json.dumps(v) for k, v in docs.items()}, empty=None, ohio=json.dumps(
        {"type": "Feature", "properties": {"state": "Ohio"}, "geometry": shape()}))
    rows = {r["boundary_id"]: (r["ok"], r["problems"]) for r in PB.boundary_problems(files).collect()}
    assert rows == {"good": (True, ["no_state"]), "open": (False, ["open_ring", "no_state"]), "ohio": (True, []),
                    "metres": (False, ["not_lonlat", "no_state"]), "named": (False, ["not_lonlat", "no_state"]),
                    "empty": (False, ["empty", "no_state"])}


def test_literal_state_rules(spark):
    def doc(**properties):
        return json.dumps({"type": "Feature", "properties": properties, "geometry": shape([[-100, 30], [-99, 30], [-99, 31], [-100, 30]])})
    files = documents(spark, area1=doc(city="Philadelphia, PA"), manhattan_geometry_ex=doc(x="y"), xyz=doc(x="q"), bad="{")
    rows = {r["boundary_id"]: (r["state"], r["method"]) for r in tagging.detect_boundary_state_literal(files).collect()}
    assert rows == {"area1": ("iowa", "properties"), "manhattan_geometry_ex": ("maine", "filename"), "xyz": ("texas", "centroid"),
                    "bad": (None, None)}


def test_metres_and_back(spark, sf001):
    metres = PB.boundaries_to_metres(spark, sf001)
    back = PB.reproject(metres.where("error IS NULL").selectExpr("boundary_id", "polygons", "'EPSG:3857' AS crs"))
    first = {r["boundary_id"]: r for r in PB.reproject_boundaries(spark, sf001).where("error IS NULL").collect()}
    rows = back.collect()
    assert rows
    for r in rows:
        for a, b in zip(r["polygons"][0][0], first[r["boundary_id"]]["polygons"][0][0]):
            assert a == pytest.approx(b, abs=1e-9)
