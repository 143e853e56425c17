"""State tagging: golden cases on small documents built here (all content made up for the test)."""

import json

import pytest
from pyspark.sql import functions as F

from areastat.operators import tagging
from areastat.sources.boundaries import property_text, read_boundaries


def _fc(props_list, geom=None):
    geom = geom or {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}
    return json.dumps({"type": "FeatureCollection",
                       "features": [{"type": "Feature", "properties": p, "geometry": geom} for p in props_list]})


DOCS = [
    ("b1", "x/custom.geojson", _fc([{"name": "Custom Area", "state": "New York"}])),
    ("b2", "x/custom.geojson", _fc([{"name": "Philadelphia, PA"}])),
    ("b3", "x/custom.geojson", _fc([{"state": "West Virginia"}])),
    ("b4", "x/custom.geojson", _fc([{"name": "park in manhattan"}])),
    ("b5", "x/texas.geojson", _fc([{"name": "plain"}])),
    ("b6", "x/california.geojson", _fc([{"name": "plain"}])),
    ("b7", "x/manhattan_geometry_ex.geojson", _fc([{"name": "plain"}])),
    ("b8", "x/custom.geojson", _fc([{"borough": "Manhattan"}])),
    ("b9", "x/manhattan_geometry_ex.geojson", _fc([{"borough": "Manhattan"}])),
    # odd rows: truncated JSON, empty, bare geometry, BOM and white space, falsy values
    ("b10", "x/new-york.json", '{"type": "FeatureCollection", "features": [{"type": "Fea'),
    ("b11", "x/ohio.json", None),
    ("b12", "x/Kansas_zone.GeoJSON", json.dumps({"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [0, 1], [0, 0]]]})),
    ("b13", "x/a.json", "﻿  " + _fc([{"name": "", "n": 0, "ok": False, "v": None, "tags": ["a", "b"], "k": 2.5}])),
]

EXPECTED = {
    "b1": ("new york", "properties"), "b2": ("pennsylvania", "properties"), "b3": ("west virginia", "properties"),
    "b4": ("new york", "city"), "b5": ("texas", "filename"), "b6": ("california", "filename"), "b7": (None, None),
    "b8": ("new york", "city"), "b9": ("new york", "city"), "b10": (None, None), "b11": (None, None),
    "b12": ("kansas", "filename"), "b13": (None, None),
}


@pytest.fixture()
def files(spark):
    return spark.createDataFrame(DOCS, "boundary_id string, path string, geojson string")


def test_detect_boundary_state(files):
    got = {r["boundary_id"]: (r["state"], r["method"]) for r in tagging.detect_boundary_state(files).collect()}
    assert got == EXPECTED


def test_property_text_rendering(files):
    got = {r["boundary_id"]: (r["raw_text"], r["text"]) for r in property_text(files).collect()}
    assert got["b13"] == ("['a', 'b'] 2.5", "['a', 'b'] 2.5")
    assert got["b10"] == (None, None)
    assert got["b12"] == ("", "")
    assert got["b2"][0] == "Philadelphia, PA"


def test_read_boundaries_errors(files, spark):
    extra = spark.createDataFrame([
        ("c1", "p", '{"type": "FeatureCollection", "features": []}'),
        ("c2", "p", '{"type": "Feature", "properties": {}, "geometry": null}'),
        ("c3", "p", '{"type": "Point", "coordinates": [1, 2]}'),
        ("c4", "p", "   "),
    ], "boundary_id string, path string, geojson string")
    rows = {r["boundary_id"]: r for r in read_boundaries(files.unionByName(extra)).collect()}
    assert rows["b10"]["error"] == "invalid_json"
    assert rows["b11"]["error"] == "empty" and rows["c4"]["error"] == "empty"
    assert rows["c1"]["error"] == "no_features" and rows["c1"]["feature_count"] == 0
    assert rows["c2"]["error"] == "no_geometry"
    assert rows["c3"]["error"] == "unsupported_type"
    assert rows["b12"]["error"] is None and rows["b12"]["feature_count"] == 1
    assert rows["b13"]["error"] is None and rows["b13"]["xmax"] == 1.0
    assert rows["b1"]["polygons"] == [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]]


@pytest.mark.parametrize("query,state", [
    ("Show population by census tracts in Rhode Island", "rhode island"),
    ("income in washington dc", "district of columbia"),
    ("childcare in texas", "texas"),
    ("homes in West Virginia", "west virginia"),
    ("what is going on in indiana", "indiana"),
    ("nothing here", None),
])
def test_question_text_state(spark, query, state):
    df = spark.createDataFrame([(query,)], "query string")
    assert df.select(tagging.state_from_question_text(F.col("query"))).first()[0] == state


def test_properties_alone(files):
    got = {r["boundary_id"]: r["state"] for r in tagging.state_from_properties(property_text(files)).collect()}
    assert got["b4"] is None and got["b2"] == "pennsylvania" and got["b3"] == "west virginia"
    fn = {r["boundary_id"]: r["state"] for r in tagging.state_from_filename(files).collect()}
    assert fn["b7"] is None and fn["b5"] == "texas"
