"""Answers as files and aggregates: the files read back and the sums equal the recorded answers."""

import glob
import json
import math
import os
import tempfile
from collections import defaultdict

from pyspark.sql import functions as F

from areastat.plans import extracts as X
from areastat.plans import questions as Q
from test_spatial import _shuffled


def collection(path):
    return json.loads("".join(open(f).read() for f in sorted(glob.glob(os.path.join(path, "part-*")))))


def test_files_read_back_equal_answers(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "answers")
    written = Q.write_answers(spark, sf001, out).collect()
    asked = {r["question_id"]: r for r in Q.first_deliveries(spark.read.parquet(f"{sf001}/questions.parquet")).collect()}
    assert sorted(r["question_id"] for r in written) == sorted(asked)
    shapes = X.read_layer(spark, sf001, "tract").groupBy("geo_id").count().collect()
    copies = {("tract", r["geo_id"]): r["count"] for r in shapes}
    for level, key in (("state", "state_fips"), ("county", "geo_id"), ("zcta", "zip_code")):
        copies |= {(level, r[0]): 1 for r in X.read_layer(spark, sf001, level).select(key).collect()}
    want = defaultdict(int)     # chosen values by question, area and variable
    for r in Q.chosen_measures(spark, sf001, Q.storage.checkpointed(Q.recorded_plan(spark, sf001))).collect():
        for name in set(r["variables"]):
            want[r["question_id"], r["geo_id"], name, r["_vals"].get(name)] += copies.get((r["level"], r["geo_id"]), 0)
    got = defaultdict(int)
    for row in written:
        doc = collection(row["path"])
        meta = doc["metadata"]
        assert meta["features_count"] == row["feature_count"] == len(doc["features"])
        assert meta["selected_variables"] == row["variables"] and meta["query"] == asked[row["question_id"]]["query"]
        assert Q.TABLE_LEVELS[row["table_name"]] == meta["geo_level"]
        for f in doc["features"]:
            assert list(f["properties"]) == ["geo_id", *row["variables"]]
            for name in row["variables"]:
                got[row["question_id"], f["properties"]["geo_id"], name, f["properties"][name]] += 1
    assert got == {k: n for k, n in want.items() if n}


def test_large_collections_span_files(spark):
    rows = spark.range(40_000).select(F.when(F.col("id") % 10 == 0, F.col("id") % 7).otherwise(F.lit(3)).alias("key"),
                                      F.to_json(F.struct("id")).alias("feature"))
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "large")
    requests = spark.createDataFrame([(k,) for k in range(9)], "key long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")      # as if the ranges were large
    try:
        written = X.write_collections(rows, requests, "key", lambda n: F.struct(n.alias("n")), out).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ids = {r["key"]: [f["id"] for f in collection(r["path"])["features"]] for r in written}
    assert sorted(i for own in ids.values() for i in own) == list(range(40_000)) and ids[8] == []
    parts = {os.path.basename(r["folder"]): r["parts"] for r in X.collection_parts(spark, out).collect()}
    assert len(parts["key=3"]) > 2 and len(parts) == 9


def test_aggregates_equal_plain_sums(spark, sf001):
    intents = {r["question_id"]: r["aggregation"] for r in Q.latest_intents(spark, sf001).collect()}
    plan = Q.storage.checkpointed(Q.recorded_plan(spark, sf001))
    rows = defaultdict(list)
    for r in Q.chosen_measures(spark, sf001, plan).collect():
        for name in set(r["variables"]):
            rows[r["question_id"], name].append((r["geo_id"], r["_vals"].get(name), r["_vals"]["total_pop"]))
    got = {(r["question_id"], r["variable"]): r for r in Q.answer_aggregates(spark, sf001).collect()}
    assert set(got) == {k for k in rows if intents.get(k[0]) in ("sum", "average", "percentage")}
    for key, row in got.items():
        values = [v for _, v, _ in rows[key] if v is not None]
        pairs = [(v, t) for _, v, t in rows[key] if v is not None and t is not None]
        total = sum(t for _, t in pairs)
        want = {"sum": sum(values) if values else None, "average": sum(values) / len(values) if values else None,
                "percentage": 100 * sum(v for v, _ in pairs) / total if total else None}[row["aggregation"]]
        assert row["areas"] == len({g for g, _, _ in rows[key]})
        assert (row["value"] is None) == (want is None) and (want is None or math.isclose(row["value"], want))
        if key[1] == "total_pop" and row["aggregation"] == "percentage":
            assert row["value"] in (None, 100.0)


def test_district_of_columbia_has_a_key(spark):
    keys = {r["state"]: r["fips"] for r in Q._state_keys_table(spark).collect()}
    assert keys["district of columbia"] == "11" and len(keys) == 51


def test_selection_requests(spark, sf001):
    rows = {r["question_id"]: r for r in Q.selection_requests(spark, sf001).collect()}
    kept = Q.validate_variables(spark, sf001).where("fallback = 'none'").collect()
    assert kept and all(set(r["variables"]) <= {c["name"] for c in rows[r["question_id"]]["columns"]} for r in kept)
    parsed = {r["question_id"]: r for r in Q.parsed_latest(spark, sf001).where("stage = 'intent'").collect()}
    for i, row in rows.items():
        assert row["topics"] == (parsed[i]["topics"] if i in parsed else ["demographics"])


def test_questions_about_the_same_areas_are_one_set(spark):
    from areastat.plans import questions

    rows = [(3, "county", "c", ["a", "b"], None, "texas"), (1, "county", "c", ["b", "d"], None, "texas"),
            (2, "county", "c", ["a"], "x", "texas"), (5, "county", "c", ["a"], "x", "ohio"), (4, "tract", "t", ["a"], None, None)]
    plan = spark.createDataFrame(
        rows, "question_id long, level string, table_name string, variables array<string>, boundary_id string, state string")
    sets, members = questions.area_sets(plan)
    assert {r["question_id"]: sorted(r["variables"]) for r in sets.collect()} == {1: ["a", "b", "d"], 2: ["a"], 4: ["a"]}
    assert dict(map(tuple, members.select("question_id", "_set").collect())) == {1: 1, 3: 1, 2: 2, 5: 2, 4: 4}


def test_answers_are_not_shuffled(spark, sf01):
    """Questions about one boundary are shuffled with its shape, not once for each area that it touches."""
    most = X.extract_measures(spark, sf01).groupBy("boundary_id").count().orderBy(F.desc("count")).first()
    assert most["count"] > 10
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        moved = []
        for n in (1, 2000):
            plan = spark.range(n).select(
                F.col("id").alias("question_id"), F.lit("tract").alias("level"), F.lit("t").alias("table_name"),
                F.array(F.lit("total_pop")).alias("variables"), F.lit(most["boundary_id"]).alias("boundary_id"),
                F.lit(None).cast("string").alias("state"))
            rows = Q.chosen_measures(spark, sf01, plan).select("question_id", "geo_id")
            assert len(rows.collect()) == n * most["count"]
            moved.append(_shuffled(rows._jdf.queryExecution().executedPlan()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert moved[1] - moved[0] < 2000 * 1000


def test_shapes_are_not_shuffled_for_each_answer(spark, sf01):
    """An area's shape joins its measures before questions do."""
    shapes = {r["geo_id"]: r["tract_geom"] for r in X.read_layer(spark, sf01, "tract").where("geo_id LIKE '06%'").collect()}
    assert len(shapes) > 10
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        moved = []
        for n in (1, 200):
            plan = spark.range(n).select(
                F.col("id").alias("question_id"), F.lit("tract").alias("level"), F.lit("t").alias("table_name"),
                F.array(F.lit("total_pop")).alias("variables"), F.lit(None).cast("string").alias("boundary_id"),
                F.lit("california").alias("state"))
            rows = Q.answer_long(spark, sf01, plan, shapes=True)
            found = rows.collect()
            assert len({(r["question_id"], r["geo_id"]) for r in found}) >= 10 * n
            assert all(r["geometry_wkt"] == shapes.get(r["geo_id"]) for r in found)
            moved.append(_shuffled(rows._jdf.queryExecution().executedPlan()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert moved[1] - moved[0] < 200 * 1000
