"""Cleaning rules and reply parsing on small rows built here (made up for the test)."""

from pyspark.sql import functions as F

from areastat.functions import cleaning as C
from areastat.plans import questions as Q


def test_cleaning_golden(spark):
    rows = [("01001", "12", 12.0, " 64993.5 "), ("01003", "12.0", float("nan"), "-999999999"),
            ("01005", "N/A", -666666666.0, "-5"), ("01007", "-666666666", 7.5, "1,234"),
            ("01009", None, None, "250000+"), ("01011", "", 3.0, "")]
    df = spark.createDataFrame(rows, "geo_id string, total_pop string, pop_density double, median_income string")
    out = C.clean_measures(df, ["total_pop", "pop_density", "median_income"], keep=("geo_id",))
    types = {f.name: f.dataType.simpleString() for f in out.schema.fields}
    assert types == {"geo_id": "string", "total_pop": "bigint", "pop_density": "double", "median_income": "double"}
    got = [tuple(r) for r in out.orderBy("geo_id").collect()]
    assert got == [("01001", 12, 12.0, 64993.5), ("01003", 12, None, None), ("01005", None, None, -5.0),
                   ("01007", None, 7.5, None), ("01009", None, None, None), ("01011", None, 3.0, None)]
    # cleaning twice changes nothing
    again = C.clean_measures(out, ["total_pop", "pop_density", "median_income"], keep=("geo_id",))
    assert [tuple(r) for r in again.orderBy("geo_id").collect()] == got


def test_variable_validation_and_routing(spark):
    info = spark.createDataFrame(
        [("county_2020_5yr", i + 1, c) for i, c in enumerate(
            ["geo_id", "do_date", "total_pop", "male_pop", "female_pop", "white_pop", "black_pop",
             "asian_pop", "hispanic_pop", "median_age", "median_income", "poverty"])],
        "table_name string, ordinal_position int, column_name string")
    cols = Q.table_columns(info)
    sel = spark.createDataFrame([(1, "ok", ["total_pop: people", "nope", " total_pop "]), (2, "ok", ["nope"]),
                                 (3, "no_json", None)],
                                "question_id long, parse_status string, selected_variables array<string>")
    routed = spark.createDataFrame([(1, "county_2020_5yr"), (2, "county_2020_5yr"), (3, "county_2020_5yr")],
                                   "question_id long, table_name string")
    got = {r["question_id"]: r for r in Q.check_variables(sel, routed, cols).collect()}
    assert got[1]["variables"] == ["total_pop", "total_pop"] and got[1]["rejected"] == ["nope"]
    assert got[1]["fallback"] == "none"
    assert got[2]["variables"] == ["do_date", "total_pop", "male_pop", "female_pop", "white_pop"]
    assert got[2]["fallback"] == "first_5"
    assert len(got[3]["variables"]) == 10 and got[3]["fallback"] == "first_10" and got[3]["rejected"] == []
    lv = spark.createDataFrame([("county",), ("tract",), ("zcta",), ("place",), ("County",), (None,)], "level string")
    assert [r[0] for r in lv.select(Q.table_for_level(F.col("level"))).collect()] == [
        "county_2020_5yr", "censustract_2020_5yr", "zcta_2020_5yr", "state_2021_1yr", "state_2021_1yr",
        "state_2021_1yr"]
