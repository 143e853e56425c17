"""State codes and ZIP-range filters: golden cases on rows built here."""

from pyspark.sql import functions as F

from areastat.operators import filters


def test_zip_and_prefix_filters(spark):
    # made-up keys around Georgia's ranges, and keys that lost a leading zero
    keys = ["30001", "31999", "39901", "32000", "30000", "3999", "06001", "6001", "13001"]
    df = spark.createDataFrame([(k,) for k in keys], "geo_id string")
    ga = {r[0] for r in filters.state_areas(df, "zcta", " Georgia ").collect()}
    assert ga == {"30001", "31999", "39901"}
    ca = {r[0] for r in filters.state_areas(df, "tract", "california").collect()}
    assert ca == {"06001"}
    assert filters.state_areas(df, "county", "Atlantis").count() == 0
    ranges = spark.createDataFrame([("30001", "31999"), ("39901", "39901"), ("31000", "31999")], "lo string, hi string")
    semi = {r[0] for r in filters.zip_ranges_table_filter(df, ranges).collect()}
    assert semi == {"30001", "31999", "39901"}
    assert filters.zip_ranges_table_filter(df, ranges).where(F.col("geo_id") == "31999").count() == 1
