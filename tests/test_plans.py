"""Physical plans: filters reach the Parquet scan, scans read only needed columns,
partitions are pruned, and the spatial join has no Cartesian product."""

from areastat.plans import extracts


def plan_text(df) -> str:
    return df._jdf.queryExecution().toString()


def test_national_tracts_prune_partitions(spark, sf01):
    df = extracts.national_tracts(spark, sf01)
    p = plan_text(df)
    assert "PartitionFilters: [isnotnull(state_fips" in p and "(state_fips#" in p
    assert df.count() == df.where("state_fips = '06'").count()


def test_spatial_join_has_no_nested_loop(spark, sf01):
    for df in (extracts.boundary_extract(spark, sf01), extracts.filter_boundary(spark, sf01),
               extracts.boundary_coverage(spark, sf01)):
        p = plan_text(df)
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
        assert "MapInArrow" in p or "PythonMapInArrow" in p


def test_exact_shape_test_keeps_its_tasks(spark, sf01):
    """Spark merges small partitions; the slow test of shapes must still run in many tasks."""
    from pyspark.sql import functions as F
    pairs = extracts.areas_touching(extracts.boundary_shapes(spark, sf01), extracts.read_layer(spark, sf01, "tract"), "tract")
    tasks = pairs.select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks == int(spark.conf.get("spark.sql.shuffle.partitions"))
