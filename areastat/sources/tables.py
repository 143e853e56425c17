"""Reading the input tables by name from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Measure tables of the survey dataset, by geographic level, with the name each
# table has in the dataset catalog.
MEASURE_TABLES = {
    "state": ("state_measures", "state_2021_1yr"),
    "county": ("county_measures", "county_2020_5yr"),
    "tract": ("tract_measures", "censustract_2020_5yr"),
    "zcta": ("zcta_measures", "zcta_2020_5yr"),
}

# Shape layers by level: (table, key column, state column, shape column).
LAYERS = {
    "state": ("state_layer", "state_fips", "state_fips", "geometry"),
    "county": ("county_layer", "geo_id", "state_fips", "county_geom"),
    "tract": ("tract_layer", "geo_id", "state_fips", "tract_geom"),
    "zcta": ("zcta_layer", "zip_code", "state_fips_code", "zip_code_geom"),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table, e.g. ``read_table(spark, d, "tract_layer")``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_measures(spark: SparkSession, data_dir: str, level: str) -> DataFrame:
    return read_table(spark, data_dir, MEASURE_TABLES[level][0])


def read_layer(spark: SparkSession, data_dir: str, level: str) -> DataFrame:
    return read_table(spark, data_dir, LAYERS[level][0])


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster before CPU-heavy per-row work, when needed.

    A table stored as a few large row groups is scanned by a few tasks; parsing
    shapes or documents in those tasks would leave most cores idle. When the
    scan yields fewer partitions than the default parallelism, rows are
    redistributed round-robin; on large inputs the scan is already wide and
    this is a no-op. Streams are left as they are.
    """
    if df.isStreaming:
        return df
    n = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < n:
        return df.repartition(n)
    return df
