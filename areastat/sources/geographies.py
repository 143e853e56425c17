"""Shape layers: counties, tracts, ZCTAs and states as one keyed geography table.

Layer shapes are WKT text. For joins the text is kept as it is and only its
bounding box is computed natively (from the coordinate pairs), so the wide text
is never re-encoded; the exact test parses it on the executors. The ingest job
also parses every shape into the polygons array and writes the unified table
partitioned by level and state, so later reads prune to what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions import geometry as G
from ..operators.spatial import bbox_of_numbers, wkt_numbers
from .tables import LAYERS, read_layer, spread


def layer_shapes(layer: DataFrame, level: str, key_alias: str = "geo_id", geom_alias: str = "wkt") -> DataFrame:
    """Key, state, WKT and bounding box of a layer; rows with NULL shapes are kept."""
    _, key, state, geom = LAYERS[level]
    # the number array is computed once per row, then read four times
    nums = spread(layer).select(
        F.col(key).alias(key_alias), F.col(state).alias("state_fips"), F.col(geom).alias(geom_alias),
        wkt_numbers(F.col(geom)).alias("_nums"),
    )
    nums = G.computed_once(nums, nums.columns)
    xmin, ymin, xmax, ymax = bbox_of_numbers(F.col("_nums"))
    out = nums.select(key_alias, "state_fips", geom_alias,
                      xmin.alias("xmin"), ymin.alias("ymin"), xmax.alias("xmax"), ymax.alias("ymax"))
    return G.computed_once(out, out.columns)


def read_geographies(spark: SparkSession, data_dir: str, levels=("county", "tract", "zcta")) -> DataFrame:
    """One geography table: level, geo_id, state_fips, wkt, polygons and bounding box.

    Every input row is kept, repeats included; NULL or unparsable shapes give
    NULL polygons and bounds.
    """
    parts = []
    for level in levels:
        _, key, state, geom = LAYERS[level]
        layer = read_layer(spark, data_dir, level)
        parts.append(layer.select(
            F.lit(level).alias("level"), F.col(key).alias("geo_id"),
            F.col(state).alias("state_fips"), F.col(geom).alias("wkt"),
        ))
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    df = df.withColumn("polygons", G.wkt_to_polygons(F.col("wkt")))
    return G.with_bbox(df, "polygons")


def write_geographies(geos: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the unified geography table partitioned by level and state_fips.

    Rows are dealt by ranges of state and key, so a large state is written by several tasks.
    """
    (geos.repartitionByRange("level", "state_fips", "geo_id")
     .write.mode(mode).partitionBy("level", "state_fips").parquet(path))


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read a table partitioned by ``state_fips``, which stays text: '06' is not the number 6."""
    found = spark.read.parquet(path).schema
    text = StructType([StructField(f.name, StringType()) if f.name == "state_fips" else f for f in found])
    return spark.read.schema(text).parquet(path)


def read_national_layer(spark: SparkSession, path: str, state_fips: str | None = None) -> DataFrame:
    """Read a state-partitioned layer; a state filter prunes to that state's files."""
    df = read_partitioned(spark, path)
    if state_fips is not None:
        df = df.where(F.col("state_fips") == state_fips)
    return df


def shapes_from_geographies(spark: SparkSession, geographies: str, level: str) -> DataFrame:
    """Layer shapes of one level from a geography table written by :func:`write_geographies`.

    The level filter prunes to that level's partition, and the bounding boxes
    are read as stored, so a spatial job does not rescan the shape text.
    """
    df = read_partitioned(spark, geographies).where(F.col("level") == level)
    return df.select("geo_id", "state_fips", "wkt", "xmin", "ymin", "xmax", "ymax")


def layer_source(spark: SparkSession, data_dir: str, level: str, geographies: str | None = None) -> DataFrame:
    """Shapes of a level with boxes: from an ingested geography table when given, else the raw layer."""
    if geographies is not None and level != "state":
        return shapes_from_geographies(spark, geographies, level)
    return layer_shapes(read_layer(spark, data_dir, level), level)
