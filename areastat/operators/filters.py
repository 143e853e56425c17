"""Area filters that Spark pushes into the Parquet scan: state FIPS prefixes and ZIP ranges.

Keys are text where leading zeros matter and are never cast to numbers or
repaired: a key that lost its leading zero simply does not match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import gazetteer as gz


def fips_prefix(key: Column, fips: str) -> Column:
    """Keys of a state's counties or tracts: they start with its FIPS code."""
    return key.startswith(fips)


def zip_range_predicate(key: Column, ranges: list[tuple[str, str]]) -> Column:
    """Key, compared as text, inside any inclusive (lo, hi) range."""
    cond = None
    for lo, hi in ranges:
        c = (key == lo) if lo == hi else key.between(lo, hi)
        cond = c if cond is None else (cond | c)
    return cond if cond is not None else F.lit(False)


def state_predicate(key: Column, level: str, state_name: str) -> Column:
    """The documented state filter: ZIP ranges for ZCTAs, the FIPS prefix otherwise.

    An unknown state selects nothing.
    """
    if level == "zcta":
        ranges = gz.zip_ranges_of(state_name)
        return zip_range_predicate(key, ranges) if ranges else F.lit(False)
    fips = gz.fips_of(state_name)
    return fips_prefix(key, fips) if fips else F.lit(False)


def state_areas(measures: DataFrame, level: str, state_name: str, key: str = "geo_id") -> DataFrame:
    return measures.where(state_predicate(F.col(key), level, state_name))


def in_areas(measures: DataFrame, areas: DataFrame, key: str = "geo_id") -> DataFrame:
    """Measure rows whose key is one of the areas' keys; each row appears once."""
    return measures.join(areas.select(key), key, "left_semi")


def zip_ranges_table_filter(zctas: DataFrame, ranges: DataFrame, key: str = "geo_id") -> DataFrame:
    """ZCTA rows inside any inclusive (lo, hi) range of a table of ranges; each row appears once.

    Codes are five digits, compared as text. Ranges are cut where the first three digits change, so rows
    and pieces meet by an equal prefix, and the table of ranges may have any size.
    """
    prefixes = F.sequence(F.substring("lo", 1, 3).cast("int"), F.substring("hi", 1, 3).cast("int"))
    pieces = ranges.where("lo <= hi").select(F.col("lo").alias("_lo"), F.col("hi").alias("_hi"), F.explode(prefixes).alias("_p"))
    pieces = pieces.withColumn("_prefix", F.lpad(F.col("_p").cast("string"), 3, "0"))
    inside = (F.substring(key, 1, 3) == F.col("_prefix")) & F.col(key).between(F.col("_lo"), F.col("_hi"))
    return zctas.join(pieces, inside, "left_semi")
