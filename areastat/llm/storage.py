"""Tables that one job writes and reads again, in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areastat.sources.storage import new_work_dir

_ROWS = 33      # monotonically_increasing_id() keeps the partition above this many bits


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage: several readers share one computation, a lost executor
    reads the files again, and the planner knows the table's size.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` saved as ``(row, doc)``: a number for each row, and the row as a struct.

    Decisions made per ``row`` join back to the right rows even where ids are null
    or repeated, and column names of ``df`` clash with nothing.
    """
    return saved(df.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), name)


def ranked(df: DataFrame, name: str, *order) -> DataFrame:
    """``df`` with ``rank``, each row's place from 0 in the whole order, without one task that reads all rows."""
    sorted_rows = saved(df.repartitionByRange(*order).sortWithinPartitions(*order)
                        .withColumn("_at", F.monotonically_increasing_id()), name)
    part = F.shiftright("_at", _ROWS)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (sorted_rows.groupBy(part.alias("_part")).count()      # one row per partition
             .select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")))
    return (sorted_rows.withColumn("_part", part).join(parts, "_part")
            .withColumn("rank", F.col("_before") + F.col("_at") - F.shiftleft("_part", _ROWS))
            .drop("_part", "_before", "_at"))
