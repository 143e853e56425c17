"""Mixing sources to target weights by systematic sampling.

Each source has a target number of words. A document's expected copies are its
source's target over its size. Summed up along the source from one random offset, a
document is taken once per whole number that the sum passes, so no document's copies differ
from their expectation by one. Documents stand in blocks ordered by size, which keeps the
words taken close to the target. Sums run per block first, so a source of any size is
spread over many tasks.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areastat.llm.storage import numbered, ranked, saved
from areastat.llm.words import word_counts
from areastat.sources.tables import read_table

WEIGHTS = (1, 2, 3)
_UNIT = 1 << 20         # copies are summed in whole parts of this size, so order doesn't matter


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its source's target and the words that the mix takes of it."""
    documents = read_table(spark, data_dir, "documents")
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").alias("key"), "source", "text")
    return mixed(rows).select(F.col("key").alias("doc_id"), "size", "source_size", "target",
                              (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken."""
    documents = numbered(documents, "documents")
    copies = mixed(documents.select("row", F.col("doc.doc_id").alias("key"), F.col("doc.source").alias("source"),
                                    F.col("doc.text").alias("text"))).where("copies > 0").select("row", "copies")
    return (documents.join(copies, "row").select("doc", F.explode(F.expr("sequence(1L, copies)")))
            .select("doc.*"))


def mixed(rows: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = 3, seed: int = 0,
          block: int = 50_000) -> DataFrame:
    """``copies`` of each row ``(row, key, source, text)``, with its ``size`` and its source's sizes and ``target``.

    Size is the number of words; null and empty texts have none. ``weights`` go to the
    sources in turn, by name, null last. The targets share the size of all rows by weight,
    and none exceeds ``most`` times its source. Rows with equal keys and sizes
    may swap their copies between runs, all others keep them.
    """
    sized = saved(rows.select("row", "key", "source", "text").mapInArrow(
        _sizes, "row long, key long, source string, size long"), "sizes")
    sources = _targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows")),
                       weights, most)
    same = F.col("source").eqNullSafe(F.col("_source"))
    placed = sized.join(sources.withColumnRenamed("source", "_source"), same).drop("_source").withColumns({
        "block": F.pmod(F.xxhash64("key"), F.ceil(F.col("rows") / block)),
        "each": F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") * _UNIT)).otherwise(0)})
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (placed.groupBy("source", "block").agg(F.sum("each").alias("sum"))
              .select(F.col("source").alias("_source"), F.col("block").alias("_block"),
                      F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("before")))
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(_UNIT))
    inside = Window.partitionBy("source", "block").orderBy("size", F.xxhash64("key", F.lit(seed)), "key", "row")
    passed = placed.withColumn("upto", F.sum("each").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    end = F.col("before") + F.col("upto") + offset
    return (passed.join(blocks, same & (F.col("block") == F.col("_block")))
            .withColumn("copies", _whole(end) - _whole(end - F.col("each")))
            .select("row", "key", "source", "size", "source_size", "target", "copies"))


def _whole(units: Column) -> Column:
    return F.floor(units / _UNIT)


def _targets(sources: DataFrame, weights: tuple[float, ...], most: int) -> DataFrame:
    """Water-filling: what some sources can't take is shared again by weight until none is above its limit."""
    name = [F.col("source").isNull(), F.col("source")]
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    sources = saved(ranked(sources, "sources", *name).withColumn("weight", weight.cast("double")), "weights")
    limit = F.col("source_size") * F.lit(float(most))
    level, full = 0.0, -1
    while True:
        is_full = limit <= F.col("weight") * level
        total, taken, open_weight, n = sources.agg(
            F.sum("source_size"), F.sum(F.when(is_full, limit).otherwise(0.0)),
            F.sum(F.when(is_full, 0.0).otherwise(F.col("weight"))), F.sum(is_full.cast("long"))).first()
        if not open_weight or n == full:
            break
        level, full = (total - taken) / open_weight, n
    return sources.withColumn("target", F.least(limit, F.col("weight") * level)).drop("weight", "rank")


def _sizes(batches):
    for batch in batches:
        row, key, source, text = batch.columns
        yield pa.RecordBatch.from_arrays([row, key, source, pa.array(word_counts(text))],
                                         ["row", "key", "source", "size"])
