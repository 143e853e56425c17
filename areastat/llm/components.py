"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastat.sources.storage import checkpointed


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node; ``root`` is its component's smallest node.

    ``links`` has two columns of one type, in any direction, repeats allowed. Every
    step joins nodes to the smallest neighbour found so far, so a node with many
    links is aggregated before the shuffle and never gathered. The number of steps
    grows with the logarithm of the longest chain.
    """
    a, b = links.columns
    edges = (links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
             .where("a <> b").distinct())
    edges, mark = _step(edges)
    while True:
        new, new_mark = _step(_small_star(_large_star(edges)))
        if new_mark == mark:
            break
        edges, mark = new, new_mark
    roots = edges.select("b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        roots.select(F.col("b").alias("node"), F.col("b").alias("root")))


def _step(edges: DataFrame) -> tuple[DataFrame, tuple]:
    edges = checkpointed(edges)
    return edges, tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    near = edges.join(least, "a")
    return (near.select("a", F.col("m").alias("b"))
            .union(near.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct())
