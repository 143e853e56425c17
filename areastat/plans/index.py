"""The semantic variable index: catalog entries with unit-length embeddings, saved as one table.

The index is saved as versioned Parquet folders ``<location>/v=<n>``. A version
counts only once Spark's committer has written its ``_SUCCESS`` marker, so a
save interrupted part-way is never read, and a refresh writes a new version
while the previous one stays readable. Readers take the highest complete
version.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.vectors import HashingEncoder, embed_column, normalize
from ..operators import topk
from ..sources import storage
from ..sources.tables import read_table
from .catalog import ENTRY_COLUMNS, entries_of

INDEX_COLUMNS = ENTRY_COLUMNS + ["embedding"]


def build_index(info: DataFrame, encoder_factory: Callable[[], object] = HashingEncoder,
                level: str | None = "county") -> DataFrame:
    """Catalog entries of ``level`` tables with unit-length embeddings of their search text."""
    e = entries_of(info, level)
    return e.withColumn("embedding", embed_column(F.col("search_text"), encoder_factory)).select(*INDEX_COLUMNS)


def _versions(spark: SparkSession, location: str) -> list[int]:
    out = []
    for name in storage.list_dirs(spark, location):
        if name.startswith("v="):
            try:
                out.append(int(name[2:]))
            except ValueError:
                pass
    return sorted(out)


def latest_complete(spark: SparkSession, location: str) -> str | None:
    """Path of the highest version that has its ``_SUCCESS`` marker, else None."""
    for v in reversed(_versions(spark, location)):
        path = f"{location.rstrip('/')}/v={v}"
        if storage.path_exists(spark, f"{path}/_SUCCESS"):
            return path
    return None


def save_version(spark: SparkSession, df: DataFrame, location: str) -> str:
    """Write ``df`` as the next version (after every existing one, complete or not)."""
    vs = _versions(spark, location)
    path = f"{location.rstrip('/')}/v={(vs[-1] + 1) if vs else 0}"
    df.write.mode("errorifexists").parquet(path)
    return path


def default_location(spark: SparkSession, data_dir: str) -> str:
    """Each data folder has an index of its own."""
    name = hashlib.sha256(storage.qualified(spark, data_dir).encode()).hexdigest()[:16]
    return f"{storage.shared_dir(spark)}/areastat/variable_index-{name}"


def index_store(spark: SparkSession, data_dir: str, location: str | None = None,
                encoder_factory: Callable[[], object] = HashingEncoder) -> DataFrame:
    """Return the saved index when a complete save exists, else build, save and return it."""
    location = location or default_location(spark, data_dir)
    path = latest_complete(spark, location)
    if path is None:
        path = save_version(spark, build_index(read_table(spark, data_dir, "info_columns"), encoder_factory), location)
    return spark.read.parquet(path).select(*INDEX_COLUMNS)


def build_variable_index(spark: SparkSession, data_dir: str, location: str | None = None,
                         encoder_factory: Callable[[], object] = HashingEncoder) -> DataFrame:
    """Build the index from the current catalog and save it as a new version."""
    location = location or storage.new_work_dir(spark, "variable_index")
    path = save_version(spark, build_index(read_table(spark, data_dir, "info_columns"), encoder_factory), location)
    return spark.read.parquet(path).select(*INDEX_COLUMNS)


def refresh_index(spark: SparkSession, info: DataFrame, location: str,
                  encoder_factory: Callable[[], object] = HashingEncoder) -> DataFrame:
    """Upsert the saved index to match the current catalog, by entry_id.

    Entries with unchanged entry_id and search_text keep their stored vector;
    new or changed entries are encoded (only those go through the encoder);
    entries gone from the catalog are dropped. The result is written as a new
    version, so the previous index stays readable until the refresh is complete,
    and a rerun after a stop simply writes the refresh again.
    """
    current = entries_of(info)
    prev_path = latest_complete(spark, location)
    if prev_path is None:
        merged = build_index(info, encoder_factory)
    else:
        old = spark.read.parquet(prev_path).select(
            "entry_id", F.col("search_text").alias("_old_text"), F.col("embedding").alias("_old_vec"))
        j = current.join(old, "entry_id", "left")
        same = F.col("_old_vec").isNotNull() & (F.col("_old_text") == F.col("search_text"))
        keep = j.where(same).withColumn("embedding", F.col("_old_vec"))
        fresh = j.where(~same).withColumn("embedding", embed_column(F.col("search_text"), encoder_factory))
        merged = keep.unionByName(fresh).select(*INDEX_COLUMNS)
    path = save_version(spark, merged, location)
    return spark.read.parquet(path).select(*INDEX_COLUMNS)


def refresh_variable_index(spark: SparkSession, data_dir: str, location: str | None = None,
                           encoder_factory: Callable[[], object] = HashingEncoder) -> DataFrame:
    """Bring the index saved for the earlier catalog, built first if there is none, up to the current catalog."""
    location = location or storage.new_work_dir(spark, "variable_index")
    if latest_complete(spark, location) is None:
        save_version(spark, build_index(read_table(spark, data_dir, "info_columns_before"), encoder_factory), location)
    return refresh_index(spark, read_table(spark, data_dir, "info_columns"), location, encoder_factory)


def normalize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding scaled to unit L2 length, with its norm."""
    e = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return normalize(e, "embedding").select("vec_id", "unit", "norm")


def semantic_top_k(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Exact 5 nearest neighbours by cosine similarity of every embedding."""
    return topk.exact_top_k(read_table(spark, data_dir, "embeddings"), k)


def semantic_top_k_approx(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Approximate 5 nearest neighbours with a calibrated recall of at least 95% on held-out queries."""
    return topk.approx_top_k(read_table(spark, data_dir, "embeddings"), k)


def embed_text(spark: SparkSession, data_dir: str,
               encoder_factory: Callable[[], object] = HashingEncoder) -> DataFrame:
    """Embeddings of catalog search text and question text, encoded in batches on the executors."""
    entries = entries_of(read_table(spark, data_dir, "info_columns")).select(
        F.lit("catalog").alias("source"), F.col("entry_id").alias("text_id"), F.col("search_text").alias("text"))
    qs = read_table(spark, data_dir, "questions").select("question_id", "query").distinct().select(
        F.lit("question").alias("source"), F.col("question_id").cast("string").alias("text_id"),
        F.col("query").alias("text"))
    texts = entries.unionByName(qs)
    return texts.withColumn("embedding", embed_column(F.col("text"), encoder_factory))


def search_variables_for_questions(spark: SparkSession, data_dir: str, k: int = 5,
                                   encoder_factory: Callable[[], object] = HashingEncoder,
                                   block_rows: int = 16384) -> DataFrame:
    """For each question, the k variable-index entries most similar to its text.

    Questions and index entries are cut into blocks and scored block against
    block (NumPy matrix products in a co-grouped step), keeping k per question
    per block; a final ranking per question merges them.
    """
    info = read_table(spark, data_dir, "info_columns")
    index = build_index(info, encoder_factory).where(F.col("type") == "column")
    from .questions import first_deliveries

    qs = first_deliveries(read_table(spark, data_dir, "questions")).select("question_id", "query")
    qv = qs.where(F.col("query").isNotNull()).select(
        F.col("question_id").alias("id"), embed_column(F.col("query"), encoder_factory).alias("v"))
    cands = index.select(F.xxhash64("entry_id").alias("cid"), F.col("embedding").alias("cv"), "entry_id")
    ranked = topk.cross_top_k(qv, cands.select("cid", "cv"), k, block_rows)
    names = cands.select(F.col("cid").alias("neighbor_id"), "entry_id")
    return ranked.join(names, "neighbor_id").select(
        F.col("query_id").alias("question_id"), "rank", "entry_id", "score")
