"""Where jobs write their own tables: under the session's shared checkpoint folder.

A cluster names a shared folder in ``spark.checkpoint.dir``; jobs that must
materialise a table (GeoJSON output, partitioned layers, the saved index, stream
state) write below it, each run in a fresh sub-folder. Nothing here ever uses a
machine-local temporary folder.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder (HDFS, S3, ...) "
            "where jobs may write their tables"
        )
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/areastat/{name}-{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its filesystem's scheme, for readers and writers outside Spark."""
    fs, p = _fs(spark, path)
    return re.sub("^file:/*", "file:///", p.makeQualified(fs.getUri(), fs.getWorkingDirectory()).toString())


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def checkpointed(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used for small intermediate tables that several branches of a job read, so
    they are computed once; a lost executor reads the checkpoint instead of
    recomputing. The folder is the session's ``spark.checkpoint.dir``.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)


def saved(df, name: str):
    """Write ``df`` as Parquet in a fresh shared folder and read it back, so several readers share one computation."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
