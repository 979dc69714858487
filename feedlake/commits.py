"""Append-only table folders with a commit log, for replace-style writes without deletes.

A job that "replaces" a table, or a streaming micro-batch that may be
replayed, writes its output to a new folder under the table path and then
appends one row naming that folder to ``<path>/_commits``. Readers use only
committed folders: the latest one, or the latest per label (for example per
micro-batch id, so a replayed batch counts once). A write that fails before
its commit is never read, and nothing already written is ever deleted;
old folders can be pruned by a retention job.

Spark skips paths whose names start with ``_``, so the log is never read as
table data.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

_LOG = "_commits"
_LOG_SCHEMA = "label string, folder string, committed_at timestamp"


def _log_path(path: str) -> str:
    return f"{path.rstrip('/')}/{_LOG}"


def commit_write(df: DataFrame, path: str, label: str = "table", fmt: str = "parquet") -> str:
    """Write ``df`` to a new folder under ``path`` and commit it under ``label``; returns the folder."""
    folder = f"part-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    target = f"{path.rstrip('/')}/{folder}"
    df.write.mode("errorifexists").format(fmt).save(target)
    spark = df.sparkSession
    spark.createDataFrame([(label, folder)], "label string, folder string").select(
        "label", "folder", F.current_timestamp().alias("committed_at")
    ).coalesce(1).write.mode("append").parquet(_log_path(path))
    return target


def _log(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        log = spark.read.schema(_LOG_SCHEMA).parquet(_log_path(path))
        log.limit(1).count()
        return log
    except Exception as err:  # nothing committed yet
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


def exists(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder matches a path pattern."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return bool(path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path))


def committed_folders(spark: SparkSession, path: str, latest_only: bool = False) -> list[str]:
    """Committed folders: the latest commit per label, or only the latest commit overall.

    The log holds one small row per commit; the result is one folder name per
    label, collected to build the read.
    """
    log = _log(spark, path)
    if log is None:
        return []
    if latest_only:
        rows = log.orderBy(F.col("committed_at").desc(), F.col("folder").desc()).limit(1).collect()
    else:
        newest = Window.partitionBy("label").orderBy(F.col("committed_at").desc(), F.col("folder").desc())
        rows = log.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") == 1).collect()
    base = path.rstrip("/")
    return sorted(f"{base}/{r.folder}" for r in rows)


def read_committed(
    spark: SparkSession, path: str, schema: T.StructType | str | None = None, latest_only: bool = False,
    fmt: str = "parquet",
) -> DataFrame:
    """The table made of the committed folders (latest per label, or the latest commit)."""
    folders = committed_folders(spark, path, latest_only)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if not folders:
        if schema is None:
            raise FileNotFoundError(f"nothing committed under {path}")
        return spark.createDataFrame([], schema)
    return reader.load(folders)


def read_version(spark: SparkSession, path: str, schema: T.StructType | str, before: str | None = None) -> DataFrame:
    """The version with the largest label, or the largest one smaller than ``before``; empty if there is none."""
    log = _log(spark, path)
    if log is not None and before is not None:
        log = log.where(F.col("label") < before)
    newest = None if log is None else log.orderBy(F.col("label").desc(), F.col("committed_at").desc(), F.col("folder").desc()).first()
    if newest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/{newest.folder}")


def read_latest(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """The most recently committed version of a replace-style table."""
    return read_committed(spark, path, schema, latest_only=True)
