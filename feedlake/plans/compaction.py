"""Rewriting an archive of one record per file into few large files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from feedlake.commits import exists
from feedlake.schemas import TOPIC_MESSAGES
from feedlake.session import job_dir, use_utc
from feedlake.sources.archive import record_files
from feedlake.sources.files import topic_path
from feedlake.tables import load

TARGET_BYTES = 128 * 1024 * 1024
_ORDER = ["partition", "offset", "file_path"]


def _chunks(records: DataFrame, target_bytes: int) -> DataFrame:
    """The new file of each record, as a number within its partition: (file_path, chunk).

    A chunk ends with the first record that reaches a multiple of ``target_bytes``. The
    running sums are taken within ranges of the sorted records and then moved on by the
    total of the ranges before, so that no task holds a whole partition. Values are not
    shuffled here, only their sizes.
    """
    spark = records.sparkSession
    path = job_dir(spark, "record-sizes")
    sizes = records.select(*_ORDER, F.coalesce(F.octet_length("value"), F.lit(0)).cast("long").alias("bytes"))
    # Stored, because range bounds are sampled anew each time that they are computed.
    sizes.repartitionByRange(*_ORDER).withColumn("range", F.spark_partition_id()).write.parquet(path)
    sizes = spark.read.parquet(path)
    before = lambda window: F.coalesce(F.sum("bytes").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = sizes.groupBy("partition", "range").agg(F.sum("bytes").alias("bytes"))
    totals = totals.select("partition", "range", before(Window.partitionBy("partition").orderBy("range")).alias("earlier"))
    running = sizes.withColumn("within", before(Window.partitionBy("partition", "range").orderBy("offset", "file_path")))
    return running.join(totals, ["partition", "range"]).select("file_path", F.floor((F.col("earlier") + F.col("within")) / target_bytes).alias("chunk"))


def compact_topic(messages: DataFrame, root: str, topic: str, target_bytes: int = TARGET_BYTES) -> None:
    """Add the records of one topic that ``root`` does not hold yet to its large files.

    They lie under ``<root>/topics/<topic>/partition=<n>/``, one file for each chunk. The
    original files stay, and only records not yet there are added. So a run that breaks off
    loses nothing, and the next one completes it without repeats.
    """
    spark, path = messages.sparkSession, topic_path(root, topic)
    records = record_files(messages).where(F.col("topic") == topic)
    # A run that broke off may have left files without a success marker; their records count.
    if exists(spark, f"{path}/partition=*"):
        records = records.join(spark.read.parquet(path).select("file_path"), "file_path", "left_anti")
    columns = [f.name for f in TOPIC_MESSAGES.fields if f.name != "topic"]
    (
        records.join(_chunks(records, target_bytes), "file_path").select(*columns, "chunk")
        .repartition("partition", "chunk").write.mode("append").partitionBy("partition", "chunk").parquet(path)
    )


def read_compacted(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """One topic of a compacted archive as messages, with the large file that holds each."""
    rows = spark.read.parquet(topic_path(root, topic)).withColumn("topic", F.lit(topic))
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TOPIC_MESSAGES.fields], F.col("_metadata.file_path").alias("compacted_file"))


def compact_archive(spark: SparkSession, tables_dir: str, out_root: str | None = None, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Rewrite the record files of every topic into files of about ``target_bytes`` of values, and return them.

    All columns stay as they are, values byte for byte, and ``file_path`` still names the
    original file. A file exceeds the target by one record at most.
    """
    use_utc(spark)
    root = out_root or job_dir(spark, "compacted-archive")
    messages = load(spark, tables_dir, "topic_messages")
    compacted = None
    for (topic,) in record_files(messages).select("topic").distinct().orderBy("topic").collect():
        compact_topic(messages, root, topic, target_bytes)
        part = read_compacted(spark, root, topic)
        compacted = part if compacted is None else compacted.unionByName(part)
    if compacted is None:
        return record_files(messages).withColumn("compacted_file", F.lit(None).cast("string"))
    return compacted
