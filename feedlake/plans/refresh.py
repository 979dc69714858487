"""Daily refresh: read the topic archive, clean each entity, write clean tables.

Each refresh reads one topic's record files with the entity's declared
schema (no inference pass), writes the clean table with ``overwrite`` so a
rerun or a retry after a failure replaces the previous output instead of
adding to it, and writes the values that are not one JSON object to a
quarantine table with their file path and topic.

``merge_clean_pins`` keeps a clean pin table keyed by post id up to date
from newly archived records without a table format that supports MERGE:
each run writes a new version folder holding the merged table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedlake.operators.clean import CLEANERS, clean_pin
from feedlake.schemas import CLEAN_PIN_COLUMNS, RECORD_SCHEMAS
from feedlake.functions import is_json_object
from feedlake.commits import commit_write, committed_folders, read_committed, read_latest
from feedlake.session import job_dir, use_utc
from feedlake.sources import archive as A
from feedlake.sources.files import read_entities
from feedlake.tables import load

ENTITY_TABLES = {"pin": "clean_pin", "geo": "clean_geo", "user": "clean_user"}


def refresh_entity(messages: DataFrame, entity: str, out_root: str, prefix: str = A.DEFAULT_PREFIX) -> dict[str, int]:
    """Clean one entity's archived records into ``<out_root>/<table>`` and quarantine the rest.

    Returns the counts of record files read, rows written and rows quarantined.
    """
    topic = A.topic_name(entity, prefix)
    topic_rows = A.read_topic(messages, topic)
    parsed = A.parse_records(topic_rows, entity)
    fields = [f.name for f in RECORD_SCHEMAS[entity].fields]
    clean = CLEANERS[entity](A.rows_where(parsed, "is_record", fields))
    # The quarantine pass only needs to know which values are not one JSON object;
    # the key tokenizer answers that without building rows, and nothing is cached.
    bad = topic_rows.where(~is_json_object(F.col("value"))).select("file_path", "topic", "value")
    table = commit_write(clean, f"{out_root}/{ENTITY_TABLES[entity]}")
    quarantine = commit_write(bad, f"{out_root}/quarantine", label=entity)
    spark = messages.sparkSession
    written = spark.read.parquet(table).count()
    quarantined = spark.read.parquet(quarantine).count()
    return {"files_read": written + quarantined, "rows_written": written, "rows_quarantined": quarantined}


def _refresh_one(spark: SparkSession, tables_dir: str, entity: str, out_root: str | None) -> DataFrame:
    use_utc(spark)
    root = out_root or job_dir(spark, f"refresh-{entity}")
    refresh_entity(load(spark, tables_dir, "topic_messages"), entity, root)
    return read_clean_table(spark, root, entity)


def read_clean_table(spark: SparkSession, out_root: str, entity: str) -> DataFrame:
    """The current clean table of ``entity`` under ``out_root``."""
    return read_latest(spark, f"{out_root}/{ENTITY_TABLES[entity]}")


def read_quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest quarantined values of every entity under ``out_root``."""
    return read_committed(spark, f"{out_root}/quarantine")


def refresh_clean_pins(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Refresh the clean pin table (compatible cleaning) from the pin topic archive."""
    return _refresh_one(spark, tables_dir, "pin", out_root)


def refresh_clean_geo(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Refresh the clean geo table (coordinates array, UTC timestamps) from the geo topic archive."""
    return _refresh_one(spark, tables_dir, "geo", out_root)


def refresh_clean_users(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Refresh the clean user table (joined names, UTC join dates) from the user topic archive."""
    return _refresh_one(spark, tables_dir, "user", out_root)


def daily_refresh(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """The scheduled run: refresh all three clean tables and report counts per entity.

    Only the exact demo topics are read; any other topic (even one whose name
    contains an entity word) is ignored. Safe to retry: every output is
    replaced, never appended to.
    """
    use_utc(spark)
    root = out_root or job_dir(spark, "daily-refresh")
    messages = load(spark, tables_dir, "topic_messages")
    rows = [(entity, *refresh_entity(messages, entity, root).values()) for entity in A.ENTITIES]
    schema = "entity string, files_read bigint, rows_written bigint, rows_quarantined bigint"
    # Three small rows of counts; the report is written beside the tables it describes.
    return spark.read.parquet(commit_write(spark.createDataFrame(rows, schema), f"{root}/refresh_report"))


def refresh_from_files(
    spark: SparkSession, archive_root: str, out_root: str, topics=("demo.pin", "demo.geo", "demo.user"),
    partitions=None,
) -> DataFrame:
    """Refresh the clean tables from an archive stored as files (``topics/<topic>/partition=<n>/``).

    Each topic is read with its entity's declared schema (routed by the
    topic's final name segment); values that are not one JSON object go to the
    quarantine with their topic. Returns the counts per entity.
    """
    use_utc(spark)
    rows = []
    for entity, raw in read_entities(spark, archive_root, topics, partitions).items():
        fields = [f.name for f in RECORD_SCHEMAS[entity].fields]
        good = raw.where(~F.col("is_corrupt")).select(*fields)
        bad = raw.where("is_corrupt").select("file_path", F.lit(A.topic_name(entity)).alias("topic"), F.col("_corrupt_record").alias("value"))
        table = commit_write(CLEANERS[entity](good), f"{out_root}/{ENTITY_TABLES[entity]}")
        quarantine = commit_write(bad, f"{out_root}/quarantine", label=entity)
        written, quarantined = spark.read.parquet(table).count(), spark.read.parquet(quarantine).count()
        rows.append((entity, written + quarantined, written, quarantined))
    schema = "entity string, files_read bigint, rows_written bigint, rows_quarantined bigint"
    return spark.read.parquet(commit_write(spark.createDataFrame(rows, schema), f"{out_root}/refresh_report"))


# ---------------------------------------------------------------- merge by post id

MERGED_COLUMNS = [*CLEAN_PIN_COLUMNS, "last_arrival", "source_file"]


def merge_clean_pins(new_messages: DataFrame, target: str, prefix: str = A.DEFAULT_PREFIX) -> DataFrame:
    """Merge archived pin records into the clean pin table at ``target``, keyed by ``ind``.

    A new id is inserted; an existing id is replaced only by a record that
    arrived later (ties: the larger file path). No row is ever deleted, and
    merging the same input again leaves the table as it is. Each run writes
    a new version folder under ``target`` and then commits it (see
    ``feedlake.commits``); readers take the latest committed version.
    """
    spark = new_messages.sparkSession
    latest = A.first_records(new_messages, "pin", prefix, latest=True)
    incoming = clean_pin(latest, keep=[F.col("arrival_ts").alias("last_arrival"), F.col("file_path").alias("source_file")])
    current = _current(spark, target)
    if current is None:
        merged = incoming
    else:
        inc = incoming.select(*[F.col(c).alias(f"n_{c}") for c in MERGED_COLUMNS])
        joined = current.join(inc, current["ind"] == inc["n_ind"], "full_outer")
        newer = F.col("ind").isNull() | (
            F.col("n_ind").isNotNull()
            & (F.struct(F.col("n_last_arrival"), F.col("n_source_file")) > F.struct(F.col("last_arrival"), F.col("source_file")))
        )
        merged = joined.select(*[F.when(newer, F.col(f"n_{c}")).otherwise(F.col(c)).alias(c) for c in MERGED_COLUMNS])
    # A run that fails before its commit leaves the previous version current.
    commit_write(merged, target, label="merge")
    return read_merged(spark, target)


def _current(spark: SparkSession, target: str) -> DataFrame | None:
    folders = committed_folders(spark, target, latest_only=True)
    return spark.read.parquet(*folders) if folders else None


def read_merged(spark: SparkSession, target: str) -> DataFrame:
    """The current version of a merged clean pin table."""
    return read_latest(spark, target).select(*MERGED_COLUMNS)


def upsert_clean_pins(spark: SparkSession, tables_dir: str, target: str | None = None, runs: int = 2) -> DataFrame:
    """Merge the archived pin records into a clean table keyed by post id, in ``runs`` runs by arrival time.

    The input is split on arrival-time quantiles into consecutive runs, the
    way daily runs would see it; the result is the same in any split.
    """
    use_utc(spark)
    root = target or job_dir(spark, "upsert-pins")
    messages = load(spark, tables_dir, "topic_messages")
    micros = F.unix_micros("arrival_ts")
    cuts = messages.agg(F.percentile_approx(micros, [i / runs for i in range(1, runs)], 1000)).first()[0] if runs > 1 else []
    bounds = [None, *sorted(set(cuts or [])), None]
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (micros > lo)
        if hi is not None:
            cond = cond & (micros <= hi)
        merge_clean_pins(messages.where(cond), root)
    return read_merged(spark, root).select(*CLEAN_PIN_COLUMNS, "last_arrival")
