"""Small summaries of the topic archive that grow with it, so that no report reads old records again.

Each job reads only the files that came since its last run, sums them up and merges that into
a stored table: the record schema of each topic, or one row for each topic and day.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from feedlake.commits import commit_write, read_version
from feedlake.functions import is_json_object
from feedlake.functions.codec import STRICT_JSON
from feedlake.schemas import ID_FIELDS, TOPIC_MESSAGES
from feedlake.session import use_utc
from feedlake.sources import archive as A
from feedlake.streaming.jobs import DEFAULT_FILES_PER_TRIGGER, read_files, run_query

FIELD_TYPES = "topic string, field string, type string, first_day date, last_day date"
DAILY_POSTS = "topic string, day date, records long, posts binary"
WINDOWS = (1, 7, 30)
# Sketches with 2**14 registers: counts of distinct posts are off by 0.8 % (one standard error).
SKETCH_BITS = 14


def _keep_summary(
    spark: SparkSession, source: str, path: str, checkpoint: str, schema: str, summarise: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame], files_per_trigger: int, trigger: dict | None, timeout: float | None,
):
    """Merge new record files into the summary under ``path``.

    Each micro-batch writes a new version, made from the last version of an earlier
    micro-batch. So one that is run again after a failure counts once.
    """
    use_utc(spark)

    def write(batch: DataFrame, batch_id: int) -> None:
        label = f"{batch_id:012d}"
        merged = merge(read_version(spark, path, schema, before=label).unionByName(summarise(batch)))
        commit_write(merged.coalesce(1), path, label)

    writer = read_files(spark, source, TOPIC_MESSAGES, files_per_trigger).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return run_query(writer, trigger, timeout)


def _entity_files(messages: DataFrame, prefix: str) -> DataFrame:
    return A.record_files(messages).where(F.col("topic").isin(*[A.topic_name(e, prefix) for e in A.ENTITIES]))


# ---------------------------------------------------------------- record schemas

def _field_type(value: Column, text: Column) -> Column:
    """The type of a field from its value as a variant and as JSON text."""
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    return (
        F.when(value.isNull() | (kind == "VOID"), "null")
        .when(kind.isin("STRING", "BOOLEAN", "ARRAY", "OBJECT"), F.lower(kind))
        .when(text.rlike("[.eE]"), "double").otherwise("bigint")
    )


def field_types(messages: DataFrame, prefix: str = A.DEFAULT_PREFIX) -> DataFrame:
    """The types that each field of each topic's records has, with the first and last day of each."""
    read = lambda kind: F.map_entries(F.from_json("value", f"map<string, {kind}>", STRICT_JSON))
    records = _entity_files(messages, prefix).select(
        "topic", F.to_date("arrival_ts").alias("day"), F.when(is_json_object(F.col("value")), F.arrays_zip(read("variant").alias("v"), read("string").alias("t"))).alias("fields")
    )
    fields = records.select("topic", "day", F.explode("fields").alias("f")).select(
        "topic", F.col("f.v.key").alias("field"), _field_type(F.col("f.v.value"), F.col("f.t.value")).alias("type"), "day"
    )
    return fields.groupBy("topic", "field", "type").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))


def _merge_field_types(rows: DataFrame) -> DataFrame:
    return rows.groupBy("topic", "field", "type").agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))


def track_schemas(
    spark: SparkSession, source: str, path: str, checkpoint: str, prefix: str = A.DEFAULT_PREFIX,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER, trigger: dict | None = None, timeout: float | None = None,
):
    """Merge the fields and types of new record files into each topic's stored schema."""
    return _keep_summary(
        spark, source, path, checkpoint, FIELD_TYPES, lambda batch: field_types(batch, prefix), _merge_field_types, files_per_trigger, trigger, timeout
    )


def schema_changes(types: DataFrame) -> DataFrame:
    """When each field and type first appeared: a new field, a new type of a known field, or its first null."""
    field_since = F.min("first_day").over(Window.partitionBy("topic", "field"))
    change = F.when(F.col("first_day") == field_since, "new_field").when(F.col("type") == "null", "new_null").otherwise("new_type")
    return types.select("topic", "field", "type", change.alias("change"), "first_day", "last_day")


def schema_drift(spark: SparkSession, path: str) -> DataFrame:
    """How the records of each topic changed over time, from the schemas that ``track_schemas`` keeps."""
    return schema_changes(read_version(spark, path, FIELD_TYPES))


# ---------------------------------------------------------------- posts by day

def daily_posts(messages: DataFrame, prefix: str = A.DEFAULT_PREFIX) -> DataFrame:
    """Records of each topic and day, and a sketch of their distinct post ids."""
    ids = F.coalesce(*[
        F.when(F.col("topic") == A.topic_name(e, prefix), A.record_parse(e, only=[ID_FIELDS[e]]).getField(ID_FIELDS[e])) for e in A.ENTITIES
    ])
    records = _entity_files(messages, prefix).select(
        "topic", F.to_date("arrival_ts").alias("day"), F.when(is_json_object(F.col("value")), ids).alias("ind")
    )
    # Values without an id add nothing to either number.
    counted = records.groupBy("topic", "day").agg(F.count("ind").alias("records"), F.hll_sketch_agg("ind", SKETCH_BITS).alias("posts"))
    return counted.where("records > 0")


def _merge_daily_posts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("topic", "day").agg(F.sum("records").alias("records"), F.hll_union_agg("posts").alias("posts"))


def track_daily_posts(
    spark: SparkSession, source: str, path: str, checkpoint: str, prefix: str = A.DEFAULT_PREFIX,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER, trigger: dict | None = None, timeout: float | None = None,
):
    """Merge new record files into the stored summaries, one for each topic and day."""
    return _keep_summary(
        spark, source, path, checkpoint, DAILY_POSTS, lambda batch: daily_posts(batch, prefix), _merge_daily_posts, files_per_trigger, trigger, timeout
    )


def posts_between(spark: SparkSession, path: str, first_day: str, last_day: str) -> DataFrame:
    """Distinct posts (estimated) and records (exact) of each topic from one day to another, both included."""
    days = read_version(spark, path, DAILY_POSTS).where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    return days.groupBy("topic").agg(F.hll_sketch_estimate(F.hll_union_agg("posts")).alias("posts"), F.sum("records").alias("records"))


def rolling_distinct_posts(spark: SparkSession, path: str, windows: Sequence[int] = WINDOWS) -> DataFrame:
    """For every day since a topic's first record: its posts and records in the last 1, 7 and 30 days.

    Days without records have rows as well. Posts are estimated, records exact.
    """
    if not windows or min(windows) < 1:
        raise ValueError("windows must be at least one day long")
    days = read_version(spark, path, DAILY_POSTS)
    days = days.join(days.groupBy("topic").agg(F.max("day").alias("last_day")), "topic")
    # A day counts for its own window and for those of the days after it.
    spans = days.withColumn("window_days", F.explode(F.array(*[F.lit(w) for w in windows])))
    reached = F.least(F.date_add("day", F.col("window_days") - 1), F.col("last_day"))
    counted = spans.select("topic", "window_days", "records", "posts", F.explode(F.sequence("day", reached)).alias("day"))
    totals = counted.groupBy("topic", "day", "window_days").agg(
        F.hll_sketch_estimate(F.hll_union_agg("posts")).alias("posts"), F.sum("records").alias("records")
    )
    calendar = days.groupBy("topic").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    calendar = calendar.withColumn("window_days", F.explode(F.array(*[F.lit(w) for w in windows])))
    return calendar.join(totals, ["topic", "day", "window_days"], "left").select(
        "topic", "day", "window_days", F.coalesce("posts", F.lit(0)).alias("posts"), F.coalesce("records", F.lit(0)).alias("records")
    )
