"""Keeping the topic archive in step with the source tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from feedlake.commits import commit_write
from feedlake.functions import is_json_object
from feedlake.functions.codec import STRICT_JSON
from feedlake.operators.messages import to_messages
from feedlake.schemas import ID_FIELDS
from feedlake.session import job_dir, use_utc
from feedlake.sources import archive as A
from feedlake.tables import load

_LARGEST_WHOLE = 1e37
_SHORT_INTEGER = "^-?[0-9]{1,18}$"


def _may_vary(text: Column) -> Column:
    """Whether a JSON text can be a number that has other texts too, such as 0.5 and 5E-1.

    Of all JSON values only numbers start with a minus or a digit, except that infinite ones are written in quotes.
    """
    starts_as_number = (text >= "-") & (text < ":")
    return (starts_as_number & ~text.rlike(_SHORT_INTEGER)) | text.isin('"Infinity"', '"-Infinity"')


def _number(value: Column) -> Column:
    """The text of a number, equal for equal values; NULL for other JSON values."""
    number = F.try_variant_get(value, "$", "double")
    whole = F.try_variant_get(value, "$", "decimal(38,0)").cast("string")
    is_whole = (number == F.floor(number)) & (F.abs(number) < _LARGEST_WHOLE)
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    return F.when(is_number, F.when(is_whole, whole).otherwise(number.cast("string")))


def record_digest(value: Column) -> Column:
    """A digest of a JSON object's meaning: field order, spacing and number formats do not matter.

    Text counts exactly, and so do the names and types of all fields.
    """
    fields = F.map_entries(F.from_json(value, "map<string, variant>", STRICT_JSON))
    # The JSON text of a value tells its type; only few numbers need a closer look.
    written = F.transform(fields, lambda f: F.struct(f["key"].alias("name"), F.to_json(f["value"]).alias("text"), f["value"].alias("value")))
    named = F.transform(written, lambda f: F.struct(
        f["name"].alias("name"), F.when(_may_vary(f["text"]), F.coalesce(_number(f["value"]), f["text"])).otherwise(f["text"]).alias("text")
    ))
    return F.unhex(F.sha2(F.to_json(F.sort_array(named)), 256))


def latest_digests(messages: DataFrame, entity: str, prefix: str = A.DEFAULT_PREFIX) -> DataFrame:
    """What the latest archived record of each id says: (ind, archived).

    Only digests are shuffled, and repeats of an id are reduced before that.
    """
    id_field = ID_FIELDS[entity]
    records = A.read_topic(messages, A.topic_name(entity, prefix)).select(
        F.when(is_json_object(F.col("value")), A.record_parse(entity, only=[id_field]).getField(id_field)).alias("ind"),
        "arrival_ts", "file_path", record_digest(F.col("value")).alias("digest"),
    )
    latest = records.groupBy("ind").agg(F.max(F.struct("arrival_ts", "file_path", "digest", F.col("ind").alias("id"))).alias("record"))
    # The id comes out of the record: Spark would move a filter on the grouping column down to the scan and parse every text twice.
    return latest.select(F.col("record.id").alias("ind"), F.col("record.digest").alias("archived")).where("ind is not null")


def source_changes(source: DataFrame, messages: DataFrame, entity: str, prefix: str = A.DEFAULT_PREFIX) -> DataFrame:
    """Messages for the source rows that the archive lacks or holds in another form: (topic, ind, change, value)."""
    rows = to_messages(source, A.topic_name(entity, prefix), id_col=ID_FIELDS[entity]).drop("key").where("ind is not null")
    compared = rows.withColumn("digest", record_digest(F.col("value"))).join(latest_digests(messages, entity, prefix), "ind", "left")
    # One condition on both sides of the join: Spark would move one on the digest alone below it and take every digest twice.
    differs = F.coalesce(F.col("archived") != F.col("digest"), F.col("digest").isNotNull())
    change = F.when(F.col("archived").isNull(), "missing").otherwise("changed")
    return compared.where(differs).select("topic", "ind", change.alias("change"), "value")


def sync_source_changes(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Find source rows that the topic archive lacks or holds in an outdated form, and write the messages that mend it.

    A row is compared with the latest archived record of its id by meaning, not by
    text. The messages are written to ``<out_root>/sync_messages``, ready to publish;
    once they are archived, the next run finds nothing.
    """
    use_utc(spark)
    messages = load(spark, tables_dir, "topic_messages")
    changes = None
    for entity in A.ENTITIES:
        found = source_changes(load(spark, tables_dir, f"{entity}_source"), messages, entity)
        changes = found if changes is None else changes.unionByName(found)
    return spark.read.parquet(commit_write(changes, f"{out_root or job_dir(spark, 'sync-source')}/sync_messages"))
