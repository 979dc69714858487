"""Watching deliveries while they can still be mended: accepted sends that do not reach the archive in time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedlake.functions import text_key
from feedlake.functions.codec import STRICT_JSON
from feedlake.plans.delivery import succeeded
from feedlake.schemas import SEND_RECEIPTS, TOPIC_MESSAGES
from feedlake.sources.archive import DEFAULT_PREFIX, is_record_file
from feedlake.streaming.jobs import DEFAULT_FILES_PER_TRIGGER, read_files, run_query

WAIT = timedelta(hours=1)
# Rows as old as the newest one so far still count.
LATENESS = "1 millisecond"
_PLACE = "struct<offsets: array<struct<partition: bigint, offset: bigint>>>"


def missing_deliveries(
    receipts: DataFrame, messages: DataFrame, wait: timedelta = WAIT, prefix: str = DEFAULT_PREFIX, lateness: str = LATENESS
) -> DataFrame:
    """Accepted topic sends whose record is not in the archive ``wait`` after the send.

    Both inputs are streams, in order of time up to ``lateness``. A record has landed if
    a record file of the topic holds the same text at the partition and offset that the response
    names. A send is judged once both streams are more than ``wait`` past it; until
    then Spark keeps it as state, and of archived records it keeps only a digest.
    """
    # These conditions name the time, so Spark applies them after the watermark and every row moves it on.
    topic_send = F.col("sent_at").isNotNull() & F.when(F.col("sent_at").isNotNull(), F.col("target").startswith(f"{prefix}.") & succeeded(F.col("status")))
    record = F.col("arrival_ts").isNotNull() & F.when(F.col("arrival_ts").isNotNull(), is_record_file(F.col("file_path")))
    place = F.get(F.from_json("response", _PLACE, STRICT_JSON)["offsets"], F.lit(0))
    named = place["partition"].isNotNull() & place["offset"].isNotNull()
    sends = receipts.withWatermark("sent_at", lateness).where(topic_send).select(
        "send_id", "target", "value", "sent_at", text_key(F.col("value")).alias("sent_text"),
        # A send without a place gets one that no record has, and that no other send shares.
        F.when(named, place["partition"]).otherwise(F.lit(-1)).alias("sent_partition"),
        F.when(named, place["offset"]).otherwise(F.col("send_id")).alias("sent_offset"),
    )
    landed = messages.withWatermark("arrival_ts", lateness).where(record).select(
        "topic", F.col("partition").cast("long").alias("partition"), "offset", text_key(F.col("value")).alias("text"), "arrival_ts"
    )
    same = (
        (F.col("target") == F.col("topic")) & (F.col("sent_partition") == F.col("partition")) & (F.col("sent_offset") == F.col("offset"))
        & (F.col("sent_text") == F.col("text")) & (F.col("arrival_ts") >= F.col("sent_at")) & (F.col("arrival_ts") <= F.col("sent_at") + F.lit(wait))
    )
    return sends.join(landed, same, "left_outer").where("topic is null").select("send_id", "target", "value", "sent_at")


def report_missing_deliveries(
    spark: SparkSession, receipts_dir: str, messages_dir: str, out_dir: str, checkpoint: str, wait: timedelta = WAIT,
    prefix: str = DEFAULT_PREFIX, files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER, trigger: dict | None = None, timeout: float | None = None,
):
    """Append each missing delivery once to a Parquet table, as soon as it is known to be missing.

    A restart from the checkpoint neither repeats nor loses a report. After one, sends are
    judged again once both streams have brought something new.
    """
    missing = missing_deliveries(
        read_files(spark, receipts_dir, SEND_RECEIPTS, files_per_trigger), read_files(spark, messages_dir, TOPIC_MESSAGES, files_per_trigger), wait, prefix
    )
    writer = missing.writeStream.outputMode("append").format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
    return run_query(writer, trigger, timeout)
