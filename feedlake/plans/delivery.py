"""Sending, landing and reconciling: receipts, keyed streams and bulk requests.

All comparisons of "what was sent" with "what landed" first count each side
per exact record text and only then join, so a record text that recurs a
million times is one row on each side of the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from feedlake.functions import decode_base64_text, is_json_object, text_key
from feedlake.operators.decode import decode_stream_records as decode_records
from feedlake.operators.decode import explode_batches
from feedlake.operators.messages import (
    DEFAULT_PARTITIONS,
    STREAM_PREFIX,
    keyed_envelope,
    parse_batch,
    partition_for,
    put_record_request,
    put_records_request,
)
from feedlake.commits import commit_write
from feedlake.session import job_dir, use_utc
from feedlake.sources import archive as A
from feedlake.tables import load

DEFAULT_LATE_THRESHOLD_SECONDS = 3600
# Median delays come from sketches of bounded size: their rank is off by at most 1/10,000
# of the rows, and of two middle values they give the smaller.
MEDIAN_ACCURACY = 10_000


def _load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return load(spark, tables_dir, name)


def succeeded(status: Column) -> Column:
    """A send succeeded only with HTTP status exactly 200; no response is a failure."""
    return F.coalesce(status == 200, F.lit(False))


def delivery_counts(receipts: DataFrame) -> DataFrame:
    """Per target: sends, succeeded and failed (every send is one or the other)."""
    return receipts.groupBy("target").agg(
        F.count(F.lit(1)).alias("sends"),
        F.count_if(succeeded(F.col("status"))).alias("succeeded"),
        F.count_if(~succeeded(F.col("status"))).alias("failed"),
    )


def delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic or stream: how many sends succeeded and how many failed."""
    return delivery_counts(_load(spark, tables_dir, "send_receipts"))


def reconcile(sent: DataFrame, landed: DataFrame, name: str) -> DataFrame:
    """Per ``name``: sent, landed, missing and surplus, matching record texts exactly.

    Both inputs have columns ``(name, text)``. A NULL text never matches.
    Texts are compared through their digests, so only 32-byte keys are shuffled.
    """
    sent = sent.withColumn("text", text_key(F.col("text")))
    landed = landed.withColumn("text", text_key(F.col("text")))
    s = sent.groupBy(name, "text").agg(F.count(F.lit(1)).alias("s"))
    l_ = landed.groupBy(name, "text").agg(F.count(F.lit(1)).alias("l"))
    joined = s.join(l_, [name, "text"], "full_outer").select(
        name, F.coalesce("s", F.lit(0)).alias("s"), F.coalesce("l", F.lit(0)).alias("l")
    )
    return joined.groupBy(name).agg(
        F.sum("s").alias("sent"),
        F.sum("l").alias("landed"),
        F.sum(F.greatest(F.col("s") - F.col("l"), F.lit(0))).alias("missing"),
        F.sum(F.greatest(F.col("l") - F.col("s"), F.lit(0))).alias("surplus"),
    )


def reconcile_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per demo topic: records accepted by the proxy versus records that landed in the archive."""
    receipts = _load(spark, tables_dir, "send_receipts")
    sent = receipts.where(F.col("target").startswith("demo.") & succeeded(F.col("status"))).select(
        F.col("target").alias("topic"), F.col("value").alias("text")
    )
    landed = A.record_files(_load(spark, tables_dir, "topic_messages")).where(F.col("topic").startswith("demo.")).select(
        "topic", F.col("value").alias("text")
    )
    return reconcile(sent, landed, "topic")


def reconcile_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stream: records accepted by the stream service versus records read back from it."""
    receipts = _load(spark, tables_dir, "send_receipts")
    sent = receipts.where(F.col("target").startswith(STREAM_PREFIX) & succeeded(F.col("status"))).select(
        F.col("target").alias("stream_name"), F.col("value").alias("text")
    )
    landed = _load(spark, tables_dir, "stream_records").select(
        "stream_name", decode_base64_text(F.col("data")).alias("text")
    )
    return reconcile(sent, landed, "stream_name")


def failed_for_good(receipts: DataFrame) -> DataFrame:
    """Failed sends that no send of the same record to the same target made good at or after them.

    Keys are compared only when both are set. Successes are first reduced to
    their latest time per (target, value, key), so no failed send is ever
    paired with every success of a popular record.
    """
    # Records are matched on the digest of their text: 32-byte join keys.
    keyed_receipts = receipts.withColumn("_v", text_key(F.col("value")))
    ok = keyed_receipts.where(succeeded(F.col("status")))
    latest = ok.groupBy("target", "_v", "key").agg(F.max("sent_at").alias("latest"))
    any_key = latest.groupBy("target", "_v").agg(
        F.max("latest").alias("latest_any"),
        F.max(F.when(F.col("key").isNull(), F.col("latest"))).alias("latest_unkeyed"),
    )
    keyed = latest.where(F.col("key").isNotNull()).select("target", "_v", "key", F.col("latest").alias("latest_same_key"))
    failed = keyed_receipts.where(~succeeded(F.col("status")))
    joined = failed.join(any_key, ["target", "_v"], "left").join(keyed, ["target", "_v", "key"], "left")
    made_good_by = F.when(
        F.col("key").isNull(), F.col("latest_any")
    ).otherwise(F.greatest(F.col("latest_same_key"), F.col("latest_unkeyed")))
    return joined.where(made_good_by.isNull() | (made_good_by < F.col("sent_at"))).select(
        "send_id", "target", "key", "value", "status", "sent_at"
    )


def retry_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed sends that no send of the same record to the same target made good at or after them."""
    return failed_for_good(_load(spark, tables_dir, "send_receipts"))


def match_sends(
    records: DataFrame, sends: DataFrame, bucket_seconds: int = 3600
) -> DataFrame:
    """Attach to each archived record the time of its send: the latest send of the same
    (topic, value) at or before the record's arrival.

    ``records`` has ``topic``, ``value``, ``t`` (arrival) and any other
    columns, which are kept; ``sends`` has ``topic``, ``value``, ``t``
    (sent_at). Adds ``send_t`` (NULL when no send matches).

    This is an as-of join. So that a popular record does not land in one
    task, both sides are split into time buckets: the match inside a bucket
    comes from a window over that bucket alone, and the latest send of all
    earlier buckets from a running maximum over the per-bucket maxima, which
    hold one row per record text and bucket. Texts are compared through
    their 32-byte digests. ``bucket_seconds`` trades the size of the largest
    window partition against the length of the running maximum.
    """
    bucket = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("t")) / bucket_seconds) * bucket_seconds)
    extra = [c for c in records.columns if c not in ("topic", "value", "t")]
    recs = records.select("topic", text_key(F.col("value")).alias("_v"), "t", *extra).withColumn("_b", bucket)
    snds = sends.select("topic", text_key(F.col("value")).alias("_v"), "t").withColumn("_b", bucket)

    # Inside a bucket: sends sort before records at the same instant, so a send at
    # the arrival time matches.
    both = snds.withColumn("_side", F.lit(0)).unionByName(recs.withColumn("_side", F.lit(1)), allowMissingColumns=True)
    upto = Window.partitionBy("topic", "_v", "_b").orderBy("t", "_side").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    matched = both.withColumn("_same", F.max(F.when(F.col("_side") == 0, F.col("t"))).over(upto)).where(
        F.col("_side") == 1
    )

    # Earlier buckets: a running max over bucket maxima. Record buckets sort before
    # the send bucket of the same time, so they see only strictly earlier buckets.
    bucket_max = snds.groupBy("topic", "_v", "_b").agg(F.max("t").alias("_m")).withColumn("_kind", F.lit(1))
    record_buckets = recs.select("topic", "_v", "_b").distinct().select(
        "topic", "_v", "_b", F.lit(None).cast("timestamp").alias("_m"), F.lit(0).alias("_kind")
    )
    before = Window.partitionBy("topic", "_v").orderBy("_b", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    carry = record_buckets.unionByName(bucket_max).withColumn("_earlier", F.max("_m").over(before)).where(
        F.col("_kind") == 0
    ).select("topic", "_v", "_b", "_earlier")

    joined = matched.join(carry, ["topic", "_v", "_b"], "left")
    return joined.select(
        "topic", "t", *extra, F.coalesce(F.col("_same"), F.col("_earlier")).alias("send_t")
    )


def _archived_and_sent(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    receipts = _load(spark, tables_dir, "send_receipts")
    sends = receipts.where(F.col("target").startswith("demo.")).select(
        F.col("target").alias("topic"), "value", F.col("sent_at").alias("t")
    )
    records = A.record_files(_load(spark, tables_dir, "topic_messages")).where(
        F.col("topic").startswith("demo.")
    ).select("topic", "value", F.col("arrival_ts").alias("t"), "partition")
    return records, sends


def _lag_seconds() -> Column:
    return (F.unix_micros(F.col("t")) - F.unix_micros(F.col("send_t"))) / F.lit(1_000_000.0)


def late_redeliveries(
    spark: SparkSession, tables_dir: str, threshold_seconds: int = DEFAULT_LATE_THRESHOLD_SECONDS,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Per demo topic: archived records matched to their latest earlier send, and how late they landed."""
    records, sends = _archived_and_sent(spark, tables_dir)
    lags = match_sends(records, sends, bucket_seconds).select("topic", _lag_seconds().alias("lag"))
    return lags.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("lag").isNull()).alias("unmatched"),
        F.count_if(F.col("lag") > threshold_seconds).alias("late"),
        F.max("lag").cast("double").alias("max_lag_seconds"),
    )


def send_latency_by_partition(spark: SparkSession, tables_dir: str, bucket_seconds: int = 3600) -> DataFrame:
    """Per demo topic and archive partition: records, those matched to a send, and the
    median and maximum delay in seconds from send to archive.

    A partition whose delays stand out points at a slow archive task.
    """
    records, sends = _archived_and_sent(spark, tables_dir)
    lags = match_sends(records, sends, bucket_seconds).select("topic", "partition", _lag_seconds().alias("lag"))
    return lags.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("lag").alias("matched"),
        F.percentile_approx("lag", 0.5, MEDIAN_ACCURACY).cast("double").alias("median_lag_seconds"),
        F.max("lag").cast("double").alias("max_lag_seconds"),
    )


def stream_latency_by_shard(spark: SparkSession, tables_dir: str, bucket_seconds: int = 3600) -> DataFrame:
    """Per stream and shard: records, those matched to an accepted send, and the median
    and maximum delay in seconds from the send to the record's arrival in the stream.

    Stream bodies are decoded from base64 and matched to the latest successful
    send of the same text at or before their arrival (``match_sends``).
    """
    receipts = _load(spark, tables_dir, "send_receipts")
    sends = receipts.where(F.col("target").startswith(STREAM_PREFIX) & succeeded(F.col("status"))).select(
        F.col("target").alias("topic"), "value", F.col("sent_at").alias("t")
    )
    records = _load(spark, tables_dir, "stream_records").select(
        F.col("stream_name").alias("topic"), decode_base64_text(F.col("data")).alias("value"),
        F.col("approximate_arrival_ts").alias("t"), "shard_id",
    )
    lags = match_sends(records, sends, bucket_seconds).select(
        F.col("topic").alias("stream_name"), "shard_id", _lag_seconds().alias("lag")
    )
    return lags.groupBy("stream_name", "shard_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("lag").alias("matched"),
        F.percentile_approx("lag", 0.5, MEDIAN_ACCURACY).cast("double").alias("median_lag_seconds"),
        F.max("lag").cast("double").alias("max_lag_seconds"),
    )


def _reverse_time(df: DataFrame) -> DataFrame:
    return df.withColumn("t", F.timestamp_micros(-F.unix_micros(F.col("t"))))


def retry_effectiveness(spark: SparkSession, tables_dir: str, bucket_seconds: int = 3600) -> DataFrame:
    """Per target: failed sends, how many a later successful send of the same record made
    good, that share, and the median time to recovery in seconds.

    A failure's recovery is the earliest success with the same target and
    record text at or after it (keys compared when both are set). That is an
    as-of match forward in time, so ``match_sends`` runs on reversed time:
    once by target for unkeyed failures (any success) and for keyed ones
    against unkeyed successes, and once by target and key for keyed ones.
    """
    receipts = _load(spark, tables_dir, "send_receipts")
    ok = receipts.where(succeeded(F.col("status")))
    failed = receipts.where(~succeeded(F.col("status"))).select(
        "send_id", "target", "key", "value", F.col("sent_at").alias("t")
    )
    by_key = F.concat_ws("\u0000", F.col("target"), F.col("key"))

    def successes(df, topic):
        return _reverse_time(df.select(topic.alias("topic"), "value", F.col("sent_at").alias("t")))

    def failures(df, topic):
        return _reverse_time(df.select(topic.alias("topic"), "value", "t", "send_id", F.col("target").alias("_target"), F.col("t").alias("failed_at")))

    unkeyed_f, keyed_f = failed.where(F.col("key").isNull()), failed.where(F.col("key").isNotNull())
    matches = [
        match_sends(failures(unkeyed_f, F.col("target")), successes(ok, F.col("target")), bucket_seconds),
        match_sends(failures(keyed_f, F.col("target")), successes(ok.where(F.col("key").isNull()), F.col("target")), bucket_seconds),
        match_sends(failures(keyed_f, by_key), successes(ok.where(F.col("key").isNotNull()), by_key), bucket_seconds),
    ]
    found = matches[0]
    for m in matches[1:]:
        found = found.unionByName(m)
    # send_t is a reversed time: the earliest real success is the largest reversed one.
    per_failure = found.groupBy("send_id", "_target", "failed_at").agg(F.max("send_t").alias("_rev"))
    recovery = (-F.unix_micros(F.col("_rev")) - F.unix_micros(F.col("failed_at"))) / F.lit(1_000_000.0)
    per_failure = per_failure.select(F.col("_target").alias("target"), recovery.alias("recovery_seconds"))
    return per_failure.groupBy("target").agg(
        F.count(F.lit(1)).alias("failed"),
        F.count("recovery_seconds").alias("recovered"),
        (F.count("recovery_seconds") / F.count(F.lit(1))).alias("recovered_share"),
        F.percentile_approx("recovery_seconds", 0.5, MEDIAN_ACCURACY).cast("double").alias("median_recovery_seconds"),
    )


def shard_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stream and shard: records, share of the stream's records and distinct partition keys."""
    recs = _load(spark, tables_dir, "stream_records")
    per_shard = recs.groupBy("stream_name", "shard_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("partition_key").alias("keys")
    )
    total = F.sum("records").over(Window.partitionBy("stream_name"))
    return per_shard.select("stream_name", "shard_id", "records", (F.col("records") / total).alias("share"), "keys")


def _stream_sends(spark: SparkSession, tables_dir: str) -> DataFrame:
    receipts = _load(spark, tables_dir, "send_receipts")
    return receipts.where(F.col("target").startswith(STREAM_PREFIX) & is_json_object(F.col("value")))


def keyed_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stream send's record in the keyed envelope the producer posts."""
    sends = _stream_sends(spark, tables_dir)
    return sends.select("send_id", keyed_envelope(F.col("target"), F.col("value"), F.col("key")).alias("body"))


def encode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stream send as a single put-record request with one-line base64 data."""
    sends = _stream_sends(spark, tables_dir)
    return sends.select("send_id", put_record_request(F.col("target"), F.col("value"), F.col("key")).alias("body"))


def encode_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk stream requests as put-records bodies, base64 data and keys in request order."""
    batches = _load(spark, tables_dir, "put_batches").select(
        "request_id", "stream_name", parse_batch(F.col("body")).alias("records")
    ).where(F.col("records").isNotNull())
    return batches.select("request_id", put_records_request(F.col("stream_name"), F.col("records")).alias("out"))


def explode_put_batches(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """One row per record of each bulk request; unreadable bodies go to a quarantine table."""
    records, quarantine = explode_batches(_load(spark, tables_dir, "put_batches"))
    commit_write(quarantine, quarantine_dir or job_dir(spark, "put-batch-quarantine"), label="quarantine")
    return records


def decode_stream_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed stream records with base64 bodies decoded to record text and checked."""
    return decode_records(_load(spark, tables_dir, "stream_records"))


def assign_partitions(
    spark: SparkSession, tables_dir: str, n: int = DEFAULT_PARTITIONS, key: str = "partition_key"
) -> DataFrame:
    """Each stream record's partition in ``0..n-1`` by a stable hash of its key."""
    recs = _load(spark, tables_dir, "stream_records")
    return recs.select("sequence_number", F.col(key).alias("key"), partition_for(F.col(key), n).alias("partition"))
