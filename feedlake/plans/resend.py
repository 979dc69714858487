"""Sending records again whose sends failed."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from feedlake.commits import exists
from feedlake.functions import is_json_object, text_key
from feedlake.plans.delivery import failed_for_good
from feedlake.schemas import SEND_RECEIPTS
from feedlake.session import job_dir, use_utc
from feedlake.sinks.http import Transport, send_until_accepted
from feedlake.tables import load

MAX_TRIES = 3


def _same_record() -> Column:
    """One key for target, key and value, in which a missing key equals another missing one."""
    return text_key(F.to_json(F.array("target", "key", "value")))


def read_resend_receipts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The receipts of all runs of ``resend_failed`` into ``out_dir``."""
    if not exists(spark, f"{out_dir.rstrip('/')}/run=*/_SUCCESS"):
        return spark.createDataFrame([], SEND_RECEIPTS)
    return spark.read.schema(SEND_RECEIPTS).option("recursiveFileLookup", "true").parquet(out_dir)


def resend_failed(receipts: DataFrame, transport: Transport, out_dir: str, max_tries: int = MAX_TRIES, pause: float = 1.0) -> DataFrame:
    """Send every record again whose send failed and was never made good.

    Returns one row for each distinct record (``target``, ``key``, ``value``) with its
    ``failed_sends`` so far, the ``tries`` made now and the ``status`` of the last one. A value that
    is not one JSON object would make an invalid request: it is not sent and has 0 tries.

    Every try leaves a receipt under ``out_dir``. Receipts of earlier runs there count as
    well, so a rerun leaves out what was accepted. A task that is lost while it sends is run
    again and can send its records twice.
    """
    if max_tries < 1:
        raise ValueError("max_tries must be at least 1")
    spark = receipts.sparkSession
    columns = [f.name for f in SEND_RECEIPTS.fields]
    known = receipts.select(columns).unionByName(read_resend_receipts(spark, out_dir))
    failed = failed_for_good(known).groupBy(_same_record().alias("record")).agg(
        *[F.first(c).alias(c) for c in ("target", "key", "value")], F.count(F.lit(1)).alias("failed_sends")
    )
    # Stored, since a second look at the receipts would already see the new ones.
    path = job_dir(spark, "failed-records")
    failed.withColumn("valid", is_json_object(F.col("value"))).write.parquet(path)
    failed = spark.read.parquet(path)
    first_id = (known.agg(F.max("send_id")).first()[0] or 0) + 1
    sent = send_until_accepted(
        failed.where("valid"), transport, f"{out_dir.rstrip('/')}/run={time.time_ns()}", first_id, max_tries, pause
    )
    # A record's tries are numbered in order.
    tries = sent.groupBy(_same_record().alias("record")).agg(
        F.count(F.lit(1)).cast("int").alias("tries"), F.max(F.struct("send_id", "status"))["status"].alias("status")
    )
    return failed.join(tries, "record", "left").select(
        "target", "key", "value", "failed_sends", F.coalesce("tries", F.lit(0)).alias("tries"), "status"
    )


def resend_failed_sends(
    spark: SparkSession, tables_dir: str, transport: Transport, out_dir: str, max_tries: int = MAX_TRIES, pause: float = 1.0
) -> DataFrame:
    """Send again what the stored receipts show as failed and never made good."""
    use_utc(spark)
    return resend_failed(load(spark, tables_dir, "send_receipts"), transport, out_dir, max_tries, pause)
