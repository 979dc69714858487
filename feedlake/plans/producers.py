"""What the landed records tell about the producers: their passes, and how their keys load the shards."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from feedlake.functions import decode_base64_text, is_json_object
from feedlake.operators.messages import STREAM_PREFIX, key_hash
from feedlake.schemas import ID_FIELDS
from feedlake.session import use_utc
from feedlake.sources import archive as A
from feedlake.tables import load

PASS_GAP = timedelta(minutes=2)
DEFAULT_SHARDS = 5

# Key hashes have 32 bits; records are added up in ranges of hashes with the same first bits.
HASH_BITS = 32
RANGE_BITS = 20
RANGES = 1 << RANGE_BITS
# A stream's keys are joined with the stream's total in this many tasks.
LANES = 64


# ---------------------------------------------------------------- passes

def _entity_records(rows: DataFrame, route: str, names: dict[str, str], name: str, value: Column, arrived: str) -> DataFrame:
    """Records with an integral id as (route, ind, entity, arrived); ``names`` maps topic or stream to entity."""
    rows = rows.where(F.col(name).isin(*names)).select(F.col(name).alias("name"), value.alias("value"), F.col(arrived).alias("arrived"))
    ids = F.coalesce(*[
        F.when(F.col("name") == n, A.record_parse(e, only=[ID_FIELDS[e]]).getField(ID_FIELDS[e])) for n, e in names.items()
    ])
    entity = F.coalesce(*[F.when(F.col("name") == n, F.lit(e)) for n, e in names.items()])
    found = rows.select(F.lit(route).alias("route"), F.when(is_json_object(F.col("value")), ids).alias("ind"), entity.alias("entity"), "arrived")
    return A.rows_where(found.withColumn("has_id", F.col("ind").isNotNull()), "has_id", found.columns)


def group_passes(records: DataFrame, gap: timedelta = PASS_GAP) -> DataFrame:
    """Runs of records of one route and id in which each comes at most ``gap`` after the one before.

    ``records`` has ``route``, ``ind``, ``entity`` and ``arrived``. Records are first added up
    in time slots as long as the gap: those of one slot always belong together. So an id with
    very many records has at most one row for each slot when the slots are joined to passes.
    """
    gap_micros = gap // timedelta(microseconds=1)
    if gap_micros <= 0:
        raise ValueError("gap must be positive")
    micros = F.unix_micros("arrived")
    counts = {f"{e}s": e for e in A.ENTITIES}
    slots = records.groupBy("route", "ind", (micros - F.pmod(micros, F.lit(gap_micros))).alias("slot")).agg(
        F.min("arrived").alias("first_arrival"), F.max("arrived").alias("last_arrival"),
        *[F.count_if(F.col("entity") == e).alias(c) for c, e in counts.items()],
    )
    in_time = Window.partitionBy("route", "ind").orderBy("slot")
    pause = F.unix_micros("first_arrival") - F.unix_micros(F.lag("last_arrival").over(in_time))
    numbered = slots.withColumn("starts", (pause > gap_micros).cast("int")).withColumn("number", F.coalesce(F.sum("starts").over(in_time), F.lit(0)))
    passes = numbered.groupBy("route", "ind", "number").agg(
        F.min("first_arrival").alias("first_arrival"), F.max("last_arrival").alias("last_arrival"), *[F.sum(c).alias(c) for c in counts]
    )
    length = (F.unix_micros("last_arrival") - F.unix_micros("first_arrival")) / 1_000_000
    return passes.select("route", "ind", "first_arrival", "last_arrival", length.alias("length_seconds"), *counts)


def producer_passes(spark: SparkSession, tables_dir: str, gap: timedelta = PASS_GAP, prefix: str = A.DEFAULT_PREFIX) -> DataFrame:
    """The producers' passes rebuilt from the records that landed: how long each took, and its records of each entity.

    A producer sends a post's three records one after another, by topic or by keyed
    stream. A pass with a count of 0 lacks that record; retries within the gap count too.
    """
    use_utc(spark)
    topics = {A.topic_name(e, prefix): e for e in A.ENTITIES}
    streams = {f"{STREAM_PREFIX}{prefix}-{e}": e for e in A.ENTITIES}
    archived = _entity_records(A.record_files(load(spark, tables_dir, "topic_messages")), "topic", topics, "topic", F.col("value"), "arrival_ts")
    streamed = _entity_records(
        load(spark, tables_dir, "stream_records"), "stream", streams, "stream_name", decode_base64_text(F.col("data")), "approximate_arrival_ts"
    )
    return group_passes(archived.unionByName(streamed), gap)


# ---------------------------------------------------------------- shards

def _shard_ends(n: int) -> Column:
    """The last hash range of each shard, from ``wanted``, the ranges where each share of the records is reached.

    Ends move up where two shares are reached in one range, and down where too few
    ranges would be left, so that every shard has at least one.
    """
    spread = F.transform("wanted", lambda end, i: end - i)
    return F.transform("wanted", lambda _, i: F.least(F.array_max(F.slice(spread, F.lit(1), i + 1)) + i, F.lit(RANGES - n) + i))


def split_points(records: DataFrame, n: int = DEFAULT_SHARDS) -> DataFrame:
    """Hash ranges that spread each stream's records evenly over ``n`` shards.

    ``records`` has ``stream_name`` and ``partition_key``. A key with more than 1/n of a
    stream's records cannot be balanced: it is named in ``large_keys`` and left out of
    ``records``. Shards differ from an equal share by about the records of one key.

    Records are counted by key and then by 2**20 ranges of hashes, so the steps that see a whole
    stream have a bounded number of rows however many records and keys there are.
    """
    if not 1 <= n <= RANGES:
        raise ValueError(f"the number of shards must be from 1 to {RANGES}")
    keys = records.groupBy("stream_name", "partition_key").agg(F.count(F.lit(1)).alias("n"))
    keys = keys.withColumn("hash", key_hash(F.col("partition_key"))).where("hash is not null")
    totals = keys.groupBy("stream_name").agg(F.sum("n").alias("total"))
    totals = totals.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(LANES - 1))))
    keys = keys.withColumn("lane", (F.col("hash") % LANES).cast("int")).join(totals, ["stream_name", "lane"])
    is_large = F.col("n") * n > F.col("total")
    ranges = keys.groupBy("stream_name", F.shiftright("hash", HASH_BITS - RANGE_BITS).alias("range")).agg(
        F.sum(F.when(is_large, 0).otherwise(F.col("n"))).alias("records"),
        F.collect_list(F.when(is_large, F.col("partition_key"))).alias("large"),
    )
    stream = Window.partitionBy("stream_name")
    ranges = ranges.withColumn("upto", F.sum("records").over(stream.orderBy("range"))).withColumn("all", F.sum("records").over(stream))

    def reached(i: int) -> Column:
        enough = (F.col("all") > 0) & (F.col("upto") * n >= F.col("all") * i)
        return F.coalesce(F.min(F.when(enough, F.col("range"))), F.lit(i * RANGES // n - 1))

    wanted = F.array(*[reached(i) for i in range(1, n)], F.lit(RANGES - 1).cast("long"))
    ends = ranges.groupBy("stream_name").agg(wanted.alias("wanted")).select("stream_name", _shard_ends(n).alias("ends"))
    loads = ranges.join(ends, "stream_name").groupBy(
        "stream_name", F.size(F.filter("ends", lambda end: end < F.col("range"))).alias("shard")
    ).agg(F.sum("records").alias("records"), F.array_sort(F.flatten(F.collect_list("large"))).alias("large_keys"))
    shards = ends.select("stream_name", "ends", F.posexplode("ends").alias("shard", "end"))
    start = F.when(F.col("shard") == 0, F.lit(0)).otherwise(F.get("ends", F.col("shard") - 1) + 1)
    width = 1 << (HASH_BITS - RANGE_BITS)
    return shards.join(loads, ["stream_name", "shard"], "left").select(
        "stream_name", "shard", (start * width).cast("long").alias("hash_from"), ((F.col("end") + 1) * width - 1).cast("long").alias("hash_to"),
        F.coalesce("records", F.lit(0)).alias("records"), F.coalesce("large_keys", F.array().cast("array<string>")).alias("large_keys"),
    )


def shard_split_points(spark: SparkSession, tables_dir: str, n: int = DEFAULT_SHARDS) -> DataFrame:
    """Per stream, the hash ranges that give ``n`` shards nearly equal load, and the keys too large to balance."""
    use_utc(spark)
    return split_points(load(spark, tables_dir, "stream_records"), n)
