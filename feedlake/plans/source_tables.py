"""Jobs over the relational source tables: posts, their locations and posters.

These cover the cleaning transforms applied directly to the source, column
profiles and consistency checks, positional lookups and seeded samples, and
encoding rows as topic messages or keyed-stream envelopes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedlake.functions import compat_count, coordinates, full_name, intended_count, iso_timestamp
from feedlake.operators import clean as C
from feedlake.operators.profile import profile_table
from feedlake.operators.messages import STREAM_PREFIX, keyed_envelope, record_value, route, to_messages
from feedlake.operators import sampling as S
from feedlake.operators.sampling import DEFAULT_SEED
from feedlake.session import use_utc
from feedlake.sources.relational import read_in_slices
from feedlake.tables import load

SOURCES = {"pin": ("pin_source", "index"), "geo": ("geo_source", "ind"), "user": ("user_source", "ind")}


def _load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return load(spark, tables_dir, name)


# ---------------------------------------------------------------- cleaning on the source

def clean_pin_source_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The compatible pin cleaning applied directly to the relational post table."""
    return C.clean_pin(_load(spark, tables_dir, "pin_source"))


def clean_pin_intent(spark: SparkSession, tables_dir: str, placeholders: Sequence[str] = C.DEFAULT_PLACEHOLDERS) -> DataFrame:
    """Posts cleaned as intended: placeholders to NULL, counts read by value."""
    return C.clean_pin_intent(_load(spark, tables_dir, "pin_source"), placeholders)


def fill_strings(spark: SparkSession, tables_dir: str, value: str = C.DEFAULT_FILL) -> DataFrame:
    """The post table with every NULL text replaced by ``value``."""
    return C.fill_strings(_load(spark, tables_dir, "pin_source"), value)


def null_placeholders(spark: SparkSession, tables_dir: str, placeholders: Sequence[str] = C.DEFAULT_PLACEHOLDERS) -> DataFrame:
    """The post table with empty and placeholder texts turned into NULL."""
    return C.null_placeholders(_load(spark, tables_dir, "pin_source"), placeholders)


def widen_numerics(spark: SparkSession, tables_dir: str, exclude: Sequence[str] = ()) -> DataFrame:
    """The user table with every numeric column not excluded cast to double."""
    return C.widen_numerics(_load(spark, tables_dir, "user_source"), exclude)


def conform_pin_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The post table renamed, pruned and ordered to the clean layout, values unchanged."""
    return C.conform_pin(_load(spark, tables_dir, "pin_source"))


def _count_map(spark: SparkSession, tables_dir: str, parse) -> DataFrame:
    pins = _load(spark, tables_dir, "pin_source")
    counts = pins.groupBy(F.col("follower_count").alias("raw")).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.select("raw", parse(F.col("raw")).alias("count"), "occurrences")


def follower_counts_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw follower-count text with its compatible integer and its frequency."""
    return _count_map(spark, tables_dir, compat_count)


def follower_counts_intent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw follower-count text with its intended value and its frequency."""
    return _count_map(spark, tables_dir, intended_count)


def iso_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source datetimes rendered as the ISO text producers put into messages."""
    geo = _load(spark, tables_dir, "geo_source").select(
        F.lit("geo").alias("source"), "ind", iso_timestamp(F.col("timestamp")).alias("iso")
    )
    user = _load(spark, tables_dir, "user_source").select(
        F.lit("user").alias("source"), "ind", iso_timestamp(F.col("date_joined")).alias("iso")
    )
    return geo.unionByName(user)


def coordinates_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source location with ``[latitude, longitude]`` as one array."""
    geo = _load(spark, tables_dir, "geo_source")
    return geo.select("ind", "country", coordinates(F.col("latitude"), F.col("longitude")).alias("coordinates"), "timestamp")


def full_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source poster row with first and last name joined into ``user_name``."""
    users = _load(spark, tables_dir, "user_source")
    return users.select("ind", full_name(F.col("first_name"), F.col("last_name")).alias("user_name"), "age", "date_joined")


# ---------------------------------------------------------------- profiles and checks

def profile_source_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column profiles of the three source tables."""
    out = None
    for table in ("pin_source", "geo_source", "user_source"):
        p = profile_table(_load(spark, tables_dir, table), table)
        out = p if out is None else out.unionByName(p)
    return out


def coordinate_range_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source locations with a missing or out-of-range coordinate, with the first reason."""
    lat, lon = F.col("latitude"), F.col("longitude")
    reason = (
        F.when(lat.isNull(), F.lit("null_latitude"))
        .when(lon.isNull(), F.lit("null_longitude"))
        .when((lat < -90) | (lat > 90), F.lit("latitude_range"))
        .when((lon < -180) | (lon > 180), F.lit("longitude_range"))
    )
    geo = _load(spark, tables_dir, "geo_source")
    return geo.select("ind", "latitude", "longitude", reason.alias("reason")).where(F.col("reason").isNotNull())


def source_alignment_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids missing from at least one of the three source tables.

    The ids are unioned with a bit per table and OR-ed per id: one shuffle
    with map-side partial aggregation, instead of two full outer joins.
    """
    bits = None
    for bit, (entity, (table, id_col)) in zip((1, 2, 4), SOURCES.items()):
        ids = _load(spark, tables_dir, table).select(F.col(id_col).alias("id"), F.lit(bit).alias("bit"))
        bits = ids if bits is None else bits.unionByName(ids)
    present = bits.groupBy("id").agg(F.bit_or("bit").alias("bits")).where(F.col("bits") != 7)
    return present.select(
        "id",
        (F.col("bits").bitwiseAND(1) != 0).alias("in_pin"),
        (F.col("bits").bitwiseAND(2) != 0).alias("in_geo"),
        (F.col("bits").bitwiseAND(4) != 0).alias("in_user"),
    )


def read_source_pins(spark: SparkSession, tables_dir: str, slices: int = 8) -> DataFrame:
    """The whole post table read as parallel slices of ``index``, declared schema."""
    use_utc(spark)
    return read_in_slices(lambda: load(spark, tables_dir, "pin_source"), "index", slices)


# ---------------------------------------------------------------- lookups and samples

def slice_rows(spark: SparkSession, tables_dir: str, offset: int = 0, n: int = 1) -> DataFrame:
    """Rows at positions ``offset .. offset+n-1`` of the post table in id order."""
    return S.slice_rows(_load(spark, tables_dir, "pin_source"), "index", offset, n)


def sample_rows(
    spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = DEFAULT_SEED, max_offset: int | None = None
) -> DataFrame:
    """``n`` seeded draws with replacement of post ids, independent of partitioning."""
    pins = _load(spark, tables_dir, "pin_source")
    return S.sample_rows(pins.select("index"), "index", n, seed, max_offset)


def _aligned(spark: SparkSession, tables_dir: str, n: int, seed: int, max_offset: int | None):
    tables = {e: (_load(spark, tables_dir, t), id_col) for e, (t, id_col) in SOURCES.items()}
    return S.aligned_sample(tables, n, seed, max_offset)


def aligned_sample(
    spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = DEFAULT_SEED, max_offset: int | None = None
) -> DataFrame:
    """Seeded positions drawn once; the id at that position in each source table."""
    draws, _ = _aligned(spark, tables_dir, n, seed, max_offset)
    return draws.select(
        "draw", F.col("pin_id").alias("pin_index"), F.col("geo_id").alias("geo_ind"), F.col("user_id").alias("user_ind")
    )


def _sampled_messages(spark, tables_dir, n, seed, max_offset) -> DataFrame:
    _, rows = _aligned(spark, tables_dir, n, seed, max_offset)
    out = None
    for entity, (table, id_col) in SOURCES.items():
        df = rows[entity]
        record = record_value(df.drop("draw"))
        msgs = df.select("draw", F.lit(entity).alias("entity"), F.col(id_col).alias("ind"), record.alias("value"))
        out = msgs if out is None else out.unionByName(msgs)
    return out


def sample_to_topics(
    spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = DEFAULT_SEED,
    max_offset: int | None = None, prefix: str = "demo",
) -> DataFrame:
    """An aligned seeded sample, each drawn row encoded as a message for its entity's topic."""
    msgs = _sampled_messages(spark, tables_dir, n, seed, max_offset)
    return msgs.select("draw", F.concat(F.lit(prefix + "."), F.col("entity")).alias("topic"), "ind", "value")


def sample_to_keyed_envelopes(
    spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = DEFAULT_SEED,
    max_offset: int | None = None, prefix: str = "demo", key_by_id: bool = False,
) -> DataFrame:
    """The same aligned sample wrapped in keyed-stream envelopes (stream name, data, key)."""
    msgs = _sampled_messages(spark, tables_dir, n, seed, max_offset)
    stream = F.concat(F.lit(f"{STREAM_PREFIX}{prefix}-"), F.col("entity"))
    key = F.col("ind").cast("string") if key_by_id else stream
    return msgs.select(
        "draw", stream.alias("stream_name"), key.alias("partition_key"),
        keyed_envelope(stream, F.col("value"), key).alias("body"),
    )


# ---------------------------------------------------------------- encoding

def pin_messages(spark: SparkSession, tables_dir: str, prefix: str = "demo") -> DataFrame:
    """Every post encoded as a JSON message for the pin topic, all columns and NULLs kept."""
    return to_messages(_load(spark, tables_dir, "pin_source"), f"{prefix}.pin", id_col="index")


def route_entities(spark: SparkSession, tables_dir: str, prefix: str = "demo") -> DataFrame:
    """All three source tables encoded and routed to their own topics in one message frame."""
    tables = {e: (_load(spark, tables_dir, t), id_col) for e, (t, id_col) in SOURCES.items()}
    return route(tables, prefix)
