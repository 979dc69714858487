"""Declared schemas: raw records, clean tables and the stored input tables.

Declaring them keeps reads free of an inference pass over the data and keeps
types stable from run to run.
"""

from pyspark.sql import types as T

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Text columns of a post, in the order of the clean layout.
PIN_TEXT_COLUMNS = [
    "unique_id", "title", "description", "follower_count", "poster_name", "tag_list",
    "is_image_or_video", "image_src", "save_location", "category",
]

# Record shapes as they travel in messages (one JSON object per record).
PIN_RECORD = _struct(("index", L), *[(c, S) for c in PIN_TEXT_COLUMNS], ("downloaded", L))
GEO_RECORD = _struct(("ind", L), ("timestamp", S), ("latitude", D), ("longitude", D), ("country", S))
USER_RECORD = _struct(("ind", L), ("first_name", S), ("last_name", S), ("age", L), ("date_joined", S))

RECORD_SCHEMAS = {"pin": PIN_RECORD, "geo": GEO_RECORD, "user": USER_RECORD}
# The id field of each entity's records.
ID_FIELDS = {"pin": "index", "geo": "ind", "user": "ind"}

# Clean layouts.
CLEAN_PIN_COLUMNS = [
    "ind", "unique_id", "title", "description", "follower_count", "poster_name", "tag_list",
    "is_image_or_video", "image_src", "save_location", "category",
]
CLEAN_PIN = _struct(("ind", L), *[(c, I if c == "follower_count" else S) for c in CLEAN_PIN_COLUMNS[1:]])
CLEAN_GEO = _struct(("ind", L), ("country", S), ("coordinates", T.ArrayType(D, True)), ("timestamp", TS))
CLEAN_USER = _struct(("ind", L), ("user_name", S), ("age", L), ("date_joined", TS))

# Stored input tables.
PIN_SOURCE = _struct(("index", L), *[(c, S) for c in PIN_TEXT_COLUMNS], ("downloaded", L))
GEO_SOURCE = _struct(("ind", L), ("timestamp", TS), ("latitude", D), ("longitude", D), ("country", S))
USER_SOURCE = _struct(("ind", L), ("first_name", S), ("last_name", S), ("age", L), ("date_joined", TS))
TOPIC_MESSAGES = _struct(
    ("file_path", S), ("topic", S), ("partition", I), ("offset", L), ("key", S), ("value", S),
    ("arrival_ts", TS),
)
STREAM_RECORDS = _struct(
    ("sequence_number", S), ("stream_name", S), ("shard_id", S), ("partition_key", S), ("data", S),
    ("approximate_arrival_ts", TS),
)
PUT_BATCHES = _struct(("request_id", L), ("stream_name", S), ("body", S), ("received_at", TS))
SEND_RECEIPTS = _struct(
    ("send_id", L), ("target", S), ("key", S), ("value", S), ("status", I), ("response", S),
    ("sent_at", TS),
)

TABLES = {
    "pin_source": PIN_SOURCE,
    "geo_source": GEO_SOURCE,
    "user_source": USER_SOURCE,
    "topic_messages": TOPIC_MESSAGES,
    "stream_records": STREAM_RECORDS,
    "put_batches": PUT_BATCHES,
    "send_receipts": SEND_RECEIPTS,
}
