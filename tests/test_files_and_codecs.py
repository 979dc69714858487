"""File archive write/read round trip, entity routing, and decoding as the inverse of encoding."""

import json
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlake.operators.messages import from_messages, keyed_envelope, put_record_request, to_messages, topic_envelope
from feedlake.schemas import PIN_RECORD
from feedlake.sinks.archive import write_archive


def _messages(spark):
    # Made-up archive rows: two pin records in two partitions, a cut-short one, a geo record.
    rows = [
        ("demo.pin", 0, '{"index": 1, "title": "a", "follower_count": "25k"}'),
        ("demo.pin", 1, '{"index": 2, "title": "Zoë 😀", "follower_count": null}'),
        ("demo.pin", 1, '{"index": 3, "tit'),
        ("demo.geo", 0, '{"ind": 1, "latitude": 51.5, "longitude": -0.25, "timestamp": "2020-01-01", "country": "X"}'),
    ]
    return spark.createDataFrame(rows, "topic string, partition int, value string")


# Made-up record texts; hypothesis varies the text field, including non-ASCII and quotes.
@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(title=st.text(max_size=120), count=st.one_of(st.none(), st.integers(-2**40, 2**40)))
def test_decoding_inverts_encoding(spark, title, count):
    src = spark.createDataFrame([(7, title, count)], "index bigint, title string, downloaded bigint")
    msgs = to_messages(src, "demo.pin", id_col="index")
    bodies = msgs.select(
        F.col("key"),
        F.col("value").alias("plain"),
        topic_envelope(F.col("value")).alias("topic"),
        keyed_envelope(F.lit("s"), F.col("value"), F.lit("k")).alias("keyed"),
        put_record_request(F.lit("s"), F.col("value"), F.lit("k")).alias("put_record"),
    )
    for envelope, column in [(None, "plain"), ("topic", "topic"), ("keyed", "keyed"), ("put_record", "put_record")]:
        decoded = from_messages(bodies.select("key", F.col(column).alias("value")), PIN_RECORD, envelope).collect()
        assert len(decoded) == 1
        row = decoded[0]
        assert (row["index"], row.title, row.downloaded, row._corrupt_record) == (7, title, count, None), envelope


def test_put_records_batches_decode_in_order(spark):
    recs = [json.dumps({"index": i, "title": f"t{i}"}) for i in range(3)]
    import base64

    body = json.dumps({"StreamName": "s", "Records": [{"Data": base64.b64encode(r.encode()).decode(), "PartitionKey": "k"} for r in recs]})
    df = spark.createDataFrame([(None, body)], "key string, value string")
    got = [r["index"] for r in from_messages(df, PIN_RECORD, "put_records").collect()]
    assert got == [0, 1, 2]
