"""Column expressions on hand-built edge cases."""

import base64
import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from feedlake.functions import (
    base64_text,
    compat_count,
    coordinates,
    decode_base64_text,
    full_name,
    intended_count,
    is_json_object,
    iso_timestamp,
    json_string,
    parse_iso_timestamp,
)
from feedlake.operators.messages import keyed_envelope, partition_for, put_record_request, topic_envelope

# raw text, compatible count, intended count
COUNTS = [
    ("0", 0, 0), ("532", 532, 532), (" 12 ", 12, 12), ("\t7\n", 7, 7), ("25k", 25000, 25000),
    ("3M", 3000000, 3000000), ("1.5k", 1, 1500), (".5k", 0, 500), ("12K", None, 12000),
    ("3m", None, 3000000), ("1,200", None, 1200), ("1kk", 1000000, None), ("k", 0, None),
    ("-3k", -3000, None), ("1e3", None, None), ("2147M", 2147000000, 2147000000),
    ("3000M", None, None), ("n/a", None, None), ("", None, None), (None, None, None),
    ("0.0000009m", None, 0), ("1.9999999k", 1, 1999), ("+5", 5, None), ("2147483647", 2147483647, 2147483647),
    ("2147483648", None, None), ("1.", 1, 1), ("unknown", None, None),
]


def test_follower_counts(spark):
    df = spark.createDataFrame([(r,) for r, _, _ in COUNTS], "raw string")
    got = {r.raw: (r.c, r.i) for r in df.select("raw", compat_count(F.col("raw")).alias("c"), intended_count(F.col("raw")).alias("i")).collect()}
    for raw, compat, intent in COUNTS:
        assert got[raw] == (compat, intent), raw


# text, expected UTC timestamp or None
TIMES = [
    ("2021-03-04T05:06:07.000120", datetime(2021, 3, 4, 5, 6, 7, 120)),
    ("2021-03-04T05:06:07+02:00", datetime(2021, 3, 4, 3, 6, 7)),
    ("2021-03-04T05:06:07.5-01:30", datetime(2021, 3, 4, 6, 36, 7, 500000)),
    ("2021-03-04", datetime(2021, 3, 4)),
    ("2021-02-30T00:00:00", None), ("", None), ("2021-03-04 05:06:07", None),
    ("2021-03-04T24:00:00", None), ("2021-03-04T05:06:60", None), ("2021-03-04T05:06:07.1234567", None),
    ("1970-01-01T00:00:00", datetime(1970, 1, 1)), ("2020-02-29T23:59:59.999999", datetime(2020, 2, 29, 23, 59, 59, 999999)),
    (None, None),
]


def test_parse_iso_timestamp(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIMES], "t string")
    got = {r.t: r.p for r in df.select("t", parse_iso_timestamp(F.col("t")).alias("p")).collect()}
    for text, want in TIMES:
        assert got[text] == want, text


def test_iso_timestamp_round_trip(spark):
    values = [datetime(2020, 6, 11, 19, 16, 17, 567961), datetime(2020, 6, 11, 19, 16, 17), datetime(1969, 12, 31, 23, 59, 59, 5)]
    df = spark.createDataFrame([(v,) for v in values], "ts timestamp")
    rows = df.select("ts", iso_timestamp(F.col("ts")).alias("iso")).select("ts", "iso", parse_iso_timestamp(F.col("iso")).alias("back")).collect()
    assert [r.iso for r in rows] == ["2020-06-11T19:16:17.567961", "2020-06-11T19:16:17", "1969-12-31T23:59:59.000005"]
    assert all(r.back == r.ts for r in rows)


def test_names_and_coordinates(spark):
    df = spark.createDataFrame(
        [("Zoë", "Ng", 51.5, -0.25), ("Zoë", None, None, 200.0), ("", "Ng", 1.0, 2.0)],
        "first string, last string, lat double, lon double",
    )
    rows = df.select(full_name(F.col("first"), F.col("last")).alias("n"), coordinates(F.col("lat"), F.col("lon")).alias("c")).collect()
    assert [r.n for r in rows] == ["Zoë Ng", None, " Ng"]
    assert [r.c for r in rows] == [[51.5, -0.25], [None, 200.0], [1.0, 2.0]]


# A made-up record in the shape the producers send.
RECORD = '{"index": 1, "name": "Maya \\ud83d\\ude00 Zoë", "age": 25, "role": "engineer", "note": null, "text": "' + "x" * 80 + '"}'


def test_envelopes_and_base64(spark):
    df = spark.createDataFrame([(RECORD, "streaming-demo-pin", "7")], "v string, s string, k string")
    row = df.select(
        topic_envelope(F.col("v")).alias("t"),
        keyed_envelope(F.col("s"), F.col("v"), F.col("k")).alias("k"),
        put_record_request(F.col("s"), F.col("v"), F.col("k")).alias("p"),
        base64_text(F.col("v")).alias("b"),
        json_string(F.lit(None).cast("string")).alias("nul"),
    ).first()
    rec = json.loads(RECORD)
    assert json.loads(row.t) == {"records": [{"value": rec}]}
    assert json.loads(row.k) == {"stream-name": "streaming-demo-pin", "Data": rec, "PartitionKey": "7"}
    put = json.loads(row.p)
    assert put["StreamName"] == "streaming-demo-pin" and put["PartitionKey"] == "7"
    assert "\n" not in row.b and "\r" not in row.b and len(row.b) > 76
    assert base64.b64decode(put["Data"]).decode("utf-8") == RECORD
    assert row.nul == "null"


def test_decode_base64_strict(spark):
    good = base64.b64encode(RECORD.encode()).decode()
    wrapped = "\r\n".join(good[i:i + 76] for i in range(0, len(good), 76))
    # Made-up bodies: invalid base64, missing padding, invalid UTF-8.
    cases = [(good, RECORD), (wrapped, RECORD), ("eA=", None), ("eA", None), ("e A==", None), ("/w==", None), (None, None), ("", "")]
    df = spark.createDataFrame([(c,) for c, _ in cases], "d string")
    got = [r.t for r in df.select(decode_base64_text(F.col("d")).alias("t")).collect()]
    assert got == [w for _, w in cases]


def test_is_json_object(spark):
    # Made-up values: valid object, array, cut-short text, scalar, trailing junk.
    cases = [('{"a": 1}', True), ('[{"a": 1}]', False), ('{"a": 1', False), ('"x"', False), ('{"a":1} junk', False),
             ("", False), (None, False), ('  {"a": {"b": [1, 2]}}  ', True)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "v string")
    assert [r.o for r in df.select(is_json_object(F.col("v")).alias("o")).collect()] == [w for _, w in cases]


@pytest.mark.parametrize("n", [1, 5, 7])
def test_partition_for_is_stable_and_in_range(spark, n):
    import hashlib

    keys = ["streaming-demo-pin", "37", "", "é"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r.p for r in df.select(partition_for(F.col("k"), n).alias("p")).collect()]
    want = [int(hashlib.md5(k.encode()).hexdigest()[:8], 16) * n // 2 ** 32 for k in keys]
    assert got == want
