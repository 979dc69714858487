"""What counts as one JSON object, and what a field of another JSON type gives. All values are made up."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from feedlake.functions import intended_count, is_json_object, parse_iso_timestamp
from feedlake.operators.decode import explode_batches
from feedlake.operators.messages import from_messages
from feedlake.sources.archive import parse_records

OBJECTS = ['{}', ' {"a": {"b": "}"}} ', '{"a": "[", "b": [1, 2]}', '{"a":\n1}']
OTHERS = [
    None, "", "null", "[1]", "12", '{"a":1}{"a":2}', '{"a":1}}', '{"a":1} junk }', "{'a':1}", '{"a":1},{"b":2}', '{"a":NaN}',
    '{"a":1', '{"a":1}]', '{"a":1}]]}', '{"a":1}],[{"b":2}', '1,{"a":1}', '{"a":1},', "{a:1}",
    '{"a":1},0]', '{"a":1},0] junk', '{"a":1},0],[{"b":2}', '{"a":1},0] {"b":2}',
]


def test_only_one_whole_object_is_a_record(spark):
    df = spark.createDataFrame([(v,) for v in OBJECTS + OTHERS], "v string")
    assert [r[0] for r in df.select(is_json_object(F.col("v"))).collect()] == [True] * len(OBJECTS) + [False] * len(OTHERS)


def test_messages_that_are_no_record_keep_their_text(spark):
    values = ['{"index":3}', '{"index":3} junk', '{"index":3},0]', '{"index":"x"}', None]
    got = from_messages(spark.createDataFrame([("k", v) for v in values], "key string, value string"), StructType([StructField("index", LongType())])).collect()
    assert [(r["index"], r["_corrupt_record"]) for r in got] == [(3, None), *[(None, v) for v in values[1:]]]


def test_fields_of_another_type_are_null(spark):
    values = ['{"index": 5, "title": 12, "description": "12"}', '{"index": "5", "title": {"a": 1}, "description": null}']
    rows = parse_records(spark.createDataFrame([(v,) for v in values], "value string"), "pin").collect()
    assert [(r.is_record, r["index"], r.title, r.description) for r in rows] == [(True, 5, None, "12"), (True, None, None, None)]
    geo = parse_records(spark.createDataFrame([('{"latitude": "NaN", "longitude": 1.5}',)], "value string"), "geo").first()
    assert (geo.is_record, geo.latitude, geo.longitude) == (True, None, 1.5)


def test_items_that_are_no_objects_keep_their_place_in_a_batch(spark):
    body = '{"records": [1, {"data": "a", "partition-key": "7"}, null, {"data": {"b": 1}}]}'
    records, quarantine = explode_batches(spark.createDataFrame([(1, "s", body)], "request_id long, stream_name string, body string"))
    assert [(r.position, r.data, r.partition_key) for r in records.orderBy("position").collect()] == [
        (0, None, None), (1, "a", "7"), (2, None, None), (3, None, None),
    ]
    assert quarantine.count() == 0


@pytest.mark.parametrize("text,count", [("9" * 30 + "k", None), ("0" * 40 + "7k", 7000), ("2147483647", 2147483647), ("2147483648", None), ("2147.4836479M", 2147483647)])
def test_large_follower_counts(spark, text, count):
    assert spark.createDataFrame([(text,)], "v string").select(intended_count(F.col("v"))).first()[0] == count


def test_a_trailing_line_end_is_no_timestamp(spark):
    df = spark.createDataFrame([("2020-01-01",), ("2020-01-01\n",), ("2020-01-01T00:00:00\n",)], "v string")
    assert [r[0] is not None for r in df.select(parse_iso_timestamp(F.col("v"))).collect()] == [True, False, False]


def _archive(spark, folder, rows):
    schema = "file_path string, topic string, partition int, offset long, key string, value string, arrival_ts timestamp"
    data = [(f"t/{i}.json", topic, 0, i, None, value, when) for i, (topic, value, when) in enumerate(rows)]
    spark.createDataFrame(data, schema).write.parquet(f"{folder}/topic_messages.parquet")
    return str(folder)
