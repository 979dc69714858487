"""Missing deliveries, reported while sends and archived records still come in."""

import json
import tempfile
from datetime import datetime, timedelta

from feedlake.schemas import SEND_RECEIPTS, TOPIC_MESSAGES
from feedlake.streaming.deliveries import report_missing_deliveries

BASE = datetime(2024, 2, 6)
MICRO = timedelta(microseconds=1)
HOUR = timedelta(hours=1)


def send(i, minutes, value="{}", target="demo.pin", status=200, place=True):
    """A made-up receipt; by default the record got offset ``i`` of partition 0."""
    response = json.dumps({"offsets": [{"partition": 0, "offset": i if place else None}]})
    return (i, target, None, value, status, response, BASE + timedelta(minutes=minutes))


def file(i, at, value="{}", topic="demo.pin", suffix=".json", partition=0):
    return (f"{topic}+{partition}+{i}{suffix}", topic, partition, i, None, value, BASE + at)


def land(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_each_missing_delivery_is_reported_once(spark):
    receipts, messages, out, checkpoint = (tempfile.mkdtemp(prefix="live-") for _ in range(4))

    def reported():
        report_missing_deliveries(spark, receipts, messages, out, checkpoint, files_per_trigger=1, timeout=300)
        return sorted(r.send_id for r in spark.read.parquet(out).collect())

    minute = timedelta(minutes=1)
    land(spark, receipts, [
        send(1, 0), send(2, 0), send(3, 0), send(4, 0), send(5, 0), send(6, 0, place=False), send(7, 0, status=500),
        send(8, 0, target="streaming-demo-pin"), send(9, 0, target="shopping.user"), send(10, 0), send(11, 0, '{"a":1}'), send(12, 50), send(13, 50),
    ], SEND_RECEIPTS)
    land(spark, messages, [
        file(1, minute), file(2, minute, suffix=".json.tmp"), file(3, minute, "{"), file(4, minute, partition=1), file(10, -minute), file(11, 0 * minute, '{"a":1}'),
    ], TOPIC_MESSAGES)
    assert reported() == []
    # 5 lands at the last moment, 10 came before its send. The second file is past the wait of the first sends only.
    land(spark, messages, [file(5, HOUR), file(1, HOUR + MICRO), file(2, HOUR + MICRO), file(12, 70 * minute)], TOPIC_MESSAGES)
    assert reported() == []
    land(spark, receipts, [send(14, 90), send(15, 91, status=500)], SEND_RECEIPTS)
    land(spark, messages, [file(98, 91 * minute)], TOPIC_MESSAGES)
    first = reported()
    assert first == [2, 3, 4, 6, 10]
    assert reported() == first
    land(spark, receipts, [send(16, 300, target="streaming-demo-pin", status=500)], SEND_RECEIPTS)
    land(spark, messages, [file(99, 300 * minute, suffix=".json.tmp")], TOPIC_MESSAGES)
    assert reported() == [2, 3, 4, 6, 10, 13, 14]
    rows = {r.send_id: tuple(r) for r in spark.read.parquet(out).collect()}
    assert rows[13] == (13, "demo.pin", "{}", BASE + 50 * minute)
