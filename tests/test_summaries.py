"""Schemas and daily counts that are kept up to date, against Python's own JSON reader over all records."""

import json
import tempfile
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from table_checks import data_dir, duck

from feedlake.commits import committed_folders
from feedlake.schemas import TOPIC_MESSAGES
from feedlake.streaming import summaries

TOPICS = {"demo.pin": "index", "demo.geo": "ind", "demo.user": "ind"}
BASE = datetime(2024, 2, 6, 12)


def messages(rows):
    """Made-up archive rows of (topic, day, value)."""
    return [(f"{t}+{n}.json", t, 0, n, None, v, BASE + timedelta(days=d)) for n, (t, d, v) in enumerate(rows)]


def objects(rows):
    def refuse(_):
        raise ValueError

    for path, topic, _, _, _, value, at in rows:
        if topic in TOPICS and path.endswith(".json") and value is not None:
            try:
                record = json.loads(value, parse_float=lambda text: 0.5, parse_constant=refuse)
            except ValueError:
                continue
            if isinstance(record, dict):
                yield topic, at.date(), record


def kind(v):
    names = {bool: "boolean", int: "bigint", float: "double", str: "string", list: "array", dict: "object", type(None): "null"}
    return names[type(v)]


def expected_drift(rows):
    days = defaultdict(set)
    for topic, day, record in objects(rows):
        for field, v in record.items():
            days[topic, field, kind(v)].add(day)
    since = {}
    for (topic, field, _), seen in days.items():
        since[topic, field] = min(since.get((topic, field), date.max), min(seen))
    change = lambda t, f, k, first: "new_field" if first == since[t, f] else "new_null" if k == "null" else "new_type"
    return sorted((t, f, k, change(t, f, k, min(seen)), min(seen), max(seen)) for (t, f, k), seen in days.items())


def expected_rolling(rows):
    ids = defaultdict(list)
    for topic, day, record in objects(rows):
        if type(record.get(TOPICS[topic])) is int:
            ids[topic, day].append(record[TOPICS[topic]])
    out = {}
    for topic in {t for t, _ in ids}:
        known = [d for t, d in ids if t == topic]
        for day in (min(known) + timedelta(days=n) for n in range((max(known) - min(known)).days + 1)):
            for w in (1, 7, 30):
                found = [i for n in range(w) for i in ids.get((topic, day - timedelta(days=n)), ())]
                out[topic, day, w] = (len(set(found)), len(found))
    return out


class Archive:
    """A folder where record files land, with both summaries of it."""

    def __init__(self, spark):
        self.spark = spark
        self.landing, self.types, self.days, self.checkpoint = (tempfile.mkdtemp(prefix="summary-") for _ in range(4))

    def land(self, rows):
        self.spark.createDataFrame(rows, TOPIC_MESSAGES).coalesce(1).write.mode("append").parquet(self.landing)

    def update(self):
        summaries.track_schemas(self.spark, self.landing, self.types, f"{self.checkpoint}/types", files_per_trigger=1, timeout=300)
        summaries.track_daily_posts(self.spark, self.landing, self.days, f"{self.checkpoint}/days", files_per_trigger=1, timeout=300)

    def check(self, rows):
        assert sorted(map(tuple, summaries.schema_drift(self.spark, self.types).collect())) == expected_drift(rows)
        got = {(r.topic, r.day, r.window_days): (r.posts, r.records) for r in summaries.rolling_distinct_posts(self.spark, self.days).collect()}
        want = expected_rolling(rows)
        assert got.keys() == want.keys()
        for key, (posts, records) in want.items():
            assert got[key][1] == records and abs(got[key][0] - posts) <= 0.05 * posts


def test_summaries_follow_the_archive_run_by_run(spark):
    first = messages([
        ("demo.pin", 2, '{"index": 1, "title": "t", "n": 1.0, "big": 123456789012345678901234567890}'), ("demo.pin", 2, '{"index": 1, "title": null, "n": 1e2}'),
        ("demo.geo", 0, '{"ind": 1, "at": [1], "Ind": {"a": 1}}'), ("demo.geo", 9, '{"ind": 1.5, "at": true}'), ("demo.pin", 0, '{"index": 9'),
        ("demo.pin", 0, "[1]"), ("demo.pin", 0, None), ("shopping.user", 0, '{"ind": 4}'), ("demo.user", 3, "{}"),
    ])
    later = messages([("demo.pin", 5, '{"index": "2", "title": 5, "n": 7}'), ("demo.pin", 0, '{"index": 3, "title": null}'), ("demo.geo", 4, '{"ind": 2, "at": null}')])
    archive = Archive(spark)
    archive.land(first)
    archive.update()
    archive.check(first)
    versions = committed_folders(spark, archive.days)
    archive.update()
    assert committed_folders(spark, archive.days) == versions
    archive.land(later)
    archive.update()
    archive.check(first + later)
    total = {r.topic: (r.posts, r.records) for r in summaries.posts_between(spark, archive.days, "2024-02-06", "2024-02-08").collect()}
    assert total == {"demo.pin": (2, 3), "demo.geo": (1, 1)}


def test_a_repeated_micro_batch_counts_once(spark):
    """The last micro-batch runs again where its checkpoint was not written."""
    rows = messages([("demo.pin", 0, '{"index": 1}'), ("demo.pin", 0, '{"index": 2}')])
    archive = Archive(spark)
    archive.land(rows)
    archive.update()
    archive.checkpoint = tempfile.mkdtemp(prefix="summary-")
    archive.update()
    archive.check(rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_summaries_of_the_stored_archive(spark, scale):
    rows = duck(data_dir(scale)).execute("SELECT file_path, topic, partition, \"offset\", key, value, arrival_ts FROM topic_messages ORDER BY hash(file_path)").fetchall()
    archive = Archive(spark)
    stored = spark.read.parquet(f"{data_dir(scale)}/topic_messages.parquet")
    stored.repartition(2).write.mode("append").parquet(archive.landing)
    archive.update()
    archive.check(rows)
