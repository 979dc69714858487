"""Posts merged from the topic archive and the keyed streams."""

import base64
import json
from datetime import datetime, timedelta

from feedlake.commits import read_latest
from feedlake.plans import posts
from feedlake.schemas import STREAM_RECORDS, TOPIC_MESSAGES
from table_checks import spark_rows

START = datetime(2024, 2, 6)


def record(entity, ind, **fields):
    return json.dumps({"index" if entity == "pin" else "ind": ind, **fields})


def test_the_first_record_by_either_route_counts(spark, tmp_path):
    """Made-up posts: 1 archived, 2 only streamed, 3 by both routes, 4 without a user."""
    archived = [("pin", 1, "a", 5), ("geo", 1, "X", 5), ("user", 1, None, 5), ("pin", 3, "late", 9), ("geo", 3, "tie", 7), ("pin", 4, "a", 1), ("geo", 4, "X", 1)]
    streamed = [("pin", 1, "later", 6), ("pin", 2, "b", 1), ("geo", 2, "Y", 1), ("user", 2, None, 1), ("pin", 3, "first", 8), ("geo", 3, "lost", 7), ("user", 3, None, 2)]
    named = {"pin": "category", "geo": "country", "user": "last_name"}
    value = lambda entity, ind, text: record(entity, ind, **{named[entity]: text})
    messages = [(f"topics/{i}.json", f"demo.{e}", 0, i, None, value(e, ind, t), START + timedelta(hours=h)) for i, (e, ind, t, h) in enumerate(archived)]
    messages += [("topics/bad.json", "demo.pin", 0, 98, None, "{", START), ("topics/x.tmp", "demo.user", 0, 99, None, record("user", 4), START)]
    body = lambda text: base64.b64encode(text.encode()).decode()
    records = [(str(100 + i), f"streaming-demo-{e}", "s", "k", body(value(e, ind, t)), START + timedelta(hours=h)) for i, (e, ind, t, h) in enumerate(streamed)]
    records += [("900", "streaming-demo-geo", "s", "k", "%%%", START), ("901", "streaming-demo-geo", "s", "k", None, START)]
    spark.createDataFrame(messages, TOPIC_MESSAGES).write.parquet(f"{tmp_path}/topic_messages.parquet")
    spark.createDataFrame(records, STREAM_RECORDS).write.parquet(f"{tmp_path}/stream_records.parquet")
    for _ in range(2):
        merged = posts.merge_topic_and_stream_posts(spark, str(tmp_path), f"{tmp_path}/out")
        assert sorted((r.ind, r.category, r.country, r.in_archive) for r in merged.collect()) == [(1, "a", "X", True), (2, "b", "Y", False), (3, "first", "tie", False)]
    bad = read_latest(spark, f"{tmp_path}/out/merged_posts_quarantine").collect()
    assert sorted((r.topic, r.file_path, r.sequence_number) for r in bad) == [
        ("demo.geo", None, "900"), ("demo.geo", None, "901"), ("demo.pin", "topics/bad.json", None),
    ]


def test_posts_marked_as_archived_are_those_of_the_archive(spark, odd_dir):
    merged = posts.merge_topic_and_stream_posts(spark, odd_dir)
    archived = spark_rows(posts.join_clean_entities(spark, odd_dir).select("ind"))
    assert sorted(spark_rows(merged.where("in_archive").select("ind"))) == sorted(archived)
    assert merged.count() > len(archived) and merged.select("ind").distinct().count() == merged.count()
