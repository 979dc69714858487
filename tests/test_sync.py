"""Finding and mending differences between source tables and the topic archive."""

import json
import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from feedlake.plans.sync import record_digest, source_changes, sync_source_changes
from feedlake.schemas import TABLES
from feedlake.tables import load
from table_checks import duck

ID = {"pin": "index", "geo": "ind", "user": "ind"}


@pytest.mark.parametrize("a,b,same", [
    ('{"a":1,"b":"x"}', ' { "b" : "x", "a" : 1.0 } ', True),
    ('{"a":0.00001}', '{"a":1E-5}', True),
    ('{"a":1e20}', '{"a":100000000000000000000}', True),
    ('{"a":9007199254740993}', '{"a":9007199254740992}', False),
    ('{"a":"\\u00e9"}', '{"a":"é"}', True),
    ('{"a":1}', '{"a":"1"}', False),
    ('{"a":null}', "{}", False),
    ('{"a":null}', '{"a":"null"}', False),
    ('{"a":"x"}', '{"a":"X"}', False),
    ('{"a":1,"b":2}', '{"a":2,"b":1}', False),
    ('{"a":true}', '{"a":1}', False),
    ('{"a":-0.5}', '{"a":-5e-1}', True),
    ('{"a":1.5}', '{"a":"1.5"}', False),
    ('{"a":1e999}', '{"a":"Infinity"}', False),
    ('{"a":-1e999}', '{"a":-2e999}', True),
    ('{"a":1,"a":2}', '{"a":2}', False),
])
def test_records_are_compared_by_meaning(spark, a, b, same):
    row = spark.createDataFrame([(a, b)], "a string, b string").select(record_digest(F.col("a")) == record_digest(F.col("b"))).first()
    assert row[0] is same


def test_the_type_of_a_value_is_looked_up_in_one_place(spark):
    """Looking it up builds and parses a schema text, so only numbers with several forms get there."""
    plan = spark.range(1).select(record_digest(F.col("id").cast("string")))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("schemaOfVariant") == 1


def test_only_the_latest_record_of_an_id_counts(spark):
    """Made-up users: one archived as it is, one outdated, one whose outdated record came earlier, one never archived."""
    source = spark.createDataFrame([(i, "A", "B", 30, None) for i in range(1, 5)], TABLES["user_source"])
    now = datetime(2024, 2, 6)
    record = lambda i, age: json.dumps({"age": age, "ind": i, "first_name": "A", "last_name": "B", "date_joined": None})
    archived = [(1, 30.0, 0), (2, 30, 0), (2, 31, 1), (3, 31, 0), (3, 30, 1), (9, 1, 0)]
    rows = [(f"{n}.json", "demo.user", 0, n, None, record(i, age), now + timedelta(hours=hour)) for n, (i, age, hour) in enumerate(archived)]
    rows += [("x.json", "demo.user", 0, 90, None, record(4, 30) + "]", now), ("y.tmp", "demo.user", 0, 91, None, record(4, 30), now)]
    got = source_changes(source, spark.createDataFrame(rows, TABLES["topic_messages"]), "user").collect()
    assert sorted((r.ind, r.change) for r in got) == [(2, "changed"), (4, "missing")]


def test_rows_without_id_and_repeated_rows(spark):
    """Made-up users: rows without an id give nothing, and each copy of a changed row gives a message."""
    source = spark.createDataFrame([(None, "A", "B", 30, None)] * 2 + [(1, "A", "B", 30, None)] * 2 + [(1, "A", "B", 31, None), (2, None, None, None, None)], TABLES["user_source"])
    record = json.dumps({"ind": 1, "first_name": "A", "last_name": "B", "age": 31, "date_joined": None})
    values = [record, None, "", '{"ind": null}', '{"ind": "2"}']
    archived = [(f"{n}.json", "demo.user", 0, n, None, value, datetime(2024, 2, 6)) for n, value in enumerate(values)]
    got = source_changes(source, spark.createDataFrame(archived, TABLES["topic_messages"]), "user").collect()
    assert sorted((r.ind, r.change, json.loads(r.value)["age"]) for r in got) == [(1, "changed", 30), (1, "changed", 30), (2, "missing", None)]


def test_each_text_is_read_once(spark, small_dir):
    """Reading JSON is most of the work, so no filter or join may repeat it."""
    plan = source_changes(load(spark, small_dir, "user_source"), load(spark, small_dir, "topic_messages"), "user")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 4  # a digest on each side, the object check and the archived record's id


def expected_changes(tables_dir):
    """The same comparison with Python's own JSON reader."""
    con, out = duck(tables_dir), {}
    for entity, id_field in ID.items():
        latest = {}
        for arrival, path, value in con.execute(f"SELECT arrival_ts, file_path, value FROM topic_messages WHERE topic = 'demo.{entity}' AND suffix(file_path, '.json')").fetchall():
            try:
                record = json.loads(value)
                key = record[id_field] if isinstance(record, dict) and type(record.get(id_field)) is int else None
            except (TypeError, ValueError):
                continue
            if key is not None and (key not in latest or (arrival, path) > latest[key][:2]):
                latest[key] = (arrival, path, record)
        rows = con.execute(f"SELECT * FROM {entity}_source")
        names = [c[0] for c in rows.description]
        for row in rows.fetchall():
            record = {n: v.replace(tzinfo=None).isoformat() if isinstance(v, datetime) else v for n, v in zip(names, row)}
            old = latest.get(record[id_field])
            # Python counts True as 1; no source column is boolean, so a plain comparison would accept only that.
            if old is None or old[2] != record:
                out[f"demo.{entity}", record[id_field]] = ("missing" if old is None else "changed", record)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_changes_match_python_and_archiving_them_ends_them(spark, tmp_path, scale):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    changes = sync_source_changes(spark, tables_dir)
    got = {(r.topic, r.ind): (r.change, json.loads(r.value)) for r in changes.collect()}
    assert got == expected_changes(tables_dir)

    messages = spark.read.schema(TABLES["topic_messages"]).parquet(f"{tables_dir}/topic_messages.parquet")
    later = messages.agg(F.max("arrival_ts")).first()[0] + timedelta(days=1)
    added = changes.select(
        F.concat(F.lit("new/"), "topic", F.lit("-"), "ind", F.lit(".json")).alias("file_path"), "topic", F.lit(0).alias("partition"),
        F.col("ind").alias("offset"), F.lit(None).cast("string").alias("key"), "value", F.lit(later).alias("arrival_ts"),
    )
    messages.unionByName(added).write.parquet(f"{tmp_path}/topic_messages.parquet")
    for entity in ID:
        os.symlink(f"{tables_dir}/{entity}_source.parquet", f"{tmp_path}/{entity}_source.parquet")
    assert sync_source_changes(spark, str(tmp_path)).count() == 0
