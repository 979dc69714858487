"""Jobs over the source tables against their DuckDB statements, plus encoding laws."""

import json

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same, duck
from feedlake.plans import source_tables as st
from feedlake.plans.sql import load_sql

WITH_SQL = [
    "clean_pin_source_compat",
    "clean_pin_intent",
    "fill_strings",
    "null_placeholders",
    "widen_numerics",
    "conform_pin_columns",
    "follower_counts_compat",
    "follower_counts_intent",
    "iso_timestamps",
    "coordinates_array",
    "full_names",
    "coordinate_range_check",
    "source_alignment_check",
    "read_source_pins",
    "profile_source_tables",
    "slice_rows",
    "sample_rows",
    "aligned_sample",
]


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, small_dir, odd_dir, name, which):
    tables_dir = small_dir if which == "small" else odd_dir
    df = getattr(st, name)(spark, tables_dir)
    assert_same(df, duck(tables_dir), load_sql(name))


def _source_records(con, table):
    rows = con.execute(f"SELECT * FROM {table}").fetchall()
    cols = [d[0] for d in con.description]
    return rows, cols


def test_pin_messages_parse_back_to_source_rows(spark, small_dir):
    con = duck(small_dir)
    want = {r[0]: r for r in con.execute("SELECT * FROM pin_source").fetchall()}
    cols = [d[0] for d in con.description]
    got = st.pin_messages(spark, small_dir).collect()
    assert len(got) == len(want)
    for row in got:
        assert row.topic == "demo.pin" and row.key is None
        rec = json.loads(row.value)
        assert list(rec) == cols
        assert tuple(rec[c] for c in cols) == want[row.ind]


def test_route_entities_counts_and_timestamps(spark, small_dir):
    con = duck(small_dir)
    rows = st.route_entities(spark, small_dir).collect()
    by_topic = {}
    for r in rows:
        by_topic.setdefault(r.topic, []).append(r)
    for topic, table in [("demo.pin", "pin_source"), ("demo.geo", "geo_source"), ("demo.user", "user_source")]:
        assert len(by_topic[topic]) == con.execute(f"SELECT count(*) FROM {table}").fetchone()[0]
    iso = {(r.source, r.ind): r.iso for r in st.iso_timestamps(spark, small_dir).collect()}
    for r in by_topic["demo.geo"]:
        assert json.loads(r.value)["timestamp"] == iso[("geo", r.ind)]


def test_sample_to_topics_aligns_with_aligned_sample(spark, small_dir):
    drawn = {r.draw: r for r in st.aligned_sample(spark, small_dir, n=50).collect()}
    msgs = st.sample_to_topics(spark, small_dir, n=50).collect()
    assert len(msgs) == 150
    for m in msgs:
        rec = json.loads(m.value)
        want = {"demo.pin": drawn[m.draw].pin_index, "demo.geo": drawn[m.draw].geo_ind, "demo.user": drawn[m.draw].user_ind}
        assert m.ind == want[m.topic]
        assert rec["index" if m.topic == "demo.pin" else "ind"] == m.ind


def test_keyed_envelopes_from_sample(spark, small_dir):
    rows = st.sample_to_keyed_envelopes(spark, small_dir, n=20, key_by_id=True).collect()
    assert len(rows) == 60
    for r in rows:
        body = json.loads(r.body)
        assert body["stream-name"] == r.stream_name and r.stream_name.startswith("streaming-demo-")
        assert body["PartitionKey"] == r.partition_key
        assert isinstance(body["Data"], dict)


def test_sample_independent_of_partitioning(spark, small_dir):
    a = st.sample_rows(spark, small_dir, n=200).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = st.sample_rows(spark, small_dir, n=200).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(a) == sorted(b)


def test_slice_past_the_end_is_empty(spark, small_dir):
    assert st.slice_rows(spark, small_dir, offset=10**9, n=3).count() == 0
    rows = st.slice_rows(spark, small_dir, offset=5, n=3).collect()
    assert [r.position for r in sorted(rows)] == [5, 6, 7]


def test_positions_do_not_depend_on_exchange_reuse(spark):
    from feedlake.operators.sampling import positions

    ids = spark.range(1_000_000).select((F.col("id") * 3).alias("k")).repartition(7)
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        numbered = positions(ids, "k")
        assert numbered.count() == 1_000_000 and numbered.where("k <> 3 * position").count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


@pytest.mark.parametrize("slices", [1, 2, 3, 7, 40])
def test_slices_cover_every_row_once(spark, small_dir, slices):
    from feedlake.sources.relational import read_in_slices, slice_predicates
    from feedlake.tables import load

    # Made-up keys including NULL and values outside the sampled bounds.
    keys = spark.createDataFrame([(k,) for k in [None, -5, 0, 1, 2, 3, 10, 11, 99, 100]], "k bigint")
    for lo, hi in [(0, 100), (1, 3), (5, 5)]:
        counts = [keys.where(p).count() for p in slice_predicates("k", lo, hi, slices)]
        assert sum(counts) == keys.count()
    pins = read_in_slices(lambda: load(spark, small_dir, "pin_source"), "index", slices)
    assert pins.count() == pins.select("index").distinct().count() == load(spark, small_dir, "pin_source").count()
