"""Refresh jobs: written tables, quarantine, retries and merges."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same, duck
from feedlake.plans import refresh
from feedlake.plans.sql import load_sql
from feedlake.tables import load


@pytest.mark.parametrize("which", ["small", "odd"])
def test_refresh_clean_pins_matches_sql(spark, small_dir, odd_dir, which):
    tables_dir = small_dir if which == "small" else odd_dir
    assert_same(refresh.refresh_clean_pins(spark, tables_dir), duck(tables_dir), load_sql("refresh_clean_pins"))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_daily_refresh_counts_and_retry(spark, small_dir, odd_dir, which):
    tables_dir = small_dir if which == "small" else odd_dir
    root = tempfile.mkdtemp(prefix="refresh-")
    first = refresh.daily_refresh(spark, tables_dir, out_root=root)
    assert_same(first, duck(tables_dir), load_sql("daily_refresh"))
    first_rows = sorted(first.collect())
    tables = {e: sorted(refresh.read_clean_table(spark, root, e).collect()) for e in ("pin", "geo", "user")}
    again = refresh.daily_refresh(spark, tables_dir, out_root=root)
    assert sorted(again.collect()) == first_rows
    for e, rows in tables.items():
        assert sorted(refresh.read_clean_table(spark, root, e).collect()) == rows
    quarantined = refresh.read_quarantine(spark, root)
    assert set(quarantined.columns) >= {"file_path", "topic", "value"}
    assert quarantined.count() == sum(r.rows_quarantined for r in first_rows)


def test_refresh_geo_and_users_row_counts(spark, small_dir):
    con = duck(small_dir)
    for fn, topic in [(refresh.refresh_clean_geo, "demo.geo"), (refresh.refresh_clean_users, "demo.user")]:
        want = con.execute(f"""SELECT count(*) FROM topic_messages WHERE topic = '{topic}' AND suffix(file_path, '.json')
            AND CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END""").fetchone()[0]
        assert fn(spark, small_dir).count() == want


@pytest.mark.parametrize("which", ["small", "odd"])
def test_upsert_any_split_and_rerun(spark, small_dir, odd_dir, which):
    tables_dir = small_dir if which == "small" else odd_dir
    want_sql = load_sql("upsert_clean_pins")
    for runs in (1, 3):
        assert_same(refresh.upsert_clean_pins(spark, tables_dir, runs=runs), duck(tables_dir), want_sql)
    target = tempfile.mkdtemp(prefix="merge-") + "/pins"
    messages = load(spark, tables_dir, "topic_messages")
    first = sorted(refresh.merge_clean_pins(messages, target).collect())
    assert sorted(refresh.merge_clean_pins(messages, target).collect()) == first
    older = messages.where(F.col("arrival_ts") < "2024-02-20")
    assert sorted(refresh.merge_clean_pins(older, target).collect()) == first
