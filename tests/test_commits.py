"""Commit-log tables: replace without deleting, replays counted once, uncommitted output ignored."""

import tempfile

from feedlake.commits import commit_write, committed_folders, read_committed, read_latest


def test_latest_and_per_label(spark):
    path = tempfile.mkdtemp(prefix="commits-") + "/t"
    commit_write(spark.createDataFrame([(1,)], "x int"), path, label="batch-1")
    commit_write(spark.createDataFrame([(2,)], "x int"), path, label="batch-2")
    # A replay of batch 1 after a restart commits again under the same label.
    commit_write(spark.createDataFrame([(10,)], "x int"), path, label="batch-1")
    assert sorted(r.x for r in read_committed(spark, path).collect()) == [2, 10]
    assert [r.x for r in read_latest(spark, path).collect()] == [10]
    assert len(committed_folders(spark, path)) == 2


def test_uncommitted_output_is_not_read(spark):
    path = tempfile.mkdtemp(prefix="commits-") + "/t"
    commit_write(spark.createDataFrame([(1,)], "x int"), path)
    # Output of a write that failed before its commit.
    spark.createDataFrame([(99,)], "x int").write.parquet(f"{path}/part-99999999999999999999-deadbeef")
    assert [r.x for r in read_latest(spark, path).collect()] == [1]


def test_nothing_committed(spark):
    path = tempfile.mkdtemp(prefix="commits-") + "/none"
    assert committed_folders(spark, path) == []
    assert read_committed(spark, path, "x int").count() == 0


def test_size_shuffles(spark):
    from feedlake.session import size_shuffles

    keys = [
        "spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled", "spark.sql.adaptive.coalescePartitions.enabled",
        "spark.sql.adaptive.skewJoin.enabled", "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    ]
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        assert size_shuffles(spark, 100 * 1024 ** 4) == 409600
        assert size_shuffles(spark, 10) == 200
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_command_line_report(spark, small_dir):
    from feedlake.__main__ import find_plan, main

    out = tempfile.mkdtemp(prefix="cli-") + "/by-country"
    assert main(["report", "popular_category_by_country", "--tables", small_dir, "--out", out]) == 0
    assert read_latest(spark, out).count() == find_plan("popular_category_by_country")(spark, small_dir).count()


def test_command_line_daily_refresh_and_merge(spark, small_dir):
    from feedlake.__main__ import main
    from feedlake.plans.refresh import read_clean_table, read_merged

    out = tempfile.mkdtemp(prefix="cli-")
    assert main(["daily-refresh", "--tables", small_dir, "--out", out]) == 0
    assert read_clean_table(spark, out, "pin").count() > 0
    target = tempfile.mkdtemp(prefix="cli-") + "/pins"
    assert main(["merge-pins", "--tables", small_dir, "--target", target]) == 0
    merged = read_merged(spark, target)
    assert merged.count() == merged.select("ind").distinct().count() > 0
