"""Compaction of the record archive: nothing changes, files have the right size, and runs can be repeated."""

from collections import defaultdict

from feedlake.plans.compaction import compact_archive
from feedlake.schemas import TABLES
from table_checks import duck, normalise, spark_rows


def test_all_records_are_kept_in_files_of_the_target_size(spark, odd_dir, tmp_path):
    target = 100_000
    got = compact_archive(spark, odd_dir, str(tmp_path), target)
    expected = duck(odd_dir).execute("SELECT * FROM topic_messages WHERE suffix(file_path, '.json')").fetchall()
    assert normalise(spark_rows(got.drop("compacted_file"))) == normalise(expected)
    files, partitions = defaultdict(list), defaultdict(set)
    for r in got.collect():
        files[r.compacted_file].append(r)
        partitions[r.topic, r.partition].add(r.compacted_file)
        assert f"/topics/{r.topic}/partition={r.partition}/" in r.compacted_file
    size = lambda r: len((r.value or "").encode())
    for rows in files.values():
        assert sum(map(size, rows)) <= target + max(map(size, rows)) and len({(r.topic, r.partition) for r in rows}) == 1
    for names in partitions.values():
        assert len(names) <= 1 + 2 * sum(size(r) for name in names for r in files[name]) / target


def test_later_runs_add_only_what_is_new(spark, tmp_path):
    """Made-up messages that arrive in two goes."""
    message = lambda i: (f"{i}.json" if i % 5 else f"{i}.json.tmp", "demo.pin", i % 2, i, None, None if i % 7 == 0 else f"v\n{i}", None)
    for i, rows in enumerate([range(50), range(50), range(80), []]):
        tables_dir = f"{tmp_path}/tables-{i}"
        spark.createDataFrame([message(n) for n in rows], TABLES["topic_messages"]).write.parquet(f"{tables_dir}/topic_messages.parquet")
        if i == 2:
            # The run before broke off: one of its files is missing, and so is the marker of its end.
            (tmp_path / "out/topics/demo.pin/_SUCCESS").unlink()
            lost = next((tmp_path / "out/topics/demo.pin/partition=0").rglob("part-*.parquet"))
            lost.with_name(f".{lost.name}.crc").unlink()
            lost.unlink()
        got = compact_archive(spark, tables_dir, f"{tmp_path}/out", 40)
        assert sorted((r.offset, r.value) for r in got.collect()) == [(n, message(n)[5]) for n in rows if n % 5]
