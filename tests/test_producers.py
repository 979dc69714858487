"""Producer passes and shard split points, against plain Python over the same rows."""

import base64
import json
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from hashlib import md5

import pytest
from table_checks import data_dir, duck, normalise, spark_rows

from feedlake.plans import producers

GAP = timedelta(minutes=2)
BASE = datetime(2024, 2, 6)


def expected_passes(records):
    """``records`` holds (route, id, entity, time)."""
    times = defaultdict(list)
    for route, ind, entity, t in records:
        times[route, ind].append((t, entity))
    out = []
    for (route, ind), found in times.items():
        runs = []
        for t, entity in sorted(found):
            if not runs or t - runs[-1][-1][0] > GAP:
                runs.append([])
            runs[-1].append((t, entity))
        for run in runs:
            first, last, n = run[0][0], run[-1][0], Counter(e for _, e in run)
            out.append((route, ind, first, last, (last - first) / timedelta(seconds=1), n["pin"], n["geo"], n["user"]))
    return out


def test_a_pass_ends_with_a_pause_longer_than_the_gap(spark):
    micro = timedelta(microseconds=1)
    times = [BASE, BASE + GAP, BASE + 2 * GAP + micro, BASE + 2 * GAP + micro, BASE + 3 * GAP]
    rows = [("topic", 1, "pin", t) for t in times] + [("topic", 2, "geo", BASE), ("stream", 1, "user", BASE)]
    rng = random.Random(5)
    rows += [("topic", 37, rng.choice(["pin", "geo", "user"]), BASE + timedelta(seconds=rng.random() * 90_000)) for _ in range(3000)]
    got = producers.group_passes(spark.createDataFrame(rows, "route string, ind long, entity string, arrived timestamp"))
    assert normalise(spark_rows(got)) == normalise(expected_passes(rows))
    assert [r[4] for r in expected_passes(rows) if r[1] == 1 and r[0] == "topic"] == [120.0, 119.999999]


def _landed(tables_dir):
    con = duck(tables_dir)
    topics = con.execute("SELECT 'topic', topic, value, arrival_ts FROM topic_messages WHERE suffix(file_path, '.json')").fetchall()
    streams = con.execute("SELECT 'stream', stream_name, data, approximate_arrival_ts FROM stream_records").fetchall()
    names = {f"{p}{e}": e for e in ("pin", "geo", "user") for p in ("demo.", "streaming-demo-")}
    for route, name, value, t in topics + streams:
        try:
            if route == "stream":
                value = base64.b64decode(value.replace("\r", "").replace("\n", ""), validate=True).decode()
            record = json.loads(value)
        except (AttributeError, TypeError, ValueError):
            continue
        entity = names.get(name)
        ind = record.get("index" if entity == "pin" else "ind") if isinstance(record, dict) else None
        if entity and type(ind) is int:
            yield route, ind, entity, t


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_producer_passes_of_landed_records(spark, scale):
    records = list(_landed(data_dir(scale)))
    got = spark_rows(producers.producer_passes(spark, data_dir(scale)))
    assert normalise(got) == normalise(expected_passes(records))
    assert sum(sum(r[5:]) for r in got) == len(records)


def key_hash(key):
    return int(md5(key.encode()).hexdigest()[:8], 16)


def check_split(rows, records, n):
    streams = defaultdict(Counter)
    for stream, key in records:
        streams[stream][key] += 1
    assert len(rows) == n * len(streams)
    for stream, keys in streams.items():
        shards = sorted((r for r in rows if r.stream_name == stream), key=lambda r: r.shard)
        assert [r.shard for r in shards] == list(range(n))
        assert shards[0].hash_from == 0 and shards[-1].hash_to == 2**32 - 1
        assert all(r.hash_from <= r.hash_to for r in shards)
        assert all(a.hash_to + 1 == b.hash_from for a, b in zip(shards, shards[1:]))
        large = {k for k, c in keys.items() if c * n > keys.total()}
        others = {k: c for k, c in keys.items() if k not in large}
        total, widest = sum(others.values()), max(others.values(), default=0)
        for r in shards:
            inside = lambda k: r.hash_from <= key_hash(k) <= r.hash_to
            assert r.records == sum(c for k, c in others.items() if inside(k))
            assert r.large_keys == sorted(filter(inside, large), key=str.encode)
            assert abs(r.records - total / n) <= widest + 0.01 * total


@pytest.mark.parametrize("n", [1, 2, 5, 40])
def test_shards_are_balanced_whatever_the_keys(spark, n):
    rng = random.Random(n)
    records = [("even", str(i)) for i in range(3000)] + [("one key", "a")] * 50 + [("two keys", k) for k in "aab"]
    records += [("skewed", str(int(rng.paretovariate(0.6)))[:9]) for _ in range(4000)] + [("few", rng.choice("äbcdefgh")) for _ in range(900)]
    got = producers.split_points(spark.createDataFrame(records, "stream_name string, partition_key string"), n).collect()
    check_split(got, records, n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_split_points_of_the_streams(spark, scale):
    records = duck(data_dir(scale)).execute("SELECT stream_name, partition_key FROM stream_records").fetchall()
    check_split(producers.shard_split_points(spark, data_dir(scale)).collect(), records, 5)


def test_no_records(spark):
    assert producers.split_points(spark.createDataFrame([], "stream_name string, partition_key string")).collect() == []
