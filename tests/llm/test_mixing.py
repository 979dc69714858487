from collections import Counter
from itertools import islice

from feedlake.llm import mixing

SCHEMA = "doc_id long, source string, n_chars long, slot string, block int"


def test_every_source_stays_within_one_block_of_its_share():
    """Measured against the weights themselves, over a long mix of few and of many sources."""
    few = {"a": 0.3, "b": 0.2, **{f"s{i:02}": 0.5 / 18 for i in range(18)}}
    many = {"a": 0.3, **{f"s{i:03}": 0.7 * (i + 1) / 124750 for i in range(499)}}
    for weights in (few, many, {"a": 5, "b": 3, "c": 1.5, "d": 0.01}):
        total = sum(weights.values())
        seen = Counter()
        for source, block, slot in islice(mixing.fair_slots([(s, w, 10**9) for s, w in weights.items()]), 20_000):
            assert block == seen[source]
            seen[source] += 1
            for s in (source, "a") if slot % 97 else weights:
                assert abs(seen[s] - weights[s] / total * (slot + 1)) < 1 + 1e-6


def test_mix_keeps_every_row_and_follows_the_weights(spark):
    rows = [(i, "abc"[i % 3], 100, "x", 0) for i in range(3000)]
    df = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix_sources(df, {"a": 2, "b": 1, "c": 1}, block_chars=1000)
    got = sorted(mixed.collect(), key=lambda r: (r.slot, r.place))
    assert sorted(tuple(r.document) for r in got) == sorted(rows)
    start = Counter(r.mix_source for r in got[:1200])
    assert abs(start["a"] - 600) <= 10 and abs(start["b"] - 300) <= 10 and abs(start["c"] - 300) <= 10
    ordered = mixing.in_mixed_order(mixed)
    assert ordered.columns == df.columns
    assert [r.doc_id for r in ordered.collect()] == [r.document.doc_id for r in got]


def test_odd_rows(spark):
    """Missing sources and sizes, repeated rows, one very long text, and no rows at all."""
    rows = [(1, None, None, None, None), (1, None, None, None, None), (2, "a", 0, "x", 1), (3, "a", 10**9, "x", 1), (None, "b", -5, "x", 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = mixing.mix_sources(df).collect()
    assert sorted(map(str, (tuple(r.document) for r in got))) == sorted(map(str, rows))
    assert mixing.mix_sources(df.limit(0)).collect() == []


def test_every_source_has_its_own_weight(spark):
    """More than 500 sources; the one with the least text is to have half of the mix."""
    rows = [(i, f"s{i % 600}", 1000, None, None) for i in range(1200)] + [(2000 + i, "small", 10, None, None) for i in range(100)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = mixing.mix_sources(df, {"small": 600, "s1": 1}, block_chars=10).collect()
    assert sorted(r.document.doc_id for r in got) == [r[0] for r in rows]
    assert len({r.mix_source for r in got}) == 601
    slots = sorted(r.slot for r in got if r.mix_source == "small")
    assert all(2 * i <= slot < 2 * (i + 1) for i, slot in enumerate(slots))
