import hashlib
import random

from feedlake.llm.fingerprints import as_text, edit_fingerprints, half_replaced, likeness, order_min_hash


def invented_text(rng, size):
    return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 9))) for _ in range(size))


def test_likeness_falls_with_edits_and_with_moved_passages():
    rng = random.Random(2)
    one, other = invented_text(rng, 600), invented_text(rng, 600)
    base = order_min_hash(one)
    words = one.split()
    small = list(words)
    small[100] = "changed"
    moved = " ".join(words[300:] + words[:300])
    assert likeness(base, order_min_hash(one)) == 1
    assert likeness(base, order_min_hash(" ".join(small))) > 0.9
    assert likeness(base, order_min_hash(other)) < 0.1
    assert 0.2 < likeness(base, order_min_hash(moved)) < 0.8
    assert likeness(base, order_min_hash(half_replaced(one, other))) < 0.5


def test_every_document_is_compared_with_the_next(spark):
    rng = random.Random(4)
    rows = [(i, invented_text(rng, rng.randrange(1, 60))) for i in range(0, 400, 2)]
    rows += [(1001, None), (1003, ""), (1005, "a"), (1007, "é" * 3), (1009, "long " * 20_000)]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, part string, id int").repartition(7)
    got = {r.doc_id: r for r in edit_fingerprints(df).collect()}
    ordered = sorted(((i, t or "") for i, t in rows), reverse=True)
    assert len(got) == len(ordered)
    for at, (i, text) in enumerate(ordered):
        following = ordered[(at + 1) % len(ordered)][1]
        edited = half_replaced(text, following)
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].fingerprint == as_text(order_min_hash(text))
        assert got[i].edited_fingerprint == as_text(order_min_hash(edited))
        assert got[i].near_next == likeness(order_min_hash(text), order_min_hash(following))


def test_single_row_and_empty_table(spark):
    one = edit_fingerprints(spark.createDataFrame([(3, "abcd")], "doc_id long, text string")).collect()
    assert [(r.doc_id, r.edited_sha256, r.near_next) for r in one] == [(3, hashlib.sha256(b"abab").hexdigest(), 1.0)]
    assert edit_fingerprints(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_repeated_rows_and_rows_without_id_come_out_once_each(spark):
    rows = [(1, "x"), (1, "x"), (None, "y"), (None, None)]
    got = edit_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in got) == [(0, 0), (0, 1), (1, 1), (1, 1)]
