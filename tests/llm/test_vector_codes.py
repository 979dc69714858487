import hashlib
import math
import random

import numpy as np

from feedlake.llm import cover_tree
from feedlake.llm.vector_codes import compress_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, code string, ids int"


def brute_force(rows, parts, entries, rounds):
    """The same codes by comparing every part with every entry, in plain integers."""
    kept = [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    whole = [[math.floor(256 * x) for x in r[1]] for r in kept]
    width = len(whole[0]) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    first = sorted(range(len(kept)), key=lambda i: kept[i][0])[:entries]
    books = [[cut(whole[i], p) for i in first] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v, p: min(range(len(books[p])), key=lambda e: (distance(cut(v, p), books[p][e]), e))
    for _ in range(rounds):
        owners = [[nearest(v, p) for p in range(parts)] for v in whole]
        for p in range(parts):
            for e in range(len(books[p])):
                own = [cut(v, p) for v, o in zip(whole, owners) if o[p] == e]
                if own:
                    books[p][e] = [sum(x) // len(own) for x in zip(*own)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    out, sums = [], {}
    for (vec_id, _, label), v in zip(kept, whole):
        owner = [nearest(v, p) for p in range(parts)]
        error = sum(distance(cut(v, p), books[p][owner[p]]) for p in range(parts))
        out.append((vec_id, "".join(f"{o:02x}" for o in owner), error, label))
        sums[label] = sums.get(label, 0) + error
    return sorted((i, c, e, sums[label], digest) for i, c, e, label in out)


def results(spark, rows, **settings):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    return sorted(tuple(r) for r in compress_vectors(table, **settings).collect())


def test_matches_brute_force(spark):
    """Clustered vectors with many equal ones, ties, and rows that cannot be used."""
    rng = random.Random(4)
    centres = [[rng.uniform(-1, 1) for _ in range(8)] for _ in range(6)]
    rows = [(i, [x + rng.choice([0, 0, rng.gauss(0, 0.1)]) for x in rng.choice(centres)], rng.choice([1, 1, 2, None])) for i in range(400)]
    rows += [(-5, None, 1), (-4, [float("nan")] * 8, 1), (-3, [1.0, None, *[0.0] * 6], 2), (-2, [float("-inf")] * 8, None), (-1, [], 1)]
    rng.shuffle(rows)
    assert results(spark, rows, parts=4, entries=16, rounds=2) == brute_force(rows, 4, 16, 2)
    few = rows[:9] + [(7000, [0.0] * 8, 1)]
    assert results(spark, few, parts=8, entries=64, rounds=3) == brute_force(few, 8, 64, 3)


def test_vectors_of_another_length_and_repeated_ids(spark):
    rows = [(1, [0.5, 0.25], 1), (1, [0.5, 0.25], 1), (2, [1.0, 2.0, 3.0], 1), (None, [0.0, 0.25], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = [tuple(r)[:4] for r in compress_vectors(table, parts=2, entries=1, rounds=0).collect()]
    assert sorted(got, key=str) == [(1, "0000", 0, 0), (1, "0000", 0, 0), (None, "0000", 128**2, 128**2)]


def test_empty_table(spark):
    assert results(spark, []) == []
    assert results(spark, [(1, None, 1)]) == []


def test_tree_assigns_like_a_full_comparison():
    rng = np.random.default_rng(2)
    for size, spread in [(1, 5), (7, 0), (3000, 3), (3000, 200), (3000, 1_000_000)]:
        points = rng.integers(-spread - 1, spread + 1, (size, 3))
        entries = points[rng.integers(0, size, 20)]
        tree = cover_tree.build(points)
        starts, owners = cover_tree.assign(tree, entries)
        got = np.empty(size, dtype=np.int64)
        got[tree.order] = np.repeat(owners, np.diff(np.append(starts, size)))
        expected = ((points[:, None] - entries[None]) ** 2).sum(axis=2).argmin(axis=1)
        assert (got == expected).all()
        sums, counts = cover_tree.totals(tree, starts, owners, 20)
        assert (counts == np.bincount(expected, minlength=20)).all()
        assert all((sums[e] == points[expected == e].sum(axis=0)).all() for e in range(20))
