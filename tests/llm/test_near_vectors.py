import math

import numpy as np

from feedlake.llm import near_vectors as module
from feedlake.llm.near_vectors import near_vectors


def brute_force(rows, threshold):
    usable = {
        i: np.array(v, dtype=float)
        for i, v, label in rows
        if label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)
    }
    labels = {i: label for i, _, label in rows}
    links = {i: set() for i, _, _ in rows}
    for a, x in usable.items():
        for b, y in usable.items():
            if a != b and labels[a] == labels[b] and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= threshold:
                links[a].add(b)
    root = {i: i for i in links}
    for _ in links:
        root = {i: min([root[i], *(root[j] for j in links[i])]) for i in links}
    return {i: (len(links[i]), root[i], root[i] == i) for i in links}


def test_links_match_brute_force(spark):
    """Scattered vectors, two dense groups, exact copies and unusable rows."""
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=16).tolist(), i % 3) for i in range(300)]
    centre = rng.normal(size=16)
    rows += [(1000 + i, (centre + 0.1 * rng.normal(size=16)).tolist(), 1 + i % 2) for i in range(300)]
    rows += [(2000 + i, centre.tolist(), 1) for i in range(40)]
    rows += [(3001, None, 1), (3002, [0.0] * 16, 1), (3003, [float("nan")] * 16, 1), (3004, [None] * 16, 1), (3005, centre.tolist(), None)]
    rows += [(3006, [], 1), (3007, [1.0, 0.0], 1), (3008, [2.0, 0.0], 1), (3009, [1e300, 0.0], 1), (3010, [float("inf"), 0.0], 1)]
    df = spark.createDataFrame([(*r, "x", 0) for r in rows], "vec_id long, embedding array<double>, label int, id string, unit int")
    got = {r[0]: tuple(r[1:]) for r in near_vectors(df).collect()}
    assert got == brute_force([r[:2] + (r[2],) for r in rows if r[0] != 3009], 0.93) | {
        3007: (2, 3007, True), 3008: (2, 3007, False), 3009: (2, 3007, False),
    }


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []


def around(centre, size, width, rng):
    """Unit vectors close to a direction."""
    found = centre + width * rng.normal(size=(size, len(centre)))
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def test_a_vector_between_two_dense_groups_joins_them(spark, monkeypatch):
    """No vector is compared with all others here, so the blocks alone must find the links."""
    monkeypatch.setattr(module, "AUDITED", 0)
    rng = np.random.default_rng(5)
    angle = lambda degrees: np.array([math.cos(math.radians(degrees)), math.sin(math.radians(degrees)), *[0.0] * 6])
    vectors = [*around(angle(0), 20, 0.005, rng), *around(angle(33), 20, 0.005, rng)]
    rows = [(i + 1, v.tolist(), 1) for i, v in enumerate(vectors)] + [(100, angle(16).tolist(), 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r[0]: tuple(r[1:]) for r in near_vectors(df).collect()}
    assert got == brute_force(rows, 0.93) and {component for _, component, _ in got.values()} == {1}


def test_single_vectors_join_dense_halves_in_many_groups(spark, monkeypatch):
    """Each group is two dense halves and one vector between them, whose nearest neighbours all lie in one half."""
    monkeypatch.setattr(module, "AUDITED", 0)
    rng = np.random.default_rng(7)
    vectors = []
    for _ in range(80):
        x, y = np.linalg.qr(rng.normal(size=(32, 2)))[0].T
        turned = lambda degrees: math.cos(math.radians(degrees)) * x + math.sin(math.radians(degrees)) * y
        vectors += [*around(turned(0), 40, 0.004, rng), *around(turned(33), 40, 0.004, rng), turned(16)]
    vectors = np.array(vectors)
    order = rng.permutation(len(vectors))
    df = spark.createDataFrame([(int(i), vectors[at].tolist(), 1) for i, at in enumerate(order)], "vec_id long, embedding array<double>, label int")
    got = np.array([tuple(r)[:3] for r in near_vectors(df).orderBy("vec_id").collect()])
    units = vectors[order]
    assert (got[:, 1] == (units @ units.T >= 0.93).sum(axis=1) - 1).all()
    smallest = np.full(80, len(order))
    np.minimum.at(smallest, order // 81, np.arange(len(order)))
    assert (got[:, 2] == smallest[order // 81]).all()


def test_rows_that_share_an_id_get_one_row_each(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [1.0, 0.01], 1), (None, [1.0, 0.0], 1)]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted(map(tuple, got), key=str) == [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (None, 0, None, True)]
