"""Nearest posts, against a comparison of all posts with numpy."""

import random

import numpy as np
import pytest
from table_checks import data_dir, duck

from feedlake.plans import places

SCHEMA = "ind long, latitude double, longitude double"


def expected(rows, radius_km, k):
    rows = [r for r in rows if None not in r and abs(r[1]) <= 90 and abs(r[2]) <= 180]
    rows = [(i, lat, 0 if abs(lat) == 90 else 180 if lon == -180 else lon) for i, lat, lon in rows]
    ids = np.array([r[0] for r in rows])
    lat, lon = np.radians([r[1] for r in rows]), np.radians([r[2] for r in rows])
    out = {}
    for n, ind in enumerate(ids):
        part = np.sin((lat - lat[n]) / 2) ** 2 + np.cos(lat) * np.cos(lat[n]) * np.sin((lon - lon[n]) / 2) ** 2
        way = 2 * 6371.0088 * np.arcsin(np.sqrt(np.minimum(part, 1)))
        way[way < 1e-6] = 0
        order = [i for i in np.lexsort((ids, way)) if i != n and way[i] <= radius_km][:k]
        for rank, i in enumerate(order, 1):
            out[int(ind), rank] = (int(ids[i]), way[i])
    return out


def check(df, rows, radius_km=100, k=10):
    got = {(r.ind, r["rank"]): (r.neighbour_ind, r.distance_km) for r in df.collect()}
    want = expected(rows, radius_km, k)
    assert got.keys() == want.keys()
    for key, (neighbour, way) in want.items():
        assert got[key][1] == pytest.approx(way, rel=1e-6, abs=1e-9)
        assert got[key][0] == neighbour or any(got.get((key[0], key[1] + d), (0, -9))[1] == pytest.approx(way, rel=1e-9) for d in (-1, 1))


def crowded_globe():
    """Towns of every size, one spot with a third of all posts, both poles and the date line."""
    rng = random.Random(3)
    at = [(48.1, 11.5)] * 500 + [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(200)]
    for size in (1e-7, 1e-4, 1e-2, 0.5):
        at += [(10 + rng.gauss(0, size), 20 + rng.gauss(0, size)) for _ in range(120)]
    at += [(90.0, rng.uniform(-180, 180)) for _ in range(15)] + [(rng.uniform(89.5, 90), rng.uniform(-180, 180)) for _ in range(60)]
    at += [(-89.9, -170.0), (-89.9, 10.0), (-90.0, 0.0), (5.0, 180.0), (5.0, -180.0), (5.0, 179.9), (5.0, -179.9), (0.0, 0.0), (-0.0, -0.0)]
    at += [(None, 1.0), (1.0, None), (91.0, 0.0), (0.0, 181.0), (48.1, None), (-90.1, 5.0)]
    rng.shuffle(at)
    return [(i, *place) for i, place in enumerate(at)]


@pytest.mark.parametrize("radius_km,k", [(100, 10), (0, 3), (3000, 2), (30000, 1)])
def test_nearest_posts_match_a_comparison_of_all(spark, radius_km, k):
    rows = crowded_globe()
    check(places.nearest_posts(spark.createDataFrame(rows, SCHEMA), radius_km, k), rows, radius_km, k)


def test_missing_and_impossible_places(spark):
    rows = [(1, float("nan"), 0.0), (2, 0.0, float("nan")), (3, 0.0, 0.0), (4, float("inf"), 0.0)]
    assert places.nearest_posts(spark.createDataFrame(rows, SCHEMA)).collect() == []
    assert places.nearest_posts(spark.createDataFrame([], SCHEMA)).collect() == []


def test_posts_within_a_millimetre_count_as_one_place(spark):
    """Ids decide there, also when the k nearest by coordinates are others."""
    rows = [(100 + i, 10.0, 20.0) for i in range(6)] + [(i, 10.0 + i * 1e-9, 20.0) for i in range(1, 6)] + [(50 + i, 10.0 + i * 1e-5, 20.0) for i in range(1, 6)]
    check(places.nearest_posts(spark.createDataFrame(rows, SCHEMA), 100, 3), rows, 100, 3)


def test_far_posts_are_left_out_before_sorting(spark):
    """In crowded places most posts within the radius are farther than the nearest can be."""
    df = places.nearest_posts(spark.createDataFrame(crowded_globe(), SCHEMA))
    joins = [line for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join Inner" in line]
    assert any("cell_x" in line and "within_km" in line for line in joins)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_nearby_posts_of_the_source_table(spark, scale):
    rows = duck(data_dir(scale)).execute("SELECT ind, latitude, longitude FROM geo_source").fetchall()
    check(places.nearby_posts(spark, data_dir(scale)), rows)
