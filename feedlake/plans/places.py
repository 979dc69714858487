"""Posts near each other on the globe."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from feedlake.session import job_dir, use_utc
from feedlake.tables import load

EARTH_RADIUS_KM = 6371.0088
SAME_PLACE_KM = 1e-6
DEFAULT_RADIUS_KM = 100.0
DEFAULT_NEIGHBOURS = 10
# Edge of the smallest grid cells.
SMALLEST_CELL_KM = 1e-3
_SPOT = ["latitude", "longitude"]
# Limits are taken this much too large, so that rounding leaves nobody out.
_SLACK = 1.001


def distance_km(a: tuple[Column, Column], b: tuple[Column, Column]) -> Column:
    """The shortest way over the globe between two (latitude, longitude); 0 below a millimetre."""
    (lat_a, lon_a), (lat_b, lon_b) = [(F.radians(lat), F.radians(lon)) for lat, lon in (a, b)]
    half = lambda angle: F.pow(F.sin(angle / 2), 2)
    part = half(lat_b - lat_a) + F.cos(lat_a) * F.cos(lat_b) * half(lon_b - lon_a)
    way = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0))))
    return F.when(way < SAME_PLACE_KM, F.lit(0.0)).otherwise(way)


def on_the_globe(posts: DataFrame) -> DataFrame:
    """Posts with valid coordinates, each place written in one way: (ind, latitude, longitude)."""
    valid = posts.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    at_pole = F.abs("latitude") == 90
    longitude = F.when(at_pole, F.lit(0.0)).when(F.col("longitude") == -180, F.lit(180.0)).otherwise(F.col("longitude"))
    return valid.select("ind", F.col("latitude") + 0.0, (longitude + 0.0).alias("longitude")).toDF("ind", *_SPOT)


def _cells(level: Column) -> list[Column]:
    """The grid cell of a point at a level; each level halves the edges of the one before."""
    return [F.floor(F.col(axis) * F.pow(F.lit(2.0), level)).cast("long").alias(f"cell_{axis}") for axis in "xyz"]


def nearest_posts(posts: DataFrame, radius_km: float = DEFAULT_RADIUS_KM, k: int = DEFAULT_NEIGHBOURS) -> DataFrame:
    """For each post the ``k`` nearest others at most ``radius_km`` away: (ind, neighbour_ind, distance_km, rank).

    ``posts`` has ``ind``, ``latitude`` and ``longitude``. Ties go to the smallest id. Posts
    with missing or impossible coordinates have no neighbours and are none.

    Points lie in a grid of cubes in space, where neither date line nor poles are borders. A place
    looks into its own cell and those around it, on the finest level that is sure to
    hold its ``k`` nearest posts; the coarsest has the radius as its edge. So the number of
    comparisons grows with the number of posts, not with its square, in crowded
    places too. How far the nearest in its own cell are limits which cells and posts a place has
    to look at. Of posts at one spot only the ``k + 1`` smallest ids are compared, and all
    posts there share the result.
    """
    if radius_km < 0 or k < 1:
        raise ValueError("radius_km must not be negative, and k must be at least 1")
    spark = posts.sparkSession
    root = job_dir(spark, "nearest-posts")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    # The edge of the coarsest cells is the straight line through the globe that belongs to the radius.
    reach = max(radius_km, 2 * SMALLEST_CELL_KM) / EARTH_RADIUS_KM
    edge = 2 * math.sin(min(reach, math.pi) / 2) * (1 + 1e-9)
    finest = max(0, math.floor(math.log2(edge * EARTH_RADIUS_KM / SMALLEST_CELL_KM)))

    posts = on_the_globe(posts)
    lat, lon = F.radians("latitude"), F.radians("longitude")
    first = F.row_number().over(Window.partitionBy(*_SPOT).orderBy("ind")) <= k + 1
    points = stored(posts.withColumn("first", first).where("first").select(
        "ind", *_SPOT, (F.cos(lat) * F.cos(lon) / edge).alias("x"), (F.cos(lat) * F.sin(lon) / edge).alias("y"), (F.sin(lat) / edge).alias("z")
    ), "points")

    # A cell with more than k posts holds the k nearest of each of them within its diagonal, which is
    # shorter than the edge of the level before.
    cell = ["level", "cell_x", "cell_y", "cell_z"]
    spots = points.select(*_SPOT, "x", "y", "z").distinct()
    levels = F.explode(F.sequence(F.lit(1), F.lit(finest))) if finest else F.explode(F.array().cast("array<int>"))
    crowded = points.withColumn("level", levels).select("level", *_cells(F.col("level"))).groupBy(*cell).count().where(F.col("count") > k)
    depth = spots.withColumn("level", levels).select(*_SPOT, "level", *_cells(F.col("level"))).join(crowded, cell).groupBy(*_SPOT).agg(F.max("level").alias("deepest"))
    points = stored(points.join(depth, _SPOT, "left"), "points-by-depth")

    # A place finds its k nearest no farther away than the k-th of its own cell's posts. Posts more than one
    # level deeper than the place are not compared, nor those of the finest level: there can be very many in a cell.
    home = ["deepest", *cell[1:]]
    measured = points.where(F.col("deepest") < finest)
    at_home = lambda df: df.select("deepest", *_cells(F.col("deepest")), *_SPOT, *"xyz")
    peers = at_home(measured.withColumn("deepest", F.explode(F.array("deepest", F.col("deepest") - 1))))
    places = at_home(measured).distinct().toDF(*home, *[f"from_{c}" for c in [*_SPOT, *"xyz"]])
    line = F.sqrt(sum(F.pow(F.col(axis) - F.col(f"from_{axis}"), 2) for axis in "xyz"))
    by_line = Window.partitionBy(*home, "from_latitude", "from_longitude").orderBy("line")
    kth = places.join(peers, home).select(*home, "from_latitude", "from_longitude", line.alias("line")).withColumn(
        "place", F.row_number().over(by_line)
    ).where(F.col("place") == k + 1).select(F.col("from_latitude").alias("latitude"), F.col("from_longitude").alias("longitude"), "line")
    diagonal = math.sqrt(3) * F.pow(F.lit(2.0), -F.col("deepest"))
    within = F.least(F.coalesce("line", diagonal, F.lit(1.0)), F.lit(1.0)) * _SLACK + SAME_PLACE_KM / EARTH_RADIUS_KM / edge
    spots = stored(points.select(*_SPOT, "x", "y", "z", "deepest").distinct().join(kth, _SPOT, "left").select(
        *_SPOT, "x", "y", "z", F.coalesce(F.col("deepest") - 1, F.lit(0)).alias("level"), within.alias("within")
    ), "spots")

    # At most one value for each level.
    used = sorted(r.level for r in spots.select("level").distinct().collect())
    around = F.array(*[F.lit(n) for n in (-1, 0, 1)])
    level = F.col("level")
    within_km = 2 * EARTH_RADIUS_KM * F.asin(F.least(F.col("within") * edge / 2, F.lit(1.0)))
    seekers = spots.select(
        *[F.col(c).alias(f"from_{c}") for c in _SPOT], F.least(within_km, F.lit(float(radius_km))).alias("within_km"),
        "level", F.pow(F.col("within") * F.pow(F.lit(2.0), level), 2).alias("reach"), "x", "y", "z", *_cells(level),
    ).withColumn("away", F.lit(0.0))
    for axis in "xyz":
        # "away" is the squared way to the nearest corner, edge or side of the cell; cells out of reach are left out.
        at, start = F.col(axis) * F.pow(F.lit(2.0), level), F.col(f"cell_{axis}")
        seekers = seekers.withColumn("step", F.explode(around)).withColumn("away", F.col("away") + F.pow(
            F.greatest(start + F.col("step") - at, at - start - F.col("step") - 1, F.lit(0.0)), 2
        )).withColumn(f"cell_{axis}", start + F.col("step")).where(F.col("away") <= F.col("reach"))
    seekers = seekers.select("from_latitude", "from_longitude", "within_km", *cell)
    found = points.withColumn("level", F.explode(F.array(*[F.lit(n) for n in used]).cast("array<int>"))).select("ind", *_SPOT, "level", *_cells(F.col("level")))
    way = distance_km((F.col("from_latitude"), F.col("from_longitude")), (F.col("latitude"), F.col("longitude")))
    pairs = seekers.join(found, cell).where(way <= F.col("within_km")).select("from_latitude", "from_longitude", "ind", way.alias("distance_km"))
    nearest = Window.partitionBy("from_latitude", "from_longitude").orderBy("distance_km", "ind")
    lists = pairs.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1).groupBy("from_latitude", "from_longitude").agg(
        F.array_sort(F.collect_list(F.struct("distance_km", F.col("ind").alias("neighbour_ind")))).alias("near")
    )
    lists = lists.select(F.col("from_latitude").alias("latitude"), F.col("from_longitude").alias("longitude"), "near")
    others = F.slice(F.filter("near", lambda n: n["neighbour_ind"] != F.col("ind")), 1, k)
    return posts.join(lists, _SPOT).select("ind", F.posexplode(others).alias("place", "n")).select(
        "ind", "n.neighbour_ind", "n.distance_km", (F.col("place") + 1).alias("rank")
    )


def nearby_posts(spark: SparkSession, tables_dir: str, radius_km: float = DEFAULT_RADIUS_KM, k: int = DEFAULT_NEIGHBOURS) -> DataFrame:
    """For each post, the ``k`` nearest other posts within ``radius_km`` of where it was made."""
    use_utc(spark)
    return nearest_posts(load(spark, tables_dir, "geo_source").select("ind", *_SPOT), radius_km, k)
