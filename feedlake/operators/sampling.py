"""Positional lookups and seeded draws over tables ordered by their id.

Positions are computed without a single-partition window: the ids are
range-partitioned and sorted within each partition, each row takes its
index inside the partition from ``monotonically_increasing_id``, and a
running total of the per-partition counts (one small row per partition)
turns that into a global zero-based position. Only the id column is
shuffled. The numbered ids are stored before they are counted: range bounds
are sampled on each run, so computing them twice could number rows by one set
of ranges and count them by another.

Draw ``i`` takes position ``(first 15 hex digits of md5('<seed>:<i>')) mod m``:
it depends only on the seed and ``i``, never on partitioning, and the same
draws can be recomputed in any SQL engine that has ``md5``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from feedlake.session import job_dir

DEFAULT_SEED = 100
_LOCAL_BITS = 33


ROWS_PER_RANGE = 5_000_000


def numbered_ids(df: DataFrame, id_col: str, ranges: int) -> DataFrame:
    """Ids in sorted ranges: ``(_id, _part, _local)``, with each id's range and its place there."""
    mid = F.col("_mid")
    return (
        df.select(F.col(id_col).alias("_id"))
        .repartitionByRange(ranges, "_id")
        .sortWithinPartitions("_id")
        .select("_id", F.monotonically_increasing_id().alias("_mid"))
        .select(
            "_id",
            F.shiftright(mid, _LOCAL_BITS).alias("_part"),
            (mid - F.shiftleft(F.shiftright(mid, _LOCAL_BITS), _LOCAL_BITS)).alias("_local"),
        )
    )


def positions(df: DataFrame, id_col: str, num_partitions: int | None = None, rows: int | None = None) -> DataFrame:
    """``(id, position)``: the zero-based rank of each row by unique ``id_col`` ascending.

    The id column is split into ``num_partitions`` ranges; by default enough
    for about five million ids per range (given ``rows``), and never fewer
    than the cluster's default parallelism.
    """
    n = num_partitions or max(1, df.sparkSession.sparkContext.defaultParallelism, -(-(rows or 0) // ROWS_PER_RANGE))
    numbered = _stored(numbered_ids(df, id_col, n))
    # One row per range partition: bounded by the partition count, so it is broadcast.
    starts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_start"),
    )
    return numbered.join(F.broadcast(starts), "_part").select(
        F.col("_id").alias(id_col), (F.coalesce(F.col("_start"), F.lit(0)) + F.col("_local")).alias("position")
    )


def _stored(index: DataFrame) -> DataFrame:
    path = job_dir(index.sparkSession, "positions")
    index.write.parquet(path)
    return index.sparkSession.read.schema(index.schema).parquet(path)


def draw_positions(spark: SparkSession, n: int, m: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """``(draw, position)`` for draws ``0..n-1`` over ``m`` rows."""
    if m <= 0:
        return spark.range(0).select(F.col("id").alias("draw"), F.col("id").alias("position"))
    key = F.concat(F.lit(f"{seed}:"), F.col("id").cast("string"))
    hashed = F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("long")
    return spark.range(n).select(F.col("id").alias("draw"), F.pmod(hashed, F.lit(m)).alias("position"))


def sample_span(counts: list[int], max_offset: int | None) -> int:
    """Rows the draws range over: the smallest count, capped to ``max_offset + 1``."""
    m = min(counts)
    if max_offset is not None:
        m = min(m, max_offset + 1)
    return m


def slice_rows(df: DataFrame, id_col: str, offset: int, n: int = 1) -> DataFrame:
    """Rows at zero-based positions ``offset .. offset+n-1`` by ``id_col``, plus ``position``.

    Past the end there are fewer rows, possibly none.
    """
    if offset < 0 or n <= 0:
        return df.limit(0).select(F.lit(None).cast("bigint").alias("position"), *df.columns)
    wanted = positions(df, id_col, rows=df.count()).where(F.col("position").between(offset, offset + n - 1))
    return wanted.join(df, id_col).select("position", *df.columns)


def sample_rows(
    df: DataFrame, id_col: str, n: int, seed: int = DEFAULT_SEED, max_offset: int | None = None
) -> DataFrame:
    """``n`` seeded draws with replacement from ``df`` ordered by ``id_col``: ``draw`` plus the row.

    Draws range over the first ``max_offset + 1`` rows when ``max_offset`` is given.
    """
    total = df.count()
    m = sample_span([total], max_offset)
    draws = draw_positions(df.sparkSession, n, m, seed)
    picked = draws.join(positions(df, id_col, rows=total).where(F.col("position") < m), "position").select("draw", id_col)
    return picked.join(df, id_col).select("draw", *df.columns)


def aligned_sample(
    tables: dict[str, tuple[DataFrame, str]], n: int, seed: int = DEFAULT_SEED, max_offset: int | None = None
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Draw positions once and take the row at each position from every table.

    ``tables`` maps a name to ``(DataFrame, id column)``. Positions range over
    the smallest table (capped by ``max_offset``), so every draw finds a row
    in every table. Returns ``(draws, rows)``: ``draws`` has ``draw`` and one
    ``<name>_id`` column per table; ``rows[name]`` has ``draw`` plus that
    table's row.
    """
    counts = {name: df.count() for name, (df, _) in tables.items()}
    m = sample_span(list(counts.values()), max_offset)
    spark = next(iter(tables.values()))[0].sparkSession
    draws = draw_positions(spark, n, m, seed)
    for name, (df, id_col) in tables.items():
        pos = positions(df, id_col, rows=counts[name]).where(F.col("position") < m)
        draws = draws.join(pos.withColumnRenamed(id_col, f"{name}_id"), "position")
    draws = draws.drop("position")
    rows = {}
    for name, (df, id_col) in tables.items():
        picked = draws.select("draw", F.col(f"{name}_id").alias(id_col))
        rows[name] = picked.join(df, id_col).select("draw", *df.columns)
    return draws, rows
