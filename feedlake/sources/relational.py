"""Relational source tables, read whole and in parallel slices of their key."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F


def slice_bounds(lo: int, hi: int, slices: int) -> list[int]:
    """Inner boundaries splitting ``[lo, hi]`` into ``slices`` ranges of near-equal width."""
    slices = max(1, min(slices, hi - lo + 1))
    width = (hi - lo + 1) / slices
    return sorted({lo + int(round(width * i)) for i in range(1, slices)})


def slice_predicates(key: str, lo: int, hi: int, slices: int) -> list[Column]:
    """Predicates that cover every value of ``key`` exactly once, NULL included.

    The first slice also takes NULL keys and everything below ``lo``; the last
    takes everything from its lower bound up, so rows outside the sampled
    bounds are never lost.
    """
    bounds = slice_bounds(lo, hi, slices)
    col = F.col(key)
    if not bounds:
        return [F.lit(True)]
    preds = [(col < bounds[0]) | col.isNull()]
    for a, b in zip(bounds, bounds[1:]):
        preds.append((col >= a) & (col < b))
    preds.append(col >= bounds[-1])
    return preds


def read_in_slices(load: Callable[[], DataFrame], key: str, slices: int) -> DataFrame:
    """Read a table as the union of ``slices`` key ranges, each its own scan.

    Each range filter is pushed to the source, so every slice reads only its
    own part of a key-ordered table and slices are read in parallel. Each
    slice is its own scan in the plan, so this suits tens of slices; for a
    database use ``read_jdbc``, whose source splits the range itself.
    """
    base = load()
    lo, hi = base.agg(F.min(key), F.max(key)).first()
    if lo is None:
        return base
    parts = [load().where(p) for p in slice_predicates(key, int(lo), int(hi), slices)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    split_on: str | None = None,
    slices: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a database table, in parallel key ranges when ``split_on`` is given.

    The key's bounds come from one ``min``/``max`` query run by the database;
    Spark's JDBC source then issues one range query per slice.
    """
    props = dict(properties or {})
    if split_on is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({split_on}) AS lo, MAX({split_on}) AS hi FROM {table}) b", properties=props
    ).first()
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url, table, column=split_on, lowerBound=int(bounds[0]), upperBound=int(bounds[1]) + 1,
        numPartitions=slices, properties=props,
    )
