"""Joins that stay balanced when a few keys hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMMON_KEYS = 1000


def join_facts(rows: DataFrame, facts: DataFrame, on: Sequence[str], weight: str) -> DataFrame:
    """Inner-join ``rows`` with ``facts``, which has one row for each key.

    ``weight`` is the column of ``facts`` that tells how many rows have the key. Keys
    with more than one in ``COMMON_KEYS`` of them are fewer than ``COMMON_KEYS``
    whatever the size of the tables, so these facts are broadcast; all other keys are
    small enough for a shuffle by key. Both tables are read twice and should be stored.
    Null keys match nothing.
    """
    total = facts.agg(F.sum(weight)).first()[0] or 0
    is_common = F.col(weight) * COMMON_KEYS > total
    common = F.broadcast(facts.where(is_common))
    others = rows.join(common.select(*on), list(on), "left_anti").join(facts.where(~is_common), list(on))
    return rows.join(common, list(on)).unionByName(others)
