"""Bounded, repeatable samples of labelled rows for training small classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(id_col: str | Column) -> Column:
    """Whether a row belongs to the fifth of all ids that no classifier learns from."""
    key = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def labelled_sample(rows: DataFrame, id_col: str, label_col: str, per_label: int) -> tuple[DataFrame, dict]:
    """About ``per_label`` rows of each label outside the held-out fold, and each label's share taken.

    Labels are counted over all rows, and a row is in the sample when a hash of
    its id falls below its label's share. So the choice is the same on every run
    and no task gathers the rows of a label.
    """
    usable = rows.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & ~held_out(id_col))
    counts = {r[0]: r[1] for r in usable.groupBy(label_col).count().collect()}
    shares = {label: min(1.0, per_label / count) for label, count in counts.items()}
    if not shares:
        return usable.limit(0), {}
    draw = F.pmod(F.xxhash64(F.col(id_col).cast("string"), F.lit("sample")), F.lit(1_000_000)) / 1e6
    chosen = F.lit(False)
    for label, share in shares.items():
        chosen = chosen | ((F.col(label_col) == F.lit(label)) & (draw < share))
    return usable.where(chosen), shares
