"""Column profiles of a table: type, rows, NULLs and blank texts, from one aggregation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, functions as F, types as T

from feedlake.functions import strip_ws


def profile_table(df: DataFrame, table: str, expected: Mapping[str, str] | None = None) -> DataFrame:
    """One row per column: table, column, position, data_type, rows, nulls, blanks.

    ``blanks`` counts non-NULL texts that are empty after stripping outer
    white space (NULL for non-text columns). With ``expected`` (column name
    to type name, e.g. ``{"index": "bigint"}``), a ``type_matches`` column
    tells whether each listed column has that type (NULL for unlisted ones).
    All counts come from a single pass over the table.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        col = F.col(f"`{f.name}`")
        aggs.append(F.count_if(col.isNull()).alias(f"_n{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(strip_ws(col) == "").alias(f"_b{i}"))
    summary = df.agg(*aggs)
    rows = []
    for i, f in enumerate(df.schema.fields):
        type_name = f.dataType.simpleString().lower()
        blanks = F.col(f"_b{i}") if isinstance(f.dataType, T.StringType) else F.lit(None).cast("long")
        fields = [
            F.lit(table).alias("table"), F.lit(f.name).alias("column"), F.lit(i + 1).alias("position"),
            F.lit(type_name).alias("data_type"), F.col("_rows").alias("rows"),
            F.col(f"_n{i}").alias("nulls"), blanks.alias("blanks"),
        ]
        if expected is not None:
            want = expected.get(f.name)
            fields.append((F.lit(want == type_name) if want is not None else F.lit(None).cast("boolean")).alias("type_matches"))
        rows.append(F.struct(*fields))
    return summary.select(F.explode(F.array(*rows)).alias("p")).select("p.*")
