"""Cleaning transforms for the three entities.

Each transform is one ``select`` over its input, so Catalyst fuses it with the
scan and the write: no shuffle, no Python, and it works unchanged on
streaming DataFrames.

``clean_pin`` reproduces the historical cleaning exactly (compatible mode);
``clean_pin_intent`` does what that cleaning's comments describe.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F, types as T

from feedlake.functions import compat_count, coordinates, full_name, intended_count, parse_iso_timestamp, strip_ws
from feedlake.schemas import CLEAN_PIN_COLUMNS, PIN_TEXT_COLUMNS

DEFAULT_FILL = "None"
DEFAULT_PLACEHOLDERS = ("n/a",)


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def fill_strings(df: DataFrame, value: str = DEFAULT_FILL) -> DataFrame:
    """Replace NULL in every string column with ``value``; other columns untouched."""
    strings = set(_string_columns(df))
    return df.select(*[
        F.coalesce(F.col(c), F.lit(value)).alias(c) if c in strings else F.col(c) for c in df.columns
    ])


def placeholder_to_null(col: Column, placeholders: Sequence[str] = DEFAULT_PLACEHOLDERS) -> Column:
    """NULL when the text, stripped of outer white space, is empty or a placeholder."""
    return F.when(~strip_ws(col).isin("", *placeholders), col)


def null_placeholders(df: DataFrame, placeholders: Sequence[str] = DEFAULT_PLACEHOLDERS) -> DataFrame:
    """Turn empty and placeholder texts into NULL in every string column."""
    strings = set(_string_columns(df))
    return df.select(*[
        placeholder_to_null(F.col(c), placeholders).alias(c) if c in strings else F.col(c) for c in df.columns
    ])


def widen_numerics(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Cast every integer or floating column not in ``exclude`` to double."""
    skip = set(exclude)
    return df.select(*[
        F.col(f.name).cast("double").alias(f.name)
        if isinstance(f.dataType, T.NumericType) and f.name not in skip else F.col(f.name)
        for f in df.schema.fields
    ])


def conform(
    df: DataFrame,
    rename: Mapping[str, str] | None = None,
    derive: Mapping[str, Column] | None = None,
    drop: Sequence[str] = (),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Rename, derive, drop and order columns in one projection."""
    out = df
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    if derive:
        out = out.withColumns(dict(derive))
    if drop:
        out = out.drop(*drop)
    if columns is not None:
        out = out.select(*[F.col(f"`{c}`") for c in columns])
    return out


def conform_pin(df: DataFrame) -> DataFrame:
    """Raw post layout to the clean layout: ``index`` becomes ``ind``, extras dropped."""
    return conform(df, rename={"index": "ind"}, columns=CLEAN_PIN_COLUMNS)


def clean_pin(df: DataFrame, fill: str = DEFAULT_FILL, keep: Sequence[str] = (), mode: str = "compat") -> DataFrame:
    """Pin cleaning. ``mode="compat"`` (default): suffix-expanded integer counts, NULL text to ``fill``.

    ``mode="intent"`` cleans as ``clean_pin_intent`` does. Columns named in
    ``keep`` are passed through after the clean layout.
    """
    if mode == "intent":
        return clean_pin_intent(df, keep=keep)
    if mode != "compat":
        raise ValueError(f"unknown mode {mode!r}; expected 'compat' or 'intent'")
    texts = [c for c in PIN_TEXT_COLUMNS if c != "follower_count"]
    exprs = {c: F.coalesce(F.col(c), F.lit(fill)) for c in texts}
    exprs["follower_count"] = compat_count(F.col("follower_count"))
    exprs["ind"] = F.col("index")
    return df.select(*[exprs[c].alias(c) for c in CLEAN_PIN_COLUMNS], *keep)


def clean_pin_intent(
    df: DataFrame, placeholders: Sequence[str] = DEFAULT_PLACEHOLDERS, keep: Sequence[str] = ()
) -> DataFrame:
    """Intended pin cleaning: placeholders to NULL and counts read by value."""
    texts = [c for c in PIN_TEXT_COLUMNS if c != "follower_count"]
    exprs = {c: placeholder_to_null(F.col(c), placeholders) for c in texts}
    exprs["follower_count"] = intended_count(F.col("follower_count"))
    exprs["ind"] = F.col("index")
    return df.select(*[exprs[c].alias(c) for c in CLEAN_PIN_COLUMNS], *keep)


def _as_timestamp(df: DataFrame, name: str) -> Column:
    if isinstance(df.schema[name].dataType, T.StringType):
        return parse_iso_timestamp(F.col(name))
    return F.col(name).cast("timestamp")


def clean_geo(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Geo cleaning: ``[latitude, longitude]`` coordinates and a typed UTC timestamp."""
    return df.select(
        F.col("ind"),
        F.col("country"),
        coordinates(F.col("latitude"), F.col("longitude")).alias("coordinates"),
        _as_timestamp(df, "timestamp").alias("timestamp"),
        *keep,
    )


def clean_user(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """User cleaning: ``first || ' ' || last`` as user_name and a typed join date."""
    return df.select(
        F.col("ind"),
        full_name(F.col("first_name"), F.col("last_name")).alias("user_name"),
        F.col("age"),
        _as_timestamp(df, "date_joined").alias("date_joined"),
        *keep,
    )


CLEANERS = {"pin": clean_pin, "geo": clean_geo, "user": clean_user}
