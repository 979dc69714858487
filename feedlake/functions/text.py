"""Text and array expressions."""

from pyspark.sql import Column, functions as F

# Outer white space: space, tab, line feed, vertical tab, form feed, carriage return.
_OUTER_WS = r"^\s+|\s+$"


def strip_ws(col: Column) -> Column:
    """Remove outer white space, tabs and line breaks included (``trim`` keeps tabs)."""
    return F.regexp_replace(col, _OUTER_WS, "")


def full_name(first: Column, last: Column) -> Column:
    """``first || ' ' || last``; NULL when either part is NULL, empty parts kept."""
    return F.concat(first, F.lit(" "), last)


def coordinates(lat: Column, lon: Column) -> Column:
    """Two-element ``[latitude, longitude]`` array; no range check, NULLs kept."""
    return F.array(lat.cast("double"), lon.cast("double"))
