"""Follower-count parsing.

Two readings of the typed text are supported:

* compatible: the historical cleaning replaced every ``k`` with ``000`` and
  every ``M`` with ``000000`` as text, then cast to a 32-bit integer, so
  ``1.5k`` became ``1.5000`` and then ``1``;
* intended: abbreviations are read by value, so ``1.5k`` is 1500.

Both are pure built-in expressions, so they stay inside whole-stage codegen.
"""

from pyspark.sql import Column, functions as F

from feedlake.functions.text import strip_ws

INT_MAX = 2147483647


def expand_suffix(col: Column) -> Column:
    """Replace every ``k`` by ``000``, then every ``M`` by ``000000`` (case-sensitive)."""
    return F.replace(F.replace(col, F.lit("k"), F.lit("000")), F.lit("M"), F.lit("000000"))


def lenient_int(col: Column) -> Column:
    """Text to a 32-bit integer the way a non-ANSI cast reads it; junk gives NULL.

    Outer white space is stripped; ``.5`` style text is 0; otherwise the
    integer part of ``[+-]digits[.digits]`` is taken, NULL on overflow.
    """
    text = strip_ws(col)
    integer_part = F.regexp_extract(text, r"^([+-]?\d+)(\.\d*)?$", 1)
    return F.when(text.rlike(r"^[+-]?\.\d*$"), F.lit(0)).otherwise(integer_part.try_cast("int"))


def compat_count(col: Column) -> Column:
    """The compatible follower count: suffix expansion as text, then ``lenient_int``."""
    return lenient_int(expand_suffix(col))


def intended_count(col: Column) -> Column:
    """The intended follower count: ``1.5k`` is 1500, ``1,200`` is 1200, ``3m`` 3000000.

    Outer white space is stripped and commas removed; the rest must be a
    non-negative decimal with an optional k/K (thousand) or m/M (million)
    suffix. The product is exact and truncated; above 2^31-1 gives NULL.
    Only six fraction digits can change the truncated result, so the
    fraction is cut to six digits before the decimal cast.
    """
    text = F.replace(strip_ws(col), F.lit(","), F.lit(""))
    valid = text.rlike(r"^(\d+\.?\d*|\.\d+)[kKmM]?$")
    integer_part = F.regexp_extract(text, r"^0*(\d*)", 1)
    fraction = F.regexp_extract(text, r"^\d*\.(\d{0,6})", 1)
    suffix = F.lower(F.regexp_extract(text, r"([kKmM])$", 1))
    whole = F.when(integer_part == "", F.lit("0")).otherwise(integer_part)
    # More than ten digits are above the limit whatever the suffix.
    digits = F.concat(F.when(F.length(whole) <= 10, whole), F.lit("."), fraction, F.lit("0"))
    number = digits.try_cast("decimal(17,7)")
    multiplier = F.when(suffix == "k", F.lit(1000)).when(suffix == "m", F.lit(1000000)).otherwise(F.lit(1))
    scaled = F.floor(number * multiplier)
    return F.when(valid & (scaled <= INT_MAX), scaled.cast("int"))
