"""ISO-8601 datetimes as producers write them, and back.

Parsing does not depend on the session time zone: text without a zone is
UTC, and an explicit ``+HH:MM`` offset is applied arithmetically.
"""

from pyspark.sql import Column, functions as F

# YYYY-MM-DD, optionally THH:MM:SS with up to six fraction digits and a +HH:MM / -HH:MM offset.
ISO_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})(T(\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(([+-])(\d{2}):(\d{2}))?)?\z"


def parse_iso_timestamp(col: Column) -> Column:
    """ISO text to a UTC timestamp; impossible dates and other forms give NULL."""
    def grp(i):
        return F.regexp_extract(col, ISO_PATTERN, i)

    matched = col.rlike(ISO_PATTERN)
    has_time = grp(4) != ""
    hour = F.when(has_time, grp(5).cast("int")).otherwise(F.lit(0))
    minute = F.when(has_time, grp(6).cast("int")).otherwise(F.lit(0))
    second = F.when(has_time, F.concat(grp(7), grp(8)).cast("decimal(8,6)")).otherwise(F.lit(0).cast("decimal(8,6)"))
    local = F.try_make_timestamp(
        grp(1).cast("int"), grp(2).cast("int"), grp(3).cast("int"), hour, minute, second, F.lit("UTC")
    )
    has_offset = grp(9) != ""
    offset_seconds = F.when(
        has_offset,
        F.when(grp(10) == "-", F.lit(-1)).otherwise(F.lit(1))
        * (grp(11).cast("long") * 3600 + grp(12).cast("long") * 60),
    ).otherwise(F.lit(0).cast("long"))
    in_range = (hour < 24) & (minute < 60) & (second < 60)
    offset_ok = ~has_offset | ((grp(11).cast("int") < 24) & (grp(12).cast("int") < 60))
    utc = F.timestamp_micros(F.unix_micros(local) - offset_seconds * F.lit(1000000))
    return F.when(matched & in_range & offset_ok, utc)


def iso_timestamp(col: Column) -> Column:
    """Timestamp to ``YYYY-MM-DDTHH:MM:SS[.ffffff]`` in the session zone (UTC in jobs).

    The fraction appears only when the microseconds are non-zero, the way
    Python's ``datetime.isoformat`` writes it.
    """
    micros = F.pmod(F.unix_micros(col), F.lit(1000000))
    base = F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss")
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.when(col.isNotNull(), F.concat(base, fraction))
