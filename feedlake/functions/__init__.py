"""Column expressions used by the cleaning and encoding jobs."""

from feedlake.functions.codec import (
    archive_line,
    archived_value,
    base64_text,
    decode_base64_text,
    is_json_object,
    json_string,
    record_json,
    text_key,
    variant_text,
)
from feedlake.functions.counts import compat_count, expand_suffix, intended_count, lenient_int
from feedlake.functions.text import coordinates, full_name, strip_ws
from feedlake.functions.times import iso_timestamp, parse_iso_timestamp

__all__ = [
    "archive_line", "archived_value", "base64_text", "decode_base64_text", "is_json_object", "json_string", "record_json", "text_key", "variant_text",
    "compat_count", "expand_suffix", "intended_count", "lenient_int",
    "coordinates", "full_name", "strip_ws",
    "iso_timestamp", "parse_iso_timestamp",
]
