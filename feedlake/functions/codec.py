"""JSON and base64 expressions for message bodies.

Bodies are spliced as text around a record that is already JSON, so a record
is never re-serialised: its field order, number formatting and escapes stay
as the producer wrote them.
"""

from pyspark.sql import Column, functions as F

# Standard base64: A-Z a-z 0-9 + /, '=' padding, length a multiple of four.
BASE64_PATTERN = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"


# JSON as producers must write it: no single quotes, no NaN or Infinity.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(col: Column) -> Column:
    """True when the text is exactly one valid JSON object, with nothing before or after it.

    The text is read as the first element of an array with its own hash as the second
    and last. Text that ends early, goes on or closes the array itself gives another
    number of elements or another second one.
    """
    mark = F.xxhash64(col).cast("string")
    elements = F.from_json(F.concat(F.lit("["), col, F.lit(","), mark, F.lit("]")), "array<string>", STRICT_JSON)
    # All but the first element, up to one too many: the elements are used once, so the text is parsed once.
    return F.coalesce((F.slice(elements, 2, 2) == F.array(mark)) & col.rlike(r"^\s*\{"), F.lit(False))


def json_string(col: Column) -> Column:
    """The JSON literal of a text column: a quoted, escaped string, or ``null``."""
    wrapped = F.to_json(F.array(col))
    return F.substring(wrapped, F.lit(2), F.length(wrapped) - 2)


# The record separator character; no JSON text can hold it unescaped.
_QUOTED = "\x1e"


def archive_line(value: Column) -> Column:
    """A message value as one line of an archive file.

    A value stays as it is unless a line cannot hold it: NULL, or a text with line
    breaks or a leading byte-order mark. These become a JSON literal behind a record separator.
    """
    fits = ~value.rlike(f"[\r\n]|^[{_QUOTED}\ufeff]")
    return F.when(fits, value).otherwise(F.concat(F.lit(_QUOTED), json_string(value)))


def archived_value(line: Column) -> Column:
    """The message value of a line that ``archive_line`` made."""
    literal = F.concat(F.lit("["), F.substring(line, F.lit(2), F.length(line)), F.lit("]"))
    return F.when(line.startswith(_QUOTED), F.from_json(literal, "array<string>")[0]).otherwise(line)


def base64_text(col: Column) -> Column:
    """Standard base64 of the UTF-8 bytes of a text, on one line (no CR or LF)."""
    return F.regexp_replace(F.base64(F.encode(col, "UTF-8")), r"[\r\n]", "")


def decode_base64_text(col: Column) -> Column:
    """Strict base64 to UTF-8 text; NULL for NULL, invalid base64 or invalid UTF-8.

    CR and LF are removed first, since some senders wrap base64 every 76 characters.
    """
    cleaned = F.regexp_replace(col, r"[\r\n]", "")
    decoded = F.try_to_binary(cleaned, F.lit("base64")).cast("string")
    return F.when(cleaned.rlike(BASE64_PATTERN), F.try_validate_utf8(decoded))


def text_key(col: Column) -> Column:
    """A 32-byte key for comparing large texts: the SHA-256 digest of the text; NULL stays NULL.

    Reports that only need "same record text?" group, join and sort on this
    key instead of the text itself, so shuffles move 32 bytes per row instead
    of the whole record. Equal digests stand for byte-equal texts.
    """
    return F.unhex(F.sha2(col, 256))


def record_json(*cols: Column) -> Column:
    """One JSON object of the given (named) columns; NULL fields are written as null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def variant_text(v: Column) -> Column:
    """The text of a variant when it holds a JSON string, else NULL."""
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))
