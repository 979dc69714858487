"""Unwrapping archived messages, stream records and bulk requests, with checks.

Values that cannot be read are kept and labelled rather than dropped, so a
quarantine table can account for every input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from feedlake.functions import decode_base64_text, is_json_object
from feedlake.functions.codec import STRICT_JSON
from feedlake.operators.messages import batch_item, parse_batch
from feedlake.schemas import ID_FIELDS, RECORD_SCHEMAS


def _json_kind(v: Column, field: str) -> Column:
    """Variant type name of a top-level field (``VOID`` for JSON null, NULL when absent)."""
    return F.schema_of_variant(F.variant_get(v, f"$.{field}", "variant"))


def _entity_checks(entity: str) -> dict[str, Column]:
    """Per-row shape checks of a value against the entity's declared record fields.

    Three reads of each value, each shared by all checks of a row: its
    top-level keys (presence and extra fields), a typed ``from_json``
    (numeric fields of the wrong JSON type come out NULL) and a variant parse
    (the JSON type of text fields, which ``from_json`` would turn into text).
    """
    schema = RECORD_SCHEMAS[entity]
    declared = [f.name for f in schema.fields]
    value = F.col("value")
    keys = F.json_object_keys(value)
    variant = F.try_parse_json(value)
    typed = F.from_json(value, schema, STRICT_JSON)
    missing, wrong = [], []
    for f in schema.fields:
        present = F.array_contains(keys, f.name)
        kind = _json_kind(variant, f.name)
        non_null = present & (F.coalesce(kind, F.lit("")) != "VOID")
        missing.append(~present)
        if isinstance(f.dataType, T.StringType):
            bad = non_null & (F.coalesce(kind, F.lit("")) != "STRING")
        else:
            # from_json yields NULL for a numeric field holding a quoted number, a
            # boolean, an object or (for integers) a fraction.
            bad = non_null & typed.getField(f.name).isNull()
        wrong.append(bad)
    extra = F.size(F.array_except(keys, F.array(*[F.lit(n) for n in declared]))) > 0
    return {
        "typed": typed,
        "missing": F.greatest(*[m.cast("int") for m in missing]) > 0,
        "bad_fields": sum((w.cast("int") for w in wrong), F.lit(0)),
        "extra": extra,
    }


def decoding(entity: str) -> Column:
    """What a message holds: whether it is a record, its id, how many fields have the
    wrong JSON type, and the raw value when it is not a record."""
    checks = _entity_checks(entity)
    is_rec = is_json_object(F.col("value"))
    return F.struct(
        F.lit(entity).alias("entity"),
        is_rec.alias("is_record"),
        F.when(is_rec, checks["typed"].getField(ID_FIELDS[entity])).alias("ind"),
        F.when(is_rec, checks["bad_fields"]).cast("int").alias("bad_fields"),
        F.when(~is_rec, F.col("value")).alias("corrupt_value"),
    )


def quarantine_reason(entity: str) -> Column:
    """First problem of a message: not_json, missing_field, wrong_type or extra_field; NULL if none."""
    checks = _entity_checks(entity)
    return (
        F.when(~is_json_object(F.col("value")), F.lit("not_json"))
        .when(checks["missing"], F.lit("missing_field"))
        .when(checks["bad_fields"] > 0, F.lit("wrong_type"))
        .when(checks["extra"], F.lit("extra_field"))
    )


def decode_stream_records(records: DataFrame) -> DataFrame:
    """Base64 bodies to record text, with ``is_record`` and the record id."""
    text = decode_base64_text(F.col("data"))
    entity = F.regexp_extract(F.col("stream_name"), r"-([^-]*)$", 1)
    ids = F.from_json(text, "struct<`index`: bigint, ind: bigint>")
    with_text = records.select(
        "sequence_number", "stream_name", "partition_key", text.alias("record_text"),
        entity.alias("_entity"), ids.alias("_ids"),
    )
    is_rec = is_json_object(F.col("record_text"))
    rec_id = F.when(F.col("_entity") == "pin", F.col("_ids.index")).otherwise(F.col("_ids.ind"))
    return with_text.select(
        "sequence_number", "stream_name", "partition_key", "record_text",
        is_rec.alias("is_record"), F.when(is_rec, rec_id).alias("ind"),
    )


def explode_batches(batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bulk request bodies to one row per record, and the bodies that could not be read.

    Returns ``(records, quarantine)``; ``position`` is zero-based within a body.
    """
    parsed = batches.select("request_id", "stream_name", "body", parse_batch(F.col("body")).alias("_records"))
    records = parsed.where(F.col("_records").isNotNull()).select(
        "request_id", "stream_name", F.posexplode("_records").alias("position", "_item")
    ).select(
        "request_id",
        F.col("position").cast("int").alias("position"),
        "stream_name",
        batch_item(F.col("_item"))[0].alias("data"),
        batch_item(F.col("_item"))[1].alias("partition_key"),
    )
    quarantine = parsed.where(F.col("_records").isNull()).select(
        "request_id", "stream_name", "body", F.lit("no_records_array").alias("reason")
    )
    return records, quarantine

