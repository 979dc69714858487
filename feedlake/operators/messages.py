"""Encoding rows as messages, wrapping them in envelopes, and routing.

A message frame has the columns of Spark's Kafka source: ``topic``, ``key``
and ``value`` (the record as JSON text). Encoders add columns; they never
reorder or drop rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F, types as T

from feedlake.functions import base64_text, decode_base64_text, is_json_object, iso_timestamp, json_string, record_json, variant_text
from feedlake.functions.codec import STRICT_JSON

STREAM_PREFIX = "streaming-"
DEFAULT_PARTITIONS = 5


def record_value(df: DataFrame) -> Column:
    """The JSON record of a row: every column under its own name, NULLs as null,
    timestamps as zone-less ISO text with microseconds only when non-zero."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = iso_timestamp(c)
        cols.append(c.alias(f.name))
    return record_json(*cols)


def to_messages(df: DataFrame, topic: str, id_col: str | None = None, key: Column | None = None) -> DataFrame:
    """Encode each row as a message for ``topic``; ``ind`` carries the row id when given."""
    out = [F.lit(topic).alias("topic"), (key if key is not None else F.lit(None).cast("string")).alias("key")]
    if id_col is not None:
        out.append(F.col(id_col).alias("ind"))
    out.append(record_value(df).alias("value"))
    return df.select(*out)


def route(tables: Mapping[str, tuple[DataFrame, str]], prefix: str = "demo") -> DataFrame:
    """Encode several entities and send each to ``<prefix>.<entity>`` in one message frame.

    ``tables`` maps entity name to ``(DataFrame, id column)``.
    """
    frames = [to_messages(df, f"{prefix}.{entity}", id_col).drop("key") for entity, (df, id_col) in tables.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def topic_envelope(value: Column) -> Column:
    """``{"records": [{"value": V}]}`` with the JSON object ``V`` embedded as an object."""
    return F.concat(F.lit('{"records": [{"value": '), value, F.lit("}]}"))


def keyed_envelope(stream: Column, value: Column, key: Column) -> Column:
    """``{"stream-name": S, "Data": V, "PartitionKey": K}`` with ``V`` embedded as an object."""
    return F.concat(
        F.lit('{"stream-name": '), json_string(stream),
        F.lit(', "Data": '), value,
        F.lit(', "PartitionKey": '), json_string(key), F.lit("}"),
    )


def put_record_request(stream: Column, value: Column, key: Column) -> Column:
    """``{"StreamName": S, "Data": base64(V), "PartitionKey": K}``, base64 on one line."""
    return record_json(stream.alias("StreamName"), base64_text(value).alias("Data"), key.alias("PartitionKey"))


BATCH_SCHEMA = "struct<records: array<variant>>"


def parse_batch(body: Column) -> Column:
    """The ``records`` array of a bulk request body; NULL unless the body is an object holding one."""
    return F.when(is_json_object(body), F.from_json(body, BATCH_SCHEMA).getField("records"))


def batch_item(item: Column) -> tuple[Column, Column]:
    """The data and partition key of one item of a bulk request; NULL where it has no such text."""
    return tuple(variant_text(F.variant_get(item, f'$["{name}"]', "variant")) for name in ("data", "partition-key"))


def put_records_request(stream: Column, records: Column) -> Column:
    """``{"StreamName": S, "Records": [{"Data": base64(data), "PartitionKey": K}, ...]}``, order kept."""
    items = F.transform(records, lambda e: F.struct(
        base64_text(batch_item(e)[0]).alias("Data"),
        batch_item(e)[1].alias("PartitionKey"),
    ))
    return record_json(stream.alias("StreamName"), items.alias("Records"))


def key_hash(key: Column) -> Column:
    """The first 32 bits of ``md5(key)`` as an unsigned number."""
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long")


def partition_for(key: Column, n: int = DEFAULT_PARTITIONS) -> Column:
    """Partition in ``0..n-1``: ``floor(h * n / 2^32)`` with ``h`` the key's hash.

    Equal keys always land in the same partition, on any engine that has md5.
    """
    return F.floor(key_hash(key) * F.lit(n) / F.lit(2 ** 32)).cast("int")


# ---------------------------------------------------------------- decoding

ENVELOPES = ("topic", "keyed", "put_record", "put_records")


def unwrap(body: Column, envelope: str | None) -> Column:
    """The record texts inside a message body, as an array (one element except for batches).

    ``envelope`` names the body's shape: ``None`` (the body is the record),
    ``"topic"`` (``{"records": [{"value": R}]}``), ``"keyed"``
    (``{"Data": R, ...}``), ``"put_record"`` (``{"Data": base64(R), ...}``) or
    ``"put_records"`` (``{"Records": [{"Data": base64(R)}, ...]}``).
    """
    if envelope is None:
        return F.array(body)
    if envelope == "topic":
        items = F.from_json(body, "struct<records: array<struct<value: variant>>>").getField("records")
        return F.transform(items, lambda e: F.to_json(e["value"]))
    if envelope == "keyed":
        return F.array(F.to_json(F.from_json(body, "struct<Data: variant>").getField("Data")))
    if envelope == "put_record":
        return F.array(decode_base64_text(F.from_json(body, "struct<Data: string>").getField("Data")))
    if envelope == "put_records":
        items = F.from_json(body, "struct<Records: array<struct<Data: string>>>").getField("Records")
        return F.transform(items, lambda e: decode_base64_text(e["Data"]))
    raise ValueError(f"unknown envelope {envelope!r}; expected one of {ENVELOPES}")


def from_messages(messages: DataFrame, schema: T.StructType, envelope: str | None = None) -> DataFrame:
    """Unwrap message bodies into typed rows: the key as text and the record's fields.

    Values that are not one JSON object, or hold a field that does not fit the
    schema, keep their text in ``_corrupt_record``. A batch body yields one row
    per record, in order.
    """
    with_corrupt = T.StructType([*schema.fields, T.StructField("_corrupt_record", T.StringType(), True)])
    texts = messages.select(
        F.col("key").cast("string").alias("key"), F.explode_outer(unwrap(F.col("value").cast("string"), envelope)).alias("_text")
    )
    parsed = texts.select(
        "key",
        F.when(is_json_object(F.col("_text")), F.from_json("_text", with_corrupt, STRICT_JSON | {"columnNameOfCorruptRecord": "_corrupt_record"})).alias("_r"),
        "_text",
    )
    return parsed.select(
        "key", *[F.col(f"_r.{f.name}").alias(f.name) for f in schema.fields],
        F.when(F.col("_r").isNull() & F.col("_text").isNotNull(), F.col("_text")).otherwise(F.col("_r._corrupt_record")).alias("_corrupt_record"),
    )
