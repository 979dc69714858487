"""The topic archive: one JSON record per file under ``topics/<topic>/partition=<n>/``.

The archive is handled as a table of messages with the columns of Spark's
Kafka source plus the file they landed in: ``file_path, topic, partition,
offset, key, value, arrival_ts``. Record files end in ``.json``; partial
uploads (``.json.tmp``) and other files are never read as records.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F, types as T

from feedlake.functions import is_json_object, variant_text
from feedlake.functions.codec import STRICT_JSON
from feedlake.schemas import ID_FIELDS, RECORD_SCHEMAS

ENTITIES = ("pin", "geo", "user")
DEFAULT_PREFIX = "demo"


def is_record_file(path: Column) -> Column:
    return path.endswith(".json")


def record_files(messages: DataFrame) -> DataFrame:
    """Messages stored in record files (``*.json``)."""
    return messages.where(is_record_file(F.col("file_path")))


def glob_regex(glob: str) -> str:
    """Anchored regex for a file-name glob: ``*`` any run of characters, ``?`` one character."""
    parts = []
    for ch in glob:
        if ch == "*":
            parts.append(".*")
        elif ch == "?":
            parts.append(".")
        else:
            parts.append(re.escape(ch))
    return "^" + "".join(parts) + "$"


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def read_glob(messages: DataFrame, glob: str = "*.json") -> DataFrame:
    """Messages whose file name (text after the last ``/``) matches ``glob``, case-sensitive."""
    return messages.where(file_name(F.col("file_path")).rlike(glob_regex(glob))).select(
        "file_path", "topic", "partition", "value"
    )


def read_topic(messages: DataFrame, topic: str, partitions: Sequence[int] | None = None) -> DataFrame:
    """Record files of one topic (exact name), optionally only the listed partitions.

    The filters are plain column predicates, so on a partitioned archive they
    prune partitions and push down to the scan.
    """
    out = record_files(messages).where(F.col("topic") == topic)
    if partitions is not None:
        out = out.where(F.col("partition").isin(list(partitions)))
    return out


def entity_of(topic: Column) -> Column:
    """The entity named by a topic's final segment (``pin``, ``geo``, ``user``), else NULL."""
    last = F.regexp_extract(topic, r"([^.]*)$", 1)
    return F.when(last.isin(*ENTITIES), last)


def topic_name(entity: str, prefix: str = DEFAULT_PREFIX) -> str:
    return f"{prefix}.{entity}"


def route_archive_entities(messages: DataFrame) -> DataFrame:
    """One row per topic: the entity its final name segment names (NULL if none) and its record files."""
    return messages.groupBy("topic").agg(
        F.count_if(is_record_file(F.col("file_path"))).alias("files")
    ).select("topic", entity_of(F.col("topic")).alias("entity"), "files")


def parse_fields(schema: T.StructType, value: Column) -> Column:
    """The fields of a JSON value by a declared schema; another JSON type gives NULL.

    Text fields are read as variants, because a plain text field would take the
    JSON text of a number or an object. The value is parsed once.
    """
    is_text = {f.name: isinstance(f.dataType, T.StringType) for f in schema.fields}
    types = ", ".join(f"`{f.name}`: {'variant' if is_text[f.name] else f.dataType.simpleString()}" for f in schema.fields)
    parsed = F.array(F.from_json(value, f"struct<{types}>", STRICT_JSON))
    return F.transform(parsed, lambda r: F.struct(*[
        (variant_text(r[name]) if text else r[name]).alias(name) for name, text in is_text.items()
    ]))[0]


def record_parse(entity: str, value: Column | None = None, only: Sequence[str] | None = None) -> Column:
    """The fields of a JSON value by the entity's record schema, or just those named in ``only``."""
    fields = [f for f in RECORD_SCHEMAS[entity].fields if only is None or f.name in only]
    return parse_fields(T.StructType(fields), F.col("value") if value is None else value)


def parse_records(messages: DataFrame, entity: str) -> DataFrame:
    """Parse each message value once with the entity's declared record schema.

    Adds ``is_record`` (the value is one JSON object) and the record's fields
    as columns. Fields are matched by exact name; a missing field, JSON null
    or a field of the wrong JSON type is NULL. No schema inference.
    """
    schema = RECORD_SCHEMAS[entity]
    # Two projections: Spark keeps an expensive expression that is used many
    # times in its own projection instead of inlining it into each use.
    parsed = messages.withColumn("_rec", record_parse(entity)).withColumn("is_record", is_json_object(F.col("value")))
    return parsed.select(
        *[F.col(c) for c in messages.columns],
        "is_record",
        *[F.when(F.col("is_record"), F.col(f"_rec.{f.name}")).alias(f.name) for f in schema.fields],
    )


def rows_where(df: DataFrame, flag: str, columns: list[str]) -> DataFrame:
    """Rows of ``df`` where boolean column ``flag`` is true, projected to ``columns``.

    A plain ``where`` on a flag computed from a JSON parse is pushed below the
    parse by the optimizer, which then parses every value twice. Emitting
    each row as a zero- or one-element array and inlining it keeps or drops
    rows without a filter, so the parse runs once.
    """
    kept = F.filter(F.array(F.struct(*[F.col(c) for c in columns])), lambda _: F.col(flag))
    return df.select(F.inline(kept))


def entity_records(messages: DataFrame, entity: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Records of one entity: its topic's ``.json`` files whose value is one JSON object.

    Keeps the message columns and adds the record's fields; each value is parsed once.
    """
    parsed = parse_records(read_topic(messages, topic_name(entity, prefix)), entity)
    fields = [f.name for f in RECORD_SCHEMAS[entity].fields]
    return rows_where(parsed, "is_record", [*messages.columns, *fields])


def first_records(messages: DataFrame, entity: str, prefix: str = DEFAULT_PREFIX, latest: bool = False) -> DataFrame:
    """One record per id: the earliest arrival (ties: smallest file_path), or the latest.

    Ids must be integral JSON numbers. The choice is a ``min``/``max`` over
    ``(arrival_ts, file_path, fields...)`` per id, so partial aggregation
    collapses repeats of a hot id on the map side before the shuffle.
    Values that are not records have no id; they fall into one NULL group
    that the aggregate leaves empty, so no filter sits between the JSON
    parse and the aggregation (a pushed-down filter would parse again).
    """
    id_field = ID_FIELDS[entity]
    parsed = parse_records(read_topic(messages, topic_name(entity, prefix)), entity)
    fields = [f.name for f in RECORD_SCHEMAS[entity].fields if f.name != id_field]
    picked = F.when(F.col(id_field).isNotNull(), F.struct("arrival_ts", "file_path", F.col(id_field).alias("_id"), *fields))
    agg = F.max(picked) if latest else F.min(picked)
    # The id is read back from the aggregated struct, so filters that joins infer on
    # it (id IS NOT NULL) stay above the aggregate instead of re-parsing the JSON.
    return parsed.groupBy(id_field).agg(agg.alias("_pick")).where(F.col("_pick").isNotNull()).select(
        F.col("_pick._id").alias(id_field), *[F.col(f"_pick.{c}").alias(c) for c in ["arrival_ts", "file_path", *fields]]
    )


def first_records_joined(
    messages: DataFrame, entities=ENTITIES, prefix: str = DEFAULT_PREFIX, fields: dict[str, Sequence[str]] | None = None
) -> DataFrame:
    """For ids present in every entity: each entity's earliest record, in one aggregation.

    One scan reads the entities' topics; each message is parsed once with its
    own entity's schema; one shuffle groups by id, keeping per entity the
    minimum of ``(arrival_ts, file_path, fields...)``. Requiring all
    entities to be present is the inner join, without a join. The result has
    a column ``<entity>`` per entity holding that record's fields as a struct.

    ``fields`` names the fields wanted of each entity, all by default; only they
    and the id are parsed and shuffled. A file holds one record, so which record
    is the earliest does not depend on them.
    """
    topics = {topic_name(e, prefix): e for e in entities}
    msgs = record_files(messages).where(F.col("topic").isin(*topics))
    wanted = {
        e: [f.name for f in RECORD_SCHEMAS[e].fields if fields is None or f.name == ID_FIELDS[e] or f.name in fields.get(e, ())]
        for e in entities
    }
    recs = {e: F.when(F.col("topic") == t, record_parse(e, only=wanted[e])) for t, e in topics.items()}
    parsed = msgs.select("file_path", "arrival_ts", is_json_object(F.col("value")).alias("_ok"), *[r.alias(f"_r_{e}") for e, r in recs.items()])
    ids = []
    picks = {}
    for e in entities:
        rec = F.col(f"_r_{e}")
        ok = F.col("_ok") & rec.getField(ID_FIELDS[e]).isNotNull()
        ids.append(F.when(ok, rec.getField(ID_FIELDS[e])))
        picks[e] = F.when(ok, F.struct(F.col("arrival_ts"), F.col("file_path"), *[rec.getField(f).alias(f) for f in wanted[e]]))
    keyed = parsed.select(F.coalesce(*ids).alias("_id"), *[p.alias(f"_p_{e}") for e, p in picks.items()])
    grouped = keyed.groupBy("_id").agg(*[F.min(f"_p_{e}").alias(e) for e in entities])
    present = None
    for e in entities:
        cond = F.col(e).isNotNull()
        present = cond if present is None else present & cond
    return grouped.where(present).select(F.col("_id").alias("ind"), *entities)
