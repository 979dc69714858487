"""Web archives: write pages as WARC records and read them back.

Both directions run on Spark's text files, so an archive may lie in any store that
Spark reaches, and a large file is read in pieces by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.llm.storage import Workspace

MAGIC = "WARC/1.1\r\n"
_END = "\r\n\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_HEX32, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of a payload in base 32, in upper case."""
    def in_base32(digest: Column) -> Column:
        fives = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
        return F.translate(F.upper(F.concat(*fives)), _HEX32, _BASE32)

    # As an array's element the digest is taken once, not once for each of its eight parts.
    return F.transform(F.array(F.sha1(payload.cast("binary"))), in_base32)[0]


def _record(page: str, url: Column, kind: Column, digest: Column, size: Column, refers_to: Column, payload: Column) -> Column:
    revisit = kind == "revisit"
    body = F.concat(F.lit(_HTTP), F.when(revisit, "").otherwise(payload))
    return F.concat(
        F.lit(MAGIC),
        F.lit("WARC-Type: "), kind,
        F.lit("\r\nWARC-Record-ID: <urn:"), F.coalesce(F.concat(F.lit("page:"), F.col(page).cast("string")), F.concat(F.lit("uuid:"), F.uuid())), F.lit(">"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), F.regexp_replace(url, r"[\r\n]", "%0A")), F.lit("")),
        F.lit("\r\nWARC-Date: 1970-01-01T00:00:00Z"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), digest,
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:"),
            refers_to.cast("string"), F.lit(">"),
        )).otherwise(""),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit(_END), body,
    )


def write_archive(
    pages: DataFrame, path: str, min_revisit_bytes: int = 0, id_col: str = "page_id", url_col: str = "url",
    html_col: str = "html", records_per_file: int = 100_000,
) -> None:
    """Write one WARC record per page into gzip files under ``path``.

    Of pages with the same payload of at least ``min_revisit_bytes`` bytes, the one
    with the smallest id is stored in full; the others become ``revisit`` records
    that refer to it. A null payload counts as empty, and a null URL leaves its
    header out. Pages without an id get a random record id; with a payload that a
    page with an id has too, they refer to that. Pages that repeat an id make a
    record each.
    """
    rows = pages.select(
        F.col(id_col).cast("long").alias("page"), F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(html_col), F.lit("")).alias("payload"),
    ).withColumn("digest", payload_digest(F.col("payload"))).withColumn("key", F.coalesce(F.col("page").cast("string"), F.lit("")))
    digests = rows.select("page", "key", "digest", F.octet_length("payload").alias("size"))
    shared = (
        digests.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
        .agg(F.min("page").alias("original"), F.count("*").alias("n")).where("original is not null and n > 1")
    )
    revisits = digests.join(shared, "digest").where("not page <=> original").select("key", "digest", "original").distinct()
    kind = F.when(F.col("original").isNull(), "response").otherwise("revisit")
    payload = F.col("payload")
    rows.join(revisits, ["key", "digest"], "left").select(
        _record("page", F.col("url"), kind, F.col("digest"), F.octet_length(payload), F.col("original"), payload)
    ).write.option("lineSep", _END).option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path)


def _with_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``local``: how many bytes of its split come before each piece.

    A split's pieces arrive in file order. The first columns are the file, the
    split's start and the piece's size.
    """
    split, at = None, 0
    for batch in batches:
        local = []
        for *key, size in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if key != split:
                split, at = key, 0
            local.append(at)
            at += size + len(MAGIC)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(local, type=pa.int64())], names=[*batch.schema.names, "local"])


def _field(name: str) -> Column:
    return F.regexp_extract("header", rf"(?i)(?:^|\r\n){name}: *([^\r]*)", 1)


def _pieces(spark: SparkSession, path: str, *columns: Column) -> DataFrame:
    """The text between magic strings, with each piece's file, split and place in the split."""
    text = spark.read.option("lineSep", MAGIC).text(path).select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.octet_length("value").cast("long").alias("size"), F.substring_index("value", _END, 1).alias("header"), "value",
    ).select("file", "split", "size", *columns)
    return text.mapInArrow(_with_offsets, T.StructType([*text.schema.fields, T.StructField("local", T.LongType())]))


def _reached_runs(runs: DataFrame, space: Workspace) -> DataFrame:
    """Follow the jumps from run to run from each file's start: (file, run, entry).

    ``runs`` holds (file, run, next_run, next_entry). Pointer jumping: every pass
    doubles the length of all jumps, so n runs take about log2(n) passes.
    """
    reached = space.keep(runs.where("run = 0").select("file", "run", F.lit(0).cast("long").alias("entry")), "reached")
    jumps = space.keep(runs.where("next_run is not null"), "jumps")
    while not jumps.isEmpty():
        landed = reached.join(jumps, ["file", "run"]).select("file", F.col("next_run").alias("run"), F.col("next_entry").alias("entry"))
        more = space.keep(reached.unionByName(landed).distinct(), "reached")
        ahead = jumps.select("file", F.col("run").alias("next_run"), F.col("next_run").alias("far_run"), F.col("next_entry").alias("far_entry"))
        longer = space.keep(
            jumps.join(ahead, ["file", "next_run"]).select(
                "file", "run", F.col("far_run").alias("next_run"), F.col("far_entry").alias("next_entry")
            ),
            "jumps",
        )
        space.discard(reached, jumps)
        reached, jumps = more, longer
    return reached


def _verified(spark: SparkSession, path: str, space: Workspace) -> DataFrame:
    """Each piece of the archive with the true record it belongs to: (file, split, local, at, owner, following).

    Every magic string starts a candidate record, and the length in its header
    gives the place of its successor. Candidates that follow each other directly
    form runs. Only what a chain of lengths reaches from the start of the file is a
    record; other pieces are payload that happens to contain the magic string.
    """
    pieces = space.keep(_pieces(spark, path, F.octet_length("header").alias("head"), F.expr("try_cast({} as long)".format(
        r"regexp_extract(header, '(?i)\\r\\nContent-Length: *([0-9]+)', 1)")).alias("length")), "pieces")
    by_file = Window.partitionBy("file").orderBy("split")
    bases = pieces.groupBy("file", "split").agg(F.sum(F.col("size") + len(MAGIC)).alias("bytes")).select(
        "file", "split", (F.coalesce(F.sum("bytes").over(by_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) - len(MAGIC)).alias("base")
    )
    at = F.col("base") + F.col("local")
    placed = pieces.join(bases, ["file", "split"]).select(
        "file", "split", "local", at.alias("at"), (at + len(MAGIC) + F.col("head") + len(_END) + F.col("length") + len(_END)).alias("following")
    ).where("at >= 0")
    in_split = Window.partitionBy("file", "split").orderBy("at")
    starts = F.when(F.coalesce(F.lag("following").over(in_split) == F.col("at"), F.lit(False)), None).otherwise(F.col("at"))
    placed = placed.withColumn("starts", starts).withColumn("run", F.last("starts", ignorenulls=True).over(in_split))
    placed = space.keep(placed.drop("starts"), "candidates")
    ends = placed.groupBy("file", "run").agg(F.max_by("following", "at").alias("to"))
    targets = placed.select("file", F.col("at").alias("to"), F.col("run").alias("next_run"))
    runs = ends.join(targets, ["file", "to"], "left").select("file", "run", "next_run", F.col("to").alias("next_entry"))
    true = placed.join(_reached_runs(runs, space), ["file", "run"], "left").withColumn("is_record", F.coalesce(F.col("at") >= F.col("entry"), F.lit(False)))
    so_far = Window.partitionBy("file").orderBy("at")
    return space.keep(
        true.select("file", "split", "local", "at", "following", F.last(F.when(F.col("is_record"), F.col("at")), ignorenulls=True).over(so_far).alias("owner")),
        "verified",
    )


def _parsed(records: DataFrame) -> DataFrame:
    """Split whole records (``value``, without the magic string) into fields and payload."""
    start = F.octet_length("header") + len(_END)
    http = F.octet_length(F.substring_index(F.col("block").cast("string"), _END, 1)) + len(_END)
    return (
        records.withColumn("header", F.substring_index("value", _END, 1))
        .withColumn("block", F.substring(F.col("value").cast("binary"), start + 1, F.octet_length("value") - start - len(_END)))
        .withColumn("payload", F.when(_field("Content-Type").startswith("application/http"), F.substring("block", http + 1, F.octet_length("block"))).otherwise(F.col("block")))
        .select(
            *[c for c in records.columns if c != "value"], _field("WARC-Type").alias("record_type"), _field("WARC-Record-ID").alias("record_id"),
            F.nullif(_field("WARC-Target-URI"), F.lit("")).alias("url"), F.nullif(_field("WARC-Refers-To"), F.lit("")).alias("refers_to"),
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.when(_field("WARC-Type") == "revisit", _field("WARC-Payload-Digest: *sha1")).otherwise(payload_digest(F.col("payload"))).alias("payload_digest"), "payload",
        )
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive of HTTP responses, checked against the record lengths.

    Returns ``record_type``, ``record_id``, ``url``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` and ``payload`` (binary). A revisit has no payload, but the digest
    of the one it refers to. The magic
    string may occur in payloads: only records that the chain of lengths reaches
    from the start of their file count, and a record that contains it is put
    together again. A file that breaks off gives the records before the break. An
    empty archive gives no rows.
    """
    space = Workspace(spark, "archive-reader")
    checked = _verified(spark, path, space).where("owner is not null")
    parts = checked.groupBy("file", "owner").count().where("count > 1").select("file", "owner", F.lit(True).alias("in_parts"))
    checked = checked.join(parts, ["file", "owner"], "left").select("file", "split", "local", "at", "owner", "in_parts")
    key = ["file", "split", "local"]
    whole = _parsed(_pieces(spark, path, F.col("value"))).join(checked.where("in_parts is null"), key)
    columns = ["record_type", "record_id", "url", "refers_to", "payload_bytes", "payload_digest", "payload"]
    if parts.isEmpty():
        return whole.select(columns)
    split_up = (
        _pieces(spark, path, F.col("value")).join(checked.where("in_parts"), key)
        .groupBy("file", "owner").agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("found"))
        .select(F.array_join("found.value", MAGIC).alias("value"))
    )
    return whole.select(columns).unionByName(_parsed(split_up).select(columns))


def page_records(records: DataFrame) -> DataFrame:
    """One row per archived page, with revisits resolved: page_id, full payload size and digest, type, refers_to."""
    page = lambda name: F.regexp_extract(name, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    rows = records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
    # An id may have several payloads, so the digest tells which one a revisit means.
    original = ["refers_to", "payload_digest"]
    full = rows.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), "payload_digest", F.col("payload_bytes").alias("full_bytes"))
    revisits = rows.where("refers_to is not null").join(full.dropDuplicates(original), original, "left")
    return rows.where("refers_to is null").unionByName(
        revisits.select("page_id", F.coalesce("full_bytes", "payload_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
    )
