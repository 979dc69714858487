"""Document fingerprints that follow edit distance: order min-hashing.

Plain min-hashing sees a text as a set. Here every hash function picks the two
smallest of a text's k-mers, keeps them in text order and hashes the pair, so
moving passages around changes the fingerprint as well.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm.storage import Workspace
from feedlake.llm.text_hashing import mix

KMER_BYTES = 8
HASHES = 64
_COLUMNS = 2048
_KEYS = mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64)).astype(np.uint32)
_FLIP, _FACTOR = _KEYS[:HASHES, None], _KEYS[HASHES:, None] | np.uint32(1)


def _numbered_kmers(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 32-bit hash of every (k-mer, how often it came before), and its position."""
    if len(data) < KMER_BYTES:
        data = data.ljust(KMER_BYTES, b"\0")
    count = len(data) - KMER_BYTES + 1
    windows = np.ndarray((count,), dtype="<u8", buffer=data, strides=(1,))
    place = np.arange(count, dtype=np.uint64)
    order = np.sort((mix(windows) & np.uint64(0xFFFFFFFF00000000)) | place)
    kmers = (order >> np.uint64(32)).astype(np.uint32)
    first = np.zeros(count, dtype=np.int64)
    changes = np.flatnonzero(kmers[1:] != kmers[:-1]) + 1
    first[changes] = changes
    occurrence = np.arange(count) - np.maximum.accumulate(first)
    numbered = kmers + occurrence.astype(np.uint32) * np.uint32(0x9E3779B1)
    numbered ^= numbered >> np.uint32(16)
    return numbered * np.uint32(0x85EBCA6B), order & np.uint64(0xFFFFFFFF)


def order_min_hash(text: str) -> np.ndarray:
    """The fingerprint of a text: one 16-bit value for each hash function."""
    data = text.encode("utf-8", "surrogatepass")
    if not data:
        return np.zeros(HASHES, dtype=np.uint16)
    numbered, places = _numbered_kmers(data)
    values, picks = [], []
    rows = np.arange(HASHES)
    for at in range(0, len(numbered), _COLUMNS):
        hashed = (numbered[None, at : at + _COLUMNS] ^ _FLIP) * _FACTOR
        for _ in range(min(2, hashed.shape[1])):
            pick = hashed.argmin(axis=1)
            values.append(hashed[rows, pick])
            picks.append(pick + at)
            hashed[rows, pick] = np.uint32(0xFFFFFFFF)
    values, picks = np.array(values), np.array(picks)
    best = np.argsort(values, axis=0, kind="stable")[:2]
    chosen = np.take_along_axis(picks, best, axis=0)
    chosen = np.take_along_axis(chosen, np.argsort(places[chosen], axis=0), axis=0)
    pairs = numbered[chosen].astype(np.uint64)
    return (mix(pairs[0] * np.uint64(0x9E3779B97F4A7C15) + pairs[-1]) >> np.uint64(48)).astype(np.uint16)


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """The share of hash functions on which two fingerprints agree."""
    return float(np.count_nonzero(one == other)) / HASHES


def as_text(fingerprint: np.ndarray) -> str:
    return fingerprint.astype(">u2").tobytes().hex()


def half_replaced(text: str, following: str) -> str:
    """``text`` with its last half overwritten by the start of the ``following`` one."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


_RESULT = (
    "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)
_ARROW = pa.schema(
    [("id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string())]
    + [("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())]
)
_ENDS = [("part", pa.int32()), ("is_head", pa.bool_()), ("text", pa.string())]


def _compared(key, text: str, own: np.ndarray, following: str, after: np.ndarray) -> dict:
    edited = half_replaced(text, following)
    changed = order_min_hash(edited)
    return {
        "id": key,
        "n_chars": len(text),
        "edited_sha256": hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
        "fingerprint": as_text(own),
        "edited_fingerprint": as_text(changed),
        "near_edited": likeness(own, changed),
        "near_next": likeness(own, after),
    }


def _along(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text of a sorted partition with the next; hand on the two outer ones."""
    schema = pa.schema(list(_ARROW) + _ENDS)
    part, last = TaskContext.get().partitionId(), None
    for batch in batches:
        rows = []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py() or ""
            own = order_min_hash(text)
            if last is None:
                rows.append({"id": key, "part": part, "is_head": True, "text": text})
            else:
                rows.append(_compared(*last, text, own))
            last = (key, text, own)
        yield pa.RecordBatch.from_pylist(rows, schema=schema)
    if last is not None:
        yield pa.RecordBatch.from_pylist([{"id": last[0], "part": part, "is_head": False, "text": last[1]}], schema=schema)


def _across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            _compared(r["id"], r["text"], order_min_hash(r["text"]), r["following"], order_min_hash(r["following"]))
            for r in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)


def edit_fingerprints(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and a half-replaced version of it, and compare them.

    The replaced version keeps the first half of the text and continues with the
    start of the next document by descending id (after the last comes the first).
    Returns per document: the id, ``n_chars``, ``edited_sha256``, both
    fingerprints as hex text, ``near_edited`` (likeness to the replaced version)
    and ``near_next`` (likeness to the next document), from 0 to 1.

    A null text counts as empty; all empty texts share one fingerprint. Rows
    without an id come after all others, and rows that repeat an id follow each
    other in no fixed order. Other columns are ignored.

    The texts are shuffled once, into ranges of ids. Each task walks its range in
    order and holds two texts at a time; only the outer texts of each range meet
    in a second, small step.
    """
    spark = documents.sparkSession
    space = Workspace(spark, "fingerprints")
    source = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    parts = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    order = F.col("id").desc_nulls_last()
    ranged = source.repartitionByRange(parts, order).sortWithinPartitions(order)
    walked = space.keep(ranged.mapInArrow(_along, f"{_RESULT}, part int, is_head boolean, text string"), "walked")

    heads = walked.where("is_head").select("part", F.col("text").alias("following"))
    follows = heads.select("part").withColumn(
        "next_part",
        F.coalesce(F.lead("part").over(Window.orderBy("part")), F.first("part").over(Window.orderBy("part"))),
    )
    seams = (
        walked.where("not is_head").select("id", "text", "part")
        .join(follows, "part")
        .join(heads.withColumnRenamed("part", "next_part"), "next_part")
        .select("id", "text", "following")
        .mapInArrow(_across, _RESULT)
    )
    return walked.where("part is null").select(*_ARROW.names).unionByName(seams).withColumnRenamed("id", id_col)
