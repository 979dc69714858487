"""Near-duplicate documents by min-max hashing of their word shingles.

Every hash function gives two signature values, its smallest and its largest
hash over a document's shingles, so half as many hash evaluations fill a
signature. Bands of the signature propose pairs; the full shingle sets decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm import text_hashing as th
from feedlake.llm.graph import components
from feedlake.llm.storage import Workspace

BANDS, BAND_VALUES = 26, 6
_HASHES = BANDS * BAND_VALUES // 2
_KEYS = th.mix(np.arange(1, 2 * _HASHES + 1, dtype=np.uint64)).astype(np.uint32)


def min_max_signatures(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Smallest and largest value of each hash function over each run of shingles.

    ``starts`` are the first positions of the runs, none of them empty. Each row
    of the result is one run's signature, with the two values of a hash function
    side by side.
    """
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), 2 * _HASHES), dtype=np.uint32)
    for i in range(_HASHES):
        hashed = (values ^ _KEYS[2 * i]) * (_KEYS[2 * i + 1] | np.uint32(1))
        hashed ^= hashed >> np.uint32(15)
        hashed *= np.uint32(0x2C1B3C6D)
        out[:, 2 * i] = np.minimum.reduceat(hashed, starts)
        out[:, 2 * i + 1] = np.maximum.reduceat(hashed, starts)
    return out


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signatures), 1))
    for i in range(BAND_VALUES):
        keys = th.mix(keys * np.uint64(31) + signatures[:, i::BAND_VALUES].astype(np.uint64))
    return keys.view(np.int64)


def _fingerprint(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in th.text_blocks(batch.column(1)):
                found, bounds = th.shingles(th.words(block), width)
                rows = len(bounds) - 1
                sizes, digests = np.zeros(rows, dtype=np.int64), []
                for i in range(rows):
                    distinct = th.distinct_sorted(found[bounds[i] : bounds[i + 1]])
                    sizes[i] = len(distinct)
                    digests.append(hashlib.blake2b(distinct, digest_size=16).digest() if len(distinct) else None)
                filled = np.flatnonzero(sizes)
                bands: list = [None] * rows
                if len(filled):
                    for i, keys in zip(filled, _band_keys(min_max_signatures(found, bounds[:-1][filled]))):
                        bands[i] = keys
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(block.first_row, rows),
                        pa.array(sizes),
                        pa.array(digests, type=pa.binary()),
                        pa.array(bands, type=pa.list_(pa.int64())),
                    ],
                    names=["id", "n_shingles", "set_key", "bands"],
                )

    return run


def _shingle_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in th.text_blocks(batch.column(1)):
                found, bounds = th.shingles(th.words(block), width)
                rows = len(bounds) - 1
                sets = [th.distinct_sorted(found[bounds[i] : bounds[i + 1]]).tobytes() for i in range(rows)]
                ids = batch.column(0).slice(block.first_row, rows)
                yield pa.RecordBatch.from_arrays([ids, pa.array(sets, type=pa.binary())], names=["id", "shingles"])

    return run


def _read_set(value: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), dtype=np.uint64)


def _similar_pairs(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3)):
                together = np.sort(np.concatenate([_read_set(left), _read_set(right)]))
                common = int(np.count_nonzero(together[1:] == together[:-1]))
                keep.append(100 * common >= percent * (len(together) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, type=pa.bool_()))

    return run


def _similar_across(percent: int):
    """Compare the seekers of each tile with all its members; one link per component is enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found_a, found_b = [], []
            for tile in batch.column(0):
                rows = tile.values
                seeks = rows.field("seeks").to_numpy(zero_copy_only=False)
                ids, groups = rows.field("id").to_numpy(), rows.field("component").to_numpy()
                sets = [_read_set(x) for x in rows.field("shingles")]
                members = np.flatnonzero(~seeks)
                if not len(members) or not seeks.any():
                    continue
                sizes = np.array([len(sets[i]) for i in members])
                values = np.concatenate([sets[i] for i in members])
                order = np.argsort(values)
                values, owners = values[order], np.repeat(np.arange(len(members)), sizes)[order]
                for i in np.flatnonzero(seeks):
                    low = np.searchsorted(values, sets[i], side="left")
                    spans = np.searchsorted(values, sets[i], side="right") - low
                    hits = np.repeat(low - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
                    common = np.bincount(owners[hits], minlength=len(members))
                    linked = members[100 * common >= percent * (len(sets[i]) + sizes - common)]
                    linked = linked[groups[linked] != groups[i]]
                    _, first = np.unique(groups[linked], return_index=True)
                    found_a += [ids[i]] * len(first)
                    found_b += list(ids[linked[first]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(found_a, type=pa.int64()), pa.array(found_b, type=pa.int64())], names=["a", "b"]
            )

    return run


TILE = 128


def _tiles(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Cut the buckets that still join several components into tiles of bounded size.

    A bucket's main component is that of its pivot. Its other members are the
    seekers; each must meet every member once. Both sides are cut into chunks of
    about ``TILE``, and a tile is one chunk of seekers with one chunk of members.
    Buckets with the same members count once.
    """
    labelled = members.join(labels, F.col("id") == F.col("node"), "left").select(
        "bucket", "id", "pivot", F.coalesce("component", "id").alias("component")
    )
    main = labelled.where("id = pivot").select("bucket", F.col("component").alias("main"))
    labelled = labelled.join(main, "bucket").withColumn("seeks", F.col("component") != F.col("main"))
    buckets = (
        labelled.groupBy("bucket")
        .agg(
            F.count("*").alias("n"),
            F.sum(F.col("seeks").cast("long")).alias("n_seek"),
            F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("same"),
            F.min("pivot").alias("pivot"),
        )
        .where("n_seek > 0")
        .groupBy("same", "n", "n_seek", "pivot")
        .agg(F.min("bucket").alias("bucket"))
        .select(
            "bucket",
            F.ceil(F.col("n") / TILE).cast("int").alias("member_chunks"),
            F.ceil(F.col("n_seek") / TILE).cast("int").alias("seek_chunks"),
        )
    )
    chunk = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    placed = labelled.join(buckets, "bucket")
    columns = ["bucket", "id", "component"]
    as_member = placed.select(
        *columns, F.lit(False).alias("seeks"), chunk("member_chunks").alias("i"),
        F.explode(F.sequence(F.lit(0), F.col("seek_chunks") - 1)).alias("j"),
    )
    as_seeker = placed.where("seeks").select(
        *columns, F.lit(True).alias("seeks"),
        F.explode(F.sequence(F.lit(0), F.col("member_chunks") - 1)).alias("i"), chunk("seek_chunks").alias("j"),
    )
    return as_member.unionByName(as_seeker)


def near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles overlap by ``percent`` or more.

    Two documents are linked when 100 * |intersection| >= percent * |union| of
    their full sets, and groups are what links connect. Returns one row per
    document: the id, ``n_shingles``, ``component_id`` (the smallest id in the
    group) and ``kept`` (whether this is that document).

    Method: documents with equal sets become one class. Classes that share a band
    of their min-max signature are compared, first with the smallest member of
    each shared bucket, then, where a bucket still spans several groups, each
    remaining member with all others, in tiles of bounded size. With 26 bands of 6
    values, a pair at similarity 0.85 escapes every band about once in 200,000,
    one at 0.80 about once in 3,000.

    A null or empty text has no shingles and links with nothing; a text with
    fewer words than ``width`` counts as one shingle. A row without an id links
    with nothing, has no component and is kept. Rows that share an id count as one
    document. Other columns are ignored.
    """
    space = Workspace(documents.sparkSession, "near-duplicates")
    source = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = space.keep(
        source.mapInArrow(_fingerprint(width), "id long, n_shingles long, set_key binary, bands array<long>"), "signatures"
    )
    linkable = signed.where("id is not null and n_shingles > 0")
    classes = linkable.groupBy("set_key").agg(F.min("id").alias("class_id"))
    classed = space.keep(linkable.join(classes, "set_key").select("id", "class_id", "bands"), "classes")

    banded = classed.where("id = class_id").select("id", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.min("id").alias("pivot"), F.max("id").alias("last")).where("pivot < last")
    members = space.keep(banded.join(shared.select("bucket", "pivot"), "bucket").distinct(), "buckets")

    compared = members.select("id").distinct()
    sets = space.keep(
        source.join(compared, "id").select("id", "text").mapInArrow(_shingle_sets(width), "id long, shingles binary"), "sets"
    )
    pairs = members.where("id <> pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct()
    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"shingles_{name}"))
    links = space.keep(
        pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "shingles_a", "shingles_b")
        .mapInArrow(_similar_pairs(percent), "a long, b long"),
        "links",
    )
    labels = components(links, space)

    tiles = _tiles(members, labels).join(sets, "id")
    rest = (
        tiles.groupBy("bucket", "i", "j")
        .agg(F.collect_list(F.struct("id", "component", "seeks", "shingles")).alias("rows"))
        .select("rows")
        .mapInArrow(_similar_across(percent), "a long, b long")
    )
    joined = labels.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(rest)
    labels = components(joined, space)

    grouped = (
        classed.select("id", "class_id").distinct()
        .join(labels, F.col("class_id") == F.col("node"), "left")
        .groupBy("id").agg(F.min(F.coalesce("component", "class_id")).alias("component_id"))
    )
    return signed.select("id", "n_shingles").join(grouped, "id", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "id") == F.col("id"), F.lit(True)).alias("kept"),
    )
