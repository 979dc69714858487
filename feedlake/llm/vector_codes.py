"""Compression of vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are refined by Lloyd's method on integers. Every block of vectors gets one
cover tree for each part, which is stored and serves all rounds: whole subtrees go to
an entry at once, with their sums taken from running totals. Only sums reach the application.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm import cover_tree
from feedlake.llm.skew import join_facts
from feedlake.llm.storage import Workspace

SCALE = 256
LARGEST = 1 << 20
BLOCK = 4096
_TREE = "struct<points: binary, order: binary, starts: array<binary>, radii: array<binary>>"


def _cuts(dimensions: int, parts: int) -> list[int]:
    return [i * dimensions // parts for i in range(parts + 1)]


def _whole(vectors: np.ndarray) -> np.ndarray:
    """Components as integers in steps of 1 / ``SCALE``, rounded down."""
    if vectors.size and np.abs(vectors).max() >= LARGEST:
        raise ValueError(f"vector components must be smaller than {LARGEST}")
    return np.floor(SCALE * vectors.astype(np.float64)).astype(np.int64)


def _grown(dimensions: int, parts: int):
    """Turn blocks of vectors into one row each: their ids and labels, and a tree for each part."""
    cuts = _cuts(dimensions, parts)

    def tree(points: np.ndarray) -> dict:
        grown = cover_tree.build(points)
        return {
            "points": grown.points.astype(np.int32).tobytes(), "order": grown.order.astype(np.int32).tobytes(),
            "starts": [s.astype(np.int32).tobytes() for s in grown.starts], "radii": [r.tobytes() for r in grown.radii],
        }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                ids, labels, vectors = batch.slice(start, BLOCK).columns
                whole = _whole(vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), dimensions))
                trees = [tree(whole[:, a:b]) for a, b in zip(cuts, cuts[1:])]
                row = {"ids": [ids.to_pylist()], "labels": [labels.to_pylist()], "trees": [trees]}
                schema = pa.schema([
                    ("ids", pa.list_(ids.type)), ("labels", pa.list_(labels.type)),
                    ("trees", pa.list_(pa.struct([("points", pa.binary()), ("order", pa.binary()), ("starts", pa.list_(pa.binary())), ("radii", pa.list_(pa.binary()))]))),
                ])
                yield pa.RecordBatch.from_pydict(row, schema=schema)

    return run


def _tree(stored: dict, width: int) -> cover_tree.CoverTree:
    whole = lambda data: np.frombuffer(data, dtype=np.int32).astype(np.int64)
    return cover_tree.CoverTree(
        whole(stored["points"]).reshape(-1, width), whole(stored["order"]), [whole(s) for s in stored["starts"]],
        [np.frombuffer(r) for r in stored["radii"]],
    )


def _summed(codebooks: list[np.ndarray]):
    """Sum and number of the vector parts nearest to each entry, over all blocks of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros_like(entries) for entries in codebooks]
        counts = [np.zeros(len(entries), dtype=np.int64) for entries in codebooks]
        for batch in batches:
            for trees in batch.column(0):
                for part, (stored, entries) in enumerate(zip(trees, codebooks)):
                    tree = _tree(stored.as_py(), entries.shape[1])
                    more, n = cover_tree.totals(tree, *cover_tree.assign(tree, entries), len(entries))
                    sums[part] += more
                    counts[part] += n
        for part, (total, n) in enumerate(zip(sums, counts)):
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict({
                "part": np.full(total[used].size, part), "entry": np.repeat(used, total.shape[1]),
                "position": np.tile(np.arange(total.shape[1]), len(used)), "total": total[used].ravel(), "n": np.repeat(n[used], total.shape[1]),
            })

    return run


def _coded(codebooks: list[np.ndarray]):
    """Code and squared error of every vector: (id, label, code, error)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, trees in zip(*batch.columns):
                codes = np.zeros((len(ids), len(codebooks)), dtype=np.uint8)
                errors = np.zeros(len(ids), dtype=np.int64)
                for part, (stored, entries) in enumerate(zip(trees, codebooks)):
                    tree = _tree(stored.as_py(), entries.shape[1])
                    starts, owners = cover_tree.assign(tree, entries)
                    owner = np.repeat(owners, np.diff(np.append(starts, len(ids))))
                    codes[tree.order, part] = owner
                    errors[tree.order] += ((tree.points - entries[owner]) ** 2).sum(axis=1)
                text = codes.tobytes().hex()
                width = 2 * len(codebooks)
                yield pa.RecordBatch.from_arrays(
                    [ids.values, labels.values, pa.array([text[i : i + width] for i in range(0, len(text), width)], type=pa.string()), pa.array(errors)],
                    names=["id", "label", "code", "error"],
                )

    return run


def _refined(trees: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Replace every used entry by the mean of its vector parts, rounded down."""
    sums = trees.select("trees").mapInArrow(_summed(codebooks), "part long, entry long, position long, total long, n long")
    refined = [entries.copy() for entries in codebooks]
    for part, entry, position, total, n in sums.groupBy("part", "entry", "position").agg(F.sum("total"), F.sum("n")).collect():
        refined[part][entry, position] = total // n
    return refined


def codebooks_sha256(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components as decimal numbers joined by commas: by part, entry and position."""
    return hashlib.sha256(",".join(str(x) for entries in codebooks for x in entries.ravel().tolist()).encode()).hexdigest()


def compress_vectors(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """Code every vector by the nearest codebook entry of each of its ``parts``.

    Returns one row per vector: the id, ``code`` (two hex digits per part), ``error`` (the
    squared distances to the entries, summed), ``label_error`` (errors summed over all
    vectors of the label) and ``codebooks_sha256``.

    Components count in steps of 1/256, rounded down. The codebooks start as the vectors
    with the ``entries`` (256 at most) smallest ids and are refined in ``rounds`` rounds;
    an entry that no part is nearest to stays. Ties go to the lower entry.

    Vectors that are null or empty, or hold null or non-finite numbers, are left out, and so
    are those of another length than the vector with the smallest id. Components of 2**20
    or more raise an error. Rows without an id come last in the order of ids; rows that
    repeat an id are coded one by one. Vectors without a label count as one label. Other
    columns are ignored; an empty table gives no rows.
    """
    space = Workspace(vectors.sparkSession, "vector-codes")
    unusable = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    label = F.coalesce(F.concat(F.lit("="), F.col(label_col).cast("string")), F.lit(""))
    usable = vectors.select(F.col(id_col).alias("id"), label.alias("label"), F.col(vector_col).alias("vector")).where(
        (F.size("vector") > 0) & ~F.exists("vector", unusable)
    )
    first = usable.select("id", "vector").orderBy(F.asc_nulls_last("id"), "vector").limit(1).collect()
    dimensions = len(first[0].vector) if first else 0
    usable = usable.where(F.size("vector") == dimensions)
    start = usable.select("id", "vector").orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()
    cuts = _cuts(dimensions, parts)
    whole = _whole(np.array([row.vector for row in start], dtype=np.float64).reshape(len(start), dimensions))
    codebooks = [whole[:, a:b] for a, b in zip(cuts, cuts[1:])]

    kind = vectors.schema[id_col].dataType.simpleString()
    trees = space.keep(usable.mapInArrow(_grown(dimensions, parts), f"ids array<{kind}>, labels array<string>, trees array<{_TREE}>"), "trees")
    for _ in range(rounds):
        codebooks = _refined(trees, codebooks)
    coded = space.keep(trees.mapInArrow(_coded(codebooks), f"id {kind}, label string, code string, error long"), "codes")
    by_label = space.keep(coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("n")), "labels")
    return join_facts(coded, by_label, ["label"], "n").select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(codebooks_sha256(codebooks)).alias("codebooks_sha256")
    )
