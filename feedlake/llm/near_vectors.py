"""Near-duplicate embeddings by NN-descent.

A neighbour graph starts from random-projection leaves and is refined by comparing
the neighbours of each vector with each other. Links above the threshold connect
vectors into components; within a component every pair is then counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm.graph import components
from feedlake.llm.storage import Workspace

NEIGHBOURS = 8
TREES, TREE_BITS = 6, 20
LEAF, TILE = 1024, 256
AUDITED = 300
SALTS = 64


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors as bytes, with one leaf code per tree; vectors without a direction go."""
    planes: dict[int, np.ndarray] = {}
    for batch in batches:
        keep, units, codes = [], [], []
        for i, value in enumerate(batch.column(2)):
            if not value.is_valid or not len(value) or value.values.null_count:
                continue
            vector = value.values.to_numpy(zero_copy_only=False).astype(np.float64)
            largest = np.abs(vector).max()
            if not np.isfinite(largest) or not largest:
                continue
            unit = vector / largest
            unit /= np.sqrt(unit @ unit)
            size = len(unit)
            if size not in planes:
                planes[size] = np.random.default_rng(size).normal(size=(TREES * TREE_BITS, size))
            bits = (planes[size] @ unit > 0).reshape(TREES, TREE_BITS)
            keep.append(i)
            units.append(unit.tobytes())
            codes.append(bits @ (1 << np.arange(TREE_BITS)))
        rows = pa.array(keep, type=pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(units, type=pa.binary()), pa.array(codes, type=pa.list_(pa.int64()))],
            names=["id", "label", "unit", "codes"],
        )


def _matrix(rows: pa.StructArray) -> np.ndarray:
    units = rows.field("unit")
    return np.frombuffer(b"".join(units.to_pylist()), dtype=np.float64).reshape(len(units), -1)


def _reached(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each vector of a block reaches over the block's links."""
    root = ids
    while True:
        least = np.minimum(root, np.where(linked, root[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (least == root).all():
            return root
        root = least


def _nearest(threshold: float):
    """Compare all vectors of each block: their nearest others, and the smallest id that links lead to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right, cosines, links = [], [], [], []
            for block in batch.column(0):
                rows = block.values
                ids = rows.field("id").to_numpy()
                if len(ids) < 2:
                    continue
                unit = _matrix(rows)
                cosine = unit @ unit.T
                np.fill_diagonal(cosine, -2)
                near = np.argpartition(-cosine, min(NEIGHBOURS, len(ids) - 1) - 1, axis=1)[:, :NEIGHBOURS]
                linked = _reached(cosine >= threshold, ids)
                best = np.take_along_axis(cosine, near, axis=1)
                near = near[:, : len(ids) - 1]
                best = best[:, : len(ids) - 1]
                left.append(np.repeat(ids, near.shape[1]))
                right.append(ids[near].ravel())
                cosines.append(best.ravel())
                links.append(np.zeros(near.size, dtype=bool))
                has = linked < ids
                left.append(ids[has])
                right.append(linked[has])
                cosines.append(np.ones(has.sum()))
                links.append(np.ones(has.sum(), dtype=bool))
            if left:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x)) for x in (left, right, cosines, links)], names=["id", "other", "cosine", "is_link"]
                )

    return run


def _compare(blocks: DataFrame, vectors: DataFrame, threshold: float, space: Workspace) -> DataFrame:
    """Compare the vectors of each block; ``blocks`` is (block, id)."""
    return space.keep(
        blocks.join(vectors.select("id", "unit"), "id")
        .groupBy("block").agg(F.collect_list(F.struct("id", "unit")).alias("rows")).select("rows")
        .mapInArrow(_nearest(threshold), "id long, other long, cosine double, is_link boolean"),
        "compared",
    )


def _best(compared: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """The nearest neighbours of every vector among all that were compared.

    A list that links fill would hide everything behind them. So each vector keeps
    ``size`` neighbours of its own component and as many others.
    """
    of = lambda name: labels.select(F.col("node").alias(name), F.col("component").alias(f"component_{name}"))
    pairs = compared.where("not is_link").groupBy("id", "other").agg(F.max("cosine").alias("cosine"))
    pairs = pairs.join(of("id"), "id", "left").join(of("other"), "other", "left")
    pairs = pairs.select("id", "other", "cosine", F.coalesce(F.col("component_id") == F.col("component_other"), F.lit(False)).alias("inside"))
    order = Window.partitionBy("id", "inside").orderBy(F.desc("cosine"), "other")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size).select("id", "other", "cosine")


def _split(members: DataFrame, size: int) -> DataFrame:
    """Give (group, id) rows blocks of about ``size`` ids, so that no group is too large for a task."""
    parts = members.groupBy("group").agg(F.ceil(F.count("*") / size).alias("parts"))
    return members.join(parts, "group").select(F.xxhash64("group", F.pmod(F.xxhash64("id"), "parts")).alias("block"), "id")


def _first_blocks(vectors: DataFrame) -> DataFrame:
    """Random-projection leaves: a label's vectors split by as many sign bits as its size asks for."""
    depth = vectors.groupBy("label").agg(F.greatest(F.lit(0), F.least(F.lit(TREE_BITS), F.ceil(F.log2(F.count("*") / LEAF)))).cast("int").alias("depth"))
    leaves = vectors.select("id", "label", F.posexplode("codes").alias("tree", "code")).join(depth, "label")
    code = F.col("code") % F.pow(F.lit(2), F.col("depth")).cast("long")
    return _split(leaves.select(F.xxhash64("label", "tree", code).alias("group"), "id"), 2 * LEAF)


def _neighbour_blocks(graph: DataFrame) -> DataFrame:
    """Each vector with its neighbours and those whose neighbour it is."""
    around = graph.select(F.col("id").alias("group"), F.col("other").alias("id"))
    back = graph.select(F.col("other").alias("group"), "id")
    return _split(around.unionByName(back).distinct(), 4 * NEIGHBOURS)


def _missed(sample: list, threshold: float):
    """Compare the audited vectors with all others: (audited id, linked id)."""
    groups: dict = {}
    for row in sample:
        groups.setdefault((row.label, len(row.unit)), []).append(row)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = {k: (np.array([r.id for r in rows]), np.array([np.frombuffer(r.unit) for r in rows])) for k, rows in groups.items()}
        for batch in batches:
            left, right = [], []
            for i in range(batch.num_rows):
                unit = batch.column(2)[i].as_py()
                found = tables.get((batch.column(1)[i].as_py(), len(unit)))
                if found:
                    near = found[0][found[1] @ np.frombuffer(unit) >= threshold]
                    left += near.tolist()
                    right += [batch.column(0)[i].as_py()] * len(near)
            yield pa.RecordBatch.from_arrays([pa.array(left, type=pa.int64()), pa.array(right, type=pa.int64())], names=["a", "b"])

    return run


def _linked_weight(threshold: float):
    """For each tile, how many vectors of the second side each one of the first links to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, counts = [], []
            for tile in batch.column(0):
                rows = tile.values
                first = rows.field("first").to_numpy(zero_copy_only=False)
                unit, own = _matrix(rows), rows.field("id").to_numpy()
                weight = rows.field("copies").to_numpy()
                links = unit[first] @ unit[~first].T >= threshold
                links &= own[first][:, None] != own[~first][None]
                ids.append(own[first])
                counts.append(links @ weight[~first])
            if ids:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids)), pa.array(np.concatenate(counts))], names=["id", "n"])

    return run


def _count_links(vectors: DataFrame, labels: DataFrame, threshold: float) -> DataFrame:
    """Count every vector's links within its component, in tiles of bounded size.

    A neighbour list of fixed length can be full of links and hide others, so here
    each list is widened to the whole component.
    """
    members = labels.join(vectors.select("id", "unit", "copies"), labels.node == vectors.id).select("component", "id", "unit", "copies")
    # Only components of several tiles need their size; each is joined in ``SALTS`` separate groups.
    large = labels.groupBy("component").agg(F.ceil(F.count("*") / TILE).cast("int").alias("parts")).where("parts > 1")
    large = large.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    members = (
        members.withColumn("salt", F.pmod(F.xxhash64("id", F.lit("salt")), F.lit(SALTS)).cast("int"))
        .join(large, ["component", "salt"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("own", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    )
    others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    columns = ["component", "id", "unit", "copies"]
    first = members.select(*columns, F.lit(True).alias("first"), F.col("own").alias("i"), others.alias("j"))
    second = members.select(*columns, F.lit(False).alias("first"), others.alias("i"), F.col("own").alias("j"))
    return (
        first.unionByName(second).groupBy("component", "i", "j")
        .agg(F.collect_list(F.struct("id", "unit", "copies", "first")).alias("rows")).select("rows")
        .mapInArrow(_linked_weight(threshold), "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    )


def near_vectors(
    vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    recall: float = 0.995,
) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``threshold``.

    Returns one row per vector: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id that links reach) and ``kept``
    (whether this is that vector).

    Vectors that are null, empty or zero, or hold null or non-finite numbers, and
    those without a label link with nothing. Vectors of different length never
    link. Rows that share an id count as one vector, of different ones always the same,
    and each gets a row. A row without an id links with nothing and is kept. Other
    columns are ignored.

    Equal vectors count as one with copies. Each round of NN-descent compares the
    neighbours of each vector. Rounds go on until one changes no component and the links
    of a fixed number of vectors, found by comparing them with all others, lie inside
    components to a share of ``recall``. While only that share is missing, the
    neighbour lists double. Those links are added too.
    """
    space = Workspace(vectors.sparkSession, "near-vectors")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).alias("vector"))
    usable = space.keep(
        rows.where("id is not null and label is not null and vector is not null")
        .mapInArrow(_usable, "id long, label string, unit binary, codes array<long>")
        .withColumn("label", F.concat_ws(":", F.octet_length("unit"), "label")),
        "unit-vectors",
    )
    same = F.sha2(F.concat(F.col("unit"), F.col("label").cast("binary")), 256)
    keyed = usable.withColumn("same", same)
    ids = keyed.groupBy("id").agg(F.min("same").alias("same"))
    groups = ids.groupBy("same").agg(F.min("id").alias("class_id"), F.count("*").alias("copies"))
    member = space.keep(ids.join(groups, "same").select("id", "same", "class_id", "copies"), "members")
    distinct = space.keep(keyed.join(member.where("id = class_id"), ["id", "same"]).dropDuplicates(["id"]).drop("class_id", "same"), "distinct")

    compared = _compare(_first_blocks(distinct), distinct, threshold, space)
    links = compared.where("is_link").select(F.col("id").alias("a"), F.col("other").alias("b"))
    labels, size, before = components(links, space), NEIGHBOURS, None
    graph = space.keep(_best(compared, labels, size), "graph")
    sample = distinct.select("id", "label", "unit").orderBy(F.xxhash64("id", F.lit("audit"))).limit(AUDITED).collect()
    audit = space.keep(distinct.select("id", "label", "unit").mapInArrow(_missed(sample, threshold), "a long, b long").where("a <> b"), "audit")
    of = lambda name: labels.select(F.col("node").alias(name), F.col("component").alias(f"component_{name}"))
    while True:
        refined = _compare(_neighbour_blocks(graph), distinct, threshold, space)
        links = space.keep(links.unionByName(refined.where("is_link").select(F.col("id").alias("a"), F.col("other").alias("b"))).distinct(), "links")
        labels = components(links, space)
        now = labels.agg(F.count("*"), F.count_distinct("component")).first()
        if now == before:
            total, found = (
                audit.join(of("a"), "a", "left").join(of("b"), "b", "left")
                .agg(F.count("*"), F.count(F.when(F.col("component_a") == F.col("component_b"), 1))).first()
            )
            if found >= recall * total:
                break
            size *= 2
        before = now
        graph = space.keep(_best(graph.withColumn("is_link", F.lit(False)).unionByName(refined), labels, size), "graph")
    labels = components(links.unionByName(audit), space)

    counts = _count_links(distinct, labels, threshold)
    found = (
        member.join(labels, member.class_id == labels.node, "left")
        .join(counts.withColumnRenamed("id", "class_id"), "class_id", "left")
        .select("id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "class_id").alias("component_id"))
    )
    return rows.select("id").join(found, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "id") == F.col("id"), F.lit(True)).alias("kept"),
    )
