"""Mixing sources to target weights with a proportionate-fair schedule.

Each source's documents are cut into blocks of equal text length. A source with
weight w gets a release time and a deadline for each of its blocks, so that block
i belongs between i/w and (i+1)/w, and the earliest deadline goes first. At any
point of the mix every source is less than one block away from its share.

The schedule covers the whole mix with exact weights, so no rounding adds up. It
needs only the weight and the number of blocks of each source.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.session import ship_package

BLOCK_CHARS = 100_000


def fair_slots(sources: list[tuple[str, float, int]]) -> Iterator[tuple[str, int, int]]:
    """Earliest-deadline-first order of all blocks: (source, block, slot).

    ``sources`` holds (source, weight, number of blocks). Once a source is used up,
    its slots stay empty. Weights become whole numbers without rounding, so that times are exact.
    """
    ratios = [weight.as_integer_ratio() for _, weight, _ in sources]
    scale = max((below for _, below in ratios), default=1)  # all are powers of two
    shares = [above * (scale // below) for above, below in ratios]
    whole = sum(shares)
    waiting = [(0, k, 0) for k, (_, _, blocks) in enumerate(sources) if blocks]
    heapq.heapify(waiting)
    ready: list[tuple[int, int, int]] = []
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, k, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * whole // shares[k]), k, block))
        _, k, block = heapq.heappop(ready)
        yield sources[k][0], block, slot
        slot += 1
        if block + 1 < sources[k][2]:
            heapq.heappush(waiting, ((block + 1) * whole // shares[k], k, block + 1))


def _scheduled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sources = sorted(tuple(row.values()) for batch in batches for row in batch.to_pylist())
    slots = fair_slots(sources)
    while part := list(islice(slots, 50_000)):
        names, blocks, places = zip(*part)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array(blocks, pa.int64()), pa.array(places, pa.int64())], names=["mix_source", "block", "slot"]
        )


def mix_sources(
    documents: DataFrame, weights: dict[str, float] | None = None, id_col: str = "doc_id", source_col: str = "source",
    size_col: str = "n_chars", block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Give every document its place in a mix of all sources.

    Returns ``document`` (a struct of all input columns), ``mix_source``, ``block``,
    ``slot`` and ``place`` (the order within the slot). Reading by slot and place
    gives the mix. Every row comes out exactly once: once a source is used up, its
    slots stay empty and the others go on in their own proportions.

    ``weights`` names target shares of text by source, and sources that it leaves
    out each have the smallest of its weights. Weights must be positive. By default a
    source weighs the square root of its text, which lifts small sources. Every source
    counts on its own, and rows without a source count as one. The size column gives a row's length; null or less than 1 counts as 1.

    A source is read in an order drawn from its ids. Running totals are taken within
    pieces and then over the pieces. There are as many pieces as a piece has rows, so
    both steps stay small and no task holds a large source. Repeated rows take neighbouring places.
    """
    spark = documents.sparkSession
    if weights and not all(0 < w < math.inf for w in weights.values()):
        raise ValueError("weights must be positive numbers")
    ship_package(spark)
    rows = documents.select(
        F.struct("*").alias("document"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("mix_source"),
        F.greatest(F.coalesce(F.col(size_col).cast("long"), F.lit(1)), F.lit(1)).alias("size"),
        F.xxhash64(F.col(id_col), F.lit("mix")).alias("draw"),
    )
    pieces = max(1, math.isqrt(documents.count()))
    rows = rows.withColumn("piece", F.pmod("draw", F.lit(pieces)))
    sizes = rows.groupBy("mix_source", "piece").agg(F.sum("size").alias("piece_size"))

    sources = sizes.groupBy("mix_source").agg(F.sum("piece_size").alias("size"))
    if weights:
        named = spark.createDataFrame([(s, float(w)) for s, w in weights.items()], "mix_source string, weight double")
        sources = sources.join(named, "mix_source", "left").withColumn("weight", F.coalesce("weight", F.lit(float(min(weights.values())))))
    else:
        sources = sources.withColumn("weight", F.sqrt("size"))
    schedule = (
        sources.select("mix_source", "weight", F.ceil(F.col("size") / block_chars).cast("long").alias("blocks"))
        .repartition(1).mapInArrow(_scheduled, "mix_source string, block long, slot long")
    )

    # Each piece gets the slots of the blocks that it reaches, so that documents are dealt out only once.
    before = Window.partitionBy("mix_source").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    earlier = sizes.withColumn("earlier", F.coalesce(F.sum("piece_size").over(before), F.lit(0)))
    first = F.floor(F.col("earlier") / block_chars)
    last = F.floor((F.col("earlier") + F.col("piece_size") - 1) / block_chars)
    reached = earlier.select("mix_source", "piece", "earlier", F.explode(F.sequence(first, last)).alias("block"))
    reached = (
        reached.join(schedule, ["mix_source", "block"]).groupBy("mix_source", "piece", "earlier")
        .agg(F.sort_array(F.collect_list("slot")).alias("slots"))
    )
    within = Window.partitionBy("mix_source", "piece").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(reached, ["mix_source", "piece"])
        .withColumn("place", F.col("earlier") + F.col("within"))
        .withColumn("block", F.floor(F.col("place") / block_chars))
        .select("document", "mix_source", "block", F.get("slots", (F.col("block") - first).cast("int")).alias("slot"), "place")
    )


def in_mixed_order(mixed: DataFrame) -> DataFrame:
    """The documents of a mix, laid out so that files and rows follow the mix."""
    return mixed.repartitionByRange("slot", "place").sortWithinPartitions("slot", "place").select("document.*")
