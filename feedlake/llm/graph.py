"""Connected components of a link table, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.storage import Workspace


def _stars(links: DataFrame) -> DataFrame:
    """Connect every node's neighbours to the smallest of them, in both star forms.

    ``links`` holds (node, other) with other < node. The first step moves larger
    neighbours to the node's smallest neighbour; the second does the same with
    the smaller ones. Both keep the components and shorten the paths.
    """
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
    large = (
        both.where("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("root").alias("other"))
    ).distinct()
    root = large.groupBy("node").agg(F.min("other").alias("root"))
    small = large.join(root, "node")
    return (
        small.where("other <> root").select(F.col("other").alias("node"), F.col("root").alias("other"))
        .unionByName(root.select("node", F.col("root").alias("other")))
        .where("node <> other")
        .distinct()
    )


def components(links: DataFrame, space: Workspace) -> DataFrame:
    """The smallest id that each linked node reaches: (node, component).

    ``links`` has two id columns, ``a`` and ``b``; either order and repeats are
    fine, and links to itself or to null count for nothing. Nodes without links
    do not appear. Each pass is a few shuffles of id pairs, and the number of
    passes grows with the logarithm of the longest path.
    """
    current = space.keep(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(),
        "links",
    )
    state = None
    while True:
        following = space.keep(_stars(current), "links")
        space.discard(current)
        current = following
        now = current.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            roots = current.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
            return current.select("node", F.col("other").alias("component")).unionByName(roots)
        state = now
