"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.ids import assign_ids
from shelfscope.session import cut_lineage


def free_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def numbered_within(df: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """``df`` with ``name``: each row's place (from 1) among the rows of equal ``keys``.

    All rows are put in one order, which a group of any size shares with the others, so no
    group is sorted in one task.
    """
    placed = assign_ids(df, [*keys, *order], 0, "_place")
    starts = placed.groupBy(*keys).agg((F.min("_place") - 1).alias("_before"))
    return placed.join(starts, keys).withColumn(name, F.col("_place") - F.col("_before")).drop("_place", "_before")


def text_key() -> Column:
    """128 bits that identify a text by its content; null for a null text."""
    return F.unhex(F.md5(F.col("text")))


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``(node, root)`` for every linked node, root being its component's smallest.

    ``links`` has two columns of comparable ids.  Large-star and small-star
    steps alternate: each node's neighbours are re-linked to the smallest of
    them, first the larger ones, then the smaller ones, until only stars are
    left.  A node's minimum is an ordinary aggregate and the re-linking an
    equi-join, so a node with very many links is never gathered in one place.
    Each step's edges are checkpointed; the number of steps grows with the
    logarithm of the longest path.
    """
    a, b = links.columns
    edges = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
             .where("node <> root").distinct())
    seen = None
    while True:
        edges = cut_lineage(edges)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return edges
        seen = state
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low"))
        large = (both.join(lowest, "node").where("root > node")
                 .select(F.col("root").alias("node"), F.least("node", "low").alias("root"))
                 .distinct())
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        joined = large.join(lowest, "node")
        edges = (joined.select("node", F.col("low").alias("root"))
                 .unionByName(joined.where("root <> low").select(F.col("root").alias("node"),
                                                                 F.col("low").alias("root")))
                 .distinct())
