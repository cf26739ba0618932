"""Conversations as branches of each other, and a digest of who ends where.

:func:`branch` gives each conversation the opening turns of the first conversation of
its hundred, as chat logs look in which users go back and ask something else.
:func:`id_digests` hashes the ids of each group in ascending order, reading them as a
stream: a group of any size takes constant memory, though one task, since such a hash
cannot be split.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.session import cut_lineage

FAMILY = 100  # conversations that share an opening
LONGEST_OPENING = 5  # turns


def branch(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(turns, conversations) after each conversation took over its family's opening.

    Conversation c gets the first h turns of conversation ``c - c % 100`` (all, if it has
    fewer; none, if it does not exist) in place of its own first h, where h is
    crc32(c as text) modulo 6.  ``turns`` looks like ``prefix_trie.numbered_turns``;
    ``conversations`` has every ``conv_id``, also those left without turns.
    """
    turns = cut_lineage(turns)
    opening = (turns.where((F.col("conv_id") % FAMILY == 0) & (F.col("position") <= LONGEST_OPENING))
               .groupBy(F.col("conv_id").alias("family"))
               .agg(F.array_sort(F.collect_list(F.struct("position", "content", "chars"))).alias("opening")))
    h = (F.crc32(F.col("conv_id").cast("string")) % (LONGEST_OPENING + 1)).cast("int")
    conversations = cut_lineage(
        turns.select("conv_id").distinct()
        .withColumn("family", F.col("conv_id") - F.col("conv_id") % FAMILY).withColumn("h", h)
        .join(opening, "family", "left")
        .select("conv_id", "h", F.slice(F.coalesce("opening", F.array()), F.lit(1), F.col("h")).alias("opening")))
    taken = conversations.select("conv_id", F.inline("opening"))
    own = (turns.join(conversations.select("conv_id", "h", F.size("opening").alias("taken")), "conv_id")
           .where("position > h")
           .select("conv_id", (F.col("position") - F.col("h") + F.col("taken")).alias("position"),
                   "content", "chars"))
    return taken.unionByName(own), conversations.select("conv_id")


def id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ``conv_id`` of each ``depth``, ``a`` and ``b``."""
    keys = ["depth", "a", "b"]
    schema = pa.schema([(k, pa.int64()) for k in keys] + [("ends_sha256", pa.string())])

    def digest(batches):
        group, state = None, None
        for batch in batches:
            done = []
            for *key, conv_id in zip(*(batch.column(c).to_pylist() for c in [*keys, "conv_id"])):
                if key != group:
                    if group:
                        done.append((*group, state.hexdigest()))
                    group, state = key, hashlib.sha256(str(conv_id).encode())
                else:
                    state.update(b",%d" % conv_id)
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in done], schema)
        if group:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*group, state.hexdigest())))], schema)

    return (ends.select(*keys, "conv_id").repartition(*keys).sortWithinPartitions(*keys, "conv_id")
            .mapInArrow(digest, "depth long, a long, b long, ends_sha256 string"))
