"""Bounded training samples and the held-out share of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(parts: int) -> Column:
    """crc32 of doc_id written as text, modulo ``parts``; null for a null id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def spread_sample(rows: DataFrame, size: int) -> DataFrame:
    """All of ``rows``, or about nine tenths of ``size`` of them, chosen by a hash of doc_id.

    The same rows give the same sample, whatever the partitioning.
    """
    total = rows.count()
    if total <= size:
        return rows
    share = int(0.9 * size / total * (1 << 31))
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 31)) < share)


def bounded_sample(rows: DataFrame, size: int) -> DataFrame:
    """At most ``size`` rows, as :func:`spread_sample` chooses them."""
    return spread_sample(rows, size).limit(size)
