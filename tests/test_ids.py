"""New ids stay unique and dense when the rows are written out in full."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from shelfscope.operators.ids import assign_ids
from shelfscope.operators.reports import fetch_batches


def test_written_ids_are_unique_and_follow_the_order(spark):
    rows = spark.range(300_000).select(F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), 40).alias("fill"))
    path = tempfile.mkdtemp(prefix="ids-") + "/rows"
    assign_ids(rows, ["key"], 100, "new_id").write.parquet(path)
    written = spark.read.parquet(path)
    low, high, distinct = written.agg(F.min("new_id"), F.max("new_id"), F.countDistinct("new_id")).first()
    assert (low, high, distinct) == (101, 300_100, 300_000)
    first = written.orderBy("new_id").limit(100).collect()
    assert [r.key for r in first] == sorted(r.key for r in first)


def test_no_written_batch_is_too_large(spark):
    active = spark.range(120_010).select(F.col("id").alias("link_id"), F.lit("s").alias("store"),
                                         F.format_string("https://s.example/%d", "id").alias("url"))
    path = tempfile.mkdtemp(prefix="batches-") + "/rows"
    fetch_batches(active).write.parquet(path)
    sizes = [r["count"] for r in spark.read.parquet(path).groupBy("batch").count().collect()]
    assert max(sizes) == 50 and len(sizes) == 2401
