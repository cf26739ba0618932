"""Trailing row-window sums that stay balanced when one key is huge.

The audit compares every price with the mean of the previous N observations
of its product.  A plain ``Window.partitionBy(product)`` sends all rows of a
product to one task; a catch-all product that holds a large share of all
rows would then run in a single task.  This module computes the same frame
in three steps:

1. Count rows per key (partial aggregation, so hot keys are cheap to count).
   Keys above ``hot_rows`` rows are *hot*; there are at most total/hot_rows
   of them.
2. Each hot key's order is cut into contiguous chunks: approximate quantiles
   of its timestamps give interval chunks, and a timestamp heavy enough to be
   a quantile by itself becomes a point chunk further cut by ``tie`` buckets.
   Rows are dealt out by (key, chunk) and the window runs on that, so no task
   holds more than a chunk.
3. The first N rows of a chunk still need up to N rows from earlier chunks
   (the halo).  Each chunk contributes only its last N rows and one probe row
   to a small side table, where a window per hot key collects the halo of
   every chunk; the halo is joined back on the chunk key, which is the
   window's own partitioning, so the large side is not shuffled again.

Cold keys run as one window partition each, exactly as the plain window;
when no key is hot at all, the plain window is used directly.  The result
equals the plain window for any data; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.session import checked_broadcast, cut_lineage

# Broadcast the hot-key side tables only up to this many keys.
MAX_BROADCAST_HOT_KEYS = 2000


def _order(ts: str, tie: str) -> list[Column]:
    return [F.col(ts).asc_nulls_first(), F.col(tie).asc()]


def trailing_sum_count(df: DataFrame, key: str, ts: str, tie: str, value: str,
                       frame: int = 21, hot_rows: int = 250_000,
                       quantiles: int = 512, tie_bucket: int = 1 << 20,
                       sum_col: str = "hist_sum", count_col: str = "hist_count",
                       sizes: DataFrame | None = None) -> DataFrame:
    """Add the sum and count of ``value`` over the ``frame`` rows before each row.

    Rows of one ``key`` are ordered by ``ts`` (nulls first) then ``tie``;
    ``(key, ts, tie)`` must be unique.  The current row is excluded.  The sum
    is null when no earlier row exists; the count is then 0.

    Keys are counted and cut into chunks by ``sizes``, any frame with the ``key`` and
    ``ts`` of at least these rows (by default ``df`` itself, which is then computed twice).
    """
    if frame < 1:
        raise ValueError("frame must be at least 1")
    micros = F.unix_micros(F.col(ts))
    sizes = df if sizes is None else sizes

    counts = sizes.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    hot = cut_lineage(counts.filter(F.col("_n") > hot_rows).select(key))
    n_hot = hot.limit(MAX_BROADCAST_HOT_KEYS + 1).count()
    if n_hot == 0:
        # No key is large enough to need splitting: one window partition per key.
        return trailing_sum_count_plain(df, key, ts, tie, value, frame, sum_col, count_col)
    if n_hot <= MAX_BROADCAST_HOT_KEYS:
        hot = F.broadcast(hot)
    pcts = [i / quantiles for i in range(1, quantiles)]
    bounds = cut_lineage(
        sizes.join(hot, key, "left_semi")
        .groupBy(key)
        .agg(F.array_sort(F.array_distinct(
            F.percentile_approx(micros, pcts, 10 * quantiles))).alias("_bounds")))
    bounds = checked_broadcast(bounds, MAX_BROADCAST_HOT_KEYS)

    rows = df.join(bounds, key, "left")
    is_hot = F.col("_bounds").isNotNull()
    below = F.size(F.filter(F.col("_bounds"), lambda b: b < micros))
    point = F.coalesce(F.array_contains(F.col("_bounds"), micros), F.lit(False))
    rows = (rows
            .withColumn("_r", F.when(is_hot, F.when(F.col(ts).isNull(), F.lit(-1))
                                     .otherwise(below)))
            .withColumn("_pt", F.when(is_hot, point))
            .withColumn("_tb", F.when(is_hot, F.when(point, F.expr(f"`{tie}` div {tie_bucket}"))
                                      .otherwise(F.lit(0)).cast("long")))
            .drop("_bounds"))

    chunk = [key, "_r", "_pt", "_tb"]
    # Rows that already lie together by key would satisfy the window as they are, each hot key
    # in one task, so they are dealt out by chunk here.
    rows = rows.repartition(*chunk)
    w = Window.partitionBy(*chunk).orderBy(*_order(ts, tie))
    prev = w.rowsBetween(-frame, -1)
    rows = (rows
            .withColumn("_pos", F.row_number().over(w))
            .withColumn("_size", F.count(F.lit(1)).over(Window.partitionBy(*chunk)))
            .withColumn("_lsum", F.sum(value).over(prev))
            .withColumn("_lcnt", F.count(value).over(prev)))

    hot_rows_df = rows.filter(F.col("_r").isNotNull())
    # The last rows of each chunk carry their value; its first row asks for those before it.
    ends = F.array_compact(F.array(F.when(F.col("_size") - F.col("_pos") < frame, F.lit(1)),
                                   F.when(F.col("_pos") == 1, F.lit(0))))
    edges = hot_rows_df.select(*chunk, ts, tie, F.col(value).alias("_v"), F.explode(ends).alias("_data"))
    wh = (Window.partitionBy(key)
          .orderBy(*_order(ts, tie), F.col("_data").asc())
          .rowsBetween(-2 * frame, -1))
    collected = F.collect_list(F.when(F.col("_data") == 1, F.col("_v"))).over(wh)
    halos = (edges.withColumn("_h", collected)
             .filter(F.col("_data") == 0)
             .select(*chunk, F.slice("_h", F.greatest(F.size("_h") - frame + 1, F.lit(1)),
                                     frame).alias("_halo")))

    out = rows.join(halos, chunk, "left")
    need = F.lit(frame) - F.col("_lcnt")
    halo = F.coalesce(F.col("_halo"), F.array())
    take = F.least(need, F.size(halo))
    picked = F.when(take > 0, F.slice(halo, F.size(halo) - take + 1, take))
    sum_type = f"decimal(38,{df.schema[value].dataType.scale})" \
        if hasattr(df.schema[value].dataType, "scale") else "double"
    hsum = F.aggregate(F.coalesce(picked, F.array()), F.lit(0).cast(sum_type),
                       lambda acc, x: acc + F.coalesce(x, F.lit(0).cast(sum_type)))
    hcnt = F.size(F.filter(F.coalesce(picked, F.array()), lambda x: x.isNotNull()))
    total_cnt = F.col("_lcnt") + F.when(F.col("_halo").isNotNull(), hcnt).otherwise(0)
    total_sum = (F.coalesce(F.col("_lsum").cast(sum_type), F.lit(0).cast(sum_type))
                 + F.when(F.col("_halo").isNotNull(), hsum).otherwise(F.lit(0).cast(sum_type)))
    out_type = df.schema[value].dataType
    res_type = ("decimal(22,%d)" % out_type.scale) if hasattr(out_type, "scale") else "double"
    return (out
            .withColumn(count_col, total_cnt.cast("int"))
            .withColumn(sum_col, F.when(F.col(count_col) > 0, total_sum.cast(res_type)))
            .drop("_r", "_pt", "_tb", "_pos", "_size", "_lsum", "_lcnt", "_halo"))


def trailing_sum_count_plain(df: DataFrame, key: str, ts: str, tie: str, value: str,
                             frame: int = 21, sum_col: str = "hist_sum",
                             count_col: str = "hist_count") -> DataFrame:
    """The same frame as one window partition per key (the plain form tests compare with)."""
    w = Window.partitionBy(key).orderBy(*_order(ts, tie)).rowsBetween(-frame, -1)
    out_type = df.schema[value].dataType
    res_type = ("decimal(22,%d)" % out_type.scale) if hasattr(out_type, "scale") else "double"
    return (df.withColumn(count_col, F.count(value).over(w).cast("int"))
            .withColumn(sum_col, F.when(F.col(count_col) > 0, F.sum(value).over(w).cast(res_type))))
