"""New surrogate ids for inserted rows, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one
task.  :func:`assign_ids` numbers rows in a distributed way instead:

1. range-partition the rows on the ordering columns, sort each partition, and
   checkpoint the result: range bounds come from a sample, so the rows must not
   be partitioned anew by the steps that count and number them,
2. count rows per partition (one small row per partition),
3. turn the counts into start offsets with a window over those few rows,
4. add each row's position inside its partition to its partition's offset.

The numbering is dense (``start + 1`` .. ``start + n``), follows the given
order, and is deterministic for unique ordering keys, so re-running a job
reproduces the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.session import cut_lineage


def assign_ids(df: DataFrame, order: list[Column | str], start, id_col: str,
               partitions: int | None = None, keep: list[str] | None = None) -> DataFrame:
    """Add ``id_col`` = ``start`` + 1-based rank of each row in ``order``.

    ``start`` is a Python int or a one-value aggregate already collected.  Only the
    columns in ``keep`` (by default all) stay, so long sort keys are not written.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = cut_lineage(
               df.repartitionByRange(n, *order).sortWithinPartitions(*order)
               .select(*(keep or df.columns))
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mono", F.monotonically_increasing_id()))
    # Position inside the partition: monotonically_increasing_id holds the
    # partition index in its upper bits and the record number in the lower 33.
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)
    ordered = ordered.withColumn("_local", local)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_pid", (F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1))).alias("_off"))
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn(id_col, (F.lit(int(start or 0)) + F.coalesce(F.col("_off"), F.lit(0))
                                 + F.col("_local") + 1).cast("long"))
            .drop("_pid", "_mono", "_local", "_off"))


def max_id(df: DataFrame, col: str) -> int:
    """Greatest id in ``col`` (0 for an empty table)."""
    v = df.agg(F.max(col)).first()[0]
    return int(v or 0)
