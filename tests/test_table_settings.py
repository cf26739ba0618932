"""Settings of the jobs on price and catalog tables."""

from pyspark.sql import functions as F

from shelfscope.plans.common import tables
from tests.conftest import sf_dir


def test_shuffled_rows_are_spread_over_small_tasks(spark):
    tables(spark, sf_dir())
    rows = spark.range(2_000_000).select("id", *[F.rand(i).alias(f"c{i}") for i in range(4)])
    sizes = rows.repartition("id").groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), *[F.max(f"c{i}") for i in range(4)])
    assert max(r["rows"] for r in sizes.collect()) < 300_000
