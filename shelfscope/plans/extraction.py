"""Extraction jobs over a folder of tables: stored pages to raw observations.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators import extraction as X
from shelfscope.plans.common import tables
from shelfscope.session import cut_lineage, new_output_dir


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables(spark, data_dir).product_pages


def page_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.page_candidates(_pages(spark, data_dir))


def resolve_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.resolve_names(_pages(spark, data_dir))


def resolve_price_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.resolve_price_pairs(_pages(spark, data_dir))


def rank_price_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.rank_price_candidates(_pages(spark, data_dir))


def resolve_unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.resolve_unit_prices(_pages(spark, data_dir))


def collect_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.collect_promotions(_pages(spark, data_dir))


def flag_error_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.flag_error_pages(_pages(spark, data_dir))


def resolve_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.resolve_availability(_pages(spark, data_dir))


def extract_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return X.extract_observations(t.product_pages, t.links)


def validate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.validate_links(_pages(spark, data_dir))


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.validation_summary(validate_links(spark, data_dir))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole extraction job: write the observations as one raw snapshot and return it.

    The snapshot is stamped with the newest fetch time of the pages and
    numbered in page order (``seq``), as raw backups are.
    """
    t = tables(spark, data_dir)
    obs = X.in_page_order(cut_lineage(X.extract_observations(t.product_pages, t.links)))
    stamp = t.product_pages.agg(F.max("fetched_at")).first()[0]
    out = new_output_dir(spark, "extract_pages")
    (obs.withColumn("snapshot_ts", F.lit(stamp).cast("timestamp"))
     .write.partitionBy("snapshot_ts").parquet(out))
    return spark.read.parquet(out).select("snapshot_ts", "seq", *X.RAW_COLUMNS)
