"""Helpers shared by the named jobs in :mod:`shelfscope.plans`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.session import TABLE_SETTINGS, apply_job_settings, new_output_dir
from shelfscope.tables import Tables


def tables(spark: SparkSession, data_dir: str) -> Tables:
    """Apply the job settings and open the tables of ``data_dir``."""
    apply_job_settings(spark, TABLE_SETTINGS)
    return Tables(spark, data_dir)


def write_and_read(df: DataFrame, job: str, name: str, partition_by: list[str] | None = None,
                   fmt: str = "parquet") -> tuple[DataFrame, str]:
    """Write ``df`` to a fresh folder under the work folder and read it back."""
    spark = df.sparkSession
    path = f"{new_output_dir(spark, job)}/{name}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return spark.read.format(fmt).load(path), path
