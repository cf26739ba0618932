"""Snapshot jobs over a folder of tables: raw backups written and read as CSV snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.plans.common import tables
from shelfscope.session import new_output_dir
from shelfscope.sources.snapshots import read_snapshot
from shelfscope.sources.snapshots import write_snapshot as write_csv_snapshot


def write_snapshot(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Back up the raw observations as CSV snapshots keyed by ``snapshot_ts``.

    Writes under ``path`` (a fresh folder in the work folder by default),
    replacing any snapshot already there, and returns the rows read back with
    their declared types.
    """
    raw = tables(spark, data_dir).raw_observations
    path = path or f"{new_output_dir(spark, 'raw_backups')}/raw"
    write_csv_snapshot(raw, path)
    back = read_snapshot(spark, path, raw.schema)
    return back.select("snapshot_ts", "seq", "link_id", "name", "list_price")


# The same result in SQL: the backup reads back as the raw rows themselves.
WRITE_SNAPSHOT_SQL = "SELECT snapshot_ts, seq, link_id, name, list_price FROM raw_observations"
