"""The collection job: stored product pages become one loaded price run.

The pages are read once and kept as a raw backup, which is the record of what was
collected: the failure report and the load both start from the backup, so a run can
be loaded again from it without the pages (see :func:`load_jobs.replay_backup`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators import extraction as X
from shelfscope.operators.loading import broken_links
from shelfscope.plans.common import tables
from shelfscope.plans.load_jobs import empty_run, load_snapshot
from shelfscope.session import cut_lineage, new_output_dir
from shelfscope.sources.snapshots import read_snapshot, write_snapshot
from shelfscope.sources.warehouse import PriceStore
from shelfscope.tables import SCHEMAS

RAW_SCHEMA = SCHEMAS["raw_observations"]


def collect_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load all stored pages as the run after the last one; return the run's prices.

    Writes under ``root`` (by default a new folder of the work folder):

    * ``raw_backups``      one raw observation per page, numbered in page order;
    * ``failure_reports``  the pages with an error type or without a list price;
    * ``price_store``      the run's prices, its load counts and, last of all, its ledger row.

    Per link the newest page with a price counts.  A batch that fails the quality gate
    leaves a ledger row that says so and no prices; without any page nothing is written.
    """
    t = tables(spark, data_dir)
    collected_at = t.product_pages.agg(F.max("fetched_at")).first()[0]
    if collected_at is None:
        return empty_run(spark)
    root = (root or new_output_dir(spark, "collect_run")).rstrip("/")
    seen = cut_lineage(X.page_observations(t.product_pages, any_price=False))
    raw = X.in_page_order(seen).withColumn("snapshot_ts", F.lit(collected_at).cast("timestamp"))
    columns = [f.name for f in RAW_SCHEMA.fields]
    write_snapshot(raw.select(*[c for c in columns if c in raw.columns]), f"{root}/raw_backups")
    backup = read_snapshot(spark, f"{root}/raw_backups", RAW_SCHEMA).filter(
        F.col("snapshot_ts") == F.lit(collected_at))
    write_snapshot(broken_links(backup), f"{root}/failure_reports")
    run_id = int(t.runs.agg(F.max("run_id")).first()[0] or 0) + 1
    return load_snapshot(spark, backup, t.prices, PriceStore(spark, f"{root}/price_store"),
                         collected_at, run_id)
