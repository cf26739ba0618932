"""Whole load jobs: one raw snapshot into one price run, replays of a run.

``load_run`` validates a snapshot with the quality gate, conforms and
deduplicates it, writes the run's partition of the price store (replacing
any earlier load of the same run), records the per-stage counts and writes
the ledger row last, so a run only shows as done after its prices are in.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators import loading as L
from shelfscope.operators.ids import assign_ids
from shelfscope.plans.common import tables
from shelfscope.session import new_output_dir
from shelfscope.sources.warehouse import (FAILED_STATUS, OK_STATUS, PRICE_COLUMNS, PriceStore)
from shelfscope.tables import SCHEMAS

RUN_OUTPUT = ["run_id", "link_id", "list_price", "promo_price", "final_price", "observed_at"]
_EMPTY_RUN = ("run_id bigint, link_id bigint, list_price decimal(12,2), "
              "promo_price decimal(12,2), final_price decimal(12,2), observed_at timestamp")


def empty_run(spark: SparkSession) -> DataFrame:
    """The result of a load that opened no run."""
    return spark.createDataFrame([], _EMPTY_RUN)


def _ledger_row(spark: SparkSession, run_id: int, started_at, status: str, attempted: int,
                loaded: int | None, error: str | None) -> DataFrame:
    return spark.createDataFrame(
        [(int(run_id), started_at, status, int(attempted), loaded, error)],
        "run_id bigint, started_at timestamp, status string, items_attempted bigint, "
        "items_loaded bigint, error_log string")


def load_snapshot(spark: SparkSession, raw: DataFrame, base_prices: DataFrame,
                  store: PriceStore, snapshot_ts: datetime.datetime, run_id: int,
                  observed_at: datetime.datetime | None = None,
                  skip_gate: bool = False, min_positive: int = 1) -> DataFrame:
    """Load one snapshot as run ``run_id`` into ``store``; return the run's rows."""
    observed_at = observed_at or snapshot_ts
    batch = (raw.filter(F.col("snapshot_ts") == F.lit(snapshot_ts))
             .dropDuplicates(["snapshot_ts", "seq"]))
    gate = L.quality_gate(batch, min_positive).first()
    this_run = spark.createDataFrame([(int(run_id),)], "run_id bigint")
    if gate is None:  # empty input opens no run
        return empty_run(spark)
    attempted = int(gate["rows"])
    if not gate["passed"] and not skip_gate:
        store.write_prices(spark.createDataFrame([], SCHEMAS["prices"]), this_run)
        store.write_runs("runs", _ledger_row(spark, run_id, snapshot_ts, FAILED_STATUS,
                                             attempted, 0, f"quality gate: {gate['reason']}"))
        return empty_run(spark)

    rows = L.price_rows(L.dedupe_batch(batch), run_id, observed_at)
    base_id = store.max_price_id(base_prices, except_runs=this_run)
    rows = (assign_ids(rows, ["link_id"], base_id, "price_id")
            .withColumn("is_real_offer", F.lit(None).cast("boolean"))
            .withColumn("is_trap", F.lit(False))
            .select(*PRICE_COLUMNS))
    store.write_prices(rows, this_run)
    recon = L.load_reconciliation(batch).withColumn("run_id", F.lit(int(run_id)).cast("long"))
    store.write_runs("load_reconciliation", recon)
    written = store.stored_prices().filter(F.col("run_id") == F.lit(int(run_id)))
    loaded = written.count()
    if loaded == 0:
        store.write_runs("runs", _ledger_row(spark, run_id, snapshot_ts, FAILED_STATUS,
                                             attempted, 0, "no loadable rows"))
        return empty_run(spark)
    store.write_runs("runs", _ledger_row(spark, run_id, snapshot_ts, OK_STATUS, attempted,
                                         loaded, None))
    return written.select(*RUN_OUTPUT)


def _store(spark: SparkSession, root: str | None) -> PriceStore:
    """The store at ``root``; without one, a fresh store under the work folder.

    Production runs pass the shared store folder; a fresh store makes a
    one-off call independent of earlier calls.
    """
    return PriceStore(spark, root or new_output_dir(spark, "price_store"))


def load_run(spark: SparkSession, data_dir: str, snapshot_ts=None, run_id=None,
             observed_at=None, store_root: str | None = None) -> DataFrame:
    """Load the newest raw snapshot (by default) as the run after the last one."""
    t = tables(spark, data_dir)
    if snapshot_ts is None:
        snapshot_ts = t.raw_observations.agg(F.max("snapshot_ts")).first()[0]
    if run_id is None:
        run_id = int(t.runs.agg(F.max("run_id")).first()[0] or 0) + 1
    store = _store(spark, store_root)
    if snapshot_ts is None:
        return empty_run(spark)
    return load_snapshot(spark, t.raw_observations, t.prices, store, snapshot_ts, run_id,
                         observed_at)


def replay_backup(spark: SparkSession, data_dir: str, snapshot_ts=None, run_id=None,
                  skip_gate: bool = False, store_root: str | None = None) -> DataFrame:
    """Re-load a raw snapshot into an existing run, replacing that run's prices.

    Returns the next state of the price table: other runs unchanged, run
    ``run_id`` holding the replayed rows.
    """
    t = tables(spark, data_dir)
    if snapshot_ts is None:
        snapshot_ts = t.raw_observations.agg(F.max("snapshot_ts")).first()[0]
    if run_id is None:
        newest = t.prices.agg(F.max_by("run_id", F.struct("observed_at", "price_id"))).first()
        run_id = int(newest[0])
    store = _store(spark, store_root)
    load_snapshot(spark, t.raw_observations, t.prices, store, snapshot_ts, run_id,
                  skip_gate=skip_gate)
    current = store.prices(t.prices)
    stored = store.stored_prices()
    if stored is None or stored.filter(F.col("run_id") == run_id).limit(1).count() == 0:
        # the replay loaded nothing: the run ends up empty
        current = current.filter(F.col("run_id") != F.lit(run_id))
    return current.select("run_id", "link_id", "list_price", "promo_price", "final_price")
