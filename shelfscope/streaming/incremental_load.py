"""Streaming load: every landed raw snapshot becomes exactly one price run.

Raw rows are read as a file stream.  Each micro-batch is processed by
``foreachBatch`` in three idempotent steps, so a restart from the
checkpoint (which may replay the last batch) never loses or doubles a run:

1. what runs are built from is staged under
   ``staging/snapshot_day=<d>/batch_id=<n>`` (overwritten when the batch is
   replayed);
2. every snapshot touched by the batch is rebuilt from all staged rows of
   that snapshot, so a snapshot that lands twice, late or split over
   batches still gives one run; landed copies collapse in the dedupe step;
3. the rebuilt runs replace their earlier rows in the price store and its
   ledger.

Folders stand for days and batches, never for single snapshots, so a backlog of
very many snapshots takes few files.

A run's id comes from its snapshot (``unix_micros(snapshot_ts)``), so the
mapping is fixed across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators import loading as L
from shelfscope.operators.ids import assign_ids
from shelfscope.session import checked_broadcast, cut_lineage
from shelfscope.sources.warehouse import FAILED_STATUS, OK_STATUS, PRICE_COLUMNS, PriceStore
from shelfscope.streaming.files import stream_files
from shelfscope.tables import SCHEMAS

FILES_PER_TRIGGER = 200
MAX_BROADCAST_SNAPSHOTS = 100_000
STAGED_COLUMNS = ["snapshot_ts", "seq", "link_id", "list_price", "promo_price"]
OUTPUT = ["snapshot_ts", "link_id", "list_price", "promo_price", "final_price"]


def run_id_of(snapshot_ts) -> F.Column:
    return F.unix_micros(snapshot_ts)


def _day_of(snapshot_ts) -> F.Column:
    """Days since 1970 in UTC, whatever the session's time zone."""
    return F.floor(F.unix_micros(snapshot_ts) / 86_400_000_000)


def _process(store: PriceStore, base_prices: DataFrame, min_positive: int):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged_path, load = store.path("staging"), f"batch-{batch_id}"
        rows = (batch.select(*STAGED_COLUMNS).where("snapshot_ts IS NOT NULL")
                .withColumns({"snapshot_day": _day_of(F.col("snapshot_ts")), "batch_id": F.lit(int(batch_id))}))
        (rows.hint("rebalance", "snapshot_day").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("snapshot_day", "batch_id").parquet(staged_path))
        staged = spark.read.schema(rows.schema).parquet(staged_path)
        touched = cut_lineage(staged.where(F.col("batch_id") == int(batch_id)).select("snapshot_ts").distinct())
        # The days that a batch touches prune the staged folders by name.
        days = [r[0] for r in touched.select(_day_of(F.col("snapshot_ts"))).distinct().collect()]
        if not days:
            return
        raw = (staged.where(F.col("snapshot_day").isin(days)).select(*STAGED_COLUMNS)
               .join(checked_broadcast(touched, MAX_BROADCAST_SNAPSHOTS), "snapshot_ts", "left_semi")
               .dropDuplicates(["snapshot_ts", "seq"]))
        gate = cut_lineage(L.quality_gate(raw, min_positive))
        passed = gate.filter(F.col("passed")).select("snapshot_ts")
        deduped = L.dedupe_batch(raw).join(
            checked_broadcast(passed, MAX_BROADCAST_SNAPSHOTS), "snapshot_ts", "left_semi")
        runs = touched.select(run_id_of(F.col("snapshot_ts")).alias("run_id"))
        base_id = store.max_price_id(base_prices, except_runs=runs)
        rows = (deduped.select(
                    run_id_of(F.col("snapshot_ts")).alias("run_id"), "link_id", "list_price",
                    "promo_price",
                    L.final_price(F.col("list_price"), F.col("promo_price")).alias("final_price"),
                    F.col("snapshot_ts").alias("observed_at"),
                    F.lit(None).cast("boolean").alias("is_real_offer"),
                    F.lit(False).alias("is_trap")))
        rows = assign_ids(rows, ["run_id", "link_id"], base_id, "price_id").select(*PRICE_COLUMNS)
        store.write_prices(rows, runs, load)
        loaded = rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("items_loaded"))
        ledger = (gate.select(run_id_of(F.col("snapshot_ts")).alias("run_id"),
                              F.col("snapshot_ts").alias("started_at"),
                              F.col("rows").alias("items_attempted"), "passed", "reason")
                  .join(loaded, "run_id", "left")
                  .select("run_id", "started_at",
                          F.when(F.col("passed") & (F.coalesce("items_loaded", F.lit(0)) > 0),
                                 F.lit(OK_STATUS)).otherwise(F.lit(FAILED_STATUS)).alias("status"),
                          "items_attempted",
                          F.coalesce("items_loaded", F.lit(0)).cast("long").alias("items_loaded"),
                          F.when(~F.col("passed"), F.concat(F.lit("quality gate: "),
                                                            F.col("reason")))
                          .alias("error_log")))
        store.write_runs("runs", ledger, load)
    return handle


def start(spark: SparkSession, raw_path: str, base_prices: DataFrame, store: PriceStore,
          checkpoint: str, min_positive: int = 1, files_per_trigger: int = FILES_PER_TRIGGER):
    """Start the stream (available-now trigger) and return the streaming query.

    A backlog is taken in batches of ``files_per_trigger`` files, so neither a batch nor the
    list of snapshots it touches grows with the backlog.
    """
    reader = (spark.readStream.schema(SCHEMAS["raw_observations"])
              .option("maxFilesPerTrigger", files_per_trigger))
    stream = stream_files(reader, raw_path)
    return (stream.writeStream.foreachBatch(_process(store, base_prices, min_positive))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def loaded_rows(store: PriceStore) -> DataFrame:
    """The rows loaded by the stream, with the snapshot each run came from."""
    stored = store.stored_prices()
    if stored is None:
        return store.spark.createDataFrame(
            [], "snapshot_ts timestamp, link_id bigint, list_price decimal(12,2), "
                "promo_price decimal(12,2), final_price decimal(12,2)")
    return stored.select(F.col("observed_at").alias("snapshot_ts"), "link_id", "list_price",
                         "promo_price", "final_price")
