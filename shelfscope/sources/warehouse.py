"""The price store: loaded runs kept beside the base price table.

Prices loaded by the load jobs go to ``<root>/prices``, one folder per load:
a single run, or all runs of one batch of the stream, so a backlog of many
runs takes few files.  Each row keeps the time of its load.  Of a run that was
loaded more than once only the newest load counts, and repeating a load
replaces its folder (dynamic partition overwrite), so loading or replaying a
run again replaces exactly that run's rows and nothing else.
The run ledger (``<root>/runs``) and the per-stage counts
(``<root>/load_reconciliation``) are kept the same way.

The current price table is the base table with every run present in the
store replaced by the store's rows (:meth:`PriceStore.prices`).
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.session import checked_broadcast, work_dir

PRICE_COLUMNS = ["price_id", "link_id", "run_id", "list_price", "promo_price", "final_price",
                 "is_real_offer", "is_trap", "observed_at"]
LEDGER_COLUMNS = ["run_id", "started_at", "status", "items_attempted", "items_loaded",
                  "error_log"]
OK_STATUS = "exitoso"
FAILED_STATUS = "fallido"
MAX_BROADCAST_RUNS = 200_000


class PriceStore:
    """Folder of loaded runs, ledger rows and load counts, all keyed by run."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{work_dir(spark)}/price_store").rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path(name))
        return p.getFileSystem(conf).exists(p)

    def read(self, name: str) -> DataFrame | None:
        """The stored table ``name`` or None when nothing was written yet."""
        if not self._exists(name):
            return None
        df = self.spark.read.parquet(self.path(name))
        newest = df.groupBy("run_id").agg(F.max("loaded_at").alias("loaded_at"))
        return (df.join(checked_broadcast(newest, MAX_BROADCAST_RUNS), ["run_id", "loaded_at"], "left_semi")
                .drop("loaded_at", "load"))

    def write_prices(self, df: DataFrame, runs: DataFrame, load: str | None = None) -> None:
        """Replace the prices of ``runs`` (``run_id``), also of those without a row in ``df``.

        Only runs that get a row are replaced, so each run gets a marker row
        without a price id, which :meth:`stored_prices` leaves out.
        """
        rows = df.unionByName(runs.select("run_id"), allowMissingColumns=True)
        self.write_runs("prices", rows.hint("rebalance", "run_id"), load)

    def write_runs(self, name: str, df: DataFrame, load: str | None = None) -> None:
        """Replace the rows of the runs present in ``df`` (others stay).

        ``load`` names what is loaded, the same when it is repeated; without it every run is
        a load of its own.
        """
        key = F.lit(load) if load else F.concat(F.lit("run-"), F.col("run_id"))
        (df.withColumns({"loaded_at": F.lit(time.time_ns()), "load": key})
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load").parquet(self.path(name)))

    def stored_prices(self) -> DataFrame | None:
        stored = self.read("prices")
        return None if stored is None else stored.filter(F.col("price_id").isNotNull())

    def prices(self, base: DataFrame) -> DataFrame:
        """Base prices with every stored run replaced by its stored rows."""
        stored = self.stored_prices()
        if stored is None:
            return base
        runs = self.read("prices").select("run_id").distinct()
        kept = base.join(runs, "run_id", "left_anti")
        return kept.unionByName(stored.select(*[c for c in base.columns]),
                                allowMissingColumns=True)

    def max_price_id(self, base: DataFrame, except_runs: DataFrame | None = None) -> int:
        """Greatest price id in the base table and in stored runs not being replaced."""
        values = [base.agg(F.max("price_id")).first()[0]]
        stored = self.stored_prices()
        if stored is not None:
            if except_runs is not None:
                stored = stored.join(except_runs, "run_id", "left_anti")
            values.append(stored.agg(F.max("price_id")).first()[0])
        return int(max([v for v in values if v is not None], default=0))
