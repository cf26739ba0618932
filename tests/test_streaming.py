"""Streaming jobs end equal to their batch counterparts, across batch splits and restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from shelfscope.operators import audit as A
from shelfscope.plans import streaming_jobs as P
from shelfscope.sources.warehouse import PriceStore
from shelfscope.streaming import incremental_load as IL
from shelfscope.streaming import latest_verdicts as LV
from shelfscope.tables import SCHEMAS, read_table
from tests.conftest import sf_dir


def _split_files(df, folder, parts, key):
    """Write ``df`` as ``parts`` files, one per hash bucket of ``key``, in shuffled order."""
    buckets = df.withColumn("_b", F.pmod(F.xxhash64(F.col(key)), F.lit(parts)))
    paths = []
    for b in reversed(range(parts)):
        path = os.path.join(folder, f"part-{b}")
        buckets.filter(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(paths, landing):
    """Move written files into the landing folder the stream watches."""
    os.makedirs(landing, exist_ok=True)
    for p in paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.rename(os.path.join(p, name), os.path.join(landing, f"{os.path.basename(p)}.parquet"))


def test_latest_verdicts_survive_split_and_restart(spark):
    folder = sf_dir("sf0.001")
    links, products, stores = (read_table(spark, folder, n) for n in ("links", "products", "stores"))
    prices = read_table(spark, folder, "prices")
    work = tempfile.mkdtemp(prefix="stream-", dir=spark.conf.get("spark.checkpoint.dir"))
    paths = _split_files(prices, os.path.join(work, "parts"), 4, "price_id")
    landing = os.path.join(work, "landing")
    _stage(paths[:2], landing)
    q = LV.start(spark, landing, links, products, stores, f"{work}/out", f"{work}/ckpt", 1)
    q.awaitTermination()
    _stage(paths[2:], landing)
    q = LV.start(spark, landing, links, products, stores, f"{work}/out", f"{work}/ckpt", 1)
    q.awaitTermination()
    got = sorted(tuple(r) for r in LV.current_state(spark, f"{work}/out").collect())
    batch = A.latest_per_link(A.audit(prices, links, products, stores), columns=LV.OUTPUT)
    assert got == sorted(tuple(r) for r in batch.collect())


def test_a_backlog_of_many_snapshots_takes_few_files(spark):
    work = tempfile.mkdtemp(prefix="stream-", dir=spark.conf.get("spark.checkpoint.dir"))
    landing, store = f"{work}/landing", PriceStore(spark, f"{work}/store")
    base = spark.createDataFrame([], SCHEMAS["prices"])

    def land(snapshots, seq, price):
        rows = spark.range(snapshots).selectExpr(
            "timestamp_seconds(1700000000 + id * 60) AS snapshot_ts", f"{seq}L AS seq", "7L AS link_id",
            f"'{price}' AS list_price")
        columns = [F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                   for f in SCHEMAS["raw_observations"]]
        rows.select(*columns).coalesce(1).write.mode("append").parquet(landing)
        IL.start(spark, landing, base, store, f"{work}/ckpt").awaitTermination()

    land(60, 1, 10)
    files = [f for _, _, names in os.walk(store.root) for f in names if f.endswith(".parquet")]
    assert len(files) < 30
    land(2, 2, 20)  # late rows of the first two snapshots
    loaded = IL.loaded_rows(store)
    assert sorted(int(r.list_price) for r in loaded.collect()) == [10] * 58 + [20] * 2
    assert loaded.select("snapshot_ts").distinct().count() == store.read("runs").count() == 60


def test_registered_streaming_jobs_run(spark):
    assert P.incremental_load(spark, sf_dir("sf0.001")).count() > 0
    assert P.streaming_latest_verdicts(spark, sf_dir("sf0.001")).count() > 0
