"""Whole load jobs: a run is loaded once, replaced on reload, recorded in the ledger."""

from __future__ import annotations

import tempfile

import duckdb
from pyspark.sql import functions as F

from shelfscope.plans import load_jobs as J
from shelfscope.plans import loading as P
from shelfscope.sources.warehouse import PriceStore
from shelfscope.tables import table_path
from tests.conftest import assert_same_rows, sf_dir


def _expected_run(folder, run_id):
    """Deduplicated rows of the newest snapshot, stated in SQL."""
    newest = duckdb.sql(
        f"SELECT max(snapshot_ts) FROM read_parquet('{table_path(folder, 'raw_observations')}')"
    ).fetchall()[0][0]
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW raw_observations AS SELECT * FROM "
                f"read_parquet('{table_path(folder, 'raw_observations')}')")
    rows = con.execute(
        f"WITH d AS ({P.DEDUPE_BATCH_SQL}) SELECT {run_id} AS run_id, link_id, list_price, "
        f"promo_price, least(list_price, coalesce(promo_price, list_price)) AS final_price "
        f"FROM d WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM raw_observations)").fetchall()
    return newest, rows


def test_load_run_is_idempotent_and_recorded(spark):
    folder = sf_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="store-", dir=spark.conf.get("spark.checkpoint.dir"))
    first = sorted(J.load_run(spark, folder, store_root=root).collect())
    again = J.load_run(spark, folder, store_root=root)
    run_id = first[0]["run_id"]
    newest, expected = _expected_run(folder, run_id)
    got = [tuple(r)[:5] for r in again.collect()]
    assert_same_rows(got, expected)
    assert first == sorted(again.collect())
    store = PriceStore(spark, root)
    stored = store.stored_prices()
    assert stored.count() == len(expected)
    assert stored.select("price_id").distinct().count() == len(expected)
    base_max = spark.read.parquet(table_path(folder, "prices")).agg(F.max("price_id")).first()[0]
    assert stored.agg(F.min("price_id")).first()[0] > base_max
    (ledger,) = store.read("runs").collect()
    assert (ledger.status, ledger.items_loaded) == ("exitoso", len(expected))
    assert all(r.observed_at.replace(tzinfo=None) == newest.replace(tzinfo=None)
               for r in again.collect())


def test_replay_replaces_the_run(spark):
    folder = sf_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="store-", dir=spark.conf.get("spark.checkpoint.dir"))
    once = sorted(J.replay_backup(spark, folder, store_root=root).collect())
    twice = J.replay_backup(spark, folder, store_root=root)
    assert once == sorted(twice.collect())
    prices = spark.read.parquet(table_path(folder, "prices"))
    run_id = prices.agg(F.max_by("run_id", F.struct("observed_at", "price_id"))).first()[0]
    others = prices.filter(F.col("run_id") != run_id).count()
    _, expected = _expected_run(folder, run_id)
    assert twice.count() == others + len(expected)
    assert twice.filter(F.col("run_id") == run_id).count() == len(expected)


def test_a_bad_reload_leaves_the_run_empty(spark):
    """Made-up rows: a good batch, then the same run with nothing loadable."""
    root = tempfile.mkdtemp(prefix="store-", dir=spark.conf.get("spark.checkpoint.dir"))
    folder = sf_dir("sf0.001")
    run = J.load_run(spark, folder, store_root=root)
    run_id = run.first()["run_id"]
    raw = spark.read.parquet(table_path(folder, "raw_observations"))
    newest = raw.agg(F.max("snapshot_ts")).first()[0]
    bad = raw.withColumn("list_price", F.lit("abc")).withColumn("promo_price", F.lit(None).cast("string"))
    store = PriceStore(spark, root)
    base = spark.read.parquet(table_path(folder, "prices"))
    for skip_gate in (False, True):
        assert J.load_snapshot(spark, bad, base, store, newest, run_id, skip_gate=skip_gate).count() == 0
        assert store.stored_prices().count() == 0
        assert [r.status for r in store.read("runs").collect()] == ["fallido"]
