"""The skew-splitting trailing window equals a plain per-key window."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfscope.operators import audit as A
from shelfscope.operators.trailing import trailing_sum_count, trailing_sum_count_plain
from shelfscope.tables import read_table
from tests.conftest import assert_same_rows, sf_dir


def _history(spark, folder):
    prices = read_table(spark, folder, "prices")
    links = read_table(spark, folder, "links")
    return (prices.join(links.select("link_id", "product_id"), "link_id")
            .filter(F.col("product_id").isNotNull())
            .select("price_id", "product_id", "observed_at", "final_price"))


@pytest.mark.parametrize("hot_rows,quantiles,tie_bucket", [(50, 8, 16), (10, 4, 1), (1, 64, 1000)])
def test_split_equals_plain(spark, hot_rows, quantiles, tie_bucket):
    hist = _history(spark, sf_dir("odd"))
    split = trailing_sum_count(hist, "product_id", "observed_at", "price_id", "final_price",
                               frame=21, hot_rows=hot_rows, quantiles=quantiles,
                               tie_bucket=tie_bucket)
    plain = trailing_sum_count_plain(hist, "product_id", "observed_at", "price_id", "final_price")
    cols = ["price_id", "hist_count", "hist_sum"]
    assert_same_rows(split.select(cols).collect(), plain.select(cols).collect())


def test_heavy_timestamp_is_cut_by_tie_buckets(spark):
    # One product with 300 rows at one timestamp and 50 rows spread out.
    t0 = datetime.datetime(2026, 1, 1)
    rows = [(i, 1, t0, Decimal(i % 17)) for i in range(300)]
    rows += [(1000 + i, 1, t0 + datetime.timedelta(days=1 + i), Decimal(i)) for i in range(50)]
    rows += [(5000 + i, 2, t0 + datetime.timedelta(hours=i), Decimal(3)) for i in range(30)]
    df = spark.createDataFrame(rows, "price_id long, product_id long, observed_at timestamp, "
                                     "final_price decimal(12,2)")
    split = trailing_sum_count(df, "product_id", "observed_at", "price_id", "final_price",
                               frame=5, hot_rows=40, quantiles=10, tie_bucket=7)
    plain = trailing_sum_count_plain(df, "product_id", "observed_at", "price_id", "final_price",
                                     frame=5)
    cols = ["price_id", "hist_count", "hist_sum"]
    assert_same_rows(split.select(cols).collect(), plain.select(cols).collect())


# (earlier final prices, list, promo, expected verdict)
VERDICT_CASES = [
    ([], "100", None, "YELLOW"),
    ([], "100", "80", "RED"),
    (["100"], "115", "110", "YELLOW"),
    (["100"], "115.01", "110", "RED"),
    (["100"], "130", None, "YELLOW"),
    (["100"], "130", "130", "RED"),
    (["100"], "100", "90", "YELLOW"),
    (["100"], "100", "89.99", "GREEN"),
    (["100"], "85", None, "GREEN"),
    (["100"], "120", "70", "RED"),
    (["9000"] + ["100"] * 21, "100", None, "YELLOW"),
]


def test_verdict_edges(spark):
    rows = []
    for case, (earlier, lst, promo, _) in enumerate(VERDICT_CASES):
        base = datetime.datetime(2026, 1, 1)
        for i, fp in enumerate(earlier):
            rows.append((case * 100 + i, case, base + datetime.timedelta(days=i),
                         Decimal(fp), None, Decimal(fp)))
        lp = Decimal(lst)
        pp = Decimal(promo) if promo else None
        fp = min(lp, pp) if pp is not None else lp
        rows.append((case * 100 + 99, case, base + datetime.timedelta(days=50), lp, pp, fp))
    df = spark.createDataFrame(rows, "price_id long, product_id long, observed_at timestamp, "
                                     "list_price decimal(12,2), promo_price decimal(12,2), "
                                     "final_price decimal(12,2)")
    out = A.with_savings(A.with_verdict(A.with_baseline(df)))
    got = {r.product_id: r.verdict for r in out.filter(F.col("price_id") % 100 == 99).collect()}
    assert got == {i: c[3] for i, c in enumerate(VERDICT_CASES)}
    first = out.filter(F.col("price_id") == 99).collect()[0]
    assert first.real_saving_pct == 0.0 and first.baseline is None


def test_hot_products_are_dealt_out_by_chunk(spark):
    """Also when the rows arrive together by product, as after a shuffle join."""
    folder = sf_dir("odd")
    tables = [read_table(spark, folder, name) for name in ("prices", "links", "products", "stores")]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        split = A.audit(*tables, hot_rows=50, quantiles=8)
        plan = split._jdf.queryExecution().executedPlan().toString()
        window = plan.index("Window [")
        below = plan[window:].index("Exchange hashpartitioning(")
        assert "_tb#" in plan[window + below:].split("\n")[0]
        got = split.select("price_id", "history_count", "verdict").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plain = A.audit(*tables, hot_rows=10**9)
    assert_same_rows(got, plain.select("price_id", "history_count", "verdict").collect())


def test_rows_of_one_large_key_are_spread_over_tasks(spark):
    rows = spark.range(300_000).select(
        F.lit(1).alias("k"), F.timestamp_seconds("id").alias("ts"), "id", F.col("id").cast("decimal(12,2)").alias("v"))
    out = trailing_sum_count(rows, "k", "ts", "id", "v")
    sizes = out.groupBy(F.spark_partition_id()).count()
    assert sizes.agg(F.max("count")).first()[0] < 150_000
    assert out.where("hist_count <> least(id, 21)").count() == 0
