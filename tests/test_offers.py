"""Episodes, honesty, cheapest stores, price quality and trend: SQL on whole tables, exact made-up rows."""

from __future__ import annotations

import datetime
import os
from decimal import Decimal as D

import pytest

from shelfscope.operators import offers as O
from shelfscope.operators.medians import exact_medians
from shelfscope.operators.quality import replayed_runs, suspect_prices
from shelfscope.plans import catalog, link_health, offers, quality, trends
from shelfscope.tables import read_table
from tests.conftest import compare_with_sql, data_root

T0 = datetime.datetime(2026, 1, 1)
CASES = [(offers.promo_episodes, offers.PROMO_EPISODES_SQL), (offers.offer_honesty, offers.OFFER_HONESTY_SQL),
         (offers.cheapest_stores, offers.CHEAPEST_STORES_SQL), (quality.quarantine_prices, quality.QUARANTINE_PRICES_SQL),
         (quality.remove_replays, quality.REMOVE_REPLAYS_SQL), (offers.compare_pack_sizes, offers.COMPARE_PACK_SIZES_SQL),
         (offers.basket_inflation, offers.BASKET_INFLATION_SQL),
         (trends.category_price_trend, trends.CATEGORY_PRICE_TREND_SQL),
         (link_health.failing_links, link_health.FAILING_LINKS_SQL),
         (catalog.deduplicate_catalog, catalog.DEDUPLICATE_CATALOG_SQL)]


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_equals_sql(spark, job, sql, folder):
    rows = compare_with_sql(spark, job, sql, os.path.join(data_root(), folder))
    assert rows or folder == "sf0.001"  # the smallest tables hold no misread price


def _prices(spark, rows):
    """Made-up prices (link, list price, promo price), one a day."""
    made = [(i, link, D(listed), None if promo is None else D(promo), D(min(listed, promo or listed)),
             None if link == 9 else T0 + datetime.timedelta(days=i)) for i, (link, listed, promo) in enumerate(rows)]
    return spark.createDataFrame(made, "price_id long, link_id long, list_price decimal(12,2), "
                                       "promo_price decimal(12,2), final_price decimal(12,2), observed_at timestamp")


@pytest.mark.parametrize("stretch", [1, 2, 3, O.STRETCH])
def test_episodes_across_stretches(spark, stretch):
    prices = _prices(spark, [(1, 10, 9), (1, 10, 8), (1, 10, 9), (1, 10, 10), (1, 12, 9), (1, 12, 8), (2, 5, 4),
                             (2, 0, None), (2, 5, 4), (3, 5, None), (None, 5, 4), (9, 5, 4)])
    got = O.promo_episodes(prices, stretch).orderBy("first_price_id").collect()
    day = [T0 + datetime.timedelta(days=i) for i in range(12)]
    assert [tuple(r) for r in got] == [
        (0, 1, day[0], day[2], 3, D(8), None, None, False), (4, 1, day[4], day[5], 2, D(8), D(10), 20.0, True),
        (6, 2, day[6], day[6], 1, D(4), None, None, False), (8, 2, day[8], day[8], 1, D(4), D(0), None, True)]


def test_medians_of_even_odd_and_null_groups(spark):
    rows = [("a", 3), ("a", 1), ("a", 1), ("a", 8), ("b", 5), ("c", None), (None, 2), (None, 2), (None, 7)]
    got = exact_medians(spark.createDataFrame(rows, "k string, v long"), ["k"], "v").collect()
    assert sorted(map(tuple, got), key=str) == sorted([("a", 1, 3, 4), ("b", 5, 5, 1), (None, 2, 2, 3)], key=str)


def test_suspects_at_the_very_factor(spark):
    prices = _prices(spark, [(1, 10, None), (1, 100, None), (1, 10, None), (2, 1, None), (2, 99, None),
                             (3, 1, None), (3, 10, None), (3, 10, None), (3, 11, None), (4, 0, None), (4, 0, None), (4, 9, None)])
    got = suspect_prices(prices).select("price_id", "typical_price", "ratio").orderBy("price_id").collect()
    assert [tuple(r) for r in got] == [(1, 10.0, 10.0), (5, 10.0, 0.1)]


def test_quarantine_splits_the_price_table(spark, tmp_path):
    folder = os.path.join(data_root(), "odd")
    suspects = quality.quarantine_prices(spark, folder, root=str(tmp_path)).count()
    assert suspects > 0
    assert read_table(spark, str(tmp_path), "prices").count() + suspects == read_table(spark, folder, "prices").count()


def test_a_second_clean_up_changes_nothing(spark, tmp_path):
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    catalog.deduplicate_catalog(spark, os.path.join(data_root(), "odd"), first)
    catalog.deduplicate_catalog(spark, first, second)
    assert spark.read.parquet(f"{first}/merges").count() > 0
    assert spark.read.schema("id long").parquet(f"{second}/merges").count() == 0
    for name in ("products", "links", "prices"):
        old, new = read_table(spark, first, name), read_table(spark, second, name)
        assert old.count() and old.exceptAll(new).count() == new.exceptAll(old).count() == 0


@pytest.mark.parametrize("name, pack", [
    ("Gaseosa Cola 1 5L", ("Gaseosa Cola", "ml", 1500)), ("Arroz 500G", ("Arroz", "g", 500)), ("Pan X6", ("Pan", "piece", 6)),
    ("Yerba 1 25Kg", ("Yerba", "g", 1250)), ("Yerba 1Kg", ("Yerba", "g", 1000)), ("Vino 7 1500L", ("Vino 7", "ml", 1_500_000)),
    ("Vino 7 750Ml", ("Vino 7", "ml", 750)), ("Agua 0L", None), ("Arroz", None), ("Arroz 500G Rico", None), ("5L", ("", "ml", 5000)),
    ("Pan 1234567G", None)])
def test_packs(spark, name, pack):
    found = O.with_pack(spark.createDataFrame([(name,)], "product_name string")).first()
    assert (found and (found.article, found.measure, found.amount)) == pack


def test_a_replay_of_a_replay(spark):
    """Made-up runs: 2 repeats 1 and holds more, 3 repeats both, 4 only overlaps."""
    prices = spark.createDataFrame(
        [(i, link, run, D(price), None, T0) for i, (run, link, price) in enumerate([
            (1, 1, 5), (1, 2, 6), (2, 1, 5), (2, 2, 6), (2, 3, 7), (3, 3, 7), (3, 2, 6), (3, 1, 5), (3, 1, 5), (3, 9, 9),
            (4, 1, 5), (None, 1, 5), (4, None, 5)])],
        "price_id long, link_id long, run_id long, list_price decimal(12,2), promo_price decimal(12,2), observed_at timestamp")
    replays, repeated = replayed_runs(prices)
    assert sorted(map(tuple, replays.collect())) == [(2, 1), (3, 1), (3, 2)]
    assert sorted((r.price_id, r.replayed_run_id) for r in repeated.collect()) == [(2, 1), (3, 1), (5, 2), (6, 1), (7, 1), (8, 1)]


def test_basket_months_end_with_the_newest_price_of_a_known_link(spark):
    """Made-up prices; the newest one belongs to a link that the catalog lacks."""
    times = [datetime.datetime(2026, m, 5) for m in (1, 2, 4, 7)]
    prices = spark.createDataFrame(
        [(i, link, D(10 + i), None, t) for i, (link, t) in enumerate(zip((1, 1, 2, 3), times))],
        "price_id long, link_id long, list_price decimal(12,2), promo_price decimal(12,2), observed_at timestamp")
    links = spark.createDataFrame([(1, 1, 1), (2, 2, 1)], "link_id long, product_id long, store_id long")
    products = spark.createDataFrame([(1, "milk"), (2, "bread")], "product_id long, product_name string")
    stores = spark.createDataFrame([(1, "A")], "store_id long, store string")
    names = spark.createDataFrame([("milk",)], "product_name string")
    got = O.basket_inflation(prices, links, products, stores, names).orderBy("month").collect()
    assert [(r.month.month, r.total) for r in got] == [(1, D(10)), (2, D(11)), (3, D(11)), (4, D(11))]


def test_basket_prices_are_shuffled_as_one_amount(spark):
    """List and promo price become the price paid before prices meet their links."""
    folder = os.path.join(data_root(), "odd")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = offers.basket_inflation(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "list_price" not in plan[:plan.rindex("Join Inner, (link_id")]
