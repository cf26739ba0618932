"""Store price index and price volatility against their SQL statements."""

from __future__ import annotations

import os

import pytest

from shelfscope.plans import trends
from tests.conftest import compare_with_sql, data_root


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_store_price_index(spark, folder):
    compare_with_sql(spark, trends.store_price_index, trends.STORE_PRICE_INDEX_SQL,
                     os.path.join(data_root(), folder))


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_price_volatility(spark, folder):
    compare_with_sql(spark, trends.price_volatility, trends.PRICE_VOLATILITY_SQL,
                     os.path.join(data_root(), folder))


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_price_drop_alerts(spark, folder):
    compare_with_sql(spark, trends.price_drop_alerts, trends.PRICE_DROP_ALERTS_SQL,
                     os.path.join(data_root(), folder))


def test_index_is_one_hundred_when_stores_agree(spark):
    import datetime
    import decimal
    d = decimal.Decimal
    t0 = datetime.datetime(2026, 1, 1, 12)
    # Prices, links, products and stores made up for the test.
    prices = spark.createDataFrame(
        [(1, 1, d("10.00"), t0), (2, 2, d("10.00"), t0), (3, 3, d("30.00"), t0)],
        "price_id long, link_id long, final_price decimal(12,2), observed_at timestamp")
    links = spark.createDataFrame([(1, 7, 1), (2, 7, 2), (3, 8, 1)],
                                  "link_id long, product_id long, store_id long")
    products = spark.createDataFrame([(7, "Arroz"), (8, "Fideos")],
                                     "product_id long, product_name string")
    stores = spark.createDataFrame([(1, "A"), (2, "B")], "store_id long, store string")
    from shelfscope.operators.trends import store_price_index
    rows = sorted((r.store, r.price_index, r.products)
                  for r in store_price_index(prices, links, products, stores).collect())
    assert rows == [("A", 100.0, 1), ("B", 100.0, 1)]
