"""Trend jobs over a folder of tables: store price index, volatility and price drops.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame; the
``*_SQL`` constants state the same results in plain SQL, and tests compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators import trends as TR
from shelfscope.plans.common import tables


def store_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return TR.store_price_index(t.prices, t.links, t.products, t.stores)


def price_volatility(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    t = tables(spark, data_dir)
    return TR.price_volatility(t.prices, t.links, days)


def price_drop_alerts(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    return TR.price_drop_alerts(tables(spark, data_dir).prices, days)


def category_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return TR.category_price_trend(t.prices, t.links, t.products, t.stores, t.categories)


CATEGORY_PRICE_TREND_SQL = """
WITH monthly AS (
  SELECT l.link_id, coalesce(c.category, 'Sin Categoría') AS category,
         CAST(date_trunc('month', observed_at) AS DATE) AS month,
         CAST(sum(final_price) AS DOUBLE) / count(*) AS price
  FROM prices p JOIN links l USING (link_id) JOIN products r USING (product_id) JOIN stores s USING (store_id)
  LEFT JOIN categories c ON c.category_id = r.category_id
  WHERE observed_at IS NOT NULL GROUP BY ALL
)
SELECT a.category, a.month, median((a.price - b.price) / b.price * 100) AS median_change_pct, count(*) AS links
FROM monthly a JOIN monthly b ON a.link_id = b.link_id AND b.month = a.month - INTERVAL 1 MONTH
WHERE b.price > 0 GROUP BY ALL
"""

STORE_PRICE_INDEX_SQL = """
WITH priced AS (
  SELECT l.product_id, l.store_id, CAST(p.observed_at AS DATE) AS day, p.final_price
  FROM prices p JOIN links l ON p.link_id = l.link_id
  WHERE l.product_id IS NOT NULL
),
per_store AS (
  SELECT product_id, day, store_id, CAST(sum(final_price) AS DOUBLE) / count(*) AS store_mean
  FROM priced GROUP BY ALL
),
compared AS (
  SELECT *, avg(store_mean) OVER (PARTITION BY product_id, day) AS market_mean,
         count(*) OVER (PARTITION BY product_id, day) AS stores
  FROM per_store
)
SELECT c.day, c.store_id, s.store, avg(store_mean / market_mean) * 100 AS price_index,
       count(*) AS products
FROM compared c LEFT JOIN stores s ON c.store_id = s.store_id
WHERE stores >= 2 AND market_mean > 0
GROUP BY c.day, c.store_id, s.store
"""

PRICE_VOLATILITY_SQL = """
WITH recent AS (
  SELECT link_id, final_price FROM prices
  WHERE observed_at > (SELECT max(observed_at) FROM prices) - INTERVAL 90 DAYS
),
stats AS (
  SELECT link_id, count(*) AS observations, min(final_price) AS min_price,
         max(final_price) AS max_price,
         CAST(sum(final_price) AS DOUBLE) / count(*) AS mean_price
  FROM recent GROUP BY link_id
)
SELECT s.link_id, l.store_id, l.product_id, observations, min_price, max_price, mean_price,
  CASE WHEN min_price > 0
       THEN CAST(max_price - min_price AS DOUBLE) / CAST(min_price AS DOUBLE) * 100 END
    AS spread_pct
FROM stats s LEFT JOIN links l ON s.link_id = l.link_id
"""

PRICE_DROP_ALERTS_SQL = """
WITH w AS (
  SELECT link_id, price_id, observed_at, final_price,
    min(final_price) OVER win AS previous_low,
    count(final_price) OVER win AS prior_observations
  FROM prices
  WHERE link_id IS NOT NULL AND observed_at IS NOT NULL
  WINDOW win AS (PARTITION BY link_id ORDER BY observed_at
                 RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
),
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY link_id ORDER BY observed_at DESC, price_id DESC)
      AS rn FROM w) WHERE rn = 1
)
SELECT link_id, price_id, observed_at, final_price, previous_low, prior_observations,
  CAST(previous_low - final_price AS DOUBLE) / CAST(previous_low AS DOUBLE) * 100 AS drop_pct
FROM newest WHERE final_price < previous_low
"""
