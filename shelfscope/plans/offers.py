"""Offer jobs over a folder of tables: episodes, honesty, cheapest stores, pack sizes, baskets.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame; the ``*_SQL``
constants state the same results in plain SQL, and tests compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators import offers as O
from shelfscope.operators.audit import audit
from shelfscope.plans.audit import AUDIT_PRICES_SQL
from shelfscope.plans.common import tables
from shelfscope.plans.reports import basket_names


def promo_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.promo_episodes(tables(spark, data_dir).prices)


def offer_honesty(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return O.offer_honesty(audit(t.prices, t.links, t.products, t.stores))


def cheapest_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return O.cheapest_stores(t.prices, t.links, t.products, t.stores)


def compare_pack_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return O.compare_pack_sizes(t.prices, t.links, t.products, t.stores)


def basket_inflation(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> DataFrame:
    t = tables(spark, data_dir)
    return O.basket_inflation(t.prices, t.links, t.products, t.stores, basket_names(spark, data_dir, names))


PROMO_EPISODES_SQL = """
WITH rows AS (
  SELECT *, coalesce(promo_price < list_price, false) AS discounted,
         row_number() OVER history AS n, count(*) OVER (PARTITION BY link_id) AS last_n,
         lag(list_price) OVER history AS list_before
  FROM prices WHERE link_id IS NOT NULL AND observed_at IS NOT NULL
  WINDOW history AS (PARTITION BY link_id ORDER BY observed_at, price_id)
),
runs AS (
  SELECT *, n - row_number() OVER (PARTITION BY link_id ORDER BY n) AS run FROM rows WHERE discounted
),
episodes AS (
  SELECT arg_min(price_id, n) AS first_price_id, link_id, arg_min(observed_at, n) AS started_at,
         arg_max(observed_at, n) AS last_seen_at, count(*) AS observations, min(final_price) AS lowest_price,
         arg_min_null(list_before, n) AS list_before, arg_min(list_price, n) AS list_first,
         max(n) = max(last_n) AS ongoing
  FROM runs GROUP BY link_id, run
)
SELECT first_price_id, link_id, started_at, last_seen_at, observations, lowest_price, list_before,
  CASE WHEN list_before <> 0 THEN CAST(list_first - list_before AS DOUBLE) / CAST(list_before AS DOUBLE) * 100 END
    AS list_raised_pct,
  ongoing
FROM episodes
"""

OFFER_HONESTY_SQL = f"""
WITH audited AS ({AUDIT_PRICES_SQL})
SELECT store, CAST(date_trunc('month', observed_at) AS DATE) AS month, count(*) AS offers,
  count(*) FILTER (verdict = 'GREEN') AS real_offers, count(*) FILTER (verdict = 'RED') AS traps,
  100.0::DOUBLE * count(*) FILTER (verdict = 'GREEN') / count(*) AS real_share_pct,
  avg(nominal_saving_pct) AS mean_nominal_saving_pct, avg(real_saving_pct) AS mean_real_saving_pct
FROM audited WHERE observed_at IS NOT NULL AND promo_price < list_price
GROUP BY ALL
"""

CHEAPEST_STORES_SQL = """
WITH newest AS (
  SELECT link_id, coalesce(promo_price, list_price) AS price FROM prices WHERE link_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY link_id ORDER BY observed_at DESC NULLS LAST, price_id DESC) = 1
),
at_store AS (
  SELECT product_id, store_id, store, min(price) AS price
  FROM newest JOIN links USING (link_id) JOIN stores USING (store_id) GROUP BY ALL
),
compared AS (
  SELECT product_id, count(*) AS stores, min(price) AS lowest_price, max(price) AS highest_price
  FROM at_store GROUP BY product_id HAVING count(*) >= 2
)
SELECT c.product_id, p.product_name, c.stores,
  (SELECT list(a.store ORDER BY encode(a.store)) FROM at_store a
   WHERE a.product_id = c.product_id AND a.price = c.lowest_price) AS cheapest,
  lowest_price, highest_price,
  CASE WHEN highest_price <> 0
       THEN CAST(highest_price - lowest_price AS DOUBLE) / CAST(highest_price AS DOUBLE) * 100 END AS saving_pct
FROM compared c JOIN products p USING (product_id)
"""

COMPARE_PACK_SIZES_SQL = """
WITH newest AS (
  SELECT link_id, coalesce(promo_price, list_price) AS price FROM prices WHERE link_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY link_id ORDER BY observed_at DESC NULLS LAST, price_id DESC) = 1
),
words AS (
  SELECT product_id, string_split(product_name, ' ') AS w, lower(w[-1]) AS pack,
    regexp_extract(pack, '^([0-9]{1,6})(kg|g|ml|l)$', 1) AS n, regexp_extract(pack, '^([0-9]{1,6})(kg|g|ml|l)$', 2) AS u,
    regexp_extract(pack, '^x([0-9]{1,6})$', 1) AS pieces
  FROM products
),
named AS (
  SELECT *, u IN ('kg', 'l') AND length(n) <= 3 AND len(w) > 1
            AND regexp_full_match(coalesce(w[-2], ''), '[0-9]{1,3}') AS split
  FROM words
),
packs AS (
  SELECT product_id, array_to_string(w[:len(w) - (CASE WHEN split THEN 2 ELSE 1 END)], ' ') AS article,
    CASE WHEN pieces <> '' THEN 'piece' WHEN u IN ('kg', 'g') THEN 'g' ELSE 'ml' END AS measure,
    CAST(CASE WHEN pieces <> '' THEN pieces WHEN split THEN w[-2] || rpad(n, 3, '0')
              WHEN u IN ('kg', 'l') THEN n || '000' ELSE n END AS BIGINT) AS amount
  FROM named WHERE pieces <> '' OR n <> ''
),
offered AS (
  SELECT store, article, measure, amount, min(price) AS price
  FROM links JOIN packs USING (product_id) JOIN stores USING (store_id) JOIN newest USING (link_id)
  WHERE amount > 0 GROUP BY ALL
)
SELECT a.store, a.article, a.measure, a.amount, a.price,
  CAST(a.price AS DOUBLE) * (CASE a.measure WHEN 'piece' THEN 1 ELSE 1000 END) / a.amount AS unit_price,
  bool_or(b.amount < a.amount AND b.price * a.amount < a.price * b.amount) AS overpriced
FROM offered a JOIN offered b USING (store, article, measure)
GROUP BY a.store, a.article, a.measure, a.amount, a.price HAVING count(*) > 1
"""

BASKET_INFLATION_SQL = """
WITH history AS (
  SELECT store, product_name, category_id, observed_at, price_id, coalesce(promo_price, list_price) AS price
  FROM prices JOIN links USING (link_id) JOIN products USING (product_id) JOIN stores USING (store_id)
  WHERE observed_at IS NOT NULL
),
basket AS (SELECT * FROM history WHERE product_name IN (SELECT product_name FROM products WHERE category_id = 3)),
months AS (
  SELECT store, unnest(generate_series(date_trunc('month', min(observed_at)),
    (SELECT date_trunc('month', max(observed_at)) FROM history), INTERVAL 1 MONTH)) AS month
  FROM basket GROUP BY store
),
priced AS (
  SELECT m.store, m.month, b.product_name, arg_max(b.price, (b.observed_at, b.price_id)) AS price
  FROM months m JOIN basket b ON b.store = m.store AND b.observed_at < m.month + INTERVAL 1 MONTH GROUP BY ALL
)
SELECT a.store, CAST(a.month AS DATE) AS month, CAST(sum(a.price) AS DECIMAL(22,2)) AS total, count(*) AS items,
  CASE WHEN sum(b.price) <> 0 THEN CAST(sum(a.price) FILTER (b.price IS NOT NULL) - sum(b.price) AS DOUBLE)
    / CAST(sum(b.price) AS DOUBLE) * 100 END AS change_pct
FROM priced a LEFT JOIN priced b
  ON a.store = b.store AND a.product_name = b.product_name AND b.month = a.month - INTERVAL 1 MONTH
GROUP BY a.store, a.month
"""
