"""Audit jobs over a folder of tables: history, baseline, verdicts and offers.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame.  The
``*_SQL`` constants state the same results in plain SQL over tables named
like the Parquet files; tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators import audit as A
from shelfscope.plans.common import tables, write_and_read


def audit_table(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    t = tables(spark, data_dir)
    return A.audit(t.prices, t.links, t.products, t.stores, **options)


def audit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the audit table and write it, partitioned by observation month.

    Month partitions let later reports prune by date; the rows are written
    once and read back, so downstream readers do not recompute the window.
    """
    df = audit_table(spark, data_dir).withColumn(
        "observed_month", F.date_format("observed_at", "yyyy-MM"))
    written, _ = write_and_read(df, "audit", "audit", partition_by=["observed_month"])
    return written.select(
        *[F.col(c).cast(df.schema[c].dataType).alias(c) for c in A.AUDIT_COLUMNS])


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return A.price_history(t.prices, t.links, t.products, t.stores)


def final_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.final_prices(tables(spark, data_dir).prices)


def trailing_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return A.baseline_only(t.prices, t.links).select(
        "price_id", "product_id", "history_count", "baseline")


def classify_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return A.with_verdict(A.baseline_only(t.prices, t.links)).select("price_id", "verdict")


def offer_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return A.with_savings(A.baseline_only(t.prices, t.links)).select(
        "price_id", "real_saving_pct", "nominal_saving_pct")


def latest_per_link(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.latest_per_link(audit_table(spark, data_dir))


def real_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.real_offers(latest_per_link(spark, data_dir))


def trap_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.trap_alerts(latest_per_link(spark, data_dir))


def top_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_offers(latest_per_link(spark, data_dir))


# --- the same results in SQL -------------------------------------------------

_HISTORY_CTE = """
hist AS (
  SELECT p.price_id, p.link_id, p.run_id, l.product_id, pr.product_name, pr.category_id,
         l.store_id, s.store, l.url, l.active, p.list_price, p.promo_price, p.final_price,
         p.observed_at
  FROM prices p
  JOIN links l ON p.link_id = l.link_id
  JOIN products pr ON l.product_id = pr.product_id
  JOIN stores s ON l.store_id = s.store_id
)"""

_WINDOW = ("PARTITION BY product_id ORDER BY observed_at ASC NULLS FIRST, price_id ASC "
           "ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING")


def _scored(source: str) -> str:
    """SQL turning rows with product_id, prices and observed_at into scored rows."""
    return f"""
w AS (
  SELECT *, SUM(final_price) OVER win AS s0, COUNT(final_price) OVER win AS n0
  FROM {source} WINDOW win AS ({_WINDOW})
),
e AS (
  SELECT *, CASE WHEN n0 = 0 THEN final_price ELSE s0 END AS s,
            CASE WHEN n0 = 0 THEN 1 ELSE n0 END AS n
  FROM w
),
scored AS (
  SELECT *,
    CASE WHEN n0 > 0 THEN CAST(s0 AS DOUBLE) / n0 END AS baseline,
    CAST(n0 AS INTEGER) AS history_count,
    CASE WHEN promo_price IS NOT NULL AND list_price * n * 100 > s * 115 THEN 'RED'
         WHEN final_price * n * 100 < s * 90 THEN 'GREEN' ELSE 'YELLOW' END AS verdict,
    CASE WHEN s <> 0 THEN CAST(s - final_price * n AS DOUBLE) / CAST(s AS DOUBLE) * 100
    END AS real_saving_pct,
    CASE WHEN list_price <> 0
         THEN CAST(list_price - final_price AS DOUBLE) / CAST(list_price AS DOUBLE) * 100
    END AS nominal_saving_pct
  FROM e
)"""


AUDIT_PRICES_SQL = f"""
WITH {_HISTORY_CTE},
{_scored('hist')}
SELECT price_id, link_id, product_id, product_name, store, url, list_price, promo_price,
       final_price, observed_at, baseline, history_count, verdict, real_saving_pct,
       nominal_saving_pct
FROM scored
"""

PRICE_HISTORY_SQL = f"""
WITH {_HISTORY_CTE}
SELECT * FROM hist
"""

FINAL_PRICES_SQL = """
SELECT price_id, list_price, promo_price,
       CASE WHEN promo_price IS NOT NULL AND promo_price < list_price THEN promo_price
            ELSE list_price END AS final,
       COALESCE(promo_price, list_price) AS effective
FROM prices
"""

_BASELINE_SOURCE = """
base AS (
  SELECT p.price_id, l.product_id, p.list_price, p.promo_price, p.final_price, p.observed_at
  FROM prices p JOIN links l ON p.link_id = l.link_id
  WHERE l.product_id IS NOT NULL
)"""

TRAILING_BASELINE_SQL = f"""
WITH {_BASELINE_SOURCE},
{_scored('base')}
SELECT price_id, product_id, history_count, baseline FROM scored
"""

CLASSIFY_OFFERS_SQL = f"""
WITH {_BASELINE_SOURCE},
{_scored('base')}
SELECT price_id, verdict FROM scored
"""

OFFER_SAVINGS_SQL = f"""
WITH {_BASELINE_SOURCE},
{_scored('base')}
SELECT price_id, real_saving_pct, nominal_saving_pct FROM scored
"""

_LATEST_CTE = f"""
WITH {_HISTORY_CTE},
{_scored('hist')},
latest AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY link_id
                                 ORDER BY observed_at DESC NULLS LAST, price_id DESC) AS rn
    FROM scored) WHERE rn = 1
)"""

LATEST_PER_LINK_SQL = _LATEST_CTE + """
SELECT link_id, price_id, product_name, store, url, list_price, promo_price, final_price,
       observed_at, baseline, history_count, verdict, real_saving_pct, nominal_saving_pct
FROM latest
"""

REAL_OFFERS_SQL = _LATEST_CTE + """
SELECT link_id, product_name, store, url, list_price, promo_price, final_price, baseline,
       real_saving_pct, nominal_saving_pct, observed_at
FROM latest WHERE verdict = 'GREEN'
ORDER BY real_saving_pct DESC NULLS LAST, link_id ASC
"""

TRAP_ALERTS_SQL = _LATEST_CTE + """
SELECT link_id, product_name, store, url, list_price, promo_price, final_price, baseline,
       real_saving_pct, observed_at
FROM latest WHERE verdict = 'RED'
ORDER BY real_saving_pct ASC NULLS LAST, link_id ASC
"""

TOP_OFFERS_SQL = _LATEST_CTE + """,
offers AS (
  SELECT 'offer' AS kind, CAST(ROW_NUMBER() OVER (
           ORDER BY real_saving_pct DESC NULLS LAST, link_id ASC) AS INTEGER) AS rank,
         link_id, product_name, store, final_price, real_saving_pct
  FROM latest WHERE verdict = 'GREEN'
),
traps AS (
  SELECT 'trap' AS kind, CAST(ROW_NUMBER() OVER (
           ORDER BY real_saving_pct ASC NULLS LAST, link_id ASC) AS INTEGER) AS rank,
         link_id, product_name, store, final_price, real_saving_pct
  FROM latest WHERE verdict = 'RED'
)
SELECT * FROM offers WHERE rank <= 6
UNION ALL
SELECT * FROM traps WHERE rank <= 6
"""
