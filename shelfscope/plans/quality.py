"""Price quality jobs: misread and repeated prices go, the rest is the next price table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators.quality import replayed_runs, suspect_prices
from shelfscope.plans.common import tables
from shelfscope.session import new_output_dir
from shelfscope.tables import table_path


def quarantine_prices(spark: SparkSession, data_dir: str, factor: int = 10, root: str | None = None) -> DataFrame:
    """Set aside prices that are ``factor`` times off their link's usual price.

    Writes under ``root`` (by default a new folder of the work folder) the suspect rows with
    all their columns as ``quarantine`` and the others as ``prices.parquet``.
    """
    prices = tables(spark, data_dir).prices
    root = (root or new_output_dir(spark, "quarantine_prices")).rstrip("/")
    suspect_prices(prices, factor).write.mode("overwrite").parquet(f"{root}/quarantine")
    suspects = spark.read.parquet(f"{root}/quarantine")
    prices.join(suspects.select("price_id"), "price_id", "left_anti").write.mode("overwrite").parquet(
        table_path(root, "prices"))
    return suspects.select("price_id", "link_id", "list_price", "typical_price", "ratio")


def remove_replays(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Remove the prices of backups that were loaded a second time on the same day.

    Writes under ``root`` (by default a new folder of the work folder) which run replays which
    as ``replays``, the removed prices as ``repeated`` and the others as ``prices.parquet``.
    Returns the removed ones.
    """
    prices = tables(spark, data_dir).prices
    root = (root or new_output_dir(spark, "remove_replays")).rstrip("/")
    replays, repeated = replayed_runs(prices)
    replays.write.mode("overwrite").parquet(f"{root}/replays")
    repeated.write.mode("overwrite").parquet(f"{root}/repeated")
    removed = spark.read.parquet(f"{root}/repeated")
    prices.join(removed.select("price_id"), "price_id", "left_anti").write.mode("overwrite").parquet(
        table_path(root, "prices"))
    return removed


REMOVE_REPLAYS_SQL = """
WITH k AS (
  SELECT price_id, link_id, run_id, (link_id, list_price, coalesce(promo_price, -1), coalesce(CAST(observed_at AS DATE), DATE '0001-01-01')) AS row
  FROM prices WHERE run_id IS NOT NULL AND link_id IS NOT NULL
),
held AS (SELECT DISTINCT run_id, row FROM k),
sizes AS (SELECT run_id, count(*) AS size FROM held GROUP BY run_id),
replays AS (
  SELECT b.run_id, a.run_id AS replayed FROM held a JOIN held b ON a.row = b.row AND a.run_id < b.run_id
  JOIN sizes s ON s.run_id = a.run_id GROUP BY b.run_id, a.run_id, s.size HAVING count(*) = s.size
)
SELECT k.price_id, k.link_id, k.run_id, min(r.replayed) AS replayed_run_id
FROM k JOIN replays r ON r.run_id = k.run_id JOIN held a ON a.run_id = r.replayed AND a.row = k.row GROUP BY ALL
"""

QUARANTINE_PRICES_SQL = """
WITH placed AS (
  SELECT link_id, list_price, count(*) OVER (PARTITION BY link_id) AS n,
         row_number() OVER (PARTITION BY link_id ORDER BY list_price) AS place
  FROM prices WHERE link_id IS NOT NULL
),
typical AS (
  SELECT link_id, min(list_price) + max(list_price) AS twice FROM placed
  WHERE n >= 3 AND place IN ((n + 1) // 2, n // 2 + 1) GROUP BY link_id
)
SELECT price_id, link_id, list_price, CAST(twice AS DOUBLE) / 2 AS typical_price,
       CAST(list_price AS DOUBLE) / (CAST(twice AS DOUBLE) / 2) AS ratio
FROM prices JOIN typical USING (link_id)
WHERE twice > 0 AND (2 * list_price >= 10 * twice OR 20 * list_price <= twice)
"""
