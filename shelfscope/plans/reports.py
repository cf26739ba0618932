"""Report jobs over a folder of tables: coverage, search, baskets, snapshots, work lists.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame.  The
``*_SQL`` constants state the same results in plain SQL over tables named
like the Parquet files; tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators import audit as A
from shelfscope.operators import catalog as C
from shelfscope.operators import link_health as H
from shelfscope.operators import reports as R
from shelfscope.plans.audit import _HISTORY_CTE, _scored
from shelfscope.plans.catalog import _name_sql
from shelfscope.plans.common import tables
from shelfscope.session import new_output_dir

SNAPSHOT_TABLES = {"raw": "raw_observations", "failures": "failure_reports",
                   "corrections": "corrections"}
DEFAULT_QUERY = "leche"
DEFAULT_BASKET_CATEGORY = 3


def links_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return R.links_per_store(t.links, t.stores)


def coverage_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.coverage_matrix(C.ingest_link_sheets(tables(spark, data_dir).workbook_rows))


def coverage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.coverage_alerts(coverage_matrix(spark, data_dir))


def master_product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.master_product_stats(C.ingest_link_sheets(tables(spark, data_dir).workbook_rows))


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four coverage reports as one snapshot folder; return the alerts."""
    out = new_output_dir(spark, "coverage_report")
    links_per_store(spark, data_dir).write.parquet(f"{out}/links_per_store")
    matrix = coverage_matrix(spark, data_dir)
    matrix.write.parquet(f"{out}/coverage_matrix")
    written = spark.read.parquet(f"{out}/coverage_matrix")
    R.coverage_alerts(written).write.parquet(f"{out}/coverage_alerts")
    master_product_stats(spark, data_dir).write.parquet(f"{out}/master_product_stats")
    return spark.read.parquet(f"{out}/coverage_alerts")


def search_products(spark: SparkSession, data_dir: str, q: str = DEFAULT_QUERY) -> DataFrame:
    t = tables(spark, data_dir)
    latest = A.latest_per_link(A.audit(t.prices, t.links, t.products, t.stores))
    return R.search_products(latest, q)


def basket_names(spark: SparkSession, data_dir: str, names=None) -> DataFrame:
    """Requested names as a one-column frame (default: names of category 3)."""
    t = tables(spark, data_dir)
    if names is None:
        frame = (t.products.filter(F.col("category_id") == DEFAULT_BASKET_CATEGORY)
                 .select("product_name"))
    else:
        if not names:
            raise ValueError("a basket needs at least one product name")
        frame = spark.createDataFrame([(n,) for n in names], "product_name string")
    return frame.filter(F.col("product_name").isNotNull()).distinct()


def _basket(spark: SparkSession, data_dir: str, names=None) -> tuple[DataFrame, DataFrame]:
    """Basket items and the requested names.

    The baseline window is per product and every row of a product carries
    the same name, so restricting products to the basket names before the
    audit keeps each product's history whole while skipping all others.
    """
    t = tables(spark, data_dir)
    wanted = basket_names(spark, data_dir, names)
    products = t.products.join(wanted, "product_name", "left_semi")
    audit_rows = A.audit(t.prices, t.links, products, t.stores)
    return R.basket_items(audit_rows), wanted


def basket_items(spark: SparkSession, data_dir: str, names=None) -> DataFrame:
    return _basket(spark, data_dir, names)[0]


def basket_totals(spark: SparkSession, data_dir: str, names=None) -> DataFrame:
    items, wanted = _basket(spark, data_dir, names)
    return R.basket_totals(items, wanted.count())


def basket_breakdown(spark: SparkSession, data_dir: str, names=None) -> DataFrame:
    return R.basket_breakdown(_basket(spark, data_dir, names)[0])


def product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    products = tables(spark, data_dir).products
    return (products.filter(F.col("product_name").isNotNull()).select("product_name")
            .distinct().orderBy("product_name"))


def latest_snapshot(spark: SparkSession, data_dir: str, kind: str = "failures") -> DataFrame:
    t = tables(spark, data_dir)
    return R.latest_snapshot(getattr(t, SNAPSHOT_TABLES[kind]), kind)


def snapshot_retention(spark: SparkSession, data_dir: str, keep: int = 21) -> DataFrame:
    t = tables(spark, data_dir)
    return R.snapshot_retention({k: getattr(t, v) for k, v in SNAPSHOT_TABLES.items()}, keep)


def calendar_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.calendar_baseline(tables(spark, data_dir).prices)


def sample_links(spark: SparkSession, data_dir: str, n: int = 50, seed: int = 7) -> DataFrame:
    t = tables(spark, data_dir)
    return R.sample_links(H.active_links(t.links, t.stores), n, seed)


def fetch_batches(spark: SparkSession, data_dir: str, size: int = 50) -> DataFrame:
    t = tables(spark, data_dir)
    return R.fetch_batches(H.active_links(t.links, t.stores), size)


# --- the same results in SQL -------------------------------------------------

LINKS_PER_STORE_SQL = """
SELECT s.store, count(*) AS links FROM links l JOIN stores s ON l.store_id = s.store_id
GROUP BY s.store ORDER BY links DESC, s.store ASC
"""

_TRIM = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"

_MATRIX = f"""
ing AS (
  SELECT {_TRIM.format('label')} AS category, {_TRIM.format('sheet')} AS store FROM workbook_rows
  WHERE sheet NOT IN ('Supermercados', 'Categorias') AND label IS NOT NULL AND url IS NOT NULL
),
grid AS (SELECT c.category, s.store FROM (SELECT DISTINCT category FROM ing) c,
                                         (SELECT DISTINCT store FROM ing) s),
matrix AS (
  SELECT g.category, g.store, count(i.store) AS links
  FROM grid g LEFT JOIN ing i ON g.category = i.category AND g.store = i.store
  GROUP BY g.category, g.store
)"""

COVERAGE_MATRIX_SQL = f"WITH {_MATRIX}\nSELECT * FROM matrix"

COVERAGE_ALERTS_SQL = f"""
WITH {_MATRIX}
SELECT category, store, links, CASE WHEN links = 0 THEN 'missing' ELSE 'low' END AS alert
FROM matrix WHERE links < 2
"""

MASTER_PRODUCT_STATS_SQL = f"""
WITH n AS (
  SELECT {_name_sql('url')} AS name FROM workbook_rows
  WHERE sheet NOT IN ('Supermercados', 'Categorias') AND label IS NOT NULL AND url IS NOT NULL
)
SELECT count(*) AS total_links, count(DISTINCT name) AS distinct_names,
       CASE WHEN count(DISTINCT name) > 0 THEN count(*) / count(DISTINCT name) END
         AS links_per_name
FROM n
"""

_LATEST = f"""
{_HISTORY_CTE},
{_scored('hist')},
latest AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY link_id
                                 ORDER BY observed_at DESC NULLS LAST, price_id DESC) AS rn
    FROM scored) WHERE rn = 1
)"""

SEARCH_PRODUCTS_SQL = f"""
WITH {_LATEST}
SELECT link_id, product_name, store, url, coalesce(promo_price, list_price) AS effective_price,
       list_price, verdict, observed_at
FROM latest
WHERE lower(product_name) LIKE '%leche%' OR lower(url) LIKE '%leche%'
ORDER BY effective_price ASC NULLS LAST, link_id ASC
"""

_BASKET = f"""
{_HISTORY_CTE},
{_scored('hist')},
names AS (SELECT DISTINCT product_name FROM products
          WHERE category_id = 3 AND product_name IS NOT NULL),
items AS (
  SELECT store, product_name, link_id, price_id,
         coalesce(promo_price, list_price) AS effective_price, verdict
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY store, product_name
                                     ORDER BY observed_at DESC, price_id DESC) AS rn
        FROM scored WHERE product_name IN (SELECT product_name FROM names)) WHERE rn = 1
)"""

BASKET_ITEMS_SQL = f"WITH {_BASKET}\nSELECT * FROM items"

BASKET_TOTALS_SQL = f"""
WITH {_BASKET}
SELECT store, CAST(sum(effective_price) AS DECIMAL(22,2)) AS total, count(*) AS items_found,
       (SELECT count(*) FROM names) AS items_requested,
       count(*) = (SELECT count(*) FROM names) AS is_complete
FROM items GROUP BY store ORDER BY total ASC NULLS LAST, store ASC
"""

BASKET_BREAKDOWN_SQL = f"""
WITH {_BASKET}
SELECT store, map_from_entries(list(struct_pack(k := product_name,
         v := struct_pack(effective_price := effective_price, verdict := verdict)))) AS items
FROM items GROUP BY store
"""

PRODUCT_NAMES_SQL = """
SELECT DISTINCT product_name FROM products WHERE product_name IS NOT NULL
ORDER BY product_name
"""

LATEST_SNAPSHOT_SQL = """
SELECT 'failures' AS kind, snapshot_ts, seq FROM failure_reports
WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM failure_reports)
"""

SNAPSHOT_RETENTION_SQL = """
WITH c AS (
  SELECT 'raw' AS kind, snapshot_ts, count(*) AS rows FROM raw_observations GROUP BY 2
  UNION ALL SELECT 'failures', snapshot_ts, count(*) FROM failure_reports GROUP BY 2
  UNION ALL SELECT 'corrections', snapshot_ts, count(*) FROM corrections GROUP BY 2
),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY kind ORDER BY snapshot_ts DESC) AS INTEGER)
               AS rank FROM c)
SELECT kind, snapshot_ts, rank, rows, rank > 21 AS expired FROM r
"""

CALENDAR_BASELINE_SQL = """
WITH d AS (
  SELECT link_id, CAST(observed_at AS DATE) AS day, CAST(avg(list_price) AS DOUBLE) AS day_list
  FROM prices WHERE link_id IS NOT NULL GROUP BY 1, 2
)
SELECT a.link_id, a.day, a.day_list, avg(b.day_list) AS baseline_21d,
       CAST(count(b.day_list) AS INTEGER) AS days_with_data
FROM d a LEFT JOIN d b ON a.link_id = b.link_id
  AND b.day BETWEEN a.day - INTERVAL 21 DAY AND a.day - INTERVAL 1 DAY
GROUP BY a.link_id, a.day, a.day_list
"""
