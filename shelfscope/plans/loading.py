"""Load jobs over a folder of tables: conform, gate, deduplicate, reconcile.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame.  The
``*_SQL`` constants state the same results in plain SQL over tables named
like the Parquet files; tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions import money, promotions, text
from shelfscope.operators import loading as L
from shelfscope.plans.common import tables


def conform_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.conform_prices(tables(spark, data_dir).raw_observations)


def loadable_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.loadable_prices(tables(spark, data_dir).raw_observations)


def dedupe_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.dedupe_batch(tables(spark, data_dir).raw_observations)


def quality_gate(spark: SparkSession, data_dir: str, min_positive: int = 1) -> DataFrame:
    return L.quality_gate(tables(spark, data_dir).raw_observations, min_positive)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.load_reconciliation(tables(spark, data_dir).raw_observations)


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.broken_links(tables(spark, data_dir).raw_observations)


def failures_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.failures_by_store(broken_links(spark, data_dir))


def failure_digest(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return L.failure_digest(broken_links(spark, data_dir), k)


_PRICE_COLUMNS = ("list_price", "promo_price", "unit_price")


def parse_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-null price text of the raw rows, parsed in shelf notation."""
    raw = tables(spark, data_dir).raw_observations
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text"))
                      for c in _PRICE_COLUMNS])
    long = (raw.select("snapshot_ts", "seq", F.inline(pairs))
            .filter(F.col("text").isNotNull()))
    value = money.shelf_price(F.col("text"))
    return long.select("snapshot_ts", "seq", "column_name", "text", value.alias("value"),
                       value.isNull().alias("failed"))


def normalize_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables(spark, data_dir).raw_observations
    return raw.select("snapshot_ts", "seq",
                      promotions.normalize_promotions(F.col("promotions")).alias("promotions"))


def clean_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables(spark, data_dir).raw_observations
    has_name = F.col("name").isNotNull() & (text.trim_space(F.col("name")) != "")
    return raw.filter(has_name).select(
        "snapshot_ts", "seq", "name", text.clean_display_name(F.col("name")).alias("clean_name"))


# --- the same results in SQL -------------------------------------------------

def _plain_sql(col: str) -> str:
    """SQL for a plain decimal price text: rounded half away from zero, else null."""
    t = f"trim({col})"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST(round(TRY_CAST({t} AS DECIMAL(38,18)), 2) AS DECIMAL(12,2)) END")


_CONFORMED = f"""
coerced AS (
  SELECT snapshot_ts, seq, link_id, {_plain_sql('list_price')} AS list_price,
         CASE WHEN {_plain_sql('promo_price')} <> 0 THEN {_plain_sql('promo_price')} END
           AS promo_price
  FROM raw_observations
),
conformed AS (
  SELECT * FROM coerced WHERE link_id IS NOT NULL AND list_price IS NOT NULL
),
loadable AS (SELECT * FROM conformed WHERE list_price > 0),
deduped AS (
  SELECT snapshot_ts, link_id, seq, list_price, promo_price FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY snapshot_ts, link_id ORDER BY seq DESC) AS rn
    FROM loadable) WHERE rn = 1
)"""

CONFORM_PRICES_SQL = f"WITH {_CONFORMED}\nSELECT * FROM conformed"
LOADABLE_PRICES_SQL = f"WITH {_CONFORMED}\nSELECT * FROM loadable"
DEDUPE_BATCH_SQL = f"WITH {_CONFORMED}\nSELECT * FROM deduped"

QUALITY_GATE_SQL = f"""
SELECT snapshot_ts, count(*) AS rows,
       count(*) FILTER (WHERE {_plain_sql('list_price')} > 0) AS positive,
       count(*) FILTER (WHERE {_plain_sql('list_price')} > 0) >= 1 AS passed,
       CASE WHEN count(*) FILTER (WHERE {_plain_sql('list_price')} > 0) >= 1 THEN NULL
            WHEN count(*) = 0 THEN 'empty' ELSE 'too_few_prices' END AS reason
FROM raw_observations GROUP BY snapshot_ts
"""

LOAD_RECONCILIATION_SQL = f"""
WITH {_CONFORMED},
r AS (SELECT snapshot_ts, count(*) AS raw FROM raw_observations GROUP BY 1),
c AS (SELECT snapshot_ts, count(*) AS n FROM conformed GROUP BY 1),
l AS (SELECT snapshot_ts, count(*) AS n FROM loadable GROUP BY 1),
d AS (SELECT snapshot_ts, count(*) AS n FROM deduped GROUP BY 1)
SELECT r.snapshot_ts, r.raw, coalesce(c.n, 0) AS conformed,
       coalesce(c.n, 0) - coalesce(l.n, 0) AS dropped_price,
       coalesce(l.n, 0) - coalesce(d.n, 0) AS dropped_duplicate,
       coalesce(d.n, 0) AS loaded
FROM r LEFT JOIN c USING (snapshot_ts) LEFT JOIN l USING (snapshot_ts)
LEFT JOIN d USING (snapshot_ts)
"""

_BROKEN = f"""
broken AS (
  SELECT snapshot_ts, seq, url, store, name, error_type, list_price
  FROM raw_observations
  WHERE error_type IS NOT NULL OR {_plain_sql('list_price')} IS NULL
     OR {_plain_sql('list_price')} <= 0
)"""

BROKEN_LINKS_SQL = f"WITH {_BROKEN}\nSELECT * FROM broken"

_STORE_KEY = "coalesce(regexp_replace(store, '^\\s+|\\s+$', '', 'g'), '')"

FAILURES_BY_STORE_SQL = f"""
WITH {_BROKEN}
SELECT snapshot_ts, {_STORE_KEY} AS store, count(*) AS failures
FROM broken GROUP BY 1, 2
"""

FAILURE_DIGEST_SQL = f"""
WITH {_BROKEN},
keyed AS (SELECT snapshot_ts, {_STORE_KEY} AS store, seq, url, error_type FROM broken),
ranked AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY snapshot_ts, store
                 ORDER BY seq, url NULLS FIRST, error_type NULLS FIRST) AS INTEGER) AS rank,
         count(*) OVER (PARTITION BY snapshot_ts, store) AS n
  FROM keyed
)
SELECT snapshot_ts, store, rank, seq, url, error_type, n - least(n, 100) AS omitted
FROM ranked WHERE rank <= 100
"""

_SHELF = """
kept AS (SELECT *, regexp_replace(text, '[^0-9,]', '', 'g') AS k FROM long),
parts AS (
  SELECT *, length(k) - length(replace(k, ',', '')) AS commas,
         CASE WHEN regexp_extract(k, '^([0-9]*)', 1) = '' THEN '0'
              ELSE regexp_extract(k, '^([0-9]*)', 1) END AS ip,
         regexp_extract(k, ',([0-9]*)$', 1) AS fp
  FROM kept
),
valued AS (
  SELECT *, CASE WHEN regexp_matches(k, '[0-9]') AND commas <= 1 THEN
    TRY_CAST(round(TRY_CAST(ip || '.' || substr(fp || '000', 1, 3) AS DECIMAL(38,3)), 2)
             AS DECIMAL(12,2)) END AS value
  FROM parts
)"""

PARSE_PRICES_SQL = f"""
WITH long AS (
  SELECT snapshot_ts, seq, 'list_price' AS column_name, list_price AS text FROM raw_observations
  UNION ALL
  SELECT snapshot_ts, seq, 'promo_price', promo_price FROM raw_observations
  UNION ALL
  SELECT snapshot_ts, seq, 'unit_price', unit_price FROM raw_observations
),
{_SHELF}
SELECT snapshot_ts, seq, column_name, text, value, value IS NULL AS failed
FROM valued WHERE text IS NOT NULL
"""
