"""Link-health jobs over a folder of tables: failures, repairs, retries, corrections.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame.  The
``*_SQL`` constants state the same results in plain SQL over tables named
like the Parquet files; tests run them in DuckDB and compare.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators import link_health as H
from shelfscope.operators import loading as L
from shelfscope.operators.corrections import apply_sheets
from shelfscope.plans.common import tables
from shelfscope.session import apply_job_settings, new_output_dir
from shelfscope.sources.reports import FAILURE_REPORT_COLUMNS, read_reports
from shelfscope.sources.snapshots import read_correction_sheets, write_snapshot
from shelfscope.tables import table_path

LOG = logging.getLogger(__name__)
# What corrections change in a link, and its id.
CORRECTED_COLUMNS = ["link_id", "url", "active", "synced_at"]


def repair_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.repair_queue(tables(spark, data_dir).failure_reports)


def suggest_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.suggest_repairs(repair_queue(spark, data_dir))


def failures_for_store(spark: SparkSession, data_dir: str, store: str = "Depósito Sur") -> DataFrame:
    return H.failures_for_store(tables(spark, data_dir).failure_reports, store)


def screen_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.screen_urls(tables(spark, data_dir).links)


def retest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return H.retest_results(t.failure_reports, t.raw_observations)


def active_links(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    t = tables(spark, data_dir)
    return H.active_links(t.links, t.stores, store)


def route_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.route_links(active_links(spark, data_dir))


def retry_links(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return H.retry_links(H.active_links(t.links, t.stores), t.failure_reports)


def apply_link_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return H.apply_link_corrections(t.links, t.corrections).select(*CORRECTED_COLUMNS)


def failing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return H.failing_links(t.raw_observations, t.links)


def import_failure_reports(spark: SparkSession, reports: str, root: str | None = None) -> DataFrame:
    """Read every failure report (CSV) under ``reports``; return its well-formed lines.

    Malformed lines, and all lines of files without a ``url`` column, are written with their
    file, line number, text and reason as ``rejected_lines`` under ``root`` (by default a new
    folder of the work folder), so that someone can mend them.
    """
    apply_job_settings(spark)
    root = (root or new_output_dir(spark, "import_failure_reports")).rstrip("/")
    accepted, rejected = read_reports(spark, reports, FAILURE_REPORT_COLUMNS)
    rejected.write.mode("overwrite").parquet(f"{root}/rejected_lines")
    return accepted.select("file", "line", *FAILURE_REPORT_COLUMNS)


def import_corrections(spark: SparkSession, data_dir: str, sheets: str,
                       root: str | None = None) -> DataFrame:
    """Whole repair job: every correction sheet under ``sheets``, applied to the links in order.

    Returns what each line did (see ``operators.corrections.apply_sheets``).  Writes under
    ``root`` (by default a new folder of the work folder) the report as ``correction_report``
    and the complete next links table as ``links.parquet``, which a later run can start from.
    """
    t = tables(spark, data_dir)
    root = (root or new_output_dir(spark, "import_corrections")).rstrip("/")
    links_next, report = apply_sheets(t.links, read_correction_sheets(spark, sheets))
    links_next.write.mode("overwrite").parquet(table_path(root, "links"))
    report.write.mode("overwrite").parquet(f"{root}/correction_report")
    return spark.read.parquet(f"{root}/correction_report")


def link_health_cycle(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Whole link-health job; returns the next links table.

    1. The newest raw snapshot's failed rows become a failure report,
       written as a CSV snapshot under ``<root>/failure_reports`` (writing
       the same snapshot again replaces it).  Failures per store are written
       to ``<root>/failures_by_store`` and logged.
    2. The newest failure report (the one just written, unless an older
       saved report is newer) becomes the repair queue with search
       suggestions, written under ``<root>/repair_queue``.
    3. The newest correction set is applied to the links; the next links
       version is written under ``<root>/links/snapshot_ts=<correction time>``
       and returned.

    Every output is keyed by the snapshot it came from and overwritten in
    place, so running the cycle again on the same input changes nothing.
    """
    t = tables(spark, data_dir)
    root = (root or new_output_dir(spark, "link_health")).rstrip("/")

    failures = L.broken_links(H.newest_rows(t.raw_observations))
    write_snapshot(failures, f"{root}/failure_reports")
    by_store = L.failures_by_store(failures)
    write_snapshot(by_store, f"{root}/failures_by_store", fmt="parquet")
    for row in spark.read.parquet(f"{root}/failures_by_store").toLocalIterator():
        LOG.info("failures at %s for store %r: %s", row["snapshot_ts"], row["store"],
                 row["failures"])

    report_ts = H.newest_ts(failures)
    saved = t.failure_reports
    if report_ts is not None:
        saved = saved.filter(F.col("snapshot_ts") != F.lit(report_ts)).unionByName(
            failures.select(*saved.columns))
    queue = H.repair_queue(saved)
    queue_ts = H.newest_ts(saved)
    repairs = H.with_suggestions(queue).withColumn("snapshot_ts",
                                                   F.lit(queue_ts).cast("timestamp"))
    write_snapshot(repairs, f"{root}/repair_queue")

    links_next = H.apply_link_corrections(t.links, t.corrections)
    version = H.newest_ts(t.corrections)
    write_snapshot(links_next.withColumn("snapshot_ts", F.lit(version).cast("timestamp")),
                   f"{root}/links", fmt="parquet")
    written = spark.read.parquet(f"{root}/links")
    if version is None:
        written = written.filter(F.col("snapshot_ts").isNull())
    else:
        written = written.filter(F.col("snapshot_ts") == F.lit(version))
    return written.select(*CORRECTED_COLUMNS)


# --- the same results in SQL -------------------------------------------------

_NEWEST_REPORT = "(SELECT max(snapshot_ts) FROM failure_reports)"
_TRIM = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"

REPAIR_QUEUE_SQL = f"""
WITH r AS (
  SELECT url, seq, store, name, coalesce(error_type, 'exception') AS error_type
  FROM failure_reports WHERE snapshot_ts = {_NEWEST_REPORT}
),
k AS (SELECT * FROM r WHERE url IS NOT NULL AND error_type <> 'no_disponible')
SELECT url, seq, store, name, error_type FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY url ORDER BY seq) AS rn FROM k) WHERE rn = 1
"""

_SLUG = ("lower(" + _TRIM.format(
    "regexp_replace(regexp_replace(regexp_extract(regexp_replace("
    + _TRIM.format("url") + ", '/p$', ''), '([^/]*)/*$', 1), '-[0-9]+$', ''), '[_\\-]', ' ', 'g')")
    + ")")

SUGGEST_REPAIRS_SQL = f"""
WITH q AS ({REPAIR_QUEUE_SQL}),
t AS (
  SELECT url, CASE WHEN name IS NOT NULL AND lower({_TRIM.format('name')}) <> ''
                   THEN lower({_TRIM.format('name')}) ELSE {_SLUG} END AS term
  FROM q
),
e AS (SELECT *, replace(url_encode(term), '%2F', '/') AS qt FROM t)
SELECT url, term,
  CASE WHEN contains(lower(url), 'alfamarket') THEN 'Alfa Market'
       WHEN contains(lower(url), 'superrio') THEN 'Súper Río'
       WHEN contains(lower(url), 'delimerc') THEN 'Delimerc'
       WHEN contains(lower(url), 'deposito') THEN 'Depósito Sur'
       ELSE 'Desconocido' END AS store_guess,
  CASE WHEN contains(lower(url), 'alfamarket') THEN 'https://www.alfamarket.example/search?q=' || qt
       WHEN contains(lower(url), 'superrio') THEN 'https://superrio.example/buscar?q=' || qt
       WHEN contains(lower(url), 'delimerc')
         THEN 'https://www.delimerc.example/catalogsearch/?q=' || qt
       WHEN contains(lower(url), 'deposito') THEN 'https://depositosur.example/?s=' || qt
  END AS search_url
FROM e
"""

FAILURES_FOR_STORE_SQL = f"""
SELECT DISTINCT url FROM failure_reports
WHERE snapshot_ts = {_NEWEST_REPORT} AND url IS NOT NULL
  AND (coalesce(contains(lower(store), lower('Depósito Sur')), false)
       OR contains(lower(url), 'depositosur'))
"""

SCREEN_URLS_SQL = f"""
WITH p AS (
  SELECT link_id, list_filter(list_transform(string_split(url, ','),
                                             lambda x: {_TRIM.format('x')}), lambda x: x <> '') AS parts
  FROM links
)
SELECT link_id, CAST(i AS INTEGER) AS position, parts[i] AS url,
       regexp_matches(parts[i], '^https?://') AS valid
FROM p, range(1, len(parts) + 1) r(i)
"""

RETEST_RESULTS_SQL = f"""
WITH f AS (
  SELECT DISTINCT url FROM failure_reports
  WHERE snapshot_ts = {_NEWEST_REPORT} AND url IS NOT NULL AND url <> ''
),
v AS (
  SELECT * FROM (
    SELECT r.*, ROW_NUMBER() OVER (PARTITION BY r.url ORDER BY r.snapshot_ts DESC, r.seq DESC) rn
    FROM raw_observations r JOIN f ON r.url = f.url
    WHERE r.snapshot_ts > {_NEWEST_REPORT}) WHERE rn = 1
),
j AS (SELECT f.url, v.* EXCLUDE (url, rn), v.url IS NOT NULL AS hit FROM f LEFT JOIN v ON f.url = v.url)
SELECT url,
  hit AND error_type IS NULL AND coalesce({_TRIM.format('name')} <> '', false) AS success,
  error_type,
  coalesce(CASE WHEN regexp_full_match(trim(list_price), '[+-]?[0-9]+(\\.[0-9]+)?')
    THEN TRY_CAST(round(TRY_CAST(trim(list_price) AS DECIMAL(38,18)), 2) AS DECIMAL(12,2)) END,
    0) AS list_price,
  coalesce(CASE WHEN regexp_full_match(trim(promo_price), '[+-]?[0-9]+(\\.[0-9]+)?')
    THEN TRY_CAST(round(TRY_CAST(trim(promo_price) AS DECIMAL(38,18)), 2) AS DECIMAL(12,2)) END,
    0) AS promo_price,
  name
FROM j
"""

_ACTIVE = """
active AS (
  SELECT l.link_id, l.url, l.store_id, s.store
  FROM links l JOIN stores s ON l.store_id = s.store_id WHERE l.active
)"""

ACTIVE_LINKS_SQL = f"WITH {_ACTIVE}\nSELECT * FROM active"

ROUTE_LINKS_SQL = f"""
WITH {_ACTIVE}
SELECT link_id, store,
  CASE WHEN store IN ('Alfa Market', 'Súper Río', 'Delimerc', 'Depósito Sur') THEN store END
    AS profile,
  store IN ('Alfa Market', 'Súper Río', 'Delimerc', 'Depósito Sur') AS routed
FROM active
"""

RETRY_LINKS_SQL = f"""
WITH {_ACTIVE},
usable AS (SELECT * FROM failure_reports WHERE url IS NOT NULL AND url <> ''),
newest AS (SELECT DISTINCT url FROM usable
           WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM usable))
SELECT link_id, url, store FROM active
WHERE url IN (SELECT url FROM newest) OR NOT EXISTS (SELECT 1 FROM usable)
"""

APPLY_LINK_CORRECTIONS_SQL = f"""
WITH RECURSIVE
latest AS (SELECT max(snapshot_ts) AS ts FROM corrections),
rules AS (
  SELECT seq, {_TRIM.format('old_url')} AS o, {_TRIM.format('new_url')} AS n,
         upper({_TRIM.format('new_url')}) = 'NO' AS retire
  FROM corrections
  WHERE snapshot_ts = (SELECT ts FROM latest)
    AND old_url IS NOT NULL AND new_url IS NOT NULL
    AND {_TRIM.format('old_url')} <> '' AND {_TRIM.format('new_url')} <> ''
),
succ AS (
  SELECT a.seq AS i, min(b.seq) AS j FROM rules a JOIN rules b ON b.o = a.n AND b.seq > a.seq
  WHERE NOT a.retire GROUP BY a.seq
),
start AS (SELECT o, min(seq) AS s FROM rules GROUP BY o),
walk(link_id, cur) AS (
  SELECT l.link_id, st.s FROM links l JOIN start st ON st.o = l.url
  UNION ALL
  SELECT w.link_id, succ.j FROM walk w JOIN succ ON succ.i = w.cur
),
fin AS (SELECT link_id, max(cur) AS last FROM walk GROUP BY link_id)
SELECT l.link_id,
  CASE WHEN f.last IS NULL THEN l.url WHEN r.retire THEN 'BAJA_' || l.link_id ELSE r.n END AS url,
  CASE WHEN f.last IS NULL THEN l.active ELSE NOT r.retire END AS active,
  CASE WHEN f.last IS NULL THEN l.synced_at ELSE (SELECT ts FROM latest) END AS synced_at
FROM links l LEFT JOIN fin f USING (link_id) LEFT JOIN rules r ON r.seq = f.last
"""

# The cycle returns the links as the newest correction set leaves them.
LINK_HEALTH_CYCLE_SQL = APPLY_LINK_CORRECTIONS_SQL

FAILING_LINKS_SQL = """
WITH visits AS (
  SELECT DISTINCT r.link_id, l.url, snapshot_ts, seq, error_type,
    error_type IS NOT NULL
      OR coalesce(CASE WHEN regexp_full_match(trim(list_price), '[+-]?[0-9]+(\\.[0-9]+)?')
                       THEN TRY_CAST(round(TRY_CAST(trim(list_price) AS DECIMAL(38,18)), 2) AS DECIMAL(12,2)) END, 0) <= 0
      AS failed
  FROM raw_observations r JOIN links l USING (link_id) WHERE l.active
),
marked AS (
  SELECT *, max(CASE WHEN NOT failed THEN (snapshot_ts, seq) END) OVER (PARTITION BY link_id) AS success FROM visits
)
SELECT link_id, url, count(*) AS failures, min(snapshot_ts) AS failing_since,
       any_value(struct_extract(success, 1)) AS last_success,
       arg_max_null(error_type, (snapshot_ts, seq)) AS last_error_type
FROM marked WHERE success IS NULL OR (snapshot_ts, seq) > success GROUP BY link_id, url
"""
