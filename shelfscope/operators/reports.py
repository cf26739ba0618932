"""Reports over the catalog and the audit: coverage, search, baskets, snapshots, work lists.

Coverage reports count workbook links per store and category.  Shopper
reports (search, baskets) read the newest audited price of each link.
Snapshot reports look at the landed batches of each kind.  Work lists
(samples and fetch batches) hand active links to an outside fetcher.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.text import product_name_from_url, trim_space
from shelfscope.operators.ids import assign_ids
from shelfscope.session import cut_lineage

MIN_QUERY_CHARS = 2


# --- catalog coverage ----------------------------------------------------------

def links_per_store(links: DataFrame, stores: DataFrame) -> DataFrame:
    """Link count per store (active or not), most links first."""
    return (links.join(stores.select("store_id", "store"), "store_id")
            .groupBy("store").agg(F.count(F.lit(1)).alias("links"))
            .orderBy(F.col("links").desc(), F.col("store").asc()))


def coverage_matrix(sheet_links: DataFrame) -> DataFrame:
    """Links per (category label, store sheet), zero where a pair has none.

    Rows are counted per pair first; the grid of all pairs, which is the size of the
    result, is made from the distinct labels and sheets of those counts.
    """
    rows = sheet_links.select(trim_space(F.col("label")).alias("category"),
                              trim_space(F.col("sheet")).alias("store"))
    counts = cut_lineage(rows.groupBy("category", "store").agg(F.count(F.lit(1)).alias("links")))
    grid = counts.select("category").distinct().crossJoin(counts.select("store").distinct())
    return (grid.join(counts, ["category", "store"], "left")
            .select("category", "store", F.coalesce("links", F.lit(0)).alias("links")))


def coverage_alerts(matrix: DataFrame) -> DataFrame:
    """Matrix cells with fewer than two links: 'missing' at 0, else 'low'."""
    return (matrix.filter(F.col("links") < 2)
            .withColumn("alert", F.when(F.col("links") == 0, F.lit("missing"))
                        .otherwise(F.lit("low"))))


def master_product_stats(sheet_links: DataFrame) -> DataFrame:
    """Total sheet links, distinct URL-derived names and links per name (one row)."""
    named = sheet_links.select(product_name_from_url(F.col("url")).alias("name"))
    per_name = named.groupBy("name").agg(F.count(F.lit(1)).alias("_n"))
    out = per_name.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_links"),
                       F.count(F.lit(1)).alias("distinct_names"))
    return out.withColumn(
        "links_per_name", F.when(F.col("distinct_names") > 0,
                                 F.col("total_links") / F.col("distinct_names")))


# --- shopper reports ---------------------------------------------------------------

def effective_price() -> Column:
    return F.coalesce(F.col("promo_price"), F.col("list_price"))


def like_pattern(q: str) -> str:
    """Contains-pattern for a search term: its % and _ stay wildcards, backslash is literal."""
    term = q.strip()
    if len(term) < MIN_QUERY_CHARS:
        raise ValueError(f"search term needs at least {MIN_QUERY_CHARS} characters")
    return "%" + term.lower().replace("\\", "\\\\") + "%"


def search_products(latest: DataFrame, q: str) -> DataFrame:
    """Newest price of every link whose name or URL contains ``q``, cheapest first."""
    pattern = like_pattern(q)
    hit = (F.coalesce(F.lower(F.col("product_name")).like(pattern), F.lit(False))
           | F.coalesce(F.lower(F.col("url")).like(pattern), F.lit(False)))
    return (latest.filter(hit)
            .select("link_id", "product_name", "store", "url",
                    effective_price().alias("effective_price"), "list_price", "verdict",
                    "observed_at")
            .orderBy(F.col("effective_price").asc_nulls_last(), F.col("link_id").asc()))


def basket_items(audit_rows: DataFrame) -> DataFrame:
    """Newest audited row per (store, product name) among the given audit rows."""
    newest = F.max_by(F.struct("link_id", "price_id", effective_price().alias("effective_price"),
                               "verdict"),
                      F.struct("observed_at", "price_id"))
    return (audit_rows.groupBy("store", "product_name").agg(newest.alias("_r"))
            .select("store", "product_name", "_r.link_id", "_r.price_id",
                    "_r.effective_price", "_r.verdict"))


def basket_totals(items: DataFrame, requested: int) -> DataFrame:
    """Basket cost per store with how many of the ``requested`` names it has."""
    return (items.groupBy("store")
            .agg(F.sum(F.col("effective_price").cast("decimal(22,2)"))
                 .cast("decimal(22,2)").alias("total"),
                 F.count(F.lit(1)).alias("items_found"))
            .select("store", "total", "items_found",
                    F.lit(requested).cast("long").alias("items_requested"),
                    (F.col("items_found") == F.lit(requested)).alias("is_complete"))
            .orderBy(F.col("total").asc_nulls_last(), F.col("store").asc()))


def basket_breakdown(items: DataFrame) -> DataFrame:
    """Per store, a map from product name to (effective price, verdict)."""
    entry = F.struct(F.col("product_name").alias("key"),
                     F.struct("effective_price", "verdict").alias("value"))
    return (items.groupBy("store")
            .agg(F.map_from_entries(F.collect_list(entry)).alias("items")))


# --- snapshots -------------------------------------------------------------------

def latest_snapshot(df: DataFrame, kind: str) -> DataFrame:
    """All rows of the newest snapshot of one table, tagged with its kind."""
    newest = df.agg(F.max("snapshot_ts")).first()[0]
    return (df.filter(F.col("snapshot_ts") == F.lit(newest))
            .select(F.lit(kind).alias("kind"), "snapshot_ts", "seq"))


def snapshot_retention(frames: dict[str, DataFrame], keep: int = 21) -> DataFrame:
    """Rank snapshots per kind, newest first; all but the newest ``keep`` are expired."""
    counts = None
    for kind, df in frames.items():
        c = df.groupBy("snapshot_ts").agg(F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(kind).alias("kind"), "snapshot_ts", "rows")
        counts = c if counts is None else counts.unionByName(c)
    w = Window.partitionBy("kind").orderBy(F.col("snapshot_ts").desc())
    return (counts.withColumn("rank", F.dense_rank().over(w).cast("int"))
            .select("kind", "snapshot_ts", "rank", "rows",
                    (F.col("rank") > keep).alias("expired")))


# --- price series ----------------------------------------------------------------

def calendar_baseline(prices: DataFrame, days: int = 21) -> DataFrame:
    """Per link and UTC day: mean list price and its mean over the previous ``days`` days.

    Rows are first reduced to one per (link, day) with a partial aggregate;
    the calendar window then sees at most one row per day of a link.
    """
    daily = (prices.filter(F.col("link_id").isNotNull())
             .groupBy("link_id", F.to_date("observed_at").alias("day"))
             .agg(F.avg("list_price").cast("double").alias("day_list")))
    w = (Window.partitionBy("link_id").orderBy(F.unix_date(F.col("day")))
         .rangeBetween(-days, -1))
    dated = F.col("day").isNotNull()
    return daily.select(
        "link_id", "day", "day_list",
        F.when(dated, F.avg("day_list").over(w)).alias("baseline_21d"),
        F.when(dated, F.count("day_list").over(w)).otherwise(F.lit(0)).cast("int")
        .alias("days_with_data"))


# --- work lists for the fetcher ------------------------------------------------------

def _draw_order(seed: int) -> list[Column]:
    return [F.xxhash64(F.col("link_id"), F.lit(seed)), F.col("link_id")]


def sample_links(active: DataFrame, n: int = 50, seed: int = 7) -> DataFrame:
    """Exactly ``n`` distinct active links by a seeded order; all when n is out of range.

    The order is a hash of the link id and the seed, so the draw does not
    depend on partitioning; ``orderBy().limit(n)`` keeps only ``n`` rows per
    task before the final merge.
    """
    rows = active.select("link_id", "url", "store")
    if n <= 0:
        return rows
    return rows.orderBy(*_draw_order(seed)).limit(n)


def fetch_batches(active: DataFrame, size: int = 50, seed: int = 7) -> DataFrame:
    """Number every active link into batches of ``size``, stores mixed by a hash order.

    Links get a dense rank in the hash order (distributed numbering), and
    rank ``r`` goes to batch ``(r - 1) div size + 1``; only the last batch can
    be short.
    """
    ranked = assign_ids(active.select("link_id", "store", "url")
                        .withColumn("_h", F.xxhash64(F.col("link_id"), F.lit(seed))),
                        ["_h", "link_id"], 0, "_rank")
    return ranked.select("link_id", "store", "url",
                         ((F.col("_rank") - 1).cast("long") / size).cast("long").alias("_b")) \
        .select("link_id", "store", "url", (F.col("_b") + 1).alias("batch"))
