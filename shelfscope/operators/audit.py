"""The price audit: history, trailing baseline, verdicts, savings, latest rows.

Every price observation is compared with the mean final price of the
previous ``window_rows`` observations of the same master product, pooled over
all stores and ordered by ``observed_at`` then ``price_id``.  The verdict is

* RED (trap): the list price is more than 15% above the baseline and a promo
  price is present;
* GREEN (real discount): the final price is more than 10% below the baseline;
* YELLOW otherwise.

A first observation is its own baseline.  All threshold tests are exact
decimal comparisons on the window's sum ``s`` and count ``n``
(``list * n * 100 > s * 115``), never on a rounded mean.

The baseline must see the whole history: filtering by store, link or date
before the window would change it, so filters belong after :func:`audit`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.operators.trailing import trailing_sum_count
from shelfscope.session import checked_broadcast

RED, GREEN, YELLOW = "RED", "GREEN", "YELLOW"
VERDICT_LABELS = {
    RED: "trap: list price inflated above its baseline",
    GREEN: "real discount below its baseline",
    YELLOW: "ordinary price",
}
# Small dimension tables are broadcast only below this many rows.
DIMENSION_BROADCAST_ROWS = 100_000


def final_price(list_price, promo_price):
    """Lower of list and promo; a null promo leaves the list price."""
    return F.least(list_price, promo_price)


def effective_price(list_price, promo_price):
    """What the shopper pays: the promo when present, else the list price."""
    return F.coalesce(promo_price, list_price)


def final_prices(prices: DataFrame) -> DataFrame:
    """Recompute final and effective price from list and promo price."""
    return prices.select(
        "price_id", "list_price", "promo_price",
        final_price(F.col("list_price"), F.col("promo_price")).alias("final"),
        effective_price(F.col("list_price"), F.col("promo_price")).alias("effective"))


def price_history(prices: DataFrame, links: DataFrame, products: DataFrame,
                  stores: DataFrame) -> DataFrame:
    """Join prices to links, products and stores (inner joins; inactive links stay).

    Links get their product and store first, so prices are dealt out by link only and those of
    a product with very many links never meet in one task.
    """
    p = prices.select("price_id", "link_id", "run_id", "list_price", "promo_price",
                      "final_price", "observed_at")
    lk = links.select("link_id", "product_id", "store_id", "url", "active")
    pr = products.select("product_id", "product_name", "category_id")
    st = checked_broadcast(stores.select("store_id", "store"), DIMENSION_BROADCAST_ROWS)
    placed = lk.join(pr, "product_id").join(st, "store_id")
    return (p.join(placed, "link_id")
            .select("price_id", "link_id", "run_id", "product_id", "product_name",
                    "category_id", "store_id", "store", "url", "active", "list_price",
                    "promo_price", "final_price", "observed_at"))


def with_baseline(history: DataFrame, window_rows: int = 21, **skew) -> DataFrame:
    """Add ``hist_sum``, ``history_count`` and ``baseline`` (double) per row."""
    out = trailing_sum_count(history, "product_id", "observed_at", "price_id", "final_price",
                             frame=window_rows, sum_col="hist_sum",
                             count_col="history_count", **skew)
    return out.withColumn(
        "baseline", F.when(F.col("history_count") > 0,
                           F.col("hist_sum").cast("double") / F.col("history_count")))


def _effective_sum_count():
    """(s, n): the window's sum and count, or (final, 1) for a first observation."""
    first = F.col("history_count") == 0
    s = F.when(first, F.col("final_price").cast("decimal(22,2)")).otherwise(F.col("hist_sum"))
    n = F.when(first, F.lit(1)).otherwise(F.col("history_count"))
    return s, n


def with_verdict(df: DataFrame, trap_pct: int = 115, discount_pct: int = 90,
                 require_markdown: bool = False) -> DataFrame:
    """Add ``verdict`` from exact decimal comparisons against the baseline."""
    s, n = _effective_sum_count()
    promo_present = F.col("promo_price").isNotNull()
    if require_markdown:
        promo_present = promo_present & (F.col("promo_price") < F.col("list_price"))
    red = promo_present & (F.col("list_price") * n * 100 > s * trap_pct)
    green = F.col("final_price") * n * 100 < s * discount_pct
    return df.withColumn("verdict", F.when(red, F.lit(RED))
                         .when(green, F.lit(GREEN)).otherwise(F.lit(YELLOW)))


def with_savings(df: DataFrame) -> DataFrame:
    """Real saving vs the baseline and nominal saving vs the list price, in %."""
    s, n = _effective_sum_count()
    real = F.when(s != 0, (s - F.col("final_price") * n).cast("double") / s.cast("double") * 100)
    lp = F.col("list_price")
    nominal = F.when(lp != 0, (lp - F.col("final_price")).cast("double") / lp.cast("double") * 100)
    return df.withColumn("real_saving_pct", real).withColumn("nominal_saving_pct", nominal)


AUDIT_COLUMNS = ["price_id", "link_id", "product_id", "product_name", "store", "url",
                 "list_price", "promo_price", "final_price", "observed_at", "baseline",
                 "history_count", "verdict", "real_saving_pct", "nominal_saving_pct"]


def audit(prices: DataFrame, links: DataFrame, products: DataFrame, stores: DataFrame,
          window_rows: int = 21, trap_pct: int = 115, discount_pct: int = 90,
          require_markdown: bool = False, extra_columns: tuple = (), **skew) -> DataFrame:
    """The audit table: one row per joined price with baseline, verdict and savings."""
    hist = price_history(prices, links, products, stores)
    # How many prices a product has follows from prices and links alone.
    skew.setdefault("sizes", prices.select("link_id", "observed_at").join(
        links.select("link_id", "product_id"), "link_id").where(F.col("product_id").isNotNull()))
    out = with_savings(with_verdict(with_baseline(hist, window_rows, **skew), trap_pct,
                                    discount_pct, require_markdown))
    return out.select(*AUDIT_COLUMNS, *extra_columns)


def baseline_only(prices: DataFrame, links: DataFrame, window_rows: int = 21,
                  **skew) -> DataFrame:
    """Baseline inputs per price from prices and links alone (no name or store join)."""
    hist = (prices.select("price_id", "link_id", "list_price", "promo_price", "final_price",
                          "observed_at")
            .join(links.select("link_id", "product_id").filter(F.col("product_id").isNotNull()),
                  "link_id"))
    return with_baseline(hist, window_rows, **skew)


LATEST_COLUMNS = ["link_id", "price_id", "product_name", "store", "url", "list_price",
                  "promo_price", "final_price", "observed_at", "baseline", "history_count",
                  "verdict", "real_saving_pct", "nominal_saving_pct"]


def latest_per_link(audit_rows: DataFrame, columns=None) -> DataFrame:
    """Newest audit row per link (greatest observed_at, then price_id).

    An aggregate with ``max_by`` rather than a ranking window: it combines
    partially before the shuffle, so a link with very many rows stays cheap.
    """
    columns = list(columns or LATEST_COLUMNS)
    payload = [c for c in columns if c != "link_id"]
    newest = F.max_by(F.struct(*payload),
                      F.struct(F.col("observed_at"), F.col("price_id")))
    return (audit_rows.groupBy("link_id").agg(newest.alias("_row"))
            .select("link_id", *[F.col("_row." + c).alias(c) for c in payload])
            .select(*columns))


OFFER_COLUMNS = ["link_id", "product_name", "store", "url", "list_price", "promo_price",
                 "final_price", "baseline", "real_saving_pct", "nominal_saving_pct",
                 "observed_at"]
TRAP_COLUMNS = ["link_id", "product_name", "store", "url", "list_price", "promo_price",
                "final_price", "baseline", "real_saving_pct", "observed_at"]


def real_offers(latest: DataFrame) -> DataFrame:
    """Links whose newest row is GREEN, largest real saving first."""
    return (latest.filter(F.col("verdict") == GREEN)
            .orderBy(F.col("real_saving_pct").desc_nulls_last(), F.col("link_id").asc())
            .select(*OFFER_COLUMNS))


def trap_alerts(latest: DataFrame) -> DataFrame:
    """Links whose newest row is RED, smallest real saving first."""
    return (latest.filter(F.col("verdict") == RED)
            .orderBy(F.col("real_saving_pct").asc_nulls_last(), F.col("link_id").asc())
            .select(*TRAP_COLUMNS))


def top_offers(latest: DataFrame, k_offers: int = 6, k_traps: int = 6) -> DataFrame:
    """First offers and first traps with their 1-based rank (a top-k report).

    One pass over the latest rows: offers and traps are ranked in one window
    partitioned by kind, and the rank filter is planned as a window group
    limit, so each task keeps at most k rows per kind before the shuffle.
    """
    cols = ["link_id", "product_name", "store", "final_price", "real_saving_pct"]
    kind = (F.when(F.col("verdict") == GREEN, F.lit("offer"))
            .when(F.col("verdict") == RED, F.lit("trap")))
    saving = F.col("real_saving_pct")
    # Offers: largest saving first; traps: smallest first; nulls last, then link id.
    key = F.when(F.col("kind") == "offer", -saving).otherwise(saving)
    w = Window.partitionBy("kind").orderBy(key.asc_nulls_last(), F.col("link_id").asc())
    ranked = (latest.withColumn("kind", kind).filter(F.col("kind").isNotNull())
              .withColumn("rank", F.row_number().over(w))
              .filter(F.col("rank") <= max(k_offers, k_traps)))
    keep = (((F.col("kind") == "offer") & (F.col("rank") <= k_offers))
            | ((F.col("kind") == "trap") & (F.col("rank") <= k_traps)))
    return (ranked.filter(keep)
            .select("kind", F.col("rank").cast("int").alias("rank"), *cols)
            .orderBy("kind", "rank"))
