"""Price trends across stores and over time, on the price history.

* :func:`store_price_index` puts each store's daily price level next to the
  other stores': for every product sold by at least two stores on a day, a
  store's mean price is divided by the mean of all stores' means, and the
  ratios are averaged per store and day (100 = the market level).
* :func:`category_price_trend` gives the median monthly price change per category.
* :func:`price_volatility` measures how much each link's final price moved
  in the trailing days before the newest observation.

Both aggregate before anything is compared: rows are first reduced to one
per (product, day, store), so a product holding a large share of all prices
becomes at most one row per store and day before the per-product step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.operators.medians import exact_medians
from shelfscope.session import checked_broadcast

MAX_BROADCAST_ROWS = 100_000
DEFAULT_CATEGORY = "Sin Categoría"


def store_price_index(prices: DataFrame, links: DataFrame, products: DataFrame,
                      stores: DataFrame, min_stores: int = 2,
                      leave_out: str | None = None) -> DataFrame:
    """Per (day, store): mean ratio of the store's price to the market mean, times 100.

    ``leave_out`` names a product that is not compared, such as the catalog's catch-all
    product, to which links of many different articles point.
    """
    p = prices.select("link_id", "final_price", F.to_date("observed_at").alias("day"))
    lk = links.select("link_id", "product_id", "store_id").filter(
        F.col("product_id").isNotNull())
    priced = p.join(lk, "link_id")
    if leave_out is not None:
        unwanted = products.filter(F.col("product_name") == leave_out).select("product_id")
        priced = priced.join(checked_broadcast(unwanted, MAX_BROADCAST_ROWS), "product_id", "left_anti")
    per_store = (priced.groupBy("product_id", "day", "store_id")
                 .agg((F.sum("final_price").cast("double") / F.count(F.lit(1)))
                      .alias("store_mean")))
    market = Window.partitionBy("product_id", "day")
    compared = (per_store
                .withColumn("market_mean", F.avg("store_mean").over(market))
                .withColumn("stores", F.count(F.lit(1)).over(market))
                .filter((F.col("stores") >= min_stores) & (F.col("market_mean") > 0)))
    index = (compared.groupBy("day", "store_id")
             .agg((F.avg(F.col("store_mean") / F.col("market_mean")) * 100).alias("price_index"),
                  F.count(F.lit(1)).alias("products")))
    st = checked_broadcast(stores.select("store_id", "store"), MAX_BROADCAST_ROWS)
    return (index.join(st, "store_id", "left")
            .select("day", "store_id", "store", "price_index", "products"))


def price_volatility(prices: DataFrame, links: DataFrame, days: int = 90) -> DataFrame:
    """Per link: observations, lowest, highest and mean final price and the spread.

    Only observations in the ``days`` days up to the newest observation of
    the whole table count; the cut-off is one scalar, so the filter reaches
    the Parquet scan.  ``spread_pct`` is (highest - lowest) / lowest * 100.
    """
    newest = prices.agg(F.max("observed_at")).first()[0]
    if newest is None:
        return prices.sparkSession.createDataFrame(
            [], "link_id bigint, store_id bigint, product_id bigint, observations bigint, "
                "min_price decimal(12,2), max_price decimal(12,2), mean_price double, "
                "spread_pct double")
    start = F.lit(newest).cast("timestamp") - F.expr(f"INTERVAL {int(days)} DAYS")
    recent = prices.filter(F.col("observed_at") > start).select("link_id", "final_price")
    stats = recent.groupBy("link_id").agg(
        F.count(F.lit(1)).alias("observations"), F.min("final_price").alias("min_price"),
        F.max("final_price").alias("max_price"),
        (F.sum("final_price").cast("double") / F.count(F.lit(1))).alias("mean_price"))
    spread = F.when(F.col("min_price") > 0, (F.col("max_price") - F.col("min_price"))
                    .cast("double") / F.col("min_price").cast("double") * 100)
    lk = links.select("link_id", "store_id", "product_id")
    return (stats.join(lk, "link_id", "left")
            .select("link_id", "store_id", "product_id", "observations", "min_price",
                    "max_price", "mean_price", spread.alias("spread_pct")))


def price_drop_alerts(prices: DataFrame, days: int = 30) -> DataFrame:
    """Links whose newest final price is below their lowest of the ``days`` days before it.

    One window per link (a link has at most one row per load run, so no
    group is large) gives every row the lowest final price strictly earlier
    in time within the period; the newest row per link is then taken with a
    partial ``max_by`` aggregate.  ``drop_pct`` is the fall from that low.
    """
    span = int(days) * 86_400_000_000
    w = (Window.partitionBy("link_id").orderBy(F.unix_micros("observed_at"))
         .rangeBetween(-span, -1))
    rows = (prices.filter(F.col("link_id").isNotNull() & F.col("observed_at").isNotNull())
            .select("link_id", "price_id", "observed_at", "final_price")
            .withColumn("previous_low", F.min("final_price").over(w))
            .withColumn("prior_observations", F.count("final_price").over(w)))
    newest = rows.groupBy("link_id").agg(F.max_by(
        F.struct("price_id", "observed_at", "final_price", "previous_low", "prior_observations"),
        F.struct("observed_at", "price_id")).alias("n"))
    drop = ((F.col("previous_low") - F.col("final_price")).cast("double")
            / F.col("previous_low").cast("double") * 100)
    return (newest.select("link_id", "n.*")
            .filter(F.col("final_price") < F.col("previous_low"))
            .select("link_id", "price_id", "observed_at", "final_price", "previous_low",
                    F.col("prior_observations").cast("long").alias("prior_observations"),
                    drop.alias("drop_pct")))


def category_price_trend(prices: DataFrame, links: DataFrame, products: DataFrame, stores: DataFrame,
                         categories: DataFrame) -> DataFrame:
    """Median change of the links' monthly mean prices against the previous month, per category.

    A link counts in a month if it has prices in that month and in the calendar month before,
    with a mean above zero there; gaps are not bridged.  Products without a known category
    count under the default one.  Prices become one row per link and month before anything
    is joined or compared.
    """
    month = F.trunc("observed_at", "month")
    monthly = (prices.where(F.col("observed_at").isNotNull() & F.col("link_id").isNotNull())
               .groupBy("link_id", month.alias("month"))
               .agg((F.sum("final_price").cast("double") / F.count("final_price")).alias("price")))
    before = Window.partitionBy("link_id").orderBy("month")
    change = (F.col("price") - F.col("earlier")) / F.col("earlier") * 100
    changes = (monthly.withColumn("earlier", F.lag("price").over(before))
               .withColumn("earlier_month", F.lag("month").over(before))
               .where((F.col("earlier_month") == F.add_months("month", -1)) & (F.col("earlier") > 0))
               .select("link_id", "month", change.alias("change")))
    st = checked_broadcast(stores.select("store_id"), MAX_BROADCAST_ROWS)
    named = checked_broadcast(categories.select("category_id", "category"), MAX_BROADCAST_ROWS)
    placed = (links.select("link_id", "product_id", "store_id").join(st, "store_id")
              .join(products.select("product_id", "category_id"), "product_id").join(named, "category_id", "left")
              .select("link_id", F.coalesce("category", F.lit(DEFAULT_CATEGORY)).alias("category")))
    return exact_medians(changes.join(placed, "link_id"), ["category", "month"], "change").select(
        "category", "month", ((F.col("low") + F.col("high")) / 2).alias("median_change_pct"), F.col("n").alias("links"))
