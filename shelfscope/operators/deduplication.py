"""Products and links that the catalog holds more than once, merged with all that depends on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.text import match_key, trim_space


def _merges(rows: DataFrame, key: str, same: list[str]) -> DataFrame:
    """(key, kept) for every row that is merged into the row with the smallest key."""
    kept = rows.groupBy(*same).agg(F.min(key).alias("kept"), F.count("*").alias("_n")).where("_n > 1")
    return rows.join(kept, same).where(F.col(key) != F.col("kept")).select(key, "kept")


def product_merges(products: DataFrame) -> DataFrame:
    """Products of one name and one (known) category are the same: (product_id, kept)."""
    known = products.where(F.col("category_id").isNotNull())
    return _merges(known.select("product_id", "product_name", "category_id"), "product_id",
                   ["product_name", "category_id"])


def link_merges(links: DataFrame) -> DataFrame:
    """Links of one store whose URLs have the same match key are the same: (link_id, kept).

    URLs that are no web address (retired links, junk) are never merged.
    """
    web = F.lower(trim_space("url")).rlike("^https?://")
    return _merges(links.where(web & F.col("store_id").isNotNull())
                   .select("link_id", "store_id", match_key("url").alias("_key")), "link_id", ["store_id", "_key"])


def _replaced(df: DataFrame, merges: DataFrame, key: str) -> DataFrame:
    """``df`` with merged ids replaced by the ones kept."""
    new = merges.select(key, F.col("kept").alias("_kept"))
    return df.join(new, key, "left").withColumn(key, F.coalesce("_kept", key)).drop("_kept")


def merge_catalog(products: DataFrame, links: DataFrame, prices: DataFrame, same_products: DataFrame,
                  same_links: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Next products, links and prices once the merged rows are gone.

    Kept links keep their own product (or the one it was merged into).  Prices move to the
    kept link and carry its ``product_id``; if a run then has several prices of one link, the
    one with the greatest price_id stays.
    """
    next_products = products.join(same_products, "product_id", "left_anti")
    next_links = _replaced(links.join(same_links, "link_id", "left_anti"), same_products, "product_id").select(
        *links.columns)
    moved = _replaced(prices, same_links, "link_id").select(*prices.columns)
    loaded = F.col("run_id").isNotNull() & F.col("link_id").isNotNull()
    newest = Window.partitionBy("run_id", "link_id").orderBy(F.desc("price_id"))
    # A filter on the first rank is applied before the shuffle too, so repeated keys stay cheap.
    once = moved.where(loaded).withColumn("_rank", F.row_number().over(newest)).where("_rank = 1").drop("_rank")
    next_prices = once.unionByName(moved.where(~loaded)).join(
        next_links.select("link_id", "product_id"), "link_id", "left").select(*prices.columns, "product_id")
    return next_products, next_links, next_prices
