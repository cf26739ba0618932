"""Links completed from what stores show, and new products matched with known ones by their words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.text import (UNKNOWN_PRODUCT, clean_display_name, item_code, product_name_from_url,
                                       strip_accents, trim_space)
from shelfscope.operators.ids import assign_ids, max_id
from shelfscope.session import cut_lineage


def complete_links(links: DataFrame, products: DataFrame, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(next links, next products) with store-side names and item codes filled in.

    A link's name is that of its newest visit without an error that shows one; its code ends
    its URL's slug.  Where nothing is found the old value stays.  Links on the catch-all
    product that have a name move to the product of exactly that name (the smallest id), or
    to a new one.
    """
    clean = clean_display_name("name")
    named = (raw.where(F.col("error_type").isNull()).select("link_id", "snapshot_ts", "seq", clean.alias("clean"))
             .where("clean <> ''").groupBy("link_id").agg(F.max_by("clean", F.struct("snapshot_ts", "seq")).alias("_name")))
    filled = cut_lineage(links.join(named, "link_id", "left")
                         .withColumn("retail_name", F.coalesce("_name", "retail_name"))
                         .withColumn("retail_code", F.coalesce(item_code("url"), "retail_code")).drop("_name"))
    unknown = products.where(F.col("product_name") == UNKNOWN_PRODUCT).select("product_id")
    homeless = (filled.where(F.col("retail_name").isNotNull()).join(unknown, "product_id", "left_semi")
                .select("link_id", F.col("retail_name").alias("product_name")))
    known = products.groupBy("product_name").agg(F.min("product_id").alias("_found"))
    new = assign_ids(homeless.select("product_name").distinct().join(known, "product_name", "left_anti"),
                     ["product_name"], max_id(products, "product_id"), "product_id")
    new = cut_lineage(new.withColumn("created_at", F.current_timestamp()))
    homes = homeless.join(known.unionByName(new.select("product_name", F.col("product_id").alias("_found"))), "product_name")
    moved = (filled.join(homes.select("link_id", "_found"), "link_id", "left")
             .withColumn("product_id", F.coalesce("_found", "product_id")).select(*links.columns))
    return moved, products.unionByName(new, allowMissingColumns=True)


def name_words(name: Column | str) -> Column:
    """The distinct words of a product name: no case, accents or punctuation, no item code at the end."""
    plain = strip_accents(F.lower(F.col(name) if isinstance(name, str) else name))
    words = F.filter(F.split(plain, r"[^\p{L}\p{Nd}]+"), lambda w: w != "")
    code = F.coalesce(F.try_element_at(words, F.lit(-1)).rlike(r"^\p{Nd}+\z"), F.lit(False))
    return F.array_distinct(F.slice(words, F.lit(1), F.greatest(F.size(words) - code.cast("int"), F.lit(0))))


def match_new_products(sheet_links: DataFrame, products: DataFrame, similarity: float = 0.75) -> DataFrame:
    """Pairs of a new name and a known one that share most words and all words with digits.

    ``similarity`` is the share of common words among all words of both.  Two names that are
    so alike share one of the rarest words of each, as many as may be missing and one more, so
    names meet by these words only, never by those that thousands have in common.
    """
    found = sheet_links.select(product_name_from_url(trim_space("url")).alias("name"))
    known = products.select(F.col("product_name").alias("name")).where(F.col("name") != UNKNOWN_PRODUCT).distinct()
    new = (found.where(F.col("name") != UNKNOWN_PRODUCT).groupBy("name").agg(F.count("*").alias("links"))
           .join(known, "name", "left_anti"))
    every = new.select("name", "links").unionByName(known.withColumn("links", F.lit(None).cast("long")))
    words = cut_lineage(every.select("name", "links", name_words("name").alias("words")).where(F.size("words") > 0))
    spread = words.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("names"))
    ranked = (words.select("name", "links", F.explode("words").alias("word")).join(spread, "word")
              .groupBy("name", "links").agg(F.array_sort(F.collect_list(F.struct("names", "word"))).alias("ranked")))
    least = F.ceil(F.size("ranked") * F.lit(similarity) - 1e-9)
    sizes = F.array_join(F.array_sort(F.filter("words", lambda w: w.rlike(r"\p{Nd}"))), " ")
    keyed = (ranked.withColumn("words", F.transform("ranked", lambda r: r["word"]))
             .select("name", "links", "words", sizes.alias("sizes"),
                     F.explode(F.slice("words", F.lit(1), (F.size("ranked") - least + 1).cast("int"))).alias("rare")))
    keyed = cut_lineage(keyed)
    mine = keyed.where("links IS NOT NULL")
    theirs = keyed.where("links IS NULL").select(F.col("name").alias("product_name"), F.col("words").alias("others"),
                                                 "sizes", "rare")
    common = F.size(F.array_intersect("words", "others"))
    return (mine.join(theirs, ["rare", "sizes"])
            .withColumn("similarity", common / F.size(F.array_union("words", "others")))
            .where(F.col("similarity") >= similarity)
            .select(F.col("name").alias("new_name"), "product_name", "similarity", "links").distinct())
