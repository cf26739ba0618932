"""Offers over time and across stores: episodes, honesty, cheapest stores, pack sizes, baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.operators.audit import DIMENSION_BROADCAST_ROWS, GREEN, RED, effective_price
from shelfscope.operators.ids import assign_ids
from shelfscope.session import checked_broadcast, cut_lineage

# Price histories are read in stretches of this many rows, however long a link's own history is.
STRETCH = 1_000_000
MAX_BROADCAST_STRETCHES = 200_000


def promo_episodes(prices: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """Unbroken series of discounted prices of each link, with the list price just before.

    A row is discounted if its promo price is below its list price; one undiscounted row ends
    the episode, passing time does not.  Prices without a link or time are left out.

    All rows stand in one order by link and time, which is cut into stretches of equal
    length.  An episode is known by the place of its first row; a stretch that starts within
    one takes that place from the stretches before it, so the parts of an episode meet in an
    ordinary aggregate and no history has to fit one task.
    """
    link = F.col("link_id")
    discounted = F.coalesce(F.col("promo_price") < F.col("list_price"), F.lit(False))
    rows = (prices.where(link.isNotNull() & F.col("observed_at").isNotNull())
            .select("link_id", "price_id", "observed_at", "list_price", "final_price", discounted.alias("discounted")))
    placed = (assign_ids(rows, ["link_id", "observed_at", "price_id"], 0, "place")
              .withColumn("part", F.floor(F.col("place") / stretch)))
    row = F.struct("link_id", "discounted", "list_price")
    edges = placed.groupBy("part").agg(F.max_by(row, "place").alias("last"), F.min_by("link_id", "place").alias("first"))
    before = edges.select((F.col("part") + 1).alias("part"), F.col("last").alias("edge_before"))
    after = edges.select((F.col("part") - 1).alias("part"), F.col("first").alias("edge_after"))

    order = Window.partitionBy("part").orderBy("place")
    seen = (placed.withColumn("previous", F.lag(row).over(order)).withColumn("following", F.lead("link_id").over(order))
            .join(checked_broadcast(before, MAX_BROADCAST_STRETCHES), "part", "left")
            .join(checked_broadcast(after, MAX_BROADCAST_STRETCHES), "part", "left")
            .withColumn("previous", F.coalesce("previous", "edge_before"))
            .withColumn("newest", ~F.coalesce(F.coalesce("following", "edge_after") == link, F.lit(False))))
    same = F.coalesce(F.col("previous.link_id") == link, F.lit(False))
    starts = F.col("discounted") & ~(same & F.coalesce("previous.discounted", F.lit(False)))
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    runs = cut_lineage(seen.withColumn("start", F.max(F.when(starts, F.col("place"))).over(upto))
                       .withColumn("before", F.when(same, F.col("previous.list_price"))).where("discounted")
                       .select("part", "place", "link_id", "price_id", "observed_at", "list_price", "final_price",
                               "before", "newest", "start"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (edges.select("part").join(runs.groupBy("part").agg(F.max("start").alias("start")), "part", "left")
               .select("part", F.max("start").over(earlier).alias("carried")))
    episodes = (runs.join(checked_broadcast(carried, MAX_BROADCAST_STRETCHES), "part")
                .groupBy(F.coalesce("start", "carried").alias("start"), "link_id")
                .agg(F.min_by(F.struct("price_id", "observed_at", "list_price", "before"), "place").alias("first"),
                     F.max("observed_at").alias("last_seen_at"), F.count("*").alias("observations"),
                     F.min("final_price").alias("lowest_price"), F.max("newest").alias("ongoing")))
    listed, previous = F.col("first.list_price"), F.col("first.before")
    raised = F.when(previous != 0, (listed - previous).cast("double") / previous.cast("double") * 100)
    return episodes.select(
        F.col("first.price_id").alias("first_price_id"), "link_id", F.col("first.observed_at").alias("started_at"),
        "last_seen_at", "observations", "lowest_price", previous.alias("list_before"), raised.alias("list_raised_pct"),
        "ongoing")


def offer_honesty(audited: DataFrame) -> DataFrame:
    """Per store and month: announced discounts, how many were real or traps, and what they saved.

    ``audited`` holds audit rows over the full history; those without a time or without a
    promo price below the list price do not count.
    """
    offers = audited.where(F.col("observed_at").isNotNull() & (F.col("promo_price") < F.col("list_price")))
    real = F.count(F.when(F.col("verdict") == GREEN, True))
    return offers.groupBy("store", F.trunc("observed_at", "month").alias("month")).agg(
        F.count("*").alias("offers"), real.alias("real_offers"),
        F.count(F.when(F.col("verdict") == RED, True)).alias("traps"),
        (real * 100 / F.count("*")).cast("double").alias("real_share_pct"),
        F.avg("nominal_saving_pct").alias("mean_nominal_saving_pct"),
        F.avg("real_saving_pct").alias("mean_real_saving_pct"))


def current_prices(prices: DataFrame) -> DataFrame:
    """(link_id, price): what a shopper pays by the link's newest row."""
    paid = effective_price(F.col("list_price"), F.col("promo_price"))
    return prices.groupBy("link_id").agg(F.max_by(paid, F.struct("observed_at", "price_id")).alias("price"))


def cheapest_stores(prices: DataFrame, links: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """For each product sold at two or more stores: where it is cheapest now and what that saves.

    A link's price is what a shopper pays by its newest row; a store's price is the lowest of
    its links.  Each step leaves fewer rows: one per link, then one per product and store, so
    a product that very many links point to is a handful of rows when its stores meet.
    """
    at_store = (current_prices(prices).join(links.select("link_id", "product_id", "store_id"), "link_id")
                .groupBy("product_id", "store_id").agg(F.min("price").alias("price")))
    named = at_store.join(checked_broadcast(stores.select("store_id", "store"), DIMENSION_BROADCAST_ROWS), "store_id")
    compared = named.groupBy("product_id").agg(
        F.count("*").alias("stores"), F.min("price").alias("lowest_price"), F.max("price").alias("highest_price"),
        F.array_sort(F.collect_list(F.struct("price", "store"))).alias("offers")).where("stores >= 2")
    cheapest = F.transform(F.filter("offers", lambda o: o["price"] == F.col("lowest_price")), lambda o: o["store"])
    low, high = F.col("lowest_price"), F.col("highest_price")
    saving = F.when(high != 0, (high - low).cast("double") / high.cast("double") * 100)
    return compared.join(products.select("product_id", "product_name"), "product_id").select(
        "product_id", "product_name", "stores", cheapest.alias("cheapest"), "lowest_price", "highest_price",
        saving.alias("saving_pct"))


def with_pack(products: DataFrame) -> DataFrame:
    """Products whose name ends in a pack size, with ``article``, ``measure`` and ``amount``.

    A pack is a number with g, kg, ml or l, or x with a number of pieces.  Names lack decimal
    points: before up to three digits of kg or l, a word of one to three digits is the whole
    number (``1 5L`` is 1500 ml).  Amounts are in g, ml or pieces; packs of 0 are left out.
    """
    words = F.split("product_name", " ")
    last, before = F.lower(F.try_element_at(words, F.lit(-1))), F.try_element_at(words, F.lit(-2))
    number = F.regexp_extract(last, r"^(?:([0-9]{1,6})(?:k?g|ml|l)|x([0-9]{1,6}))\z", 1)
    pieces = F.regexp_extract(last, r"^x([0-9]{1,6})\z", 1)
    unit = F.regexp_extract(last, r"^[0-9]{1,6}(k?g|ml|l)\z", 1)
    large = unit.isin("kg", "l")
    split = large & (F.length(number) <= 3) & F.coalesce(before.rlike(r"^[0-9]{1,3}\z"), F.lit(False))
    thousandths = F.when(split, F.concat(before, F.rpad(number, 3, "0"))).when(large, F.concat(number, F.lit("000")))
    amount = F.when(pieces != "", pieces).otherwise(F.coalesce(thousandths, number)).try_cast("long")
    measure = (F.when(pieces != "", F.lit("piece")).when(unit.isin("kg", "g"), F.lit("g"))
               .when(unit.isin("ml", "l"), F.lit("ml")))
    article = F.array_join(F.slice(words, F.lit(1), F.size(words) - F.when(split, 2).otherwise(1)), " ")
    return (products.withColumn("article", article).withColumn("measure", measure).withColumn("amount", amount)
            .where(F.col("measure").isNotNull() & (F.col("amount") > 0)))


def compare_pack_sizes(prices: DataFrame, links: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Price per kilo, litre or piece of every pack of an article that a store sells in several sizes.

    A pack is overpriced if a smaller one costs less per unit.  Unit prices are compared as
    decimals with 25 digits behind the point, which tell any two of them apart.
    """
    sizes = with_pack(products).select("product_id", "article", "measure", "amount")
    st = checked_broadcast(stores.select("store_id", "store"), DIMENSION_BROADCAST_ROWS)
    group = ["store", "article", "measure"]
    packs = (links.select("link_id", "product_id", "store_id").join(sizes, "product_id").join(st, "store_id")
             .join(current_prices(prices), "link_id").groupBy(*group, "amount").agg(F.min("price").alias("price")))
    each = F.col("price").cast("decimal(24,14)") / F.col("amount").cast("decimal(10,0)")
    smaller = Window.partitionBy(*group).orderBy("amount").rowsBetween(Window.unboundedPreceding, -1)
    compared = (packs.withColumn("_each", each).withColumn("_least", F.min("_each").over(smaller))
                .withColumn("_sizes", F.count("*").over(Window.partitionBy(*group))).where("_sizes > 1"))
    unit = F.when(F.col("measure") == "piece", 1).otherwise(1000)
    return compared.select(*group, "amount", "price",
                           (F.col("price").cast("double") * unit / F.col("amount")).alias("unit_price"),
                           F.coalesce(F.col("_least") < F.col("_each"), F.lit(False)).alias("overpriced"))


def _newest_month(prices: DataFrame, links: DataFrame):
    """First day of the newest month with a price of one of ``links``; None without any.

    Months are tried from the newest on, so usually the prices of one month meet the links.
    """
    month, earlier = F.trunc("observed_at", "month"), prices
    while (last := earlier.agg(F.max(month)).first()[0]) is not None:
        if not prices.where(month == F.lit(last)).join(links, "link_id", "left_semi").isEmpty():
            break
        earlier = prices.where(month < F.lit(last))
    return last


def basket_inflation(prices: DataFrame, links: DataFrame, products: DataFrame, stores: DataFrame,
                     names: DataFrame) -> DataFrame:
    """Cost of a basket at each store at the end of every month, and its change without new items.

    ``names`` has the basket's ``product_name``.  A name costs what its newest row at the store
    says, however old.  Months run from the store's first basket price to the newest row of all.
    The change compares names that had a price a month earlier; it is null in a store's first month.
    """
    st = checked_broadcast(stores.select("store_id", "store"), DIMENSION_BROADCAST_ROWS)
    placed = (links.select("link_id", "product_id", "store_id")
              .join(products.select("product_id", "product_name"), "product_id").join(st, "store_id"))
    paid = prices.where(F.col("observed_at").isNotNull()).select(
        "link_id", "price_id", "observed_at",
        effective_price(F.col("list_price"), F.col("promo_price")).alias("paid"))
    last = _newest_month(paid.select("link_id", "observed_at"), placed)
    monthly = (paid.join(placed.join(names, "product_name", "left_semi"), "link_id")
               .groupBy("store", "product_name", F.trunc("observed_at", "month").alias("month"))
               .agg(F.max_by("paid", F.struct("observed_at", "price_id")).alias("price")))
    item = Window.partitionBy("store", "product_name").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(item), -1), F.lit(last).cast("date"))
    every = (monthly.withColumn("until", until).withColumn("earlier", F.lag("price").over(item))
             .select("store", "price", "earlier", F.col("month").alias("since"),
                     F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("month")))
    # In later months without a new price, the price of the month before is the same.
    before = F.when(F.col("month") == F.col("since"), F.col("earlier")).otherwise(F.col("price"))
    sums = every.withColumn("before", before).groupBy("store", "month").agg(
        F.sum("price").alias("total"), F.count("*").alias("items"), F.sum("before").alias("was"),
        F.sum(F.when(F.col("before").isNotNull(), F.col("price"))).alias("now"))
    change = F.when(F.col("was") != 0, (F.col("now") - F.col("was")).cast("double") / F.col("was").cast("double") * 100)
    return sums.select("store", "month", F.col("total").cast("decimal(22,2)").alias("total"), "items",
                       change.alias("change_pct"))
