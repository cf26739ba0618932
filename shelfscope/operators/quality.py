"""Quality of stored prices: values misread by a large factor, batches loaded twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.medians import exact_medians
from shelfscope.session import cut_lineage

MIN_OBSERVATIONS = 3


def suspect_prices(prices: DataFrame, factor: int = 10) -> DataFrame:
    """Prices whose list price is ``factor`` times off the link's median, with median and ratio.

    A link needs three observations and a median above zero; prices without a link are never
    suspect.  Comparisons are exact: twice the median is the sum of the middle two values.
    """
    medians = exact_medians(prices.where(F.col("link_id").isNotNull()), ["link_id"], "list_price")
    typical = (medians.where((F.col("n") >= MIN_OBSERVATIONS) & (F.col("low") + F.col("high") > 0))
               .select("link_id", (F.col("low") + F.col("high")).alias("_twice")))
    price, twice = F.col("list_price"), F.col("_twice")
    off = (price * 2 >= twice * factor) | (price * 2 * factor <= twice)
    typical_price = twice.cast("double") / 2
    return (prices.join(typical, "link_id").where(off)
            .withColumn("typical_price", typical_price)
            .withColumn("ratio", price.cast("double") / typical_price).drop("_twice"))


def replayed_runs(prices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(replays, repeated prices): runs that repeat all prices of an earlier run on the same day.

    Prices are equal if link, list price, promo price and UTC day are.  Run B replays the
    earlier run A if every row of A has an equal one in B.  ``replays`` has ``run_id`` and
    ``replayed_run_id``; ``repeated`` has the rows of B that equal one of a run it replays,
    with the smallest such run.  Prices without run or link play no part.

    Runs are not compared pair by pair: each run is looked up among the later ones by the one
    of its rows that the fewest runs hold, and only those found are compared as a whole.
    """
    row = F.concat_ws("|", "link_id", "list_price", F.coalesce(F.col("promo_price").cast("string"), F.lit("-")),
                      F.coalesce(F.to_date("observed_at").cast("string"), F.lit("-")))
    loaded = prices.where(F.col("run_id").isNotNull() & F.col("link_id").isNotNull()).select(
        "price_id", "link_id", "run_id", row.alias("row"))
    held = cut_lineage(loaded.select("run_id", "row").distinct())
    spread = held.groupBy("row").agg(F.count("*").alias("runs"))
    rarest = held.join(spread, "row").groupBy(F.col("run_id").alias("earlier")).agg(
        F.min_by("row", F.struct("runs", "row")).alias("row"), F.count("*").alias("size"))
    pairs = cut_lineage(rarest.join(held, "row").where("earlier < run_id").select("earlier", "run_id", "size"))
    common = (pairs.join(held.withColumnRenamed("run_id", "earlier"), "earlier").join(held, ["run_id", "row"])
              .groupBy("run_id", "earlier", "size").agg(F.count("*").alias("common")))
    replays = cut_lineage(common.where("common = size").select("run_id", F.col("earlier").alias("replayed_run_id")))
    first = (replays.join(held.withColumnRenamed("run_id", "replayed_run_id"), "replayed_run_id")
             .groupBy("run_id", "row").agg(F.min("replayed_run_id").alias("replayed_run_id")))
    return replays, loaded.join(first, ["run_id", "row"]).select("price_id", "link_id", "run_id", "replayed_run_id")
