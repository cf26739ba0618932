"""Streaming audit: keep every link's latest verdict current as prices arrive.

Price rows arrive as a file stream; links, products and stores are static.
A late row with an older ``observed_at`` changes the trailing baseline of
every later row of its product, so the stream cannot update links one row
at a time.  Each micro-batch instead:

1. stages its rows under ``staging/batch_id=<n>`` (overwritten on replay);
2. finds the products it touches and re-audits the whole staged history of
   just those products (the baseline window is per product, so other
   products are unaffected);
3. writes the latest row of each link of those products as generation
   ``batch_id=<n>`` of the state.

The current state is, per product, the generation with the greatest batch
id (:func:`current_state`).  Every step is idempotent for a given batch id,
so restarting from the checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators import audit as A
from shelfscope.streaming.files import stream_files
from shelfscope.tables import SCHEMAS

OUTPUT = ["link_id", "price_id", "observed_at", "final_price", "baseline", "verdict"]


def _process(root: str, links: DataFrame, products: DataFrame, stores: DataFrame):
    staging, state = f"{root}/staging", f"{root}/state"
    link_products = links.select("link_id", "product_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (batch.withColumn("batch_id", F.lit(int(batch_id)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(staging))
        touched = (batch.select("link_id").distinct()
                   .join(link_products, "link_id").select("product_id").distinct())
        history = spark.read.parquet(staging).drop("batch_id")
        affected = products.join(touched, "product_id", "left_semi")
        rows = A.audit(history, links, affected, stores)
        latest = A.latest_per_link(rows, columns=OUTPUT + ["product_id"])
        (latest.withColumn("batch_id", F.lit(int(batch_id)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(state))
    return handle


def start(spark: SparkSession, prices_path: str, links: DataFrame, products: DataFrame,
          stores: DataFrame, root: str, checkpoint: str, files_per_trigger: int | None = None):
    """Start the stream (available-now trigger) and return the streaming query."""
    reader = spark.readStream.schema(SCHEMAS["prices"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return (stream_files(reader, prices_path).writeStream
            .foreachBatch(_process(root, links, products, stores))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def current_state(spark: SparkSession, root: str) -> DataFrame:
    """Latest verdict per link: each product's newest generation."""
    state = spark.read.parquet(f"{root}/state")
    newest = state.groupBy("product_id").agg(F.max("batch_id").alias("batch_id"))
    return state.join(newest, ["product_id", "batch_id"], "left_semi").select(*OUTPUT)
