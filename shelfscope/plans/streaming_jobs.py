"""Streaming jobs over a folder of tables, run to completion with an available-now trigger.

Each call streams the table file into a fresh folder under the work folder
(output and checkpoint) and returns the final state once all input is
consumed.  Long-running deployments call the ``start`` functions of
:mod:`shelfscope.streaming` with fixed folders instead, so a restart resumes
from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.plans.common import tables
from shelfscope.session import new_output_dir
from shelfscope.sources.warehouse import PriceStore
from shelfscope.streaming import incremental_load as IL
from shelfscope.streaming import latest_verdicts as LV
from shelfscope.tables import table_path


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    root = new_output_dir(spark, "incremental_load")
    store = PriceStore(spark, f"{root}/store")
    query = IL.start(spark, table_path(data_dir, "raw_observations"), t.prices, store,
                     f"{root}/checkpoint")
    query.awaitTermination()
    return IL.loaded_rows(store)


def streaming_latest_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    root = new_output_dir(spark, "latest_verdicts")
    query = LV.start(spark, table_path(data_dir, "prices"), t.links, t.products, t.stores,
                     f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    return LV.current_state(spark, f"{root}/out")
