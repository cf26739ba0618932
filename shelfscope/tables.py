"""Table names, declared schemas and readers for a folder of Parquet tables.

Every table lives at ``<folder>/<name>.parquet``.  Readers only select the
declared columns, so Parquet column pruning and filter pushdown apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

SCHEMAS: dict[str, T.StructType] = {
    "stores": T.StructType([
        T.StructField("store_id", T.LongType()),
        T.StructField("store", T.StringType()),
        T.StructField("base_url", T.StringType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "categories": T.StructType([
        T.StructField("category_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "products": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("sku", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]),
    "links": T.StructType([
        T.StructField("link_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("retail_name", T.StringType()),
        T.StructField("retail_code", T.StringType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("synced_at", T.TimestampType()),
    ]),
    "runs": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("items_attempted", T.LongType()),
        T.StructField("items_loaded", T.LongType()),
        T.StructField("error_log", T.StringType()),
    ]),
    "prices": T.StructType([
        T.StructField("price_id", T.LongType()),
        T.StructField("link_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("list_price", MONEY),
        T.StructField("promo_price", MONEY),
        T.StructField("final_price", MONEY),
        T.StructField("is_real_offer", T.BooleanType()),
        T.StructField("is_trap", T.BooleanType()),
        T.StructField("observed_at", T.TimestampType()),
    ]),
    "raw_observations": T.StructType([
        T.StructField("link_id", T.LongType()),
        T.StructField("store", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("alt_name", T.StringType()),
        T.StructField("list_price", T.StringType()),
        T.StructField("promo_price", T.StringType()),
        T.StructField("unit_price", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("promotions", T.StringType()),
        T.StructField("fetched_date", T.StringType()),
        T.StructField("fetched_at", T.StringType()),
        T.StructField("error_type", T.StringType()),
        T.StructField("page_title", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("snapshot_ts", T.TimestampType()),
    ]),
    "product_pages": T.StructType([
        T.StructField("link_id", T.LongType()),
        T.StructField("store", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("final_url", T.StringType()),
        T.StructField("html", T.StringType()),
        T.StructField("fetch_error", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]),
    "failure_reports": T.StructType([
        T.StructField("snapshot_ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("store", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("error_type", T.StringType()),
        T.StructField("list_price", T.StringType()),
    ]),
    "corrections": T.StructType([
        T.StructField("snapshot_ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("old_url", T.StringType()),
        T.StructField("new_url", T.StringType()),
    ]),
    "workbook_rows": T.StructType([
        T.StructField("sheet", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("base_url", T.StringType()),
        T.StructField("active", T.StringType()),
    ]),
    "category_rules": T.StructType([
        T.StructField("kind", T.StringType()),
        T.StructField("pattern", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("priority", T.LongType()),
    ]),
}

TABLE_NAMES = tuple(SCHEMAS)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table and project it to its declared columns and types."""
    df = spark.read.parquet(table_path(folder, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazy accessor: ``Tables(spark, folder).prices`` reads prices once."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]
