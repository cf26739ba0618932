"""The operational relational database (PostgreSQL or MySQL) through Spark's JDBC source.

Reads split a table on a numeric key into ranges, one per task, so a large
table is read in parallel; the key's bounds are read first with one small
query.  Writes append in batches of 400 rows per statement and cap the
number of tasks (and so of open connections).  The JDBC driver jar for the
database must be on the cluster's class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INSERT_BATCH_ROWS = 400
# Key columns of the tables that are read in ranges.
TABLE_KEYS = {
    "stores": "store_id",
    "categories": "category_id",
    "products": "product_id",
    "links": "link_id",
    "runs": "run_id",
    "prices": "price_id",
}


def _props(user: str | None, password: str | None, driver: str | None) -> dict[str, str]:
    props = {}
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if driver is not None:
        props["driver"] = driver
    return props


def jdbc_scan(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
              key: str | None = None, partitions: int = 64, fetch_size: int = 10_000,
              user: str | None = None, password: str | None = None,
              driver: str | None = None) -> DataFrame:
    """Read a table, or the result of ``query``, in parallel ranges of ``key``.

    Without a key (a query, or a table with no known key) the read is a
    single task, which suits small lookups only.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    source = table if table is not None else f"({query}) AS q"
    props = _props(user, password, driver)
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
    for k, v in props.items():
        reader = reader.option(k, v)
    key = key or (TABLE_KEYS.get(table) if table else None)
    if key is None:
        return reader.option("dbtable", source).load()
    bounds = (reader.option("query", f"SELECT min({key}) AS lo, max({key}) AS hi FROM {source}")
              .load().first())
    if bounds is None or bounds["lo"] is None:
        return reader.option("dbtable", source).load()
    return (reader.option("dbtable", source).option("partitionColumn", key)
            .option("lowerBound", int(bounds["lo"])).option("upperBound", int(bounds["hi"]) + 1)
            .option("numPartitions", partitions).load())


def jdbc_append(df: DataFrame, url: str, table: str, max_connections: int = 16,
                user: str | None = None, password: str | None = None,
                driver: str | None = None) -> None:
    """Append ``df`` to ``table`` in statements of 400 rows, over at most ``max_connections``."""
    writer = (df.write.format("jdbc").mode("append").option("url", url)
              .option("dbtable", table).option("batchsize", INSERT_BATCH_ROWS)
              .option("numPartitions", max_connections))
    for k, v in _props(user, password, driver).items():
        writer = writer.option(k, v)
    writer.save()
