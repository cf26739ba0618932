"""shelfscope: retail price auditing on Apache Spark.

Stored product pages and raw price feeds become a clean price history; each
price is compared with its trailing baseline to tell real discounts from
inflated "trap" offers.  On top of that history the package ranks offers,
searches products, prices shopping baskets per store and reports on broken
links and catalog coverage.

Layout:
  functions/  column expressions (price text, names, keys, promotions, URLs)
  operators/  DataFrame -> DataFrame building blocks, grouped by domain
  sources/    readers and writers (CSV reports, snapshots, JDBC)
  streaming/  Structured Streaming jobs
  plans/      named jobs over a folder of Parquet tables, one per query
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
