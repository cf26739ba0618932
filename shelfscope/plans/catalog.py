"""Catalog jobs over a folder of tables: workbook seeding, categories, deletes, checks.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame.  The
``*_SQL`` constants state the same results in plain SQL over tables named
like the Parquet files; tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.text import match_key, product_name_from_url
from shelfscope.operators import catalog as C
from shelfscope.operators import deduplication as D
from shelfscope.operators import matching as M
from shelfscope.plans.common import tables
from shelfscope.session import cut_lineage, new_output_dir
from shelfscope.tables import table_path


def ingest_link_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.ingest_link_sheets(tables(spark, data_dir).workbook_rows)


def upsert_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return C.upsert_stores(t.workbook_rows, t.stores)


def upsert_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return C.upsert_categories(t.workbook_rows, t.categories)


def resolve_seed_links(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return C.resolve_seed_links(C.ingest_link_sheets(t.workbook_rows), t.stores, t.categories)


def resolve_master_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return C.resolve_master_products(resolve_seed_links(spark, data_dir), t.products).select(
        "sheet", "seq", "product_name", "category_id", "product_id", "created")


def upsert_links(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    masters = C.resolve_master_products(resolve_seed_links(spark, data_dir), t.products)
    return C.upsert_links(masters, t.links)


def derive_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    links = tables(spark, data_dir).links
    return links.select("link_id", "url", product_name_from_url(F.col("url")).alias("derived_name"))


def derive_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    parts = [
        t.stores.select(F.lit("stores").alias("source"), F.col("store_id").alias("id"),
                        F.col("store").alias("value")),
        t.categories.select(F.lit("categories").alias("source"),
                            F.col("category_id").alias("id"), F.col("category").alias("value")),
        t.links.select(F.lit("links").alias("source"), F.col("link_id").alias("id"),
                       F.col("url").alias("value")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.withColumn("match_key", match_key(F.col("value")))


def categorize_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return C.categorize_products(t.products, t.category_rules)


def cascade_delete(spark: SparkSession, data_dir: str, store_ids=(4,), category_of_products=9,
                   run_status: str = "fallido", link_ids=(), category_ids=()) -> DataFrame:
    """Delete store 4, the products of category 9 and the failed runs; write next versions.

    Returns the surviving prices; the next links, products (deleted
    categories nulled) and prices are written beside the input.
    """
    t = tables(spark, data_dir)

    def ids(values, col):
        return spark.createDataFrame([(int(v),) for v in values], f"{col} long")

    products_del = t.products.filter(F.col("category_id") == category_of_products) \
        .select("product_id")
    runs_del = t.runs.filter(F.col("status") == run_status).select("run_id")
    links_next, products_next, prices_next = C.cascade_delete(
        ids(store_ids, "store_id"), products_del, ids(link_ids, "link_id"), runs_del,
        ids(category_ids, "category_id"), t.links, t.products, t.prices)
    out = new_output_dir(spark, "cascade_delete")
    links_next.write.parquet(f"{out}/links")
    products_next.write.parquet(f"{out}/products")
    prices_next.write.parquet(f"{out}/prices")
    return spark.read.parquet(f"{out}/prices").select("price_id", "link_id", "run_id")


def deduplicate_catalog(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Whole clean-up job: products and links held more than once become one; prices move along.

    Writes under ``root`` (by default a new folder of the work folder) the complete next
    ``products``, ``links`` and ``prices`` tables, which the job leaves unchanged when it reads
    them again, and ``merges``: which id went into which.  Returns the next prices.
    """
    t = tables(spark, data_dir)
    root = (root or new_output_dir(spark, "deduplicate_catalog")).rstrip("/")
    found = [D.product_merges(t.products).select(F.lit("products").alias("source"), F.col("product_id").alias("id"), "kept"),
             D.link_merges(t.links).select(F.lit("links").alias("source"), F.col("link_id").alias("id"), "kept")]
    found[0].unionByName(found[1]).write.mode("overwrite").partitionBy("source").parquet(f"{root}/merges")
    merges = spark.read.schema("id long, kept long, source string").parquet(f"{root}/merges")

    def merged(source: str, key: str) -> DataFrame:
        return merges.where(F.col("source") == source).select(F.col("id").alias(key), "kept")

    products, links, prices = D.merge_catalog(t.products, t.links, t.prices, merged("products", "product_id"),
                                              merged("links", "link_id"))
    for name, df in (("products", products), ("links", links), ("prices", prices)):
        df.write.mode("overwrite").parquet(table_path(root, name))
    return spark.read.parquet(table_path(root, "prices")).select("price_id", "run_id", "link_id", "product_id")


def complete_links(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Fill in the links' store-side names and item codes and take them off the catch-all product.

    Writes the complete next ``links`` and ``products`` tables under ``root`` (by default a new
    folder of the work folder) and returns each link with its names and code.
    """
    t = tables(spark, data_dir)
    root = (root or new_output_dir(spark, "complete_links")).rstrip("/")
    links, products = M.complete_links(t.links, t.products, t.raw_observations)
    links.write.mode("overwrite").parquet(table_path(root, "links"))
    products.write.mode("overwrite").parquet(table_path(root, "products"))
    named = spark.read.parquet(table_path(root, "products")).select("product_id", "product_name")
    return spark.read.parquet(table_path(root, "links")).join(named, "product_id", "left").select(
        "link_id", "retail_name", "retail_code", "product_name")


def match_new_products(spark: SparkSession, data_dir: str, similarity: float = 0.75) -> DataFrame:
    """Known products that new workbook links probably belong to, written for review before seeding."""
    t = tables(spark, data_dir)
    path = f"{new_output_dir(spark, 'match_new_products')}/matches"
    M.match_new_products(C.ingest_link_sheets(t.workbook_rows), t.products, similarity).write.parquet(path)
    return spark.read.parquet(path)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    frames = {name: getattr(t, name) for name in
              ("stores", "categories", "products", "links", "runs")}
    # As stored: reading prices as declared would hide amounts that do not fit.
    frames["prices"] = spark.read.parquet(table_path(data_dir, "prices"))
    return C.constraint_violations(frames)


def _with_all_columns(changed: DataFrame, current: DataFrame, key: str, now: tuple[str, ...] = ()) -> DataFrame:
    """The next version of a table: changed columns, and the others as they are.

    New rows have nulls there, or the current time in the columns ``now``.
    """
    rest = [c for c in current.columns if c not in changed.columns]
    old = current.select(key, *rest, F.lit(True).alias("_old"))
    joined = changed.join(old, key, "left")
    for c in now:
        joined = joined.withColumn(c, F.when(F.col("_old"), F.col(c)).otherwise(F.current_timestamp()))
    return joined.select(*current.columns)


def seed_catalog(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Whole seeding job: stores, categories, master products and links from the workbook.

    Writes the complete next versions of the four tables as ``<name>.parquet`` under ``root``
    (by default a new folder of the work folder) and the workbook rows that were rejected,
    with their reason, as ``rejected``.  Returns the next links.  Seeding again from these
    versions changes nothing.
    """
    t = tables(spark, data_dir)
    root = (root or new_output_dir(spark, "seed_catalog")).rstrip("/")

    def write(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(table_path(root, name))
        return spark.read.parquet(table_path(root, name))

    stores = write("stores", _with_all_columns(C.upsert_stores(t.workbook_rows, t.stores), t.stores, "store_id",
                                               now=("created_at",)))
    categories = write("categories", _with_all_columns(C.upsert_categories(t.workbook_rows, t.categories),
                                                       t.categories, "category_id", now=("created_at",)))
    resolved = cut_lineage(C.resolve_seed_links(C.ingest_link_sheets(t.workbook_rows), stores, categories))
    resolved.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{root}/rejected")
    masters = cut_lineage(C.resolve_master_products(resolved, t.products))
    new_products = C.new_products(masters).withColumn("created_at", F.current_timestamp())
    write("products", t.products.unionByName(new_products, allowMissingColumns=True))
    links = write("links", _with_all_columns(C.upsert_links(masters, t.links), t.links, "link_id"))
    return links.select(*C.LINK_COLUMNS)


# --- the same results in SQL -------------------------------------------------

def key_sql(col: str) -> str:
    """SQL for :func:`match_key`: case, accents, spaces and trailing dots ignored."""
    k = (f"trim(regexp_replace(strip_accents(regexp_replace(regexp_replace(lower({col}), "
         f"'^\\s+|\\s+$', '', 'g'), '\\.+$', '')), '\\s+', ' ', 'g'))")
    return (f"(CASE {k} WHEN 'shampoo' THEN 'champu' WHEN 'toallitas' THEN 'toallitas femeninas' "
            f"WHEN 'tomate' THEN 'tomate perita' "
            f"WHEN 'piedritas' THEN 'arena sanitaria para gatos' ELSE {k} END)")


_TRIM = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"

INGEST_LINK_SHEETS_SQL = """
SELECT sheet, seq, label, url FROM workbook_rows
WHERE sheet NOT IN ('Supermercados', 'Categorias') AND label IS NOT NULL AND url IS NOT NULL
"""

_FLAG = ("CASE WHEN {0} IS NULL OR {1} = '' THEN true "
         "WHEN lower({1}) IN ('true', '1', 'yes', 'si') THEN true "
         "WHEN lower({1}) IN ('false', '0', 'no') THEN false END")

UPSERT_STORES_SQL = f"""
WITH s AS (
  SELECT {key_sql('name')} AS k, {_TRIM.format('name')} AS store, base_url,
         {_FLAG.format('active', _TRIM.format('active'))} AS active, seq
  FROM workbook_rows WHERE sheet = 'Supermercados' AND name IS NOT NULL
    AND {_TRIM.format('name')} <> ''
),
latest AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY k ORDER BY seq DESC) rn
                          FROM s) WHERE rn = 1),
cur AS (SELECT *, {key_sql('store')} AS k FROM stores),
upd AS (
  SELECT c.store_id, coalesce(l.store, c.store) AS store,
         CASE WHEN l.k IS NOT NULL THEN l.base_url ELSE c.base_url END AS base_url,
         CASE WHEN l.k IS NOT NULL THEN l.active ELSE c.active END AS active, false AS inserted
  FROM cur c LEFT JOIN latest l ON c.k = l.k
),
ins AS (
  SELECT (SELECT max(store_id) FROM stores) + ROW_NUMBER() OVER (ORDER BY k) AS store_id,
         store, base_url, active, true AS inserted
  FROM latest WHERE k NOT IN (SELECT k FROM cur WHERE k IS NOT NULL)
)
SELECT * FROM upd UNION ALL SELECT * FROM ins
"""

UPSERT_CATEGORIES_SQL = f"""
WITH s AS (
  SELECT {key_sql('name')} AS k, {_TRIM.format('name')} AS category, seq
  FROM workbook_rows WHERE sheet = 'Categorias' AND name IS NOT NULL
    AND {_TRIM.format('name')} <> ''
),
latest AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY k ORDER BY seq DESC) rn
                          FROM s) WHERE rn = 1),
cur AS (SELECT *, {key_sql('category')} AS k FROM categories),
upd AS (
  SELECT c.category_id, coalesce(l.category, c.category) AS category, false AS inserted
  FROM cur c LEFT JOIN latest l ON c.k = l.k
),
ins AS (
  SELECT (SELECT max(category_id) FROM categories) + ROW_NUMBER() OVER (ORDER BY k)
           AS category_id, category, true AS inserted
  FROM latest WHERE k NOT IN (SELECT k FROM cur WHERE k IS NOT NULL)
)
SELECT * FROM upd UNION ALL SELECT * FROM ins
"""

_RESOLVED = f"""
ingested AS ({INGEST_LINK_SHEETS_SQL}),
sk AS (SELECT {key_sql('store')} AS k, min(store_id) AS store_id FROM stores GROUP BY 1),
ck AS (SELECT {key_sql('category')} AS k, min(category_id) AS category_id
       FROM categories GROUP BY 1),
resolved AS (
  SELECT i.sheet, i.seq, sk.store_id, ck.category_id, {_TRIM.format('i.url')} AS url,
         CASE WHEN sk.store_id IS NULL THEN 'unknown_store'
              WHEN ck.category_id IS NULL THEN 'unknown_category' END AS reason
  FROM ingested i LEFT JOIN sk ON sk.k = {key_sql('i.sheet')}
  LEFT JOIN ck ON ck.k = {key_sql('i.label')}
)"""

RESOLVE_SEED_LINKS_SQL = f"WITH {_RESOLVED}\nSELECT * FROM resolved"


def _name_sql(url: str) -> str:
    """SQL for the URL-derived product name (see :func:`product_name_from_url`)."""
    path = (f"CASE WHEN regexp_matches({_TRIM.format(url)}, '^[A-Za-z][A-Za-z0-9+.\\-]*://') "
            f"THEN regexp_extract({_TRIM.format(url)}, "
            f"'^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*([^?#]*)', 1) "
            f"ELSE regexp_extract({_TRIM.format(url)}, '^([^?#]*)', 1) END")
    parts = f"string_split(regexp_replace({path}, '^/+|/+$', '', 'g'), '/')"
    slug = (f"CASE WHEN {parts}[-1] = 'p' AND len({parts}) >= 2 THEN {parts}[-2] "
            f"ELSE {parts}[-1] END")
    s = f"regexp_replace({slug}, '\\.html', '', 'g')"
    s = f"regexp_replace({s}, '[_\\-]', ' ', 'g')"
    s = f"regexp_replace({s}, '\\b[0-9]{{5,}}\\b', '', 'g')"
    s = f"trim(regexp_replace({s}, '\\s+', ' ', 'g'))"
    titled = (f"array_to_string(list_transform(regexp_extract_all({s}, '(\\p{{L}}+|[^\\p{{L}}]+)'),"
              f" lambda r: CASE WHEN regexp_matches(r, '^\\p{{L}}') "
              f"THEN upper(r[1]) || lower(r[2:]) ELSE r END), '')")
    return (f"(CASE WHEN coalesce(length({titled}), 0) > 2 THEN {titled} "
            f"ELSE 'Producto Desconocido' END)")


DERIVE_PRODUCT_NAMES_SQL = f"""
SELECT link_id, url, {_name_sql('url')} AS derived_name FROM links
"""

DERIVE_MATCH_KEYS_SQL = f"""
WITH v AS (
  SELECT 'stores' AS source, store_id AS id, store AS value FROM stores
  UNION ALL SELECT 'categories', category_id, category FROM categories
  UNION ALL SELECT 'links', link_id, url FROM links
)
SELECT source, id, value, {key_sql('value')} AS match_key FROM v
"""

_MASTERS = f"""
{_RESOLVED},
named AS (SELECT *, {_name_sql('url')} AS product_name FROM resolved WHERE reason IS NULL),
existing AS (
  SELECT product_name, category_id, min(product_id) AS pid FROM products
  WHERE product_name IS NOT NULL AND category_id IS NOT NULL GROUP BY 1, 2
),
keys AS (SELECT DISTINCT product_name, category_id FROM named),
known AS (SELECT k.*, e.pid FROM keys k LEFT JOIN existing e USING (product_name, category_id)),
ids AS (
  SELECT product_name, category_id, pid AS product_id, false AS created
  FROM known WHERE pid IS NOT NULL
  UNION ALL
  SELECT product_name, category_id,
         (SELECT max(product_id) FROM products)
           + ROW_NUMBER() OVER (ORDER BY product_name, category_id), true
  FROM known WHERE pid IS NULL
),
masters AS (SELECT n.*, ids.product_id, ids.created FROM named n
            JOIN ids USING (product_name, category_id))"""

RESOLVE_MASTER_PRODUCTS_SQL = f"""
WITH {_MASTERS}
SELECT sheet, seq, product_name, category_id, product_id, created FROM masters
"""

UPSERT_LINKS_SQL = f"""
WITH {_MASTERS},
inc AS (
  SELECT store_id, uk, product_id, url FROM (
    SELECT *, {key_sql('url')} AS uk,
           ROW_NUMBER() OVER (PARTITION BY store_id, {key_sql('url')}
                              ORDER BY sheet DESC, seq DESC) AS rn
    FROM masters) WHERE rn = 1
),
cur AS (SELECT *, {key_sql('url')} AS uk FROM links),
upd AS (
  SELECT c.link_id, c.store_id,
         CASE WHEN i.url IS NOT NULL THEN i.product_id ELSE c.product_id END AS product_id,
         CASE WHEN i.url IS NOT NULL THEN i.url ELSE c.url END AS url,
         CASE WHEN i.url IS NOT NULL THEN true ELSE c.active END AS active
  FROM cur c LEFT JOIN inc i ON c.store_id = i.store_id AND c.uk = i.uk
),
fresh AS (
  SELECT i.* FROM inc i
  WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.store_id = i.store_id AND c.uk = i.uk)
),
ins AS (
  SELECT (SELECT max(link_id) FROM links) + ROW_NUMBER() OVER (ORDER BY store_id, uk)
           AS link_id, store_id, product_id, url, true AS active
  FROM fresh
)
SELECT * FROM upd UNION ALL SELECT * FROM ins
"""

CATEGORIZE_PRODUCTS_SQL = f"""
WITH r AS (SELECT kind, lower({_TRIM.format('pattern')}) AS p, category, priority
           FROM category_rules),
n AS (SELECT product_id, lower({_TRIM.format('product_name')}) AS n FROM products),
ex AS (
  SELECT product_id, arg_max(category, priority) AS c FROM n JOIN r ON r.kind = 'exact'
  AND r.p = n.n GROUP BY product_id
),
kw AS (
  SELECT product_id, arg_min(category, priority) AS c FROM n JOIN r ON r.kind = 'keyword'
  AND contains(n.n, r.p) GROUP BY product_id
)
SELECT n.product_id,
  CASE WHEN n.n IS NULL OR n.n = '' THEN 'Sin Categoría'
       ELSE coalesce(ex.c, kw.c, 'Sin Categoría') END AS category
FROM n LEFT JOIN ex USING (product_id) LEFT JOIN kw USING (product_id)
"""

CASCADE_DELETE_SQL = """
WITH gone_links AS (
  SELECT link_id FROM links WHERE store_id = 4
     OR product_id IN (SELECT product_id FROM products WHERE category_id = 9)
),
gone_runs AS (SELECT run_id FROM runs WHERE status = 'fallido')
SELECT price_id, link_id, run_id FROM prices
WHERE (link_id IS NULL OR link_id NOT IN (SELECT link_id FROM gone_links))
  AND (run_id IS NULL OR run_id NOT IN (SELECT run_id FROM gone_runs))
"""

CONSTRAINT_VIOLATIONS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'stores' AS table_name, 'pk_duplicate' AS rule, 'store_id' AS column_name,
         store_id AS row_id FROM stores WHERE store_id IS NOT NULL
         GROUP BY store_id HAVING count(*) > 1
  UNION ALL SELECT 'categories', 'pk_duplicate', 'category_id', category_id FROM categories
         WHERE category_id IS NOT NULL GROUP BY category_id HAVING count(*) > 1
  UNION ALL SELECT 'products', 'pk_duplicate', 'product_id', product_id FROM products
         WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
  UNION ALL SELECT 'links', 'pk_duplicate', 'link_id', link_id FROM links
         WHERE link_id IS NOT NULL GROUP BY link_id HAVING count(*) > 1
  UNION ALL SELECT 'runs', 'pk_duplicate', 'run_id', run_id FROM runs
         WHERE run_id IS NOT NULL GROUP BY run_id HAVING count(*) > 1
  UNION ALL SELECT 'prices', 'pk_duplicate', 'price_id', price_id FROM prices
         WHERE price_id IS NOT NULL GROUP BY price_id HAVING count(*) > 1
  UNION ALL SELECT 'links', 'fk_missing', 'product_id', link_id FROM links
         WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products
                                                             WHERE product_id IS NOT NULL)
  UNION ALL SELECT 'links', 'fk_missing', 'store_id', link_id FROM links
         WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores
                                                         WHERE store_id IS NOT NULL)
  UNION ALL SELECT 'products', 'fk_missing', 'category_id', product_id FROM products
         WHERE category_id IS NOT NULL AND category_id NOT IN (
           SELECT category_id FROM categories WHERE category_id IS NOT NULL)
  UNION ALL SELECT 'prices', 'fk_missing', 'link_id', price_id FROM prices
         WHERE link_id IS NOT NULL AND link_id NOT IN (SELECT link_id FROM links
                                                       WHERE link_id IS NOT NULL)
  UNION ALL SELECT 'prices', 'fk_missing', 'run_id', price_id FROM prices
         WHERE run_id IS NOT NULL AND run_id NOT IN (SELECT run_id FROM runs
                                                     WHERE run_id IS NOT NULL)
  UNION ALL SELECT 'stores', 'not_null', 'store', store_id FROM stores WHERE store IS NULL
  UNION ALL SELECT 'categories', 'not_null', 'category', category_id FROM categories
         WHERE category IS NULL
  UNION ALL SELECT 'products', 'not_null', 'product_name', product_id FROM products
         WHERE product_name IS NULL
  UNION ALL SELECT 'links', 'not_null', 'url', link_id FROM links WHERE url IS NULL
  UNION ALL SELECT 'prices', 'not_null', 'list_price', price_id FROM prices
         WHERE list_price IS NULL
  UNION ALL SELECT 'stores', 'too_long', 'store', store_id FROM stores WHERE length(store) > 100
  UNION ALL SELECT 'categories', 'too_long', 'category', category_id FROM categories
         WHERE length(category) > 100
  UNION ALL SELECT 'products', 'too_long', 'brand', product_id FROM products
         WHERE length(brand) > 100
  UNION ALL SELECT 'products', 'too_long', 'sku', product_id FROM products
         WHERE length(sku) > 100
  UNION ALL SELECT 'links', 'too_long', 'retail_code', link_id FROM links
         WHERE length(retail_code) > 100
  UNION ALL SELECT 'products', 'too_long', 'product_name', product_id FROM products
         WHERE length(product_name) > 255
  UNION ALL SELECT 'links', 'too_long', 'retail_name', link_id FROM links
         WHERE length(retail_name) > 255
  UNION ALL SELECT 'stores', 'too_long', 'base_url', store_id FROM stores
         WHERE length(base_url) > 255
  UNION ALL SELECT 'prices', 'precision', 'list_price', price_id FROM prices
         WHERE abs(list_price) >= 10000000000
  UNION ALL SELECT 'prices', 'precision', 'promo_price', price_id FROM prices
         WHERE abs(promo_price) >= 10000000000
  UNION ALL SELECT 'prices', 'precision', 'final_price', price_id FROM prices
         WHERE abs(final_price) >= 10000000000
)
"""

DEDUPLICATE_CATALOG_SQL = f"""
WITH p AS (
  SELECT product_id, CASE WHEN category_id IS NULL THEN product_id
    ELSE min(product_id) OVER (PARTITION BY product_name, category_id) END AS kept
  FROM products
),
keyed AS (
  SELECT link_id, product_id, store_id, {key_sql('url')} AS url_key,
         store_id IS NOT NULL AND regexp_matches(lower({_TRIM.format('url')}), '^https?://') AS web
  FROM links
),
l AS (
  SELECT link_id, product_id,
    CASE WHEN web THEN min(link_id) OVER (PARTITION BY web, store_id, url_key) ELSE link_id END AS kept
  FROM keyed
),
moved AS (
  SELECT price_id, run_id, coalesce(l.kept, prices.link_id) AS link_id FROM prices LEFT JOIN l USING (link_id)
)
SELECT price_id, run_id, m.link_id, p.kept AS product_id
FROM moved m LEFT JOIN l ON l.link_id = m.link_id LEFT JOIN p ON p.product_id = l.product_id
QUALIFY run_id IS NULL OR m.link_id IS NULL
  OR row_number() OVER (PARTITION BY run_id, m.link_id ORDER BY price_id DESC) = 1
"""

MATCH_NEW_PRODUCTS_SQL = f"""
WITH sheet AS ({INGEST_LINK_SHEETS_SQL}),
found AS (SELECT {_name_sql('url')} AS name FROM (SELECT {_TRIM.format('url')} AS url FROM sheet)),
new AS (
  SELECT name, count(*) AS links FROM found
  WHERE name <> 'Producto Desconocido' AND name NOT IN (SELECT product_name FROM products) GROUP BY name
),
known AS (SELECT DISTINCT product_name AS name FROM products WHERE product_name <> 'Producto Desconocido'),
split AS (
  SELECT name, links, list_filter(regexp_split_to_array(strip_accents(lower(name)), '[^\\p{{L}}\\p{{Nd}}]+'), lambda w: w <> '') AS w
  FROM (SELECT name, links FROM new UNION ALL SELECT name, NULL FROM known)
),
words AS (
  SELECT name, links, list_distinct(CASE WHEN regexp_full_match(w[-1], '[0-9]+') THEN w[:-2] ELSE w END) AS w FROM split
),
keyed AS (SELECT *, list_sort(list_filter(w, lambda x: regexp_matches(x, '[0-9]'))) AS sizes FROM words WHERE len(w) > 0)
SELECT a.name AS new_name, b.name AS product_name,
  CAST(len(list_intersect(a.w, b.w)) AS DOUBLE) / len(list_distinct(list_concat(a.w, b.w))) AS similarity, a.links
FROM keyed a JOIN keyed b ON a.links IS NOT NULL AND b.links IS NULL AND a.sizes = b.sizes
WHERE len(list_intersect(a.w, b.w)) >= 0.75 * len(list_distinct(list_concat(a.w, b.w)))
"""
