"""Catalog seeding and upkeep: workbook sheets to stores, categories, products, links.

The catalog workbook has one sheet per store (category label and product
URL per row) and two dimension sheets, ``Supermercados`` and ``Categorias``.
Names are matched on normalized keys (:func:`match_key`), so spelling,
accents and stray spaces do not create duplicates.  Existing ids are always
kept; new rows get ids above the current maximum (:func:`assign_ids`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.text import match_key, product_name_from_url, trim_space
from shelfscope.operators.ids import assign_ids, max_id
from shelfscope.session import checked_broadcast

STORES_SHEET = "Supermercados"
CATEGORIES_SHEET = "Categorias"
DEFAULT_CATEGORY = "Sin Categoría"
# Flag words of the dimension sheets (compared lower-cased and trimmed).
TRUE_WORDS = ["true", "1", "yes", "si"]
FALSE_WORDS = ["false", "0", "no"]
# Dimension tables (stores, categories, rule sets) are broadcast below this size.
DIMENSION_ROWS = 100_000
# Category rules are turned into one column expression up to this many rules.
MAX_RULES = 10_000


def ingest_link_sheets(workbook: DataFrame) -> DataFrame:
    """Rows of the store sheets with both a label and a URL, unchanged."""
    return (workbook
            .filter(~F.col("sheet").isin(STORES_SHEET, CATEGORIES_SHEET)
                    & F.col("label").isNotNull() & F.col("url").isNotNull())
            .select("sheet", "seq", "label", "url"))


def _flag(text) -> F.Column:
    t = F.lower(trim_space(text))
    return (F.when(t.isNull() | (t == ""), F.lit(True))
            .when(t.isin(*TRUE_WORDS), F.lit(True))
            .when(t.isin(*FALSE_WORDS), F.lit(False)))


def _latest_dimension_rows(workbook: DataFrame, sheet: str) -> DataFrame:
    """Per normalized name, the row of ``sheet`` with the greatest seq."""
    rows = (workbook.filter((F.col("sheet") == sheet) & F.col("name").isNotNull()
                            & (trim_space(F.col("name")) != ""))
            .withColumn("_key", match_key(F.col("name"))))
    newest = F.max_by(F.struct(trim_space(F.col("name")).alias("name"), "base_url", "active"),
                      F.col("seq"))
    return (rows.groupBy("_key").agg(newest.alias("_r"))
            .select("_key", "_r.name", "_r.base_url", "_r.active"))


def upsert_stores(workbook: DataFrame, stores: DataFrame) -> DataFrame:
    """Stores after applying the Supermercados sheet: matches updated, new keys added."""
    sheet = _latest_dimension_rows(workbook, STORES_SHEET).select(
        "_key", F.col("name").alias("_store"), F.col("base_url").alias("_base_url"),
        _flag(F.col("active")).alias("_active"))
    sheet = checked_broadcast(sheet, DIMENSION_ROWS)
    current = stores.withColumn("_key", match_key(F.col("store")))
    updated = (current.join(sheet, "_key", "left")
               .select("store_id",
                       F.coalesce(F.col("_store"), F.col("store")).alias("store"),
                       F.when(F.col("_store").isNotNull(), F.col("_base_url"))
                        .otherwise(F.col("base_url")).alias("base_url"),
                       F.when(F.col("_store").isNotNull(), F.col("_active"))
                        .otherwise(F.col("active")).alias("active"),
                       F.lit(False).alias("inserted")))
    new = sheet.join(current.select("_key"), "_key", "left_anti")
    new = assign_ids(new, ["_key"], max_id(stores, "store_id"), "store_id")
    inserted = new.select("store_id", F.col("_store").alias("store"),
                          F.col("_base_url").alias("base_url"),
                          F.col("_active").alias("active"), F.lit(True).alias("inserted"))
    return updated.unionByName(inserted)


def upsert_categories(workbook: DataFrame, categories: DataFrame) -> DataFrame:
    """Categories after applying the Categorias sheet; the last spelling wins."""
    sheet = _latest_dimension_rows(workbook, CATEGORIES_SHEET).select(
        "_key", F.col("name").alias("_category"))
    sheet = checked_broadcast(sheet, DIMENSION_ROWS)
    current = categories.withColumn("_key", match_key(F.col("category")))
    updated = (current.join(sheet, "_key", "left")
               .select("category_id",
                       F.coalesce(F.col("_category"), F.col("category")).alias("category"),
                       F.lit(False).alias("inserted")))
    new = sheet.join(current.select("_key"), "_key", "left_anti")
    new = assign_ids(new, ["_key"], max_id(categories, "category_id"), "category_id")
    return updated.unionByName(new.select("category_id", F.col("_category").alias("category"),
                                          F.lit(True).alias("inserted")))


def resolve_seed_links(sheet_links: DataFrame, stores: DataFrame,
                       categories: DataFrame) -> DataFrame:
    """Store by sheet name and category by label, on normalized keys; unknowns flagged."""
    st = checked_broadcast(
        stores.groupBy(match_key(F.col("store")).alias("_skey"))
        .agg(F.min("store_id").alias("store_id")), DIMENSION_ROWS)
    ct = checked_broadcast(
        categories.groupBy(match_key(F.col("category")).alias("_ckey"))
        .agg(F.min("category_id").alias("category_id")), DIMENSION_ROWS)
    rows = (sheet_links
            .withColumn("_skey", match_key(F.col("sheet")))
            .withColumn("_ckey", match_key(F.col("label")))
            .join(st, "_skey", "left").join(ct, "_ckey", "left"))
    reason = (F.when(F.col("store_id").isNull(), F.lit("unknown_store"))
              .when(F.col("category_id").isNull(), F.lit("unknown_category")))
    return rows.select("sheet", "seq", "store_id", "category_id",
                       trim_space(F.col("url")).alias("url"), reason.alias("reason"))


def resolve_master_products(resolved: DataFrame, products: DataFrame) -> DataFrame:
    """Master product per (URL-derived name, category): existing id, else a new one."""
    rows = (resolved.filter(F.col("reason").isNull())
            .withColumn("product_name", product_name_from_url(F.col("url"))))
    existing = (products.filter(F.col("product_name").isNotNull()
                                & F.col("category_id").isNotNull())
                .groupBy("product_name", "category_id")
                .agg(F.min("product_id").alias("_pid")))
    keys = rows.select("product_name", "category_id").distinct()
    known = keys.join(existing, ["product_name", "category_id"], "left")
    new = assign_ids(known.filter(F.col("_pid").isNull()).drop("_pid"),
                     ["product_name", "category_id"], max_id(products, "product_id"), "_new")
    ids = (known.filter(F.col("_pid").isNotNull())
           .select("product_name", "category_id", F.col("_pid").alias("product_id"),
                   F.lit(False).alias("created"))
           .unionByName(new.select("product_name", "category_id",
                                   F.col("_new").alias("product_id"),
                                   F.lit(True).alias("created"))))
    return (rows.join(ids, ["product_name", "category_id"])
            .select("sheet", "seq", "store_id", "url", "product_name", "category_id",
                    "product_id", "created"))


def new_products(masters: DataFrame) -> DataFrame:
    """Product rows created by :func:`resolve_master_products` (one per new id)."""
    return (masters.filter(F.col("created"))
            .select("product_id", "product_name", "category_id").distinct())


LINK_COLUMNS = ["link_id", "store_id", "product_id", "url", "active"]


def upsert_links(masters: DataFrame, links: DataFrame) -> DataFrame:
    """Next links table: sheet keys (store, normalized URL) update or insert links."""
    newest = F.max_by(F.struct("product_id", "url"), F.struct("sheet", "seq"))
    incoming = (masters.withColumn("_ukey", match_key(F.col("url")))
                .groupBy("store_id", "_ukey").agg(newest.alias("_r"))
                .select("store_id", "_ukey", F.col("_r.product_id").alias("_product_id"),
                        F.col("_r.url").alias("_url")))
    current = links.select(*LINK_COLUMNS).withColumn("_ukey", match_key(F.col("url")))
    joined = current.join(incoming, ["store_id", "_ukey"], "left")
    hit = F.col("_url").isNotNull()
    updated = joined.select(
        "link_id", "store_id",
        F.when(hit, F.col("_product_id")).otherwise(F.col("product_id")).alias("product_id"),
        F.when(hit, F.col("_url")).otherwise(F.col("url")).alias("url"),
        F.when(hit, F.lit(True)).otherwise(F.col("active")).alias("active"))
    fresh = incoming.join(current.select("store_id", "_ukey"), ["store_id", "_ukey"],
                          "left_anti")
    fresh = assign_ids(fresh, ["store_id", "_ukey"], max_id(links, "link_id"), "link_id")
    inserted = fresh.select("link_id", "store_id", F.col("_product_id").alias("product_id"),
                            F.col("_url").alias("url"), F.lit(True).alias("active"))
    return updated.unionByName(inserted)


def _category_by_expression(n: Column, rules: list) -> Column:
    """The rules, in order of priority, as one expression over the name ``n``."""
    exact = {r.pattern: r.category for r in rules if r.kind == "exact"}  # the last one wins
    keywords = [F.struct(F.lit(r.pattern).alias("p"), F.lit(r.category).alias("c"))
                for r in rules if r.kind == "keyword"]
    found = [F.lit(None).cast("string")]
    if exact:
        found.append(F.try_element_at(F.create_map(*[F.lit(x) for kv in exact.items() for x in kv]), n))
    if keywords:
        found.append(F.try_element_at(F.filter(F.array(*keywords), lambda x: F.instr(n, x["p"]) > 0), F.lit(1))["c"])
    return F.coalesce(*found)


def _category_by_join(named: DataFrame, rules: DataFrame) -> DataFrame:
    """(n, found): each distinct name meets exact rules as a whole and keywords by its substrings."""
    names = named.select("n").distinct()
    order = F.struct("priority", "pattern", "category")
    exact = rules.where("kind = 'exact'").groupBy("pattern").agg(F.max_by("category", order).alias("exact"))
    keywords = rules.where("kind = 'keyword'").groupBy("pattern").agg(F.min(order).alias("rule"))
    lengths = [r[0] for r in keywords.select(F.length("pattern")).distinct().collect()]

    def pieces_of(length: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length("n") - length + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.substr("n", i, F.lit(length)))

    none = F.array().cast("array<string>")
    pieces = F.array_distinct(F.flatten(F.array(none, *map(pieces_of, lengths))))
    inside = (names.select("n", F.explode(pieces).alias("pattern")).join(keywords, "pattern")
              .groupBy("n").agg(F.min("rule").alias("rule")))
    return (names.join(exact.withColumnRenamed("pattern", "n"), "n", "left").join(inside, "n", "left")
            .select("n", F.coalesce("exact", "rule.category").alias("found")))


def categorize_products(products: DataFrame, rules: DataFrame, max_rules: int = MAX_RULES) -> DataFrame:
    """Category per product: exact name rule, else first contained keyword, else default.

    A rule set of up to ``max_rules`` becomes one column expression, so products are
    scanned once with no join; a larger one is joined to the names and their substrings.
    """
    cleaned = rules.select("kind", F.lower(trim_space(F.col("pattern"))).alias("pattern"), "category", "priority")
    named = products.select("product_id", F.lower(trim_space(F.col("product_name"))).alias("n"))
    rows = cleaned.limit(max_rules + 1).collect()
    if len(rows) <= max_rules:
        rows.sort(key=lambda r: (r.priority, r.pattern, r.category))
        found = named.withColumn("found", _category_by_expression(F.col("n"), rows))
    else:
        found = named.join(_category_by_join(named, cleaned), "n", "left")
    category = F.when(F.col("n") != "", F.col("found"))
    return found.select("product_id", F.coalesce(category, F.lit(DEFAULT_CATEGORY)).alias("category"))


def cascade_delete(stores_del: DataFrame, products_del: DataFrame, links_del: DataFrame,
                   runs_del: DataFrame, categories_del: DataFrame, links: DataFrame,
                   products: DataFrame, prices: DataFrame) -> tuple[DataFrame, DataFrame,
                                                                     DataFrame]:
    """Apply deletes along the schema's cascade and set-null rules.

    Each ``*_del`` frame holds one id column (``store_id``, ``product_id``,
    ``link_id``, ``run_id``, ``category_id``).  Deletes travel as anti joins,
    so delete lists of any size stay distributed.  Returns the surviving
    links, the products (deleted ones gone, deleted categories nulled) and
    the surviving prices.
    """
    gone_links = (links.join(stores_del, "store_id", "left_semi").select("link_id")
                  .unionByName(links.join(products_del, "product_id", "left_semi")
                               .select("link_id"))
                  .unionByName(links_del.select("link_id")))
    links_next = links.join(gone_links, "link_id", "left_anti")
    cats = categories_del.select(F.col("category_id").alias("_cat"), F.lit(True).alias("_del"))
    products_next = (products.join(products_del, "product_id", "left_anti")
                     .join(cats, F.col("category_id") == F.col("_cat"), "left")
                     .withColumn("category_id", F.when(F.col("_del"), F.lit(None).cast("long"))
                                 .otherwise(F.col("category_id")))
                     .drop("_cat", "_del"))
    prices_next = (prices.join(gone_links, "link_id", "left_anti")
                   .join(runs_del, "run_id", "left_anti"))
    return links_next, products_next, prices_next


# Column limits of the operational schema: (table, column, max characters).
LENGTH_LIMITS = [
    ("stores", "store", 100), ("categories", "category", 100), ("products", "brand", 100),
    ("products", "sku", 100), ("links", "retail_code", 100),
    ("products", "product_name", 255), ("links", "retail_name", 255),
    ("stores", "base_url", 255),
]
NOT_NULL = [("stores", "store"), ("categories", "category"), ("products", "product_name"),
            ("links", "url"), ("prices", "list_price")]
# (table, column, referenced table, referenced key)
FOREIGN_KEYS = [("links", "product_id", "products", "product_id"),
                ("links", "store_id", "stores", "store_id"),
                ("products", "category_id", "categories", "category_id"),
                ("prices", "link_id", "links", "link_id"),
                ("prices", "run_id", "runs", "run_id")]
PRIMARY_KEYS = {"stores": "store_id", "categories": "category_id", "products": "product_id",
                "links": "link_id", "runs": "run_id", "prices": "price_id"}
MONEY_COLUMNS = [("prices", "list_price"), ("prices", "promo_price"),
                 ("prices", "final_price")]
MAX_INTEGER_DIGITS = 10


def constraint_violations(frames: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, rule, column, row id) that breaks a schema rule."""
    parts = []

    def emit(df: DataFrame, table: str, rule: str, column: str) -> None:
        pk = PRIMARY_KEYS[table]
        parts.append(df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                               F.lit(column).alias("column_name"),
                               F.col(pk).cast("long").alias("row_id")))

    for table, pk in PRIMARY_KEYS.items():
        dup = (frames[table].filter(F.col(pk).isNotNull()).groupBy(pk)
               .agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1))
        emit(dup, table, "pk_duplicate", pk)
    for table, col, ref, key in FOREIGN_KEYS:
        keys = frames[ref].select(F.col(key).alias(col)).filter(F.col(col).isNotNull())
        missing = (frames[table].filter(F.col(col).isNotNull())
                   .join(keys, col, "left_anti"))
        emit(missing, table, "fk_missing", col)
    # All rules on single values of a table are tested in one scan.
    bound = F.lit(10 ** MAX_INTEGER_DIGITS)
    broken = [(t, "not_null", c, F.col(c).isNull()) for t, c in NOT_NULL]
    broken += [(t, "too_long", c, F.char_length(F.col(c)) > limit) for t, c, limit in LENGTH_LIMITS]
    broken += [(t, "precision", c, F.abs(F.col(c)) >= bound) for t, c in MONEY_COLUMNS]
    for table, pk in PRIMARY_KEYS.items():
        tests = [F.when(test, F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column_name")))
                 for t, rule, c, test in broken if t == table]
        if tests:
            found = frames[table].select(F.col(pk).cast("long").alias("row_id"), F.explode(F.array_compact(F.array(*tests))).alias("r"))
            parts.append(found.select(F.lit(table).alias("table_name"), "r.rule", "r.column_name", "row_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()
