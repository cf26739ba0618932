"""Catalog jobs agree with their SQL statements and with small hand-made sheets."""

from __future__ import annotations

import pytest

from shelfscope.operators import catalog as C
from shelfscope.plans import catalog as P
from shelfscope.tables import read_table, table_path
from tests.conftest import compare_with_sql, sf_dir

CASES = [
    ("ingest_link_sheets", P.ingest_link_sheets, P.INGEST_LINK_SHEETS_SQL),
    ("upsert_stores", P.upsert_stores, P.UPSERT_STORES_SQL),
    ("upsert_categories", P.upsert_categories, P.UPSERT_CATEGORIES_SQL),
    ("resolve_seed_links", P.resolve_seed_links, P.RESOLVE_SEED_LINKS_SQL),
    ("derive_product_names", P.derive_product_names, P.DERIVE_PRODUCT_NAMES_SQL),
    ("derive_match_keys", P.derive_match_keys, P.DERIVE_MATCH_KEYS_SQL),
    ("resolve_master_products", P.resolve_master_products, P.RESOLVE_MASTER_PRODUCTS_SQL),
    ("upsert_links", P.upsert_links, P.UPSERT_LINKS_SQL),
    ("categorize_products", P.categorize_products, P.CATEGORIZE_PRODUCTS_SQL),
    ("cascade_delete", P.cascade_delete, P.CASCADE_DELETE_SQL),
    ("constraint_violations", P.constraint_violations, P.CONSTRAINT_VIOLATIONS_SQL),
    ("seed_catalog", P.seed_catalog, P.UPSERT_LINKS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, fn, sql):
    compare_with_sql(spark, fn, sql, sf_dir(folder))


def test_keywords_match_inside_words_and_last_exact_rule_wins(spark):
    products = spark.createDataFrame(
        [(1, "Pantenol Crema"), (2, " MANTECA "), (3, ""), (4, None), (5, "Té Verde"),
         (6, "Te Verde")], "product_id long, product_name string")
    rules = spark.createDataFrame(
        [("exact", "manteca", "Aceites y Grasas", 1), ("exact", " Manteca", "Lácteos", 2),
         ("keyword", "pan", "Panadería", 100), ("keyword", "crema", "Lácteos", 101),
         ("keyword", "té", "Bebidas", 102)],
        "kind string, pattern string, category string, priority long")
    got = {r.product_id: r.category for r in C.categorize_products(products, rules).collect()}
    assert got == {1: "Panadería", 2: "Lácteos", 3: "Sin Categoría", 4: "Sin Categoría",
                   5: "Bebidas", 6: "Sin Categoría"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_seeding_from_its_own_output_changes_nothing(spark, folder, tmp_path):
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    P.seed_catalog(spark, sf_dir(folder), first)
    spark.read.parquet(table_path(sf_dir(folder), "workbook_rows")).write.parquet(table_path(first, "workbook_rows"))
    P.seed_catalog(spark, first, second)
    for name in ("stores", "categories", "products", "links"):
        given, old, new = (spark.read.parquet(table_path(root, name)) for root in (sf_dir(folder), first, second))
        assert old.columns == given.columns
        assert old.count() >= given.count() and old.exceptAll(new).count() == new.exceptAll(old).count() == 0
    kept = ["link_id", "retail_name", "synced_at"]
    given = spark.read.parquet(table_path(sf_dir(folder), "links")).select(kept)
    assert given.exceptAll(spark.read.parquet(table_path(first, "links")).select(kept)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rules_beyond_one_expression_are_joined(spark, folder):
    t = [read_table(spark, sf_dir(folder), name) for name in ("products", "category_rules")]
    few, many = C.categorize_products(*t), C.categorize_products(*t, max_rules=3)
    assert sorted(few.collect(), key=str) == sorted(many.collect(), key=str)


def test_more_rules_than_one_expression_holds(spark):
    products = spark.createDataFrame([(1, "Pan de 10007"), (2, "k5"), (3, "")], "product_id long, product_name string")
    rules = spark.range(C.MAX_RULES + 10).selectExpr(
        "'keyword' AS kind", "string(id) AS pattern", "concat('c', id) AS category", "id AS priority")
    assert sorted(map(tuple, C.categorize_products(products, rules).collect())) == [
        (1, "c0"), (2, "c5"), (3, "Sin Categoría")]


def test_every_broken_rule_of_a_row_is_listed(spark):
    """Made-up prices with an amount that the schema cannot hold."""
    frames = {name: read_table(spark, sf_dir("sf0.001"), name) for name in ("stores", "categories", "products", "links", "runs")}
    link = frames["links"].first().link_id
    frames["prices"] = spark.sql(f"""SELECT * FROM VALUES (1L, {link}L, 1L, 10000000000.00BD, null, null),
        (2L, {link}L, 1L, null, -10000000000.00BD, 9999999999.99BD)
        AS t(price_id, link_id, run_id, list_price, promo_price, final_price)""")
    found = C.constraint_violations(frames).where("table_name = 'prices'").collect()
    assert sorted(map(tuple, found)) == [("prices", "not_null", "list_price", 2), ("prices", "precision", "list_price", 1),
                                         ("prices", "precision", "promo_price", 2)]
