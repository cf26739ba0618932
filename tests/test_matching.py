"""Completed links and matched names: SQL on whole tables, exact results on made-up rows."""

from __future__ import annotations

import datetime
import os

import pytest

from shelfscope.operators import matching as M
from shelfscope.plans import catalog
from shelfscope.tables import read_table, table_path
from tests.conftest import compare_with_sql, data_root

T0 = datetime.datetime(2026, 1, 1)


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_matches_equal_sql(spark, folder):
    compare_with_sql(spark, catalog.match_new_products, catalog.MATCH_NEW_PRODUCTS_SQL, os.path.join(data_root(), folder))


@pytest.mark.parametrize("a, b, alike", [
    ("Banana Nativa 500G 7131", "Nativa Banana 500G", True), ("Té, Verde!", "te verde", True), ("7131", "7131 7131", False),
    ("Pan Pan 1Kg", "pan 1KG 12", True), ("Pan 1Kg", "Pan 2Kg", False)])
def test_words(spark, a, b, alike):
    r = spark.createDataFrame([(a, b)], "a string, b string").select(M.name_words("a").alias("a"), M.name_words("b").alias("b")).first()
    assert (sorted(r.a) == sorted(r.b)) == alike


def test_completed_links(spark):
    """Made-up links, visits and products."""
    links = spark.createDataFrame(
        [(1, 1, " HTTPS://x.ar/pan-lactal-00123/p", None, None), (2, 1, "https://x.ar/te_9.html?a=1", "old", "c"), (3, 1, "BAJA_3", None, "c"),
         (4, 7, "https://x.ar/sin-codigo", None, None), (5, None, "x.ar/a-12", None, None), (6, 1, "http://x.ar/b-c", None, None)],
        "link_id long, product_id long, url string, retail_name string, retail_code string")
    products = spark.createDataFrame([(1, "Producto Desconocido"), (9, "Pan"), (7, "Otro"), (8, "Pan")], "product_id long, product_name string")
    raw = spark.createDataFrame(
        [(1, T0, 1, "Inicio > Pan", None), (1, T0, 2, " ", None), (1, T0, 3, "Error", "404"), (4, T0, 1, "Sal", None),
         (6, T0, 1, "Miel", None), (6, T0, 0, "Pan", None)],
        "link_id long, snapshot_ts timestamp, seq long, name string, error_type string")
    moved, after = M.complete_links(links, products.selectExpr("*", "timestamp(null) AS created_at"), raw)
    assert sorted((r.link_id, r.product_id, r.retail_name, r.retail_code) for r in moved.collect()) == [
        (1, 8, "Pan", "00123"), (2, 11, "old", "9"), (3, 1, None, "c"), (4, 7, "Sal", None), (5, None, None, None), (6, 10, "Miel", None)]
    assert sorted((r.product_id, r.product_name) for r in after.collect() if r.product_id > 9) == [(10, "Miel"), (11, "old")]


def test_completing_again_changes_nothing(spark, tmp_path):
    given, first, second = os.path.join(data_root(), "odd"), str(tmp_path / "first"), str(tmp_path / "second")
    rows = catalog.complete_links(spark, given, first)
    assert rows.count() == read_table(spark, given, "links").count() and rows.where("retail_code IS NOT NULL").count()
    spark.read.parquet(table_path(given, "raw_observations")).write.parquet(table_path(first, "raw_observations"))
    catalog.complete_links(spark, first, second)
    for name in ("links", "products"):
        old, new = read_table(spark, first, name), read_table(spark, second, name)
        assert old.exceptAll(new).count() == new.exceptAll(old).count() == 0
