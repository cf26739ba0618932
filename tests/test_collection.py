"""Pages to a loaded run: exact rows from made-up pages, and plain expressions over whole tables."""

from __future__ import annotations

import datetime
import html as entities
import os
import re
from decimal import Decimal as D

import pytest

from shelfscope.plans import collection
from shelfscope.tables import read_table
from tests.conftest import data_root, duck

CLASSES = {"Alfa Market": ("selling-price", "list-price"), "Súper Río": ("price-now", "price-before"),
           "Delimerc": ("best", "old"), "Depósito Sur": ("product-price", "product-price")}
T0 = datetime.datetime(2026, 12, 1, 10)


def _price(page: str, name: str, store: str):
    """Price of the first element with the class; good for elements without child elements."""
    found = re.search(rf'<\w+ class="{name}"([^>]*)>([^<]*)<', page)
    if not found or (store == "Delimerc" and name == "old" and "hidden" in found[1]):
        return None
    digits = re.sub("[^0-9,]", "", found[2]).replace(",", ".")
    return D(digits).quantize(D("0.01")) if digits else None


def _expected(folder: str):
    """(link, list price, selling price) by plain regular expressions."""
    _, rows = duck("SELECT link_id, store, html, fetched_at FROM product_pages WHERE html IS NOT NULL", folder)
    best = {}
    for link, store, page, at in rows:
        selling, listed = (_price(page, c, store) for c in CLASSES[store])
        listed = selling if listed is None else listed
        body = re.sub(r'(?s)<script.*?</script>|<span [^>]*display:none.*?</span>', "", page)
        text = entities.unescape(re.sub("<[^>]*>", "\n", body))
        if not listed or (store == "Alfa Market" and "404" in text):
            continue
        if store in ("Alfa Market", "Depósito Sur") and "sin stock" in text.lower():
            continue
        best[link] = max(best.get(link, (at, D(0), D(0))), (at, listed, selling or D(0)))
    return sorted((k, v[1], v[2] or None) for k, v in best.items())


@pytest.fixture
def folder(spark, tmp_path):
    """Made-up pages of a few links; the newest page with a price counts."""
    def sold(price, listed=None):
        return (f'<h1 class="product-name">x</h1><p class="selling-price"><b>$ {price}</b></p>'
                + (f'<p class="list-price">{listed}</p>' if listed else ""))
    later = T0 + datetime.timedelta(microseconds=5)
    pages = [
        (1, "Alfa Market", sold("10,00"), T0), (1, "Alfa Market", sold("9,00", "11,00"), later),
        (1, "Alfa Market", sold("9,00", "12,00"), later), (1, "Alfa Market", None, later + (later - T0)),
        (2, "Alfa Market", sold("1.404,00"), T0), (3, "Alfa Market", sold("10,00") + "SIN  stock", T0),
        (4, "Alfa Market", sold("0,00", "5"), T0), (5, "Alfa Market", sold("5", "0"), T0),
        (6, "Alfa Market", '<b class="price">$ 3</b>', T0), (7, "Súper Río", '<i class="price-now">$ 404</i>sin stock', T0),
        (8, "Delimerc", '<i class="best">$ 4</i><div style="display: none"><i class="old">$ 9</i></div>', T0)]
    root = str(tmp_path / "in")
    columns = "link_id long, store string, html string, fetched_at timestamp"
    made = spark.createDataFrame(pages, columns).selectExpr(
        "*", "'u' AS url", "'u' AS final_url", "string(null) AS fetch_error")
    made.write.parquet(f"{root}/product_pages.parquet")
    read_table(spark, os.path.join(data_root(), "odd"), "prices").write.parquet(f"{root}/prices.parquet")
    spark.createDataFrame([(4,)], "run_id long").selectExpr(
        "run_id", "timestamp(null) AS started_at", "'exitoso' AS status", "0L AS items_attempted",
        "0L AS items_loaded", "string(null) AS error_log").write.parquet(f"{root}/runs.parquet")
    return root


def test_made_up_pages(spark, folder, tmp_path):
    out = str(tmp_path / "out")
    for _ in range(2):  # collecting again replaces the run
        rows = collection.collect_run(spark, folder, out).orderBy("link_id").collect()
        newest = T0 + datetime.timedelta(microseconds=10)
        assert [tuple(r) for r in rows] == [
            (5, 1, D("12.00"), D("9.00"), D("9.00"), newest), (5, 4, D("5.00"), None, D("5.00"), newest),
            (5, 7, D("404.00"), D("404.00"), D("404.00"), newest), (5, 8, D("4.00"), D("4.00"), D("4.00"), newest)]
    report = spark.read.option("header", True).csv(f"{out}/failure_reports")
    errors = {(r.seq, r.error_type) for r in report.collect()}
    assert sorted(e or "" for _, e in errors) == [
        "", "404", "exception", "no_disponible", "no_name", "no_name", "no_price"]
