"""Extraction from stored pages: hand-made pages of each layout give the expected fields."""

from __future__ import annotations

import datetime
import decimal
import time

import pytest

from shelfscope.functions.html import read_page
from shelfscope.operators import extraction as X
from shelfscope.plans import extraction as P
from tests.conftest import sf_dir

T0 = datetime.datetime(2026, 12, 1, 10, 0, 0)
PAGE_COLUMNS = ("link_id long, store string, url string, final_url string, html string, "
                "fetch_error string, fetched_at timestamp")
# Made-up pages in the four store layouts, for the test only.
ALFA = ('<html><head><title>Leche Entera 1L | tienda</title></head><body><header>'
        '<span class="cart-total">$ 0,00</span></header><div class="product-container">'
        '<h1 class="product-name">Leche Entera 1L</h1><span class="selling-price">$ 1.234,50'
        '</span><span class="list-price">$ 1.500,00</span><span class="price" '
        'style="display:none">$ 1</span><div class="unit-price">Precio por litro: $ 1.234,50'
        '</div><div class="promo-badge">20 %OFF crédito</div><div class="promo-badge">Oferta'
        '</div><button class="btn-buy">Agregar</button></div><section class="related-products">'
        '<div class="item"><span class="price">$ 9.999,00</span></div></section>'
        '<script>var x = "<span class=\\"selling-price\\">$ 5</span>";</script></body></html>')
RIO = ('<html><head><title>Arroz 1Kg | tienda</title></head><body><main><h1></h1>'
       '<span class="brand">Arroz Largo 1Kg</span><p class="price-now">$3.930</p>'
       '<small class="unit">$7.860 x Kg</small><div class="stock-label">Sin stock</div>'
       '<button class="btn-buy disabled" disabled>Avisame</button></main></body></html>')
DELI = ('<html><head><title>Papa | tienda</title></head><body><div class="pdp"><div class="title">'
        'PAPA<br>Papa Negra X Kg</div><div class="price-box"><span class="best">$ 2.389,20</span>'
        '<span class="old" hidden>$ 9.410,00</span></div><span class="tag">2do al 70%</span>'
        '</div></body></html>')
DEPO_404 = ('<html><head><title>Ups! algo salió mal</title></head><body><div class="error-page">'
            '<h2>Lo sentimos</h2><p>El producto que buscás no existe o fue dado de baja.</p>'
            '</div></body></html>')
ALFA_NO_NAME = ('<html><head><title>x</title></head><body><div class="product-container">'
                '<span class="selling-price">$ 10,00</span></div></body></html>')


@pytest.fixture(scope="module")
def pages(spark):
    rows = [
        (1, "Alfa Market", "https://www.alfamarket.example/leche-entera-1l-123456/p", None, ALFA,
         None, T0),
        (2, "Súper Río", "https://superrio.example/arroz_largo_1kg_99.html", None, RIO, None, T0),
        (3, "Delimerc", "https://www.delimerc.example/productos/x/papa/", None, DELI, None, T0),
        (4, "Depósito Sur", "https://depositosur.example/a-1", None, DEPO_404, None, T0),
        (5, "Alfa Market", "https://www.alfamarket.example/yerba-suave-500g-7654321/p", None,
         ALFA_NO_NAME, None, T0),
        (6, "Delimerc", "https://www.delimerc.example/productos/x/y/", None, None, "timeout", T0),
    ]
    return spark.createDataFrame(
        rows, "link_id long, store string, url string, final_url string, html string, "
              "fetch_error string, fetched_at timestamp")


@pytest.fixture(scope="module")
def links(spark):
    return spark.createDataFrame([(i, f"u{i}") for i in range(1, 7)], "link_id long, url string")


def test_observations(spark, pages, links):
    got = {r.link_id: r for r in X.extract_observations(pages, links).collect()}
    a = got[1]
    assert (a.name, a.list_price, a.promo_price) == ("Leche Entera 1L", "1500.00", "1234.50")
    assert (a.unit_price, a.unit, a.error_type) == ("1234.50", "litro", None)
    assert a.promotions == "20% off crdito"
    r = got[2]
    assert (r.name, r.list_price, r.promo_price, r.unit, r.error_type) == (
        "Arroz Largo 1Kg", "3930.00", "3930.00", "kg", "no_disponible")
    d = got[3]
    assert (d.name, d.list_price, d.promotions) == ("PAPA\nPapa Negra X Kg", "2389.20",
                                                     "2do al 70%")
    assert got[4].error_type == "404"
    assert (got[5].name, got[5].error_type) == ("Yerba Suave 500G", None)
    assert got[6].error_type == "exception"
    assert got[1].url == "u1"


def test_price_ranking_skips_decoys(spark, pages):
    ranked = X.rank_price_candidates(pages).filter("own_price").collect()
    own = {r.link_id: r.value for r in ranked}
    assert own[1] == decimal.Decimal("1234.50")
    assert own[3] == decimal.Decimal("2389.20")


def test_summary_counts_every_page(spark, pages, links):
    validated = X.validate_links(pages)
    rows = X.validation_summary(validated).collect()
    assert sum(r.links for r in rows) == 6
    assert {r.total_links for r in rows} == {6}
    assert rows[0].valid_links + rows[0].invalid_links == 6


@pytest.mark.parametrize("name", ["page_candidates", "resolve_names", "resolve_price_pairs",
                                  "rank_price_candidates", "resolve_unit_prices",
                                  "collect_promotions", "flag_error_pages",
                                  "resolve_availability", "extract_observations",
                                  "validate_links", "validation_summary", "extract_pages"])
def test_jobs_run_on_tables(spark, name):
    df = getattr(P, name)(spark, sf_dir("sf0.001"))
    assert df.count() > 0


def test_one_observation_per_page(spark):
    folder = sf_dir("sf0.001")
    pages = spark.read.parquet(folder + "/product_pages.parquet")
    assert P.extract_observations(spark, folder).count() == pages.count()


def test_odd_pages_keep_one_row_each(spark, links):
    """Repeated pages, empty markup and a page with no known element, one row per input row."""
    rows = [
        (1, "Alfa Market", "https://www.alfamarket.example/leche-entera-1l-123456/p", None, ALFA,
         None, T0),
        (1, "Alfa Market", "https://www.alfamarket.example/leche-entera-1l-123456/p", None, ALFA,
         None, T0),
        (2, "Súper Río", "https://superrio.example/x_1.html", None, "", None, T0),
        (3, "Delimerc", "https://www.delimerc.example/productos/x/y/", None,
         "<html><body><p>nada</p></body></html>", None, T0),
        (4, "Mercado Norte", "https://mercadonorte.example/a", None, ALFA, None, T0),
    ]
    pages = spark.createDataFrame(
        rows, "link_id long, store string, url string, final_url string, html string, "
              "fetch_error string, fetched_at timestamp")
    got = sorted((r.link_id, r.error_type, r.name) for r in
                 X.extract_observations(pages, links).collect())
    assert got[0] == got[1] == (1, None, "Leche Entera 1L")
    assert got[2][:2] == (2, "SIN_DATOS")
    assert got[3][:2] == (3, "SIN_DATOS")
    # A store without a profile still gets the shared rules (name from <h1>, any price).
    assert got[4][0] == 4 and len(got) == 5


def _parsed(html):
    """Paragraphs, headings and spans of a page as (tag, text, context)."""
    anything = X.Match("name", 1, innermost=False)
    _, _, found = read_page(html, lambda tag, *_: anything if tag in ("p", "h1", "span") else None)
    return [(e.tag, e.text, e.context) for e in found]


def test_a_very_long_text_is_one_element():
    text = "x" * 1_000_000
    assert _parsed(f"<p>{text}</p><p>y</p>") == [("p", text, "main"), ("p", "y", "main")]


def test_an_elements_text_includes_its_children():
    assert _parsed('<p>a <a href="x">b <i><u>c</u></i></a>&amp;<br>d<script>e</script></p>') == [
        ("p", "a b c&\nd", "main")]
    assert _parsed('<span class="selling-price"><b>$ 10</b>,00</span>') == [("span", "$ 10,00", "main")]


def test_all_header_blocks_are_read():
    page = "<header><p>a</p></header><main><p>b</p></main><header><h1>c</h1></header>"
    assert _parsed(page) == [("p", "a", "header"), ("p", "b", "main"), ("h1", "c", "header")]


def test_stray_and_missing_closing_tags():
    assert _parsed("</div><div><p>a<span>b</div></p>c") == [("p", "ab", "main"), ("span", "b", "main")]
    title, text, _ = read_page("<title>t</title><div hidden>x</div><p>a</p>b <i>c", lambda *_: None)
    assert (title, text) == ("t", "a b c")


def test_many_open_elements_take_little_time():
    started = time.monotonic()
    page = "<div>" * 50_000 + "<span class=price>$ 1</span>"
    assert len(_parsed(page)) == 1
    assert time.monotonic() - started < 10


# Made-up pages with nested markup, for the test only.
NESTED = [
    ("Alfa Market", '<div class="product-container"><h1 class="product-name">Pan <em>Largo</em></h1>'
     '<span class="selling-price"><b class="x">$ 10</b>,00</span><div class="list-price"><span>$</span>'
     '<span>12,<sup>50</sup></span></div></div>', "Pan Largo", "12.50", "10.00", None),
    ("Depósito Sur", '<h1 class="name">Sal</h1><div class="product-price"><span>$</span><span>1.024,00'
     '</span></div><div class="stock">Sin <a>stock</a></div>', "Sal", None, None, "no_disponible"),
    ("Súper Río", '<h1>Té</h1><div class="price-box"><i class="price">$ 7</i></div>', "Té", "7.00", "7.00", None),
    ("Súper Río", '<h1>Té</h1><div class="error-page"><p>adiós</p></div>', "Té", None, None, "404"),
]


@pytest.mark.parametrize("store, html, name, listed, selling, error", NESTED)
def test_nested_markup_is_read_whole(spark, store, html, name, listed, selling, error):
    pages = spark.createDataFrame([(1, store, "u", None, html, None, T0)], PAGE_COLUMNS)
    r = X.page_observations(pages).first()
    assert (r.name, r.list_price, r.promo_price, r.error_type) == (name, listed, selling, error)
