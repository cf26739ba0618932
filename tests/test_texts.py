"""Names, badges and prices as text: examples worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from shelfscope.functions.money import plain_price
from shelfscope.functions.promotions import normalize_promotions
from shelfscope.functions.text import clean_display_name


def _value(spark, expression, text):
    return spark.createDataFrame([(text,)], "t string").select(expression("t").alias("v")).first().v


@pytest.mark.parametrize("text, clean", [
    ("PAPA\nPapa Negra X Kg", "PAPA Papa Negra X Kg"), ("Papa Negra X Kg\nPAPA", "Papa Negra X Kg"),
    ("Inicio > Almacén > Arroz 1Kg", "Arroz 1Kg"), ("\t Yerba \t\r\n\r\n", "Yerba"), ("Inicio >", "Inicio >"),
    ("Inicio > \tTé Verde\t", "Té Verde"), ("a\n\t\nb\nc", "a b"), ("Arroz", "Arroz"), (None, None)])
def test_display_names(spark, text, clean):
    assert _value(spark, clean_display_name, text) == clean


@pytest.mark.parametrize("text, badges", [
    ("Promo 2x1 | 20 %OFF crédito | 20% off crédito | Oferta", ["20% off crdito", "promo 2x1"]),
    ("Ninguno", []), ("", []), (None, []), ("3x2|Descuento 10|  |5 % ", ["5%", "3x2", "descuento 10"]),
    ("promo " + "1" * 75, []), ("promo " + "1" * 74, ["promo " + "1" * 74])])
def test_badges(spark, text, badges):
    assert _value(spark, normalize_promotions, text) == badges


@pytest.mark.parametrize("text, price", [("2299", "2299.00"), (" 1.005 ", "1.01"), ("2299\n", None), ("1,5", None), ("-5", "-5.00")])
def test_plain_prices(spark, text, price):
    assert _value(spark, plain_price, text) == (price and Decimal(price))
