"""Price text to exact decimals, as column expressions (no Python UDFs).

Two notations occur:

* **Plain decimal** as written by the extractors: optional sign, digits,
  optional point and digits (``2299.0``, ``1234``, ``-5``).  Anything else is
  not a price.  This is what the loader accepts.
* **Shelf notation** as shown on the pages: a dot groups thousands and a comma
  is the decimal point (``$ 1.234,56``).  Everything but digits and commas is
  dropped, so a minus sign is lost and ``2 x $300`` reads as 2300.

Both round half away from zero to two decimals.  Rounding at two decimals
depends only on the third decimal digit, so the fraction is cut to three
digits before the cast and the result is exact for any length of input.
Values that do not fit ``decimal(12,2)`` become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscope.functions.text import let

MONEY_TYPE = "decimal(12,2)"
_PLAIN = r"^([+-]?)([0-9]+)(?:\.([0-9]+))?\z"


def _to_money(sign: Column, int_digits: Column, frac_digits: Column) -> Column:
    frac3 = F.substring(F.concat(frac_digits, F.lit("000")), 1, 3)
    text = F.concat(sign, int_digits, F.lit("."), frac3)
    return F.round(text.try_cast("decimal(38,3)"), 2).try_cast(MONEY_TYPE)


def plain_price(text: Column | str) -> Column:
    """Parse a plain decimal price (spaces trimmed); null when not a plain number."""
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    ok = t.rlike(_PLAIN)
    value = _to_money(F.regexp_extract(t, _PLAIN, 1), F.regexp_extract(t, _PLAIN, 2),
                      F.regexp_extract(t, _PLAIN, 3))
    return F.when(ok, value)


def shelf_price(text: Column | str) -> Column:
    """Parse shelf notation (``$ 1.234,56``); null for no digit or several commas."""
    t = F.col(text) if isinstance(text, str) else text

    def parse(kept: Column) -> Column:
        commas = F.length(kept) - F.length(F.regexp_replace(kept, ",", ""))
        has_digit = kept.rlike("[0-9]")
        int_part = F.regexp_extract(kept, r"^([0-9]*)", 1)
        frac_part = F.regexp_extract(kept, r",([0-9]*)$", 1)
        int_part = F.when(int_part == "", F.lit("0")).otherwise(int_part)
        value = _to_money(F.lit(""), int_part, frac_part)
        return F.when(has_digit & (commas <= 1), value)

    # The digits-and-commas text is used five times; it is computed once.
    return let(F.regexp_replace(t, r"[^0-9,]", ""), parse)
