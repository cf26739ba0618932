"""Promotion badges: split, validate, clean, deduplicate and order.

A badge is kept when it is at most ``max_len`` characters long, holds a digit
and names a discount (``%``, ``off``, ``descuento``, ``dcto``, ``promo``,
``oferta``, ``2x1``, ``3x2``, case ignored).  Cleaning keeps ASCII letters,
digits, space and ``%/.``, glues a number to its ``%`` and separates ``off``.
The cleaned badge must pass the same test again.  Duplicates keep their first
place; badges with ``%`` move to the front, otherwise keeping their order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that make a badge a discount (matched case-insensitively).
DISCOUNT_WORDS = ["%", "off", "descuento", "dcto", "promo", "oferta", "2x1", "3x2"]
NO_PROMOTION = "Ninguno"
ITEM_SEPARATOR = " | "


def _is_valid(x: Column, max_len: int, words: list[str]) -> Column:
    pattern = "|".join(words)
    return (F.length(x) <= max_len) & x.rlike("[0-9]") & F.lower(x).rlike(pattern)


def _clean(x: Column) -> Column:
    s = F.regexp_replace(x, r"[^\x00-\x7F]", "")
    s = F.lower(s)
    s = F.regexp_replace(s, r"\s+", " ")
    s = F.regexp_replace(s, r"[^a-z0-9 %/.]", "")
    s = F.regexp_replace(s, r" +%", "%")
    s = F.regexp_replace(s, r"([0-9]) *%", "$1%")
    s = F.regexp_replace(s, "off", " off")
    return F.trim(F.regexp_replace(s, r" +", " "))


def split_items(text: Column | str) -> Column:
    """Badge list from the stored text: split on '|', trimmed, none for 'Ninguno'."""
    t = F.col(text) if isinstance(text, str) else text
    items = F.transform(F.split(F.coalesce(t, F.lit("")), r"\|"), lambda x: F.trim(x))
    return F.filter(items, lambda x: (x != "") & (x != NO_PROMOTION))


def normalize_items(items: Column, max_len: int = 80,
                    words: list[str] | None = None) -> Column:
    """Validate, clean, re-validate, deduplicate and order a badge array."""
    words = words or DISCOUNT_WORDS
    valid = F.filter(items, lambda x: _is_valid(x, max_len, words))
    cleaned = F.filter(F.transform(valid, _clean), lambda x: _is_valid(x, max_len, words))
    unique = F.array_distinct(cleaned)
    return F.concat(F.filter(unique, lambda x: x.contains("%")),
                    F.filter(unique, lambda x: ~x.contains("%")))


def normalize_promotions(text: Column | str, max_len: int = 80) -> Column:
    return normalize_items(split_items(text), max_len)


def join_items(items: Column) -> Column:
    """Stored form: items joined by ' | ', or 'Ninguno' when there are none."""
    return F.when(F.size(items) > 0, F.array_join(items, ITEM_SEPARATOR)) \
        .otherwise(F.lit(NO_PROMOTION))
