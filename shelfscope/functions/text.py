"""Text cleaning as column expressions: match keys, names, display names.

All functions return Spark ``Column`` expressions built from built-in
functions, so they run inside whole-stage code generation on the executors.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_PRODUCT = "Producto Desconocido"

# Whole-string synonyms applied to match keys: key -> canonical key.
SYNONYMS = {
    "shampoo": "champu",
    "toallitas": "toallitas femeninas",
    "tomate": "tomate perita",
    "piedritas": "arena sanitaria para gatos",
    "arena sanitaria para gatos": "arena sanitaria para gatos",
}


def _accent_table() -> tuple[str, str]:
    """Characters whose canonical decomposition is one base character plus
    combining marks, and that base character (built by rule)."""
    src, dst = [], []
    for code in range(0x00C0, 0x10000):
        ch = chr(code)
        parts = unicodedata.normalize("NFD", ch)
        base = "".join(c for c in parts if not unicodedata.combining(c))
        if len(parts) > 1 and len(base) == 1:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_table()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_accents(c: Column | str) -> Column:
    """Remove accents: Latin letters to their base letter, combining marks dropped."""
    return F.regexp_replace(F.translate(_col(c), ACCENTED, UNACCENTED), r"\p{M}+", "")


def trim_space(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (tabs, line breaks too)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def collapse_spaces(c: Column | str) -> Column:
    """Trim and collapse every run of white space to one space."""
    return F.trim(F.regexp_replace(_col(c), r"\s+", " "))


def match_key(c: Column | str, synonyms: dict[str, str] | None = None) -> Column:
    """Join key that ignores case, accents, outer/repeated spaces and trailing dots."""
    s = F.lower(_col(c))
    s = F.regexp_replace(s, r"^\s+|\s+$", "")
    s = F.regexp_replace(s, r"\.+$", "")
    s = collapse_spaces(strip_accents(s))
    syn = SYNONYMS if synonyms is None else synonyms
    if syn:
        mapping = F.create_map(*[F.lit(x) for kv in syn.items() for x in kv])
        s = F.coalesce(F.try_element_at(mapping, s), s)
    return s


def python_title(c: Column | str) -> Column:
    """Title-case where every run of letters is a word ('400ml' -> '400Ml')."""
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    cased = F.transform(runs, lambda r: F.when(
        r.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substr(r, F.lit(2)))))
        .otherwise(r))
    return F.array_join(cased, "")


_URL_WITH_HOST = r"^\s*[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)"
_URL_NO_HOST = r"^\s*([^?#]*)"


def url_path(c: Column | str) -> Column:
    """Path of a URL: after scheme and host, before ``?`` or ``#``.

    A text without ``scheme://`` is taken as a bare path, as URL parsers do.
    Outer white space is ignored.
    """
    u = trim_space(_col(c))
    return F.when(u.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*://"), F.regexp_extract(u, _URL_WITH_HOST, 1)) \
        .otherwise(F.regexp_extract(u, _URL_NO_HOST, 1))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` uses it.

    Spark copies a column expression into every place it is used; binding it
    as the variable of a one-element ``transform`` computes it a single time.
    """
    return F.try_element_at(F.transform(F.array(value), body), F.lit(1))


def product_slug(c: Column | str) -> Column:
    """The segment of a product URL's path that names the product (the one before a closing ``p``)."""
    def pick(parts: Column) -> Column:
        last = F.try_element_at(parts, F.lit(-1))
        return F.when((last == "p") & (F.size(parts) >= 2), F.try_element_at(parts, F.lit(-2))).otherwise(last)

    return let(F.split(F.regexp_replace(url_path(c), r"^/+|/+$", ""), "/"), pick)


def product_name_from_url(c: Column | str) -> Column:
    """Master product name derived from a product URL's slug."""
    s = F.regexp_replace(product_slug(c), r"\.html", "")
    s = F.regexp_replace(s, r"[_\-]", " ")
    s = F.regexp_replace(s, r"\b[0-9]{5,}\b", "")
    return let(python_title(collapse_spaces(s)), lambda t: F.when(
        F.coalesce(F.length(t), F.lit(0)) > 2, t).otherwise(F.lit(UNKNOWN_PRODUCT)))


def item_code(url: Column | str) -> Column:
    """The store's own code at the end of a product URL's slug; null without one."""
    code = F.regexp_extract(F.replace(product_slug(url), F.lit(".html"), F.lit("")), r"[-_]([0-9]+)\z", 1)
    return F.when(F.lower(trim_space(url)).rlike("^https?://"), F.nullif(code, F.lit("")))


def clean_display_name(c: Column | str) -> Column:
    """One-line product name without a leading breadcrumb ('Inicio > ... > ')."""
    lines = F.filter(F.transform(F.split(_col(c), r"\r\n|\r|\n"), lambda x: trim_space(x)),
                     lambda x: x != "")
    first = F.try_element_at(lines, F.lit(1))
    joined = F.when((F.size(lines) > 1) & (F.length(first) < 10),
                    F.concat_ws(" ", first, F.try_element_at(lines, F.lit(2)))).otherwise(first)
    stripped = trim_space(F.regexp_replace(joined, r"^.*>\s*", ""))
    return F.when(stripped == "", joined).otherwise(stripped)
