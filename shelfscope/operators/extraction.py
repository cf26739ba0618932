"""Extraction of raw observations from stored product pages.

Each store has an extraction profile: rules that say which page elements
carry the product name, the selling and list price, the unit price, the
promotion badges, the stock label and the buy button.  A rule matches an
element by tag and by one of its class names and has a rank; lower ranks are
tried first.  Rules shared by all stores match by a part of the class names
and take the innermost such element, so a box around several prices is none.

The pipeline is:

* :func:`with_candidates`  each page once: its title, its visible text and its
  matching elements as an array of (field, rule rank, position, text,
  visibility, context) structs;
* ``resolve_*``            one value per page and field, picked from that array
  with higher-order functions (filter, min over structs, sort);
* :func:`page_observations` one raw row per page, with the error type chosen by
  precedence.

A page's HTML is parsed once, by a vectorized UDF in the task that reads it, and
every field is resolved within the same row: nothing but the final rows shuffles,
and only :func:`extract_observations` joins (to the links, for their stored URL).
:func:`page_candidates` is the same array exploded to one row per element.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.functions.html import read_page
from shelfscope.functions.money import plain_price, shelf_price
from shelfscope.functions.promotions import DISCOUNT_WORDS, join_items, normalize_items
from shelfscope.functions.text import clean_display_name, let, product_name_from_url
from shelfscope.operators.ids import assign_ids

# Extraction profiles: (store, field, rank, tag or "" for any, class name or "" for any).
PROFILE_RULES = [
    ("Alfa Market", "name", 1, "h1", "product-name"),
    ("Alfa Market", "selling", 1, "", "selling-price"),
    ("Alfa Market", "list", 1, "", "list-price"),
    ("Alfa Market", "unit", 1, "div", "unit-price"),
    ("Alfa Market", "promo", 1, "div", "promo-badge"),
    ("Súper Río", "name", 1, "h1", ""),
    ("Súper Río", "name", 2, "span", "brand"),
    ("Súper Río", "selling", 1, "", "price-now"),
    ("Súper Río", "list", 1, "", "price-before"),
    ("Súper Río", "unit", 1, "small", "unit"),
    ("Delimerc", "name", 1, "div", "title"),
    ("Delimerc", "selling", 1, "", "best"),
    ("Delimerc", "list", 1, "", "old"),
    ("Delimerc", "promo", 1, "span", "tag"),
    ("Depósito Sur", "name", 1, "h1", "name"),
    ("Depósito Sur", "selling", 1, "", "product-price"),
]
# Rules every profile shares: (field, rank, tag or "" for any, part of the class names).
COMMON_RULES = [
    ("name", 9, "h1", ""),
    ("price", 5, "", "price"),
    ("promo", 5, "", "promo"),
    ("promo", 6, "", "badge"),
    ("promo", 7, "", "discount"),
    ("stock", 1, "", "stock"),
    ("buy", 1, "button", "buy"),
    ("error", 1, "", "error-page"),
]
# An element styled with an inline colour is a badge when its text names a discount.
COLOUR_RANK = 8
_COLOUR = re.compile(r"(^|;)\s*(background-)?colou?r\s*:", re.I)
# Stores that leave an outdated list price in the page, out of sight.
HIDDEN_LIST_STORES = ["Delimerc"]
# The store whose extractor falls back to the URL slug for a missing name.
URL_NAME_FALLBACK_STORES = ["Alfa Market"]
# Texts that mark a not-found page (title or body, lower-cased) and stock labels.
NOT_FOUND_TITLE = r"error|404|no encontrad|algo sali[oó] mal|p[aá]gina no existe"
NOT_FOUND_BODY = r"no existe o fue dado de baja|p[aá]gina no encontrada"
OUT_OF_STOCK = r"sin stock|agotado|no disponible"
# Stores where this code anywhere on the page means that the product is gone, and stores whose
# out-of-stock label means that the prices beside it do not count (both lower-cased).
NOT_FOUND_CODE, NOT_FOUND_CODE_STORES = "404", ["Alfa Market"]
STOCK_LABEL, STOCK_LABEL_STORES = "sin stock", ["Alfa Market", "Depósito Sur"]
# Error types of raw rows, in precedence order.
ERROR_FETCH, ERROR_NOT_FOUND, ERROR_EMPTY = "exception", "404", "SIN_DATOS"
ERROR_NO_NAME, ERROR_NO_PRICE, ERROR_NO_STOCK = "no_name", "no_price", "no_disponible"


def with_page_id(pages: DataFrame) -> DataFrame:
    """Key each stored page by a hash of its link, address, fetch time and content."""
    pid = F.xxhash64("link_id", "url", "final_url", "fetched_at", "html", "fetch_error")
    return pages.withColumn("page_id", pid)


@dataclass(frozen=True)
class Match:
    """The field an element stands for; ``group`` joins the fields that are prices."""

    field: str
    rank: int
    innermost: bool

    @property
    def group(self) -> str:
        return "price" if self.field in ("selling", "list") else self.field


def _matcher(store: str):
    """The rules of one store as a function of an element's tag, class names and style."""
    own = sorted((r[1:] for r in PROFILE_RULES if r[0] == store), key=lambda r: r[1])

    def match(tag: str, names: str, style: str) -> Match | None:
        words = names.split()
        for field, rank, want, name in own:
            if want in ("", tag) and (not name or name in words):
                return Match(field, rank, innermost=False)
        for field, rank, want, part in COMMON_RULES:
            if want in ("", tag) and part in names:
                return Match(field, rank, innermost=field != "error")
        return Match("promo", COLOUR_RANK, innermost=True) if _COLOUR.search(style) else None
    return match


CANDIDATES = "_cands"
CANDIDATE = T.StructType([
    T.StructField("field", T.StringType()), T.StructField("rule_rank", T.IntegerType()),
    T.StructField("position", T.IntegerType()), T.StructField("tag", T.StringType()),
    T.StructField("class", T.StringType()), T.StructField("text", T.StringType()),
    T.StructField("visible", T.BooleanType()), T.StructField("disabled", T.BooleanType()),
    T.StructField("context", T.StringType())])
PAGE = T.StructType([T.StructField("title", T.StringType()), T.StructField("text", T.StringType()),
                     T.StructField("cands", T.ArrayType(CANDIDATE))])


def _names_discount(text: str) -> bool:
    return any(word in text.lower() for word in DISCOUNT_WORDS)


# Marked as not deterministic so that no optimizer rule copies the call: each page is parsed once.
@F.pandas_udf(PAGE)
def _read_pages(store: pd.Series, html: pd.Series) -> pd.DataFrame:
    matchers, rows = {}, []
    for name, page in zip(store, html):
        if name not in matchers:
            matchers[name] = _matcher(name)
        title, text, elements = read_page(page or "", matchers[name])
        found = [{"field": e.match.field, "rule_rank": e.match.rank, "position": i, "tag": e.tag,
                  "class": e.names, "text": e.text, "visible": e.visible, "disabled": e.disabled,
                  "context": e.context}
                 for i, e in enumerate(elements)
                 if e.match.rank != COLOUR_RANK or _names_discount(e.text)]
        rows.append((title, text, found))
    return pd.DataFrame(rows, columns=["title", "text", "cands"])


_read_pages = _read_pages.asNondeterministic()


def with_candidates(pages: DataFrame) -> DataFrame:
    """Keyed pages with ``page_title``, ``_text`` (what a visitor reads) and ``_cands``.

    ``_cands`` holds the elements that a rule of the page's store matches, in
    document order.  Pages without HTML get empty values.
    """
    read = with_page_id(pages).withColumn("_page", _read_pages("store", "html"))
    return (read.withColumn("page_title", F.col("_page.title")).withColumn("_text", F.col("_page.text"))
            .withColumn(CANDIDATES, F.col("_page.cands")).drop("_page"))


def page_candidates(pages: DataFrame) -> DataFrame:
    """One row per page element that a rule of its store's profile matches."""
    return (with_candidates(pages)
            .select("page_id", "link_id", "store", "url",
                    F.explode(CANDIDATES).alias("c"))
            .select("page_id", "link_id", "store", "url", "c.field", "c.rule_rank",
                    "c.position", "c.tag", "c.class", "c.text", "c.visible", "c.disabled",
                    "c.context"))


def _of(field: str, main_only: bool = True, visible_only: bool = True):
    def keep(c: Column) -> Column:
        cond = (c["field"] == field) & (c["text"] != "")
        if main_only:
            cond = cond & (c["context"] == "main")
        if visible_only:
            cond = cond & c["visible"]
        return cond
    return keep


def first_text(field: str) -> Column:
    """Text of the page's first non-empty visible main-content candidate, by (rank, position)."""
    keyed = F.transform(F.filter(CANDIDATES, _of(field)),
                        lambda c: F.struct(c["rule_rank"].alias("r"), c["position"].alias("p"),
                                           c["text"].alias("t")))
    return F.array_min(keyed)["t"]


def with_names(df: DataFrame) -> DataFrame:
    """Add ``raw_name``, ``name`` and ``name_source`` from the candidates and the URL slug.

    The raw name, its cleaned form and the slug name are separate columns
    first, so each is computed once per page however often it is used.
    """
    fallback = F.when(F.col("store").isin(*URL_NAME_FALLBACK_STORES),
                      product_name_from_url(F.col("url")))
    staged = (df.withColumn("_nm_raw", first_text("name"))
              .withColumn("_nm_url", fallback)
              .withColumn("_nm_clean", clean_display_name(F.col("_nm_raw"))))
    cleaned, slug = F.col("_nm_clean"), F.col("_nm_url")
    source = (F.when(cleaned.isNotNull() & (cleaned != ""), F.lit("page"))
              .when(slug.isNotNull(), F.lit("url")))
    return (staged.withColumn("name_source", source)
            .withColumn("raw_name", F.when(F.col("name_source") == "page", F.col("_nm_raw"))
                        .otherwise(slug))
            .withColumn("name", F.when(F.col("name_source") == "page", cleaned)
                        .otherwise(slug))
            .drop("_nm_raw", "_nm_url", "_nm_clean"))


def resolve_names(pages: DataFrame) -> DataFrame:
    """Product name per page: first non-empty name candidate, else the URL slug."""
    return with_names(with_candidates(pages)).select(
        "page_id", "link_id", "store", "raw_name", "name", "name_source")


def price_ranking() -> Column:
    """The page's price candidates, best first, each with value, tier, validity and rank.

    Tier 1 is the profile's selling price, 2 its list price, 3 any other
    price in the main content; prices in the header (cart total) or the
    related-products section are tier 4.  A candidate is valid when it is
    visible and parses to more than zero.  Rank 1 is the product's own price
    when it is valid and below tier 4.
    """
    priced = F.filter(CANDIDATES, lambda c: c["field"].isin("selling", "list", "price"))

    def score(c: Column) -> Column:
        def scored(value: Column) -> Column:
            valid = c["visible"] & F.coalesce(value > 0, F.lit(False))
            tier = (F.when(c["context"] != "main", F.lit(4))
                    .when(c["field"] == "selling", F.lit(1))
                    .when(c["field"] == "list", F.lit(2)).otherwise(F.lit(3)))
            return F.struct((~valid).alias("_invalid"), tier.alias("tier"),
                            c["position"].alias("position"), c["field"].alias("field"),
                            c["context"].alias("context"), c["text"].alias("text"),
                            value.alias("value"), valid.alias("valid"))
        return let(shelf_price(c["text"]), scored)
    ordered = F.array_sort(F.transform(priced, score))
    return F.transform(ordered, lambda c, i: F.struct(
        c["field"].alias("field"), c["position"].alias("position"),
        c["context"].alias("context"), c["text"].alias("text"), c["value"].alias("value"),
        c["tier"].alias("tier"), c["valid"].alias("valid"), (i + 1).cast("int").alias("rank"),
        ((i == 0) & c["valid"] & (c["tier"] < 4)).alias("own_price")))


def rank_price_candidates(pages: DataFrame) -> DataFrame:
    """Every price-bearing candidate of every page with validity, tier and rank."""
    return (with_candidates(pages)
            .select("page_id", "link_id", "store", F.explode(price_ranking()).alias("c"))
            .select("page_id", "link_id", "store", "c.field", "c.position", "c.context",
                    "c.text", "c.value", "c.tier", "c.valid", "c.rank", "c.own_price"))


def price_pair(any_price: bool = True) -> Column:
    """Struct (selling_price, list_price) as the page shows them.

    Each is the text of the first element of that kind.  A list price that is missing
    or crossed out of sight takes the selling price.  With ``any_price``, a page that
    has neither element gets its best-ranked visible price in the main content.
    """
    def first_of(field: str, only_visible: bool = False) -> Column:
        found = F.try_element_at(F.filter(CANDIDATES, lambda c: c["field"] == field), F.lit(1))
        value = shelf_price(found["text"])
        return F.when(found["visible"], value) if only_visible else value

    def pair(selling: Column) -> Column:
        listed = (F.when(F.col("store").isin(*HIDDEN_LIST_STORES), first_of("list", only_visible=True))
                  .otherwise(first_of("list")))
        return F.struct(selling.alias("selling_price"), F.coalesce(listed, selling).alias("list_price"))

    selling = first_of("selling")
    if any_price:
        best = F.try_element_at(F.filter(price_ranking(), lambda c: c["own_price"]), F.lit(1))["value"]
        neither = ~F.exists(CANDIDATES, lambda c: c["field"].isin("selling", "list"))
        selling = F.when(neither, best).otherwise(selling)
    return let(selling, pair)


def resolve_price_pairs(pages: DataFrame) -> DataFrame:
    """Selling and list price per page that has either."""
    return (with_candidates(pages).select("page_id", price_pair().alias("p"))
            .select("page_id", "p.selling_price", "p.list_price")
            .filter(F.col("selling_price").isNotNull() | F.col("list_price").isNotNull()))


def unit_price() -> Column:
    """Struct (unit_text, unit_price, unit) from the page's displayed per-unit price."""
    text = first_text("unit")
    unit = F.coalesce(
        F.nullif(F.regexp_extract(text, r"(?i)\bpor\s+([a-záéíóúñ]+)", 1), F.lit("")),
        F.nullif(F.regexp_extract(text, r"(?i)\bx\s*([a-záéíóúñ]+)\s*$", 1), F.lit("")))
    return F.struct(text.alias("unit_text"), shelf_price(text).alias("unit_price"),
                    F.lower(unit).alias("unit"))


def resolve_unit_prices(pages: DataFrame) -> DataFrame:
    """Displayed per-unit price and unit label per page (nothing derived from pack size)."""
    return (with_candidates(pages).select("page_id", unit_price().alias("u"))
            .filter(F.col("u.unit_text").isNotNull())
            .select("page_id", "u.unit_text", "u.unit_price", "u.unit"))


def promotions() -> Column:
    """Valid, cleaned badges of the page in document order (see ``normalize_items``)."""
    badges = F.filter(F.col(CANDIDATES), _of("promo"))
    return normalize_items(F.transform(badges, lambda c: c["text"]))


def collect_promotions(pages: DataFrame) -> DataFrame:
    """Valid, cleaned and ordered promotion badges per page that shows any badge."""
    return (with_candidates(pages)
            .filter(F.exists(CANDIDATES, _of("promo")))
            .select("page_id", promotions().alias("promotions")))


def error_flags() -> Column:
    """Struct (by_title, by_body, by_marker, is_error): is the page a not-found page."""
    title, body = F.lower("page_title"), F.lower("_text")
    by_title = F.coalesce(title.rlike(NOT_FOUND_TITLE), F.lit(False))
    by_body = F.coalesce(body.rlike(NOT_FOUND_BODY), F.lit(False))
    by_marker = F.exists(CANDIDATES, lambda c: c["field"] == "error")
    return F.struct(by_title.alias("by_title"), by_body.alias("by_body"),
                    by_marker.alias("by_marker"),
                    (by_title | by_body | by_marker).alias("is_error"))


def flag_error_pages(pages: DataFrame) -> DataFrame:
    """Not-found pages by title, body text or an error marker class (pages with HTML)."""
    return (with_candidates(pages.filter(F.col("html").isNotNull()))
            .select("page_id", "link_id", error_flags().alias("e"))
            .select("page_id", "link_id", "e.by_title", "e.by_body", "e.by_marker",
                    "e.is_error"))


def availability() -> Column:
    """Stock status: a stock label or disabled buy button says out of stock.

    One fold over the page's candidates collects what was seen; null when the
    main content shows neither a stock label nor a buy button.
    """
    def step(acc: Column, c: Column) -> Column:
        main = c["context"] == "main"
        stock = main & (c["field"] == "stock")
        buy = main & (c["field"] == "buy")
        return F.struct(
            (acc["seen"] | stock | buy).alias("seen"),
            (acc["out"] | (stock & F.lower(c["text"]).rlike(OUT_OF_STOCK))
             | (buy & c["disabled"])).alias("out"),
            (acc["buyable"] | (buy & ~c["disabled"])).alias("buyable"))

    def finish(acc: Column) -> Column:
        return (F.when(~acc["seen"], F.lit(None).cast("string"))
                .when(acc["out"], F.lit("sin_stock"))
                .when(acc["buyable"], F.lit("disponible")).otherwise(F.lit("desconocido")))

    start = F.struct(F.lit(False).alias("seen"), F.lit(False).alias("out"),
                     F.lit(False).alias("buyable"))
    return F.aggregate(F.col(CANDIDATES), start, step, finish)


def resolve_availability(pages: DataFrame) -> DataFrame:
    """Stock status per page that shows a stock label or a buy button."""
    return (with_candidates(pages).select("page_id", availability().alias("availability"))
            .filter(F.col("availability").isNotNull()))


def _price_text(v: Column) -> Column:
    """Raw-row notation of a price: plain decimal with a point (``2299.0``)."""
    return v.cast("string")


RAW_COLUMNS = ["page_id", "link_id", "store", "url", "name", "list_price", "promo_price",
               "unit_price", "unit", "promotions", "fetched_at", "error_type", "page_title"]


def _holds_no_offer() -> tuple[Column, Column]:
    """(not found, out of stock) by the signs on which a store's prices are not taken."""
    text, title = F.lower("_text"), F.lower("page_title")
    gone = (F.col("store").isin(*NOT_FOUND_CODE_STORES)
            & (text.contains(NOT_FOUND_CODE) | title.contains(NOT_FOUND_CODE)))
    sold_out = F.col("store").isin(*STOCK_LABEL_STORES) & text.contains(STOCK_LABEL)
    return F.coalesce(gone, F.lit(False)), F.coalesce(sold_out, F.lit(False))


def page_observations(pages: DataFrame, any_price: bool = True) -> DataFrame:
    """One row per stored page with every resolved field (no join, no shuffle).

    Error type by precedence: fetch failure, not-found page, page with no
    usable element (``SIN_DATOS``), missing name, missing price, out of stock.
    A page that :func:`_holds_no_offer` has no prices; other rows keep theirs
    beside an error type.  ``any_price`` is that of :func:`price_pair`.
    """
    gone, sold_out = _holds_no_offer()
    c = (with_names(with_candidates(pages)).withColumn("_gone", gone)
         .withColumn("_sold_out", sold_out))
    # Raw rows keep the name as shown (line breaks, breadcrumbs); cleaning is a later step.
    resolved = c.select(
        "page_id", "link_id", "store", "url", "final_url", "html", "fetch_error", "fetched_at",
        "raw_name", "page_title", "_gone", "_sold_out", price_pair(any_price).alias("_p"),
        unit_price().alias("_u"), promotions().alias("_promos"),
        error_flags()["is_error"].alias("_is_error"),
        availability().alias("_stock"), (F.size(CANDIDATES) > 0).alias("_any"))
    name = F.col("raw_name")
    error = (F.when(F.col("fetch_error").isNotNull() | F.col("html").isNull(), F.lit(ERROR_FETCH))
             .when(F.col("_is_error") | F.col("_gone"), F.lit(ERROR_NOT_FOUND))
             .when(~F.col("_any"), F.lit(ERROR_EMPTY))
             .when(name.isNull() | (name == ""), F.lit(ERROR_NO_NAME))
             .when(F.col("_p.list_price").isNull(), F.lit(ERROR_NO_PRICE))
             .when(F.col("_sold_out") | (F.col("_stock") == "sin_stock"), F.lit(ERROR_NO_STOCK)))

    def price_text(field: str) -> Column:
        """Raw-row notation: plain decimal with a point (``2299.00``)."""
        return F.when(~F.col("_gone") & ~F.col("_sold_out"), F.col(f"_p.{field}").cast("string"))

    return resolved.select(
        "page_id", "link_id", "store", "url", "final_url", name.alias("name"),
        price_text("list_price").alias("list_price"),
        price_text("selling_price").alias("promo_price"),
        F.col("_u.unit_price").cast("string").alias("unit_price"), F.col("_u.unit").alias("unit"),
        join_items(F.coalesce("_promos", F.array().cast("array<string>"))).alias("promotions"),
        F.col("fetched_at").cast("string").alias("fetched_at"),
        error.alias("error_type"),
        F.when(F.col("html").isNotNull(), F.col("page_title")).alias("page_title"))


def in_page_order(observations: DataFrame) -> DataFrame:
    """Add ``seq``: the row's place by fetch time, then by price, from 1.

    Among pages of one link that were fetched at the same time, the dearest comes last
    and so counts as the newest visit.
    """
    return assign_ids(observations, [
        F.col("fetched_at"), plain_price("list_price").asc_nulls_first(),
        plain_price("promo_price").asc_nulls_first(), F.col("link_id"), F.col("page_id")], 0, "seq")


def extract_observations(pages: DataFrame, links: DataFrame) -> DataFrame:
    """One raw row per stored page, error type by precedence, link id and URL attached.

    The URL is the link's stored URL when the link exists, else the page's.
    """
    obs = page_observations(pages)
    lk = links.select("link_id", F.col("url").alias("_link_url"))
    return (obs.join(lk, "link_id", "left")
            .withColumn("url", F.coalesce("_link_url", "url"))
            .select(*RAW_COLUMNS))


def validate_links(pages: DataFrame) -> DataFrame:
    """Validity flag, status and message per stored page's link."""
    rows = page_observations(pages)
    home = F.regexp_extract(F.col("final_url"), r"^(https?://[^/]+)/?$", 1)
    moved_home = F.col("final_url").isNotNull() & (home != "") & (F.col("final_url") != F.col("url"))
    status = (F.when(F.col("error_type") == ERROR_FETCH, F.lit("fetch_error"))
              .when(moved_home, F.lit("redirected_home"))
              .when(F.col("error_type") == ERROR_NOT_FOUND, F.lit("not_found"))
              .when(F.col("error_type").isin(ERROR_EMPTY, ERROR_NO_NAME, ERROR_NO_PRICE),
                    F.lit("incomplete"))
              .when(F.col("error_type") == ERROR_NO_STOCK, F.lit("out_of_stock"))
              .otherwise(F.lit("ok")))
    messages = F.create_map(
        F.lit("fetch_error"), F.lit("the page could not be fetched"),
        F.lit("redirected_home"), F.lit("the product left: the address redirects home"),
        F.lit("not_found"), F.lit("the store shows a not-found page"),
        F.lit("incomplete"), F.lit("name or price missing on the page"),
        F.lit("out_of_stock"), F.lit("listed but out of stock"),
        F.lit("ok"), F.lit("product page with name and price"))
    return rows.select("page_id", "link_id", "store",
                       status.isin("ok", "out_of_stock").alias("valid"), status.alias("status"),
                       F.try_element_at(messages, status).alias("message"))


def validation_summary(validated: DataFrame) -> DataFrame:
    """Total, valid and invalid links with the count of every status.

    Pages are counted per status first (a map-side partial aggregate); the
    totals are sums over those few status rows.
    """
    per_status = validated.groupBy("status").agg(
        F.count(F.lit(1)).alias("links"),
        F.count(F.when(F.col("valid"), True)).alias("_valid"))
    everything = Window.partitionBy()
    total = F.sum("links").over(everything)
    valid = F.sum("_valid").over(everything)
    return per_status.select("status", "links", total.alias("total_links"),
                             valid.alias("valid_links"), (total - valid).alias("invalid_links"))
