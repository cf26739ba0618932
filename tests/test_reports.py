"""Report jobs agree with their SQL statements; work lists keep their promises."""

from __future__ import annotations

import pytest

from shelfscope.operators import reports as R
from shelfscope.plans import link_health as LH
from shelfscope.plans import reports as P
from tests.conftest import compare_with_sql, sf_dir

CASES = [
    ("links_per_store", P.links_per_store, P.LINKS_PER_STORE_SQL, True),
    ("coverage_matrix", P.coverage_matrix, P.COVERAGE_MATRIX_SQL, False),
    ("coverage_alerts", P.coverage_alerts, P.COVERAGE_ALERTS_SQL, False),
    ("coverage_report", P.coverage_report, P.COVERAGE_ALERTS_SQL, False),
    ("master_product_stats", P.master_product_stats, P.MASTER_PRODUCT_STATS_SQL, False),
    ("search_products", P.search_products, P.SEARCH_PRODUCTS_SQL, True),
    ("basket_items", P.basket_items, P.BASKET_ITEMS_SQL, False),
    ("basket_totals", P.basket_totals, P.BASKET_TOTALS_SQL, True),
    ("basket_breakdown", P.basket_breakdown, P.BASKET_BREAKDOWN_SQL, False),
    ("product_names", P.product_names, P.PRODUCT_NAMES_SQL, True),
    ("latest_snapshot", P.latest_snapshot, P.LATEST_SNAPSHOT_SQL, False),
    ("snapshot_retention", P.snapshot_retention, P.SNAPSHOT_RETENTION_SQL, False),
    ("calendar_baseline", P.calendar_baseline, P.CALENDAR_BASELINE_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,fn,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, fn, sql, ordered):
    compare_with_sql(spark, fn, sql, sf_dir(folder), ordered)


def test_search_needs_two_characters(spark):
    with pytest.raises(ValueError):
        P.search_products(spark, sf_dir("sf0.001"), q=" a ")


def test_search_wildcards_are_values(spark):
    latest = spark.createDataFrame(
        [(1, "Leche 100% Entera", "s", "u1", None, None, "YELLOW", None),
         (2, "Leche 1000 Entera", "s", "u2", None, None, "YELLOW", None),
         (3, "Queso", "s", "u3'; drop table x", None, None, "YELLOW", None)],
        "link_id long, product_name string, store string, url string, "
        "promo_price decimal(12,2), list_price decimal(12,2), verdict string, "
        "observed_at timestamp")
    assert {r.link_id for r in R.search_products(latest, "leche 10_").collect()} == {1, 2}
    assert {r.link_id for r in R.search_products(latest, "; drop").collect()} == {3}


def test_sample_is_exact_and_stable(spark):
    folder = sf_dir("sf0.001")
    active = LH.active_links(spark, folder)
    total = active.count()
    a = P.sample_links(spark, folder, n=25, seed=7).collect()
    b = R.sample_links(active.repartition(5), 25, 7).collect()
    assert len(a) == 25 and len({r.link_id for r in a}) == 25
    assert {r.link_id for r in a} == {r.link_id for r in b}
    assert P.sample_links(spark, folder, n=0).count() == total
    assert P.sample_links(spark, folder, n=total + 10).count() == total


def test_fetch_batches_are_full_except_the_last(spark):
    folder = sf_dir("sf0.001")
    rows = P.fetch_batches(spark, folder, size=50).collect()
    assert len(rows) == LH.active_links(spark, folder).count()
    assert len({r.link_id for r in rows}) == len(rows)
    sizes = {}
    for r in rows:
        sizes[r.batch] = sizes.get(r.batch, 0) + 1
    last = max(sizes)
    assert sorted(sizes) == list(range(1, last + 1))
    assert all(v == 50 for k, v in sizes.items() if k != last) and sizes[last] <= 50
    again = {r.link_id: r.batch for r in P.fetch_batches(spark, folder, size=50).collect()}
    assert again == {r.link_id: r.batch for r in rows}


def test_coverage_of_very_many_stores(spark):
    links = spark.range(12_000).selectExpr("concat('store ', id) AS sheet", "if(id = 7, ' b ', 'a') AS label", "'u' AS url")
    matrix = R.coverage_matrix(links)
    assert (matrix.count(), matrix.where("links = 1").count()) == (24_000, 12_000)
    assert R.coverage_matrix(links.limit(0)).count() == 0
