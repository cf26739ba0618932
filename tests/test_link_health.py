"""Link-health jobs agree with their SQL statements and with hand-made corrections."""

from __future__ import annotations

import datetime

import pytest
from shelfscope.plans import link_health as P
from tests.conftest import compare_with_sql, sf_dir

CASES = [
    ("repair_queue", P.repair_queue, P.REPAIR_QUEUE_SQL),
    ("suggest_repairs", P.suggest_repairs, P.SUGGEST_REPAIRS_SQL),
    ("failures_for_store", P.failures_for_store, P.FAILURES_FOR_STORE_SQL),
    ("screen_urls", P.screen_urls, P.SCREEN_URLS_SQL),
    ("retest_results", P.retest_results, P.RETEST_RESULTS_SQL),
    ("active_links", P.active_links, P.ACTIVE_LINKS_SQL),
    ("route_links", P.route_links, P.ROUTE_LINKS_SQL),
    ("retry_links", P.retry_links, P.RETRY_LINKS_SQL),
    ("apply_link_corrections", P.apply_link_corrections, P.APPLY_LINK_CORRECTIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, fn, sql):
    compare_with_sql(spark, fn, sql, sf_dir(folder))


T0 = datetime.datetime(2026, 3, 1, 8, 0, 0)
T1 = datetime.datetime(2026, 3, 2, 8, 0, 0)
