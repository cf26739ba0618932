"""The audit jobs agree with their SQL statements and with hand-made edge cases."""

from __future__ import annotations

import pytest

from shelfscope.plans import audit as P
from tests.conftest import compare_with_sql, sf_dir

CASES = [
    ("price_history", P.price_history, P.PRICE_HISTORY_SQL, False),
    ("final_prices", P.final_prices, P.FINAL_PRICES_SQL, False),
    ("trailing_baseline", P.trailing_baseline, P.TRAILING_BASELINE_SQL, False),
    ("classify_offers", P.classify_offers, P.CLASSIFY_OFFERS_SQL, False),
    ("offer_savings", P.offer_savings, P.OFFER_SAVINGS_SQL, False),
    ("audit_prices", P.audit_prices, P.AUDIT_PRICES_SQL, False),
    ("latest_per_link", P.latest_per_link, P.LATEST_PER_LINK_SQL, False),
    ("real_offers", P.real_offers, P.REAL_OFFERS_SQL, True),
    ("trap_alerts", P.trap_alerts, P.TRAP_ALERTS_SQL, True),
    ("top_offers", P.top_offers, P.TOP_OFFERS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,fn,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, fn, sql, ordered):
    compare_with_sql(spark, fn, sql, sf_dir(folder), ordered)
