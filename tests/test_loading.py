"""The load steps agree with their SQL statements and with small hand-made batches."""

from __future__ import annotations

import datetime
import decimal

import pytest
from shelfscope.plans import loading as P
from shelfscope.tables import SCHEMAS
from tests.conftest import compare_with_sql, sf_dir

CASES = [
    ("conform_prices", P.conform_prices, P.CONFORM_PRICES_SQL),
    ("loadable_prices", P.loadable_prices, P.LOADABLE_PRICES_SQL),
    ("dedupe_batch", P.dedupe_batch, P.DEDUPE_BATCH_SQL),
    ("quality_gate", P.quality_gate, P.QUALITY_GATE_SQL),
    ("load_reconciliation", P.load_reconciliation, P.LOAD_RECONCILIATION_SQL),
    ("broken_links", P.broken_links, P.BROKEN_LINKS_SQL),
    ("failures_by_store", P.failures_by_store, P.FAILURES_BY_STORE_SQL),
    ("failure_digest", P.failure_digest, P.FAILURE_DIGEST_SQL),
    ("parse_prices", P.parse_prices, P.PARSE_PRICES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, fn, sql):
    compare_with_sql(spark, fn, sql, sf_dir(folder))


def _raw(spark, rows):
    """Raw rows (snapshot, seq, link_id, list text, promo text); other fields null."""
    schema = SCHEMAS["raw_observations"]
    full = []
    for snap, seq, link, lp, pp in rows:
        r = {f.name: None for f in schema.fields}
        r.update(snapshot_ts=snap, seq=seq, link_id=link, list_price=lp, promo_price=pp)
        full.append(tuple(r[f.name] for f in schema.fields))
    return spark.createDataFrame(full, schema)


T0 = datetime.datetime(2026, 1, 1, 12, 0, 0)
