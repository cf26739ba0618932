"""Correction sheets against a plain loop over the lines."""

from __future__ import annotations

import datetime
import random

import pytest

from shelfscope.operators import corrections as C

T0 = datetime.datetime(2026, 3, 1)
LINKS = "link_id long, url string, active boolean, synced_at timestamp, retail_name string"


def _loop(links, sheets):
    """(links, report) line by line."""
    state, report = {row[0]: list(row) for row in links}, []
    for ts, line, old, new in sorted(sheets, key=lambda s: s[:2]):
        old, new = (old or "").strip(), (new or "").strip()
        hit = [r for r in state.values() if r[1] == old] if old and new else []
        for r in hit:
            r[1:4] = [f"BAJA_{r[0]}", False, ts] if new.upper() == "NO" else [new, True, ts]
        outcome = ("skipped" if not old or not new else "unmatched" if not hit
                   else "retired" if new.upper() == "NO" else "replaced")
        report.append((ts, line, outcome, len(hit)))
    return sorted(map(tuple, state.values())), report


def _compare(spark, links, sheets):
    moved, report = C.apply_sheets(spark.createDataFrame(links, LINKS), spark.createDataFrame(
        sheets, "snapshot_ts timestamp, line long, old_url string, new_url string"))
    expected = _loop(links, sheets)
    assert sorted(tuple(r) for r in moved.collect()) == expected[0]
    assert sorted(tuple(r) for r in report.collect()) == expected[1]


@pytest.mark.parametrize("seed, stretch", [(1, 7), (2, C.STRETCH)])
def test_random_sheets(spark, monkeypatch, seed, stretch):
    """Made-up sheets over few URLs, so that chains, merges, returns and loops are common."""
    monkeypatch.setattr(C, "STRETCH", stretch)
    draw = random.Random(seed)
    urls = [f"u{i}" for i in range(12)] + [f"BAJA_{i}" for i in range(6)]
    links = [(i, draw.choice(urls[:14]), draw.random() < .5, None, f"n{i}") for i in range(30)]
    sheets = [(T0 + datetime.timedelta(days=day), line, draw.choice(urls + ["", None, " u1 "]),
               draw.choice(urls * 2 + ["NO", " no", "No\\t", "", None])) for day in range(12) for line in range(1, 26)]
    _compare(spark, links, sheets)


def test_one_address_in_every_sheet_and_no_sheets(spark):
    links = [(1, "a", False, None, None), (2, "a ", True, T0, None)]
    _compare(spark, links, [(T0 + datetime.timedelta(days=i), 1, "a", "a") for i in range(70)])
    _compare(spark, links, [])


def test_each_line_finds_its_successor_in_one_pass(spark):
    """Frames that shrink from row to row take time with the square of a stretch."""
    lines = spark.range(1, 3001).selectExpr("id AS t", "concat('u', id) AS old", "concat('u', id + 1) AS new",
                                            "false AS retire")
    found = C._successors(lines)
    assert "unboundedfollowing" not in found._jdf.queryExecution().optimizedPlan().toString().lower()
    assert found.where("next = t + 1").count() == found.count() == 2999
