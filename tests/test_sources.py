"""CSV snapshots and reports: exact round trips and header binding on hand-made files."""

from __future__ import annotations

import os
import tempfile

from shelfscope.plans import link_health, snapshots
from shelfscope.sources.reports import read_reports
from shelfscope.tables import Tables
from tests.conftest import data_root, sf_dir


def _bag(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_write_snapshot_job_returns_its_input(spark):
    folder = sf_dir()
    out = snapshots.write_snapshot(spark, folder)
    raw = Tables(spark, folder).raw_observations.select(*out.columns)
    assert out.columns == ["snapshot_ts", "seq", "link_id", "name", "list_price"]
    assert out.exceptAll(raw).count() == 0 and raw.exceptAll(out).count() == 0


def _write(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_reports_reader_sets_malformed_lines_aside(spark):
    root = tempfile.mkdtemp(prefix="reports-")
    # Made-up failure reports with deliberately broken lines.
    _write(root, "r1.csv", 'store,url,error_type\nAlfa,http://a,404\nAlfa,"http://b,x\n'
                           '\nDeli,http://c,404,extra\n"Deli, Sur",http://d,\n')
    _write(root, "r2.csv", "store,link,error_type\nAlfa,http://e,404\n")
    _write(root, "r3.csv", "\ufeffurl,store\nhttp://f,Rio\n")
    accepted, rejected = read_reports(spark, root, ["url", "store", "error_type"])
    got = sorted((os.path.basename(r["file"]), r["line"], r["url"], r["store"], r["error_type"])
                 for r in accepted.collect())
    assert got == [("r1.csv", 2, "http://a", "Alfa", "404"),
                   ("r1.csv", 6, "http://d", "Deli, Sur", None),
                   ("r3.csv", 2, "http://f", "Rio", None)]
    bad = sorted((os.path.basename(r["file"]), r["line"], r["reason"]) for r in rejected.collect())
    assert bad == [("r1.csv", 3, "unclosed quote"), ("r1.csv", 5, "wrong field count"),
                   ("r2.csv", 2, "missing required column")]


def test_link_health_cycle_is_repeatable(spark):
    folder = sf_dir()
    root = tempfile.mkdtemp(prefix="cycle-")
    first = _bag(link_health.link_health_cycle(spark, folder, root),
                 ["link_id", "url", "active", "synced_at"])
    again = _bag(link_health.link_health_cycle(spark, folder, root),
                 ["link_id", "url", "active", "synced_at"])
    expected = _bag(link_health.apply_link_corrections(spark, folder),
                    ["link_id", "url", "active", "synced_at"])
    assert first == again == expected
    for part in ("failure_reports", "repair_queue", "links", "failures_by_store"):
        assert os.listdir(os.path.join(root, part))


def test_cycle_and_backup_match_sql(spark):
    from tests.conftest import compare_with_sql
    for name in ("odd", "sf0.001"):
        folder = os.path.join(data_root(), name)
        compare_with_sql(spark, link_health.link_health_cycle,
                         link_health.LINK_HEALTH_CYCLE_SQL, folder)
        compare_with_sql(spark, snapshots.write_snapshot, snapshots.WRITE_SNAPSHOT_SQL, folder)


def test_jdbc_scan_needs_one_source(spark):
    import pytest

    from shelfscope.sources.jdbc import INSERT_BATCH_ROWS, jdbc_scan
    assert INSERT_BATCH_ROWS == 400
    with pytest.raises(ValueError):
        jdbc_scan(spark, "jdbc:postgresql://db.invalid/shop", table="links", query="SELECT 1")


def test_a_very_long_quoted_cell_is_read(spark):
    path = tempfile.mkdtemp(prefix="long-") + "/report.csv"
    cell = 'a,""b"" ' * 5_000
    with open(path, "w", encoding="utf-8") as f:
        f.write(f'url,store\nhttps://x.example/1,"{cell}"\n')
    accepted, rejected = read_reports(spark, path, ["url", "store"])
    assert accepted.first()["store"] == cell.replace('""', '"')
    assert rejected.count() == 0


def test_report_files_are_read_once(spark, tmp_path):
    # Made-up reports, which go away before their lines are used.
    report = tmp_path / "report.csv"
    report.write_text("url,store\nhttps://a.example/p,A\nhttps://b.example/p,B,extra\n")
    accepted, rejected = read_reports(spark, str(tmp_path), ["url", "store"])
    report.unlink()
    assert [(r.line, r.url, r.store) for r in accepted.collect()] == [(2, "https://a.example/p", "A")]
    assert [r.line for r in rejected.collect()] == [3]
