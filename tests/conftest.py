"""Shared fixtures: one local Spark session and DuckDB comparison helpers.

Test tables are read from the folder named by the TEST_DATA_DIR environment
variable, which holds the sf0.001, sf0.01 and sf0.1 folders.
"""

from __future__ import annotations

import datetime
import decimal
import math
import os
import time

import pytest

from shelfscope.session import build_session, work_dir
from shelfscope.tables import TABLE_NAMES, table_path


os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.001") -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", app_name="shelfscope-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g",
                                   "spark.sql.adaptive.coalescePartitions.enabled": "false"})
    work_dir(session)
    yield session


def duck(sql: str, folder: str):
    """Run ``sql`` in DuckDB with every table of ``folder`` as a view."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        path = table_path(folder, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v == v else "nan")
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.asDict().items())))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("v", v)


def _close(a, b) -> bool:
    if a[0] == "f" and b[0] == "f":
        x, y = a[1], b[1]
        if x is None or y is None:
            return x is y
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _sort_key(row):
    return tuple((k, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for k, v in row)


def assert_same_rows(spark_rows, duck_rows, ordered: bool = False):
    """Compare row lists; floats with tolerance, as bags unless ``ordered``."""
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(left) == len(right), f"{len(left)} rows vs {len(right)}"
    if not ordered:
        left.sort(key=_sort_key)
        right.sort(key=_sort_key)
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            assert _close(x, y), f"row {i}: {a} != {b}"


def compare_with_sql(spark, query_fn, sql: str, folder: str, ordered: bool = False):
    df = query_fn(spark, folder)
    rows = df.collect()
    cols, drows = duck(sql, folder)
    assert df.columns == cols, f"{df.columns} vs {cols}"
    assert_same_rows(rows, drows, ordered)
    return rows
