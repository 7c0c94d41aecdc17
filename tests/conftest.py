"""Shared fixtures: one local Spark session, the test-data folders and a
DuckDB comparison helper."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest

from campusflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "campusflow-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="campusflow-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


SOURCE_NAMES = ("users", "courses", "lessons", "enrollments", "lesson_views", "signups")


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    """Run reference SQL in DuckDB over the source tables of a folder."""
    import duckdb
    con = duckdb.connect()
    for name in SOURCE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> list[tuple]:
    """Rows as sortable tuples of plain values, NULL-safe, in a fixed order."""
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def assert_same_rows(df, expected_rows):
    got = normalized(df.collect())
    exp = normalized(expected_rows)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    assert got == exp
