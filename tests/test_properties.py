"""Random small tables with NULL, repeated and orphan keys: the marts agree
with their reference SQL run by DuckDB on the same rows."""

from __future__ import annotations

import datetime as dt
import tempfile

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from campusflow.operators import marts, star
from campusflow.sources.tables import Sources
from tests.conftest import normalized
from tests.golden import DDL

ids = st.one_of(st.none(), st.integers(1, 6))
stamps = st.one_of(st.none(), st.datetimes(dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 5)).map(
    lambda d: d.replace(microsecond=0)))

users = st.lists(st.tuples(ids, st.sampled_from(["a", "b", None]), st.sampled_from(["30", " 4 ", None]),
                           st.sampled_from(["e", None]), st.sampled_from(["2024-01-01", "2024-02-03 10:00:00", None])),
                 max_size=8)
courses = st.lists(st.tuples(ids, st.sampled_from(["T", "U", None]), st.sampled_from(["c", None])), max_size=5)
lessons = st.lists(st.tuples(ids.map(lambda i: None if i is None else 100 + i), ids,
                             st.sampled_from(["x", None]), st.sampled_from([5, 0, None])), max_size=8)
enrollments = st.lists(st.tuples(st.integers(1, 50), ids, ids, stamps), max_size=10)
views = st.lists(st.tuples(ids, ids.map(lambda i: None if i is None else 100 + i), stamps), max_size=15)


def _duck_connection(tables: dict):
    """Write the tables with Spark (types kept) and expose them to DuckDB."""
    con = duckdb.connect()
    folder = tempfile.mkdtemp(prefix="campusflow-prop-")
    for name, df in tables.items():
        if df.count():
            df.coalesce(1).write.parquet(f"{folder}/{name}")
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}/*.parquet')")
        else:
            types = {"bigint": "BIGINT", "string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}
            cols = ", ".join(f"{c} {types[t]}" for c, t in (part.split() for part in DDL[name].split(",")))
            con.execute(f"CREATE TABLE {name} ({cols})")
    return con


def _duck(tables: dict, sql: str):
    return [tuple(r) for r in _duck_connection(tables).execute(sql).fetchall()]


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(users, courses, lessons, enrollments, views)
def test_marts_match_reference_sql(spark, u, c, lz, e, v):
    src = Sources(spark.createDataFrame(u, DDL["users"]), spark.createDataFrame(c, DDL["courses"]),
                  spark.createDataFrame(lz, DDL["lessons"]), spark.createDataFrame(e, DDL["enrollments"]),
                  spark.createDataFrame(v, DDL["lesson_views"]))
    core = star.build_core(src)
    tables = dict(src.items())
    cases = [
        (marts.lesson_popularity_summary(core.dim_lesson, core.dim_course, core.fact_lesson_views),
         marts.LESSON_POPULARITY_SUMMARY_SQL),
        (marts.inactive_users_summary(core.dim_user, core.fact_lesson_views, core.fact_enrollments),
         marts.INACTIVE_USERS_SUMMARY_SQL),
        (marts.course_completion_rate(core.fact_enrollments, core.dim_user, core.dim_course, core.dim_lesson,
                                      core.fact_lesson_views), marts.COURSE_COMPLETION_RATE_SQL),
    ]
    for df, sql in cases:
        assert normalized(df.collect()) == normalized(_duck(tables, sql))


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(users, courses, lessons, enrollments, views)
def test_reports_match_reference_sql(spark, u, c, lz, e, v):
    from campusflow.operators import reports
    src = Sources(spark.createDataFrame(u, DDL["users"]), spark.createDataFrame(c, DDL["courses"]),
                  spark.createDataFrame(lz, DDL["lessons"]), spark.createDataFrame(e, DDL["enrollments"]),
                  spark.createDataFrame(v, DDL["lesson_views"]))
    tables = dict(src.items())
    con = _duck_connection(tables)
    folder = tempfile.mkdtemp(prefix="campusflow-prop-")
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    for name, (fn, sql) in reports.REPORTS_WITH_SQL.items():
        got = normalized(fn(spark, folder).collect())
        assert got == normalized([tuple(r) for r in con.execute(sql).fetchall()]), name
