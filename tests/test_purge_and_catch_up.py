"""Erasing deleted accounts, and catching up with changed sources."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from campusflow.operators import star
from campusflow.plans import catch_up as plan
from campusflow.plans.core import load_core
from campusflow.plans.full_run import run_warehouse
from campusflow.plans.marts import MARTS, build_marts
from campusflow.plans.purge import OlderVersionsRemain, purge_deleted
from campusflow.plans.warehouse import Warehouse
from campusflow.schemas import CORE_TABLES
from campusflow.sources.tables import Sources
from tests.conftest import normalized
from tests.golden import DDL, ENROLLMENTS, LESSON_VIEWS, golden_sources


def test_purge_leaves_no_trace_in_any_file(spark):
    src = golden_sources(spark)
    wh = Warehouse.fresh(spark, "purge-test")
    wh.keep_previous = True
    run_warehouse(wh, src)
    run_warehouse(wh, src, core_mode="overwrite")  # leaves older versions that hold the same rows
    got = {r.table_name: (r.accounts, r.removed, r.row_count) for r in purge_deleted(wh).collect()}
    assert got == {"enrollments": (2, 2, 8), "lesson_views": (2, 2, 8), "fact_enrollments": (2, 2, 8), "fact_lesson_views": (2, 2, 7)}
    files = [f for f in glob.glob(f"{wh.location.removeprefix('file:')}/**/*.parquet", recursive=True) if "user" not in f]
    assert files
    for file in files:
        table = spark.read.parquet(file)
        if "user_id" in table.columns:
            assert table.where("user_id IN (8, 9)").count() == 0, file
    assert wh.read("staging", "lesson_views").where("user_id IS NULL").count() == 1
    assert all(r.removed == 0 for r in purge_deleted(wh).collect())


def test_purge_names_versions_that_earlier_runs_left(spark):
    wh = Warehouse.fresh(spark, "purge-test")
    run_warehouse(wh, golden_sources(spark))
    later = Warehouse(spark, wh.location, wh.prefix)
    with pytest.raises(OlderVersionsRemain, match="staging.lesson_views__v1"):
        purge_deleted(later)
    assert later.row_count("core", "fact_enrollments") == 8


def changed(spark, src):
    """Earlier sources (made up for the test): other views, a lesson in another course, a user with another name."""
    return Sources(
        users=src.users.withColumn("name", F.when(F.col("user_id") == 2, "Old").otherwise(F.col("name"))),
        courses=src.courses,
        lessons=src.lessons.withColumn("course_id", F.when(F.col("lesson_id") == 101, 20).otherwise(F.col("course_id"))),
        enrollments=spark.createDataFrame([*ENROLLMENTS[:7], ENROLLMENTS[0]], DDL["enrollments"]),
        lesson_views=spark.createDataFrame(LESSON_VIEWS[:4], DDL["lesson_views"]))


def assert_up_to_date(wh, src):
    core = star.build_core(src)
    for table in CORE_TABLES:
        assert normalized(wh.read("core", table).collect()) == normalized(core.table(table).collect()), table
    full = Warehouse.fresh(wh.spark, "full")
    load_core(full, src)
    build_marts(full)
    for mart in MARTS:
        assert normalized(wh.read("mart", mart).collect()) == normalized(full.read("mart", mart).collect()), mart


def test_catch_up_equals_a_full_load(spark, monkeypatch):
    src = golden_sources(spark)
    wh = Warehouse.fresh(spark, "catch-up-test")
    load_core(wh, changed(spark, src))
    build_marts(wh)

    refresh = plan.refresh_marts
    monkeypatch.setattr(plan, "refresh_marts", lambda wh: 1 / 0)
    with pytest.raises(ZeroDivisionError):  # a run that stopped before the marts
        plan.catch_up(wh, src)
    monkeypatch.setattr(plan, "refresh_marts", refresh)
    assert all((r.added, r.removed) == (0, 0) for r in plan.catch_up(wh, src).collect())
    assert_up_to_date(wh, src)


def test_catch_up_counts_changes_with_repeats(spark):
    src = golden_sources(spark)
    wh = Warehouse.fresh(spark, "catch-up-test")
    load_core(wh, changed(spark, src))
    build_marts(wh)
    got = {r.table_name: (r.added, r.removed, r.row_count) for r in plan.catch_up(wh, src).collect()}
    assert got == {"dim_user": (1, 1, 5), "dim_course": (0, 0, 3), "dim_lesson": (1, 1, 5), "fact_enrollments": (3, 1, 10),
                   "fact_lesson_views": (7, 2, 9)}
    # Rows that were only added, one of them twice.
    more = Sources(users=src.users, courses=src.courses, lessons=src.lessons, lesson_views=src.lesson_views,
                   enrollments=src.enrollments.unionByName(src.enrollments.where("enrollment_id = 1")).unionByName(
                       src.enrollments.where("enrollment_id = 1")))
    assert {r.table_name: r.added for r in plan.catch_up(wh, more).collect()}["fact_enrollments"] == 2
    assert_up_to_date(wh, more)
