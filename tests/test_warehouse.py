"""Warehouse writes: atomic replace, append and reload by name, core loads,
mart builds and refreshes, on the golden tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from campusflow.operators import marts, star
from campusflow.plans import core as core_plans
from campusflow.plans import marts as mart_plans
from campusflow.plans import staging as staging_plans
from campusflow.plans.full_run import run_warehouse
from campusflow.plans.warehouse import SchemaMismatch, Warehouse
from tests.conftest import assert_same_rows
from tests.golden import golden_sources


@pytest.fixture()
def wh(spark):
    return Warehouse.fresh(spark, "test")


def test_replace_is_atomic(spark, wh):
    wh.replace("mart", "t", spark.createDataFrame([(1, "a")], "k int, v string"))
    bad = spark.createDataFrame([(1, "x")], "k int, v string").select(
        "k", F.when(F.col("k") == 1, F.raise_error(F.lit("boom"))).otherwise(F.col("v")).alias("v"))
    with pytest.raises(Exception):
        wh.replace("mart", "t", bad)
    assert [tuple(r) for r in wh.read("mart", "t").collect()] == [(1, "a")]
    wh.replace("mart", "t", spark.createDataFrame([(2, 3.5)], "k int, w double"))
    assert wh.read("mart", "t").columns == ["k", "w"]


def test_tables_are_stored_small(spark, wh):
    rows = spark.createDataFrame([(1, "a")], "k int, v string")
    wh.replace("core", "t", rows)
    wh.append("core", "t", rows)
    wh.append_batch("core", "t", rows, "arriving", 0)
    wh.replace("mart", "t", rows, distribute_by="k", buckets=2)
    files = wh.read("core", "t").inputFiles() + wh.read("mart", "t").inputFiles()
    assert len(files) >= 4 and all(".zstd." in file for file in files)


def test_append_and_reload_match_by_name(spark, wh):
    wh.replace("staging", "t", spark.createDataFrame([], "b string, a bigint, extra string"))
    wh.append("staging", "t", spark.createDataFrame([(1, "x")], "a bigint, b string"))
    assert [tuple(r) for r in wh.read("staging", "t").collect()] == [("x", 1, None)]
    with pytest.raises(SchemaMismatch):
        wh.append("staging", "t", spark.createDataFrame([(1, "x", 2)], "a bigint, b string, c int"))
    assert wh.row_count("staging", "t") == 1
    wh.reload("staging", "t", spark.createDataFrame([(5, "y"), (5, "y")], "a bigint, b string"))
    assert wh.read("staging", "t").columns == ["b", "a", "extra"]
    assert sorted(tuple(r) for r in wh.read("staging", "t").collect()) == [("y", 5, None), ("y", 5, None)]
    wh.reload("staging", "t", spark.createDataFrame([], "a bigint, b string"))
    assert wh.row_count("staging", "t") == 0


def test_staging_load_and_reconcile(spark, wh):
    sources = golden_sources(spark)
    counts = {r.table_name: r.row_count for r in staging_plans.load_staging(wh, sources).collect()}
    assert counts == {"users": 5, "courses": 3, "lessons": 5, "enrollments": 10, "lesson_views": 10}
    staging_plans.load_staging(wh, sources).collect()
    rec = staging_plans.reconcile_staging(wh, sources).collect()
    assert all(r.equal and r.source_rows == r.staging_rows for r in rec)
    wh.append("staging", "users", sources.users.limit(1))
    rec = {r.table_name: r.equal for r in staging_plans.reconcile_staging(wh, sources).collect()}
    assert rec["users"] is False and rec["courses"] is True


def test_core_reruns(spark, wh):
    sources = golden_sources(spark)
    staging_plans.load_staging(wh, sources).collect()
    for _ in range(3):
        counts = {r.table_name: r.row_count for r in core_plans.load_core(wh).collect()}
    assert counts["dim_user"] == 15 and counts["fact_enrollments"] == 30
    assert counts["fact_lesson_views"] == 9 * 6
    other = Warehouse.fresh(spark, "test")
    staging_plans.load_staging(other, sources).collect()
    for _ in range(2):
        counts = {r.table_name: r.row_count for r in core_plans.load_core(other, mode="overwrite").collect()}
    assert counts == {"dim_user": 5, "dim_course": 3, "dim_lesson": 5, "fact_enrollments": 10,
                      "fact_lesson_views": 9}


def test_marts_build_refresh_and_staleness(spark, wh):
    sources = golden_sources(spark)
    with pytest.raises(mart_plans.MartError):
        mart_plans.refresh_marts(wh, ("inactive_users_summary",))
    core_plans.load_core(wh, sources)
    built = {r.mart_name: r.row_count for r in mart_plans.build_marts(wh).collect()}
    assert built == {"lesson_popularity_summary": 5, "inactive_users_summary": 1, "course_completion_rate": 5}
    core_plans.load_core(wh, sources)
    before = {r.lesson_id: r.total_views for r in wh.read("mart", "lesson_popularity_summary").collect()}
    assert before[101] == 4
    mart_plans.refresh_marts(wh).collect()
    after = {r.lesson_id: r.total_views for r in wh.read("mart", "lesson_popularity_summary").collect()}
    assert after == {101: 48, 102: 24, 103: 4, 201: 24, 901: 6}


def test_mart_is_bucketed_on_its_key(spark, wh):
    core_plans.load_core(wh, golden_sources(spark))
    mart_plans.build_marts(wh, ("course_completion_rate",))
    plan = wh.read("mart", "course_completion_rate").groupBy("user_id").count()._jdf.queryExecution()\
        .executedPlan().toString()
    assert "Exchange" not in plan


def test_stored_mart_equals_lazy_mart(spark, wh):
    sources = golden_sources(spark)
    core_plans.load_core(wh, sources)
    mart_plans.build_marts(wh, ("course_completion_rate",))
    c = star.build_core(sources)
    lazy = marts.course_completion_rate(c.fact_enrollments, c.dim_user, c.dim_course, c.dim_lesson,
                                        c.fact_lesson_views)
    assert_same_rows(wh.read("mart", "course_completion_rate"), lazy.collect())


def test_end_to_end_counts(spark, wh):
    rows = {(r.layer, r.table_name): r.row_count for r in run_warehouse(wh, golden_sources(spark)).collect()}
    assert len(rows) == 13
    assert rows[("core", "fact_lesson_views")] == 9
    assert rows[("mart", "inactive_users_summary")] == 1


def test_paged_copy(spark, wh):
    # Ties and NULLs in the first column; made up for the test.
    rows = [(i % 7 if i % 11 else None, f"n{i}") for i in range(2503)]
    source = spark.createDataFrame(rows, "user_id bigint, name string").repartition(5)
    pages = sorted((r.page_no, r.rows) for r in staging_plans.paged_copy(wh, source, "users", 1000).collect())
    assert pages == [(0, 1000), (1, 1000), (2, 503)]
    assert sorted(map(tuple, wh.read("staging", "users").collect()), key=str) == sorted(rows, key=str)
    empty = staging_plans.paged_copy(wh, source.limit(0), "empty", 1000)
    assert empty.count() == 0 and wh.row_count("staging", "empty") == 0


def test_staging_fails_only_the_table_with_an_unknown_column(spark, wh):
    sources = golden_sources(spark)
    staging_plans.load_staging(wh, sources).collect()
    wider = sources.courses.withColumn("owner", F.lit("x"))
    changed = type(sources)(sources.users, wider, sources.lessons, sources.enrollments, sources.lesson_views)
    wh.append("staging", "users", sources.users)
    with pytest.raises(staging_plans.StagingLoadError, match="courses"):
        staging_plans.load_staging(wh, changed)
    assert wh.row_count("staging", "users") == 5
    assert wh.read("staging", "courses").columns == ["course_id", "title", "category"]
    assert wh.row_count("staging", "courses") == 3


def test_validated_load_stops_before_writing(spark, wh):
    # A made-up bad age that the core cast rejects.
    g = golden_sources(spark)
    users = g.users.unionByName(spark.createDataFrame([(6, "Zed", "x9", None, "2025-01-01")], g.users.schema))
    bad = type(g)(users, g.courses, g.lessons, g.enrollments, g.lesson_views)
    with pytest.raises(core_plans.CastValidationError, match="users.age='x9'"):
        core_plans.load_core(wh, bad, validate=True)
    assert not wh.exists("core", "dim_course")


def test_quarantine_holds_dropped_views(spark, wh):
    counts = {r.table_name: r.row_count for r in core_plans.load_core(wh, golden_sources(spark),
                                                                       quarantine=True).collect()}
    rejected = wh.read("core", "rejected_lesson_views").collect()
    assert [(r.lesson_id, r.reason) for r in rejected] == [(777, "unknown_lesson")]
    assert counts["fact_lesson_views"] + len(rejected) == 10


@pytest.mark.parametrize("n", [0, 1000, 1001, 2500])
def test_reload_replaces_old_rows(spark, wh, n):
    wh.replace("staging", "t", spark.range(5000).selectExpr("id AS k", "'old' AS v"))
    source = spark.range(n).selectExpr("id % 7 AS k", "'new' AS v")
    wh.reload("staging", "t", source)
    got = sorted(tuple(r) for r in wh.read("staging", "t").collect())
    assert got == sorted(tuple(r) for r in source.collect())


def test_marts_change_only_on_refresh(spark, wh):
    import datetime as dt
    sources = golden_sources(spark)
    core_plans.load_core(wh, sources)
    mart_plans.build_marts(wh).collect()
    # A made-up view of lesson 103 by user 3, appended to the view fact.
    extra = spark.createDataFrame([(3, 103, 10, dt.datetime(2025, 7, 11, 9, 0))],
                                  "user_id int, lesson_id int, course_id int, viewed_at timestamp_ntz")
    wh.append("core", "fact_lesson_views", extra)
    assert wh.row_count("mart", "inactive_users_summary") == 1
    mart_plans.refresh_marts(wh).collect()
    assert wh.row_count("mart", "inactive_users_summary") == 0
    lesson = [r for r in wh.read("mart", "lesson_popularity_summary").collect() if r.lesson_id == 103][0]
    assert (lesson.total_views, lesson.unique_users) == (1, 1)


def test_keep_previous_versions(spark):
    wh = Warehouse.fresh(spark, "test")
    kept = Warehouse(spark, wh.location, prefix=wh.prefix, keep_previous=True)
    for value in ("a", "b"):
        kept.replace("mart", "t", spark.createDataFrame([(value,)], "v string"))
    (old,) = kept.superseded("mart", "t")
    assert [r.v for r in spark.table(kept.qualified("mart", old)).collect()] == ["a"]
    assert [r.v for r in kept.read("mart", "t").collect()] == ["b"]


def test_leftovers_of_a_killed_write_do_not_block_the_next(spark, wh):
    one = spark.createDataFrame([("a",)], "v string")
    one.write.parquet(f"{wh.location}/mart/t__v1")  # as if its job had died before the catalog knew of it
    wh.replace("mart", "t", one)
    # Another application on the same folder, with a catalog that knows nothing of the first.
    other = Warehouse(spark, wh.location, prefix=f"{wh.prefix}_other")
    other.replace("mart", "t", one.select(F.lit("b").alias("v")))
    assert [r.v for r in wh.read("mart", "t").collect()] == ["a"]
    assert [r.v for r in other.read("mart", "t").collect()] == ["b"]


def test_small_marts_stay_in_few_files(spark, wh):
    core_plans.load_core(wh, golden_sources(spark))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 1000)
    try:
        mart_plans.build_marts(wh, ("course_completion_rate",))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(wh.read("mart", "course_completion_rate").inputFiles()) <= 32


@pytest.mark.parametrize("user, lesson", [(3_000_000_000, 777), (1, 3_000_000_000)])
def test_view_ids_out_of_range_fail_even_without_a_lesson(spark, user, lesson):
    views = spark.createDataFrame([(user, lesson, None)], "user_id bigint, lesson_id bigint, viewed_at timestamp_ntz")
    lessons = spark.createDataFrame([(101, 10)], "lesson_id int, course_id int")
    with pytest.raises(Exception, match="lesson_views"):
        star.fact_lesson_views(views, lessons).collect()
