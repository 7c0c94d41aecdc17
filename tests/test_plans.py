"""Physical plans: no Python in the hot path, no cartesian products, an anti
join for inactive users, pushed-down filters and pruned columns."""

from __future__ import annotations

import re

from campusflow.operators import approx, marts, prediction, quality, reports, star
from tests.golden import golden_sources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_or_cartesian_in_reports(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    frames = [marts.lesson_popularity_from_sources(spark, folder), marts.inactive_users_from_sources(spark, folder),
              marts.course_completion_from_sources(spark, folder), quality.source_quality_report_at(spark, folder),
              approx.lesson_popularity_approx_at(spark, folder),
              prediction.user_features(*(lambda c: (c.dim_user, c.fact_enrollments, c.fact_lesson_views))(
                  star.core_at(spark, folder)))]
    frames += [fn(spark, folder) for fn, _ in reports.REPORTS_WITH_SQL.values()]
    for df in frames:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_inactive_users_uses_anti_join(spark, data_dir):
    assert "LeftAnti" in _plan(marts.inactive_users_from_sources(spark, f"{data_dir}/sf0.001"))


def test_scans_are_pruned(spark, data_dir):
    plan = _plan(reports.registration_cohorts_at(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<user_id:bigint,registration_date:string>" in plan
    assert "PushedFilters: [IsNotNull(lesson_id)]" in plan
    assert "email" not in plan


def test_view_fact_joins_catalog_by_broadcast(spark, data_dir):
    df = star.fact_lesson_views_at(spark, f"{data_dir}/sf0.001")
    assert "BroadcastHashJoin" in _plan(df)


def test_catalog_broadcast_is_size_checked(spark, data_dir):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        folder = f"{data_dir}/sf0.001"
        views = spark.read.parquet(f"{folder}/lesson_views.parquet")
        lessons = star.dim_lesson(spark.read.parquet(f"{folder}/lessons.parquet"))
        assert "BroadcastHashJoin" in _plan(star.fact_lesson_views(views, lessons))
        assert "BroadcastHashJoin" not in _plan(star.fact_lesson_views(views, lessons, broadcast_max_rows=10))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_lesson_popularity_shuffles_bare_pairs(spark):
    core = star.build_core(golden_sources(spark))
    plan = marts.lesson_popularity_summary(core.dim_lesson, core.dim_course, core.fact_lesson_views)
    by_pair = re.findall(r"HashAggregate\(keys=\[lesson_id#\d+, user_id#\d+\], functions=\[(.*?)\]", _plan(plan))
    assert by_pair and not any(by_pair)


def test_course_completion_picks_views_of_unknown_users_where_they_are_read(spark):
    core = star.build_core(golden_sources(spark))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(marts.course_completion_rate(core.fact_enrollments, core.dim_user, core.dim_course, core.dim_lesson,
                                                  core.fact_lesson_views))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert re.search(r"BroadcastHashJoin .*, LeftSemi", plan) and not re.search(r"SortMergeJoin .*, LeftSemi", plan)
