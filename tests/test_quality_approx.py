"""Quality checks on invented bad rows, approximate reports against exact ones,
and the sampling bounds."""

from __future__ import annotations

import math

from campusflow.operators import approx, marts, quality, reports, star
from campusflow.sources.tables import Sources
from tests.golden import DDL, golden_sources


def test_cast_validation_finds_bad_values(spark):
    # Made-up rows with values the core casts must reject.
    g = golden_sources(spark)
    users = spark.createDataFrame([
        (1, "a", " 7 ", None, "2025-01-01"),
        (2, "b", "1.5", None, "2025-02-30"),
        (3, "c", "", None, "20250101"),
        (3000000000, "d", "99999999999", None, "2025-01-01T10:00:00"),
        (4, "e", "+12", None, "2025-01-01 10:00:00"),
    ], DDL["users"])
    views = spark.createDataFrame([(-3000000000, 101, None)], DDL["lesson_views"])
    src = Sources(users, g.courses, g.lessons, g.enrollments, views)
    got = sorted((r.table_name, r.column_name, r.bad_value, r.rows)
                 for r in quality.core_cast_validation(src).collect())
    assert got == sorted([
        ("users", "age", "1.5", 1), ("users", "age", "", 1), ("users", "age", "99999999999", 1),
        ("users", "registration_date", "2025-02-30", 1), ("users", "registration_date", "20250101", 1),
        ("users", "user_id", "3000000000", 1), ("lesson_views", "user_id", "-3000000000", 1),
    ])


def test_bad_value_fails_the_dimension(spark):
    import pytest
    users = spark.createDataFrame([(1, "a", "x7", None, "2025-01-01")], DDL["users"])
    with pytest.raises(Exception, match="cannot convert users.age"):
        star.dim_user(users).collect()


def test_quality_report_on_golden(spark):
    rows = {(r.table_name, r.check_name): r.value
            for r in quality.source_quality_report(golden_sources(spark)).collect()}
    assert rows[("lesson_views", "unknown_lesson")] == 1
    assert rows[("lesson_views", "unknown_user")] == 2
    assert rows[("lesson_views", "null_user_id")] == 1
    assert rows[("enrollments", "unknown_course")] == 1
    assert rows[("lessons", "unknown_course")] == 1
    assert rows[("users", "duplicate_rows")] == 0
    # rows, one NULL count per column, duplicate_rows, repeated_keys, then references.
    assert len(rows) == (1 + 5 + 2) + (1 + 3 + 2) + (1 + 4 + 2 + 1) + (1 + 4 + 2 + 2) + (1 + 3 + 2 + 2)


def _errors(exact: dict, estimate: dict):
    rel = [(estimate[k] - v) / v for k, v in exact.items() if v]
    zero_ok = all(estimate[k] == 0 for k, v in exact.items() if v == 0)
    return math.sqrt(sum(e * e for e in rel) / max(1, len(rel))), max([abs(e) for e in rel] or [0]), zero_ok


def test_approx_distinct_within_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    c = star.core_at(spark, folder)
    exact = {r.lesson_id: r.unique_users for r in
             marts.lesson_popularity_summary(c.dim_lesson, c.dim_course, c.fact_lesson_views).collect()}
    est = {r.lesson_id: r.unique_users for r in approx.lesson_popularity_approx_at(spark, folder).collect()}
    rms, worst, zero_ok = _errors(exact, est)
    assert rms <= 0.05 and worst <= 0.25 and zero_ok
    exact_m = {r.month: r.active_users for r in reports.monthly_active_users(c.fact_lesson_views).collect()}
    est_m = {r.month: r.active_users for r in approx.monthly_active_users_approx_at(spark, folder).collect()}
    rms, worst, zero_ok = _errors(exact_m, est_m)
    assert rms <= 0.05 and worst <= 0.25 and zero_ok
    exact_c = {r.course_id: r.viewers for r in reports.course_engagement(c.fact_enrollments, c.fact_lesson_views)
               .where("views > 0").collect()}
    est_c = {r.course_id: r.viewers for r in approx.course_viewers_approx_at(spark, folder).collect()}
    assert set(exact_c) == set(est_c)
    rms, worst, zero_ok = _errors(exact_c, est_c)
    assert rms <= 0.05 and worst <= 0.25 and zero_ok


def test_quantiles_are_group_values_near_rank(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    c = star.core_at(spark, folder)
    mart = marts.course_completion_rate(c.fact_enrollments, c.dim_user, c.dim_course, c.dim_lesson,
                                        c.fact_lesson_views).where("user_id IS NOT NULL")
    groups = {}
    for r in mart.collect():
        groups.setdefault((r.course_id, r.course_title), []).append(float(r.completion_rate))
    got = approx.completion_rate_quantiles(mart).collect()
    assert len(got) == len(groups)
    for r in got:
        rates = sorted(groups[(r.course_id, r.course_title)])
        n = len(rates)
        assert r.learners == n
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(rates) if v == value]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_sample_bounds_and_repeatability(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    n = spark.read.parquet(f"{folder}/lesson_views.parquet").count()
    f = 0.01
    a = approx.lesson_views_sample_at(spark, folder, f, seed=5)
    got = a.count()
    assert abs(got - n * f) <= 5 * math.sqrt(n * f * (1 - f))
    b = approx.lesson_views_sample_at(spark, folder, f, seed=5)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_sample_does_not_depend_on_file_splits(spark, data_dir):
    folder, key = f"{data_dir}/sf0.01", "spark.sql.files.maxPartitionBytes"
    whole = approx.lesson_views_sample_at(spark, folder).collect()
    before = spark.conf.get(key)
    spark.conf.set(key, "100k")
    try:
        assert sorted(map(str, approx.lesson_views_sample_at(spark, folder).collect())) == sorted(map(str, whole))
    finally:
        spark.conf.set(key, before)
