"""The three marts and the star schema on the hand-made golden tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from campusflow.operators import marts, star
from tests.conftest import assert_same_rows
from tests.golden import golden_sources, ts


def core(spark):
    return star.build_core(golden_sources(spark))


def test_core_counts(spark):
    c = core(spark)
    assert c.dim_user.count() == 5
    assert c.dim_course.count() == 3
    assert c.dim_lesson.count() == 5
    assert c.fact_enrollments.count() == 10
    assert c.fact_lesson_views.count() == 9  # the view of lesson 777 is dropped


def test_dim_user_casts(spark):
    rows = {r.user_id: r for r in core(spark).dim_user.collect()}
    assert rows[2].age == 25
    assert rows[2].registration_date == dt.date(2025, 2, 1)
    assert rows[3].age is None and rows[3].email is None


def test_fact_enrollments_date(spark):
    dates = {r.enrolled_at for r in core(spark).fact_enrollments.collect()}
    assert dt.date(2025, 6, 10) in dates and dt.date(2025, 6, 1) in dates


def test_lesson_popularity(spark):
    c = core(spark)
    df = marts.lesson_popularity_summary(c.dim_lesson, c.dim_course, c.fact_lesson_views)
    assert_same_rows(df, [
        (101, "Select", 10, "SQL", 4, 3, ts("2025-07-01 10:00:00"), ts("2025-07-06 10:00:00")),
        (102, "Join", 10, "SQL", 2, 2, ts("2025-07-03 10:00:00"), ts("2025-07-07 10:00:00")),
        (103, "Group", 10, "SQL", 1, 0, None, None),
        (201, "Frames", 20, "Spark", 2, 1, ts("2025-07-04 10:00:00"), ts("2025-07-08 10:00:00")),
        (901, "Orphan", None, None, 1, 1, ts("2025-07-09 10:00:00"), ts("2025-07-09 10:00:00")),
    ])


def test_lesson_popularity_zero_unviewed(spark):
    c = core(spark)
    df = marts.lesson_popularity_summary(c.dim_lesson, c.dim_course, c.fact_lesson_views, unviewed_as_zero=True)
    totals = {r.lesson_id: r.total_views for r in df.collect()}
    assert totals == {101: 4, 102: 2, 103: 0, 201: 2, 901: 1}


def test_inactive_users(spark):
    c = core(spark)
    df = marts.inactive_users_summary(c.dim_user, c.fact_lesson_views, c.fact_enrollments)
    assert_same_rows(df, [(3, "Cy", None, None, dt.date(2025, 3, 5), 3)])


def test_course_completion(spark):
    c = core(spark)
    df = marts.course_completion_rate(c.fact_enrollments, c.dim_user, c.dim_course, c.dim_lesson,
                                      c.fact_lesson_views)
    assert_same_rows(df, [
        (1, "Ann", 10, "SQL", 3, 2, Decimal("0.67")),
        (2, "Bo", 10, "SQL", 3, 0, Decimal("0.00")),
        (2, "Bo", 20, "Spark", 1, 1, Decimal("1.00")),
        (3, "Cy", 10, "SQL", 3, 0, Decimal("0.00")),
        (None, None, 10, "SQL", 3, 2, Decimal("0.67")),
    ])
    assert str(df.schema["completion_rate"].dataType) == "DecimalType(23,2)"


def test_doubled_core(spark):
    """A second append of the same rows: dimensions and enrollments double,
    views hold three copies, counts follow."""
    c = core(spark)
    dl = c.dim_lesson.unionAll(c.dim_lesson)
    dc = c.dim_course.unionAll(c.dim_course)
    du = c.dim_user.unionAll(c.dim_user)
    fe = c.fact_enrollments.unionAll(c.fact_enrollments)
    fv = c.fact_lesson_views.unionAll(star.fact_lesson_views(golden_sources(spark).lesson_views, dl))
    assert fv.count() == 27
    pop = {r.lesson_id: r.total_views for r in marts.lesson_popularity_summary(dl, dc, fv).collect()}
    assert pop == {101: 48, 102: 24, 103: 4, 201: 24, 901: 6}
    inactive = marts.inactive_users_summary(du, fv, fe).collect()
    assert [(r.user_id, r.enrollments_count) for r in inactive] == [(3, 12)]
    rates = sorted((r.user_id or 0, r.course_id, float(r.completion_rate))
                   for r in marts.course_completion_rate(fe, du, dc, dl, fv).collect())
    assert rates == [(0, 10, 0.33), (1, 10, 0.33), (2, 10, 0.0), (2, 20, 0.5), (3, 10, 0.0)]


def test_reports_load_only_the_tables_they_need(spark):
    from campusflow.operators import reports
    from campusflow.sources.tables import Sources
    frames = dict(golden_sources(spark).items())
    loaded = []

    def loader(name):
        loaded.append(name)
        return frames[name]

    core = star.build_core(Sources(loader=loader))
    reports.daily_lesson_views(core.fact_lesson_views).collect()
    assert sorted(loaded) == ["lesson_views", "lessons"]
