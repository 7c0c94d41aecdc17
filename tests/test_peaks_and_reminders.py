"""Concurrent views, study reminders and past states of the marts, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from campusflow.operators.concurrency import peak_concurrent_views
from campusflow.operators.mart_history import marts_history
from campusflow.operators.marts import MART_TOTAL_COLUMN, build_mart
from campusflow.operators.reminders import study_reminders
from campusflow.operators.star import Core, build_core
from tests.conftest import normalized
from tests.golden import DDL, golden_sources, ts

SIGNUPS = "user_id bigint, reminders boolean"


def test_views_open_over_midnight_count_on_the_next_day(spark):
    lessons = spark.createDataFrame([(1, 1, "short", 5), (1, 1, "long", 60), (2, 1, "days", 2880), (3, 1, "none", 0), (None, 1, "x", 9)], DDL["lessons"])
    views = [(1, 1, "2025-01-01 23:30:00"), (1, 1, "2025-01-01 23:30:00"), (2, 1, "2025-01-01 23:00:00"), (None, 1, "2025-01-01 23:59:59.999999"),
             (1, 1, "2025-01-02 12:00:00"), (1, 3, "2025-01-02 12:00:00"), (1, 9, "2025-01-02 12:00:00"), (1, None, "2025-01-02 12:00:00"),
             (5, 2, "2025-01-04 10:00:00"), (5, 1, "2025-01-06 10:00:00")]
    table = spark.createDataFrame([(u, le, ts(at)) for u, le, at in views] + [(1, 1, None)], DDL["lesson_views"])
    assert normalized(peak_concurrent_views(table, lessons).collect()) == [
        (dt.date(2025, 1, 1), 3, 3, ts("2025-01-01 23:59:59.999999")),  # the view of 23:00 ends at midnight
        (dt.date(2025, 1, 2), 1, 2, ts("2025-01-02 00:00:00")),
        (dt.date(2025, 1, 4), 1, 1, ts("2025-01-04 10:00:00")),
        (dt.date(2025, 1, 6), 1, 1, ts("2025-01-06 00:00:00"))]  # the one of two days closes as the next opens
    assert peak_concurrent_views(table.limit(0), lessons).count() == 0


def test_peaks_equal_plain_counting(spark):
    rng = random.Random(3)
    start = dt.datetime(2025, 3, 29)
    lengths = {1: 1, 2: 45, 3: 1500}
    views = {(rng.randint(1, 9), rng.randint(1, 3), start + dt.timedelta(minutes=rng.randint(0, 4000), microseconds=rng.choice([0, 0, 1]))) for _ in range(400)}
    spans = [(at, at + dt.timedelta(minutes=lengths[le])) for _, le, at in views]
    wanted = []
    for day in sorted({a.date() for a, _ in spans}):
        midnight = dt.datetime.combine(day, dt.time())
        moments = [midnight] + sorted(a for a, _ in spans if a.date() == day)
        count = [sum(a <= m < z for a, z in spans) for m in moments]
        wanted.append((day, sum(a.date() == day for a, _ in spans), max(count), moments[count.index(max(count))]))
    lessons = spark.createDataFrame([(le, 1, None, n) for le, n in lengths.items()], DDL["lessons"])
    assert normalized(peak_concurrent_views(spark.createDataFrame(list(views), DDL["lesson_views"]), lessons).collect()) == wanted


def test_reminders_name_the_next_lesson_of_the_course_viewed_last(spark):
    core = Core(
        dim_user=spark.createDataFrame([(u, "n", None, f"u{u}@example.com" if u != 2 else None, None) for u in (1, 2, 3, 4, 5, 6)],
                                       "user_id int, name string, age int, email string, registration_date date"),
        dim_course=spark.createDataFrame([(10, "A", None), (20, "B", None)], "course_id int, title string, category string"),
        dim_lesson=spark.createDataFrame([(101, 10, "", 1), (102, 10, "", 1), (103, 10, "", 1), (201, 20, "", 1), (202, 20, "", 1), (None, 20, "", 1), (301, 30, "", 1)],
                                         "lesson_id int, course_id int, title string, duration_min int"),
        fact_enrollments=spark.createDataFrame([(u, c, dt.date(2025, 1, 1)) for u in (1, 2, 3, 4, 5, 7) for c in (10, 20, 30)] + [(6, 10, dt.date(2025, 10, 1))],
                                               "user_id int, course_id int, enrolled_at date"),
        fact_lesson_views=spark.createDataFrame([(u, le, le // 100 * 10, ts(at)) for u, le, at in [
            (1, 101, "2025-02-01 00:00:00"), (1, 103, "2025-02-03 00:00:00"), (1, 202, "2025-02-02 00:00:00"), (1, 102, "2025-10-01 00:00:00"),
            (2, 101, "2025-02-01 00:00:00"), (2, 201, "2025-02-01 00:00:00"), (2, 301, "2025-09-16 23:59:59"),
            (3, 101, "2025-09-17 00:00:00"),  # viewed something in the last 14 days
            (4, 201, "2025-02-01 00:00:00"), (4, 202, "2025-02-01 00:00:00"),  # finished
            (5, 101, "2025-02-01 00:00:00"),  # declined once
            (6, 101, "2025-02-01 00:00:00"), (7, 101, "2025-02-01 00:00:00")]],  # enrolled too late; unknown
            "user_id int, lesson_id int, course_id int, viewed_at timestamp_ntz"))
    signups = spark.createDataFrame([(u, True) for u in range(1, 8)] + [(5, False), (1, None), (None, True)], SIGNUPS)
    assert normalized(study_reminders(core, signups).collect()) == [
        (1, "u1@example.com", 10, 102, ts("2025-02-03 00:00:00")), (2, None, 10, 102, ts("2025-09-16 23:59:59"))]
    assert study_reminders(core, signups.limit(0)).count() == 0


def test_past_states_equal_marts_built_from_the_rows_of_their_time(spark):
    core = build_core(golden_sources(spark))
    days = (dt.date(2025, 7, 3), dt.date(2020, 1, 1), dt.date(2025, 7, 11), dt.date(2030, 1, 1))
    wanted = []
    for day in days:
        past = Core(dim_user=core.dim_user, dim_course=core.dim_course, dim_lesson=core.dim_lesson,
                    fact_enrollments=core.fact_enrollments.where(f"enrolled_at < DATE'{day}' OR enrolled_at IS NULL"),
                    fact_lesson_views=core.fact_lesson_views.where(f"viewed_at < DATE'{day}' OR viewed_at IS NULL"))
        for name, total in MART_TOTAL_COLUMN.items():
            rows = build_mart(name, past).collect()
            wanted.append((day, name, len(rows), sum(r[total] for r in rows)))
    assert normalized(marts_history(core, days).collect()) == normalized(wanted)
    assert marts_history(core, ()).count() == 0
