"""Streaming jobs on small landed files: late rows, repeats, restarts."""

from __future__ import annotations

import datetime as dt
from glob import glob

from pyspark.sql import functions as F

from campusflow.operators import marts, reports, star
from campusflow.session import new_work_dir
from campusflow.streaming import jobs
from campusflow.streaming.io import BatchTables, landing_stream, run
from tests.golden import DDL, LESSON_VIEWS, golden_sources


def _land(spark, landing, rows):
    spark.createDataFrame(rows, DDL["lesson_views"]).coalesce(1).write.mode("append").parquet(landing)


def test_stream_jobs_survive_restarts_and_late_rows(spark):
    base = new_work_dir(spark, "stream-test")
    landing = f"{base}/landing"
    core = star.build_core(golden_sources(spark))
    first, second = LESSON_VIEWS[:6], LESSON_VIEWS[6:]
    # A late repeat of the first view, two days after it.
    late = [(1, 101, dt.datetime(2025, 7, 1, 10, 0)), (1, 101, dt.datetime(2025, 6, 29, 8, 30))]
    starts = [
        lambda: jobs.start_lesson_view_ingest(spark, landing, core.dim_lesson, base, 1),
        lambda: jobs.start_view_dedup(spark, landing, base, 1),
        lambda: jobs.start_lesson_popularity(spark, landing, core.dim_lesson, base, 1),
        lambda: jobs.start_views_per_hour(spark, landing, base, 1),
        lambda: jobs.start_daily_viewers(spark, landing, base, 1),
        lambda: jobs.start_inactive_users(spark, landing, core.dim_lesson, base, 1),
        lambda: jobs.start_course_completion(spark, landing, core.dim_lesson, base, 1),
    ]
    for chunk in (first, second, late):
        _land(spark, landing, chunk)
        for start in starts:
            start()
    everything = spark.createDataFrame(LESSON_VIEWS + late, DDL["lesson_views"])
    fact = star.fact_lesson_views(everything, core.dim_lesson)

    ingested = sorted(map(tuple, jobs.read_lesson_view_ingest(spark, base).collect()), key=str)
    assert ingested == sorted(map(tuple, fact.collect()), key=str)
    distinct = sorted(map(tuple, jobs.read_view_dedup(spark, base).collect()), key=str)
    assert distinct == sorted(set(LESSON_VIEWS + late), key=str)
    pop = {r.lesson_id: (r.views, r.unique_users) for r in jobs.read_lesson_popularity(spark, base).collect()}
    assert pop == {101: (6, 3), 102: (2, 2), 201: (2, 1), 901: (1, 1)}
    daily = {r.view_date: (r.views, r.viewers) for r in jobs.read_daily_viewers(spark, base).collect()}
    expected_daily = {r.view_date: (r.views, r.viewers) for r in reports.daily_lesson_views(everything).collect()}
    assert daily == expected_daily
    hourly = sorted((r.window_start, r.views, r.viewers) for r in jobs.read_views_per_hour(spark, base).collect())
    batch_hours = (everything.where("viewed_at IS NOT NULL").groupBy(F.window("viewed_at", "1 hour").start.alias("w"))
                   .agg(F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("viewers")).collect())
    assert hourly == sorted((r.w, r.views, r.viewers) for r in batch_hours)
    inactive = jobs.read_inactive_users(spark, base, core.dim_user, core.fact_enrollments).collect()
    assert [(r.user_id, r.enrollments_count) for r in inactive] == [(3, 3)]
    completion = jobs.read_course_completion(spark, base, core).collect()
    batch = marts.course_completion_rate(core.fact_enrollments, core.dim_user, core.dim_course, core.dim_lesson,
                                         fact).collect()
    assert sorted(map(tuple, completion), key=str) == sorted(map(tuple, batch), key=str)


def test_enrollment_ingest(spark):
    base = new_work_dir(spark, "stream-test")
    landing = f"{base}/landing"
    src = golden_sources(spark).enrollments
    src.limit(4).coalesce(1).write.parquet(landing + "/a")
    jobs.start_enrollment_ingest(spark, landing + "/*", base)
    src.subtract(src.limit(4)).coalesce(1).write.parquet(landing + "/b")
    jobs.start_enrollment_ingest(spark, landing + "/*", base)
    got = sorted(map(tuple, jobs.read_enrollment_ingest(spark, base).collect()), key=str)
    assert got == sorted(map(tuple, star.fact_enrollments(src).collect()), key=str)


def _views_in_two_runs(spark, start):
    """Run a stream over the first and then the other views; the work folder, in which no state per partition was kept."""
    base = new_work_dir(spark, "stream-test")
    for rows in (LESSON_VIEWS[:6], LESSON_VIEWS[6:] + LESSON_VIEWS[:1]):
        _land(spark, f"{base}/landing", rows)
        start(f"{base}/landing", base)
    # State has a fixed cost for every shuffle partition and micro-batch, however few rows there are.
    assert glob(f"{base.removeprefix('file:')}/*/checkpoint/offsets/1")
    assert not glob(f"{base.removeprefix('file:')}/*/checkpoint/state")
    return base


def test_daily_viewers_cost_follows_rows(spark):
    base = _views_in_two_runs(spark, lambda landing, b: jobs.start_daily_viewers(spark, landing, b))
    everything = spark.createDataFrame(LESSON_VIEWS + LESSON_VIEWS[:1], DDL["lesson_views"])
    expected = sorted((r.view_date, r.viewers, r.views) for r in reports.daily_lesson_views(everything).collect())
    assert sorted(map(tuple, jobs.read_daily_viewers(spark, base).collect())) == expected


def test_replayed_batch_counts_once(spark):
    tables = BatchTables(spark, new_work_dir(spark, "stream-test"))
    landing = new_work_dir(spark, "stream-test")
    _land(spark, landing, LESSON_VIEWS)
    for checkpoint in ("a", "b"):  # an empty checkpoint starts again with batch 0
        run(tables.writer(landing_stream(spark, landing, "lesson_views"), f"{tables.path}/{checkpoint}",
                          lambda rows, number: tables.write("rows", number, rows)))
    assert tables.committed() == [0]
    assert tables.read("rows", DDL["lesson_views"]).count() == len(LESSON_VIEWS)


def test_lesson_popularity_cost_follows_rows(spark):
    lessons = star.build_core(golden_sources(spark)).dim_lesson
    base = _views_in_two_runs(spark, lambda landing, b: jobs.start_lesson_popularity(spark, landing, lessons, b))
    popularity = {r.lesson_id: (r.views, r.unique_users) for r in jobs.read_lesson_popularity(spark, base).collect()}
    fact = star.fact_lesson_views(spark.createDataFrame(LESSON_VIEWS + LESSON_VIEWS[:1], DDL["lesson_views"]), lessons)
    counts = fact.groupBy("lesson_id").agg(F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("users"))
    assert popularity == {r.lesson_id: (r.views, r.users) for r in counts.collect()}


def test_views_per_hour_cost_follows_rows(spark):
    base = _views_in_two_runs(spark, lambda landing, b: jobs.start_views_per_hour(spark, landing, b))
    timed = [view for view in LESSON_VIEWS + LESSON_VIEWS[:1] if view[2]]
    assert sum(r.views for r in jobs.read_views_per_hour(spark, base).collect()) == len(timed)


def test_distinct_views_cost_follows_rows(spark):
    base = _views_in_two_runs(spark, lambda landing, b: jobs.start_view_dedup(spark, landing, b))
    assert sorted(map(tuple, jobs.read_view_dedup(spark, base).collect()), key=str) == sorted(set(LESSON_VIEWS), key=str)


def test_inactive_users_cost_follows_rows(spark):
    core = star.build_core(golden_sources(spark))
    base = _views_in_two_runs(spark, lambda landing, b: jobs.start_inactive_users(spark, landing, core.dim_lesson, b))
    inactive = jobs.read_inactive_users(spark, base, core.dim_user, core.fact_enrollments).collect()
    assert [(r.user_id, r.enrollments_count) for r in inactive] == [(3, 3)]


def test_sessions_cost_follows_rows(spark):
    base = _views_in_two_runs(spark, lambda landing, b: jobs.start_viewing_sessions(spark, landing, b))
    counted = [view for view in LESSON_VIEWS + LESSON_VIEWS[:1] if view[0] is not None and view[2]]
    assert sum(r.views for r in jobs.read_viewing_sessions(spark, base).collect()) == len(counted)


def test_a_batch_of_sessions_stores_its_own_views_only(spark):
    base = _views_in_two_runs(spark, lambda landing, b: jobs.start_viewing_sessions(spark, landing, b))
    for number, arrived in enumerate((LESSON_VIEWS[:6], LESSON_VIEWS[6:] + LESSON_VIEWS[:1])):
        stored = spark.read.parquet(f"{base}/viewing_sessions/data/sessions/batch_id={number}")
        assert stored.agg(F.sum("views")).first()[0] == len([view for view in arrived if view[0] is not None and view[2]])
