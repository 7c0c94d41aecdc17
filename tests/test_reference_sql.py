"""Each query against its reference SQL run by DuckDB over the same raw tables,
on the smallest snapshot and on the copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from campusflow.operators import concurrency, mart_history, marts, quality, reminders, reports, star
from tests.conftest import duckdb_rows, normalized

CASES = [
    ("dim_user", star.dim_user_at, star.DIM_USER_SQL),
    ("dim_course", star.dim_course_at, star.DIM_COURSE_SQL),
    ("dim_lesson", star.dim_lesson_at, star.DIM_LESSON_SQL),
    ("fact_enrollments", star.fact_enrollments_at, star.FACT_ENROLLMENTS_SQL),
    ("fact_lesson_views", star.fact_lesson_views_at, star.FACT_LESSON_VIEWS_SQL),
    ("rejected_lesson_views", star.rejected_lesson_views_at, star.REJECTED_LESSON_VIEWS_SQL),
    ("lesson_popularity", marts.lesson_popularity_from_sources, marts.LESSON_POPULARITY_SUMMARY_SQL),
    ("lesson_popularity_zero", marts.lesson_popularity_zero_unviewed, marts.LESSON_POPULARITY_ZERO_UNVIEWED_SQL),
    ("inactive_users", marts.inactive_users_from_sources, marts.INACTIVE_USERS_SUMMARY_SQL),
    ("course_completion", marts.course_completion_from_sources, marts.COURSE_COMPLETION_RATE_SQL),
    ("source_quality_report", quality.source_quality_report_at, quality.SOURCE_QUALITY_REPORT_SQL),
    ("core_cast_validation", quality.core_cast_validation_at, quality.CORE_CAST_VALIDATION_SQL),
    ("catalog_orphans", quality.catalog_orphans_at, quality.CATALOG_ORPHANS_SQL),
    ("duplicate_enrollments", quality.duplicate_enrollments_at, quality.DUPLICATE_ENROLLMENTS_SQL),
    ("peak_concurrent_views", concurrency.peak_concurrent_views_at, concurrency.PEAK_CONCURRENT_VIEWS_SQL),
    ("study_reminders", reminders.study_reminders_at, reminders.STUDY_REMINDERS_SQL),
    ("marts_history", mart_history.marts_history_at, mart_history.MARTS_HISTORY_SQL),
] + [(name, fn, sql) for name, (fn, sql) in reports.REPORTS_WITH_SQL.items()]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder_name, name, fn, sql):
    folder = f"{data_dir}/{folder_name}"
    got = normalized(fn(spark, folder).collect())
    expected = normalized(duckdb_rows(folder, sql))
    assert len(got) == len(expected)
    assert got == expected
