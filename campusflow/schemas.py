"""Table schemas of the three warehouse layers, as Spark DDL strings.

Source tables are read with their own stored schema; the DDL below is what the
operational database delivers. Core and mart schemas are fixed: every core
column is cast to these types, and every mart has exactly these columns.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

SOURCE_TABLES = ("users", "courses", "lessons", "enrollments", "lesson_views")

SOURCE_DDL = {
    "users": "user_id bigint, name string, age string, email string, registration_date string",
    "courses": "course_id bigint, title string, category string",
    "lessons": "lesson_id bigint, course_id bigint, title string, duration_min int",
    "enrollments": "enrollment_id bigint, user_id bigint, course_id bigint, enrolled_at timestamp_ntz",
    "lesson_views": "user_id bigint, lesson_id bigint, viewed_at timestamp_ntz",
}

CORE_TABLES = ("dim_user", "dim_course", "dim_lesson", "fact_enrollments", "fact_lesson_views")

CORE_DDL = {
    "dim_user": "user_id int, name string, age int, email string, registration_date date",
    "dim_course": "course_id int, title string, category string",
    "dim_lesson": "lesson_id int, course_id int, title string, duration_min int",
    "fact_enrollments": "user_id int, course_id int, enrolled_at date",
    "fact_lesson_views": "user_id int, lesson_id int, course_id int, viewed_at timestamp_ntz",
}

MART_DDL = {
    "lesson_popularity_summary": (
        "lesson_id int, lesson_title string, course_id int, course_title string, "
        "total_views bigint, unique_users bigint, first_view timestamp_ntz, last_view timestamp_ntz"),
    "inactive_users_summary": (
        "user_id int, user_name string, email string, age int, registration_date date, "
        "enrollments_count bigint"),
    "course_completion_rate": (
        "user_id int, user_name string, course_id int, course_title string, "
        "lessons_in_course bigint, lessons_viewed bigint, completion_rate decimal(23,2)"),
}


def struct(ddl: str) -> StructType:
    """Parse a DDL column list into a StructType."""
    return StructType.fromDDL(ddl)
