"""A small hand-made course platform with every awkward case the marts must handle.

The rows are made up for the tests. Users: 3 is inactive and enrolled, 4 is
inactive and not enrolled, 5 views without enrolling. Course 30 has no lessons.
Lesson 103 is never viewed; 901 belongs to an unknown course. Enrollments hold
repeats, an unknown course (99) and unknown users (8, 9). Views hold a repeat,
a NULL user and an unknown lesson (777).
"""

from __future__ import annotations

import datetime as dt

from campusflow.sources.tables import Sources


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


USERS = [
    (1, "Ann", "30", "ann@example.com", "2025-01-10"),
    (2, "Bo", " 25 ", "bo@example.com", "2025-02-01 08:00:00"),
    (3, "Cy", None, None, "2025-03-05"),
    (4, "Di", "41", "di@example.com", "2025-04-01"),
    (5, "Eli", "35", "eli@example.com", "2025-05-01"),
]
COURSES = [(10, "SQL", "data"), (20, "Spark", "data"), (30, "Empty", "misc")]
LESSONS = [
    (101, 10, "Select", 10),
    (102, 10, "Join", 20),
    (103, 10, "Group", 15),
    (201, 20, "Frames", 30),
    (901, 99, "Orphan", 5),
]
ENROLLMENTS = [
    (1, 1, 10, ts("2025-06-01 09:30:00")),
    (2, 1, 10, ts("2025-06-02 00:00:00")),
    (3, 1, 30, ts("2025-06-03 00:00:00")),
    (4, 2, 20, ts("2025-08-01 00:00:00")),
    (5, 2, 10, ts("2025-06-05 00:00:00")),
    (6, 3, 10, ts("2025-06-06 00:00:00")),
    (7, 3, 10, ts("2025-06-07 00:00:00")),
    (8, 3, 99, ts("2025-06-08 00:00:00")),
    (9, 8, 10, ts("2025-06-09 00:00:00")),
    (10, 9, 10, ts("2025-06-10 23:59:59")),
]
LESSON_VIEWS = [
    (1, 101, ts("2025-07-01 10:00:00")),
    (1, 101, ts("2025-07-02 10:00:00")),
    (1, 102, ts("2025-07-03 10:00:00")),
    (2, 201, ts("2025-07-04 10:00:00")),
    (5, 101, ts("2025-07-05 10:00:00")),
    (8, 101, ts("2025-07-06 10:00:00")),
    (9, 102, ts("2025-07-07 10:00:00")),
    (None, 201, ts("2025-07-08 10:00:00")),
    (5, 901, ts("2025-07-09 10:00:00")),
    (3, 777, ts("2025-07-10 10:00:00")),
]

DDL = {
    "users": "user_id bigint, name string, age string, email string, registration_date string",
    "courses": "course_id bigint, title string, category string",
    "lessons": "lesson_id bigint, course_id bigint, title string, duration_min int",
    "enrollments": "enrollment_id bigint, user_id bigint, course_id bigint, enrolled_at timestamp_ntz",
    "lesson_views": "user_id bigint, lesson_id bigint, viewed_at timestamp_ntz",
}


def golden_sources(spark) -> Sources:
    return Sources(
        users=spark.createDataFrame(USERS, DDL["users"]),
        courses=spark.createDataFrame(COURSES, DDL["courses"]),
        lessons=spark.createDataFrame(LESSONS, DDL["lessons"]),
        enrollments=spark.createDataFrame(ENROLLMENTS, DDL["enrollments"]),
        lesson_views=spark.createDataFrame(LESSON_VIEWS, DDL["lesson_views"]),
    )


def write_golden(spark, folder: str) -> str:
    """Write the golden tables as a Parquet snapshot folder and return it."""
    for name, df in golden_sources(spark).items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
