"""The core star schema: three dimensions and two facts, conformed from raw rows.

Dimensions and the enrollment fact are row-for-row casts of their source: no
filter and no deduplication, so repeated rows and repeated ids stay. The
lesson-view fact attaches each view's course from the lesson dimension and
drops views of NULL or unknown lessons; views by unknown users are kept.

Every function is lazy and writes nothing; ``campusflow.plans.core`` stores
the results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.functions.casts import INT32_MIN, to_date_strict, to_int32, to_wall_clock
from campusflow.sources.tables import Sources


class Core:
    """The five core tables, each built on first use (lazily, as DataFrames)."""

    NAMES = ("dim_user", "dim_course", "dim_lesson", "fact_enrollments", "fact_lesson_views")

    def __init__(self, dim_user=None, dim_course=None, dim_lesson=None, fact_enrollments=None,
                 fact_lesson_views=None, builder: Callable[[str], DataFrame] | None = None):
        self._frames = {"dim_user": dim_user, "dim_course": dim_course, "dim_lesson": dim_lesson,
                        "fact_enrollments": fact_enrollments, "fact_lesson_views": fact_lesson_views}
        self._builder = builder

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            raise KeyError(name)
        if self._frames[name] is None:
            if self._builder is None:
                raise ValueError(f"no {name} table given")
            self._frames[name] = self._builder(name)
        return self._frames[name]

    @property
    def dim_user(self) -> DataFrame:
        return self.table("dim_user")

    @property
    def dim_course(self) -> DataFrame:
        return self.table("dim_course")

    @property
    def dim_lesson(self) -> DataFrame:
        return self.table("dim_lesson")

    @property
    def fact_enrollments(self) -> DataFrame:
        return self.table("fact_enrollments")

    @property
    def fact_lesson_views(self) -> DataFrame:
        return self.table("fact_lesson_views")


def core_tables_sql(loads: int = 1) -> str:
    """Reference SQL (DuckDB dialect): the core tables after ``loads`` appending
    core loads over empty core, as common table expressions over the raw
    source tables. Dimensions and enrollments hold ``loads`` copies of one
    load; the view fact holds loads * (loads + 1) / 2 copies, because run k
    joins a lesson dimension that already holds k copies. Report SQL appends
    further expressions or a SELECT.
    """
    once = """
WITH dim_user_once AS (
    SELECT CAST(user_id AS INTEGER) AS user_id, name, CAST(TRIM(age) AS INTEGER) AS age, email,
           CAST(LEFT(registration_date, 10) AS DATE) AS registration_date
    FROM users),
dim_course_once AS (
    SELECT CAST(course_id AS INTEGER) AS course_id, title, category FROM courses),
dim_lesson_once AS (
    SELECT CAST(lesson_id AS INTEGER) AS lesson_id, CAST(course_id AS INTEGER) AS course_id,
           title, duration_min
    FROM lessons),
fact_enrollments_once AS (
    SELECT CAST(user_id AS INTEGER) AS user_id, CAST(course_id AS INTEGER) AS course_id,
           CAST(enrolled_at AS DATE) AS enrolled_at
    FROM enrollments),
fact_lesson_views_once AS (
    SELECT CAST(v.user_id AS INTEGER) AS user_id, d.lesson_id, d.course_id, v.viewed_at
    FROM lesson_views v JOIN dim_lesson_once d ON v.lesson_id = d.lesson_id)"""

    def copies(name: str, k: int) -> str:
        return " UNION ALL ".join([f"SELECT * FROM {name}_once"] * k)

    views = loads * (loads + 1) // 2
    return once + "".join(
        f",\n{name} AS ({copies(name, k)})"
        for name, k in (("dim_user", loads), ("dim_course", loads), ("dim_lesson", loads),
                        ("fact_enrollments", loads), ("fact_lesson_views", views))) + "\n"


CORE_TABLES_SQL = core_tables_sql(1)


def core_counts_sql(loads: int = 1, with_runs: bool = False) -> str:
    """Reference SQL: (table_name[, runs], row_count) of the core after ``loads`` loads."""
    runs = f"CAST({loads} AS INTEGER) AS runs, " if with_runs else ""
    return core_tables_sql(loads) + "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, {runs}COUNT(*) AS row_count FROM {t}"
        for t in ("dim_user", "dim_course", "dim_lesson", "fact_enrollments", "fact_lesson_views"))


DIM_USER_SQL = CORE_TABLES_SQL + "SELECT * FROM dim_user"
DIM_COURSE_SQL = CORE_TABLES_SQL + "SELECT * FROM dim_course"
DIM_LESSON_SQL = CORE_TABLES_SQL + "SELECT * FROM dim_lesson"
FACT_ENROLLMENTS_SQL = CORE_TABLES_SQL + "SELECT * FROM fact_enrollments"
FACT_LESSON_VIEWS_SQL = CORE_TABLES_SQL + "SELECT * FROM fact_lesson_views"

REJECTED_LESSON_VIEWS_SQL = """
SELECT v.user_id, v.lesson_id, v.viewed_at,
       CASE WHEN v.lesson_id IS NULL THEN 'null_lesson' ELSE 'unknown_lesson' END AS reason
FROM lesson_views v
WHERE v.lesson_id IS NULL OR NOT EXISTS (SELECT 1 FROM lessons l WHERE l.lesson_id = v.lesson_id)
"""


def _types(df: DataFrame) -> dict:
    return {f.name: f.dataType for f in df.schema.fields}


def dim_user(users: DataFrame) -> DataFrame:
    """Users with typed columns: 32-bit id, age read from trimmed text, date
    taken from the start of ISO text. Names and e-mails pass unchanged."""
    t = _types(users)
    return users.select(
        to_int32("user_id", t["user_id"], "users.user_id").alias("user_id"),
        F.col("name").cast("string").alias("name"),
        to_int32("age", t["age"], "users.age").alias("age"),
        F.col("email").cast("string").alias("email"),
        to_date_strict("registration_date", t["registration_date"],
                       "users.registration_date").alias("registration_date"),
    )


def dim_course(courses: DataFrame) -> DataFrame:
    """Courses with a 32-bit id; title and category unchanged (case and spaces kept)."""
    t = _types(courses)
    return courses.select(
        to_int32("course_id", t["course_id"], "courses.course_id").alias("course_id"),
        F.col("title").cast("string").alias("title"),
        F.col("category").cast("string").alias("category"),
    )


def dim_lesson(lessons: DataFrame) -> DataFrame:
    """Lessons with 32-bit ids; the course is not checked against the catalog."""
    t = _types(lessons)
    return lessons.select(
        to_int32("lesson_id", t["lesson_id"], "lessons.lesson_id").alias("lesson_id"),
        to_int32("course_id", t["course_id"], "lessons.course_id").alias("course_id"),
        F.col("title").cast("string").alias("title"),
        to_int32("duration_min", t["duration_min"], "lessons.duration_min").alias("duration_min"),
    )


def fact_enrollments(enrollments: DataFrame) -> DataFrame:
    """Enrollments with 32-bit ids and the enrollment time cut to its date."""
    t = _types(enrollments)
    return enrollments.select(
        to_int32("user_id", t["user_id"], "enrollments.user_id").alias("user_id"),
        to_int32("course_id", t["course_id"], "enrollments.course_id").alias("course_id"),
        to_date_strict("enrolled_at", t["enrolled_at"], "enrollments.enrolled_at").alias("enrolled_at"),
    )


# Largest lesson catalog (rows of two ints, about 16 bytes each) that is
# broadcast to every task without asking the planner.
BROADCAST_MAX_LESSONS = 2_000_000


def fact_lesson_views(lesson_views: DataFrame, lesson_dim: DataFrame,
                      broadcast_max_rows: int = BROADCAST_MAX_LESSONS, check_dropped: bool = False) -> DataFrame:
    """One row per pair of a view and a lesson-dimension row with the same
    lesson id. Views of NULL or unknown lessons are dropped; a lesson listed k
    times yields k rows per view.

    The lesson dimension is a catalog whose size does not grow with activity.
    Its rows are counted (a small job), and when there are at most
    ``broadcast_max_rows`` it is broadcast, so the join is map-side and a hot
    lesson costs nothing extra. A larger catalog is left to the planner: a
    sort-merge join with adaptive skew splitting.

    With ``check_dropped``, as when the fact is stored, a bad user id fails the query
    even on a view without a lesson id; otherwise the scan skips such views.
    """
    t = _types(lesson_views)
    v = (lesson_views if check_dropped else lesson_views.where(F.col("lesson_id").isNotNull())).select(
        to_int32("user_id", t["user_id"], "lesson_views.user_id").alias("v_user_id"),
        to_int32("lesson_id", t["lesson_id"], "lesson_views.lesson_id").alias("v_lesson_id"),
        F.col("viewed_at").alias("v_viewed_at"))
    # The join key reads both ids, so a bad one fails the load even where no lesson matches.
    v = v.withColumn("v_lesson_id", F.when(F.coalesce(F.col("v_user_id") >= INT32_MIN, F.lit(True)), F.col("v_lesson_id")))
    d = lesson_dim.select("lesson_id", "course_id")
    if broadcast_max_rows and d.count() <= broadcast_max_rows:
        d = F.broadcast(d)
    return (v.join(d, F.col("v_lesson_id") == F.col("lesson_id"), "inner")
            .select(F.col("v_user_id").alias("user_id"),
                    "lesson_id", "course_id",
                    to_wall_clock(F.col("v_viewed_at")).alias("viewed_at")))


def rejected_lesson_views(lesson_views: DataFrame, lessons: DataFrame) -> DataFrame:
    """The raw views that ``fact_lesson_views`` drops, with the reason:
    'null_lesson' or 'unknown_lesson'. Rows keep their raw values."""
    known = lessons.select("lesson_id").where(F.col("lesson_id").isNotNull()).distinct()
    return (lesson_views.join(known, "lesson_id", "left_anti")
            .select("user_id", "lesson_id", "viewed_at",
                    F.when(F.col("lesson_id").isNull(), F.lit("null_lesson"))
                    .otherwise(F.lit("unknown_lesson")).alias("reason")))


def build_core(sources: Sources) -> Core:
    """The core tables of one load over empty core, each built lazily on first use."""
    def build(name: str) -> DataFrame:
        if name == "dim_user":
            return dim_user(sources.users)
        if name == "dim_course":
            return dim_course(sources.courses)
        if name == "dim_lesson":
            return dim_lesson(sources.lessons)
        if name == "fact_enrollments":
            return fact_enrollments(sources.enrollments)
        return fact_lesson_views(sources.lesson_views, core.dim_lesson)

    core = Core(builder=build)
    return core


# Entry points over a source snapshot folder: the core tables of one load,
# computed without writing anything.

def core_at(spark, folder: str) -> Core:
    from campusflow.sources.tables import read_sources
    return build_core(read_sources(spark, folder))


def dim_user_at(spark, folder: str) -> DataFrame:
    return core_at(spark, folder).dim_user


def dim_course_at(spark, folder: str) -> DataFrame:
    return core_at(spark, folder).dim_course


def dim_lesson_at(spark, folder: str) -> DataFrame:
    return core_at(spark, folder).dim_lesson


def fact_enrollments_at(spark, folder: str) -> DataFrame:
    return core_at(spark, folder).fact_enrollments


def fact_lesson_views_at(spark, folder: str) -> DataFrame:
    from campusflow.sources.tables import read_table
    return fact_lesson_views(read_table(spark, folder, "lesson_views"), core_at(spark, folder).dim_lesson, check_dropped=True)


def rejected_lesson_views_at(spark, folder: str) -> DataFrame:
    from campusflow.sources.tables import read_table
    return rejected_lesson_views(read_table(spark, folder, "lesson_views"), read_table(spark, folder, "lessons"))
