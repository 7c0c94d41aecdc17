"""The three report marts, as lazy functions of the core tables.

- ``lesson_popularity_summary``: per lesson and course, views, distinct
  viewers, first and last view.
- ``inactive_users_summary``: enrolled users with no lesson view at all, with
  their enrollment counts.
- ``course_completion_rate``: per enrolled user and course, the share of the
  course's lessons the user viewed.

The counting rules are kept exactly as the reports have always defined them,
quirks included: an unviewed lesson reports one view (the NULL-extended row of the outer
join counts), repeated dimension rows multiply counts, and all unknown users of
a course merge into one row with a NULL user. Each plan shrinks the large fact
before joining (aggregate first, then join the small result), which gives the
same rows as joining the raw fact and grouping afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.functions.casts import rounded_fraction
from campusflow.operators.star import CORE_TABLES_SQL, Core, core_tables_sql

# Where each mart's rows are placed when stored: the hash-distribution column.
MART_DISTRIBUTION = {
    "lesson_popularity_summary": "lesson_id",
    "inactive_users_summary": "user_id",
    "course_completion_rate": "user_id",
}

# Most enrollments of unknown users (rows of two ints, about 16 bytes each) that are broadcast to every task.
BROADCAST_MAX_UNKNOWN = 2_000_000


def lesson_popularity_summary(lesson_dim: DataFrame, course_dim: DataFrame, view_fact: DataFrame,
                              unviewed_as_zero: bool = False) -> DataFrame:
    """Per (lesson, lesson title, course, course title): total_views,
    unique_users, first_view and last_view.

    Each lesson row pairs with every course row of its course (or none, giving
    NULL course columns), and each pair with every view of the lesson (or
    none). ``total_views`` counts those combined rows, so an unviewed lesson
    counts 1 unless ``unviewed_as_zero`` is set.

    Plan: aggregate the view fact by lesson first (map-side partial
    aggregation, so a hot lesson costs one row per task), group the small
    lesson-course pairing, then join the small results. Viewers are counted
    apart from the totals: only bare (lesson, user) pairs cross the network.
    """
    seen = view_fact.where(F.col("lesson_id").isNotNull())
    totals = seen.groupBy("lesson_id").agg(F.count(F.lit(1)).alias("views"),
                                           F.min("viewed_at").alias("first_view"),
                                           F.max("viewed_at").alias("last_view"))
    viewers = (seen.where(F.col("user_id").isNotNull()).select("lesson_id", "user_id").distinct()
               .groupBy("lesson_id").agg(F.count(F.lit(1)).alias("viewers")))
    per_lesson = totals.join(viewers, "lesson_id", "left")
    lessons = lesson_dim.select("lesson_id", "course_id", F.col("title").alias("lesson_title")).alias("l")
    courses = course_dim.select("course_id", F.col("title").alias("course_title")).alias("c")
    pairs = (lessons.join(courses, F.col("l.course_id") == F.col("c.course_id"), "left")
             .groupBy(F.col("l.lesson_id").alias("lesson_id"), F.col("l.lesson_title").alias("lesson_title"),
                      F.col("c.course_id").alias("course_id"), F.col("c.course_title").alias("course_title"))
             .agg(F.count(F.lit(1)).alias("pairs")))
    joined = pairs.alias("p").join(per_lesson.alias("v"), F.col("p.lesson_id") == F.col("v.lesson_id"), "left")
    unviewed = F.lit(0 if unviewed_as_zero else 1).cast("long")
    return joined.select(
        F.col("p.lesson_id").alias("lesson_id"),
        F.col("p.lesson_title").alias("lesson_title"),
        F.col("p.course_id").alias("course_id"),
        F.col("p.course_title").alias("course_title"),
        (F.col("p.pairs") * F.coalesce(F.col("v.views"), unviewed)).alias("total_views"),
        F.coalesce(F.col("v.viewers"), F.lit(0).cast("long")).alias("unique_users"),
        F.col("v.first_view").alias("first_view"),
        F.col("v.last_view").alias("last_view"),
    )


def inactive_users_summary(user_dim: DataFrame, view_fact: DataFrame, enrollment_fact: DataFrame) -> DataFrame:
    """Users with no row in the view fact (ever), that have enrollments.

    ``enrollments_count`` is the number of (user row, enrollment row) pairs of
    the group, so repeated enrollments and identical repeated user rows add.

    Plan: reduce the view fact to its distinct viewers (partial aggregation
    absorbs heavy accounts), anti-join, and count enrollments per user before
    joining, multiplying by the number of identical user rows.
    """
    viewers = view_fact.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    inactive = (user_dim.where(F.col("user_id").isNotNull())
                .join(viewers, "user_id", "left_anti")
                .groupBy("user_id", F.col("name").alias("user_name"), "email", "age", "registration_date")
                .agg(F.count(F.lit(1)).alias("user_rows")))
    enrollments = (enrollment_fact.where(F.col("user_id").isNotNull())
                   .groupBy("user_id").agg(F.count(F.lit(1)).alias("enrollments")))
    return (inactive.join(enrollments, "user_id")
            .select("user_id", "user_name", "email", "age", "registration_date",
                    (F.col("user_rows") * F.col("enrollments")).alias("enrollments_count")))


def course_completion_rate(enrollment_fact: DataFrame, user_dim: DataFrame, course_dim: DataFrame,
                           lesson_dim: DataFrame, view_fact: DataFrame) -> DataFrame:
    """Per enrolled (user, course): lessons in the course, distinct lessons
    viewed and their ratio rounded to 2 decimals (halves away from zero).

    Enrollments in unknown or lesson-less courses are dropped; enrollments of
    unknown users keep a NULL user and merge per course; views count whatever
    their time, but only for courses the user enrolled in.

    Plan: views are reduced once to distinct (user, course, lesson) triples.
    For known users a group is one (user, course) pair, so its lessons viewed
    are simply the pair's triple count, aggregated before any join. Unknown
    and NULL users of a course merge into one row whose lessons viewed are the
    distinct lessons over all their triples. The enrollments of unknown users
    are counted (a small job) and, up to ``BROADCAST_MAX_UNKNOWN``, broadcast:
    their views are then picked out where they are read, and the large triples
    are shuffled only for their distinct and, pre-counted, per pair.
    """
    lessons_per_course = (lesson_dim.where(F.col("course_id").isNotNull())
                          .groupBy("course_id").agg(F.count(F.lit(1)).alias("lessons_in_course")))
    courses = (course_dim.where(F.col("course_id").isNotNull())
               .select("course_id", F.col("title").alias("course_title")).distinct())
    enrolled = (enrollment_fact.where(F.col("course_id").isNotNull())
                .select("user_id", "course_id").distinct())
    users = (user_dim.where(F.col("user_id").isNotNull())
             .select("user_id", F.col("name").alias("user_name")).distinct())
    triples = (view_fact.where(F.col("user_id").isNotNull() & F.col("course_id").isNotNull()
                               & F.col("lesson_id").isNotNull())
               .select("user_id", "course_id", "lesson_id").distinct())
    zero = F.lit(0).cast("long")

    per_pair = triples.groupBy("user_id", "course_id").agg(F.count(F.lit(1)).alias("lessons_viewed"))
    known = (enrolled.join(users, "user_id")
             .join(per_pair, ["user_id", "course_id"], "left")
             .select("user_id", "user_name", "course_id",
                     F.coalesce("lessons_viewed", zero).alias("lessons_viewed")))

    unknown_pairs = enrolled.join(users.select("user_id").distinct(), "user_id", "left_anti")
    matched = unknown_pairs.where(F.col("user_id").isNotNull())
    per_user = (enrollment_fact.where(F.col("user_id").isNotNull() & F.col("course_id").isNotNull())
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("enrollments")))
    of_unknown = per_user.join(user_dim.select("user_id"), "user_id", "left_anti").agg(F.sum("enrollments")).first()[0]
    if (of_unknown or 0) <= BROADCAST_MAX_UNKNOWN:
        matched = F.broadcast(matched)
    unknown_lessons = (triples.join(matched, ["user_id", "course_id"], "left_semi")
                       .select("course_id", "lesson_id").distinct()
                       .groupBy("course_id").agg(F.count(F.lit(1)).alias("lessons_viewed")))
    unknown = (unknown_pairs.select("course_id").distinct()
               .join(unknown_lessons, "course_id", "left")
               .select(F.lit(None).cast("int").alias("user_id"), F.lit(None).cast("string").alias("user_name"),
                       "course_id", F.coalesce("lessons_viewed", zero).alias("lessons_viewed")))

    rows = known.unionByName(unknown).join(courses, "course_id").join(lessons_per_course, "course_id")
    return rows.select("user_id", "user_name", "course_id", "course_title", "lessons_in_course",
                       "lessons_viewed",
                       rounded_fraction(F.col("lessons_viewed"), F.col("lessons_in_course"))
                       .alias("completion_rate"))


def build_mart(name: str, core: Core) -> DataFrame:
    """The rows of one mart over the given core tables."""
    if name == "lesson_popularity_summary":
        return lesson_popularity_summary(core.dim_lesson, core.dim_course, core.fact_lesson_views)
    if name == "inactive_users_summary":
        return inactive_users_summary(core.dim_user, core.fact_lesson_views, core.fact_enrollments)
    if name == "course_completion_rate":
        return course_completion_rate(core.fact_enrollments, core.dim_user, core.dim_course,
                                      core.dim_lesson, core.fact_lesson_views)
    raise ValueError(f"unknown mart {name!r}")


# Reference SQL (DuckDB) of the three marts. Each statement follows the CTEs of
# core_tables_sql(loads) and counts before it joins.
LESSON_POPULARITY_SELECT = """
SELECT * FROM (
WITH seen AS (SELECT lesson_id, COUNT(*) AS views, COUNT(DISTINCT user_id) AS people, MIN(viewed_at) AS earliest, MAX(viewed_at) AS latest
           FROM fact_lesson_views GROUP BY lesson_id),
listed AS (SELECT l.lesson_id, l.title AS lesson_title, c.course_id, c.title AS course_title, COUNT(*) AS copies
           FROM dim_lesson l LEFT JOIN dim_course c ON l.course_id = c.course_id GROUP BY ALL)
SELECT listed.* EXCLUDE (copies), copies * COALESCE(views, 1) AS total_views, COALESCE(people, 0) AS unique_users, earliest AS first_view, latest AS last_view
FROM listed LEFT JOIN seen ON seen.lesson_id = listed.lesson_id)
"""

INACTIVE_USERS_SELECT = """
SELECT du.user_id, du.name AS user_name, du.email, du.age, du.registration_date,
       COUNT(*) AS enrollments_count
FROM dim_user du
JOIN fact_enrollments fe ON fe.user_id = du.user_id
WHERE NOT EXISTS (SELECT 1 FROM fact_lesson_views f WHERE f.user_id = du.user_id)
GROUP BY du.user_id, du.name, du.email, du.age, du.registration_date
"""

COURSE_COMPLETION_SELECT = """
SELECT * FROM (
WITH member AS (SELECT DISTINCT e.user_id AS account, e.course_id, u.user_id, u.name
             FROM fact_enrollments e LEFT JOIN dim_user u ON u.user_id = e.user_id),
size AS (SELECT course_id, COUNT(*) AS lessons FROM dim_lesson GROUP BY course_id),
done AS (SELECT m.user_id, m.name, m.course_id, COUNT(DISTINCT v.lesson_id) AS viewed
         FROM member m LEFT JOIN fact_lesson_views v ON v.user_id = m.account AND v.course_id = m.course_id GROUP BY ALL)
SELECT done.user_id, done.name AS user_name, done.course_id, title.title AS course_title, lessons AS lessons_in_course,
       viewed AS lessons_viewed, CAST((100 * viewed + lessons // 2) // lessons / 100.0 AS DECIMAL(23, 2)) AS completion_rate
FROM done JOIN size ON size.course_id = done.course_id
JOIN (SELECT DISTINCT course_id, title FROM dim_course) title ON title.course_id = done.course_id)
"""

MART_SELECTS = {
    "lesson_popularity_summary": LESSON_POPULARITY_SELECT,
    "inactive_users_summary": INACTIVE_USERS_SELECT,
    "course_completion_rate": COURSE_COMPLETION_SELECT,
}

# The column each mart's check total adds up.
MART_TOTAL_COLUMN = {
    "lesson_popularity_summary": "total_views",
    "inactive_users_summary": "enrollments_count",
    "course_completion_rate": "lessons_viewed",
}


def mart_sql(name: str, loads: int = 1) -> str:
    """Reference SQL of one mart over the core of ``loads`` appending loads."""
    return core_tables_sql(loads) + MART_SELECTS[name]


def mart_counts_sql(loads: int = 1, phase: str | None = None, with_totals: bool = False) -> str:
    """Reference SQL: (mart_name[, phase], row_count[, total]) of the three marts."""
    parts = []
    for name, select in MART_SELECTS.items():
        cols = f"'{name}' AS mart_name, " + (f"'{phase}' AS phase, " if phase else "") + "COUNT(*) AS row_count"
        if with_totals:
            cols += f", CAST(COALESCE(SUM({MART_TOTAL_COLUMN[name]}), 0) AS BIGINT) AS total"
        parts.append(f"SELECT {cols} FROM (\n{core_tables_sql(loads)}{select})")
    return "\nUNION ALL\n".join(parts)


LESSON_POPULARITY_SUMMARY_SQL = mart_sql("lesson_popularity_summary")
INACTIVE_USERS_SUMMARY_SQL = mart_sql("inactive_users_summary")
COURSE_COMPLETION_RATE_SQL = mart_sql("course_completion_rate")

LESSON_POPULARITY_ZERO_UNVIEWED_SQL = CORE_TABLES_SQL + LESSON_POPULARITY_SELECT.replace(
    "COALESCE(views, 1)", "COALESCE(views, 0)")


# Entry points over a source snapshot folder, computed without writing: the
# rows each mart would hold after one core load into empty core tables.

def lesson_popularity_from_sources(spark, folder: str) -> DataFrame:
    from campusflow.operators.star import core_at
    c = core_at(spark, folder)
    return lesson_popularity_summary(c.dim_lesson, c.dim_course, c.fact_lesson_views)


def lesson_popularity_zero_unviewed(spark, folder: str) -> DataFrame:
    """Lesson popularity where a lesson nobody viewed reports 0 views."""
    from campusflow.operators.star import core_at
    c = core_at(spark, folder)
    return lesson_popularity_summary(c.dim_lesson, c.dim_course, c.fact_lesson_views, unviewed_as_zero=True)


def inactive_users_from_sources(spark, folder: str) -> DataFrame:
    from campusflow.operators.star import core_at
    c = core_at(spark, folder)
    return inactive_users_summary(c.dim_user, c.fact_lesson_views, c.fact_enrollments)


def course_completion_from_sources(spark, folder: str) -> DataFrame:
    from campusflow.operators.star import core_at
    c = core_at(spark, folder)
    return course_completion_rate(c.fact_enrollments, c.dim_user, c.dim_course, c.dim_lesson, c.fact_lesson_views)
