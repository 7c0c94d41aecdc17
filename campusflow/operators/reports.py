"""Activity reports over the core star schema.

Every report is a lazy function of core tables (dimensions and facts as one
core load builds them). Plans aggregate the large facts before any join, so a
heavy account or a hot lesson is absorbed by map-side partial aggregation
rather than landing whole in one task, and joins only meet small, already
aggregated sides. Each report also has an entry point over a source snapshot
folder (``*_at``) and reference SQL for DuckDB over the raw tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.operators.marts import COURSE_COMPLETION_SELECT, course_completion_rate
from campusflow.operators.star import CORE_TABLES_SQL, Core, core_at


def _one():
    return F.lit(1)


def _nn(*cols: str):
    cond = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        cond = cond & F.col(c).isNotNull()
    return cond


# --- calendar reports -------------------------------------------------------

def daily_lesson_views(view_fact: DataFrame) -> DataFrame:
    """Views and distinct viewers per calendar day of the view (wall clock)."""
    return (view_fact.groupBy(F.to_date("viewed_at").alias("view_date"))
            .agg(F.count(_one()).alias("views"), F.count_distinct("user_id").alias("viewers")))


DAILY_LESSON_VIEWS_SQL = CORE_TABLES_SQL + """
SELECT CAST(viewed_at AS DATE) AS view_date, COUNT(*) AS views, COUNT(DISTINCT user_id) AS viewers
FROM fact_lesson_views GROUP BY 1
"""


def monthly_active_users(view_fact: DataFrame) -> DataFrame:
    """Distinct viewing users and views per calendar month."""
    return (view_fact.groupBy(F.trunc(F.to_date("viewed_at"), "month").alias("month"))
            .agg(F.count_distinct("user_id").alias("active_users"), F.count(_one()).alias("views")))


MONTHLY_ACTIVE_USERS_SQL = CORE_TABLES_SQL + """
SELECT CAST(date_trunc('month', viewed_at) AS DATE) AS month, COUNT(DISTINCT user_id) AS active_users,
       COUNT(*) AS views
FROM fact_lesson_views GROUP BY 1
"""


def monthly_enrollments(enrollment_fact: DataFrame) -> DataFrame:
    """Enrollments, enrolling users and courses joined per calendar month."""
    return (enrollment_fact.groupBy(F.trunc("enrolled_at", "month").alias("month"))
            .agg(F.count(_one()).alias("enrollments"), F.count_distinct("user_id").alias("users"),
                 F.count_distinct("course_id").alias("courses")))


MONTHLY_ENROLLMENTS_SQL = CORE_TABLES_SQL + """
SELECT CAST(date_trunc('month', enrolled_at) AS DATE) AS month, COUNT(*) AS enrollments,
       COUNT(DISTINCT user_id) AS users, COUNT(DISTINCT course_id) AS courses
FROM fact_enrollments GROUP BY 1
"""


# --- course reports ---------------------------------------------------------

def course_engagement(enrollment_fact: DataFrame, view_fact: DataFrame) -> DataFrame:
    """Per course id seen in either fact: enrollments, enrolled users, views, viewers."""
    enr = (enrollment_fact.where(_nn("course_id")).groupBy("course_id")
           .agg(F.count(_one()).alias("enrollments"), F.count_distinct("user_id").alias("enrolled_users")))
    vw = (view_fact.where(_nn("course_id")).groupBy("course_id")
          .agg(F.count(_one()).alias("views"), F.count_distinct("user_id").alias("viewers")))
    zero = F.lit(0).cast("long")
    return (enr.join(vw, "course_id", "full")
            .select("course_id",
                    F.coalesce("enrollments", zero).alias("enrollments"),
                    F.coalesce("enrolled_users", zero).alias("enrolled_users"),
                    F.coalesce("views", zero).alias("views"),
                    F.coalesce("viewers", zero).alias("viewers")))


COURSE_ENGAGEMENT_SQL = CORE_TABLES_SQL + """
, ids AS (SELECT course_id FROM fact_enrollments WHERE course_id IS NOT NULL
          UNION SELECT course_id FROM fact_lesson_views WHERE course_id IS NOT NULL)
SELECT i.course_id,
       (SELECT COUNT(*) FROM fact_enrollments e WHERE e.course_id = i.course_id) AS enrollments,
       (SELECT COUNT(DISTINCT e.user_id) FROM fact_enrollments e WHERE e.course_id = i.course_id) AS enrolled_users,
       (SELECT COUNT(*) FROM fact_lesson_views v WHERE v.course_id = i.course_id) AS views,
       (SELECT COUNT(DISTINCT v.user_id) FROM fact_lesson_views v WHERE v.course_id = i.course_id) AS viewers
FROM ids i
"""


def category_engagement(course_dim: DataFrame, enrollment_fact: DataFrame, view_fact: DataFrame) -> DataFrame:
    """Per stored category value (exact text; NULL is one row): courses,
    enrollments and views of the courses listed under it."""
    per_course_enr = (enrollment_fact.where(_nn("course_id")).groupBy("course_id")
                      .agg(F.count(_one()).alias("enrollments")))
    per_course_views = view_fact.where(_nn("course_id")).groupBy("course_id").agg(F.count(_one()).alias("views"))
    listed = course_dim.select("category", "course_id").distinct()
    joined = listed.join(per_course_enr, "course_id", "left").join(per_course_views, "course_id", "left")
    zero = F.lit(0).cast("long")
    return (joined.groupBy("category")
            .agg(F.count("course_id").alias("courses"),
                 F.coalesce(F.sum("enrollments"), zero).cast("long").alias("enrollments"),
                 F.coalesce(F.sum("views"), zero).cast("long").alias("views")))


CATEGORY_ENGAGEMENT_SQL = CORE_TABLES_SQL + """
, listed AS (SELECT DISTINCT category, course_id FROM dim_course)
SELECT l.category, COUNT(DISTINCT l.course_id) AS courses,
       COALESCE(SUM((SELECT COUNT(*) FROM fact_enrollments e WHERE e.course_id = l.course_id)), 0) AS enrollments,
       COALESCE(SUM((SELECT COUNT(*) FROM fact_lesson_views v WHERE v.course_id = l.course_id)), 0) AS views
FROM listed l GROUP BY l.category
"""


def top_lessons_per_course(view_fact: DataFrame, k: int = 3) -> DataFrame:
    """The k most viewed lessons of each course (ties: smaller lesson id first).

    Views are counted per (course, lesson) with partial aggregation first; the
    ranking window then sees one row per lesson of a course, a catalog-bounded
    partition.
    """
    counts = (view_fact.where(_nn("course_id", "lesson_id")).groupBy("course_id", "lesson_id")
              .agg(F.count(_one()).alias("views")))
    w = Window.partitionBy("course_id").orderBy(F.col("views").desc(), F.col("lesson_id").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("course_id", "rank", "lesson_id", "views"))


TOP_LESSONS_PER_COURSE_SQL = CORE_TABLES_SQL + """
, counts AS (SELECT course_id, lesson_id, COUNT(*) AS views FROM fact_lesson_views
             WHERE course_id IS NOT NULL AND lesson_id IS NOT NULL GROUP BY 1, 2)
SELECT course_id, CAST(rank AS INTEGER) AS rank, lesson_id, views FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY course_id ORDER BY views DESC, lesson_id) AS rank FROM counts)
WHERE rank <= 3
"""


def course_content_summary(lesson_dim: DataFrame) -> DataFrame:
    """Per course of the lesson catalog: distinct lessons and their total length
    (each lesson counted once, at its largest listed duration)."""
    per_lesson = (lesson_dim.where(_nn("course_id")).groupBy("course_id", "lesson_id")
                  .agg(F.max("duration_min").alias("duration")))
    return (per_lesson.groupBy("course_id")
            .agg(F.count("lesson_id").alias("lessons"),
                 F.sum(F.when(_nn("lesson_id"), F.col("duration"))).cast("long").alias("total_minutes")))


COURSE_CONTENT_SUMMARY_SQL = CORE_TABLES_SQL + """
, per_lesson AS (SELECT course_id, lesson_id, MAX(duration_min) AS duration FROM dim_lesson
                 WHERE course_id IS NOT NULL GROUP BY 1, 2)
SELECT course_id, COUNT(lesson_id) AS lessons,
       CAST(SUM(CASE WHEN lesson_id IS NOT NULL THEN duration END) AS BIGINT) AS total_minutes
FROM per_lesson GROUP BY course_id
"""


def course_funnel(course_dim: DataFrame, lesson_dim: DataFrame, enrollment_fact: DataFrame,
                  view_fact: DataFrame) -> DataFrame:
    """Per known course: enrolled users, those who viewed any of its lessons,
    and those who viewed every lesson the catalog lists under it."""
    enrolled = enrollment_fact.where(_nn("user_id", "course_id")).select("user_id", "course_id").distinct()
    listed = lesson_dim.where(_nn("course_id", "lesson_id")).select("course_id", "lesson_id").distinct()
    needed = listed.groupBy("course_id").agg(F.count(_one()).alias("needed"))
    seen = view_fact.where(_nn("user_id", "course_id")).select("user_id", "course_id", "lesson_id").distinct()
    # in_course marks the viewed lessons that the catalog lists under the course.
    progress = (seen.join(listed.withColumn("in_course", _one()), ["course_id", "lesson_id"], "left")
                .groupBy("user_id", "course_id")
                .agg(F.count(_one()).alias("seen_any"), F.count("in_course").alias("seen_listed")))
    per_user = (enrolled.join(progress, ["user_id", "course_id"], "left")
                .join(needed, "course_id", "left")
                .select("course_id", "user_id",
                        F.col("seen_any").isNotNull().alias("viewing"),
                        (F.col("needed").isNotNull() & (F.col("seen_listed") == F.col("needed"))).alias("completed")))
    funnel = (per_user.groupBy("course_id")
              .agg(F.count(_one()).alias("enrolled"),
                   F.count(F.when(F.col("viewing"), _one())).alias("viewing"),
                   F.count(F.when(F.col("completed"), _one())).alias("completed")))
    courses = course_dim.where(_nn("course_id")).select("course_id").distinct()
    zero = F.lit(0).cast("long")
    return (courses.join(funnel, "course_id", "left")
            .select("course_id", F.coalesce("enrolled", zero).alias("enrolled"),
                    F.coalesce("viewing", zero).alias("viewing"),
                    F.coalesce("completed", zero).alias("completed")))


COURSE_FUNNEL_SQL = CORE_TABLES_SQL + """
, enrolled AS (SELECT DISTINCT user_id, course_id FROM fact_enrollments
               WHERE user_id IS NOT NULL AND course_id IS NOT NULL),
listed AS (SELECT DISTINCT course_id, lesson_id FROM dim_lesson
           WHERE course_id IS NOT NULL AND lesson_id IS NOT NULL),
per_user AS (
  SELECT e.course_id, e.user_id,
         EXISTS (SELECT 1 FROM fact_lesson_views v WHERE v.user_id = e.user_id AND v.course_id = e.course_id)
           AS viewing,
         EXISTS (SELECT 1 FROM listed l WHERE l.course_id = e.course_id)
         AND NOT EXISTS (SELECT 1 FROM listed l WHERE l.course_id = e.course_id AND NOT EXISTS (
             SELECT 1 FROM fact_lesson_views v
             WHERE v.user_id = e.user_id AND v.course_id = e.course_id AND v.lesson_id = l.lesson_id))
           AS completed
  FROM enrolled e)
SELECT c.course_id,
       COUNT(p.user_id) AS enrolled,
       COUNT(CASE WHEN p.viewing THEN 1 END) AS viewing,
       COUNT(CASE WHEN p.completed THEN 1 END) AS completed
FROM (SELECT DISTINCT course_id FROM dim_course WHERE course_id IS NOT NULL) c
LEFT JOIN per_user p ON p.course_id = c.course_id
GROUP BY c.course_id
"""


def completion_by_course(completion: DataFrame) -> DataFrame:
    """Per (course, title) of the completion mart: learners (rows with a known
    user), their average completion and how many finished (rate 1.00)."""
    known = F.col("user_id").isNotNull()
    return (completion.groupBy("course_id", "course_title")
            .agg(F.count(F.when(known, _one())).alias("learners"),
                 F.avg(F.when(known, F.col("completion_rate").cast("double"))).alias("avg_rate"),
                 F.count(F.when(known & (F.col("completion_rate") == 1), _one())).alias("completed")))


COMPLETION_BY_COURSE_SQL = CORE_TABLES_SQL + ", mart AS (" + COURSE_COMPLETION_SELECT + """)
SELECT course_id, course_title, COUNT(user_id) AS learners,
       AVG(CASE WHEN user_id IS NOT NULL THEN CAST(completion_rate AS DOUBLE) END) AS avg_rate,
       COUNT(CASE WHEN user_id IS NOT NULL AND completion_rate = 1 THEN 1 END) AS completed
FROM mart GROUP BY course_id, course_title
"""


# --- user reports -----------------------------------------------------------

def user_activity(view_fact: DataFrame) -> DataFrame:
    """Per viewing user: views, distinct lessons and courses, first and last view."""
    return (view_fact.where(_nn("user_id")).groupBy("user_id")
            .agg(F.count(_one()).alias("views"), F.count_distinct("lesson_id").alias("lessons"),
                 F.count_distinct("course_id").alias("courses"),
                 F.min("viewed_at").alias("first_view"), F.max("viewed_at").alias("last_view")))


USER_ACTIVITY_SQL = CORE_TABLES_SQL + """
SELECT user_id, COUNT(*) AS views, COUNT(DISTINCT lesson_id) AS lessons, COUNT(DISTINCT course_id) AS courses,
       MIN(viewed_at) AS first_view, MAX(viewed_at) AS last_view
FROM fact_lesson_views WHERE user_id IS NOT NULL GROUP BY user_id
"""

DEFAULT_AS_OF = dt.datetime(2025, 10, 1)


def _wall_clock(time: dt.datetime) -> F.Column:
    """A time without a zone; text keeps the Python process's own zone out of it."""
    return F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")


def inactive_users_since(user_dim: DataFrame, enrollment_fact: DataFrame, view_fact: DataFrame,
                         as_of: dt.datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Enrolled users with no view in [as_of - days, as_of), with their latest
    view before as_of and their enrollment count. Views after as_of are ignored."""
    if days <= 0:
        raise ValueError("days must be positive")
    start = as_of - dt.timedelta(days=days)
    users = user_dim.where(_nn("user_id")).select("user_id").distinct()
    enr = enrollment_fact.where(_nn("user_id")).groupBy("user_id").agg(F.count(_one()).alias("enrollments"))
    last = (view_fact.where(_nn("user_id") & (F.col("viewed_at") < _wall_clock(as_of)))
            .groupBy("user_id").agg(F.max("viewed_at").alias("last_view")))
    return (users.join(enr, "user_id").join(last, "user_id", "left")
            .where(F.col("last_view").isNull() | (F.col("last_view") < _wall_clock(start)))
            .select("user_id", "last_view", "enrollments"))


INACTIVE_USERS_SINCE_SQL = CORE_TABLES_SQL + """
, enr AS (SELECT user_id, COUNT(*) AS enrollments FROM fact_enrollments WHERE user_id IS NOT NULL GROUP BY 1)
SELECT e.user_id,
       (SELECT MAX(v.viewed_at) FROM fact_lesson_views v
        WHERE v.user_id = e.user_id AND v.viewed_at < TIMESTAMP '2025-10-01 00:00:00') AS last_view,
       e.enrollments
FROM enr e
WHERE EXISTS (SELECT 1 FROM dim_user u WHERE u.user_id = e.user_id)
  AND NOT EXISTS (SELECT 1 FROM fact_lesson_views v WHERE v.user_id = e.user_id
                  AND v.viewed_at >= TIMESTAMP '2025-09-01 00:00:00'
                  AND v.viewed_at < TIMESTAMP '2025-10-01 00:00:00')
"""


def registration_cohorts(user_dim: DataFrame, enrollment_fact: DataFrame, view_fact: DataFrame) -> DataFrame:
    """Per registration month: users, how many enrolled, how many viewed."""
    members = user_dim.select(F.trunc("registration_date", "month").alias("cohort_month"), "user_id").distinct()
    enrolled = enrollment_fact.where(_nn("user_id")).select("user_id").distinct().withColumn("enrolled", _one())
    viewers = view_fact.where(_nn("user_id")).select("user_id").distinct().withColumn("viewed", _one())
    return (members.join(enrolled, "user_id", "left").join(viewers, "user_id", "left")
            .groupBy("cohort_month")
            .agg(F.count("user_id").alias("users"), F.count("enrolled").alias("enrolled"),
                 F.count("viewed").alias("viewers")))


REGISTRATION_COHORTS_SQL = CORE_TABLES_SQL + """
, members AS (SELECT DISTINCT CAST(date_trunc('month', registration_date) AS DATE) AS cohort_month, user_id
              FROM dim_user)
SELECT cohort_month, COUNT(user_id) AS users,
       COUNT(CASE WHEN EXISTS (SELECT 1 FROM fact_enrollments e WHERE e.user_id = m.user_id) THEN 1 END) AS enrolled,
       COUNT(CASE WHEN EXISTS (SELECT 1 FROM fact_lesson_views v WHERE v.user_id = m.user_id) THEN 1 END) AS viewers
FROM members m GROUP BY cohort_month
"""


def time_to_first_view(user_dim: DataFrame, view_fact: DataFrame) -> DataFrame:
    """Per registered user who viewed: days from registration to the first view
    (negative when the view predates the registration)."""
    reg = (user_dim.where(_nn("user_id", "registration_date")).groupBy("user_id")
           .agg(F.min("registration_date").alias("registration_date")))
    first = (view_fact.where(_nn("user_id", "viewed_at")).groupBy("user_id")
             .agg(F.min("viewed_at").alias("first_view")))
    return (reg.join(first, "user_id")
            .select("user_id", "registration_date", "first_view",
                    F.datediff(F.to_date("first_view"), F.col("registration_date")).cast("int")
                    .alias("days_to_first_view")))


TIME_TO_FIRST_VIEW_SQL = CORE_TABLES_SQL + """
, reg AS (SELECT user_id, MIN(registration_date) AS registration_date FROM dim_user
          WHERE user_id IS NOT NULL AND registration_date IS NOT NULL GROUP BY 1),
fv AS (SELECT user_id, MIN(viewed_at) AS first_view FROM fact_lesson_views
       WHERE user_id IS NOT NULL AND viewed_at IS NOT NULL GROUP BY 1)
SELECT r.user_id, r.registration_date, f.first_view,
       CAST(CAST(f.first_view AS DATE) - r.registration_date AS INTEGER) AS days_to_first_view
FROM reg r JOIN fv f ON f.user_id = r.user_id
"""


def registered_never_enrolled(user_dim: DataFrame, enrollment_fact: DataFrame, view_fact: DataFrame) -> DataFrame:
    """Registered users with no enrollment at all, and whether they viewed anything."""
    users = user_dim.where(_nn("user_id")).select("user_id").distinct()
    enrolled = enrollment_fact.where(_nn("user_id")).select("user_id").distinct()
    viewers = view_fact.where(_nn("user_id")).select("user_id").distinct().withColumn("viewed", _one())
    return (users.join(enrolled, "user_id", "left_anti").join(viewers, "user_id", "left")
            .select("user_id", F.col("viewed").isNotNull().alias("has_views")))


REGISTERED_NEVER_ENROLLED_SQL = CORE_TABLES_SQL + """
SELECT DISTINCT u.user_id,
       EXISTS (SELECT 1 FROM fact_lesson_views v WHERE v.user_id = u.user_id) AS has_views
FROM dim_user u
WHERE u.user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM fact_enrollments e WHERE e.user_id = u.user_id)
"""


def top_viewers(view_fact: DataFrame, k: int = 100) -> DataFrame:
    """The k users with the most views (ties: smaller id first), with their
    share of all view rows.

    Per-user counts are aggregated first; the top k is a distributed
    take-ordered (each task keeps k rows), and the grand total adds up the same
    counts, those of unknown users included.
    """
    per_user = view_fact.groupBy("user_id").agg(F.count(_one()).alias("views"))
    top = per_user.where(_nn("user_id")).orderBy(F.col("views").desc(), F.col("user_id").asc()).limit(k)
    total_rows = per_user.agg(F.sum("views")).scalar()
    ranked = top.withColumn("rank", F.row_number().over(
        Window.partitionBy(F.lit(1)).orderBy(F.col("views").desc(), F.col("user_id").asc())))
    return ranked.select("rank", "user_id", "views", (F.col("views") / total_rows).cast("double").alias("share"))


TOP_VIEWERS_SQL = CORE_TABLES_SQL + """
, per_user AS (SELECT user_id, COUNT(*) AS views FROM fact_lesson_views WHERE user_id IS NOT NULL GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY views DESC, user_id) AS INTEGER) AS rank, user_id, views,
       views / (SELECT COUNT(*) FROM fact_lesson_views)::DOUBLE AS share
FROM per_user ORDER BY views DESC, user_id LIMIT 100
"""


# --- enrollment and viewing behaviour ---------------------------------------

def views_before_enrollment(enrollment_fact: DataFrame, view_fact: DataFrame) -> DataFrame:
    """Enrolled (user, course) pairs with views before the first enrollment date."""
    first = (enrollment_fact.where(_nn("user_id", "course_id", "enrolled_at")).groupBy("user_id", "course_id")
             .agg(F.min("enrolled_at").alias("first_enrolled")))
    # A view precedes midnight of the first enrollment date exactly when its
    # calendar date does, so views are counted per day before the join: a heavy
    # account contributes one row per day, not one per view.
    per_day = (view_fact.where(_nn("user_id", "course_id", "viewed_at"))
               .groupBy("user_id", "course_id", F.to_date("viewed_at").alias("view_date"))
               .agg(F.count(_one()).alias("views")))
    return (per_day.join(first, ["user_id", "course_id"])
            .where(F.col("view_date") < F.col("first_enrolled"))
            .groupBy("user_id", "course_id", "first_enrolled")
            .agg(F.sum("views").cast("long").alias("views_before")))


VIEWS_BEFORE_ENROLLMENT_SQL = CORE_TABLES_SQL + """
, first AS (SELECT user_id, course_id, MIN(enrolled_at) AS first_enrolled FROM fact_enrollments
            WHERE user_id IS NOT NULL AND course_id IS NOT NULL AND enrolled_at IS NOT NULL GROUP BY 1, 2)
SELECT f.user_id, f.course_id, f.first_enrolled, COUNT(*) AS views_before
FROM first f JOIN fact_lesson_views v ON v.user_id = f.user_id AND v.course_id = f.course_id
WHERE v.viewed_at < CAST(f.first_enrolled AS TIMESTAMP)
GROUP BY 1, 2, 3
"""


def unenrolled_viewers(enrollment_fact: DataFrame, view_fact: DataFrame) -> DataFrame:
    """(user, course) pairs with views but no enrollment of that user in that course."""
    enrolled = enrollment_fact.where(_nn("user_id", "course_id")).select("user_id", "course_id").distinct()
    per_pair = (view_fact.where(_nn("user_id", "course_id")).groupBy("user_id", "course_id")
                .agg(F.count(_one()).alias("views"), F.count_distinct("lesson_id").alias("lessons"),
                     F.min("viewed_at").alias("first_view")))
    return per_pair.join(enrolled, ["user_id", "course_id"], "left_anti")


UNENROLLED_VIEWERS_SQL = CORE_TABLES_SQL + """
SELECT v.user_id, v.course_id, COUNT(*) AS views, COUNT(DISTINCT v.lesson_id) AS lessons,
       MIN(v.viewed_at) AS first_view
FROM fact_lesson_views v
WHERE v.user_id IS NOT NULL AND v.course_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM fact_enrollments e WHERE e.user_id = v.user_id AND e.course_id = v.course_id)
GROUP BY 1, 2
"""


# --- engagement over time and through a course --------------------------------

def lesson_dropoff(lesson_dim: DataFrame, enrollment_fact: DataFrame, view_fact: DataFrame) -> DataFrame:
    """Per course and lesson position (lessons ordered by id within the course):
    how many of the course's enrolled viewers viewed that lesson, and their share.

    Enrolled viewers are users with an enrollment in the course and at least
    one view of it. Views are reduced to distinct (user, course, lesson)
    before any join; the position window sees one row per catalog lesson.
    """
    listed = lesson_dim.where(_nn("course_id", "lesson_id")).select("course_id", "lesson_id").distinct()
    positions = listed.withColumn("position", F.row_number().over(
        Window.partitionBy("course_id").orderBy("lesson_id")))
    enrolled = enrollment_fact.where(_nn("user_id", "course_id")).select("user_id", "course_id").distinct()
    seen = (view_fact.where(_nn("user_id", "course_id", "lesson_id"))
            .select("user_id", "course_id", "lesson_id").distinct()
            .join(enrolled, ["user_id", "course_id"], "left_semi"))
    per_course = seen.groupBy("course_id").agg(F.count_distinct("user_id").alias("enrolled_viewers"))
    per_lesson = seen.groupBy("course_id", "lesson_id").agg(F.count(_one()).alias("viewers"))
    viewers = F.coalesce(F.col("viewers"), F.lit(0).cast("long"))
    return (positions.join(per_course, "course_id").join(per_lesson, ["course_id", "lesson_id"], "left")
            .select("course_id", "position", "lesson_id", viewers.alias("viewers"), "enrolled_viewers",
                    (viewers / F.col("enrolled_viewers")).cast("double").alias("share")))


LESSON_DROPOFF_SQL = CORE_TABLES_SQL + """
, listed AS (SELECT DISTINCT course_id, lesson_id FROM dim_lesson
             WHERE course_id IS NOT NULL AND lesson_id IS NOT NULL),
positions AS (SELECT course_id, lesson_id,
                     CAST(ROW_NUMBER() OVER (PARTITION BY course_id ORDER BY lesson_id) AS INTEGER) AS position
              FROM listed),
seen AS (SELECT DISTINCT v.user_id, v.course_id, v.lesson_id FROM fact_lesson_views v
         WHERE v.user_id IS NOT NULL AND v.course_id IS NOT NULL AND v.lesson_id IS NOT NULL
           AND EXISTS (SELECT 1 FROM fact_enrollments e WHERE e.user_id = v.user_id AND e.course_id = v.course_id)),
per_course AS (SELECT course_id, COUNT(DISTINCT user_id) AS enrolled_viewers FROM seen GROUP BY 1),
per_lesson AS (SELECT course_id, lesson_id, COUNT(*) AS viewers FROM seen GROUP BY 1, 2)
SELECT p.course_id, p.position, p.lesson_id, COALESCE(l.viewers, 0) AS viewers, c.enrolled_viewers,
       COALESCE(l.viewers, 0) / CAST(c.enrolled_viewers AS DOUBLE) AS share
FROM positions p JOIN per_course c ON c.course_id = p.course_id
LEFT JOIN per_lesson l ON l.course_id = p.course_id AND l.lesson_id = p.lesson_id
"""


def course_retention_by_cohort(user_dim: DataFrame, view_fact: DataFrame) -> DataFrame:
    """Per registration cohort (month) and months since registration: how many
    of the cohort's users viewed a lesson in that month, and their share.

    Users are reduced to distinct (cohort, user) and views to distinct
    (user, month) before the join, so heavy accounts add one row per month.
    """
    members = (user_dim.where(_nn("user_id", "registration_date"))
               .select(F.trunc("registration_date", "month").alias("cohort_month"), "user_id").distinct())
    sizes = members.groupBy("cohort_month").agg(F.count(_one()).alias("cohort_users"))
    active = (view_fact.where(_nn("user_id", "viewed_at"))
              .select("user_id", F.trunc(F.to_date("viewed_at"), "month").alias("activity_month")).distinct())
    months = F.months_between("activity_month", "cohort_month").cast("int")
    return (members.join(active, "user_id")
            .groupBy("cohort_month", months.alias("months_since"))
            .agg(F.count(_one()).alias("active_users"))
            .join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "active_users", "cohort_users",
                    (F.col("active_users") / F.col("cohort_users")).cast("double").alias("share")))


COURSE_RETENTION_BY_COHORT_SQL = CORE_TABLES_SQL + """
, members AS (SELECT DISTINCT CAST(date_trunc('month', registration_date) AS DATE) AS cohort_month, user_id
              FROM dim_user WHERE user_id IS NOT NULL AND registration_date IS NOT NULL),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_users FROM members GROUP BY 1),
active AS (SELECT DISTINCT user_id, CAST(date_trunc('month', viewed_at) AS DATE) AS activity_month
           FROM fact_lesson_views WHERE user_id IS NOT NULL AND viewed_at IS NOT NULL)
SELECT m.cohort_month, CAST(date_diff('month', m.cohort_month, a.activity_month) AS INTEGER) AS months_since,
       COUNT(*) AS active_users, s.cohort_users, COUNT(*) / CAST(s.cohort_users AS DOUBLE) AS share
FROM members m JOIN active a ON a.user_id = m.user_id JOIN sizes s ON s.cohort_month = m.cohort_month
GROUP BY m.cohort_month, months_since, s.cohort_users
"""


def weekly_course_leaderboard(view_fact: DataFrame, k: int = 10) -> DataFrame:
    """Per week (Monday start) the k courses with the most distinct viewers
    (ties: more views, then smaller course id), with their rank.

    Distinct (week, course, user) triples are counted per (week, course) first;
    the ranking window sees one row per course of a week.
    """
    week = F.date_trunc("week", F.col("viewed_at")).cast("date")
    per_course = (view_fact.where(_nn("course_id", "viewed_at")).withColumn("week_start", week)
                  .groupBy("week_start", "course_id")
                  .agg(F.count_distinct("user_id").alias("viewers"), F.count(_one()).alias("views")))
    w = Window.partitionBy("week_start").orderBy(F.col("viewers").desc(), F.col("views").desc(),
                                                 F.col("course_id").asc())
    return (per_course.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("week_start", "rank", "course_id", "viewers", "views"))


WEEKLY_COURSE_LEADERBOARD_SQL = CORE_TABLES_SQL + """
, per_course AS (SELECT CAST(date_trunc('week', viewed_at) AS DATE) AS week_start, course_id,
                        COUNT(DISTINCT user_id) AS viewers, COUNT(*) AS views
                 FROM fact_lesson_views WHERE course_id IS NOT NULL AND viewed_at IS NOT NULL GROUP BY 1, 2)
SELECT week_start, CAST(rank AS INTEGER) AS rank, course_id, viewers, views FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY week_start ORDER BY viewers DESC, views DESC, course_id) AS rank
  FROM per_course)
WHERE rank <= 10
"""


def enrollment_to_first_view(enrollment_fact: DataFrame, view_fact: DataFrame) -> DataFrame:
    """Per enrolled (user, course): the first enrollment date, the first view of
    the course on or after it, and the days between (NULL when none yet).

    Both facts are reduced per (user, course, day) before the join.
    """
    first = (enrollment_fact.where(_nn("user_id", "course_id", "enrolled_at")).groupBy("user_id", "course_id")
             .agg(F.min("enrolled_at").alias("first_enrolled")))
    view_days = (view_fact.where(_nn("user_id", "course_id", "viewed_at"))
                 .groupBy("user_id", "course_id", F.to_date("viewed_at").alias("view_date"))
                 .agg(F.min("viewed_at").alias("first_that_day")))
    f, v = first.alias("f"), view_days.alias("v")
    after = (f.join(v, (F.col("f.user_id") == F.col("v.user_id")) & (F.col("f.course_id") == F.col("v.course_id"))
                    & (F.col("v.view_date") >= F.col("f.first_enrolled")), "left")
             .groupBy("f.user_id", "f.course_id", "f.first_enrolled")
             .agg(F.min("first_that_day").alias("first_view")))
    return after.select("user_id", "course_id", "first_enrolled", "first_view",
                        F.datediff(F.to_date("first_view"), F.col("first_enrolled")).alias("days_to_first_view"))


ENROLLMENT_TO_FIRST_VIEW_SQL = CORE_TABLES_SQL + """
, first AS (SELECT user_id, course_id, MIN(enrolled_at) AS first_enrolled FROM fact_enrollments
            WHERE user_id IS NOT NULL AND course_id IS NOT NULL AND enrolled_at IS NOT NULL GROUP BY 1, 2)
SELECT f.user_id, f.course_id, f.first_enrolled, MIN(v.viewed_at) AS first_view,
       CAST(CAST(MIN(v.viewed_at) AS DATE) - f.first_enrolled AS INTEGER) AS days_to_first_view
FROM first f LEFT JOIN fact_lesson_views v
  ON v.user_id = f.user_id AND v.course_id = f.course_id AND CAST(v.viewed_at AS DATE) >= f.first_enrolled
GROUP BY 1, 2, 3
"""


# --- entry points over a source snapshot folder -----------------------------

def _core(spark, folder) -> Core:
    return core_at(spark, folder)


def daily_lesson_views_at(spark, folder):
    return daily_lesson_views(_core(spark, folder).fact_lesson_views)


def monthly_active_users_at(spark, folder):
    return monthly_active_users(_core(spark, folder).fact_lesson_views)


def monthly_enrollments_at(spark, folder):
    return monthly_enrollments(_core(spark, folder).fact_enrollments)


def course_engagement_at(spark, folder):
    c = _core(spark, folder)
    return course_engagement(c.fact_enrollments, c.fact_lesson_views)


def category_engagement_at(spark, folder):
    c = _core(spark, folder)
    return category_engagement(c.dim_course, c.fact_enrollments, c.fact_lesson_views)


def top_lessons_per_course_at(spark, folder, k: int = 3):
    return top_lessons_per_course(_core(spark, folder).fact_lesson_views, k)


def course_content_summary_at(spark, folder):
    return course_content_summary(_core(spark, folder).dim_lesson)


def course_funnel_at(spark, folder):
    c = _core(spark, folder)
    return course_funnel(c.dim_course, c.dim_lesson, c.fact_enrollments, c.fact_lesson_views)


def completion_by_course_at(spark, folder):
    c = _core(spark, folder)
    return completion_by_course(course_completion_rate(c.fact_enrollments, c.dim_user, c.dim_course,
                                                       c.dim_lesson, c.fact_lesson_views))


def user_activity_at(spark, folder):
    return user_activity(_core(spark, folder).fact_lesson_views)


def inactive_users_since_at(spark, folder, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 30):
    c = _core(spark, folder)
    return inactive_users_since(c.dim_user, c.fact_enrollments, c.fact_lesson_views, as_of, days)


def registration_cohorts_at(spark, folder):
    c = _core(spark, folder)
    return registration_cohorts(c.dim_user, c.fact_enrollments, c.fact_lesson_views)


def time_to_first_view_at(spark, folder):
    c = _core(spark, folder)
    return time_to_first_view(c.dim_user, c.fact_lesson_views)


def registered_never_enrolled_at(spark, folder):
    c = _core(spark, folder)
    return registered_never_enrolled(c.dim_user, c.fact_enrollments, c.fact_lesson_views)


def top_viewers_at(spark, folder, k: int = 100):
    return top_viewers(_core(spark, folder).fact_lesson_views, k)


def views_before_enrollment_at(spark, folder):
    c = _core(spark, folder)
    return views_before_enrollment(c.fact_enrollments, c.fact_lesson_views)


def unenrolled_viewers_at(spark, folder):
    c = _core(spark, folder)
    return unenrolled_viewers(c.fact_enrollments, c.fact_lesson_views)


def lesson_dropoff_at(spark, folder):
    c = _core(spark, folder)
    return lesson_dropoff(c.dim_lesson, c.fact_enrollments, c.fact_lesson_views)


def course_retention_by_cohort_at(spark, folder):
    c = _core(spark, folder)
    return course_retention_by_cohort(c.dim_user, c.fact_lesson_views)


def weekly_course_leaderboard_at(spark, folder, k: int = 10):
    return weekly_course_leaderboard(_core(spark, folder).fact_lesson_views, k)


def enrollment_to_first_view_at(spark, folder):
    c = _core(spark, folder)
    return enrollment_to_first_view(c.fact_enrollments, c.fact_lesson_views)


# Each report's entry point with its reference SQL.
REPORTS_WITH_SQL = {
    "daily_lesson_views": (daily_lesson_views_at, DAILY_LESSON_VIEWS_SQL),
    "monthly_active_users": (monthly_active_users_at, MONTHLY_ACTIVE_USERS_SQL),
    "monthly_enrollments": (monthly_enrollments_at, MONTHLY_ENROLLMENTS_SQL),
    "course_engagement": (course_engagement_at, COURSE_ENGAGEMENT_SQL),
    "category_engagement": (category_engagement_at, CATEGORY_ENGAGEMENT_SQL),
    "top_lessons_per_course": (top_lessons_per_course_at, TOP_LESSONS_PER_COURSE_SQL),
    "course_content_summary": (course_content_summary_at, COURSE_CONTENT_SUMMARY_SQL),
    "course_funnel": (course_funnel_at, COURSE_FUNNEL_SQL),
    "completion_by_course": (completion_by_course_at, COMPLETION_BY_COURSE_SQL),
    "user_activity": (user_activity_at, USER_ACTIVITY_SQL),
    "inactive_users_since": (inactive_users_since_at, INACTIVE_USERS_SINCE_SQL),
    "registration_cohorts": (registration_cohorts_at, REGISTRATION_COHORTS_SQL),
    "time_to_first_view": (time_to_first_view_at, TIME_TO_FIRST_VIEW_SQL),
    "registered_never_enrolled": (registered_never_enrolled_at, REGISTERED_NEVER_ENROLLED_SQL),
    "top_viewers": (top_viewers_at, TOP_VIEWERS_SQL),
    "views_before_enrollment": (views_before_enrollment_at, VIEWS_BEFORE_ENROLLMENT_SQL),
    "unenrolled_viewers": (unenrolled_viewers_at, UNENROLLED_VIEWERS_SQL),
    "lesson_dropoff": (lesson_dropoff_at, LESSON_DROPOFF_SQL),
    "course_retention_by_cohort": (course_retention_by_cohort_at, COURSE_RETENTION_BY_COHORT_SQL),
    "weekly_course_leaderboard": (weekly_course_leaderboard_at, WEEKLY_COURSE_LEADERBOARD_SQL),
    "enrollment_to_first_view": (enrollment_to_first_view_at, ENROLLMENT_TO_FIRST_VIEW_SQL),
}
