"""Whom to remind of an unfinished course."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.operators.star import CORE_TABLES_SQL, Core, core_at
from campusflow.sources.tables import read_table

DEFAULT_AS_OF = dt.datetime(2025, 10, 1)


def study_reminders(core: Core, signups: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 14) -> DataFrame:
    """(user_id, email, course_id, lesson_id, last_view) for each user to remind.

    These are known users who asked for reminders (and never declined them), who have
    viewed nothing for ``days`` days before ``as_of``, and who enrolled in a course, viewed
    some of its lessons but not all. Of several such courses the one viewed last counts
    (of equals the smaller id), and ``lesson_id`` is its first lesson that the user has not
    viewed. Only enrollments and views timed before ``as_of`` count.

    Views are reduced to distinct (user, course, lesson) before anything else, so a user
    holds at most one entry for each lesson of the catalog.
    """
    now = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    quiet_since = F.lit((as_of - dt.timedelta(days=days)).isoformat()).cast("timestamp_ntz")
    lessons = core.dim_lesson.dropna(subset=["course_id", "lesson_id"]).groupBy("course_id").agg(F.collect_set("lesson_id").alias("lessons"))
    courses = lessons.join(core.dim_course.select("course_id"), "course_id", "left_semi")

    seen = (core.fact_lesson_views.where(F.col("user_id").isNotNull() & (F.col("viewed_at") < now))
            .groupBy("user_id", "course_id", "lesson_id").agg(F.max("viewed_at").alias("at"))
            .groupBy("user_id", "course_id").agg(F.max("at").alias("at"), F.collect_list("lesson_id").alias("seen")))
    quiet = seen.withColumn("last_view", F.max("at").over(Window.partitionBy("user_id"))).where(F.col("last_view") < quiet_since)
    enrolled = core.fact_enrollments.where(F.col("enrolled_at").cast("timestamp_ntz") < now).select("user_id", "course_id").distinct()
    unfinished = (quiet.join(courses, "course_id").withColumn("lesson_id", F.array_min(F.array_except("lessons", "seen")))
                  .where("lesson_id IS NOT NULL").join(enrolled, ["user_id", "course_id"], "left_semi"))
    latest = F.max(F.struct("at", (-F.col("course_id").cast("long")).alias("order"), "course_id", "lesson_id")).alias("latest")
    chosen = unfinished.groupBy("user_id").agg(latest, F.max("last_view").alias("last_view"))

    asked = signups.groupBy(F.col("user_id").cast("int").alias("user_id")).agg(F.bool_and("reminders").alias("asked")).where("asked")
    users = core.dim_user.dropna(subset=["user_id"]).groupBy("user_id").agg(F.min("email").alias("email"))
    return (chosen.join(asked, "user_id", "left_semi").join(users, "user_id")
            .select("user_id", "email", "latest.course_id", "latest.lesson_id", "last_view"))


def study_reminders_at(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 14) -> DataFrame:
    """The reminders due in a source snapshot."""
    return study_reminders(core_at(spark, folder), read_table(spark, folder, "signups"), as_of, days)


# Reference SQL (DuckDB) for the default time; of several e-mails the first in order.
STUDY_REMINDERS_SQL = CORE_TABLES_SQL + """,
viewed AS (SELECT * FROM fact_lesson_views WHERE viewed_at < TIMESTAMP '2025-10-01'),
joined AS (SELECT DISTINCT user_id, course_id FROM fact_enrollments WHERE enrolled_at < DATE '2025-10-01'),
open_lessons AS (
    SELECT j.user_id, j.course_id, MIN(l.lesson_id) AS lesson_id FROM joined j JOIN dim_lesson l ON l.course_id = j.course_id
    WHERE j.course_id IN (SELECT course_id FROM dim_course) AND l.lesson_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM viewed v WHERE v.user_id = j.user_id AND v.lesson_id = l.lesson_id)
    GROUP BY ALL),
begun AS (
    SELECT o.user_id, o.course_id, o.lesson_id, MAX(v.viewed_at) AS at_last
    FROM open_lessons o JOIN viewed v ON v.user_id = o.user_id AND v.course_id = o.course_id GROUP BY ALL),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY at_last DESC, course_id) AS place FROM begun),
latest AS (SELECT user_id, MAX(viewed_at) AS last_view FROM viewed GROUP BY user_id)
SELECT r.user_id, (SELECT MIN(email) FROM dim_user u WHERE u.user_id = r.user_id) AS email, r.course_id, r.lesson_id, last_view
FROM ranked r JOIN latest ON latest.user_id = r.user_id
WHERE place = 1 AND last_view < TIMESTAMP '2025-09-17' AND r.user_id IN (SELECT user_id FROM dim_user)
  AND r.user_id IN (SELECT user_id FROM signups WHERE reminders)
  AND NOT EXISTS (SELECT 1 FROM signups s WHERE s.user_id = r.user_id AND NOT s.reminders)
"""
