"""The size and check total of the three marts as they would have been on past days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.operators.marts import MART_SELECTS, MART_TOTAL_COLUMN, lesson_popularity_summary
from campusflow.operators.star import Core, core_at, core_tables_sql

#: The first day of each month from January 2024 to January 2026.
MONTH_STARTS = tuple(dt.date(2024 + m // 12, m % 12 + 1, 1) for m in range(25))


def _lesson_popularity_changes(core: Core, views: DataFrame) -> DataFrame:
    """Every lesson has its rows from the start; an unviewed one counts as viewed once."""
    listed = lesson_popularity_summary(core.dim_lesson, core.dim_course, core.fact_lesson_views.limit(0))
    weights = listed.groupBy("lesson_id").agg(F.count(F.lit(1)).alias("rows"), F.sum("total_views").alias("weight"))
    counted = views.groupBy("lesson_id", "shown").agg(F.count(F.lit(1)).alias("views"))
    is_first = F.col("shown") == F.min("shown").over(Window.partitionBy("lesson_id"))
    added = counted.select("lesson_id", "shown", (F.col("views") - is_first.cast("long")).alias("views")).join(weights, "lesson_id")
    return weights.select(F.lit(0).alias("shown"), "rows", F.col("weight").alias("total")).unionByName(
        added.select("shown", F.lit(0).cast("long").alias("rows"), (F.col("weight") * F.col("views")).alias("total")))


def _inactive_users_changes(core: Core, enrollments: DataFrame, views: DataFrame, last: int) -> DataFrame:
    """Users come with their first enrollment and go, with all enrollments, at their first view."""
    users = core.dim_user.dropna(subset=["user_id"]).groupBy(*core.dim_user.columns).agg(F.count(F.lit(1)).alias("copies"))
    users = users.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"), F.sum("copies").alias("weight"))
    active = views.dropna(subset=["user_id"]).groupBy("user_id").agg(F.min("shown").alias("active"))
    counted = enrollments.dropna(subset=["user_id"]).groupBy("user_id", "shown").agg(F.count(F.lit(1)).alias("enrollments"))
    is_first = F.col("shown") == F.min("shown").over(Window.partitionBy("user_id"))
    stays = (counted.withColumn("is_first", is_first.cast("long")).join(users, "user_id").join(active, "user_id", "left")
             .withColumn("active", F.coalesce("active", F.lit(last))).where("shown < active")
             .select("shown", "active", (F.col("rows") * F.col("is_first")).alias("rows"), (F.col("weight") * F.col("enrollments")).alias("total")))
    # Summed up by pair of days first, so that coming and going double a few rows only.
    stays = stays.groupBy("shown", "active").agg(F.sum("rows").alias("rows"), F.sum("total").alias("total"))
    return stays.select(F.inline(F.array(
        F.struct("shown", "rows", "total"),
        F.struct(F.col("active").alias("shown"), (-F.col("rows")).alias("rows"), (-F.col("total")).alias("total")))))


def _course_completion_changes(core: Core, enrollments: DataFrame, views: DataFrame) -> DataFrame:
    """A user's course comes with the enrollment, each of its lessons once both enrolled and viewed.

    Unknown users of a course are one row, whose lessons are those that any of them viewed.
    """
    names = core.dim_user.dropna(subset=["user_id"]).select("user_id", "name").distinct().groupBy("user_id").agg(F.count(F.lit(1)).alias("names"))
    titles = (core.dim_course.select("course_id", "title").distinct().join(core.dim_lesson.select("course_id"), "course_id", "left_semi")
              .groupBy("course_id").agg(F.count(F.lit(1)).alias("titles")))
    pairs = (enrollments.dropna(subset=["course_id"]).groupBy("user_id", "course_id").agg(F.min("shown").alias("enrolled"))
             .join(names, "user_id", "left").join(titles, "course_id"))
    lessons = views.dropna(subset=["user_id", "course_id"]).groupBy("user_id", "course_id", "lesson_id").agg(F.min("shown").alias("viewed"))
    done = pairs.join(lessons, ["user_id", "course_id"]).withColumn("shown", F.greatest("enrolled", "viewed"))
    joined = pairs.withColumnRenamed("enrolled", "shown")
    known, zero = F.col("names").isNotNull(), F.lit(0).cast("long")

    def merged(rows: DataFrame, *key: str) -> DataFrame:
        return rows.where(~known).groupBy(*key, "titles").agg(F.min("shown").alias("shown"))

    weight = F.col("names") * F.col("titles")
    parts = [joined.where(known).select("shown", weight.alias("rows"), zero.alias("total")),
             done.where(known).select("shown", zero.alias("rows"), weight.alias("total")),
             merged(joined, "course_id").select("shown", F.col("titles").alias("rows"), zero.alias("total")),
             merged(done, "course_id", "lesson_id").select("shown", zero.alias("rows"), F.col("titles").alias("total"))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def marts_history(core: Core, days: tuple[dt.date, ...] = MONTH_STARTS) -> DataFrame:
    """(day, mart_name, row_count, total) of each mart at the start of each day.

    The state of a day is what a mart build would have given with all users, courses and
    lessons, and with the enrollments and views from before that day or without a time.
    ``total`` adds up the views, enrollments or viewed lessons of the mart's rows.

    No mart is built for a day. Each fact row is given the number of the first listed day
    that shows it, and the marts' counts are written as changes on those days, which a
    running sum puts together. So the facts are read as often as for one build, whatever
    the number of days.
    """
    days = tuple(sorted(set(days)))

    def numbered(fact: DataFrame, at: str) -> DataFrame:
        date: Column = F.col(at).cast("date")
        shown = sum((F.when(date >= F.lit(day), 1).otherwise(0) for day in days), F.lit(0))
        return fact.withColumn("shown", shown).where(F.col("shown") < len(days))

    enrollments, views = numbered(core.fact_enrollments, "enrolled_at"), numbered(core.fact_lesson_views, "viewed_at")
    changes = {"lesson_popularity_summary": _lesson_popularity_changes(core, views),
               "inactive_users_summary": _inactive_users_changes(core, enrollments, views, len(days)),
               "course_completion_rate": _course_completion_changes(core, enrollments, views)}
    spark = core.dim_user.sparkSession
    all_changes = spark.createDataFrame([(name, i, 0, 0) for name in changes for i in range(len(days))],
                                        "mart_name string, shown int, rows bigint, total bigint")
    for name, part in changes.items():
        all_changes = all_changes.unionByName(part.withColumn("mart_name", F.lit(name)))
    so_far = Window.partitionBy("mart_name").orderBy("shown")
    return (all_changes.groupBy("mart_name", "shown").agg(F.sum("rows").alias("rows"), F.sum("total").alias("total"))
            .where(F.col("shown") < len(days))
            .select(F.get(F.array(*map(F.lit, days)).cast("array<date>"), F.col("shown")).alias("day"), "mart_name",
                    F.sum("rows").over(so_far).alias("row_count"), F.sum("total").over(so_far).alias("total")))


def marts_history_at(spark: SparkSession, folder: str, days: tuple[dt.date, ...] = MONTH_STARTS) -> DataFrame:
    """The marts' history over a source snapshot."""
    return marts_history(core_at(spark, folder), days)


def marts_history_sql(days: tuple[dt.date, ...] = MONTH_STARTS) -> str:
    """Reference SQL (DuckDB): every mart built anew for every day."""
    parts = []
    for day in days:
        core = core_tables_sql()
        for table, at in (("enrollments", "enrolled_at"), ("lesson_views", "viewed_at")):
            core = core.replace(f"FROM {table}", f"FROM (SELECT * FROM {table} WHERE {at} < DATE '{day}' OR {at} IS NULL)")
        parts += [f"SELECT DATE '{day}' AS day, '{name}' AS mart_name, COUNT(*) AS row_count, "
                  f"CAST(COALESCE(SUM({MART_TOTAL_COLUMN[name]}), 0) AS BIGINT) AS total FROM (\n{core}{select})"
                  for name, select in MART_SELECTS.items()]
    return "\nUNION ALL\n".join(parts)


MARTS_HISTORY_SQL = marts_history_sql()
