"""How many lessons are being watched at the same moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.operators.star import BROADCAST_MAX_LESSONS
from campusflow.sources.tables import read_table


def _joined_up(steps: DataFrame, span: list[str], order: str) -> DataFrame:
    """One step for each ``span``: its steps, one after the other in ``order``."""
    earlier = Window.partitionBy(*span).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    return (steps.withColumn("peak", before + F.col("peak")).groupBy(*span)
            .agg(F.sum("opened").alias("opened"), F.sum("change").alias("change"),
                 F.min(F.struct((-F.col("peak")).alias("below"), "peak_at")).alias("top"))
            .select(*span, "opened", "change", (-F.col("top.below")).alias("peak"), "top.peak_at"))


def peak_concurrent_views(lesson_views: DataFrame, lessons: DataFrame) -> DataFrame:
    """(day, opened, peak, peak_at) for each day on which a view opens.

    A view is open from its time until the lesson's length later, the longest if the
    catalog lists several. Repeated rows count once; views without a time, and views of
    lessons that are unknown or have no length, are left out. ``peak_at`` is the first
    moment of the day with ``peak`` open views: midnight, if those left open from the day
    before already reach it.

    Openings and closings are summed up by moment, then by second, then by day. Each step
    keeps its change, its highest point above its start and when that was, so that a task
    holds at most the moments of a second or the seconds of a day, however many views there are.
    """
    lengths = lessons.where("duration_min > 0").dropna(subset=["lesson_id"]).groupBy("lesson_id").agg(F.max("duration_min").alias("minutes"))
    if lengths.count() <= BROADCAST_MAX_LESSONS:
        lengths = F.broadcast(lengths)
    opened = lesson_views.dropna(subset=["lesson_id", "viewed_at"]).distinct().join(lengths, "lesson_id")

    def event(at, change: int, opens: int):
        return F.struct(at.alias("at"), F.lit(change).alias("change"), F.lit(opens).alias("opened"))

    start = F.col("viewed_at").cast("timestamp_ntz")
    events = opened.select(F.inline(F.array(
        event(start, 1, 1),
        event(start + F.make_dt_interval(mins=F.col("minutes")), -1, 0),
        event(start.cast("date").cast("timestamp_ntz"), 0, 0))))
    moments = events.groupBy("at").agg(F.sum("change").alias("change"), F.sum("opened").alias("opened")).select(
        F.col("at").cast("date").alias("day"), (F.hour("at") * 3600 + F.minute("at") * 60 + F.second("at")).alias("second"),
        "at", "opened", "change", F.col("change").alias("peak"), F.col("at").alias("peak_at"))
    days = _joined_up(_joined_up(moments, ["day", "second"], "at"), ["day"], "second")
    # One row a day is left, so a single task can run through them.
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return days.withColumn("peak", F.coalesce(F.sum("change").over(earlier), F.lit(0)) + F.col("peak")).where("opened > 0").select(
        "day", "opened", "peak", "peak_at")


def peak_concurrent_views_at(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's peak in the lesson views of a source snapshot."""
    return peak_concurrent_views(read_table(spark, folder, "lesson_views"), read_table(spark, folder, "lessons"))


# Reference SQL (DuckDB) over the raw tables: one running count over all moments.
PEAK_CONCURRENT_VIEWS_SQL = """
WITH lengths AS (SELECT lesson_id, MAX(duration_min) AS minutes FROM lessons WHERE duration_min > 0 GROUP BY lesson_id),
watched AS (SELECT v.viewed_at AS opens, v.viewed_at + to_minutes(minutes) AS closes
            FROM (SELECT DISTINCT * FROM lesson_views) v JOIN lengths l ON l.lesson_id = v.lesson_id WHERE v.viewed_at IS NOT NULL),
events AS (SELECT opens AS moment, 1 AS change FROM watched UNION ALL SELECT closes, -1 FROM watched
           UNION ALL SELECT CAST(CAST(opens AS DATE) AS TIMESTAMP), 0 FROM watched),
counts AS (SELECT moment, SUM(SUM(change)) OVER (ORDER BY moment) AS n FROM events GROUP BY moment),
peaks AS (SELECT CAST(moment AS DATE) AS day, CAST(MAX(n) AS BIGINT) AS peak, FIRST(moment ORDER BY n DESC, moment) AS peak_at FROM counts GROUP BY 1),
days AS (SELECT CAST(opens AS DATE) AS day, COUNT(*) AS opened FROM watched GROUP BY 1)
SELECT days.day, opened, peak, peak_at FROM days JOIN peaks ON peaks.day = days.day
"""
