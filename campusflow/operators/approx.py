"""Approximate reports for very large view facts, and random sampling.

Exact distinct counts need a shuffle of every (key, user) pair. These reports
replace them with HyperLogLog++ sketches (``approx_count_distinct``): each task
builds one small sketch per key and only sketches cross the network, so the
cost no longer grows with the number of distinct users. Quantiles use Spark's
Greenwald-Khanna summary (``percentile_approx``), which returns values that
occur in the data. Sampling is a per-row Bernoulli draw, seeded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.operators.marts import course_completion_rate
from campusflow.operators.star import core_at
from campusflow.sources.tables import read_table

# Relative standard deviation asked of the distinct-count sketches: 2% keeps a
# sketch at 4,096 registers per key while staying well inside a 5% RMS error.
DISTINCT_RSD = 0.02


def _approx_distinct(col: str, rsd: float) -> F.Column:
    return F.approx_count_distinct(col, rsd)


def lesson_popularity_approx(lesson_dim: DataFrame, course_dim: DataFrame, view_fact: DataFrame,
                             rsd: float = DISTINCT_RSD) -> DataFrame:
    """Lesson popularity with unique_users estimated; other columns exact."""
    per_lesson = (view_fact.where(F.col("lesson_id").isNotNull()).groupBy("lesson_id")
                  .agg(F.count(F.lit(1)).alias("views"), _approx_distinct("user_id", rsd).alias("viewers"),
                       F.min("viewed_at").alias("first_view"), F.max("viewed_at").alias("last_view")))
    lessons = lesson_dim.select("lesson_id", "course_id", F.col("title").alias("lesson_title")).alias("l")
    courses = course_dim.select("course_id", F.col("title").alias("course_title")).alias("c")
    pairs = (lessons.join(courses, F.col("l.course_id") == F.col("c.course_id"), "left")
             .groupBy(F.col("l.lesson_id").alias("lesson_id"), F.col("l.lesson_title").alias("lesson_title"),
                      F.col("c.course_id").alias("course_id"), F.col("c.course_title").alias("course_title"))
             .agg(F.count(F.lit(1)).alias("pairs")))
    joined = pairs.alias("p").join(per_lesson.alias("v"), F.col("p.lesson_id") == F.col("v.lesson_id"), "left")
    return joined.select(
        F.col("p.lesson_id").alias("lesson_id"), F.col("p.lesson_title").alias("lesson_title"),
        F.col("p.course_id").alias("course_id"), F.col("p.course_title").alias("course_title"),
        (F.col("p.pairs") * F.coalesce(F.col("v.views"), F.lit(1).cast("long"))).alias("total_views"),
        F.coalesce(F.col("v.viewers"), F.lit(0).cast("long")).alias("unique_users"),
        F.col("v.first_view").alias("first_view"), F.col("v.last_view").alias("last_view"))


def course_viewers_approx(view_fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per course of the view fact: exact views and estimated distinct viewers."""
    return (view_fact.where(F.col("course_id").isNotNull()).groupBy("course_id")
            .agg(F.count(F.lit(1)).alias("views"), _approx_distinct("user_id", rsd).alias("viewers")))


def monthly_active_users_approx(view_fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per month: exact views and estimated distinct viewing users."""
    return (view_fact.groupBy(F.trunc(F.to_date("viewed_at"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("views"), _approx_distinct("user_id", rsd).alias("active_users")))


def completion_rate_quantiles(completion: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per (course, title) of the completion mart, over rows with a known user:
    learners and the approximate median and 90th percentile completion.
    Each returned value is one of the group's rates (rank error about n/accuracy)."""
    known = completion.where(F.col("user_id").isNotNull())
    q = F.percentile_approx(F.col("completion_rate").cast("double"), [0.5, 0.9], accuracy)
    return (known.groupBy("course_id", "course_title")
            .agg(F.count(F.lit(1)).alias("learners"), q.alias("q"))
            .select("course_id", "course_title", "learners",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def lesson_views_sample(lesson_views: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (seeded).

    Rows of files are drawn by a hash of the seed, their file and their place in
    it, so the sample does not depend on how files are split among tasks. Other
    sources use Spark's own sampling, which does.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    if lesson_views.inputFiles():
        draw = F.xxhash64(F.lit(seed), F.col("_metadata.file_path"), F.col("_metadata.row_index"))
        return lesson_views.where(F.pmod(draw, F.lit(1 << 32)) < int(fraction * (1 << 32)))
    return lesson_views.sample(withReplacement=False, fraction=fraction, seed=seed)


def lesson_popularity_approx_at(spark: SparkSession, folder: str) -> DataFrame:
    c = core_at(spark, folder)
    return lesson_popularity_approx(c.dim_lesson, c.dim_course, c.fact_lesson_views)


def course_viewers_approx_at(spark: SparkSession, folder: str) -> DataFrame:
    return course_viewers_approx(core_at(spark, folder).fact_lesson_views)


def monthly_active_users_approx_at(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_active_users_approx(core_at(spark, folder).fact_lesson_views)


def completion_rate_quantiles_at(spark: SparkSession, folder: str) -> DataFrame:
    c = core_at(spark, folder)
    return completion_rate_quantiles(course_completion_rate(c.fact_enrollments, c.dim_user, c.dim_course,
                                                            c.dim_lesson, c.fact_lesson_views))


def lesson_views_sample_at(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    return lesson_views_sample(read_table(spark, folder, "lesson_views"), fraction, seed)
