"""Further courses for each enrolled user, from what fellow learners joined.

Courses are similar when many of their learners joined both. Each course's most similar
courses are stored as the mart table ``course_neighbours``; a user's recommendations are
the neighbours of their own courses, the most similar ones first.

The number of courses is that of the catalog, which does not grow with activity. A pair
of courses therefore meets at most once per user, and the pairs of an account that
joined the whole catalog are dealt out by course before they are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.operators import star
from campusflow.operators.star import CORE_TABLES_SQL, Core
from campusflow.plans.warehouse import Warehouse


def joined_courses(core: Core) -> DataFrame:
    """The distinct (user_id, course_id) of known users and courses."""
    return (core.fact_enrollments.select("user_id", "course_id").distinct()
            .join(core.dim_user.select("user_id"), "user_id", "left_semi")
            .join(core.dim_course.select("course_id"), "course_id", "left_semi").select("user_id", "course_id"))


def course_neighbours(joined: DataFrame, n: int = 20) -> DataFrame:
    """(course_id, neighbour_id, similarity): each course's ``n`` most similar courses that share a user with it.

    ``similarity`` is the share of the users of either course who joined both, in millionths, rounded down.
    """
    learners = joined.groupBy("course_id").agg(F.count(F.lit(1)).alias("learners"))
    lists = joined.groupBy("user_id").agg(F.sort_array(F.collect_list("course_id")).alias("courses")).where(F.size("courses") > 1)
    firsts = lists.select("user_id", "courses", F.posexplode("courses").alias("at", "a")).select(
        "user_id", "a", F.slice("courses", F.col("at") + 2, F.size("courses")).alias("later")).repartition("user_id", "a")
    both = firsts.select("a", F.explode("later").alias("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("both"))
    scored = (both.join(learners.select(F.col("course_id").alias("a"), F.col("learners").alias("in_a")), "a")
              .join(learners.select(F.col("course_id").alias("b"), F.col("learners").alias("in_b")), "b")
              .withColumn("similarity", F.expr("1000000 * both div (in_a + in_b - both)")))
    either = scored.select(F.col("a").alias("course_id"), F.col("b").alias("neighbour_id"), "similarity").unionByName(
        scored.select(F.col("b").alias("course_id"), F.col("a").alias("neighbour_id"), "similarity"))
    nearest = Window.partitionBy("course_id").orderBy(F.desc("similarity"), "neighbour_id")
    return either.withColumn("_rank", F.row_number().over(nearest)).where(F.col("_rank") <= n).drop("_rank")


def recommendations(joined: DataFrame, neighbours: DataFrame, k: int = 10) -> DataFrame:
    """(user_id, rank, course_id, score): each user's ``k`` best courses among the neighbours of those they joined."""
    candidates = (joined.join(neighbours, "course_id").groupBy("user_id", F.col("neighbour_id").alias("course_id"))
                  .agg(F.sum("similarity").alias("score")).join(joined, ["user_id", "course_id"], "left_anti"))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "course_id")
    return candidates.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("user_id", "rank", "course_id", "score")


def recommend_courses(wh: Warehouse, core: Core, n: int = 20, k: int = 10) -> DataFrame:
    """Store every course's neighbours as a mart table and return the users' recommendations."""
    joined = joined_courses(core)
    wh.replace("mart", "course_neighbours", course_neighbours(joined, n))
    return recommendations(joined, wh.read("mart", "course_neighbours"), k)


def course_recommendations(spark: SparkSession, folder: str, n: int = 20, k: int = 10) -> DataFrame:
    """Recommendations from a source snapshot; the neighbours go into a fresh warehouse."""
    return recommend_courses(Warehouse.fresh(spark, "recommendations"), star.core_at(spark, folder), n, k)


# Reference SQL (DuckDB) over the raw tables, with n = 20 and k = 10.
COURSE_RECOMMENDATIONS_SQL = CORE_TABLES_SQL + """,
joined AS (SELECT DISTINCT user_id, course_id FROM fact_enrollments
           WHERE user_id IN (SELECT user_id FROM dim_user) AND course_id IN (SELECT course_id FROM dim_course)),
learners AS (SELECT course_id, COUNT(*) AS n FROM joined GROUP BY course_id),
shared AS (SELECT a.course_id, b.course_id AS other, COUNT(*) AS n
           FROM joined a JOIN joined b ON a.user_id = b.user_id AND a.course_id <> b.course_id GROUP BY 1, 2),
similarities AS (SELECT s.course_id, s.other, 1000000 * s.n // (a.n + b.n - s.n) AS similarity
            FROM shared s JOIN learners a ON a.course_id = s.course_id JOIN learners b ON b.course_id = s.other),
neighbours AS (SELECT * FROM similarities QUALIFY ROW_NUMBER() OVER (PARTITION BY course_id ORDER BY similarity DESC, other) <= 20),
scores AS (SELECT j.user_id, n.other AS course_id, CAST(SUM(n.similarity) AS BIGINT) AS score
           FROM joined j JOIN neighbours n USING (course_id) GROUP BY 1, 2)
SELECT user_id, CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY score DESC, course_id) AS INTEGER) AS rank, course_id, score
FROM scores s WHERE NOT EXISTS (SELECT 1 FROM joined j WHERE j.user_id = s.user_id AND j.course_id = s.course_id)
QUALIFY rank <= 10
"""
