"""The orders in which many learners take courses."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.sources.tables import read_table

#: Paths are not cut at any length.
ANY_LENGTH = 2 ** 31 - 1


def learning_paths(enrollments: DataFrame, share: Fraction = Fraction(1, 500)) -> DataFrame:
    """(path, courses, users): course sequences that at least 2 users and a ``share`` of all users follow.

    A user joins a course at the earliest time of their rows for it, and follows a path if
    they joined its courses one strictly after the other, whatever came in between. Rows
    with a NULL user, course or time are ignored. Frequent sequences are mined by Spark's
    distributed PrefixSpan; courses joined at the same moment form one step.
    """
    joined = enrollments.dropna(subset=["user_id", "course_id", "enrolled_at"]).groupBy("user_id", "course_id").agg(F.min("enrolled_at").alias("at"))
    steps = joined.groupBy("user_id", "at").agg(F.sort_array(F.collect_list("course_id")).alias("step"))
    sequences = steps.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("at", "step"))).alias("steps")).select(
        F.col("steps.step").alias("sequence"))
    sequences = sequences.persist()
    try:
        users = sequences.count()
        needed = max(2, math.ceil(users * share))
        # Half a user less than needed, so that rounding cannot ask for one more.
        miner = PrefixSpan(minSupport=min((needed - 0.5) / max(users, 1), 1.0), maxPatternLength=ANY_LENGTH)
        found = miner.findFrequentSequentialPatterns(sequences) if users >= needed else None
    finally:
        sequences.unpersist()
    if found is None:
        return enrollments.sparkSession.createDataFrame([], "path string, courses int, users bigint")
    single = F.forall("sequence", lambda step: F.size(step) == 1)
    return found.where(single & (F.size("sequence") > 1)).select(
        F.array_join(F.flatten("sequence").cast("array<string>"), ">").alias("path"), F.size("sequence").alias("courses"), F.col("freq").alias("users"))


def learning_paths_at(spark: SparkSession, folder: str) -> DataFrame:
    """Learning paths in the enrollments of a source snapshot."""
    return learning_paths(read_table(spark, folder, "enrollments"))
