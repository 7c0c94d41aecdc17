"""Predicting which enrolled users will never view a lesson.

Each enrolled user (a known user with at least one enrollment) becomes one
row of features built with Spark aggregations over the user dimension and the
enrollment fact: age, account age, how many enrollments and distinct courses,
how long after registering the user first enrolled, how spread out the
enrollments are, whether the user took the free introductory course, and what
the user said when signing up (channel, device, reminders). The label is the inactive-users rule: no row in the lesson-view fact.

A logistic regression (Spark ML, trained with distributed gradient
aggregation) is fitted on a deterministic 80% of users chosen by a hash of
their id, and every user is scored; the remaining 20% measure held-out
quality. Class weights balance the rarer inactive class.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.operators.star import core_at
from campusflow.session import new_work_dir
from campusflow.sources.tables import read_table

FEATURES = ["age", "age_missing", "account_days", "enrollments", "courses", "days_to_first_enrollment",
            "enrollment_span_days", "repeat_enrollments", "took_intro_course", "email_missing"]

# Answers on the signup form; each becomes a 0/1 feature.
SIGNUP_ANSWERS = {"channel": ["search", "friend", "partner", "campaign", "giveaway"],
                  "device": ["desktop", "phone", "tablet"],
                  "reminders": ["true", "false"]}
SIGNUP_FEATURES = [f"{column}_{answer}" for column, answers in SIGNUP_ANSWERS.items() for answer in answers]

# The free introductory course that draws many views.
INTRO_COURSE_ID = 1


def user_features(user_dim: DataFrame, enrollment_fact: DataFrame, view_fact: DataFrame) -> DataFrame:
    """One row per enrolled known user: features and the ``inactive`` label."""
    users = (user_dim.where(F.col("user_id").isNotNull()).groupBy("user_id")
             .agg(F.max("age").alias("age"), F.min("registration_date").alias("registration_date"),
                  F.max(F.col("email").isNull().cast("int")).alias("email_missing")))
    enr = (enrollment_fact.where(F.col("user_id").isNotNull()).groupBy("user_id")
           .agg(F.count(F.lit(1)).alias("enrollments"), F.count_distinct("course_id").alias("courses"),
                F.min("enrolled_at").alias("first_enrolled"), F.max("enrolled_at").alias("last_enrolled"),
                F.max((F.col("course_id") == INTRO_COURSE_ID).cast("int")).alias("took_intro_course")))
    latest = enrollment_fact.agg(F.max("enrolled_at")).scalar()
    viewers = view_fact.where(F.col("user_id").isNotNull()).select("user_id").distinct().withColumn("viewed", F.lit(1))
    rows = users.join(enr, "user_id").join(viewers, "user_id", "left").withColumn("as_of", latest)
    return rows.select(
        "user_id",
        F.coalesce(F.col("age"), F.lit(30)).cast("double").alias("age"),
        F.col("age").isNull().cast("double").alias("age_missing"),
        F.coalesce(F.datediff("as_of", "registration_date"), F.lit(0)).cast("double").alias("account_days"),
        F.col("enrollments").cast("double").alias("enrollments"),
        F.col("courses").cast("double").alias("courses"),
        F.coalesce(F.datediff("first_enrolled", "registration_date"), F.lit(0)).cast("double")
        .alias("days_to_first_enrollment"),
        F.coalesce(F.datediff("last_enrolled", "first_enrolled"), F.lit(0)).cast("double").alias("enrollment_span_days"),
        (F.col("enrollments") - F.col("courses")).cast("double").alias("repeat_enrollments"),
        F.coalesce(F.col("took_intro_course"), F.lit(0)).cast("double").alias("took_intro_course"),
        F.col("email_missing").cast("double").alias("email_missing"),
        F.col("viewed").isNull().cast("double").alias("inactive"),
    )


def signup_features(signups: DataFrame) -> DataFrame:
    """One row per user: 1 for each answer given on any of the user's forms, else 0."""
    def given(column: str, answer: str) -> Column:
        same = F.lower(F.trim(F.col(column).cast("string"))) == answer
        return F.max(F.coalesce(same, F.lit(False)).cast("double")).alias(f"{column}_{answer}")

    return (signups.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(*[given(column, answer) for column, answers in SIGNUP_ANSWERS.items() for answer in answers]))


def _split(df: DataFrame, test_share_percent: int = 20) -> DataFrame:
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(100))
    return df.withColumn("split", F.when(bucket < test_share_percent, F.lit("test")).otherwise(F.lit("train")))


def predict_inactive_users(user_dim: DataFrame, enrollment_fact: DataFrame, view_fact: DataFrame,
                           signups: DataFrame | None = None) -> DataFrame:
    """Score every enrolled user: (user_id, split, inactive, probability, predicted).

    Users without a signup form have 0 for each of its answers. The features are
    written to shared storage once, since training passes over them many times.
    """
    data, columns = _split(user_features(user_dim, enrollment_fact, view_fact)), FEATURES
    if signups is not None:
        data = data.join(signup_features(signups), "user_id", "left").fillna(0.0, SIGNUP_FEATURES)
        columns = FEATURES + SIGNUP_FEATURES
    path = f"{new_work_dir(data.sparkSession, 'user-features')}/data"
    data.write.parquet(path)
    data = data.sparkSession.read.parquet(path)
    train = data.where(F.col("split") == "train")
    positives = train.agg(F.avg("inactive")).first()[0] or 0.5
    weighted = train.withColumn("weight", F.when(F.col("inactive") == 1, 1 - positives).otherwise(positives))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=columns, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(labelCol="inactive", weightCol="weight", maxIter=50, regParam=0.01),
    ]).fit(weighted)
    scored = model.transform(data)
    return scored.select(
        "user_id", "split", F.col("inactive").cast("boolean").alias("inactive"),
        vector_to_array("probability")[1].alias("probability"),
        (F.col("prediction") == 1).alias("predicted"))


def held_out_auc(predictions: DataFrame) -> float:
    """Area under the ROC curve on the held-out users."""
    test = predictions.where(F.col("split") == "test").select(
        F.col("inactive").cast("double").alias("label"), F.col("probability").alias("score"))
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="score",
                                         metricName="areaUnderROC").evaluate(test)


def inactive_user_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Train on a source snapshot and score every enrolled user."""
    c = core_at(spark, folder)
    return predict_inactive_users(c.dim_user, c.fact_enrollments, c.fact_lesson_views,
                                  read_table(spark, folder, "signups"))
