"""Streaming jobs over arriving lesson views and enrollments.

Every job reads a landing folder, conforms rows exactly as the batch core
load does, and keeps its output current across micro-batches. All of them
accept late rows without limit (no watermark), and all of them resume from
their checkpoint after a stop: committed batches are not redone and
uncommitted ones are replayed, so nothing is lost or doubled.

Each ``start_*`` function starts the streaming queries (by default processing
what has landed, then stopping) and each ``read_*`` function returns the
current result.

Distinct counts are kept exactly: every (key, user) pair is stored once, when it
first arrives, and adds one to its key's viewers. Pairs are compared by all their
columns, so a hot lesson does not land on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.operators import marts, star
from campusflow.schemas import SOURCE_DDL
from campusflow.streaming.io import (BatchTables, append_distinct, append_to_files, landing_stream, not_seen,
                                     read_appended, read_distinct, run)


VIEWERS = "user_id int"
VIEWED_LESSONS = "user_id int, course_id int, lesson_id int"
SESSION_PARTS = ("user_id bigint, lesson_id bigint, first_view timestamp_ntz, last_view timestamp_ntz, "
                 "open_until timestamp_ntz, views bigint")


def _paths(base: str, name: str) -> tuple[str, str]:
    return f"{base}/{name}/data", f"{base}/{name}/checkpoint"


def conformed_views(spark: SparkSession, landing: str, lesson_dim: DataFrame,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving views as fact rows: joined to the static lesson dimension, views
    of NULL or unknown lessons dropped."""
    return star.fact_lesson_views(landing_stream(spark, landing, "lesson_views", max_files_per_trigger), lesson_dim)


# --- ingest ------------------------------------------------------------------

def start_lesson_view_ingest(spark, landing, lesson_dim, base, max_files_per_trigger=None, processing_time=None):
    """Append arriving views to the view fact folder, exactly once."""
    data, ckpt = _paths(base, "fact_lesson_views")
    stream = conformed_views(spark, landing, lesson_dim, max_files_per_trigger)
    return [run(append_to_files(stream, data, ckpt), processing_time)]


def read_lesson_view_ingest(spark, base) -> DataFrame:
    return read_appended(spark, _paths(base, "fact_lesson_views")[0])


def start_enrollment_ingest(spark, landing, base, max_files_per_trigger=None, processing_time=None):
    """Append arriving enrollments to the enrollment fact folder, exactly once."""
    data, ckpt = _paths(base, "fact_enrollments")
    stream = star.fact_enrollments(landing_stream(spark, landing, "enrollments", max_files_per_trigger))
    return [run(append_to_files(stream, data, ckpt), processing_time)]


def read_enrollment_ingest(spark, base) -> DataFrame:
    return read_appended(spark, _paths(base, "fact_enrollments")[0])


# --- deduplication -----------------------------------------------------------

def start_view_dedup(spark, landing, base, max_files_per_trigger=None, processing_time=None):
    """Emit each distinct raw view once (all three columns equal, NULLs equal),
    however late a repeat arrives."""
    data, ckpt = _paths(base, "distinct_views")
    stream = landing_stream(spark, landing, "lesson_views", max_files_per_trigger)
    return [run(append_distinct(stream, data, ckpt, SOURCE_DDL["lesson_views"]), processing_time)]


def read_view_dedup(spark, base) -> DataFrame:
    return read_distinct(spark, _paths(base, "distinct_views")[0], SOURCE_DDL["lesson_views"])


# --- continuously updated aggregates ------------------------------------------

def _counts_schema(key_type: str) -> str:
    return f"key {key_type}, views bigint, viewers bigint, first_view timestamp_ntz, last_view timestamp_ntz"


def _start_counts(stream: DataFrame, key: F.Column, key_type: str, base: str, name: str, processing_time: str | None):
    """Per key: rows, distinct users, first and last time, published anew after each micro-batch."""
    data, ckpt = _paths(base, name)
    tables = BatchTables(stream.sparkSession, data)
    keyed = stream.select(key.alias("key"), F.col("user_id").cast("long").alias("user_id"), "viewed_at")

    def update(rows: DataFrame, number: int) -> None:
        pairs = f"key {key_type}, user_id bigint"
        arrived = rows.where(F.col("user_id").isNotNull()).select("key", "user_id")
        tables.write("pairs", number, not_seen(arrived, tables.read("pairs", pairs)))
        none, no_time = F.lit(0).cast("long"), F.lit(None).cast("timestamp_ntz")
        viewers = (tables.read("pairs", pairs, [number]).groupBy("key").agg(F.count(F.lit(1)).alias("viewers"))
                   .select("key", none.alias("views"), "viewers", no_time.alias("first_view"), no_time.alias("last_view")))
        views = rows.groupBy("key").agg(F.count(F.lit(1)).alias("views"), none.alias("viewers"),
                                        F.min("viewed_at").alias("first_view"), F.max("viewed_at").alias("last_view"))
        counts = tables.latest("counts", _counts_schema(key_type)).unionByName(viewers).unionByName(views)
        tables.write("counts", number, counts.groupBy("key").agg(
            F.sum("views").alias("views"), F.sum("viewers").alias("viewers"),
            F.min("first_view").alias("first_view"), F.max("last_view").alias("last_view")))

    return [run(tables.writer(keyed, ckpt, update), processing_time)]


def _read_counts(spark, base, name, key_type: str) -> DataFrame:
    return BatchTables(spark, _paths(base, name)[0]).latest("counts", _counts_schema(key_type))


def start_lesson_popularity(spark, landing, lesson_dim, base, max_files_per_trigger=None, processing_time=None):
    """Per lesson: views, distinct viewers, first and last view, kept current."""
    stream = conformed_views(spark, landing, lesson_dim, max_files_per_trigger)
    return _start_counts(stream, F.col("lesson_id"), "int", base, "lesson_popularity", processing_time)


def read_lesson_popularity(spark, base) -> DataFrame:
    return (_read_counts(spark, base, "lesson_popularity", "int")
            .select(F.col("key").alias("lesson_id"), "views", F.col("viewers").alias("unique_users"),
                    "first_view", "last_view"))


def start_views_per_hour(spark, landing, base, max_files_per_trigger=None, processing_time=None):
    """Raw views and distinct viewers per one-hour event-time window; a late
    view updates its own window."""
    stream = landing_stream(spark, landing, "lesson_views", max_files_per_trigger).where(
        F.col("viewed_at").isNotNull())
    hour = F.window("viewed_at", "1 hour").start
    return _start_counts(stream, hour, "timestamp_ntz", base, "views_per_hour", processing_time)


def read_views_per_hour(spark, base) -> DataFrame:
    return (_read_counts(spark, base, "views_per_hour", "timestamp_ntz")
            .select(F.col("key").alias("window_start"), "views", "viewers"))


def start_daily_viewers(spark, landing, base, max_files_per_trigger=None, processing_time=None):
    """Raw views and distinct viewers per calendar day, kept current."""
    stream = landing_stream(spark, landing, "lesson_views", max_files_per_trigger).where(
        F.col("viewed_at").isNotNull())
    return _start_counts(stream, F.to_date("viewed_at"), "date", base, "daily_viewers", processing_time)


def read_daily_viewers(spark, base) -> DataFrame:
    return (_read_counts(spark, base, "daily_viewers", "date")
            .select(F.col("key").alias("view_date"), "viewers", "views"))


# --- reports over static dimensions and a stream ------------------------------

def start_inactive_users(spark, landing, lesson_dim, base, max_files_per_trigger=None, processing_time=None):
    """Record each viewing user once, as their first conformed view arrives."""
    data, ckpt = _paths(base, "viewers")
    stream = (conformed_views(spark, landing, lesson_dim, max_files_per_trigger)
              .where(F.col("user_id").isNotNull()).select("user_id"))
    return [run(append_distinct(stream, data, ckpt, VIEWERS), processing_time)]


def read_inactive_users(spark, base, user_dim: DataFrame, enrollment_fact: DataFrame) -> DataFrame:
    """The inactive users report with the viewers seen so far: a user leaves it
    as soon as the micro-batch holding their first view commits."""
    viewers = read_distinct(spark, _paths(base, "viewers")[0], VIEWERS)
    return marts.inactive_users_summary(user_dim, viewers, enrollment_fact)


def start_course_completion(spark, landing, lesson_dim, base, max_files_per_trigger=None, processing_time=None):
    """Record each distinct (user, course, lesson) viewed, once."""
    data, ckpt = _paths(base, "viewed_lessons")
    stream = (conformed_views(spark, landing, lesson_dim, max_files_per_trigger)
              .where(F.col("user_id").isNotNull() & F.col("course_id").isNotNull())
              .select("user_id", "course_id", "lesson_id"))
    return [run(append_distinct(stream, data, ckpt, VIEWED_LESSONS), processing_time)]


def read_course_completion(spark, base, core: star.Core) -> DataFrame:
    """Course completion over the static core and the lessons viewed so far."""
    viewed = read_distinct(spark, _paths(base, "viewed_lessons")[0], VIEWED_LESSONS)
    return marts.course_completion_rate(core.fact_enrollments, core.dim_user, core.dim_course,
                                        core.dim_lesson, viewed)


# --- study sessions -------------------------------------------------------------

def start_viewing_sessions(spark, landing, base, gap="30 minutes", max_files_per_trigger=None, processing_time=None):
    """Group each user's views into sessions: views at most ``gap`` apart belong together.

    Every micro-batch stores the sessions of its own views only, so its cost doesn't grow
    with what is known. ``read_viewing_sessions`` joins them with those of other batches: a
    late view lengthens its session or joins two, which then count as one.
    """
    data, ckpt = _paths(base, "viewing_sessions")
    views = landing_stream(spark, landing, "lesson_views", max_files_per_trigger)
    tables = BatchTables(spark, data)
    return [run(tables.writer(views, ckpt, lambda rows, number: tables.write(
        "sessions", number, _session_parts(rows, gap))), processing_time)]


def _numbered(rows: DataFrame, begins: F.Column, time: str) -> DataFrame:
    """Number each user's sessions in order of ``time``; ``begins`` tells where a further one begins."""
    so_far = Window.partitionBy("user_id").orderBy(time).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn("_begins", F.coalesce(begins, F.lit(False)).cast("int"))
            .withColumn("_session", F.sum("_begins").over(so_far)))


def _session_parts(views: DataFrame, gap: str) -> DataFrame:
    """The sessions of ``views``, one row for each of their lessons.

    A view until ``open_until`` still belongs to the session. The parts of a session
    overlap or follow each other within the gap, as its views do.
    """
    timed = views.where("user_id IS NOT NULL AND viewed_at IS NOT NULL").select("user_id", "lesson_id", "viewed_at")
    pause = F.expr(f"INTERVAL {gap}")
    before = F.lag("viewed_at").over(Window.partitionBy("user_id").orderBy("viewed_at"))
    parts = _numbered(timed, F.col("viewed_at") > before + pause, "viewed_at").groupBy("user_id", "_session", "lesson_id").agg(
        F.min("viewed_at").alias("first_view"), F.max("viewed_at").alias("last_view"), F.count(F.lit(1)).alias("views"))
    return parts.select("user_id", "lesson_id", "first_view", "last_view", (F.col("last_view") + pause).alias("open_until"), "views")


def _joined_sessions(parts: DataFrame) -> DataFrame:
    """One row for each session, joined from all parts that reach each other."""
    earlier = Window.partitionBy("user_id").orderBy("first_view").rowsBetween(Window.unboundedPreceding, -1)
    return _numbered(parts, F.col("first_view") > F.max("open_until").over(earlier), "first_view").groupBy("user_id", "_session").agg(
        F.min("first_view").alias("session_start"), F.max("last_view").alias("session_end"),
        F.sum("views").alias("views"), F.count_distinct("lesson_id").alias("lessons")).drop("_session")


def viewing_sessions(views: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """(user_id, session_start, session_end, views, lessons) of stored views.

    Views without a user or time are ignored; unknown users and lessons count.
    """
    return _joined_sessions(_session_parts(views, gap))


def read_viewing_sessions(spark, base) -> DataFrame:
    """The sessions of all views so far."""
    return _joined_sessions(BatchTables(spark, _paths(base, "viewing_sessions")[0]).read("sessions", SESSION_PARTS))
