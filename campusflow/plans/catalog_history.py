"""The course catalog's history, from dated snapshots, and lesson views credited to it.

The core table ``course_history`` holds one row per version of a course: its title and
category, and the days from and to which successive snapshots held them. Snapshots are
taken over in order of their days, one or many at a time; days that were taken over
before are ignored, so repeating a load changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.plans.warehouse import Warehouse

VERSION = ["course_id", "title", "category"]
HISTORY_DDL = "course_id int, title string, category string, valid_from date, valid_to date, as_of date"


def extended(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The history after some more snapshots: catalog rows with the ``day`` of their snapshot.

    Versions that were still valid count as held just before the first new day; an unbroken
    run of days is one version. The number of days is that of the snapshots, and one row for
    each reaches the driver.
    """
    last = history.agg(F.max("as_of")).first()[0]
    days = [r.day for r in snapshots.select("day").distinct().orderBy("day").collect() if r.day is not None and (last is None or r.day > last)]
    if not days:
        return history
    spark = history.sparkSession
    numbered = F.broadcast(spark.createDataFrame(list(enumerate(days, 1)), "_n int, day date"))
    held = snapshots.select(*VERSION, "day").where("course_id IS NOT NULL").distinct().join(numbered, "day").select(*VERSION, "_n", F.col("day").alias("valid_from"))
    still = history.where("valid_to IS NULL").select(*VERSION, F.lit(0).alias("_n"), "valid_from")
    run = F.col("_n") - F.row_number().over(Window.partitionBy(*VERSION).orderBy("_n"))
    runs = still.unionByName(held).withColumn("_run", run).groupBy(*VERSION, "_run").agg(F.min("valid_from").alias("valid_from"), F.max("_n").alias("_last"))
    ends = F.broadcast(spark.createDataFrame([(n, day) for n, day in enumerate(days)], "_last int, valid_to date"))
    found = runs.join(ends, "_last", "left").select(*VERSION, "valid_from", "valid_to")
    return found.unionByName(history.where("valid_to IS NOT NULL").drop("as_of")).withColumn("as_of", F.lit(days[-1]))


def take_over(wh: Warehouse, snapshots: DataFrame) -> None:
    """Bring the stored history up to date with snapshots (``course_id, title, category, day``)."""
    if not wh.exists("core", "course_history"):
        wh.replace("core", "course_history", wh.spark.createDataFrame([], HISTORY_DDL))
    wh.replace("core", "course_history", extended(wh.read("core", "course_history"), snapshots))


def credited_views(history: DataFrame, view_fact: DataFrame) -> DataFrame:
    """Every version with the views of its course while it was valid. Views are counted by course and day first."""
    per_day = (view_fact.where("course_id IS NOT NULL AND viewed_at IS NOT NULL")
               .groupBy("course_id", F.to_date("viewed_at").alias("_day")).agg(F.count(F.lit(1)).alias("_views")))
    v = history.select(*VERSION, "valid_from", "valid_to").alias("v")
    during = (F.col("v.course_id") == F.col("d.course_id")) & (F.col("_day") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("_day") < F.col("valid_to")))
    return (v.join(per_day.alias("d"), during, "left").groupBy("v.course_id", "title", "category", "valid_from", "valid_to")
            .agg(F.coalesce(F.sum("_views"), F.lit(0)).alias("views")))
