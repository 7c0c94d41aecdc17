"""Core to marts: build, replace and refresh the three report marts.

A mart is a stored query result, stale until refreshed. Each mart is written
as a new bucketed table version and published by repointing its view, so a
failed build or refresh leaves the previous version readable. Marts build
concurrently and independently; none reads another.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.operators.marts import MART_DISTRIBUTION, MART_TOTAL_COLUMN, build_mart, mart_counts_sql, mart_sql
from campusflow.plans.core import core_counts, load_core, stored_core
from campusflow.plans.warehouse import Warehouse
from campusflow.sources.tables import read_sources

MARTS = ("lesson_popularity_summary", "inactive_users_summary", "course_completion_rate")


class MartError(RuntimeError):
    """Some marts failed to build or refresh; the others completed."""


def _publish(wh: Warehouse, name: str, buckets: int | None) -> None:
    wh.replace("mart", name, build_mart(name, stored_core(wh)),
               distribute_by=MART_DISTRIBUTION[name], buckets=buckets)


def _each(wh: Warehouse, marts, job) -> None:
    errors = {}
    with ThreadPoolExecutor(max_workers=max(1, len(marts))) as pool:
        futures = {name: pool.submit(job, name) for name in marts}
        for name, future in futures.items():
            try:
                future.result()
            except Exception as exc:  # reported together after every mart has run
                errors[name] = exc
    if errors:
        raise MartError("; ".join(f"{n}: {e}" for n, e in errors.items()))


def build_marts(wh: Warehouse, marts=MARTS, buckets: int | None = None) -> DataFrame:
    """Create or replace marts from the current core. Returns (mart_name, row_count)."""
    _each(wh, marts, lambda name: _publish(wh, name, buckets))
    return mart_counts(wh, marts)


def refresh_marts(wh: Warehouse, marts=MARTS, buckets: int | None = None) -> DataFrame:
    """Recompute existing marts from the current core; a mart never built fails."""
    def refresh(name):
        if not wh.exists("mart", name):
            raise MartError(f"mart {name} was never built")
        _publish(wh, name, buckets)
    _each(wh, marts, refresh)
    return mart_counts(wh, marts)


def mart_counts(wh: Warehouse, marts=MARTS) -> DataFrame:
    parts = [wh.read("mart", name).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("mart_name"), "row_count") for name in marts]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def mart_totals(wh: Warehouse, phase: str, marts=MARTS) -> DataFrame:
    """(mart_name, phase, row_count, total) of the marts as stored now."""
    parts = [wh.read("mart", name)
             .agg(F.count(F.lit(1)).alias("row_count"),
                  F.coalesce(F.sum(MART_TOTAL_COLUMN[name]), F.lit(0)).cast("long").alias("total"))
             .select(F.lit(name).alias("mart_name"), F.lit(phase).alias("phase"), "row_count", "total")
             for name in marts]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def fact_and_mart_values(wh: Warehouse) -> dict[str, int]:
    """Rows of each fact and the total of each mart, as stored now."""
    facts = {r.table_name: r.row_count for r in core_counts(wh).where(F.col("table_name").startswith("fact_")).collect()}
    return facts | {r.mart_name: r.total for r in mart_totals(wh, "now").collect()}


def changed_values(wh: Warehouse, before: dict[str, int], after: dict[str, int]) -> DataFrame:
    """(table_name, value_before, value_after) of two sets of values."""
    return wh.spark.createDataFrame([(name, before[name], value) for name, value in after.items()],
                                    "table_name string, value_before bigint, value_after bigint")


def warehouse_with_core(spark: SparkSession, folder: str, loads: int = 1) -> Warehouse:
    """A fresh warehouse whose core holds ``loads`` appending loads of a snapshot."""
    wh = Warehouse.fresh(spark, "marts")
    sources = read_sources(spark, folder)
    for _ in range(loads):
        load_core(wh, sources)
    return wh


def stored_mart(spark: SparkSession, folder: str, name: str, loads: int = 1) -> DataFrame:
    """Build one mart over ``loads`` core loads of a snapshot and read it back."""
    wh = warehouse_with_core(spark, folder, loads)
    build_marts(wh, (name,))
    return wh.read("mart", name)


def lesson_popularity_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The stored lesson popularity mart (bucketed by lesson_id) over one load."""
    return stored_mart(spark, folder, "lesson_popularity_summary")


def inactive_users_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The stored inactive users mart (bucketed by user_id) over one load."""
    return stored_mart(spark, folder, "inactive_users_summary")


def course_completion_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The stored course completion mart (bucketed by user_id) over one load."""
    return stored_mart(spark, folder, "course_completion_rate")


def lesson_popularity_after_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Lesson popularity over a core loaded twice from the same data."""
    return stored_mart(spark, folder, "lesson_popularity_summary", loads=2)


def inactive_users_after_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Inactive users over a core loaded twice from the same data."""
    return stored_mart(spark, folder, "inactive_users_summary", loads=2)


def course_completion_after_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Course completion over a core loaded twice from the same data."""
    return stored_mart(spark, folder, "course_completion_rate", loads=2)


def marts_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build all three marts over one core load of a snapshot."""
    return build_marts(warehouse_with_core(spark, folder))


def marts_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the marts, append the snapshot to core again, then refresh them."""
    wh = warehouse_with_core(spark, folder)
    build_marts(wh).collect()
    load_core(wh, read_sources(spark, folder))
    return refresh_marts(wh)


def mart_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """Marts keep their snapshot until refreshed: build, load core again,
    read ('before_refresh'), refresh, read ('after_refresh')."""
    wh = warehouse_with_core(spark, folder)
    sources = read_sources(spark, folder)
    build_marts(wh).collect()
    load_core(wh, sources)
    before = spark.createDataFrame(mart_totals(wh, "before_refresh").collect(),
                                   "mart_name string, phase string, row_count bigint, total bigint")
    refresh_marts(wh)
    return before.unionByName(mart_totals(wh, "after_refresh"))


# Reference SQL (DuckDB) over the raw tables for the stored marts and their counts.
LESSON_POPULARITY_MART_SQL = mart_sql("lesson_popularity_summary")
INACTIVE_USERS_MART_SQL = mart_sql("inactive_users_summary")
COURSE_COMPLETION_MART_SQL = mart_sql("course_completion_rate")
LESSON_POPULARITY_AFTER_RERUN_SQL = mart_sql("lesson_popularity_summary", loads=2)
INACTIVE_USERS_AFTER_RERUN_SQL = mart_sql("inactive_users_summary", loads=2)
COURSE_COMPLETION_AFTER_RERUN_SQL = mart_sql("course_completion_rate", loads=2)
MARTS_BUILD_SQL = mart_counts_sql(loads=1)
MARTS_REFRESH_SQL = mart_counts_sql(loads=2)
MART_STALENESS_SQL = (mart_counts_sql(1, "before_refresh", with_totals=True) + "\nUNION ALL\n"
                      + mart_counts_sql(2, "after_refresh", with_totals=True))
