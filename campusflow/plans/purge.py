"""Erasing the activity of accounts that were deleted at the source.

An account counts as deleted when enrollments or lesson views name it and no row of
``users`` does. Its rows leave staging and core, all other rows stay as they are, and the
marts are refreshed. Superseded table versions still hold the erased rows, so those that
this warehouse object wrote are dropped. Versions left by earlier runs are not this
run's to drop: the purge then fails at its end and names them for the administrator.

A purge that stopped part-way is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.operators.star import core_tables_sql
from campusflow.plans.full_run import run_warehouse
from campusflow.plans.marts import MARTS, refresh_marts
from campusflow.plans.warehouse import Warehouse
from campusflow.sources.tables import read_sources

ACTIVITY = (("staging", "enrollments"), ("staging", "lesson_views"),
            ("core", "fact_enrollments"), ("core", "fact_lesson_views"))


class OlderVersionsRemain(RuntimeError):
    """Tables written by earlier runs still hold erased rows; drop them to finish the purge."""


def marked(activity: DataFrame, users: DataFrame) -> DataFrame:
    """Activity rows with ``_deleted``: whether their account is named there but missing from ``users``."""
    known = users.select(F.col("user_id").cast("long").alias("_known")).where("_known IS NOT NULL").distinct()
    return activity.join(known, F.col("user_id") == F.col("_known"), "left").withColumn(
        "_deleted", F.col("user_id").isNotNull() & F.col("_known").isNull()).drop("_known")


def purge_deleted(wh: Warehouse) -> DataFrame:
    """Erase deleted accounts. Returns (layer, table_name, accounts, removed, row_count) of the four activity tables."""
    users, report = wh.read("staging", "users"), []
    for layer, table in ACTIVITY:
        rows = marked(wh.read(layer, table), users)
        # One row per account, so that a heavy one is counted before it meets others.
        per_user = rows.groupBy("user_id", "_deleted").agg(F.count(F.lit(1)).alias("rows"))
        found = per_user.groupBy("_deleted").agg(F.count(F.lit(1)).alias("accounts"), F.sum("rows").alias("rows")).collect()
        gone = next(((r.accounts, r.rows) for r in found if r["_deleted"]), (0, 0))
        if gone[1]:
            wh.replace(layer, table, rows.where(~F.col("_deleted")).drop("_deleted"))
        report.append((layer, table, *gone, next((r.rows for r in found if not r["_deleted"]), 0)))
    refresh_marts(wh)
    left = [f"{layer}.{name}" for layer, table in (*ACTIVITY, *(("mart", mart) for mart in MARTS)) for name in wh.forget(layer, table)]
    if left:
        raise OlderVersionsRemain(f"earlier runs left table versions that may hold erased rows: {', '.join(left)}")
    return wh.spark.createDataFrame(report, "layer string, table_name string, accounts bigint, removed bigint, row_count bigint")


def purge_deleted_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole warehouse on a source snapshot, then erase the accounts deleted at the source."""
    wh = Warehouse.fresh(spark, "purge")
    run_warehouse(wh, read_sources(spark, folder))
    return purge_deleted(wh)


# Reference SQL (DuckDB) over the raw tables.
PURGE_DELETED_ACCOUNTS_SQL = core_tables_sql(1) + "\nUNION ALL\n".join(
    f"""SELECT '{layer}' AS layer, '{table}' AS table_name, COUNT(DISTINCT user_id) FILTER (WHERE gone) AS accounts,
       COUNT(*) FILTER (WHERE gone) AS removed, COUNT(*) FILTER (WHERE NOT gone) AS row_count
FROM (SELECT user_id, user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = t.user_id) AS gone FROM {table} t)"""
    for layer, table in ACTIVITY)
