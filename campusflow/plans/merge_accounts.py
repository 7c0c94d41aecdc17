"""One account for each person, across the warehouse.

All activity of a person's accounts moves to the smallest one, and the others leave the
user dimension. The facts are rewritten first: as long as the dimension knows all
accounts, a run that stopped part-way can be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.operators.people import duplicate_accounts
from campusflow.plans.marts import build_marts, changed_values, refresh_marts, warehouse_with_core
from campusflow.plans.warehouse import Warehouse
from campusflow.session import stored

REWRITTEN = ("fact_enrollments", "fact_lesson_views", "dim_user")


def learners(wh: Warehouse) -> dict[str, int]:
    """Distinct users of each rewritten core table, and how many users or rows the marts show."""
    core = {table: wh.read("core", table).agg(F.count_distinct("user_id")).first()[0] for table in REWRITTEN}
    viewers = wh.read("mart", "lesson_popularity_summary").agg(F.coalesce(F.sum("unique_users"), F.lit(0))).first()[0]
    return core | {"lesson_popularity_summary": viewers} | {mart: wh.row_count("mart", mart) for mart in ("inactive_users_summary", "course_completion_rate")}


def merge_accounts(wh: Warehouse) -> int:
    """Merge every person's accounts and refresh the marts. Returns how many accounts were merged into others."""
    persons = duplicate_accounts(wh.read("core", "dim_user"))
    moved = stored(persons.where("user_id <> person_id").select(F.col("user_id").alias("_from"), F.col("person_id").alias("_to")), "merged-accounts")
    merged = moved.count()
    if merged:
        for table in REWRITTEN:
            rows = wh.read("core", table)
            found = rows.join(moved, rows["user_id"] == F.col("_from"), "left")
            if table == "dim_user":
                found = found.where("_from IS NULL")
            wh.replace("core", table, found.withColumn("user_id", F.coalesce("_to", "user_id")).select(*rows.columns))
    refresh_marts(wh)  # always: an earlier run may have stopped just before
    return merged


def merge_duplicate_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Load a source snapshot, merge accounts, and compare (table_name, value_before, value_after)."""
    wh = warehouse_with_core(spark, folder)
    build_marts(wh)
    before = learners(wh)
    merge_accounts(wh)
    return changed_values(wh, before, learners(wh))
