"""Bringing a loaded core up to date with changed sources.

Each core table is compared with what its sources give now, slice by slice: facts by
month, dimensions by a hash of their key. A slice is first compared by its row count and
row hashes, which partial aggregation adds up where the rows are read. Only slices
that differ are compared row by row, and only their rows are computed and written anew;
a table that merely gained rows is appended to. A lesson that changed course changes the
months in which it was viewed.

The comparison always starts from what is stored, so a run that stopped part-way is
repeated with the same result, and unchanged sources change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.operators import star
from campusflow.plans.marts import refresh_marts
from campusflow.plans.warehouse import Warehouse
from campusflow.schemas import CORE_TABLES
from campusflow.session import stored
from campusflow.sources.tables import Sources

#: The slice of a row; there are as many as months of activity, or 256.
SLICES = {
    "dim_user": "CAST(pmod(hash(user_id), 256) AS STRING)",
    "dim_course": "CAST(pmod(hash(course_id), 256) AS STRING)",
    "dim_lesson": "CAST(pmod(hash(lesson_id), 256) AS STRING)",
    "fact_enrollments": "coalesce(substring(CAST(enrolled_at AS STRING), 1, 7), '')",
    "fact_lesson_views": "coalesce(substring(CAST(viewed_at AS STRING), 1, 7), '')",
}


def differing_slices(new: DataFrame, old: DataFrame, slice: str) -> list[str]:
    """The slices whose rows are not the same in both tables (order aside, repeats counted)."""
    def prints(rows: DataFrame, sign: int) -> DataFrame:
        sums = [F.sum(F.xxhash64(F.lit(seed), *rows.columns).cast("decimal(38,0)")).alias(f"h{seed}") for seed in (1, 2)]
        by_slice = rows.groupBy(F.expr(slice).alias("slice")).agg(F.count(F.lit(1)).alias("h0"), *sums)
        return by_slice.select("slice", *((F.col(c) * sign).cast("decimal(38,0)").alias(c) for c in ("h0", "h1", "h2")))

    both = prints(new, 1).unionByName(prints(old, -1)).groupBy("slice").agg(*(F.sum(c).alias(c) for c in ("h0", "h1", "h2")))
    return [r.slice for r in both.where("h0 <> 0 OR h1 <> 0 OR h2 <> 0").collect()]


def row_changes(new: DataFrame, old: DataFrame) -> DataFrame:
    """Each distinct row that one table holds more often, with ``_more``: how many more the new one has."""
    columns = new.columns
    both = new.withColumn("_n", F.lit(1)).unionByName(old.withColumn("_n", F.lit(-1)))
    return both.groupBy(*columns).agg(F.sum("_n").alias("_more")).where("_more <> 0")


def catch_up_table(wh: Warehouse, table: str, wanted: DataFrame) -> tuple[int, int]:
    """Make a core table equal to ``wanted``. Returns the numbers of rows added and removed."""
    held = wh.read("core", table)
    wanted = wanted.select(*held.columns)
    slices = differing_slices(wanted, held, SLICES[table])
    if not slices:
        return 0, 0
    touched = F.expr(SLICES[table]).isin(slices)
    changes = stored(row_changes(wanted.where(touched), held.where(touched)), "changes")
    more = F.col("_more")
    added, removed = changes.agg(F.coalesce(F.sum(F.when(more > 0, more)), F.lit(0)),
                                 F.coalesce(F.sum(F.when(more < 0, -more)), F.lit(0))).first()
    if removed:
        wh.replace("core", table, held.where(~touched).unionByName(wanted.where(touched)))
    elif added:
        wh.append("core", table, changes.withColumn("_copy", F.explode(F.sequence(F.lit(1), more.cast("int")))).drop("_more", "_copy"))
    return added, removed


def catch_up(wh: Warehouse, sources: Sources) -> DataFrame:
    """Bring core and marts up to date. Returns (table_name, added, removed, row_count) of the core tables."""
    core = star.build_core(sources)
    changed = {table: catch_up_table(wh, table, core.table(table)) for table in CORE_TABLES}
    refresh_marts(wh)  # always: an earlier run may have stopped just before
    return wh.spark.createDataFrame([(table, *counts, wh.row_count("core", table)) for table, counts in changed.items()],
                                    "table_name string, added bigint, removed bigint, row_count bigint")
