"""Source to staging: full snapshot copies of the operational tables.

Each staging table is emptied, keeping its definition, and receives every
source row exactly once, columns matched by name. Executors read and write in
parallel; no row passes through the driver. The five tables load concurrently
and independently: one table's failure does not stop the others.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.plans.warehouse import Warehouse
from campusflow.schemas import SOURCE_TABLES
from campusflow.sources.tables import Sources, read_sources


class StagingLoadError(RuntimeError):
    """Some staging tables failed to load; the others completed."""


def load_staging(wh: Warehouse, sources: Sources, tables=SOURCE_TABLES, parallelism: int = 5) -> DataFrame:
    """Reload each staging table from its source. Returns (table_name, row_count)."""
    def load(name):
        wh.reload("staging", name, sources.table(name))
        return name

    errors = {}
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {name: pool.submit(load, name) for name in tables}
        for name, future in futures.items():
            try:
                future.result()
            except Exception as exc:  # reported together after every table has run
                errors[name] = exc
    if errors:
        raise StagingLoadError("; ".join(f"{n}: {e}" for n, e in errors.items()))
    return staging_counts(wh, tables)


def staging_counts(wh: Warehouse, tables=SOURCE_TABLES) -> DataFrame:
    """One row per staging table: table_name and row_count."""
    parts = [wh.read("staging", name).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name in tables]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def reconcile(source: DataFrame, staged: DataFrame, name: str) -> DataFrame:
    """One row comparing a staging table with its source as multisets of rows.

    Both sides are tagged, grouped on every source column (NULLs group
    together) and the per-row counts compared, in one shuffle.
    """
    cols = [F.col(f"`{c}`") for c in source.columns]
    tagged = (source.select(*cols, F.lit(1).alias("_src"), F.lit(0).alias("_stg"))
              .unionByName(staged.select(*cols, F.lit(0).alias("_src"), F.lit(1).alias("_stg"))))
    per_row = tagged.groupBy(*cols).agg(F.sum("_src").alias("s"), F.sum("_stg").alias("t"))
    return per_row.agg(
        F.coalesce(F.sum("s"), F.lit(0)).cast("long").alias("source_rows"),
        F.coalesce(F.sum("t"), F.lit(0)).cast("long").alias("staging_rows"),
        (F.coalesce(F.sum(F.when(F.col("s") != F.col("t"), 1).otherwise(0)), F.lit(0)) == 0).alias("equal"),
    ).select(F.lit(name).alias("table_name"), "source_rows", "staging_rows", "equal")


def reconcile_staging(wh: Warehouse, sources: Sources, tables=SOURCE_TABLES) -> DataFrame:
    """Reconcile every staging table with its source."""
    parts = [reconcile(sources.table(name), wh.read("staging", name), name) for name in tables]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def staging_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load a fresh warehouse's staging layer from a source snapshot folder."""
    wh = Warehouse.fresh(spark, "staging")
    return load_staging(wh, read_sources(spark, folder))


def staging_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Load staging, then reconcile each staging table with its source."""
    wh = Warehouse.fresh(spark, "staging")
    sources = read_sources(spark, folder)
    load_staging(wh, sources).collect()
    return reconcile_staging(wh, sources)


def copy_by_name(wh: Warehouse, source: DataFrame, table: str, layer: str = "staging") -> DataFrame:
    """Append ``source`` into an existing table, each column into the target
    column of the same name; target columns the source lacks are NULL. A source
    column the target lacks raises before anything is written."""
    if not wh.exists(layer, table):
        raise ValueError(f"{layer}.{table} does not exist")
    wh.append(layer, table, source)
    return wh.read(layer, table)


# The target of the by-name copy example: the users columns in another order plus a note.
USERS_BY_NAME_DDL = "registration_date string, email string, age string, name string, user_id bigint, note string"


def copy_users_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Copy source users into a table whose columns are in another order and
    include an extra one, matching by name."""
    from campusflow.sources.tables import read_table
    wh = Warehouse.fresh(spark, "copy-by-name")
    wh.replace("staging", "users_by_name", spark.createDataFrame([], USERS_BY_NAME_DDL))
    return copy_by_name(wh, read_table(spark, folder, "users"), "users_by_name")


def paged_copy(wh: Warehouse, source: DataFrame, table: str, page_size: int = 1000) -> DataFrame:
    """Copy ``source`` into a staging table in pages of ``page_size`` rows taken
    in ascending first-column order, NULLs last. Returns (page_no, rows) per
    non-empty page.

    Page numbers come from global positions computed in one distributed sort,
    so the copy reads every row once (no offset re-scans) and ties in the
    first column cannot skip or repeat rows. The staging table is emptied and
    published in one atomic step, so a failure never leaves a partial copy.
    """
    from campusflow.sources.extract import ascending_nulls_last, with_positions
    if page_size < 1:
        raise ValueError("page_size must be positive")
    positioned = with_positions(source, [ascending_nulls_last(source)], "_position")
    wh.reload("staging", table, positioned.drop("_position"))
    return (positioned.groupBy(F.floor(F.col("_position") / page_size).cast("int").alias("page_no"))
            .agg(F.count(F.lit(1)).alias("rows")))


def staging_paged_copy(spark: SparkSession, folder: str, page_size: int = 1000) -> DataFrame:
    """Copy source users to staging page by page; one row per page."""
    from campusflow.sources.tables import read_table
    wh = Warehouse.fresh(spark, "paged-copy")
    return paged_copy(wh, read_table(spark, folder, "users"), "users", page_size)


# Reference SQL (DuckDB): the by-name copy of users, in the target's column order.
COPY_USERS_BY_NAME_SQL = """
SELECT registration_date, email, age, name, user_id, CAST(NULL AS VARCHAR) AS note FROM users
"""


# Reference SQL (DuckDB) over the raw tables: staging equals its sources.
STAGING_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}" for t in SOURCE_TABLES)
STAGING_RECONCILIATION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS source_rows, COUNT(*) AS staging_rows, TRUE AS equal FROM {t}"
    for t in SOURCE_TABLES)
STAGING_PAGED_COPY_SQL = """
SELECT CAST((position - 1) // 1000 AS INTEGER) AS page_no, COUNT(*) AS rows
FROM (SELECT ROW_NUMBER() OVER (ORDER BY user_id NULLS LAST) AS position FROM users)
GROUP BY 1
"""
