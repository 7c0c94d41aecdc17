"""The whole warehouse in order: sources to staging, staging to core, core to marts.

Each stage starts only after the previous one completed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.plans.core import load_core
from campusflow.operators.marts import mart_counts_sql
from campusflow.operators.star import core_counts_sql
from campusflow.plans.marts import build_marts
from campusflow.plans.staging import STAGING_LOAD_SQL, load_staging
from campusflow.plans.warehouse import Warehouse
from campusflow.sources.tables import Sources, read_sources


def run_warehouse(wh: Warehouse, sources: Sources, core_mode: str = "append") -> DataFrame:
    """Run all three stages. Returns (layer, table_name, row_count), 13 rows."""
    staging = load_staging(wh, sources)
    staging_rows = staging.collect()
    core = load_core(wh, mode=core_mode)
    core_rows = core.collect()
    marts = build_marts(wh)
    mart_rows = marts.collect()
    rows = ([("staging", r.table_name, r.row_count) for r in staging_rows]
            + [("core", r.table_name, r.row_count) for r in core_rows]
            + [("mart", r.mart_name, r.row_count) for r in mart_rows])
    return wh.spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


def warehouse_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole warehouse on a source snapshot folder into a fresh warehouse."""
    wh = Warehouse.fresh(spark, "end-to-end")
    return run_warehouse(wh, read_sources(spark, folder)).orderBy(
        F.expr("case layer when 'staging' then 0 when 'core' then 1 else 2 end"), "table_name")


# Reference SQL (DuckDB) over the raw tables: the 13 (layer, table, rows) rows.
WAREHOUSE_END_TO_END_SQL = (
    f"SELECT 'staging' AS layer, table_name, row_count FROM ({STAGING_LOAD_SQL})\nUNION ALL\n"
    f"SELECT 'core', table_name, row_count FROM ({core_counts_sql(1)})\nUNION ALL\n"
    f"SELECT 'mart', mart_name, row_count FROM ({mart_counts_sql(1)})")
