"""Handing marts over to other databases as text files.

Each mart becomes JSON Lines: UTF-8 text, one object with column names per row. JSON
keeps NULL and empty text apart and escapes quotes and line breaks, so every line is one
row and large files can be read in parallel. Most analytics databases load the format.

An export first writes all marts to a new folder, reads the files back and compares
them with the stored marts row by row. Only then does it add its folder to the target's
list of exports, in one small file; readers take the newest entry. A failed export is
never listed, and the previous one stays in place.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from campusflow.operators.marts import MART_TOTAL_COLUMN, mart_sql
from campusflow.plans.marts import MARTS, build_marts, warehouse_with_core
from campusflow.plans.staging import reconcile
from campusflow.plans.warehouse import Warehouse
from campusflow.schemas import MART_DDL
from campusflow.session import new_work_dir

FORMAT = {"ignoreNullFields": "false", "encoding": "UTF-8", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
LIST_DDL = "number bigint, folder string"


class ExportError(RuntimeError):
    """Written files do not hold exactly the rows of their mart."""


def exports(spark: SparkSession, target: str) -> DataFrame:
    """(number, folder) of the finished exports below a target."""
    try:
        return spark.read.schema(LIST_DDL).json(f"{target}/exports")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LIST_DDL)


def read_export(spark: SparkSession, target: str, mart: str) -> DataFrame:
    """A mart as the newest finished export below ``target`` holds it."""
    newest = exports(spark, target).orderBy(F.desc("number")).first()
    if newest is None:
        raise ExportError(f"no finished export below {target}")
    return read_files(spark, f"{target}/{newest.folder}", mart)


def read_files(spark: SparkSession, folder: str, mart: str) -> DataFrame:
    return spark.read.schema(MART_DDL[mart]).options(mode="FAILFAST", **FORMAT).json(f"{folder}/{mart}")


def export_marts(wh: Warehouse, target: str, marts=MARTS) -> str:
    """Export marts below ``target`` and make this the current export. Returns its folder."""
    spark, folder = wh.spark, f"export-{uuid.uuid4().hex[:12]}"
    for mart in marts:
        stored = wh.read("mart", mart)
        stored.write.options(**FORMAT).json(f"{target}/{folder}/{mart}")
        if not reconcile(stored, read_files(spark, f"{target}/{folder}", mart), mart).first()["equal"]:
            raise ExportError(f"{mart}: the written files differ from the mart")
    last = exports(spark, target).agg(F.max("number")).first()[0] or 0
    spark.createDataFrame([(last + 1, folder)], LIST_DDL).coalesce(1).write.mode("append").json(f"{target}/exports")
    return folder


def summary(mart: str, rows: DataFrame) -> DataFrame:
    """(mart_name, row_count, null_values, text_length, total) of a mart's rows."""
    def total(values) -> F.Column:
        return F.coalesce(F.sum(values), F.lit(0)).cast("bigint")

    nulls = sum((F.col(c).isNull().cast("int") for c in rows.columns), F.lit(0))
    length = sum((F.coalesce(F.length(f.name), F.lit(0)) for f in rows.schema if isinstance(f.dataType, StringType)), F.lit(0))
    return rows.agg(F.count(F.lit(1)).alias("row_count"), total(nulls).alias("null_values"), total(length).alias("text_length"),
                    total(MART_TOTAL_COLUMN[mart]).alias("total")).select(F.lit(mart).alias("mart_name"), "*")


def export_summary(spark: SparkSession, target: str, marts=MARTS) -> DataFrame:
    """What the files of the current export hold, one row per mart."""
    first, *others = (summary(mart, read_export(spark, target, mart)) for mart in marts)
    for other in others:
        first = first.unionByName(other)
    return first


def marts_export(spark: SparkSession, folder: str) -> DataFrame:
    """Build the marts of a source snapshot, export them, and sum up the files."""
    wh = warehouse_with_core(spark, folder)
    build_marts(wh)
    target = new_work_dir(spark, "export")
    export_marts(wh, target)
    return export_summary(spark, target)


def _summary_sql(mart: str) -> str:
    fields = [column.strip().split(" ") for column in MART_DDL[mart].replace("(23,2)", "").split(",")]
    nulls = " + ".join(f"CAST({name} IS NULL AS INTEGER)" for name, _ in fields)
    length = " + ".join(f"COALESCE(LENGTH({name}), 0)" for name, type in fields if type == "string")
    return (f"SELECT '{mart}' AS mart_name, COUNT(*) AS row_count, COALESCE(SUM({nulls}), 0)::BIGINT AS null_values, "
            f"COALESCE(SUM({length}), 0)::BIGINT AS text_length, COALESCE(SUM({MART_TOTAL_COLUMN[mart]}), 0)::BIGINT AS total "
            f"FROM ({mart_sql(mart)})")


# Reference SQL (DuckDB) over the raw tables.
MARTS_EXPORT_SQL = "\nUNION ALL\n".join(map(_summary_sql, MARTS))
