"""Staging to core: cast staging into the typed star schema and store it.

The three dimensions load first (concurrently), then the two facts; the view
fact joins the lesson dimension as stored by this run. The default mode
appends, which existing reports rely on, so rerunning on unchanged staging
duplicates core rows (the view fact grows as n(n+1)/2 copies after n runs,
because each run joins an already duplicated lesson dimension). Mode
``"overwrite"`` replaces each core table atomically instead, making reruns
idempotent.

A value that a core cast rejects fails the load of its table; check staging
first with ``campusflow.operators.quality.core_cast_validation``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.operators import star
from campusflow.operators.quality import core_cast_validation
from campusflow.operators.star import core_counts_sql
from campusflow.plans.warehouse import Warehouse
from campusflow.schemas import CORE_TABLES
from campusflow.sources.tables import Sources, read_sources


def staged_sources(wh: Warehouse) -> Sources:
    """The staging layer's five tables."""
    return Sources(loader=lambda name: wh.read("staging", name))


def stored_core(wh: Warehouse) -> star.Core:
    """The core layer's five stored tables."""
    return star.Core(builder=lambda name: wh.read("core", name))


def _write(wh: Warehouse, name: str, df: DataFrame, mode: str) -> None:
    if mode == "append":
        wh.append("core", name, df)
    elif mode == "overwrite":
        wh.replace("core", name, df)
    else:
        raise ValueError(f"mode must be 'append' or 'overwrite', not {mode!r}")


def _run_all(jobs) -> None:
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        for future in [pool.submit(job) for job in jobs]:
            future.result()


class CastValidationError(ValueError):
    """Staging holds values the core casts would reject; nothing was loaded."""


def validate_casts(src: Sources, sample_size: int = 20) -> None:
    """Raise ``CastValidationError`` listing (a few of) the raw values the core
    casts would reject. One aggregation pass over the converted columns."""
    bad = core_cast_validation(src)
    found = bad.limit(sample_size + 1).collect()
    if found:
        listed = "; ".join(f"{r.table_name}.{r.column_name}={r.bad_value!r} ({r.rows} rows)" for r in found[:sample_size])
        if len(found) > sample_size:
            listed += "; and more, which core_cast_validation lists"
        raise CastValidationError(f"core casts would fail: {listed}")


def quarantine_rejected_views(wh: Warehouse, src: Sources, mode: str = "append") -> None:
    """Store the raw views the view fact drops (NULL or unknown lesson) in the
    core table ``rejected_lesson_views``, with the reason."""
    _write(wh, "rejected_lesson_views", star.rejected_lesson_views(src.lesson_views, src.lessons), mode)


def load_core(wh: Warehouse, sources: Sources | None = None, mode: str = "append", validate: bool = False,
              quarantine: bool = False) -> DataFrame:
    """Load core from staging (or from the given sources). Returns (table_name, row_count).

    With ``validate`` every value the casts convert is checked first, and a
    bad value stops the load before anything is written. With ``quarantine``
    the views the fact drops are stored in ``rejected_lesson_views``.
    """
    src = sources if sources is not None else staged_sources(wh)
    if validate:
        validate_casts(src)
    _run_all([
        lambda: _write(wh, "dim_user", star.dim_user(src.users), mode),
        lambda: _write(wh, "dim_course", star.dim_course(src.courses), mode),
        lambda: _write(wh, "dim_lesson", star.dim_lesson(src.lessons), mode),
    ])
    stored_lessons = wh.read("core", "dim_lesson")
    _run_all([
        lambda: _write(wh, "fact_enrollments", star.fact_enrollments(src.enrollments), mode),
        lambda: _write(wh, "fact_lesson_views", star.fact_lesson_views(src.lesson_views, stored_lessons, check_dropped=True), mode),
    ] + ([lambda: quarantine_rejected_views(wh, src, mode)] if quarantine else []))
    return core_counts(wh)


def core_counts(wh: Warehouse) -> DataFrame:
    """One row per core table: table_name and row_count."""
    parts = [wh.read("core", name).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name in CORE_TABLES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def core_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stage a source snapshot into a fresh warehouse and load core once."""
    from campusflow.plans.staging import load_staging
    wh = Warehouse.fresh(spark, "core")
    load_staging(wh, read_sources(spark, folder)).collect()
    return load_core(wh)


def rejected_lesson_views_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the raw views a core load drops, in a fresh warehouse, and
    read the quarantine table back."""
    wh = Warehouse.fresh(spark, "quarantine")
    quarantine_rejected_views(wh, read_sources(spark, folder))
    return wh.read("core", "rejected_lesson_views")


def core_load_runs(spark: SparkSession, folder: str, runs: int = 3, mode: str = "append") -> DataFrame:
    """Load core ``runs`` times in sequence on unchanged staging data.
    Returns (table_name, runs, row_count) after the last run."""
    if runs < 1:
        raise ValueError("runs must be at least 1")
    from campusflow.plans.staging import load_staging
    wh = Warehouse.fresh(spark, "core")
    load_staging(wh, read_sources(spark, folder)).collect()
    counts = None
    for _ in range(runs):
        counts = load_core(wh, mode=mode)
    return counts.select("table_name", F.lit(runs).alias("runs"), "row_count")


def core_load_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Two appending core loads on the same staging data: duplicated core counts."""
    return core_load_runs(spark, folder, runs=2).drop("runs")


def core_load_n_runs(spark: SparkSession, folder: str, runs: int = 3) -> DataFrame:
    """Core table counts after ``runs`` appending loads."""
    return core_load_runs(spark, folder, runs=runs)


def core_load_overwrite(spark: SparkSession, folder: str, runs: int = 2) -> DataFrame:
    """Idempotent core load, run ``runs`` times: counts equal a single load."""
    return core_load_runs(spark, folder, runs=runs, mode="overwrite").drop("runs")


# Reference SQL (DuckDB) over the raw tables: core row counts after the loads.
CORE_LOAD_SQL = core_counts_sql(loads=1)
CORE_LOAD_RERUN_SQL = core_counts_sql(loads=2)
CORE_LOAD_N_RUNS_SQL = core_counts_sql(loads=3, with_runs=True)
CORE_LOAD_OVERWRITE_SQL = core_counts_sql(loads=1)
