"""Command line: run the warehouse jobs against a source snapshot folder.

    python -m campusflow all --sources /data/extract --warehouse /data/wh
    python -m campusflow staging --sources /data/extract --warehouse /data/wh
    python -m campusflow core --warehouse /data/wh [--overwrite] [--validate] [--quarantine]
    python -m campusflow marts --warehouse /data/wh
    python -m campusflow refresh --warehouse /data/wh
    python -m campusflow report course_funnel --sources /data/extract [--out /data/out/course_funnel]

Under spark-submit the cluster's session settings apply; run locally it uses
``local[*]``. Each job prints the row counts it leaves behind.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from campusflow.operators import reports
from campusflow.plans.core import load_core
from campusflow.plans.full_run import run_warehouse
from campusflow.plans.marts import build_marts, refresh_marts
from campusflow.plans.staging import load_staging
from campusflow.plans.warehouse import Warehouse
from campusflow.session import build_session
from campusflow.sources.tables import read_sources


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    return active if active is not None else build_session()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="campusflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["all", "staging", "core", "marts", "refresh", "report"])
    parser.add_argument("report", nargs="?", help="report name, for the report job")
    parser.add_argument("--sources", help="source snapshot folder (one <table>.parquet per table)")
    parser.add_argument("--warehouse", help="warehouse folder (shared storage on a cluster)")
    parser.add_argument("--prefix", default="campus", help="catalog database prefix of the warehouse")
    parser.add_argument("--overwrite", action="store_true", help="replace core tables instead of appending")
    parser.add_argument("--validate", action="store_true", help="check every cast input before loading core")
    parser.add_argument("--quarantine", action="store_true", help="store views the core drops, with the reason")
    parser.add_argument("--out", help="write the report here as Parquet instead of printing it")
    args = parser.parse_args(argv)
    spark = _session()

    if args.job == "report":
        known = {name: fn for name, (fn, _) in reports.REPORTS_WITH_SQL.items()}
        if args.report not in known or not args.sources:
            parser.error(f"report needs --sources and one of: {', '.join(sorted(known))}")
        df = known[args.report](spark, args.sources)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(50, truncate=False)
        return

    if not args.warehouse:
        parser.error("--warehouse is required")
    wh = Warehouse(spark, args.warehouse, prefix=args.prefix)
    mode = "overwrite" if args.overwrite else "append"
    if args.job in ("all", "staging") and not args.sources:
        parser.error("--sources is required")
    if args.job == "all":
        result = run_warehouse(wh, read_sources(spark, args.sources), core_mode=mode)
    elif args.job == "staging":
        result = load_staging(wh, read_sources(spark, args.sources))
    elif args.job == "core":
        result = load_core(wh, mode=mode, validate=args.validate, quarantine=args.quarantine)
    elif args.job == "marts":
        result = build_marts(wh)
    else:
        result = refresh_marts(wh)
    result.show(truncate=False)


if __name__ == "__main__":
    main()
