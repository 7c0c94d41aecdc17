"""Key-range reads, ordered pages, positions and schema discovery, checked
against brute force on small rows built here."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from campusflow.sources import extract


def _views(spark, n=3000, seed=1):
    # Made-up views: a hot user, ties, NULL keys and repeated rows.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        user = None if i % 50 == 0 else (999999 if i % 3 == 0 else rnd.randint(1, 400))
        rows.append((user, rnd.randint(1, 20), None))
    rows += rows[:100]
    return spark.createDataFrame(rows, "user_id bigint, lesson_id bigint, viewed_at timestamp_ntz").repartition(4)


def test_key_range_predicates_cover_everything():
    preds = extract.key_range_predicates("k", 10, 20, 4)
    assert preds[0].endswith("IS NULL") and len(preds) == 4
    assert extract.key_range_predicates("k", 5, 5, 8) == ["k IS NOT NULL OR k IS NULL"]


def test_key_range_read_reads_each_row_once(spark):
    df = _views(spark)
    expected = sorted(map(tuple, df.collect()), key=str)
    for ranges in (1, 3, 64):
        got = sorted(map(tuple, extract.read_in_key_ranges(df, "user_id", ranges).collect()), key=str)
        assert got == expected


def test_ordered_page(spark):
    df = _views(spark)
    order = sorted((r.user_id for r in df.collect()), key=lambda u: (u is None, u or 0))
    page = extract.ordered_page(df, 250, 2900).collect()
    assert [r.user_id for r in page] == order[2900:3150]
    assert extract.ordered_page(df, 0, 0).count() == 0
    assert extract.ordered_page(df, 0, 0).columns == df.columns
    assert extract.ordered_page(df, 10, 10**6).count() == 0


def test_deep_pages_do_not_gather_the_rows_before_them(spark):
    plan = extract.ordered_page(_views(spark), 10, 3000)._jdf.queryExecution().executedPlan().toString()
    assert "Limit" not in plan and "TakeOrdered" not in plan


def test_pages_walk_a_table_with_ties_exactly_once(spark):
    rows = [(n % 3 if n % 7 else None, n // 2, f"r{n % 5}") for n in range(500)]
    df = spark.createDataFrame(rows, "user_id bigint, b bigint, c string").repartition(5)
    pages = [r for at in range(0, 600, 64) for r in extract.ordered_page(df, 64, at).collect()]
    assert sorted(map(str, map(tuple, pages))) == sorted(map(str, rows))
    assert [r.user_id for r in pages[-72:]] == [None] * 72


def test_key_ranges_scan_their_file_once(spark, data_dir):
    df = extract.source_read_key_ranges(spark, f"{data_dir}/sf0.001", 16)
    assert df._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_positions_are_a_permutation(spark):
    df = _views(spark)
    pos = extract.with_positions(df, [extract.ascending_nulls_last(df)], "p")
    rows = pos.collect()
    assert sorted(r.p for r in rows) == list(range(len(rows)))
    by_pos = [r.user_id for r in sorted(rows, key=lambda r: r.p)]
    assert by_pos == sorted(by_pos, key=lambda u: (u is None, u or 0))


def test_schema_discovery_reads_no_rows(spark):
    df = spark.createDataFrame([], "a bigint, b timestamp_ntz")
    rows = extract.discover_columns(spark, {"t": df}).collect()
    assert [(r.position, r.column_name, r.data_type) for r in rows] == [(1, "a", "bigint"), (2, "b", "timestamp_ntz")]
    assert df.select(F.lit(1)).count() == 0


def test_key_ranges_cover_values_outside_stale_bounds(spark):
    # Made-up keys below and above the bounds the predicates were built for.
    df = spark.createDataFrame([(k,) for k in (-50, 0, 5, 10, 11, 99, None)], "k bigint")
    preds = extract.key_range_predicates("k", 0, 10, 3)
    hits = [sorted((r.k for r in df.where(F.expr(p)).collect()), key=lambda v: (v is None, v or 0)) for p in preds]
    flat = [k for part in hits for k in part]
    assert sorted(flat, key=lambda v: (v is None, v or 0)) == [-50, 0, 5, 10, 11, 99, None]
    assert len(flat) == 7
