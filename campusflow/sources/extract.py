"""Extraction helpers: schema discovery, key-range reads, ordered pages and
global row positions.

- ``discover_columns``: a table's columns and types without reading rows
  (Parquet footers, or a zero-row query for JDBC).
- ``read_in_key_ranges``: one scan dealt into disjoint key ranges;
  ``key_range_predicates``: the same split as predicates, for databases. Either
  way every row is read exactly once.
- ``ordered_page``: one page of a table in a total order, NULLs last.
- ``with_positions``: 0-based global positions in a sort order, computed
  without collecting rows: one distributed sort, a per-partition count (one
  number per partition reaches the driver), and a broadcast of the offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.schemas import SOURCE_TABLES
from campusflow.session import checkpoint_root
from campusflow.sources.tables import read_table


def discover_columns(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, position, column_name, data_type) for each table's stored schema.

    Only schemas are consulted; no data rows are read.
    """
    rows = [(name, i + 1, f.name, f.dataType.simpleString())
            for name, df in tables.items() for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def source_schema_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Columns and types of the five source tables of a snapshot folder."""
    return discover_columns(spark, {name: read_table(spark, folder, name) for name in SOURCE_TABLES})


def key_range_predicates(column: str, lower: int, upper: int, ranges: int) -> list[str]:
    """SQL predicates that split ``column`` into disjoint ranges covering every
    value, the first range also taking NULLs. Values below ``lower`` fall in the
    first range and values above ``upper`` in the last, so stale bounds lose nothing."""
    ranges = max(1, min(ranges, upper - lower + 1))
    step = (upper - lower + 1) / ranges
    bounds = [lower + round(i * step) for i in range(1, ranges)]
    if not bounds:
        return [f"{column} IS NOT NULL OR {column} IS NULL"]
    preds = [f"{column} < {bounds[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {a} AND {column} < {b}" for a, b in zip(bounds, bounds[1:])]
    preds.append(f"{column} >= {bounds[-1]}")
    return preds


def read_in_key_ranges(source: DataFrame, column: str, ranges: int = 64) -> DataFrame:
    """Read ``source`` once and deal its rows into disjoint ranges of a column.

    Each partition of the result holds one key range, the first one also the
    NULLs. Files are scanned once whatever the number of ranges; databases, where
    a range is a cheap indexed query, are read range by range with
    ``campusflow.sources.jdbc.read_in_ranges``.
    """
    return source.repartitionByRange(ranges, F.col(f"`{column}`").asc_nulls_first())


def source_read_key_ranges(spark: SparkSession, folder: str, ranges: int = 64) -> DataFrame:
    """The lesson_views source read in ``ranges`` key ranges of user_id."""
    return read_in_key_ranges(read_table(spark, folder, "lesson_views"), "user_id", ranges)


def ascending_nulls_last(df: DataFrame, column: str | None = None) -> Column:
    return F.col(f"`{column or df.columns[0]}`").asc_nulls_last()


def ordered_page(df: DataFrame, limit: int = 1000, offset: int = 0, column: str | None = None) -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` of ``df`` sorted by ``column`` (default:
    the first column) ascending, NULLs last.

    Ties are broken by all other columns, so successive pages meet every row
    exactly once. The page is cut out by global position, so no task holds more
    than its share of the sorted rows, however deep the page lies. To walk a whole
    large table, number its rows once with ``with_positions`` instead of sorting
    it again for each page.
    """
    if limit < 0 or offset < 0:
        raise ValueError("limit and offset must be non-negative")
    first = column or df.columns[0]
    order = [ascending_nulls_last(df, c) for c in [first, *(c for c in df.columns if c != first)]]
    at = F.col("_position")
    return with_positions(df, order, "_position").where((at >= offset) & (at < offset + limit)).orderBy(at).drop("_position")


def ordered_page_at(spark: SparkSession, folder: str, limit: int = 1000, offset: int = 0) -> DataFrame:
    """One page of lesson_views in user_id order, NULLs last."""
    return ordered_page(read_table(spark, folder, "lesson_views"), limit, offset)


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add the 0-based global position of each row in ``order``.

    The sorted rows are checkpointed to the shared checkpoint folder so that
    partition contents are fixed; then only per-partition row counts reach the
    driver (one number per partition) and their running offsets are broadcast.
    Ties in ``order`` are broken by the sort's own placement.
    """
    checkpoint_root(df.sparkSession)
    # A unique tie-breaker after the sort keys lets the range partitioner split
    # a value held by very many rows (a hot key, or NULLs) across tasks.
    tagged = (df.withColumn("_tie", F.monotonically_increasing_id())
              .orderBy(*order, F.col("_tie"))
              .drop("_tie")
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = sorted((r["_part"], r["n"]) for r in tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], 0
    for part, n in counts:
        offsets.append((part, running))
        running += n
    spark = df.sparkSession
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part int, _offset long")
    return (tagged.join(F.broadcast(offset_df), "_part")
            .withColumn(name, F.col("_offset") + F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33))
            .drop("_part", "_mono", "_offset"))


# Reference SQL (DuckDB): the stored columns of the five source tables.
SOURCE_SCHEMA_DISCOVERY_SQL = """
SELECT table_name, CAST(position AS INTEGER) AS position, column_name, data_type FROM (VALUES
  ('users', 1, 'user_id', 'bigint'), ('users', 2, 'name', 'string'), ('users', 3, 'age', 'string'),
  ('users', 4, 'email', 'string'), ('users', 5, 'registration_date', 'string'),
  ('courses', 1, 'course_id', 'bigint'), ('courses', 2, 'title', 'string'), ('courses', 3, 'category', 'string'),
  ('lessons', 1, 'lesson_id', 'bigint'), ('lessons', 2, 'course_id', 'bigint'), ('lessons', 3, 'title', 'string'),
  ('lessons', 4, 'duration_min', 'int'),
  ('enrollments', 1, 'enrollment_id', 'bigint'), ('enrollments', 2, 'user_id', 'bigint'),
  ('enrollments', 3, 'course_id', 'bigint'), ('enrollments', 4, 'enrolled_at', 'timestamp_ntz'),
  ('lesson_views', 1, 'user_id', 'bigint'), ('lesson_views', 2, 'lesson_id', 'bigint'),
  ('lesson_views', 3, 'viewed_at', 'timestamp_ntz')
) AS t(table_name, position, column_name, data_type)
"""

# Reference SQL (DuckDB): a key-range read returns the table's rows unchanged.
SOURCE_READ_KEY_RANGES_SQL = "SELECT user_id, lesson_id, viewed_at FROM lesson_views"
