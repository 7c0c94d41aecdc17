"""Data-quality checks on the raw source tables.

- ``source_quality_report``: NULL counts, exact repeats, repeated keys and
  dangling references for all five tables, zeros included.
- ``core_cast_validation``: raw values the core casts would reject, so a core
  load can be checked before it runs instead of failing midway.
- ``catalog_orphans``: lessons of missing courses, courses without lessons.
- ``duplicate_enrollments``: user-course pairs enrolled more than once.

All checks are aggregations or anti-joins that Spark distributes; every
result is small (one row per check or per distinct offending value).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from campusflow.functions.casts import int32_is_valid, iso_date_is_valid
from campusflow.sources.tables import Sources, read_sources, read_table

# Dangling references checked per table: (check name, column, referenced table, referenced column).
REFERENCES = {
    "lessons": [("unknown_course", "course_id", "courses", "course_id")],
    "enrollments": [("unknown_user", "user_id", "users", "user_id"),
                    ("unknown_course", "course_id", "courses", "course_id")],
    "lesson_views": [("unknown_user", "user_id", "users", "user_id"),
                     ("unknown_lesson", "lesson_id", "lessons", "lesson_id")],
}


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _as_check_rows(table: str, values: DataFrame) -> DataFrame:
    """Turn a one-row frame of named counts into (table_name, check_name, value) rows."""
    cols = values.columns
    stacked = values.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("check_name"), F.col(f"`{c}`").cast(LongType()).alias("value")) for c in cols
    ])).alias("kv"))
    return stacked.select(F.lit(table).alias("table_name"), "kv.check_name", "kv.value")


def table_quality(name: str, df: DataFrame, sources: Sources) -> DataFrame:
    """All checks of one source table."""
    key = df.columns[0]
    basic = df.agg(F.count(F.lit(1)).alias("rows"),
                   *[F.count(F.when(F.col(f"`{c}`").isNull(), 1)).alias(f"null_{c}") for c in df.columns])
    distinct_rows = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("n"))
    repeats = distinct_rows.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("duplicate_rows"))
    repeated_keys = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
                     .agg(F.count(F.when(F.col("n") > 1, 1)).alias("repeated_keys")))
    parts = [_as_check_rows(name, basic), _as_check_rows(name, repeats), _as_check_rows(name, repeated_keys)]
    for check, col, ref_table, ref_col in REFERENCES.get(name, []):
        known = sources.table(ref_table).select(F.col(ref_col).alias(col)).where(F.col(col).isNotNull()).distinct()
        # Rows are counted per id before the anti-join, so a heavy id is one row.
        per_id = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
        dangling = (per_id.join(known, col, "left_anti")
                    .agg(F.coalesce(F.sum("n"), F.lit(0)).alias(check)))
        parts.append(_as_check_rows(name, dangling))
    return _union(parts)


def source_quality_report(sources: Sources) -> DataFrame:
    """Quality counts for every source table: (table_name, check_name, value)."""
    return _union([table_quality(name, df, sources) for name, df in sources.items()])


def source_quality_report_at(spark: SparkSession, folder: str) -> DataFrame:
    return source_quality_report(read_sources(spark, folder))


# Columns the core load converts to 32-bit integers, per source table.
INTEGER_COLUMNS = {
    "users": ["user_id", "age"],
    "courses": ["course_id"],
    "lessons": ["lesson_id", "course_id"],
    "enrollments": ["user_id", "course_id"],
    "lesson_views": ["user_id", "lesson_id"],
}
DATE_TEXT_COLUMNS = {"users": ["registration_date"]}


def core_cast_validation(sources: Sources) -> DataFrame:
    """Distinct raw values that the core casts reject, with their row counts.

    An empty result means a core load over these tables casts every value.
    """
    parts = []
    for table, df in sources.items():
        types = {f.name: f.dataType for f in df.schema.fields}
        checks = [(c, int32_is_valid(c, types[c])) for c in INTEGER_COLUMNS.get(table, [])]
        checks += [(c, iso_date_is_valid(c)) for c in DATE_TEXT_COLUMNS.get(table, [])]
        for col, valid in checks:
            parts.append(df.where(F.col(col).isNotNull() & ~F.coalesce(valid, F.lit(False)))
                         .groupBy(F.col(col).cast("string").alias("bad_value")).agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                                 "bad_value", "rows"))
    return _union(parts)


def core_cast_validation_at(spark: SparkSession, folder: str) -> DataFrame:
    return core_cast_validation(read_sources(spark, folder))


def catalog_orphans(courses: DataFrame, lessons: DataFrame) -> DataFrame:
    """Lessons whose course is NULL or missing (one row per lesson row), and
    courses that no lesson names (one row per course id)."""
    known_courses = courses.select("course_id").where(F.col("course_id").isNotNull()).distinct()
    lesson_courses = lessons.select("course_id").where(F.col("course_id").isNotNull()).distinct()
    orphan_lessons = (lessons.join(known_courses, "course_id", "left_anti")
                      .select(F.lit("lesson_without_course").alias("kind"),
                              F.col("lesson_id").cast("long").alias("lesson_id"),
                              F.col("course_id").cast("long").alias("course_id")))
    empty_courses = (known_courses.join(lesson_courses, "course_id", "left_anti")
                     .select(F.lit("course_without_lessons").alias("kind"),
                             F.lit(None).cast("long").alias("lesson_id"),
                             F.col("course_id").cast("long").alias("course_id")))
    return orphan_lessons.unionByName(empty_courses)


def catalog_orphans_at(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_orphans(read_table(spark, folder, "courses"), read_table(spark, folder, "lessons"))


def duplicate_enrollments(enrollments: DataFrame) -> DataFrame:
    """Raw (user, course) pairs with more than one enrollment row."""
    return (enrollments.where(F.col("user_id").isNotNull() & F.col("course_id").isNotNull())
            .groupBy("user_id", "course_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("enrollment_id").alias("distinct_ids"),
                 F.min("enrolled_at").alias("first_enrolled"), F.max("enrolled_at").alias("last_enrolled"))
            .where(F.col("rows") > 1))


def duplicate_enrollments_at(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_enrollments(read_table(spark, folder, "enrollments"))


# Reference SQL (DuckDB) over the raw tables.
CATALOG_ORPHANS_SQL = """
SELECT 'lesson_without_course' AS kind, l.lesson_id, l.course_id FROM lessons l
WHERE l.course_id IS NULL OR NOT EXISTS (SELECT 1 FROM courses c WHERE c.course_id = l.course_id)
UNION ALL
SELECT DISTINCT 'course_without_lessons', NULL, c.course_id FROM courses c
WHERE c.course_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lessons l WHERE l.course_id = c.course_id)
"""

DUPLICATE_ENROLLMENTS_SQL = """
SELECT user_id, course_id, COUNT(*) AS rows, COUNT(DISTINCT enrollment_id) AS distinct_ids,
       MIN(enrolled_at) AS first_enrolled, MAX(enrolled_at) AS last_enrolled
FROM enrollments WHERE user_id IS NOT NULL AND course_id IS NOT NULL
GROUP BY user_id, course_id HAVING COUNT(*) > 1
"""

def _cast_validation_sql() -> str:
    """Reference SQL of the cast validation, built from the columns the core load converts."""
    parts = []
    for table, cols in INTEGER_COLUMNS.items():
        for c in cols:
            if (table, c) == ("users", "age"):
                bad = "NOT regexp_full_match(TRIM(age), '[+-]?[0-9]+') OR TRY_CAST(TRIM(age) AS INTEGER) IS NULL"
            else:
                bad = f"{c} NOT BETWEEN -2147483648 AND 2147483647"
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS bad_value, "
                         f"COUNT(*) AS rows FROM {table} WHERE {c} IS NOT NULL AND ({bad}) GROUP BY {c}")
    parts.append("SELECT 'users', 'registration_date', registration_date, COUNT(*) FROM users "
                 "WHERE registration_date IS NOT NULL AND (NOT regexp_full_match(registration_date, "
                 "'[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)?') "
                 "OR TRY_CAST(LEFT(registration_date, 10) AS DATE) IS NULL) GROUP BY registration_date")
    return "\nUNION ALL\n".join(parts)


CORE_CAST_VALIDATION_SQL = _cast_validation_sql()


def _quality_sql() -> str:
    """Reference SQL of the quality report, built from the table layout."""
    columns = {
        "users": ["user_id", "name", "age", "email", "registration_date"],
        "courses": ["course_id", "title", "category"],
        "lessons": ["lesson_id", "course_id", "title", "duration_min"],
        "enrollments": ["enrollment_id", "user_id", "course_id", "enrolled_at"],
        "lesson_views": ["user_id", "lesson_id", "viewed_at"],
    }
    parts = []
    for table, cols in columns.items():
        parts.append(f"SELECT '{table}' AS table_name, 'rows' AS check_name, COUNT(*) AS value FROM {table}")
        for c in cols:
            parts.append(f"SELECT '{table}', 'null_{c}', COUNT(*) FROM {table} WHERE {c} IS NULL")
        parts.append(f"SELECT '{table}', 'duplicate_rows', (SELECT COUNT(*) FROM {table}) - "
                     f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table}))")
        parts.append(f"SELECT '{table}', 'repeated_keys', COUNT(*) FROM (SELECT {cols[0]} FROM {table} "
                     f"WHERE {cols[0]} IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)")
        for check, col, ref_table, ref_col in REFERENCES.get(table, []):
            parts.append(f"SELECT '{table}', '{check}', COUNT(*) FROM {table} t WHERE t.{col} IS NOT NULL AND "
                         f"NOT EXISTS (SELECT 1 FROM {ref_table} r WHERE r.{ref_col} = t.{col})")
    return "\nUNION ALL\n".join(parts)


SOURCE_QUALITY_REPORT_SQL = _quality_sql()
