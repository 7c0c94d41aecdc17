"""Relational databases over JDBC: the operational source and external targets.

Reads are split into key ranges so each task runs its own range query, and
every row (NULL keys included) is read exactly once. Writes insert by column
name in batches; with ``commit_each_batch`` every batch of at most
``batch_size`` rows commits on its own (the connection autocommits each
batch), so a failed load leaves whole batches behind, never half of one.
Timestamps are read as wall-clock ``timestamp_ntz`` values.

The JDBC driver jar of the database must be on the Spark classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campusflow.sources.extract import key_range_predicates


def _options(properties: dict | None) -> dict:
    opts = {"preferTimestampNTZ": "true", "fetchsize": "10000"}
    opts.update(properties or {})
    return opts


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Read a whole table in one query (small tables)."""
    return spark.read.jdbc(url, table, properties=_options(properties))


def read_in_ranges(spark: SparkSession, url: str, table: str, column: str, ranges: int = 64,
                   properties: dict | None = None) -> DataFrame:
    """Read a table as ``ranges`` parallel range queries over an integer column.

    The bounds come from one MIN/MAX query; the first range also takes the
    NULL keys, and values outside the bounds fall into the end ranges.
    """
    opts = _options(properties)
    bounds = spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b",
                             properties=opts).first()
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, table, properties=opts)
    predicates = key_range_predicates(column, int(bounds[0]), int(bounds[1]), ranges)
    return spark.read.jdbc(url, table, predicates=predicates, properties=opts)


def write_batched(df: DataFrame, url: str, table: str, batch_size: int = 1000, commit_each_batch: bool = True,
                  mode: str = "append", properties: dict | None = None) -> None:
    """Insert ``df`` into ``table`` by column name, ``batch_size`` rows per round trip.

    With ``commit_each_batch`` the writer uses no transaction, so each batch
    commits as it is sent; otherwise each task commits once at its end.
    """
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)).mode(mode))
    if commit_each_batch:
        writer = writer.option("isolationLevel", "NONE")
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def reload_table(df: DataFrame, url: str, table: str, batch_size: int = 1000,
                 properties: dict | None = None) -> None:
    """Empty ``table`` keeping its definition (TRUNCATE), then insert ``df`` by name."""
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)).option("truncate", "true").mode("overwrite"))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def round_trip(spark: SparkSession, df: DataFrame, url: str, table: str, key: str, ranges: int = 16,
               properties: dict | None = None) -> DataFrame:
    """Write ``df`` to an empty database table in committed batches, then read
    it back in parallel key ranges."""
    write_batched(df, url, table, properties=properties)
    return read_in_ranges(spark, url, table, key, ranges, properties)
