"""Stream sources and restart-safe sinks.

Sources: arriving rows land as Parquet files in a landing folder; the stream
picks them up in arrival order, ``max_files_per_trigger`` files per
micro-batch. No watermark is set anywhere in this package: late rows (hours or
days older than rows already seen) are never dropped.

Sinks:

- append streams (ingest) use Spark's file sink, which records
  each committed micro-batch in its ``_spark_metadata`` log; together with the
  checkpoint this gives exactly-once output across stops and restarts.
- deduplication and continuously updated reports store what they know in Parquet
  tables of their own (``BatchTables``): a micro-batch is compared or merged with what
  earlier ones stored in ordinary joins and groupings, so the cost follows the number of
  rows and not the number of shuffle partitions, and nothing is held in memory. A batch
  counts once it stands in a small commit table. One that failed half-way is never
  read, and a replayed batch writes its own folders anew, or nothing if it was committed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from campusflow.schemas import SOURCE_DDL


def landing_stream(spark: SparkSession, landing: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of source ``table`` arriving as Parquet files in ``landing``."""
    reader = spark.readStream.schema(SOURCE_DDL[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def run(writer: DataStreamWriter, processing_time: str | None = None) -> StreamingQuery:
    """Start a stream. By default it processes everything that has landed and
    stops (``availableNow``), which suits scheduled incremental runs; with
    ``processing_time`` (e.g. ``"1 minute"``) it keeps running."""
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def append_to_files(stream: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Exactly-once append of a stream's rows to a Parquet folder."""
    return (stream.writeStream.format("parquet").outputMode("append")
            .option("path", path).option("checkpointLocation", checkpoint))


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """The committed rows of a file-sink folder (its metadata log decides)."""
    return spark.read.parquet(path)


class BatchTables:
    """Tables under ``path`` that a stream writes, one folder for each micro-batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def committed(self) -> list[int]:
        """The numbers of the committed micro-batches, ascending."""
        try:
            rows = self.spark.read.schema("batch_id long").parquet(f"{self.path}/commits").distinct().collect()
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            return []
        return sorted(row.batch_id for row in rows)

    def read(self, table: str, schema: str, batches: list[int] | None = None) -> DataFrame:
        """The rows that the given micro-batches (default: all committed ones) wrote to a table."""
        batches = self.committed() if batches is None else batches
        if not batches:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.path}/{table}/batch_id={n}" for n in batches))

    def latest(self, table: str, schema: str) -> DataFrame:
        """The rows of the newest committed micro-batch (none before the first)."""
        return self.read(table, schema, self.committed()[-1:])

    def write(self, table: str, batch: int, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/{table}/batch_id={batch}")

    def writer(self, stream: DataFrame, checkpoint: str, store: Callable[[DataFrame, int], None]) -> DataStreamWriter:
        """Call ``store(rows, number)`` for every micro-batch that isn't committed yet, then commit it."""
        def each(rows: DataFrame, number: int) -> None:
            if number in self.committed():
                return
            store(rows, number)
            self.spark.range(number, number + 1, 1, 1).toDF("batch_id").write.mode("append").parquet(f"{self.path}/commits")

        return stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)


def not_seen(rows: DataFrame, seen: DataFrame) -> DataFrame:
    """The distinct ``rows`` that ``seen`` doesn't hold; NULLs are equal to NULLs.

    One grouping by all columns, so frequent values of one column are spread.
    """
    both = seen.withColumn("_seen", F.lit(True)).unionByName(rows.withColumn("_seen", F.lit(False)))
    return both.groupBy(*rows.columns).agg(F.max("_seen").alias("_seen")).where(~F.col("_seen")).drop("_seen")


def append_distinct(stream: DataFrame, path: str, checkpoint: str, schema: str) -> DataStreamWriter:
    """Append each distinct row of a stream once, however late a repeat arrives."""
    tables = BatchTables(stream.sparkSession, path)
    return tables.writer(stream, checkpoint, lambda rows, number: tables.write(
        "rows", number, not_seen(rows, tables.read("rows", schema))))


def read_distinct(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows that ``append_distinct`` has committed."""
    return BatchTables(spark, path).read("rows", schema)
