"""Streams into the core facts that the marts read.

Arriving enrollments and lesson views are conformed as in a core load and appended to
``fact_enrollments`` and ``fact_lesson_views``, next to the rows that batch loads wrote.
Every micro-batch is appended exactly once, also when a stream stops between writing and
committing and replays the batch (see ``Warehouse.append_batch``). No watermark is set:
late rows are never dropped. Marts show the new rows after ``refresh_marts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from campusflow.operators import star
from campusflow.plans.warehouse import Warehouse
from campusflow.streaming.io import landing_stream, run
from campusflow.streaming.jobs import conformed_views


def stream_into(wh: Warehouse, table: str, rows: DataFrame, checkpoint: str, name: str,
                processing_time: str | None = None) -> StreamingQuery:
    """Append a stream of core rows to a core table.

    ``name`` and ``checkpoint`` belong together: a stream that begins anew with an empty
    checkpoint needs a new name, because its batches are numbered from 0 again.
    """
    def append(batch: DataFrame, number: int) -> None:
        wh.append_batch("core", table, batch, name, number)

    return run(rows.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint), processing_time)


def stream_enrollments(wh: Warehouse, landing: str, checkpoint: str, name: str = "enrollments",
                       max_files_per_trigger: int | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Append the enrollments that land in a folder to the enrollment fact."""
    arriving = landing_stream(wh.spark, landing, "enrollments", max_files_per_trigger)
    return stream_into(wh, "fact_enrollments", star.fact_enrollments(arriving), checkpoint, name, processing_time)


def stream_lesson_views(wh: Warehouse, landing: str, checkpoint: str, name: str = "lesson_views",
                        max_files_per_trigger: int | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Append the lesson views that land in a folder to the view fact, with the course of each lesson as stored now."""
    arriving = conformed_views(wh.spark, landing, wh.read("core", "dim_lesson"), max_files_per_trigger)
    return stream_into(wh, "fact_lesson_views", arriving, checkpoint, name, processing_time)
