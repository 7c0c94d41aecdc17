"""Streams into the core facts: stops, replays and later rewrites of the fact."""

from __future__ import annotations

import pytest

from campusflow.operators import star
from campusflow.plans.core import load_core
from campusflow.plans.marts import build_marts, mart_totals, refresh_marts
from campusflow.plans.warehouse import Warehouse
from campusflow.session import new_work_dir
from campusflow.sources.tables import Sources
from campusflow.streaming.warehouse import stream_enrollments, stream_lesson_views
from tests.conftest import normalized
from tests.golden import DDL, ENROLLMENTS, LESSON_VIEWS, golden_sources


def land(spark, folder, rows, table):
    spark.createDataFrame(rows, DDL[table]).coalesce(1).write.mode("append").parquet(folder)


def loaded(spark, src):
    """A warehouse whose core lacks all but the first three enrollments and views."""
    wh = Warehouse.fresh(spark, "stream-test")
    early = Sources(users=src.users, courses=src.courses, lessons=src.lessons,
                    enrollments=spark.createDataFrame(ENROLLMENTS[:3], DDL["enrollments"]),
                    lesson_views=spark.createDataFrame(LESSON_VIEWS[:3], DDL["lesson_views"]))
    load_core(wh, early)
    build_marts(wh)
    return wh


def rows(df):
    return normalized(df.collect())


def test_marts_after_streams_equal_a_full_build(spark):
    src = golden_sources(spark)
    wh, base = loaded(spark, src), new_work_dir(spark, "stream-test")
    for part in (slice(3, 6), slice(6, None)):  # the second run goes on from the first one's checkpoint
        land(spark, f"{base}/e", ENROLLMENTS[part], "enrollments")
        land(spark, f"{base}/v", LESSON_VIEWS[part], "lesson_views")
        stream_enrollments(wh, f"{base}/e", f"{base}/ce")
        stream_lesson_views(wh, f"{base}/v", f"{base}/cv", max_files_per_trigger=1)
    core = star.build_core(src)
    assert rows(wh.read("core", "fact_enrollments")) == rows(core.fact_enrollments)
    assert rows(wh.read("core", "fact_lesson_views")) == rows(core.fact_lesson_views)
    refresh_marts(wh)
    full = Warehouse.fresh(spark, "full")
    load_core(full, src)
    build_marts(full)
    assert rows(mart_totals(wh, "now")) == rows(mart_totals(full, "now"))
    for mart in ("lesson_popularity_summary", "inactive_users_summary", "course_completion_rate"):
        assert rows(wh.read("mart", mart)) == rows(full.read("mart", mart))


def test_stops_between_write_and_commit_lose_and_double_nothing(spark, monkeypatch):
    src = golden_sources(spark)
    wh, base = loaded(spark, src), new_work_dir(spark, "stream-test")
    land(spark, f"{base}/e", ENROLLMENTS[3:], "enrollments")
    append = Warehouse.append_batch
    add = Warehouse._add_batch

    def stop_before_commit(self, layer, physical, stream, batch, rows):
        rows.write.parquet(f"{self.location}/{layer}/{physical}_batches/stopped")
        raise RuntimeError("stopped before the batch was committed")

    def stop_after_commit(self, *args):
        append(self, *args)
        raise RuntimeError("stopped before the stream noted the batch")

    monkeypatch.setattr(Warehouse, "_add_batch", stop_before_commit)
    with pytest.raises(Exception, match="stopped before the batch"):
        stream_enrollments(wh, f"{base}/e", f"{base}/ce")
    assert wh.row_count("core", "fact_enrollments") == 3
    monkeypatch.setattr(Warehouse, "_add_batch", add)
    monkeypatch.setattr(Warehouse, "append_batch", stop_after_commit)
    with pytest.raises(Exception, match="stopped before the stream"):
        stream_enrollments(wh, f"{base}/e", f"{base}/ce")
    assert wh.row_count("core", "fact_enrollments") == len(ENROLLMENTS)
    monkeypatch.setattr(Warehouse, "append_batch", append)
    stream_enrollments(wh, f"{base}/e", f"{base}/ce")
    assert rows(wh.read("core", "fact_enrollments")) == rows(star.fact_enrollments(src.enrollments))


def test_a_rewritten_fact_remembers_its_batches(spark):
    wh = Warehouse.fresh(spark, "stream-test")
    wh.replace("core", "t", spark.range(3))
    assert wh.append_batch("core", "t", spark.range(10, 12), "s", 0)
    assert wh.append_batch("core", "t", spark.range(20, 21), "s", 1)
    wh.replace("core", "t", wh.read("core", "t").where("id <> 10"))
    assert not wh.append_batch("core", "t", spark.range(20, 21), "s", 1)
    assert wh.append_batch("core", "t", spark.range(30, 31), "s", 2)
    wh.append("core", "t", spark.range(40, 41))
    assert sorted(r.id for r in wh.read("core", "t").collect()) == [0, 1, 2, 11, 20, 30, 40]
    assert wh.forget("core", "t") == []
    with pytest.raises(ValueError, match="not a name"):
        wh.append_batch("core", "t", spark.range(1), "a/b", 0)
