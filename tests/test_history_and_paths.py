"""Learning paths, catalog history, study sessions and merged accounts, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction
from itertools import combinations

from campusflow.operators.paths import learning_paths
from campusflow.plans import merge_accounts as merging
from campusflow.plans.catalog_history import credited_views, take_over
from campusflow.plans.core import load_core
from campusflow.plans.marts import build_marts
from campusflow.plans.warehouse import Warehouse
from campusflow.session import new_work_dir
from campusflow.sources.tables import Sources
from campusflow.streaming import jobs
from tests.conftest import normalized
from tests.golden import DDL, golden_sources, ts


def plain_paths(rows, share):
    first = {}
    for user, course, at in rows:
        if None not in (user, course, at):
            first[user, course] = min(at, first.get((user, course), at))
    users = {user for user, _ in first}
    followers = {}
    for user in users:
        own = sorted((at, course) for (u, course), at in first.items() if u == user)
        for size in range(2, len(own) + 1):
            for path in combinations(own, size):
                if all(a[0] < b[0] for a, b in zip(path, path[1:])):
                    followers.setdefault(">".join(str(c) for _, c in path), set()).add(user)
    return sorted((path, path.count(">") + 1, len(found)) for path, found in followers.items()
                  if len(found) >= 2 and len(found) >= share * len(users))


def test_learning_paths_equal_plain_counting(spark):
    rng = random.Random(6)
    start = dt.datetime(2025, 1, 1)
    rows = [(rng.choice([*range(60), None]), rng.choice([1, 2, 3, 4, 5, 6, None]), rng.choice([start + dt.timedelta(days=rng.randint(0, 9)), None]))
            for _ in range(300)]
    table = spark.createDataFrame(rows, "user_id bigint, course_id bigint, enrolled_at timestamp_ntz")
    for share in (Fraction(1, 500), Fraction(1, 10), Fraction(1, 3)):
        assert sorted(map(tuple, learning_paths(table, share).collect())) == plain_paths(rows, share)
    assert learning_paths(table.limit(0)).count() == 0


def day(text):
    return dt.date.fromisoformat(text)


def test_catalog_history(spark):
    wh = Warehouse.fresh(spark, "history-test")
    days = [day(f"2025-0{m}-01") for m in range(1, 6)]
    rows = [(1, "A", None, d) for d in (days[0], days[1], days[3])]  # gone in March, back in April
    rows += [(1, "B", None, days[2]), (2, None, "x", days[0]), (2, None, "x", days[0]), (None, "n", "n", days[0])]
    rows += [(2, "T", "x", d) for d in days[1:]]
    snapshots = spark.createDataFrame(rows, "course_id int, title string, category string, day date")
    wanted = sorted([(1, "A", None, days[0], days[2]), (1, "B", None, days[2], days[3]), (1, "A", None, days[3], days[4]),
                     (2, None, "x", days[0], days[1]), (2, "T", "x", days[1], None)], key=str)

    def held():
        return sorted((tuple(r)[:5] for r in wh.read("core", "course_history").collect()), key=str)

    for last in days:  # month by month, each one twice
        for _ in range(2):
            take_over(wh, snapshots.where(f"day = DATE'{last}'"))
    assert held() == wanted
    take_over(wh, snapshots)
    assert held() == wanted
    at_once = Warehouse.fresh(spark, "history-test")
    take_over(at_once, snapshots)
    assert normalized(at_once.read("core", "course_history").collect()) == normalized(wh.read("core", "course_history").collect())

    views = [(1, "2025-02-28 23:59:59"), (1, "2025-03-01 00:00:00"), (1, "2025-05-01 00:00:00"), (2, "2024-12-31 23:59:59"), (2, "2030-01-01 00:00:00"), (None, "2025-02-01 00:00:00")]
    fact = spark.createDataFrame([(c, ts(at)) for c, at in views], "course_id int, viewed_at timestamp_ntz")
    got = {(r.course_id, r.title, r.valid_from): r.views for r in credited_views(wh.read("core", "course_history"), fact).collect()}
    assert got == {(1, "A", days[0]): 1, (1, "B", days[2]): 1, (1, "A", days[3]): 0, (2, None, days[0]): 0, (2, "T", days[1]): 1}


def test_late_views_join_sessions(spark):
    base = new_work_dir(spark, "sessions-test")
    on_time = [(1, 10, ts("2025-01-01 10:00:00")), (1, 11, ts("2025-01-01 11:00:00")), (2, None, ts("2025-01-01 10:00:00")),
               (None, 10, ts("2025-01-01 10:00:00")), (1, 10, None)]
    late = [(1, 10, ts("2025-01-01 10:30:00")), (2, 5, ts("2025-01-01 10:30:00.000001")), (2, None, ts("2025-01-01 10:00:00"))]

    def sessions():
        return sorted(map(tuple, jobs.read_viewing_sessions(spark, base).collect()))

    for rows, wanted in ((on_time, 3), (late, 3)):
        spark.createDataFrame(rows, DDL["lesson_views"]).coalesce(1).write.mode("append").parquet(f"{base}/landing")
        jobs.start_viewing_sessions(spark, f"{base}/landing", base)
        assert len(sessions()) == wanted
    assert sessions() == [(1, on_time[0][2], on_time[1][2], 3, 2), (2, late[2][2], late[2][2], 2, 0), (2, late[1][2], late[1][2], 1, 1)]
    everything = spark.createDataFrame(on_time + late, DDL["lesson_views"])
    assert sorted(map(tuple, jobs.viewing_sessions(everything).collect())) == sessions()


def test_accounts_of_one_person_become_one(spark, monkeypatch):
    src = golden_sources(spark)
    users = src.users.unionByName(spark.createDataFrame([(7, "Ann again", None, " ANN@example.com", None), (None, "x", None, "ann@example.com", None)], DDL["users"]))
    views = src.lesson_views.unionByName(spark.createDataFrame([(7, 103, ts("2025-07-11 10:00:00"))] * 2, DDL["lesson_views"]))
    wh = Warehouse.fresh(spark, "merge-test")
    load_core(wh, Sources(users=users, courses=src.courses, lessons=src.lessons, enrollments=src.enrollments, lesson_views=views))
    build_marts(wh)
    before = normalized(wh.read("core", "fact_lesson_views").where("user_id IS NULL OR user_id <> 7").collect())

    replace = Warehouse.replace
    monkeypatch.setattr(Warehouse, "replace", lambda self, layer, table, df: 1 / 0 if table == "dim_user" else replace(self, layer, table, df))
    try:
        merging.merge_accounts(wh)
    except ZeroDivisionError:
        pass  # stopped between the facts and the dimension
    monkeypatch.undo()
    assert merging.merge_accounts(wh) == 1 and merging.merge_accounts(wh) == 0
    assert sorted(r.user_id or 0 for r in wh.read("core", "dim_user").collect()) == [0, 1, 2, 3, 4, 5]
    after = wh.read("core", "fact_lesson_views")
    assert after.where("user_id = 1 AND lesson_id = 103").count() == 2
    assert normalized(after.where("lesson_id <> 103").collect()) == before
    completion = wh.read("mart", "course_completion_rate").where("user_id = 1 AND course_id = 10").first()
    assert completion.lessons_viewed == 3
