"""Persons behind accounts, course recommendations and mart exports, against plain versions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from campusflow.operators.components import connected
from campusflow.operators.people import duplicate_accounts
from campusflow.operators.star import Core
from campusflow.plans import export
from campusflow.plans.recommendations import recommend_courses
from campusflow.plans.warehouse import Warehouse
from campusflow.schemas import MART_DDL
from campusflow.session import new_work_dir
from tests.conftest import normalized


def plain_components(links):
    """node -> smallest node of its component, by repeated merging."""
    root = {n: n for link in links for n in link}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in root}


def test_components_with_hubs_chains_and_loops(spark):
    rng = random.Random(2)
    links = [(0, n) for n in range(1, 3000)]  # one huge group
    links += [(n + 1, n) for n in range(5000, 5300)]  # a long chain
    links += [(rng.randint(6000, 7000), rng.randint(6000, 7000)) for _ in range(500)]
    links += [(9000, n) for n in range(9001, 9500)] + [(9000, 2999), (8000, 8000)]
    rng.shuffle(links)
    got = {r.node: r.root for r in connected(spark.createDataFrame(links, "a int, b int").repartition(7)).collect()}
    wanted = plain_components([link for link in links if link[0] != link[1]])
    assert got == wanted


def test_persons_through_chains_and_one_address_of_many(spark):
    # Made-up accounts and addresses.
    users = [(n, "Shared@example.com" if n % 2 else " shared@EXAMPLE.com\t") for n in range(100, 2100)]
    users += [(n, f"m{n // 2}@example.com") for n in range(3000, 3100)]
    users += [(n, f"M{(n + 1) // 2}@example.com ") for n in range(3000, 3100)]  # links the pairs to one chain
    users += [(1, None), (2, ""), (3, "  "), (4, "own@example.com"), (4, "own@example.com"), (None, "own@example.com"), (5, None), (5, "m1500@example.com")]
    rows = spark.createDataFrame(users, "user_id int, email string")
    got = sorted(map(tuple, duplicate_accounts(rows).collect()))
    accounts = sorted({u for u, _ in users if u is not None})
    by_address = defaultdict(list)
    for user, address in users:
        if user is not None and (address or "").strip():
            by_address[address.strip().lower()].append(user)
    person = plain_components([(u, u) for u in accounts] + [(found[0], u) for found in by_address.values() for u in found])
    sizes = Counter(person.values())
    assert got == [(u, person[u], sizes[person[u]]) for u in accounts]
    assert duplicate_accounts(rows.limit(0)).count() == 0


def test_recommendations_equal_plain_counting(spark):
    rng = random.Random(8)
    joined = [(u, rng.randint(1, 40)) for u in range(1, 80) for _ in range(rng.randint(0, 6))]
    joined += [(500, c) for c in range(1, 41)] * 2 + [(None, 3), (7, None), (999, 3), (8, 77)]  # an account with every course; unknown ones
    core = Core(dim_user=spark.createDataFrame([(u,) for u in [*range(1, 80), 500, 500]], "user_id int"),
                dim_course=spark.createDataFrame([(c,) for c in range(1, 41)], "course_id int"),
                fact_enrollments=spark.createDataFrame(joined, "user_id int, course_id int"))
    wh = Warehouse.fresh(spark, "recommendation-test")
    got = sorted(map(tuple, recommend_courses(wh, core, n=5, k=3).collect()))

    courses = defaultdict(set)
    for user, course in joined:
        if user in {*range(1, 80), 500} and course in range(1, 41):
            courses[user].add(course)
    learners = {c: {u for u, own in courses.items() if c in own} for c in range(1, 41)}
    neighbours = {c: sorted((-(1_000_000 * len(learners[c] & learners[d]) // len(learners[c] | learners[d])), d)
                            for d in learners if d != c and learners[c] & learners[d])[:5] for c in learners}
    wanted = []
    for user, own in courses.items():
        scores = Counter()
        for c in own:
            for s, d in neighbours[c]:
                scores[d] -= s
        best = sorted((-score, d) for d, score in scores.items() if d not in own)[:3]
        wanted += [(user, rank, d, -score) for rank, (score, d) in enumerate(best, 1)]
    assert got == sorted(wanted)
    assert wh.read("mart", "course_neighbours").count() == sum(map(len, neighbours.values()))


def test_export_keeps_every_value_and_the_last_good_export(spark, monkeypatch):
    # Made-up awkward texts.
    names = [None, "", " ", '"quoted", \\n', "two\r\nlines \u0085", "\ttab ", "\\N", "null", "é🙂", "x" * 5000, "\x00\x01"]
    rows = spark.createDataFrame([(n, name, name, None, None, n) for n, name in enumerate(names)], MART_DDL["inactive_users_summary"])
    wh, target, mart = Warehouse.fresh(spark, "export-test"), new_work_dir(spark, "export-test"), ("inactive_users_summary",)
    with pytest.raises(export.ExportError, match="no finished export"):
        export.read_export(spark, target, *mart)
    wh.replace("mart", *mart, rows)
    export.export_marts(wh, target, mart)
    assert normalized(export.read_export(spark, target, *mart).collect()) == normalized(rows.collect())
    found = export.export_summary(spark, target, mart).first()
    assert (found.row_count, found.null_values, found.text_length) == (11, 24, 2 * sum(len(n or "") for n in names))

    wh.replace("mart", *mart, rows.where("user_id < 3"))
    monkeypatch.setattr(export, "reconcile", lambda *_: spark.range(1).select(F.lit(False).alias("equal")))
    with pytest.raises(export.ExportError, match="differ"):
        export.export_marts(wh, target, mart)
    assert export.read_export(spark, target, *mart).count() == 11
    monkeypatch.undo()
    export.export_marts(wh, target, mart)
    assert export.read_export(spark, target, *mart).count() == 3


def test_export_keeps_times_and_decimals(spark):
    wh, target = Warehouse.fresh(spark, "export-test"), new_work_dir(spark, "export-test")
    times = spark.sql("SELECT 1 lesson_id, 'a' lesson_title, 2 course_id, 'b' course_title, 3L total_views, 4L unique_users, "
                      "TIMESTAMP_NTZ'2025-01-02 03:04:05.678901' first_view, TIMESTAMP_NTZ'0999-01-01 00:00:00' last_view")
    rates = spark.sql("SELECT 1 user_id, 'a' user_name, 2 course_id, 'b' course_title, 3L lessons_in_course, 1L lessons_viewed, 0.33BD completion_rate")
    wh.replace("mart", "lesson_popularity_summary", times)
    wh.replace("mart", "course_completion_rate", rates.withColumn("completion_rate", F.col("completion_rate").cast("decimal(23,2)")))
    export.export_marts(wh, target, ("lesson_popularity_summary", "course_completion_rate"))
    assert export.read_export(spark, target, "lesson_popularity_summary").collect() == times.collect()
    assert str(export.read_export(spark, target, "course_completion_rate").first().completion_rate) == "0.33"
