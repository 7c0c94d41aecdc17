"""The inactivity model learns a planted pattern and scores held-out users well."""

from __future__ import annotations

import datetime as dt
import random

from campusflow.operators import prediction


def test_model_learns_planted_signal(spark):
    # Made-up users: those with one enrollment in a late month never view; others do.
    rnd = random.Random(7)
    users, enrollments, views = [], [], []
    for uid in range(1, 1501):
        users.append((uid, f"u{uid}", rnd.randint(18, 60), f"u{uid}@example.test",
                      dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 300))))
        lazy = rnd.random() < 0.3
        n = 1 if lazy else rnd.randint(2, 6)
        for k in range(n):
            day = dt.date(2025, 11, 20) if lazy else dt.date(2025, 1, 1) + dt.timedelta(days=rnd.randint(0, 200))
            enrollments.append((uid, rnd.randint(1, 9) + k, day))
        if not lazy:
            views.append((uid, 100001, 1, dt.datetime(2025, 8, 1, 10)))
    user_dim = spark.createDataFrame(users, "user_id int, name string, age int, email string, registration_date date")
    enr = spark.createDataFrame(enrollments, "user_id int, course_id int, enrolled_at date")
    fact = spark.createDataFrame(views, "user_id int, lesson_id int, course_id int, viewed_at timestamp_ntz")
    scored = prediction.predict_inactive_users(user_dim, enr, fact)
    assert scored.count() == 1500
    assert set(scored.columns) == {"user_id", "split", "inactive", "probability", "predicted"}
    assert prediction.held_out_auc(scored) > 0.9


def test_signup_answers_separate_users(spark):
    # Made-up users: alike but for their signup form; those from a giveaway never view.
    day = dt.date(2025, 1, 1)
    ids = range(1, 601)
    user_dim = spark.createDataFrame([(i, "u", 30, "u@example.test", day) for i in ids],
                                     "user_id int, name string, age int, email string, registration_date date")
    enr = spark.createDataFrame([(i, 2, day) for i in ids], "user_id int, course_id int, enrolled_at date")
    fact = spark.createDataFrame([(i, 100001, 1, dt.datetime(2025, 8, 1)) for i in ids if i % 3],
                                 "user_id int, lesson_id int, course_id int, viewed_at timestamp_ntz")
    forms = [(i, "friend" if i % 3 else "Giveaway ", None, None) for i in ids if i != 7] + [(None, "search", "phone", True), (3, None, "tablet", False)]
    signups = spark.createDataFrame(forms, "user_id long, channel string, device string, reminders boolean")
    scored = prediction.predict_inactive_users(user_dim, enr, fact, signups)
    assert scored.count() == 600
    assert prediction.held_out_auc(scored) > 0.99
