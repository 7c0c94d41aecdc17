"""Small tables of awkward documents, made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, id string, part int, quality double, print string, spans string, row string"
EXTRA = ("en", "x", 1, 0.5, "p", "s", "r")


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioubcdlmnrst") for _ in range(rng.randint(2, 9))) for _ in range(words))


def documents(spark):
    """Nulls in every column, empty and long texts, repeated rows and ids, copies, and clashing column names."""
    shared = prose(7, 60)
    texts = {1: prose(1, 90), 2: prose(2, 80) + " " + shared, 3: shared + " " + prose(3, 70), 4: prose(1, 90), 5: "", 6: None,
             7: prose(8, 20_000), 8: " \n\t ", 9: "é" * 60 + " ünï 你好 " + prose(9, 60)}
    rows = [(i, t, *EXTRA) for i, t in texts.items()]
    rows += [rows[1], (2, prose(10, 60), *EXTRA), (None, prose(11, 60), *EXTRA), (None, shared, *EXTRA), (None,) * 9]
    return spark.createDataFrame(rows, SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
