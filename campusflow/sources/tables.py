"""Reading the five operational source tables.

Sources are read with their own stored schema. A Parquet snapshot folder holds
one ``<name>.parquet`` per table; a relational database is read through
``campusflow.sources.jdbc``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from campusflow.schemas import SOURCE_TABLES


class Sources:
    """The five operational tables of the course platform, untouched.

    Built from DataFrames, or from a loader called the first time a table is
    used, so a report reads (and plans) only the tables it needs.
    """

    def __init__(self, users=None, courses=None, lessons=None, enrollments=None, lesson_views=None,
                 loader: Callable[[str], DataFrame] | None = None):
        self._frames = {"users": users, "courses": courses, "lessons": lessons,
                        "enrollments": enrollments, "lesson_views": lesson_views}
        self._loader = loader

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            raise KeyError(name)
        if self._frames[name] is None:
            if self._loader is None:
                raise ValueError(f"no {name} table given")
            self._frames[name] = self._loader(name)
        return self._frames[name]

    @property
    def users(self) -> DataFrame:
        return self.table("users")

    @property
    def courses(self) -> DataFrame:
        return self.table("courses")

    @property
    def lessons(self) -> DataFrame:
        return self.table("lessons")

    @property
    def enrollments(self) -> DataFrame:
        return self.table("enrollments")

    @property
    def lesson_views(self) -> DataFrame:
        return self.table("lesson_views")

    def items(self):
        return [(name, self.table(name)) for name in SOURCE_TABLES]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table from a Parquet snapshot folder."""
    return spark.read.parquet(table_path(folder, name))


def read_sources(spark: SparkSession, folder: str) -> Sources:
    """The five source tables of a Parquet snapshot folder, each read on first use."""
    return Sources(loader=lambda name: read_table(spark, folder, name))
