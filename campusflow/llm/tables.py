"""Small table helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from campusflow.session import stored

__all__ = ["WHITE_SPACE", "free_name", "new_column", "stored"]

#: The six ASCII white-space characters that separate words.
WHITE_SPACE = " \t\n\v\f\r"


def free_name(df: DataFrame, wanted: str) -> str:
    """A column name that the table does not use yet (Spark ignores case)."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def new_column(df: DataFrame, name: str) -> str:
    """``name`` for a column about to be added; fails if the table already has it."""
    if free_name(df, name) != name:
        raise ValueError(f"the table already has a column {name!r}; choose another name for the new one")
    return name
