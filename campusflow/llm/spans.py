"""Text layers that remember where each character came from, and columns of found spans."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN_ARRAYS = "kind array<string>, start array<long>, end array<long>, base array<boolean>"
#: kind, start and end in code points of the source, and whether it shows without decoding.
Span = tuple[str, int, int, bool]


@dataclass
class Layer:
    """A rewritten text; character i stands for source characters starts[i] to ends[i]."""

    text: str
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, text: str) -> Layer:
        at = np.arange(len(text) + 1)
        return cls(text, at[:-1], at[1:])

    def source(self, start: int, end: int) -> tuple[int, int]:
        return int(self.starts[start:end].min()), int(self.ends[start:end].max())

    def rewrite(self, pattern: re.Pattern, replace: Callable[[re.Match], str | None]) -> Layer:
        """Replace matches; what comes out of a match stands for all of it. None keeps a match."""
        texts, starts, ends, done = [], [], [], 0
        for m in pattern.finditer(self.text):
            new = replace(m)
            if new is None or new == m[0]:
                continue
            a, b = m.span()
            texts += [self.text[done:a], new]
            low, high = self.source(a, b)
            starts += [self.starts[done:a], np.full(len(new), low)]
            ends += [self.ends[done:a], np.full(len(new), high)]
            done = b
        if not texts:
            return self
        return Layer("".join([*texts, self.text[done:]]), np.concatenate([*starts, self.starts[done:]]),
                     np.concatenate([*ends, self.ends[done:]]))


def add_hidden(base: list[Span], found: Iterable[tuple[str, int, int]]) -> list[Span]:
    """Base spans and those found by decoding that lie in no other span of their kind.

    A wider one stays beside the base span in it: a disguise may hide only part of an identifier.
    """
    spans, reach = list(base), {}
    every = [(*s[:3], False) for s in base] + [(*s, True) for s in set(found)]
    for kind, start, end, hidden in sorted(every, key=lambda s: (s[1], -s[2], s[3])):
        if hidden and end > reach.get(kind, -1):
            spans.append((kind, start, end, False))
        reach[kind] = max(end, reach.get(kind, -1))
    return spans


def span_frame(rows: Iterable[list[Span]]) -> pd.DataFrame:
    """Rows of spans as the columns of SPAN_ARRAYS."""
    split = [tuple(map(list, zip(*spans))) or ([], [], [], []) for spans in rows]
    return pd.DataFrame(split, columns=["kind", "start", "end", "base"], dtype=object)


def spans_column(found: Column) -> Column:
    """An array of structs (kind, start, end, base) from a struct of SPAN_ARRAYS."""
    return F.arrays_zip(*(found[c].alias(c) for c in ("kind", "start", "end", "base")))


def span_count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["base"] & (s["kind"] == kind))).cast("long")


def span_list(spans: Column, base_only: bool = False) -> Column:
    """Spans as kind:start:end, comma-joined in the array's order."""
    kept = F.filter(spans, lambda s: s["base"]) if base_only else spans
    return F.array_join(F.transform(kept, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
