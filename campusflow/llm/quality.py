"""Document quality by weak supervision.

Each rule looks at a few counts of a document and votes "good", "bad" or
abstains. No rule decides alone: expectation-maximisation over the votes of the
whole corpus estimates how often each rule votes which way on good and on bad
documents, and a document is kept when its posterior probability of being good
reaches a threshold. No labelled rows are needed.

Documents with the same votes have the same posterior, so the corpus is reduced
to one count per vote pattern (at most 3 ** number of rules rows) before the
estimate is made.

Defined results: a null text counts as an empty one, which has no words and is
rejected by the length rule; repeated rows are judged alike; an empty table
gives an empty result; other columns pass through untouched.
"""

from __future__ import annotations

from collections import Counter
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.tables import WHITE_SPACE, free_name, stored

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_shouts")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window occurring at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered = np.zeros(len(words), bool)
    starts = np.flatnonzero(np.fromiter((times[w] > 1 for w in windows), bool, len(windows)))
    for shift in range(3):
        covered[starts + shift] = True
    return int(covered.sum())


def count_text(text: str | None) -> tuple[int, ...]:
    """The counts of one text, in the order of COUNTS."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    upper = int(((np.frombuffer(raw, np.uint8) - 65).astype(np.uint8) < 26).sum())
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(lines), upper, text.count("!"))


def count_texts(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([count_text(t) for t in texts], columns=list(COUNTS), dtype="int64")


def votes(c: Column) -> dict[str, Column]:
    """Each rule's vote from a struct of COUNTS: 2 good, 1 bad, 0 abstains.

    The first five look for one kind of junk each and abstain where they find
    none; the last two speak up for texts that look like prose.
    """
    def warns(bad: Column) -> Column:
        return F.when(bad, 1).otherwise(0)

    words, lines = c["n_words"], c["n_lines"]
    plain = (c["n_symbols"] * 50 <= words) & (c["n_shouts"] * 50 <= words) & (c["n_upper"] * 10 < c["word_chars"])
    varied = (c["n_dup_lines"] * 5 <= lines) & (c["n_repeat_words"] * 4 < words)
    return {
        "symbols": warns(c["n_symbols"] * 20 > words),
        "capitals": warns(c["n_upper"] * 5 > c["word_chars"]),
        "shouting": warns(c["n_shouts"] * 20 > words),
        "repeated_lines": warns(c["n_dup_lines"] * 3 > lines),
        "repeated_words": warns(c["n_repeat_words"] * 3 > words),
        "plain": F.when(plain, 2).otherwise(0),
        "varied": F.when(varied, 2).otherwise(0),
    }


def vote_pattern(c: Column) -> Column:
    """All votes of a document as one base-3 number."""
    total = F.lit(0)
    for vote in votes(c).values():
        total = total * 3 + vote
    return total


def posteriors(patterns: dict[int, int], rules: int, rounds: int = 200) -> dict[int, float]:
    """Probability of "good" for each vote pattern, from the patterns' counts.

    Two-class naive Bayes over votes, fitted by expectation-maximisation. The
    start and a small prior say that rules are right more often than not, which
    ties the classes to their meaning and keeps rare votes from extremes.
    """
    if not patterns:
        return {}
    codes, weight = np.array(list(patterns)), np.array(list(patterns.values()), float)
    cast = np.stack([codes // 3 ** (rules - 1 - r) % 3 for r in range(rules)], axis=1)
    one_hot = (cast[:, :, None] == np.arange(3)).astype(float)
    # Any "bad" vote starts a document as doubtful: a page fails in one way, rarely in all.
    good = np.where((cast == 1).any(axis=1), 0.2, 0.95)
    prior = np.array([[2.0, 0.1, 4.0], [2.0, 2.0, 2.0]]) * max(1.0, 1e-3 * weight.sum())
    for _ in range(rounds):
        belief = np.stack([good, 1 - good], axis=1) * weight[:, None]
        share = (belief.sum(0) + 1) / (belief.sum() + 2)
        table = np.einsum("pc,prv->crv", belief, one_hot) + prior[:, None, :]
        table /= table.sum(axis=2, keepdims=True)
        score = np.log(share) + np.einsum("prv,crv->pc", one_hot, np.log(table))
        new = 1 / (1 + np.exp(np.clip(score[:, 1] - score[:, 0], -700, 700)))
        if np.abs(new - good).max() < 1e-9:
            break
        good = new
    return {int(c): float(g) for c, g in zip(codes, good)}


def judge(docs: DataFrame, text: str = "text", threshold: float = 0.5, keep_text: bool = True) -> DataFrame:
    """Add a struct column ``quality`` (free name) with counts, posterior and verdict.

    The struct is the last column. With ``keep_text=False`` the text is left out,
    and the counts are stored on shared storage after one pass; otherwise texts are
    read twice, which is cheaper than a second copy of them.
    """
    name = free_name(docs, "quality")
    rest = [c for c in docs.columns if keep_text or c != text]
    count = F.pandas_udf(count_texts, ", ".join(f"{c} long" for c in COUNTS))
    counted = docs.select(*rest, count(F.col(text)).alias(name))
    if not keep_text:
        counted = stored(counted, "quality-counts")
    pattern = vote_pattern(F.col(name))
    seen = {r[0]: r[1] for r in counted.groupBy(pattern.alias("pattern")).count().collect()}
    good = posteriors(seen, len(votes(F.col(name))))
    lookup = F.create_map(*map(F.lit, chain.from_iterable(good.items()))) if good else F.create_map(F.lit(0), F.lit(0.0))
    c = F.col(name)
    failed = (c["n_words"] < MIN_WORDS) | (c["n_repeat_words"] * 100 > c["n_words"] * MAX_REPEAT_PERCENT)
    probability = lookup[pattern]
    return counted.withColumn(name, F.struct(
        *(c[n].alias(n) for n in COUNTS), failed.alias("base_failed"), probability.alias("good_probability"),
        (~failed & (probability >= threshold)).alias("kept")))


def keep_good(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The documents judged good, with their own columns."""
    judged = judge(docs, text, threshold)
    return judged.where(F.col(judged.columns[-1])["kept"]).select(*docs.columns)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document of a folder's ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return judge(docs, keep_text=False).select("doc_id", *(f"quality.{c}" for c in (
        *COUNTS[:5], "base_failed", "kept", "good_probability")))
