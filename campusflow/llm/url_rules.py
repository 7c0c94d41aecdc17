"""Allow and block rules for URLs, found through their rarest word.

A rule names a host, with all its subdomains, and the beginning of a path, in
which ``*`` stands for anything. Rules are indexed by one literal word of theirs
each, the one that is rarest in the URLs at hand. The words of a URL then fetch
the few rules that could fit, and only those run their regular expression. Of
the rules that fit, the longest decides.

Defined results: a null URL or one without ``://`` has an empty host and path and
gets the default verdict, like every URL that no rule fits; repeated rows are
judged alike; other columns pass through.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass
from functools import cached_property

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.tables import free_name


@dataclass(frozen=True)
class Rule:
    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path

    @cached_property
    def pattern(self) -> re.Pattern:
        path = ".*".join(map(re.escape, self.path.split("*")))
        return re.compile(rf"(?:[^/]*\.)?{re.escape(self.host)}(?=/|\Z){path}", re.S)

    def words(self) -> set[str]:
        """Whole words that every fitting URL has: host labels, and path parts closed by slashes."""
        closed = re.findall(r"(?<=/)[^/*]+(?=/)", self.path)
        return {f"{label}." for label in self.host.split(".") if label} | {f"{part}/" for part in closed}


EXAMPLE_RULES = (Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
                 Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))


def host_of(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[\s\S]*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^[\s\S]*?://[^/?#]*([^?#]*)", 1)


def url_words(host: Column, path: Column) -> Column:
    """Distinct words of a URL, marked like those of rules."""
    return F.array_distinct(F.concat(F.transform(F.split(host, r"\."), lambda w: F.concat(w, F.lit("."))),
                                     F.transform(F.split(path, "/"), lambda w: F.concat(w, F.lit("/")))))


def rule_index(rules: tuple[Rule, ...], counts: dict[str, int]) -> dict[str, list[Rule]]:
    """Rules by their rarest word; those without any word are under the empty one."""
    index: dict[str, list[Rule]] = {}
    for rule in rules:
        index.setdefault(min(rule.words(), key=lambda w: (counts.get(w, 0), w), default=""), []).append(rule)
    return index


def judge(pages: DataFrame, rules: tuple[Rule, ...], url: str = "url", default: str = "allow") -> DataFrame:
    """Add a struct column (the last) of host, path, deciding rule and verdict."""
    name = free_name(pages, "judged")
    host, path = host_of(F.col(url)), path_of(F.col(url))
    wanted = sorted({w for rule in rules for w in rule.words()})
    words = pages.select(F.explode(F.array_intersect(url_words(host, path), F.array(*map(F.lit, wanted)).cast("array<string>"))).alias("word"))
    index = rule_index(rules, {r["word"]: r["count"] for r in words.groupBy("word").count().collect()})

    def decide(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        rows = []
        for h, p in zip(hosts, paths):
            found = {f"{w}." for w in h.split(".")} | {f"{w}/" for w in p.split("/")} | {""}
            fits = [r for w in found & index.keys() for r in index[w] if r.pattern.match(h + p)]
            best = max(fits, key=lambda r: (len(r.text), r.verdict, r.text), default=None)
            rows.append((best.text, best.verdict) if best else (None, default))
        return pd.DataFrame(rows, columns=["rule", "verdict"])

    decided = F.pandas_udf(decide, "rule string, verdict string")(host, path)
    return pages.withColumn(name, decided).withColumn(name, F.struct(
        host.alias("host"), path.alias("path"), F.col(name)["rule"].alias("rule"), F.col(name)["verdict"].alias("verdict")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the example rules on every URL of a folder's ``pages`` table."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge(pages, EXAMPLE_RULES).select("page_id", "judged.*")
