"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

from campusflow.llm import phrases
from tests.llm.rows import documents, empty


def plain_collocations(rows, min_count, top):
    """The same result by counting every phrase of every piece."""
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang if lang is not None else "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        common = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        dropped = {long[i:i + size] for long, a in common.items() for size in range(2, len(long))
                   for i in range(len(long) - size + 1) if a >= found[long[i:i + size]]}
        scored = []
        for p, a in common.items():
            if p not in dropped:
                score, k = min((1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, rank, text.decode(), -a, l, r, totals[lang], -score)
                for rank, (score, a, text, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def found(docs, **options):
    return sorted(map(tuple, phrases.collocations(docs, **options).collect()))


def test_equals_a_plain_count(spark):
    rng = random.Random(3)
    vocabulary = ["the", "of", "New", "york", "city", "hall", "é", "日本", "a\x85b", "x", "%%", "\x00"]
    passage = " ".join(rng.choice(vocabulary) for _ in range(300))
    rows = []
    for n in range(120):
        words = [rng.choice(vocabulary) + rng.choice(["", "", "", "", ".", ",\n", "\t", "  ", "?!"]) for _ in range(rng.randint(0, 150))]
        rows.append((rng.choice(["en", "fr", None]), " ".join(words) + (". " + passage if n % 3 == 0 else "")))
    rows += [("en", None), ("en", ""), ("en", " \t\n"), *rows[:5]]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    wanted = plain_collocations(rows, 12, 150)
    assert len(wanted) == 450 and max(len(r[2].split(" ")) for r in wanted) == 5
    assert found(docs, min_count=12, top=150) == wanted


def test_awkward_rows_and_empty_tables(spark):
    rows = documents(spark)
    assert found(rows, min_count=3) == plain_collocations([(r.lang, r.text) for r in rows.collect()], 3, phrases.TOP)
    assert found(empty(spark)) == []


def test_chunks_overlap_and_count_each_word_once():
    text = " ".join(f"w{n % 97}" for n in range(5000))
    parsed = list(phrases.parse("en", [text]))
    assert len(parsed) > 20
    assert sum(own for _, own, _ in parsed) == 5000
    assert all(size == min(own + 4, size) for _, own, size in parsed)
