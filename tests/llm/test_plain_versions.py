"""URL verdicts, personal data, quality counts and near copies against plain versions, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import xxhash

from campusflow.llm.pii import personal_data
from campusflow.llm.quality import posteriors, quality_verdicts
from campusflow.llm.simhash import near_copy_groups
from campusflow.llm.url_rules import page_verdicts
from tests.llm.rows import prose

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def plain_verdict(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_url_verdicts(spark, tmp_path):
    rng = random.Random(1)
    hosts = ["example.org", "EXAMPLE.org", "a.b.example.org", "badexample.org", "org", "com", "x.com", "x.com.net", "É.org", "com:80", "", ".com"]
    paths = ["", "/", "/es/", "/es", "/en/1", "/en/12/x", "/en/2", "/fr/a", "/de/", "/DE/", "/x/de/", "/de/\nx", "/fr/://org/"]
    urls = [None, "", "no scheme", "org/es/"] + [rng.choice(["https://", "://", "x\ny://"]) + rng.choice(hosts) + rng.choice(paths) + rng.choice(["", "?q=/de/", "#/fr/"])
                                              for _ in range(600)]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in page_verdicts(spark, str(tmp_path)).collect()}
    assert got == {i: plain_verdict(u) for i, u in enumerate(urls)}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_identifiers(text):
    def digits(found):
        return re.sub("[^0-9]", "", found)

    kinds = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             "card": (r"[0-9]([ -]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
             "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    return {k: [f"{k}:{m.start()}:{m.end()}" for m in re.finditer(p, text or "") if ok(m[0])] for k, (p, ok) in kinds.items()}


def test_personal_data_as_written(spark, tmp_path):
    rng = random.Random(2)
    parts = ["a.b@c.example", "x@y", "1.2.3.4", "1.2.3.4.5.6.7.8", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 1234-567", "+1", "é", "@", ".",
             "-", " ", " ", " ", "word", "0", "7", "你"]
    texts = [None, ""] + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 14))) for _ in range(800)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in personal_data(spark, str(tmp_path)).collect():
        found = plain_identifiers(texts[r.doc_id])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [len(x) for x in found.values()], texts[r.doc_id]
        spans = [s for x in found.values() for s in x]
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest(), texts[r.doc_id]
        assert set(spans) <= set(r.spans.split(",")) | {""}


def plain_counts(text):
    word = re.compile("[^ \t-\r]+")
    words = word.findall(text or "")
    seen, repeated_lines = set(), 0
    for line in (text or "").split("\n"):
        repeated_lines += line in seen and bool(word.search(line))
        seen.add(line)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), repeated_lines, len(inside), failed


def test_quality_counts(spark, tmp_path):
    rng = random.Random(3)
    texts = [None, "", "\n\n"] + ["".join(rng.choice(["a", "b", "cé", "#", "你"]) + rng.choice([" ", " ", "\n", "\r\n", " ", "\t"]) for _ in range(rng.randint(1, 160)))
                                  for _ in range(200)] + [prose(i, 120) for i in range(20)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in quality_verdicts(spark, str(tmp_path)).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain_counts(texts[r.doc_id])
        assert not (r.kept and r.base_failed)


def test_a_rule_that_is_often_wrong_is_overruled():
    def code(*cast):  # 1 says bad, 2 says good
        return sum(v * 3 ** i for i, v in enumerate(reversed(cast)))

    good = posteriors({code(2, 2, 2, 2, 2): 5000, code(1, 2, 2, 2, 2): 4000, code(1, 1, 1, 1, 2): 500, code(2, 1, 1, 1, 1): 500}, 5)
    assert good[code(1, 2, 2, 2, 2)] > 0.5 > good[code(2, 1, 1, 1, 1)]


def plain_print(text):
    words = re.findall("[^ \t-\r]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copy_groups(spark, tmp_path):
    texts = [None, "", "One two", "one TWO"]
    for seed in range(12):
        words = prose(seed, 300).split()
        for change in range(6):  # each copy differs from the one before in one more word
            texts.append(" ".join(words))
            words[change * 40] = "new"
    prints = [plain_print(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_copy_groups(spark, str(tmp_path)).collect()}
    assert got == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}
