"""Suffix order, repeated passages and near copies against brute force."""

from __future__ import annotations

import random

import numpy as np

from campusflow.llm import simhash, suffix_dedup
from campusflow.llm.suffix_order import suffix_order
from tests.llm.rows import documents, empty, prose


def test_suffix_order():
    rng = random.Random(5)
    for _ in range(200):
        texts = [[rng.randint(0, rng.choice([1, 2, 5])) for _ in range(rng.randint(1, 40))] for _ in range(rng.randint(1, 6))]
        ends, expected = np.cumsum([len(t) for t in texts]), []
        for text, end in zip(texts, ends):
            expected += [end - len(text) + i for i in sorted(range(len(text)), key=lambda i: text[i:])]
        assert suffix_order(np.array(sum(texts, []), np.uint16), ends).tolist() == expected


def removed_places(rows: list[tuple]) -> dict:
    """Brute force: kept bytes of each (id, text)."""
    first = {}
    raw = [(suffix_dedup.NULL_ID if i is None else i, (t or "").encode()) for i, t in rows]
    for i, text in raw:
        for a in range(len(text) - 49):
            first[text[a:a + 50]] = min(i, first.get(text[a:a + 50], i))
    kept = []
    for i, text in raw:
        gone = bytearray(len(text))
        for a in range(len(text) - 49):
            if first[text[a:a + 50]] < i:
                gone[a:a + 50] = b"\1" * 50
        kept.append((i, bytes(c for c, g in zip(text, gone) if not g)))
    return sorted(kept)


def check_removal(docs):
    got = [(suffix_dedup.NULL_ID if r.row.doc_id is None else r.row.doc_id, bytes(r.kept)) for r in suffix_dedup.kept_bytes(docs).collect()]
    assert sorted(got) == removed_places([(r.doc_id, r.text) for r in docs.collect()])


def test_repeated_passages(spark, monkeypatch):
    check_removal(documents(spark))
    assert suffix_dedup.drop_repeats(documents(spark)).schema == documents(spark).schema
    assert suffix_dedup.drop_repeats(empty(spark)).count() == 0
    # Many parts, a line that most documents share, and passages cut at odd places.
    monkeypatch.setattr(suffix_dedup, "PART_BYTES", 600)
    line, rng, rows = prose(1, 11), random.Random(3), []
    for n in range(160):
        text = prose(100 + n, 30) + line + prose(300 + n, 5)
        if rows and n % 3 == 0:
            other = rng.choice(rows)[1]
            at = rng.randrange(len(other) - 80)
            text = text[:40] + other[at:at + rng.randint(48, 80)] + text[40:]
        rows.append((n, text))
    check_removal(spark.createDataFrame(rows, "doc_id long, text string"))


def test_fingerprint_is_the_majority_of_hashes():
    import xxhash
    words = "Aa b c d e f".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 3)
    assert simhash.fingerprint("AA  b\tc\nd e f") == expected
    assert simhash.fingerprint("a b") == xxhash.xxh64_intdigest("a b", 42) and simhash.fingerprint(None) == 0


def test_trie_links_match_brute_force(spark):
    rng, prints = random.Random(4), []
    for _ in range(60):  # chains of neighbours up to five bits apart, and one crowd
        value = rng.getrandbits(64)
        for _ in range(8):
            prints.append(value)
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                value ^= 1 << bit
    prints += [prints[0] ^ (1 << a) ^ (1 << b) for a in range(20) for b in range(20)]
    value = np.unique(np.array(prints, np.uint64))
    a, b = np.nonzero(np.bitwise_count(value[:, None] ^ value[None, :]) <= 4)
    expected = simhash.merge_labels(np.arange(len(value)), a, b)
    rows = spark.createDataFrame([(i, int(v)) for i, v in enumerate(value.view(np.int64))], "id long, print long")
    got = {r.print: r.component_id for r in simhash.group_prints(rows).collect()}
    assert [got[int(v)] for v in value.view(np.int64)] == expected.tolist()


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark)
    groups = simhash.groups(docs).collect()
    kept = simhash.drop_near_copies(docs)
    assert kept.schema == docs.schema and kept.count() == len({r.print for r in groups})  # no two texts here are close
    ids = {r.doc_id for r in kept.collect()}
    assert 1 in ids and 4 not in ids and 5 in ids and not ids & {6, 8}
    assert simhash.drop_near_copies(empty(spark)).count() == 0 and simhash.groups(empty(spark)).count() == 0
