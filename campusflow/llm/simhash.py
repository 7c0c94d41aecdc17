"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the
document's word shingles. Documents are linked when their fingerprints differ in
at most ``max_bits`` bits, and a group is everything reachable over links.

Equal fingerprints are merged first, so exact copies cost one entry. The
distinct ones are dealt out by pairs of bit blocks: cut 64 bits into
``max_bits + 2`` blocks, and two fingerprints that differ in ``max_bits`` bits
still agree on two whole blocks. Within each share, a binary trie is joined with
itself: pairs of nodes descend together, add up the bits in which they differ
and are dropped once over budget. Inside a crowd of near copies, node pairs that
are already known to be connected are dropped too, so such a crowd yields one
link per member, not all pairs.

Defined results: a null or blank text has fingerprint zero and is linked like any
other; repeated rows share a group; a null id never names a group unless all ids
in it are null; an empty table gives an empty result; other columns are ignored
by ``groups`` and kept by ``drop_near_copies``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.operators.components import connected
from campusflow.llm.tables import free_name, stored

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Node pairs handled at once; more wait on a stack.
FRONTIER = 1 << 20


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text, as an unsigned number."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    span = min(shingle_words, len(words)) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - span]
    hash_of = xxhash.xxh64_intdigest
    hashes = np.array([hash_of(joined[a:b], HASH_SEED) for a, b in zip(starts.tolist(), ends[span:].tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking positions a and b; each label is its group's smallest position."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        if not (apart := low != high).any():
            return labels
        np.minimum.at(labels, high[apart], low[apart])
        while (labels != (up := labels[labels])).any():
            labels = up


def trie_join(prints: np.ndarray, starts: np.ndarray, labels: np.ndarray, budget: int) -> np.ndarray:
    """Link fingerprints within ``budget`` bits of each other, in each run of a sorted array.

    Runs begin at ``starts``; each is a binary trie, a node being the interval of
    fingerprints that share its prefix. Returns the merged labels.
    """
    ends = np.append(starts[1:], len(prints))
    zero = np.zeros(len(starts), np.int64)
    work = [(63, starts, ends, starts, ends, zero)]
    while work:
        bit, a, a_end, b, b_end, errors = work.pop()
        if len(a) > FRONTIER:
            half = len(a) // 2
            work += [(bit, *(x[:half] for x in (a, a_end, b, b_end, errors))), (bit, *(x[half:] for x in (a, a_end, b, b_end, errors)))]
            continue
        # Where a whole node has one label, the next other label lies at its end or later.
        change = np.append(np.flatnonzero(labels[1:] != labels[:-1]) + 1, len(labels))
        until = change[np.searchsorted(change, np.arange(len(labels)), side="right")]
        open_ = (a_end - a > 1) | (a != b)
        open_ &= ~((until[a] >= a_end) & (until[b] >= b_end) & (labels[a] == labels[b]))
        a, a_end, b, b_end, errors = (x[open_] for x in (a, a_end, b, b_end, errors))
        single = (a_end - a == 1) & (b_end - b == 1)
        left, right = a[single], b[single]
        near = np.bitwise_count(prints[left] ^ prints[right]) <= budget
        labels = merge_labels(labels, left[near], right[near])
        a, a_end, b, b_end, errors = (x[~single] for x in (a, a_end, b, b_end, errors))
        if not len(a) or bit < 0:
            continue
        ones = np.append(0, np.cumsum((prints >> np.uint64(bit)) & np.uint64(1), dtype=np.int64))
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        cross = a != b  # a node joined with itself has one mixed pair, not two
        pairs = [np.concatenate(x) for x in zip(
            (a, a_mid, b, b_mid, errors), (a_mid, a_end, b_mid, b_end, errors), (a, a_mid, b_mid, b_end, errors + 1),
            tuple(x[cross] for x in (a_mid, a_end, b, b_mid, errors + 1)))]
        alive = (pairs[1] > pairs[0]) & (pairs[3] > pairs[2]) & (pairs[4] <= budget)
        work.append((bit - 1, *(x[alive] for x in pairs)))
    return labels


def block_keys(max_bits: int) -> list[tuple[int, int]]:
    """(mask, number) of each pair of bit blocks."""
    edges = np.linspace(0, 64, max_bits + 3).round().astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    return [(x | y, n) for n, (x, y) in enumerate(combinations(blocks, 2))]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within max_bits of each other."""
    keys = block_keys(max_bits)

    def join_shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if not parts:
            return
        share = pd.concat(parts)
        table, value = share["part"].to_numpy(), share["print"].to_numpy().view(np.uint64)
        key = value & np.array([m for m, _ in keys], np.uint64)[table]
        order = np.lexsort((value, key, table))
        table, value, key = table[order], value[order], key[order]
        starts = np.flatnonzero(np.append(True, (table[1:] != table[:-1]) | (key[1:] != key[:-1])))
        labels = np.arange(len(value))
        for budget in dict.fromkeys((min(1, max_bits), max_bits)):  # close pairs first: they let crowds be skipped
            labels = trie_join(value, starts, labels, budget)
        linked = np.flatnonzero(labels != np.arange(len(value)))
        yield pd.DataFrame({"a": value[linked].view(np.int64), "b": value[labels[linked]].view(np.int64)}).drop_duplicates()

    signed = [m - (1 << 64) if m >> 63 else m for m, _ in keys]
    parts = F.explode(F.array(*(F.struct(F.lit(n).alias("part"), F.col("print").bitwiseAND(F.lit(m)).alias("key")) for m, n in zip(signed, range(len(keys))))))
    dealt = prints.select("print", parts.alias("p")).select("print", "p.part", "p.key").repartition("part", "key")
    return dealt.select("part", "print").mapInPandas(join_shares, "a long, b long")


def with_fingerprint(docs: DataFrame, name: str, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn(name, F.pandas_udf(prints, "long")(F.col(text)))


def group_prints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(print, component_id, leader) for rows (id, print); leader is the fingerprint that holds the smallest id."""
    distinct = stored(prints.groupBy("print").agg(F.min("id").alias("id")), "fingerprints")
    roots = connected(near_links(distinct, max_bits)).withColumnRenamed("node", "print")
    rooted = distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    first = rooted.groupBy("root").agg(F.min("id").alias("component_id"),
                                       F.min_by("print", F.struct(F.col("id").isNull(), "id", "print")).alias("leader"))
    return rooted.join(first, "root").select("print", "component_id", "leader")


def groups(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
           max_bits: int = MAX_BITS) -> DataFrame:
    """(id, print, component_id) for each document; component_id is the smallest id in its group."""
    named = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    prints = stored(with_fingerprint(named, "print", "text", shingle_words).select("id", "print"), "prints")
    return prints.join(group_prints(prints, max_bits).drop("leader"), "print").select("id", "print", "component_id")


def drop_near_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                     max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each group, the one with the smallest id, with its own columns."""
    name = free_name(docs, "print")
    row = F.struct(*(F.col(c) for c in docs.columns))
    order = F.struct(F.col(id).isNull(), F.col(id), F.xxhash64(text))
    printed = with_fingerprint(docs, name, text, shingle_words)
    # Partial aggregation leaves one row per fingerprint and task before anything moves.
    single = stored(printed.groupBy(F.col(name).alias("print")).agg(F.min_by(row, order).alias("row")), "distinct-prints")
    leaders = group_prints(single.select(F.col(f"row.`{id}`").alias("id"), "print"), max_bits).where("print = leader")
    return single.join(leaders.select("print"), "print", "left_semi").select("row.*")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-copy group of every document of a folder's ``documents`` table."""
    found = groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
