"""Removal of passages that an earlier document already has, byte for byte.

A byte goes if it lies in a string of ``LENGTH`` (50) bytes that also starts in a
document with a smaller id. Equal strings are found in suffix arrays, but those
are built only where texts may agree, and never over the whole corpus at once:

1. Each string of 50 bytes has an anchor, its 16-byte piece with the smallest
   hash. Neighbouring strings mostly share theirs, and equal strings always do. A
   first exchange of anchor hashes tells which anchors two documents have.
2. Around those anchors only, the text is sent to the anchor's bucket, once for
   each distinct stretch and part of the corpus. Anchors found in many parts are
   spread further, by the longer core around them, so no common line gathers in
   one task.
3. A bucket lays stretches with the same core side by side, sorts their suffixes
   by linear grouping, and so finds all equal strings of 50 bytes and the smallest
   document that has each. Covered places go back to the part they came from.

The corpus is dealt into parts of about ``PART_BYTES`` by a hash; every exchange is
an ordinary Spark shuffle by part or bucket, with as many buckets as parts.

Defined results: null and empty texts have no bytes; documents with equal ids do
not cover each other; a null id counts as larger than all others; matches never
cross documents; repeated rows keep their number; an empty table gives an empty
result; other columns pass through ``drop_repeats``.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.suffix_order import ranges, suffix_order
from campusflow.llm.tables import free_name

LENGTH = 50
ANCHOR = 16
#: Anchor places that a string of LENGTH has.
REACH = LENGTH - ANCHOR + 1
#: Strings that are compared together differ by fewer than so many places around their anchor.
STEP = 8
CORE = LENGTH - STEP + 1
PART_BYTES = 4 << 20
#: Anchors found in more parts than this are spread by their core.
COMMON_PARTS = 64
CHUNK = 1 << 16
SORT_SYMBOLS = 300_000
NULL_ID = (1 << 63) - 1
#: Other columns travel as JSON, with times to the microsecond.
TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

BYTE_CODES = np.random.default_rng(0).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MIXERS = np.random.default_rng(1).integers(1, 1 << 63, 6, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(values: np.ndarray, mixer: int) -> np.ndarray:
    values = values * MIXERS[mixer]
    return values ^ (values >> np.uint64(29))


class Part:
    """The texts of one part, end to end, in an order that does not depend on how they arrived."""

    def __init__(self, docs: pd.DataFrame):
        self.docs = docs.sort_values(["id", "text_hash", "row"], ignore_index=True)
        raw = [t.encode("utf-8", "surrogatepass") if t else b"" for t in self.docs["text"]]
        self.raw = b"".join(raw)
        self.data = np.frombuffer(self.raw, np.uint8)
        self.sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        self.ends = np.cumsum(self.sizes)
        self.starts = self.ends - self.sizes
        self.ids = self.docs["id"].to_numpy(np.int64)

    def stretches(self) -> tuple[np.ndarray, ...]:
        """(start, count, anchor, hash) of each run of strings of LENGTH with one anchor."""
        allowed = np.zeros(len(self.data) + 1, np.int8)
        long = self.sizes >= LENGTH
        np.add.at(allowed, self.starts[long], 1)
        np.add.at(allowed, self.ends[long] - LENGTH + 1, -1)
        allowed = np.cumsum(allowed[:-1], dtype=np.int8).astype(bool)
        found = []
        for at in range(0, max(0, len(self.data) - LENGTH + 1), CHUNK):
            hashes, width = BYTE_CODES[self.data[at:at + CHUNK + LENGTH - 1]], 1
            while width < ANCHOR:
                hashes = mixed(hashes[:-width], width.bit_length()) + hashes[width:]
                width *= 2
            hashes = mixed(hashes, 0)
            # The place in the low half makes the first of equal hashes the smallest.
            least, width = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64), 1
            while width < REACH:
                step = min(width, REACH - width)
                least = np.minimum(least[:-step], least[step:])
                width += step
            anchors = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
            ok = allowed[at:at + len(anchors)]
            new = np.append(True, (anchors[1:] != anchors[:-1]) | (ok[1:] != ok[:-1]))
            first = np.flatnonzero(new)
            count = np.diff(np.append(first, len(anchors)))
            first, count = first[ok[first]], count[ok[first]]
            found.append((first + at, count, anchors[first] + at, hashes[anchors[first]]))
        if not found:
            return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
        start, count, anchor, hashed = map(np.concatenate, zip(*found))
        return start, count, anchor, hashed

    def anchors(self, start: np.ndarray, hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct anchor hashes, whether two documents here have each, and each stretch's number among them."""
        distinct, number = np.unique(hashed, return_inverse=True)
        ids = self.ids[np.searchsorted(self.ends, start, side="right")]
        low, high = np.full(len(distinct), NULL_ID), np.full(len(distinct), np.iinfo(np.int64).min)
        np.minimum.at(low, number, ids)
        np.maximum.at(high, number, ids)
        return distinct, low < high, number


def ask_anchors(part: int, docs: pd.DataFrame, buckets: int) -> pd.DataFrame:
    """A part's anchor hashes, by bucket."""
    texts = Part(docs)
    start, _, _, hashed = texts.stretches()
    distinct, shared, _ = texts.anchors(start, hashed)
    bucket = (distinct % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    rows = [(b, part, distinct[order[a:z]].tobytes(), shared[order[a:z]].tobytes()) for b, (a, z) in enumerate(zip(edges, edges[1:])) if z > a]
    return pd.DataFrame(rows, columns=["bucket", "part", "hashes", "shared"])


def answer_anchors(rows: pd.DataFrame) -> pd.DataFrame:
    """For each part, its anchors that other documents have too: 1, or 2 where many parts do."""
    rows = rows.sort_values("part", ignore_index=True)
    hashes = np.frombuffer(b"".join(rows["hashes"]), np.uint64)
    shared = np.frombuffer(b"".join(rows["shared"]), bool)
    distinct, number, parts = np.unique(hashes, return_inverse=True, return_counts=True)
    known = np.zeros(len(distinct), bool)
    known[number[shared]] = True
    verdict = np.where(parts > COMMON_PARTS, 2, (known | (parts > 1)).astype(int)).astype(np.uint8)[number]
    ends = np.cumsum([len(h) // 8 for h in rows["hashes"]])
    answers = []
    for part, a, z in zip(rows["part"], np.append(0, ends[:-1]), ends):
        yes = verdict[a:z] > 0
        answers.append((part, hashes[a:z][yes].tobytes(), verdict[a:z][yes].tobytes()))
    return pd.DataFrame(answers, columns=["part", "hashes", "verdicts"])


def core_pieces(lead: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut stretches into pieces of up to STEP strings at fixed distances from the anchor.

    Returns (stretch, first string, last string + 1, start of the core), places counted within the stretch.
    """
    found = []
    for n in range(-(-REACH // STEP)):
        first, last = np.maximum(0, lead - STEP * n - STEP + 1), np.minimum(count, lead - STEP * n + 1)
        some = np.flatnonzero(first < last)
        found.append((some, first[some], last[some], lead[some] - STEP * n))
    return tuple(map(np.concatenate, zip(*found)))


def ask_stretches(part: int, docs: pd.DataFrame, answers: pd.DataFrame, buckets: int) -> pd.DataFrame:
    """The text around shared anchors, by bucket; what is settled within the part goes along as ``covered``."""
    texts = Part(docs)
    start, count, anchor, hashed = texts.stretches()
    known = np.frombuffer(b"".join(answers["hashes"]), np.uint64)
    order = np.argsort(known)
    known, verdict = known[order], np.frombuffer(b"".join(answers["verdicts"]), np.uint8)[order]
    if not len(known) or not len(start):
        return pd.DataFrame(columns=ASK_COLUMNS)
    at = np.minimum(np.searchsorted(known, hashed), len(known) - 1)
    asked = known[at] == hashed
    start, count, lead, hashed, common = start[asked], count[asked], (anchor - start)[asked], hashed[asked], verdict[at[asked]] == 2
    owner, first, last, core = core_pieces(lead[common], count[common])
    wide = np.flatnonzero(common)[owner]
    core_at = start[wide] + core
    core_hash = np.fromiter((hash_bytes(texts.raw[a:a + CORE]) for a in core_at.tolist()), np.uint64, len(core_at))
    start, count, lead, hashed = (np.concatenate(x) for x in (
        (start[~common], start[wide] + first), (count[~common], last - first), (lead[~common], lead[wide] - first), (hashed[~common], core_hash)))
    ids = texts.ids[np.searchsorted(texts.ends, start, side="right")]
    # Of equal stretches only those of the smallest document ask; it covers the others.
    numbers: dict[bytes, int] = {}
    raw = texts.raw
    stretch = np.fromiter((numbers.setdefault(raw[a:z], len(numbers)) for a, z in zip(start.tolist(), (start + count + LENGTH - 1).tolist())), np.int64, len(start))
    least = np.full(len(numbers), NULL_ID)
    np.minimum.at(least, stretch, ids)
    asking = np.flatnonzero(ids == least[stretch])
    settled = np.flatnonzero(ids > least[stretch])
    bucket = (hashed % np.uint64(buckets)).astype(np.int64)
    asking = asking[np.lexsort((stretch[asking], bucket[asking]))]
    edges = np.searchsorted(bucket[asking], np.arange(buckets + 1))
    pack, rows = zstandard.ZstdCompressor(level=1).compress, []
    for b, (a, z) in enumerate(zip(edges, edges[1:])):
        if z > a:
            mine = asking[a:z]
            new = np.flatnonzero(np.append(True, np.diff(stretch[mine]) != 0))
            one = mine[new]
            text = b"".join(raw[s:e] for s, e in zip(start[one].tolist(), (start[one] + count[one] + LENGTH - 1).tolist()))
            rows.append((b, part, pack(text),
                         count[one].astype(np.uint8).tobytes(), lead[one].astype(np.int8).tobytes(), ids[one].tobytes(),
                         np.diff(np.append(new, len(mine))).astype("<u4").tobytes(), start[mine].astype("<u4").tobytes(), b""))
    if len(settled):
        places = np.stack([start[settled], start[settled] + count[settled] + LENGTH - 1], axis=1)
        rows.append((part % buckets, part, b"", b"", b"", b"", b"", b"", merged(places).astype("<u4").tobytes()))
    return pd.DataFrame(rows, columns=ASK_COLUMNS)


ASK_COLUMNS = ["bucket", "part", "text", "counts", "leads", "ids", "uses", "places", "covered"]


def hash_bytes(data: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little")


def merged(places: np.ndarray) -> np.ndarray:
    """Intervals (start, end) joined where they touch or overlap, in ascending order."""
    places = places[np.argsort(places[:, 0], kind="stable")]
    reach = np.maximum.accumulate(places[:, 1]) if len(places) else places[:, 1]
    first = np.flatnonzero(np.append(True, places[1:, 0] > reach[:-1])) if len(places) else np.zeros(0, int)
    return np.stack([places[first, 0], reach[np.append(first[1:], len(places))[:len(first)] - 1]], axis=1)


def equal_to_next(symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether the string of LENGTH at each place equals the one at the next place listed."""
    strings = np.lib.stride_tricks.sliding_window_view(symbols, LENGTH)
    same = np.zeros(max(0, len(places) - 1), bool)
    for a in range(0, len(same), CHUNK):
        some = strings[places[a:a + CHUNK + 1]]
        same[a:a + CHUNK] = (some[1:] == some[:-1]).all(axis=1)
    return same


def least_ids(stretches: list[bytes], counts: np.ndarray, leads: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For every string of LENGTH in distinct stretches, in order, the smallest id that has it."""
    offset = np.cumsum(counts) - counts
    least = np.repeat(ids, counts)
    owner, first, last, core = core_pieces(leads, counts)
    cores: dict[bytes, int] = {}
    group = np.fromiter((cores.setdefault(stretches[s][c:c + CORE], len(cores)) for s, c in zip(owner.tolist(), core.tolist())), np.int64, len(owner))
    several = np.bincount(group, minlength=len(cores))[group] > 1
    chosen = np.flatnonzero(several)
    chosen = chosen[np.argsort(group[chosen], kind="stable")]
    if not len(chosen):
        return least
    # Each group is a text: its pieces, each closed by a zero below all byte symbols.
    sizes = (last - first)[chosen] + LENGTH
    ends = np.cumsum(sizes)
    closes = ends[np.append(np.flatnonzero(np.diff(group[chosen])), len(chosen) - 1)]
    pieces = [stretches[s][a:z] for s, a, z in zip(owner[chosen].tolist(), first[chosen].tolist(), (last[chosen] + LENGTH - 1).tolist())]
    symbols = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8).astype(np.uint16) + np.uint16(1)
    symbols[ends - 1] = 0
    string_at = np.full(len(symbols), -1)  # the string of LENGTH that starts at each place
    string_at[ranges(ends - sizes, ends - LENGTH)] = ranges(offset[owner[chosen]] + first[chosen], offset[owner[chosen]] + last[chosen])
    begin = 0
    while begin < len(symbols):
        batch = closes[(closes > begin) & (closes <= begin + SORT_SYMBOLS)]
        batch = batch if len(batch) else closes[closes > begin][:1]
        order = suffix_order(symbols[begin:batch[-1]], batch - begin) + begin
        order = order[string_at[order] >= 0]
        same = equal_to_next(symbols, order)
        run = np.flatnonzero(np.append(True, ~same))[:len(order)]
        strings = string_at[order]
        smallest = np.minimum.reduceat(least[strings], run)
        least[strings] = np.repeat(smallest, np.diff(np.append(run, len(order))))
        begin = batch[-1]
    return least


def answer_stretches(rows: pd.DataFrame) -> pd.DataFrame:
    """For each part, the places that smaller documents cover."""
    rows = rows.sort_values("part", ignore_index=True)
    counts, leads = (np.frombuffer(b"".join(rows[c]), kind).astype(np.int64) for c, kind in (("counts", np.uint8), ("leads", np.int8)))
    ids, uses, places = (np.frombuffer(b"".join(rows[c]), kind) for c, kind in (("ids", np.int64), ("uses", "<u4"), ("places", "<u4")))
    answers = [(p, c) for p, c in zip(rows["part"], rows["covered"]) if c]
    if len(ids):
        unpack = zstandard.ZstdDecompressor().decompress
        text, ends = b"".join(unpack(t) for t in rows["text"] if t), np.cumsum(counts + LENGTH - 1)
        numbers: dict[bytes, int] = {}
        stretch = np.fromiter((numbers.setdefault(text[a:z], len(numbers)) for a, z in zip([0, *ends[:-1].tolist()], ends.tolist())), np.int64, len(ids))
        smallest = np.full(len(numbers), NULL_ID)
        np.minimum.at(smallest, stretch, ids)
        one = np.zeros(len(numbers), np.int64)
        one[stretch] = np.arange(len(stretch))
        least = least_ids(list(numbers), counts[one], leads[one], smallest)
        offset = np.cumsum(counts[one]) - counts[one]
        # Back to every place that asked: strings whose smallest document comes before its own.
        use = np.repeat(np.arange(len(ids)), uses)
        part = np.repeat(np.repeat(rows["part"].to_numpy(np.int64), [len(i) // 8 for i in rows["ids"]]), uses)
        hit = np.zeros(len(ids), bool)
        hit[np.repeat(np.arange(len(ids)), counts)[least[ranges(offset[stretch], offset[stretch] + counts)] < np.repeat(ids, counts)]] = True
        some = np.flatnonzero(hit[use])
        use, part, start = use[some], part[some], places[some].astype(np.int64)
        string = ranges(offset[stretch[use]], offset[stretch[use]] + counts[use])
        covered = least[string] < np.repeat(ids[use], counts[use])
        at, part = ranges(start, start + counts[use])[covered], np.repeat(part, counts[use])[covered]
        for p in np.unique(part):
            mine = at[part == p]
            answers.append((p, merged(np.stack([mine, mine + LENGTH], axis=1)).astype("<u4").tobytes()))
    return pd.DataFrame(answers, columns=["part", "covered"])


def cut_out(docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    """Each document's kept bytes and removal counts."""
    texts = Part(docs)
    change = np.zeros(len(texts.data) + 1, np.int32)
    covered = np.frombuffer(b"".join(answers["covered"]), "<u4").reshape(-1, 2).astype(np.int64)
    np.add.at(change, covered[:, 0], 1)
    np.add.at(change, covered[:, 1], -1)
    gone = np.cumsum(change[:-1]) > 0
    rows = []
    for a, z in zip(texts.starts, texts.ends):
        mask = gone[a:z]
        removed = int(mask.sum())
        runs = int((mask[1:] & ~mask[:-1]).sum() + mask[0]) if removed else 0
        rows.append((z - a, removed, runs, texts.data[a:z][~mask].tobytes() if removed else texts.raw[a:z]))
    out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
    return pd.concat([texts.docs[["row"]], out], axis=1)


def kept_bytes(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(row, n_bytes, n_removed, n_spans, kept) for every row; ``row`` is a struct of its columns but the text."""
    rest = [c for c in docs.columns if c != text]
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = size // PART_BYTES + 1
    texts = docs.select(
        F.coalesce(F.col(id).cast("long"), F.lit(NULL_ID)).alias("id"), F.xxhash64(text).alias("text_hash"), F.to_json(F.struct(*rest), TIMES).alias("row"), F.col(text).alias("text"),
    ).withColumn("part", F.pmod(F.xxhash64("id", "text_hash"), F.lit(parts)))
    by_part = texts.groupBy("part")

    def anchors(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return ask_anchors(int(key[0]), rows, parts)

    def stretches(key: tuple, rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        return ask_stretches(int(key[0]), rows, answers, parts)

    asked = by_part.applyInPandas(anchors, "bucket long, part long, hashes binary, shared binary")
    shared = asked.groupBy("bucket").applyInPandas(answer_anchors, "part long, hashes binary, verdicts binary")
    sent = by_part.cogroup(shared.groupBy("part")).applyInPandas(
        stretches, "bucket long, part long, " + ", ".join(f"{c} binary" for c in ASK_COLUMNS[2:]))
    covered = sent.groupBy("bucket").applyInPandas(answer_stretches, "part long, covered binary")
    cut = by_part.cogroup(covered.groupBy("part")).applyInPandas(cut_out, "row string, n_bytes long, n_removed long, n_spans long, kept binary")
    return cut.withColumn("row", F.from_json("row", docs.select(*rest).schema, TIMES))


def drop_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The same rows and columns, texts without the passages that smaller ids have; characters cut in half go too."""
    def characters(kept: pd.Series) -> pd.Series:
        return kept.map(lambda raw: bytes(raw).decode("utf-8", "ignore"))

    new_text = F.pandas_udf(characters, "string")("kept").alias(text)
    return kept_bytes(docs, id, text).select(*(new_text if c == text else F.col(f"row.`{c}`") for c in docs.columns))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What repeats earlier documents in a folder's ``documents`` table, and a digest of what is left."""
    cut = kept_bytes(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return cut.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
