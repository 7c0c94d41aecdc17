"""Packing documents into training sequences of a fixed length.

Documents become token ids with an end token; only those longer than a sequence
are cut. The pieces are dealt out evenly to groups of about ``GROUP_PIECES``, and
each group is packed on its own: best fit, longest first, then a local search that
drains the emptiest sequence into the others. A piece moves to the fullest sequence that
takes it, or is exchanged for one or two shorter ones, so that a fuller sequence becomes
fuller (the sum of squared fills rises) and the emptiest ones vanish.

Defined results: a null or empty text is one piece holding just the end token;
repeated rows are packed once each; null ids are packed like others; an empty
table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.tables import stored
from campusflow.llm.tokens import REMEMBERED, default_tokenizer, encoder

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
GROUP_PIECES = 8192
#: Documents whose ids a worker holds at once.
BATCH_DOCS = 512


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Bins of item numbers: longest first, each into the fullest bin that takes it."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []  # (free space, bin), sorted
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = bisect_left(room, (lengths[item], -1))
        free, target = room.pop(at) if at < len(room) else (size, len(bins))
        if target == len(bins):
            bins.append([])
        bins[target].append(item)
        if free > lengths[item]:
            insort(room, (free - lengths[item], target))
    return bins


class Sequences:
    """Sequences being packed, with their pieces by length and the room that each has left.

    A sequence holds few distinct lengths (their sum is at most its size), so a fitting
    piece or pair is looked up, however many short pieces there are.
    """

    def __init__(self, bins: list[list[int]], lengths: list[int], size: int):
        self.lengths, self.size = lengths, size
        self.held: list[dict[int, list[int]]] = [{} for _ in bins]
        self.fill = [0] * len(bins)
        for n, pieces in enumerate(bins):
            for piece in pieces:
                self.put(piece, n)
        self.room = sorted((size - fill, n) for n, fill in enumerate(self.fill) if fill < size)

    def put(self, piece: int, sequence: int) -> None:
        self.held[sequence].setdefault(self.lengths[piece], []).append(piece)
        self.fill[sequence] += self.lengths[piece]

    def take(self, length: int, sequence: int) -> int:
        same = self.held[sequence][length]
        piece = same.pop()
        if not same:
            del self.held[sequence][length]
        self.fill[sequence] -= length
        return piece

    def swap(self, source: int, length: int, target: int, back: tuple[int, ...]) -> None:
        """Give the target a piece of the source, for pieces of the given lengths."""
        del self.room[bisect_left(self.room, (self.size - self.fill[target], target))]
        returned = [self.take(n, target) for n in back]
        self.put(self.take(length, source), target)
        for piece in returned:
            self.put(piece, source)
        if self.fill[target] < self.size:
            insort(self.room, (self.size - self.fill[target], target))

    def exchange(self, length: int, target: int) -> tuple[int, ...] | None:
        """One or two lengths in the target that a longer piece can replace, leaving the least room."""
        least, best = length - (self.size - self.fill[target]), None
        inside = sorted(self.held[target])
        at = bisect_left(inside, least)
        if at < len(inside) and inside[at] < length:
            best = (inside[at],)
        for n, first in enumerate(inside):
            at = bisect_left(inside, max(least - first, first), n)
            if at < len(inside) and inside[at] == first and len(self.held[target][first]) < 2:
                at += 1
            if at < len(inside) and first + inside[at] < (sum(best) if best else length):
                best = (first, inside[at])
        return best

    def drain(self, source: int) -> bool:
        """Hand the source's pieces to fuller sequences, longest first, by moves and exchanges, while any is possible.

        Returns whether anything changed.
        """
        del self.room[bisect_left(self.room, (self.size - self.fill[source], source))]
        stuck: set[int] = set()
        changed = False
        while lengths := self.held[source].keys() - stuck:
            length = max(lengths)
            at = bisect_left(self.room, (length, -1))
            if at < len(self.room) and self.fill[self.room[at][1]] + length > self.fill[source]:  # the fullest that takes it
                self.swap(source, length, self.room[at][1], ())
                changed = True
                continue
            for _, target in reversed(self.room):
                if self.fill[target] >= self.fill[source] and (back := self.exchange(length, target)):
                    self.swap(source, length, target, back)
                    changed = True
                    break
            else:
                stuck.add(length)
        if self.fill[source]:
            insort(self.room, (self.size - self.fill[source], source))
        return changed


def local_search(bins: list[list[int]], lengths: list[int], size: int) -> list[list[int]]:
    """The same pieces in fewer sequences: the emptiest one is drained into the others, again and again.

    Every move or exchange makes a fuller sequence fuller, so the sum of squared fills rises. A
    sequence that keeps something waits until the next one has been tried. The search ends when
    that one can hand over nothing, or when less room is left than a sequence takes, so that
    none can vanish any more.
    """
    packed = Sequences(bins, lengths, size)
    waiting = None
    while sum(room for room, _ in packed.room) >= size:
        source = next((n for _, n in reversed(packed.room) if n != waiting), None)
        if source is None or not packed.drain(source):
            break
        waiting = source if packed.fill[source] else None
    return [[piece for same in held.values() for piece in same] for held in packed.held if held]


def pieces(docs: DataFrame, id: str, text: str, tokenizer: str, end_token: int, size: int, remembered: int) -> DataFrame:
    """(id, piece, start, length, ids) of every document's pieces."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer, remembered).encode
        for batch in (b.iloc[at:at + BATCH_DOCS] for b in batches for at in range(0, len(b), BATCH_DOCS)):
            rows = []
            for at, value in enumerate(batch["text"]):
                ids = np.append(encode(value), np.uint32(end_token)).astype("<u4")
                rows += [(at, n, start, len(part := ids[start:start + size]), part.tobytes())
                         for n, start in enumerate(range(0, len(ids), size))]
            out = pd.DataFrame(rows, columns=["at", "piece", "start", "length", "ids"])
            out.insert(0, "id", batch["id"].take(out.pop("at")).array)
            yield out

    source = docs.select(F.col(id).cast("string").alias("id"), F.col(text).alias("text"))
    cut_up = source.mapInPandas(cut, "id string, piece int, start long, length long, ids binary")
    return cut_up.withColumn("id", F.col("id").cast(docs.schema[id].dataType))


def pack(docs: DataFrame, id: str = "doc_id", text: str = "text", tokenizer: str | None = None,
         end_token: int = END_TOKEN, size: int = SEQUENCE_TOKENS, remembered: int = REMEMBERED) -> DataFrame:
    """Pieces with their token ids, the sequence and the offset in it that each one takes.

    ``ids`` holds little-endian unsigned 32-bit integers. A sequence is its pieces' ids in
    the order of their offsets. ``remembered`` bounds the words whose ids a worker keeps;
    it changes cost, not results.
    """
    found = pieces(docs, id, text, tokenizer or default_tokenizer(), end_token, size, remembered)
    cut = stored(found.withColumns({"ids_crc32": F.crc32("ids"), "row": F.monotonically_increasing_id()}), "pieces")
    groups = cut.count() // GROUP_PIECES + 1

    def pack_group(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["id", "piece", "ids_crc32"], ignore_index=True)
        lengths = group["length"].tolist()
        bins = local_search(best_fit(lengths, size), lengths, size)
        order = np.array([i for b in bins for i in b])
        out = group.iloc[order][["row", "length"]]
        out["sequence_id"] = (int(key[0]) << 32) + np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        out["offset"] = out.groupby("sequence_id")["length"].cumsum() - out["length"]
        return out.drop(columns="length")

    # Places are found from lengths alone, so a group stays small; the ids join them afterwards.
    dealt = cut.select("row", "id", "piece", "ids_crc32", "length",
                       F.pmod(F.xxhash64("id", "piece", "ids_crc32", "length"), F.lit(groups)).alias("group"))
    places = dealt.groupBy("group").applyInPandas(pack_group, "row long, sequence_id long, offset long")
    return cut.drop("ids_crc32").join(places.hint("shuffle_hash"), "row").drop("row")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of a folder's ``documents`` table lies in the packed sequences, with a checksum of its ids."""
    packed = pack(spark.read.parquet(f"{folder}/documents.parquet"))
    return packed.select(F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
