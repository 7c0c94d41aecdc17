"""Phrases whose words occur together far more often than chance, by prefix-free parsing.

Texts are parsed into chunks that begin wherever a window of words hashes to a trigger
value. Copies therefore fall into the same chunks, whatever surrounds them, and each
distinct chunk is kept once with the number of times it was met. Chunks overlap by the
words that a phrase may reach past its first one; a phrase is counted where it begins,
so the overlap counts once.

Counting goes up in length over the distinct chunks: single words, then pairs of
frequent words, then longer phrases made of frequent pairs. A phrase is never more
frequent than its parts, so none is missed. Which parts are frequent reaches the tasks
as a bitmap of fixed size: it may let a rare part pass, but never holds back a frequent
one, and the counts of what passes are exact.

Defined results: a null or empty text has no words; a null language counts as ``und``;
repeated rows count each; texts are read whole; other columns are ignored; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.llm.tables import stored

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
#: Words between two triggers, on average.
CHUNK_WORDS = 64
#: Characters of text parsed together.
TEXT_PART = 2_000_000
#: Bits of the map of frequent parts: 16 MB.
MAP_BITS = 1 << 27

#: Marks the end of a piece; this byte is in no UTF-8 text.
BREAK = b"\xff"
#: ASCII letters in lower case, tabs as spaces, and a mark for every character that ends a piece.
LETTERS = bytes(range(256)).lower().translate(bytes.maketrans(b"\t.,;:!?\n\v\f\r", b" " + BREAK * 10))
MIX = np.uint64(0x9E3779B97F4A7C15)

COUNTS = "lang string, phrase binary, count long"


def numbered(words: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """The distinct words, and each word as its number among them."""
    distinct = list(dict.fromkeys(words))
    number = dict(zip(distinct, range(len(distinct))))
    return distinct, np.fromiter(map(number.__getitem__, words), np.int64, len(words))


def word_hashes(lang: str, words: list[bytes]) -> np.ndarray:
    seed = xxhash.xxh64_intdigest(lang.encode())
    return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words), np.uint64, len(words))


def joined_hashes(hashes: np.ndarray, words: int) -> np.ndarray:
    """A hash of each window of so many neighbouring words."""
    out = hashes[:len(hashes) - words + 1].copy()
    for n in range(1, words):
        out = (out ^ (out >> np.uint64(29))) * MIX + hashes[n:len(hashes) - words + 1 + n]
    return out ^ (out >> np.uint64(32))


def parse(lang: str, texts: list[str]) -> Iterator[tuple[bytes, int, int]]:
    """(chunk, its own words, all its words) of some texts; breaks count as words here."""
    words = [text.encode("utf-8", "replace").translate(LETTERS).replace(BREAK, b" \xff ").split(b" ") for text in texts]
    words = [[w for w in found if w] for found in words]
    distinct, numbers = numbered([w for found in words for w in found])
    hashes, at, reach = word_hashes(lang, distinct), 0, MAX_WORDS - 1
    for found in words:
        own = hashes[numbers[at:at + len(found)]]
        at += len(found)
        triggers = np.flatnonzero(joined_hashes(own, reach) % np.uint64(CHUNK_WORDS) == 0) if len(own) >= reach else []
        starts = np.unique([0, *triggers]).tolist() if len(own) else []
        for start, end in zip(starts, [*starts[1:], len(found)]):
            chunk = found[start:end + reach]
            yield b" ".join(chunk), end - start, len(chunk)


def chunks(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """(lang, chunk, own, size, times): the distinct chunks and how often each was met."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, rows in batch.groupby("lang"):
                part = rows["text"].str.len().cumsum() // TEXT_PART
                for _, texts in rows["text"].groupby(part):
                    met = Counter(parse(language, texts.tolist()))
                    yield pd.DataFrame([(*chunk, times, language) for chunk, times in met.items()],
                                       columns=["chunk", "own", "size", "times", "lang"])

    rows = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text")).where("text <> ''")
    met = rows.mapInPandas(cut, "chunk binary, own long, size long, times long, lang string")
    return met.groupBy("lang", "chunk", "own", "size").agg(F.sum("times").alias("times"))


def bitmap(frequent: DataFrame) -> np.ndarray:
    """A map of ``MAP_BITS`` bits in which the place of every frequent (lang, phrase) is set."""
    @F.pandas_udf("long")
    def places(langs: pd.Series, phrases: pd.Series) -> pd.Series:
        out = pd.Series(0, index=phrases.index)
        for language, rows in phrases.groupby(langs):
            distinct, numbers = numbered([w for phrase in rows for w in phrase.split(b" ")])
            words = len(rows.iloc[0].split(b" "))
            found = joined_hashes(word_hashes(language, distinct)[numbers], words)[::words]
            out[rows.index] = (found % np.uint64(MAP_BITS)).astype(np.int64) + 1  # SQL's bitmaps count from one
        return out

    at = frequent.select(places("lang", "phrase").alias("at"))
    parts = at.groupBy(F.bitmap_bucket_number("at").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
    out = np.zeros(MAP_BITS // 8, np.uint8)
    for row in parts.collect():  # pieces of 4 KB, as many as the map has at most
        first = (row["bucket"] - 1) * len(row["bits"])
        out[first:first + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return out


def is_set(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes % np.uint64(MAP_BITS)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def count_in_chunks(parsed: DataFrame, lengths: range, frequent: Callable[[], np.ndarray] | None) -> DataFrame:
    """(lang, phrase, count) of phrases of the given lengths whose parts one word shorter than the first length are frequent."""
    part = lengths[0] - 1

    def count(language: str, rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        words = b" ".join(rows["chunk"]).split(b" ")
        distinct, numbers = numbered(words)
        sizes = rows["size"].to_numpy()
        ends = np.repeat(np.cumsum(sizes), sizes)
        place = np.arange(len(words))
        own = place < np.repeat(np.cumsum(sizes) - sizes + rows["own"].to_numpy(), sizes)
        times = np.repeat(rows["times"].to_numpy(), sizes)
        real = np.array([w != BREAK for w in distinct])[numbers]
        if part:
            known = np.zeros(len(words), bool)
            known[:len(words) - part + 1] = is_set(frequent(), joined_hashes(word_hashes(language, distinct)[numbers], part))
        else:
            known = real
        codes, at = numbers, place[real & own]  # phrases of the length at hand, by the place of their first word
        for length in range(1, lengths[-1] + 1):
            if length > 1:
                at = at[(at + length <= ends[at])]
                at = at[real[at + length - 1]]
            if length > part:
                at = at[known[at + length - part] if part else slice(None)]
            elif length == part:
                at = at[known[at]]
            if not len(at):
                return
            if length > 1:
                _, code = np.unique(codes[at] * len(distinct) + numbers[at + length - 1], return_inverse=True)
                codes = np.zeros(len(words), np.int64)
                codes[at] = code
            if length in lengths:
                weight = np.bincount(codes[at], times[at])
                first = np.zeros(len(weight), np.int64)
                first[codes[at]] = at
                met = np.flatnonzero(weight)  # single words are numbered whether they begin here or not
                yield pd.DataFrame({"lang": language, "phrase": [b" ".join(words[a:a + length]) for a in first[met].tolist()],
                                    "count": weight[met].astype(np.int64)})

    def count_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, rows in batch.groupby("lang"):
                yield from count(language, rows)

    return parsed.mapInPandas(count_all, COUNTS).groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def frequent_phrases(docs: DataFrame, text: str, lang: str, min_count: int) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, count) of every phrase met ``min_count`` times, and (lang, n), the words of each language."""
    spark = docs.sparkSession
    parsed = stored(chunks(docs, text, lang), "chunks")
    words = stored(count_in_chunks(parsed, range(1, 2), None), "words")
    found = words.where(F.col("count") >= min_count)
    last = found
    for lengths in (range(2, 3), range(3, MAX_WORDS + 1)):
        shared = spark.sparkContext.broadcast(bitmap(last))
        counted = count_in_chunks(parsed, lengths, lambda shared=shared: shared.value)
        last = stored(counted.where(F.col("count") >= min_count), "phrases")
        found = found.unionByName(last)
    return found, words.groupBy("lang").agg(F.sum("count").alias("n"))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``MAX_WORDS`` words by score: (lang, rank, phrase, a, l, r, n, score).

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the cut that scores lowest, and ``n`` all
    words; the score is 1000 a n / (l r), rounded down. A phrase that a longer one always holds is left out.
    """
    counted, totals = frequent_phrases(docs, text, lang, min_count)
    counted = stored(counted.select("lang", F.col("phrase").cast("string").alias("phrase"), "count"), "frequent")
    words = F.split("phrase", " ", -1)
    phrases = counted.withColumn("words", words).where(F.size("words") > 1).withColumnRenamed("count", "a")

    def joined(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    size = F.size("words")
    # Every shorter phrase of two words or more inside each phrase.
    inside = phrases.where(size > 2).select("lang", "a", "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("length")).select(
        "lang", "a", "words", "length", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("start")).select(
        "lang", joined(F.col("start"), F.col("length")).alias("phrase"), "a")
    always = inside.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = phrases.join(always, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") < F.col("a")))

    cuts = kept.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, size - F.col("k")).alias("right"))
    left = counted.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l"))
    right = counted.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r"))
    wide = "decimal(38,0)"
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang").withColumn(
        "score", F.expr(f"CAST(CAST(a AS DECIMAL(19,0)) * 1000 * CAST(n AS DECIMAL(14,0)) AS {wide}) "
                        f"div CAST(CAST(l AS DECIMAL(18,0)) * CAST(r AS DECIMAL(18,0)) AS {wide})"))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return lowest.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The leading collocations of each language in a folder's ``documents`` table."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
