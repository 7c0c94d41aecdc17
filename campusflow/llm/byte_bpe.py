"""Byte-level BPE in SQL, run by DuckDB inside each task.

Texts are split into words. The distinct words of a batch become rows of
(word, position, token), and a recursive query joins neighbouring tokens with the
merge table and contracts each word's leftmost pair of lowest rank, one pair per
word and step, until no word has a pair left. Ids turn back into bytes by a join
with the vocabulary and an ordered aggregation.

Defined results: a null or empty text has no ids and decodes to no bytes; texts
are read whole; repeated rows are encoded alike; other columns pass through.
"""

from __future__ import annotations

import base64
import os
import re

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.tables import stored

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same words for texts of Latin-1 characters, with their letters, digits and white
#: space written out: Python's own matcher takes half the time, but has no such classes.
LETTER, DIGIT, SPACE = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾", r" \t\n\v\f\r\x85\xa0"
LATIN_SPLIT = (f"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTER}]+| ?[{DIGIT}]+| ?[^{SPACE}{LETTER}{DIGIT}]+"
               f"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Distinct words in each of a worker's two generations of remembered ids.
REMEMBERED = 400_000
#: Characters of text encoded, and tokens decoded, by one query.
TEXT_PART = 4_000_000
TOKEN_PART = 1_000_000

MERGE_WORDS = """
WITH RECURSIVE state AS (
    SELECT word, pos, token, true AS open FROM letters
    UNION ALL
    SELECT * FROM (
        WITH pairs AS (
            SELECT s.word, s.pos, s.token, s.prior, (m.merged::BIGINT << 32) + s.pos AS pair
            FROM (SELECT word, pos, token, lead(token) OVER w AS following, lag(pos) OVER w AS prior
                  FROM state WHERE open WINDOW w AS (PARTITION BY word ORDER BY pos)) s
            LEFT JOIN merges m ON m.tokens = (s.token::BIGINT << 32) + s.following),
        best AS (SELECT word, (min(pair) >> 32)::INTEGER AS merged, (min(pair) & 4294967295)::INTEGER AS pos FROM pairs GROUP BY word)
        SELECT p.word, p.pos, CASE WHEN p.pos = b.pos THEN b.merged ELSE p.token END, b.pos IS NOT NULL
        FROM pairs p JOIN best b USING (word)
        WHERE b.pos IS NULL OR p.prior IS DISTINCT FROM b.pos))
SELECT word, list(token ORDER BY pos) AS ids FROM state WHERE NOT open GROUP BY word ORDER BY word
"""
DECODE = """
SELECT doc, string_agg(piece, '') AS bytes
FROM (SELECT t.doc, v.piece FROM tokens t JOIN vocabulary v ON v.id = t.id ORDER BY t.doc, t.pos)
GROUP BY doc
"""


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


class ByteBpe:
    """A rank file's vocabulary and merges as tables of an in-memory database."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        merges = [(ranks[t[:cut]], ranks[t[cut:]], rank) for t, rank in ranks.items() for cut in range(1, len(t))
                  if t[:cut] in ranks and t[cut:] in ranks]
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.split_any = regex.compile(SPLIT).findall
        self.split_latin = re.compile(LATIN_SPLIT).findall
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "500MB"})
        first, second, merged = np.array(merges, np.int64).T
        self.create("merges", pa.table({"tokens": (first << 32) + second, "merged": merged.astype(np.int32)}))
        # Bytes are kept as the 256 first characters, which aggregate as text.
        self.create("vocabulary", pa.table({"id": pa.array(ranks.values(), pa.int32()), "piece": [t.decode("latin-1") for t in ranks]}))

    def create(self, name: str, rows: pa.Table) -> None:
        self.db.register("incoming", rows)
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM incoming")
        self.db.unregister("incoming")

    def split(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self.split_any(text)
        return self.split_latin(text)

    def learn(self, words: list[str]) -> None:
        """Encode new words by the recursive query."""
        raw = [w.encode("utf-8", "replace") for w in words]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        starts = np.cumsum(sizes) - sizes
        letters = pa.table({"word": np.repeat(np.arange(len(raw), dtype=np.int32), sizes),
                            "pos": (np.arange(sizes.sum()) - np.repeat(starts, sizes)).astype(np.int32),
                            "token": self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]})
        self.db.register("letters", letters)
        ids = self.db.sql(MERGE_WORDS).to_arrow_table()["ids"].combine_chunks()
        self.db.unregister("letters")
        flat, ends = ids.flatten().to_numpy().astype("<u4").tobytes(), (ids.offsets.to_numpy() - ids.offsets[0].as_py()).tolist()
        self.known.update((w, flat[4 * a:4 * b]) for w, a, b in zip(words, ends, ends[1:]))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        split = [self.split(t or "") for t in texts]
        found = [list(map(self.known.get, words)) for words in split]
        if new := {w for words, ids in zip(split, found) if None in ids for w, i in zip(words, ids) if i is None}:
            self.known.update((w, self.older[w]) for w in new & self.older.keys())
            if new := new - self.known.keys():
                self.learn(list(new))
            found = [list(map(self.known.get, words)) if None in ids else ids for words, ids in zip(split, found)]
        return list(map(b"".join, found))

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """The bytes that each text's ids stand for."""
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = np.cumsum(sizes) - sizes
        self.db.register("tokens", pa.table({
            "doc": np.repeat(np.arange(len(ids), dtype=np.int32), sizes), "pos": np.arange(sizes.sum()) - np.repeat(starts, sizes),
            "id": np.frombuffer(b"".join(ids), "<u4").astype(np.int32)}))
        found = dict(self.db.execute(DECODE).fetchall())
        self.db.unregister("tokens")
        return [found.get(n, "").encode("latin-1") for n in range(len(ids))]


CODERS: dict[str, ByteBpe] = {}


def coder(path: str) -> ByteBpe:
    """The worker process's coder for a rank file, kept between tasks."""
    if path not in CODERS:
        CODERS[path] = ByteBpe(path)
    return CODERS[path]


def parts(sizes: list[int], most: int) -> list[slice]:
    """Slices of neighbouring items whose sizes add up to about ``most``; each has one item at least."""
    group = np.cumsum(sizes) // most
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    return [slice(a, b) for a, b in zip(edges, edges[1:]) if b > a]


def encode_texts(texts: list[str | None], ranks: str) -> list[bytes]:
    bpe = coder(ranks)
    return [ids for part in parts([len(t or "") for t in texts], TEXT_PART) for ids in bpe.encode(texts[part])]


def decode_ids(ids: list[bytes], ranks: str) -> list[bytes]:
    bpe = coder(ranks)
    return [raw for part in parts([len(i) // 4 for i in ids], TOKEN_PART) for raw in bpe.decode(ids[part])]


def encode(docs: DataFrame, name: str = "ids", text: str = "text", ranks: str | None = None) -> DataFrame:
    """Add a column of token ids, as the bytes of little-endian unsigned 32-bit integers."""
    ranks = ranks or default_ranks()

    def ids_of(texts: pd.Series) -> pd.Series:
        return pd.Series(encode_texts(texts.tolist(), ranks), dtype=object)

    return docs.withColumn(name, F.pandas_udf(ids_of, "binary")(F.col(text)))


def decode(docs: DataFrame, name: str = "bytes", ids: str = "ids", ranks: str | None = None) -> DataFrame:
    """Add a column of the bytes that a column of token ids stands for; null ids: none."""
    ranks = ranks or default_ranks()

    def bytes_of(values: pd.Series) -> pd.Series:
        return pd.Series(decode_ids([v or b"" for v in values], ranks), dtype=object)

    return docs.withColumn(name, F.pandas_udf(bytes_of, "binary")(F.col(ids)))


def byte_bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the ids, and of what they decode to, for every document of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    # Stored, because Spark would encode every text a second time for the decoder.
    coded = decode(stored(encode(docs).drop("text"), "ids"))
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))
