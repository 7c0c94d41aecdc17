"""Aligning the tokens of two tokenizers, and counting which of them go together.

Both tokenizers read the same bytes, so their tokens fall into groups that begin and end
together, and two tokens are linked where their bytes overlap. How many documents hold a
linked pair says how well two vocabularies correspond.

The pairs are counted outside memory. Each block of documents writes its pair-document
records as sorted zstandard runs, one for each radix partition of the first tokenizer's
ids. One task for each partition merges the runs' pair counts through a heap, in order of
the first side; once an id has been passed, all its pairs and their highest count are
known, and every run gets back the counts of its own pairs. Blocks then add up the
contributions of their documents. Only a block's pairs and their numbers of documents
are shuffled by id, so an id that is in every document costs a few entries a block.

Both tokenizers are asked once for each distinct word: neither has tokens that reach
across a single space between two words.

Defined results: a text that is null or empty, or that one of the tokenizers does not
give back byte for byte, has no tokens; texts are read whole; repeated rows count as
documents of their own; other columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from campusflow.llm.tables import stored

#: Pair-document records of one block.
BLOCK_RECORDS = 2_000_000
#: Distinct words in each of a worker's two generations of remembered alignments.
REMEMBERED = 200_000
#: Characters of text whose words are looked up together.
TEXT_PART = 1_000_000
#: A single space between two words, and white space that makes others.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
OTHER_SPACE = re.compile(r"\A |\s | \s| \Z")

DOCUMENT = {"at": "long", "id": "string", "n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups_sha256": "string"}
#: A run holds pairs in order (as steps) with their numbers of documents, and the place in the
#: block and the number of links of each of these documents.
RUN = {"radix": "long", "pairs": "binary", "documents": "binary", "places": "binary", "links": "binary"}


def byte_alphabet() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + n): b for n, b in enumerate(others)}


def packed(values: np.ndarray, type: str) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values, type).tobytes())


def unpacked(raw: bytes, type: str) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(raw), type)


class Aligner:
    """Aligned tokens of a byte-level BPE tokenizer (a) and a sentencepiece model that adds a space in front (b)."""

    def __init__(self, path_a: str, path_b: str):
        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        letters = byte_alphabet()
        special = self.a.get_added_tokens_decoder()
        vocabulary = {i: token for token, i in self.a.get_vocab().items() if i not in special}
        self.bytes_a = {i: bytes(map(letters.__getitem__, token)) for i, token in vocabulary.items()}
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.width = len(self.bytes_b)
        self.known: dict[str, tuple | None] = {}
        self.older: dict[str, tuple | None] = {}

    def align(self, text: str, a: list[int], b: list[int]) -> tuple[str, bytes, int, int, int] | None:
        """(groups, linked pairs, tokens of a, tokens of b, number of groups), or None where the bytes differ.

        A pair is one number: the id of a, times the size of the other vocabulary, plus the id of b.
        """
        raw, bytes_a, bytes_b, width = text.encode("utf-8", "replace"), self.bytes_a, self.bytes_b, self.width
        if b"".join(map(bytes_a.__getitem__, a)) != raw or b"".join(map(bytes_b.__getitem__, b)) != raw:
            return None
        if len(a) == len(b) == 1:
            return f"{a[0]}|{b[0]}", np.array([a[0] * width + b[0]], "<u8").tobytes(), 1, 1, 1
        groups, links, i, j, end_a, end_b, first_a, first_b = [], [], 0, 0, len(bytes_a[a[0]]), len(bytes_b[b[0]]), 0, 0
        while True:
            links.append(a[i] * width + b[j])
            if end_a == end_b:
                groups.append(f"{','.join(map(str, a[first_a:i + 1]))}|{','.join(map(str, b[first_b:j + 1]))}")
                i, j = i + 1, j + 1
                if i == len(a):
                    return ";".join(groups), np.array(links, "<u8").tobytes(), len(a), len(b), len(groups)
                first_a, first_b = i, j
                end_a, end_b = end_a + len(bytes_a[a[i]]), end_b + len(bytes_b[b[j]])
            elif end_a < end_b:
                i += 1
                end_a += len(bytes_a[a[i]])
            else:
                j += 1
                end_b += len(bytes_b[b[j]])

    def learn(self, words: list[str]) -> None:
        """Remember the alignment of new words, each with a space in front."""
        spaced = [" " + word for word in words]
        a = self.a.encode_batch_fast(spaced, add_special_tokens=False)
        b = self.b.encode(words, num_threads=1)
        self.known.update((word, self.align(text, x.ids, y)) for word, text, x, y in zip(words, spaced, a, b))

    def aligned(self, texts: list[str | None]) -> list[list[tuple]]:
        """The alignments of each text's words; an empty list where the bytes differ."""
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        split = [[] if not text else BETWEEN_WORDS.split(text) if OTHER_SPACE.search(text) else text.split(" ") for text in texts]
        new = {word for words in split for word in words if word not in self.known}
        self.known.update((word, self.older[word]) for word in new if word in self.older)
        if new := [word for word in new if word not in self.known]:
            self.learn(new)
        found = [list(map(self.known.__getitem__, words)) for words in split]
        return [[] if None in words else words for words in found]


ALIGNERS: dict[tuple[str, str], Aligner] = {}


def aligner(path_a: str, path_b: str) -> Aligner:
    """The worker process's aligner for two tokenizer files, kept between tasks."""
    if (path_a, path_b) not in ALIGNERS:
        ALIGNERS[path_a, path_b] = Aligner(path_a, path_b)
    return ALIGNERS[path_a, path_b]


class Block:
    """Documents and their pair-document records, until there are enough to write them out."""

    def __init__(self, number: int):
        self.number, self.records = number, 0
        self.documents, self.pairs, self.links = [], [], []

    def add(self, id: str | None, words: list[tuple]) -> None:
        if not words:
            self.documents.append((len(self.documents), id, 0, 0, 0, 0, ""))
            self.pairs.append(np.zeros(0, np.int64))
            self.links.append(np.zeros(0, np.int64))
            return
        groups, linked, n_a, n_b, n_groups = zip(*words)
        linked = np.frombuffer(b"".join(linked), "<i8")
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        self.documents.append((len(self.documents), id, sum(n_a), sum(n_b), sum(n_groups), len(linked), digest))
        pairs, links = np.unique(linked, return_counts=True)
        self.pairs.append(pairs)
        self.links.append(links)
        self.records += len(pairs)

    def rows(self, width: int, radixes: int) -> Iterator[pd.DataFrame]:
        """The documents' counts, and a sorted run for each radix partition that has records."""
        yield pd.DataFrame(self.documents, columns=list(DOCUMENT)).assign(block=self.number, **dict.fromkeys(RUN))
        pairs, links = np.concatenate(self.pairs), np.concatenate(self.links)
        places = np.repeat(np.arange(len(self.pairs)), list(map(len, self.pairs)))
        radix = pairs // width % radixes
        order = np.lexsort((pairs, radix))
        pairs, links, places, radix = pairs[order], links[order], places[order], radix[order]
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        counts = np.diff(first, append=len(pairs))
        runs = []
        for r in np.unique(radix).tolist():
            a, b = np.searchsorted(radix, [r, r + 1])
            u, v = np.searchsorted(first, [a, b])
            runs.append((r, packed(np.diff(pairs[first[u:v]], prepend=0), "<i8"), packed(counts[u:v], "<u4"),
                         packed(places[a:b], "<u4"), packed(links[a:b], "<u4")))
        if runs:
            yield pd.DataFrame(runs, columns=list(RUN)).assign(block=self.number, **dict.fromkeys(DOCUMENT))


def by_first_side(run: int, pairs: np.ndarray, documents: np.ndarray, width: int) -> Iterator[tuple]:
    """A run's entries for each id of the first side, in order."""
    side = pairs // width
    edges = np.flatnonzero(np.diff(side, prepend=-1)).tolist()
    for a, b in zip(edges, [*edges[1:], len(pairs)]):
        yield int(side[a]), run, pairs[a:b], documents[a:b]


def merged_counts(runs: list[tuple[np.ndarray, np.ndarray]], width: int) -> list[np.ndarray]:
    """For each run's pairs: twice the documents that hold the pair in all runs, plus one if no pair of its first id has more."""
    answers = [[] for _ in runs]
    entries = heapq.merge(*(by_first_side(n, *run, width) for n, run in enumerate(runs)), key=itemgetter(0, 1))
    for _, found in groupby(entries, itemgetter(0)):
        _, sources, pairs, documents = zip(*found)
        _, number = np.unique(np.concatenate(pairs), return_inverse=True)
        counts = np.bincount(number, np.concatenate(documents)).astype(np.int64)
        answer = (2 * counts + (counts == counts.max()))[number]
        at = 0
        for run, own in zip(sources, pairs):
            answers[run].append(answer[at:at + len(own)])
            at += len(own)
    return [np.concatenate(answer) for answer in answers]


def align(docs: DataFrame, path_a: str, path_b: str, id: str = "doc_id", text: str = "text",
          block_records: int = BLOCK_RECORDS) -> DataFrame:
    """For each document: tokens of both sides, groups and links; how many links are the best of their first token; the sum of their counts.

    ``path_a`` is a byte-level BPE file of the tokenizers library, ``path_b`` a sentencepiece
    model. A link's count is the number of documents that hold its pair of ids linked; it is
    best if no other pair with its first id has a higher count. ``groups_sha256`` digests
    the groups, written as ``a1,a2|b1;a3|b2,b3``.
    """
    # Every merge takes one radix partition, so there are as many as the session deals shuffles to.
    radixes = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def write_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = aligner(path_a, path_b)
        block = Block(TaskContext.get().partitionId() << 32)
        for batch in batches:
            part = batch["text"].str.len().fillna(0).cumsum() // TEXT_PART
            for _, rows in batch.groupby(part):
                for key, words in zip(rows["id"], both.aligned(rows["text"].tolist())):
                    block.add(key, words)
                    if block.records >= block_records:
                        yield from block.rows(both.width, radixes)
                        block = Block(block.number + 1)
        if block.documents:
            yield from block.rows(both.width, radixes)

    def count_pairs(runs: pd.DataFrame) -> pd.DataFrame:
        width = aligner(path_a, path_b).width
        entries = [(np.cumsum(unpacked(p, "<i8")), unpacked(d, "<u4")) for p, d in zip(runs["pairs"], runs["documents"])]
        return runs[["block", "radix"]].assign(counts=[packed(c, "<i8") for c in merged_counts(entries, width)])

    def add_up(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        documents = block[block["radix"].isna()].sort_values("at", ignore_index=True)
        best, total = np.zeros(len(documents), np.int64), np.zeros(len(documents), np.int64)
        for run in block[block["radix"].notna()].merge(answers[["radix", "counts"]], on="radix").itertuples():
            counts = np.repeat(unpacked(run.counts, "<i8"), unpacked(run.documents, "<u4"))
            places, links = unpacked(run.places, "<u4"), unpacked(run.links, "<u4").astype(np.int64)
            np.add.at(total, places, links * (counts >> 1))
            np.add.at(best, places, links * (counts & 1))
        return documents[["id", "n_a", "n_b", "n_groups", "n_links"]].assign(
            n_best=best, count_sum=total, groups_sha256=documents["groups_sha256"])

    schema = ", ".join(f"{name} {type}" for name, type in ({"block": "long"} | RUN | DOCUMENT).items())
    source = docs.select(F.col(id).cast("string").alias("id"), F.col(text).alias("text"))
    blocks = stored(source.mapInPandas(write_runs, schema), "aligned-blocks")
    answers = (blocks.where("radix IS NOT NULL").select("block", "radix", "pairs", "documents")
               .groupBy("radix").applyInPandas(count_pairs, "block long, radix long, counts binary"))
    summed = blocks.drop("pairs").groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        add_up, "id string, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
    return summed.withColumn("id", F.col("id").cast(docs.schema[id].dataType)).withColumnRenamed("id", id)


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A folder's ``documents`` table aligned between two of the tokenizers that ``TOKENIZER_DIR`` holds."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    return align(spark.read.parquet(f"{folder}/documents.parquet"),
                 os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model"))
