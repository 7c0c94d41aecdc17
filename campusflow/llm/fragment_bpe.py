"""BPE encoding and decoding with word ends, by cutting words where no merge can reach.

A merge only ever makes a token of the vocabulary. Two neighbouring bytes that stand
side by side in no token are therefore never joined, and a word can be cut between
them: its fragments are encoded on their own, each distinct fragment once, and their
ids put one after the other. Within a fragment the pair that was learned first is
merged, leftmost first, until no pair is left.

Works with tokenizer files that hold a BPE model with a mark for word ends, over the
byte alphabet, as lower-casing word-level tokenizers do.

Defined results: a null or empty text has no ids and decodes to an empty text; null
ids decode to null; texts are read whole, however long, and a word of n letters takes
n log n steps; repeated rows are encoded alike; other columns pass through, and the
new column's name must be free; an empty table gives an empty table.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.tables import new_column, stored

#: Distinct words in each of a worker's two generations of remembered ids: about 80 MB in all.
#: Fewer take less memory and more CPU time.
REMEMBERED = 200_000
#: Characters of text whose words are looked up together.
TEXT_PART = 2_000_000
#: Fragments above this many bytes are merged through a priority queue.
SHORT = 64
NO_PAIR = 1 << 30

#: The bytes that stand for themselves in the vocabulary's alphabet; the others follow from U+0100 on.
OWN_LETTER = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: The letters, digits and white space among the lower-case Latin-1 characters, for Python's own
#: matcher: it takes a third of the time on such texts, but has no Unicode classes.
LETTER, DIGIT, SPACE = "a-zªµºß-öø-ÿ", "0-9²³¹¼½¾", r" \t\n\v\f\r\x85\xa0"
CLASSES = {r"[\p{L}]": f"[{LETTER}]", r"[\p{N}]": f"[{DIGIT}]", r"[^\s\p{L}\p{N}]": f"[^{SPACE}{LETTER}{DIGIT}]"}


def byte_alphabet() -> list[str]:
    """The letter that stands for each byte."""
    others = iter(range(256, 512))
    return [chr(b if b in OWN_LETTER else next(others)) for b in range(256)]


def merge_long(ids: list[int], ranks: dict[tuple[int, int], int], made: list[int]) -> list[int]:
    """Merge the leftmost pair of lowest rank until none is left: a queue of pairs over a linked list."""
    before, after = list(range(-1, len(ids) - 1)), [*range(1, len(ids)), -1]
    queue = [(rank, at) for at, pair in enumerate(zip(ids, ids[1:])) if (rank := ranks.get(pair)) is not None]
    heapq.heapify(queue)
    while queue:
        rank, at = heapq.heappop(queue)
        right = after[at]
        if ids[at] < 0 or right < 0 or ranks.get((ids[at], ids[right])) != rank:
            continue  # one of the two has been merged since
        ids[at], ids[right], after[at] = made[rank], -1, after[right]
        if after[at] >= 0:
            before[after[at]] = at
        for left in (before[at], at):
            if left >= 0 and after[left] >= 0 and (rank := ranks.get((ids[left], ids[after[left]]))) is not None:
                heapq.heappush(queue, (rank, left))
    return ids


class FragmentBpe:
    """A tokenizer file's vocabulary, merges and certain cuts."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stated = json.load(file)
        vocabulary, end = stated["model"]["vocab"], stated["model"]["end_of_word_suffix"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in stated["model"]["merges"]]
        self.ranks = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.made = np.array([vocabulary[a + b] for a, b in pairs])
        keys = np.array([(a << 32) + b for a, b in self.ranks])
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = np.append(keys[order], -1), np.append(np.arange(len(keys))[order], NO_PAIR)

        alphabet = byte_alphabet()
        self.byte_ids = np.array([vocabulary[letter] for letter in alphabet])
        self.last_byte_ids = np.array([vocabulary[letter + end] for letter in alphabet])
        byte_of = {letter: b for b, letter in enumerate(alphabet)}
        self.side_by_side = np.zeros((256, 256), bool)
        for token in vocabulary:
            inner = [byte_of[letter] for letter in token.removesuffix(end)]
            self.side_by_side[inner[:-1], inner[1:]] = True

        self.special = {t["content"]: t["id"] for t in stated["added_tokens"]}
        self.at_special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        words = stated["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split_any = regex.compile(words).findall
        for classes, letters in CLASSES.items():
            words = words.replace(classes, letters)
        self.split_latin = re.compile(words).findall
        names = {i: token for token, i in (vocabulary | self.special).items()}
        self.names = np.array([names.get(i, "") for i in range(max(names) + 1)], object)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merge(self, ids: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """Merge each fragment's leftmost pair of lowest rank, in all fragments at once, until none is left.

        ``cuts`` is true at the first id of each fragment. An id that was merged into the one before it becomes -1.
        """
        out, place, part = np.full(len(ids), -1), np.arange(len(ids)), np.cumsum(cuts)
        sizes = np.bincount(part)
        for long in np.flatnonzero(sizes > SHORT):
            inside = part == long
            out[inside] = merge_long(ids[inside].tolist(), self.ranks, self.made)
        rest = sizes[part] <= SHORT
        ids, place, part = ids[rest], place[rest], part[rest]
        while len(ids):
            pairs = (ids[:-1] << 32) + ids[1:]
            at = np.searchsorted(self.pair_keys[:-1], pairs)
            ranks = np.full(len(ids), NO_PAIR)
            ranks[:-1] = np.where((self.pair_keys[at] == pairs) & (part[:-1] == part[1:]), self.pair_ranks[at], NO_PAIR)
            first = np.flatnonzero(np.diff(part, prepend=-1))
            best = np.minimum.reduceat((ranks << 32) + np.arange(len(ids)), first)
            open_ = (best >> 32) < NO_PAIR
            left = best[open_] & 0xFFFFFFFF
            ids[left] = self.made[best[open_] >> 32]
            going_on = np.repeat(open_, np.diff(first, append=len(ids)))
            out[place[~going_on]] = ids[~going_on]
            going_on[left + 1] = False
            ids, place, part = ids[going_on], place[going_on], part[going_on]
        return out

    def learn(self, words: list[str]) -> None:
        """Remember the ids of new words."""
        raw = [word.encode("utf-8", "replace") for word in words]
        ends = np.cumsum(list(map(len, raw)))
        letters = np.frombuffer(b"".join(raw), np.uint8)
        ids = self.byte_ids[letters]
        ids[ends - 1] = self.last_byte_ids[letters[ends - 1]]
        cuts = np.append(True, ~self.side_by_side[letters[:-1], letters[1:]])
        cuts[ends[:-1]] = True
        ids = self.merge(ids, cuts)
        stops = (4 * np.cumsum(ids >= 0)[ends - 1]).tolist()
        flat = ids[ids >= 0].astype("<u4").tobytes()
        self.known.update((word, flat[a:b]) for word, a, b in zip(words, [0, *stops], stops))

    def encode_plain(self, texts: list[str]) -> list[bytes]:
        """The ids of texts without special tokens, as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        split = []
        for text in texts:
            if not text.isascii():
                text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # lower() gives words that end in it another sigma
            text = text.lower()
            try:
                text.encode("latin-1")
                split.append(self.split_latin(text))
            except UnicodeEncodeError:
                split.append(self.split_any(text))
        found = [list(map(self.known.get, words)) for words in split]
        missing = [(words, ids, at) for words, ids in zip(split, found) if None in ids for at, i in enumerate(ids) if i is None]
        if new := {words[at] for words, _, at in missing}:
            self.known.update((word, self.older[word]) for word in new if word in self.older)
            if new := [word for word in new if word not in self.known]:
                self.learn(new)
            for words, ids, at in missing:
                ids[at] = self.known[words[at]]
        return list(map(b"".join, found))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Each text's ids; special tokens named in a text count as such."""
        pieces, marks, counts = [], [], []
        for text in texts:
            text, at, before = text or "", 0, len(pieces)
            for found in self.at_special.finditer(text) if "<|" in text else ():
                pieces.append(text[at:found.start()])
                marks.append(np.uint32(self.special[found[0]]).tobytes())
                at = found.end()
            pieces.append(text[at:])
            marks.append(b"")
            counts.append(len(pieces) - before)
        sizes = np.cumsum(list(map(len, pieces))) // TEXT_PART
        edges = [0, *(np.flatnonzero(np.diff(sizes)) + 1), len(pieces)]
        plain = iter([ids for a, b in zip(edges, edges[1:]) for ids in self.encode_plain(pieces[a:b])])
        mark = iter(marks)
        return [np.frombuffer(b"".join(next(plain) + next(mark) for _ in range(count)), "<i4") for count in counts]

    def decode(self, ids: np.ndarray | None) -> str | None:
        """The tokens that ids stand for, special ones included, with a space between them."""
        return None if ids is None else " ".join(self.names[ids])


CODERS: dict[str, FragmentBpe] = {}


def coder(path: str) -> FragmentBpe:
    """The worker process's coder for a tokenizer file, kept between tasks."""
    if path not in CODERS:
        CODERS[path] = FragmentBpe(path)
    return CODERS[path]


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode(docs: DataFrame, name: str = "ids", text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Add a column with the list of each text's token ids."""
    path = tokenizer or default_tokenizer()

    def ids_of(texts: pa.Array) -> pa.Array:
        ids = coder(path).encode(texts.to_pylist())
        # Flat, as one Python object for each id would take ten times the memory.
        return pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)], dtype=np.int32), np.concatenate([np.array([], "<i4"), *ids]))

    return docs.withColumn(new_column(docs, name), F.arrow_udf(ids_of, "array<int>")(F.col(text)))


def decode(docs: DataFrame, name: str = "decoded", ids: str = "ids", tokenizer: str | None = None) -> DataFrame:
    """Add a column with the text that a column of token ids stands for."""
    path = tokenizer or default_tokenizer()

    def texts_of(values: pa.Array) -> pa.Array:
        return pa.array(map(coder(path).decode, values.to_numpy(zero_copy_only=False)), pa.string())

    return docs.withColumn(new_column(docs, name), F.arrow_udf(texts_of, "string")(F.col(ids)))


def word_bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the ids, and of what they decode to, for every document of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    # Stored, because Spark would encode every text a second time for the decoder.
    coded = decode(stored(encode(docs).drop("text"), "ids"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
