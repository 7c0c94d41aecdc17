"""Token ids of texts, by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from functools import cached_property

import numpy as np
from tokenizers import Tokenizer

from campusflow.llm.fragment_bpe import byte_alphabet

#: Distinct words in each of a worker's two generations of remembered ids: about 80 MB in all.
#: Fewer take less memory and more CPU time.
REMEMBERED = 300_000
SEPARATOR = "<|endoftext|>"
WORD_MARK = "</w>"
#: A comma or full stop that ends a word is a token of its own.
WORD_END = re.compile(rb"([.,])(?<=[a-z].)(?=\s|\Z)")
#: The vocabulary's letter for each byte, to translate words that were read as Latin-1.
BYTE_LETTERS = dict(enumerate(byte_alphabet()))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Encodes texts word by word, asking the tokenizer once for each distinct word.

    Right for tokenizers that never join characters across ASCII white space and
    drop it, as word-level BPE over bytes does; a corpus repeats its words, so most of
    the work is then looking them up. A word of Latin-1 letters is one unit that only has
    to be lower-cased, so it goes straight to the tokenizer's model; normalizing and
    splitting it first would take more than half of the time.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED):
        self.tokenizer = Tokenizer.from_file(path)
        self.path = path
        self.remembered = remembered
        self.merged = self.tokenizer.model.tokenize
        self.separator = self.tokenizer.token_to_id(SEPARATOR)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_MARK)]] = True
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    @cached_property
    def plain(self) -> Tokenizer:
        """The same tokenizer, for which the names of special tokens are ordinary text."""
        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def ids(self, text: str, names_are_text: bool = False) -> np.ndarray:
        tokenizer = self.plain if names_are_text else self.tokenizer
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def learn(self, words: list[bytes]) -> None:
        """Encode new words, many in one call."""
        if len(self.known) > self.remembered:
            self.known, self.older = {}, self.known
        letters, mixed = [], []
        for word in words:
            if (ids := self.older.get(word)) is not None:
                self.known[word] = ids
            elif b"<|" in word:  # might hold a special token's name, which is ordinary text here
                self.known[word] = self.ids(word.decode(), names_are_text=True).tobytes()
            elif not (text := word.decode().lower()).isalpha():
                mixed.append(word)
            elif text.isascii() or max(text) <= "\xff":
                units = text if text.isascii() else text.encode().decode("latin-1").translate(BYTE_LETTERS)
                self.known[word] = np.array([token.id for token in self.merged(units)], "<u4").tobytes()
            else:
                letters.append(word)
        if letters:  # one unit each, so its end shows in the ids
            ids = self.ids(b" ".join(letters).decode())
            self.keep(letters, ids, np.flatnonzero(self.ends_word[ids]) + 1, 0)
        if mixed:
            ids = self.ids(SEPARATOR.join(map(bytes.decode, mixed)))
            self.keep(mixed, ids, np.append(np.flatnonzero(ids == self.separator), len(ids)), 1)

    def keep(self, words: list[bytes], ids: np.ndarray, ends: np.ndarray, gap: int) -> None:
        raw, ends = ids.tobytes(), ends.tolist()
        if len(ends) != len(words):
            raise ValueError("the tokenizer joins or splits words in a way that this encoder does not know")
        self.known.update((w, raw[4 * a:4 * b]) for w, a, b in zip(words, [0, *(e + gap for e in ends)], ends))

    def encode(self, text: str | None) -> np.ndarray:
        """The text's ids as little-endian unsigned 32-bit integers."""
        words = WORD_END.sub(rb" \1", (text or "").encode("utf-8", "replace").lower()).split()
        found = list(map(self.known.get, words))
        if None in found:
            self.learn(list({w for w, ids in zip(words, found) if ids is None}))
            found = [ids if ids is not None else self.known[w] for w, ids in zip(words, found)]
        return np.frombuffer(b"".join(found), "<u4")


ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str, remembered: int = REMEMBERED) -> WordEncoder:
    """The worker process's encoder for a tokenizer file, kept between tasks."""
    if path not in ENCODERS:
        ENCODERS[path] = WordEncoder(path)
    ENCODERS[path].remembered = remembered
    return ENCODERS[path]
