"""Aligned tokens and pair counts against whole-text encoding and plain counting."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from campusflow.llm import token_alignment
from tests.llm.rows import documents, empty, prose

A, B = (os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def plain_alignment(texts):
    """(n_a, n_b, n_groups, n_links, n_best, count_sum, groups digest) of each text."""
    a, b = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    letters = token_alignment.byte_alphabet()

    def piece(i):
        return bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    found = []
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        raw_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        raw_b = [piece(i) for i in ids_b]
        if not text or b"".join(raw_a) != (" " + text).encode() or b"".join(raw_b) != (" " + text).encode():
            found.append(None)
            continue
        spans = []
        for raw in (raw_a, raw_b):
            ends = [sum(map(len, raw[:n + 1])) for n in range(len(raw))]
            spans.append(list(zip([0, *ends], ends)))
        links = [(x, y) for (s, e), x in zip(spans[0], ids_a) for (t, f), y in zip(spans[1], ids_b) if s < f and t < e]
        cuts = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups = ["|".join(",".join(str(i) for (s, e), i in zip(side, ids) if lo <= s and e <= hi)
                           for side, ids in zip(spans, (ids_a, ids_b))) for lo, hi in zip([0, *cuts], cuts)]
        found.append((len(ids_a), len(ids_b), groups, links))
    counts = Counter(pair for f in found if f for pair in set(f[3]))
    highest = {}
    for (x, _), n in counts.items():
        highest[x] = max(n, highest.get(x, 0))
    return [(0, 0, 0, 0, 0, 0, "") if f is None else
            (f[0], f[1], len(f[2]), len(f[3]), sum(counts[p] == highest[p[0]] for p in f[3]), sum(counts[p] for p in f[3]),
             hashlib.sha256(";".join(f[2]).encode()).hexdigest()) for f in found]


def rows_of(df, id="doc_id"):
    return sorted(((r[id], *r[1:]) for r in df.collect()), key=str)


def test_equals_whole_texts(spark):
    rng = random.Random(5)
    texts = ["", None, " ", "  two  spaces ", "a ▁ b", "<|endoftext|> <s> <0x0A>", "line\n next\t tab \n", "日本語 テスト é 🇫🇷👩‍👩‍👧", "x\x00y \x1c z\xa0 w",
             "the", "the the the", "a  b", "DNA " + "acgt" * 200]
    texts += [" ".join(rng.choice(["the", "of,", "Kraków", "naïve.", "12345", "l'été", "isn't", "\n", "", "日本"]) for _ in range(rng.randint(1, 40))) for _ in range(60)]
    texts += [prose(n % 7, 60) for n in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    wanted = [(n, *row) for n, row in enumerate(plain_alignment(texts))]
    assert rows_of(token_alignment.align(docs, A, B, block_records=300)) == sorted(wanted, key=str)


def test_awkward_rows_and_empty_tables(spark):
    rows = documents(spark).where("text IS NULL OR length(text) < 5000")
    collected = rows.collect()
    wanted = sorted(((r.doc_id, *w) for r, w in zip(collected, plain_alignment([r.text for r in collected]))), key=str)
    assert rows_of(token_alignment.align(rows, A, B)) == wanted
    assert token_alignment.align(empty(spark), A, B).collect() == []
