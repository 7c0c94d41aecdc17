"""Word-end BPE against the tokenizers library."""

from __future__ import annotations

import hashlib
import random

import pytest
from tokenizers import Tokenizer

from campusflow.llm import byte_bpe, fragment_bpe
from tests.llm.rows import documents, empty, prose


def library():
    return Tokenizer.from_file(fragment_bpe.default_tokenizer())


def test_awkward_texts_equal_the_library():
    rng = random.Random(4)
    texts = ["ΑΣ ΟΔΟΣ", "İstanbul", "áb é", "x<|endoftext|>Y<|startoftext|>", "<|endoftext", "it's WE'LL 'S", "12³½ ٣",
             "日本語のテスト", "a\x85b\xa0c\x1cd\x00", "ﬁ Ǆ ẞ", "acgt" * 5000, "a" * 3000, "👩‍👩‍👧 🇫🇷"]
    texts += ["".join(chr(rng.choice([rng.randint(32, 126), rng.randint(0x20, 0x24f), rng.randint(0x3b1, 0x3c9), rng.randint(0x4e00, 0x9000)]))
                      for _ in range(rng.randint(1, 40))) for _ in range(1500)]
    coder, tokenizer = fragment_bpe.coder(fragment_bpe.default_tokenizer()), library()
    for text, ids in zip(texts, coder.encode(texts)):
        wanted = tokenizer.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == wanted, text
        assert coder.decode(ids) == tokenizer.decode(wanted, skip_special_tokens=False)


def test_words_are_cut_where_no_token_reaches():
    coder = fragment_bpe.coder(fragment_bpe.default_tokenizer())
    word = "qxzjvkwq".encode()
    cuts = [a for a, b in zip(word, word[1:]) if not coder.side_by_side[a, b]]
    assert cuts, "the sample word has no certain cut"


def test_columns_of_awkward_rows(spark, tmp_path):
    rows = documents(spark)
    coded = fragment_bpe.decode(fragment_bpe.encode(rows)).collect()
    assert len(coded) == rows.count()
    tokenizer = library()
    for row in coded:
        assert row["ids"] == tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
    assert fragment_bpe.encode(empty(spark)).count() == 0
    with pytest.raises(ValueError, match="already has a column"):
        fragment_bpe.encode(rows, name="Lang")


def test_digests_of_a_folder(spark, tmp_path):
    texts = [(1, prose(1, 50)), (2, None), (3, ""), (4, "One <|endoftext|> two")]
    spark.createDataFrame(texts, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = library()
    found = {r.doc_id: r for r in fragment_bpe.word_bpe_digests(spark, str(tmp_path)).collect()}
    for doc_id, text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert found[doc_id].n_tokens == len(ids)
        assert found[doc_id].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert found[doc_id].decoded_sha256 == hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()


@pytest.mark.parametrize("digests", (fragment_bpe.word_bpe_digests, byte_bpe.byte_bpe_digests))
def test_texts_are_encoded_once(spark, tmp_path, capsys, digests):
    spark.createDataFrame([(1, "one two")], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    digests(spark, str(tmp_path)).explain()
    plan = capsys.readouterr().out
    assert "ArrowEvalPython" in plan
    assert "ids_of" not in plan  # the decoder reads stored ids
