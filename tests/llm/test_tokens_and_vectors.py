"""Token ids, token files, packing, byte-level BPE, nearest vectors and the pipeline."""

from __future__ import annotations

import base64
import random
import time
import zlib

import numpy as np
import pytest
import tiktoken
import zstandard
from tokenizers import Tokenizer

from campusflow.llm import byte_bpe, neighbours, packing, token_files
from campusflow.llm.tokens import WordEncoder, default_tokenizer, encoder
from campusflow.session import new_work_dir
from tests.llm.rows import documents, empty, prose

ODD_TEXTS = ["á b ́c <|endoftext|> x<|endoftext|>y", " \x1c a\x85b\xa0c d 's it's I'LL", "", "ΑΣ Σ ΑΣ. İx", "\x00 \x0b", "don't 123 ４５",
             "... a., b.. c,", "a" * 300, "  \n\t x  y ", "é你好 🙂🙂", prose(1, 500)]


def whole_text_ids() -> Tokenizer:
    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokenizer.encode_special_tokens = True
    return tokenizer


def test_word_by_word_ids_equal_whole_text_ids():
    tokenizer = whole_text_ids()
    for text in ODD_TEXTS:
        assert encoder(default_tokenizer()).encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_words_of_letters_skip_normalizing_and_splitting(monkeypatch):
    tokenizer, words = whole_text_ids(), WordEncoder(default_tokenizer())
    monkeypatch.setattr(words, "ids", None)
    for text in ("Plain words", "ÉTÉ Straße ÅNGSTRÖM ªµº ÿ", "\u212a \u212b \u1e9e", "é" * 300):
        assert words.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_token_files_round_trip(spark):
    docs, path = documents(spark), f"{new_work_dir(spark, 'test')}/tokens"
    token_files.write_tokens(docs, path)
    rows = token_files.read_tokens(spark, path).orderBy("partition", "file", "start").collect()
    encode = encoder(default_tokenizer()).encode
    expected = sorted((r.doc_id is not None, r.doc_id or 0, [*encode(r.text).tolist(), 2]) for r in docs.collect())
    assert sorted((r.id is not None, r.id or 0, np.frombuffer(r.ids, "<u4").tolist()) for r in rows) == expected
    ids = [r.id for r in rows]
    assert ids == sorted(ids, key=lambda i: (i is not None, i or 0))
    assert {r.id for r in token_files.read_tokens(spark, path, [3, 7]).collect()} == {3, 7}
    data = spark.read.format("binaryFile").load(path).first().content
    assert zstandard.ZstdDecompressor().decompressobj().decompress(bytes(data))  # ordinary zstandard frames
    token_files.write_tokens(empty(spark), f"{path}-none")
    assert token_files.read_tokens(spark, f"{path}-none").count() == 0


def test_damaged_token_files_are_noticed():
    frame = zstandard.ZstdCompressor().compress(b"\1\0\0\0")
    data = token_files.file_bytes([frame], [(len(frame), 4, 123)], [5], (0, 0)) + token_files.SEEKABLE_END
    with pytest.raises(ValueError, match="checksum"):
        token_files.read_file(data)


def test_local_search_empties_bins_and_keeps_items():
    lengths = [6, 4, 3, 3, 2, 2]
    loose = [[0, 5], [1, 4], [2, 3]]  # 8 + 6 + 6 fit into two bins of 10
    assert sorted(sorted(lengths[i] for i in b) for b in packing.local_search(loose, lengths, 10)) in ([[2, 2, 3, 3], [4, 6]], [[2, 2, 6], [3, 3, 4]])
    rng = random.Random(1)
    lengths = [rng.randint(1, 4096) for _ in range(400)]
    bins = packing.local_search(packing.best_fit(lengths, 4096), lengths, 4096)
    assert sorted(i for b in bins for i in b) == list(range(400)) and max(sum(lengths[i] for i in b) for b in bins) <= 4096


def test_exchanges_empty_loosely_filled_sequences():
    rng = random.Random(5)
    lengths = [min(int(rng.expovariate(1 / 700)) + 1, 4096) for _ in range(3000)]
    loose = [[n, n + 1] if lengths[n] + lengths[n + 1] <= 4096 else [n] for n in range(0, 3000, 2)]
    loose += [[n + 1] for n in range(0, 3000, 2) if lengths[n] + lengths[n + 1] > 4096]
    packed = packing.local_search(loose, lengths, 4096)
    assert sorted(i for b in packed for i in b) == list(range(3000)) and max(sum(lengths[i] for i in b) for b in packed) <= 4096
    assert len(packed) <= 1.01 * sum(lengths) / 4096 + 1 < len(loose) / 2


def test_very_many_short_pieces_take_no_time():
    start = time.process_time()
    lengths = [3] * packing.GROUP_PIECES
    assert len(packing.local_search(packing.best_fit(lengths, 4096), lengths, 4096)) == 7  # 1365 fit into each
    assert time.process_time() - start < 1


def test_packing(spark):
    docs = documents(spark)
    rows = packing.pack(docs).collect()
    encode = encoder(default_tokenizer()).encode
    expected = []
    for r in docs.collect():
        ids = np.append(encode(r.text), 1).astype("<u4")
        expected += [(str(r.doc_id), n, s, len(ids[s:s + 4096]), ids[s:s + 4096].tobytes()) for n, s in enumerate(range(0, len(ids), 4096))]
    assert sorted((str(r.id), r.piece, r.start, r.length, bytes(r.ids)) for r in rows) == sorted(expected)
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 4096
    assert packing.pack(empty(spark)).count() == 0


def test_packed_checksums(spark):
    folder = new_work_dir(spark, "test")
    documents(spark).write.parquet(f"{folder}/documents.parquet")
    rows = packing.packed_sequences(spark, folder)
    assert rows.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    encode = encoder(default_tokenizer()).encode
    expected = []
    for r in documents(spark).collect():
        ids = np.append(encode(r.text), 1).astype("<u4")
        expected += [(str(r.doc_id), s, zlib.crc32(ids[s:s + 4096].tobytes())) for s in range(0, len(ids), 4096)]
    assert sorted((str(r.doc_id), r.start, r.ids_crc32) for r in rows.collect()) == sorted(expected)


def test_byte_bpe_equals_tiktoken(spark):
    path = byte_bpe.default_ranks()
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    ids = byte_bpe.encode_texts([None, *ODD_TEXTS], path)
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [reference.encode_ordinary(t) for t in ["", *ODD_TEXTS]]
    assert byte_bpe.decode_ids(ids, path) == [t.encode() for t in ["", *ODD_TEXTS]]
    coded = byte_bpe.decode(byte_bpe.encode(documents(spark)))
    assert all(bytes(r.bytes) == (r.text or "").encode() for r in coded.collect())
    assert byte_bpe.encode(empty(spark)).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 8)).round(3)
    vectors[100:300] = vectors[7]  # one vector held by a third of the rows
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(0, vectors[0].tolist())]
    odd = [(1000, None), (1020, [0.0] * 8), (1040, [float("nan")] * 8), (1060, [None] * 8), (1080, [1.0]), (None, vectors[3].tolist())]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = neighbours.search(table, lambda i: i % 20 == 0).toPandas()
    ids = np.arange(600)
    exact = neighbours.nearest(ids[::20], vectors[::20], ids, vectors, 20)
    assert len(got) == len(exact) == 600 and got.groupby("query_id")["rank"].max().eq(20).all()
    assert len(got.merge(exact, on=["query_id", "vec_id", "score"])) >= 0.9 * len(exact)
    few = neighbours.search(table.where("vec_id < 5"), lambda i: i % 20 == 0)
    assert few.count() == 4 and neighbours.search(table.where("vec_id < 0"), lambda i: i % 20 == 0).count() == 0


def test_exact_nearest_breaks_ties_by_id():
    rows = np.array([[1.0, 0], [1, 0], [1, 0], [0, 1]])
    found = neighbours.nearest(np.array([2]), rows[2:3], np.array([5, 3, 2, 9]), rows, 2)
    assert found["vec_id"].tolist() == [3, 5]


def test_pipeline(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    docs = documents(spark)
    for _, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == documents(spark).columns
    packed = pipeline.STAGES[-1][1](spark, docs, "")
    rows = packed.collect()
    assert all(len(r.ids) == 4 * r.length for r in rows)
    ids = {r.doc_id for r in rows}
    assert {1, 2, 3, 7} <= ids and not ids & {4, 5, 6, 8}
    for _, stage in pipeline.STAGES:
        assert stage(spark, empty(spark), "").count() == 0


def test_both_split_patterns_agree_on_latin_characters():
    coder = byte_bpe.coder(byte_bpe.default_ranks())
    for c in map(chr, range(256)):
        for text in (c, f"a{c}b", f" {c} ", c + c, f"'{c}", f"1{c}2", f"\n{c}\n x"):
            assert coder.split_latin(text) == coder.split_any(text)
