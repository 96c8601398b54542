from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cashlane.llm.packing import binary_lengths, encode, pack, packed_documents

FOLDER = os.environ.get("TOKENIZER_DIR", "")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))


def test_binary_lengths():
    assert binary_lengths(1) == [1]
    assert binary_lengths(1024) == [1024]
    assert binary_lengths(2500) == [1024, 1024, 256, 128, 64, 4]


@pytest.mark.parametrize("text", ["", "a", "It's  1st\n\n\n x  y", "naïve 你好 👩‍👩‍👧", "<|endoftext|>", "a <|endoftext|> b<|endoftext", "\x00\t ", "z" * 3000])
def test_same_ids_as_the_published_tokenizer(tokenizer, text):
    assert encode(text, FOLDER).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_special_tokens_keep_their_ids():
    assert encode("a <|endoftext|> b", FOLDER).tolist() == [64, 220, 50256, 275]


def test_endless_blanks_are_encoded(tokenizer):
    text = "a" + " " * 300_000 + "b"
    assert tokenizer.decode(encode(text, FOLDER).tolist(), skip_special_tokens=False) == text


def test_pieces_rebuild_every_document(spark, tokenizer):
    texts = {1: "word " * 3000, 2: None, 3: "", 4: "short", 5: "short"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "'x' AS ids", "0 AS start")
    rows = pack(docs, FOLDER).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for doc_id, text in texts.items():
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        ids = [token for r in own for token in r.ids]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [r.start for r in own] == np.cumsum([0] + [r.length for r in own])[:-1].tolist()
        assert all(r.length == len(r.ids) == 2 ** r.bucket and r.offset == 0 and r.doc_tokens == len(ids) for r in own)


def test_limit_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError):
        pack(spark.createDataFrame([], "doc_id long, text string"), FOLDER, limit=1000)


def test_checksums_of_sample_documents(spark, odd_dir, tokenizer):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    rows = packed_documents(spark, odd_dir).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows[::97]:
        ids = np.array(tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [0], "<u4")
        assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) and r.doc_tokens == len(ids)
