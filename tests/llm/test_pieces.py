from __future__ import annotations

import hashlib
import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cashlane.llm.pieces import decode, encode, load_pieces, sample_pieces, sampled_documents

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
TEXTS = ["", None, " ", "  two  spaces ", "Hello world", "Hello world", "tab\tand\nline\r\n", "mark ▁ itself ▁▁", "naïve 你好 👩‍👩‍👧 \U0001F9FF", "\x00",
         "z" * 100_000, "é" * 1000, "word " * 30_000, "▁"]


def test_round_trip_of_odd_texts(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "'x' AS ids", "1 AS key")
    rows = {r.doc_id: r for r in decode(encode(docs, MODEL), MODEL).collect()}
    assert [rows[i].text for i in range(len(TEXTS))] == TEXTS
    assert rows[0].ids == [] and rows[1].ids is None
    assert decode(encode(docs.limit(0), MODEL), MODEL).count() == 0


def test_the_published_model_decodes_the_samples():
    sentencepiece = pytest.importorskip("sentencepiece")
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    text = "The quick brown fox, naïve and 你好, jumps."
    for key in range(20):
        ids, _ = sample_pieces(pa.array([text]), np.array([key], np.uint64), load_pieces(MODEL), 0.3, 0)
        assert model.decode(ids.tolist()) == text


def test_samples_follow_the_weights_of_all_segmentations():
    pieces = load_pieces(MODEL)
    weight = {pieces.data[i]: w for i, w in zip(pieces.ids, pieces.weights)}

    def ways(rest):
        if not rest:
            yield (), 0.0
        for n in range(1, len(rest) + 1):
            if rest[:n] in weight:
                for tail, total in ways(rest[n:]):
                    yield (rest[:n], *tail), total + 0.2 * weight[rest[:n]]

    share = {way: math.exp(total) for way, total in ways(b" the")}
    copies = 20_000
    ids, counts = sample_pieces(pa.array(["the"] * copies), np.arange(copies, dtype=np.uint64), pieces, 0.2, 5)
    ends = np.cumsum(counts)
    drawn = Counter(tuple(pieces.data[i] for i in ids[e - n:e]) for e, n in zip(ends, counts))
    assert len(share) > 5 and set(drawn) <= set(share)
    for way, part in share.items():
        assert abs(drawn[way] / copies - part / sum(share.values())) < 0.015


def test_pieces_join_anything_that_stands_together():
    """Several spaces may be one piece, and a piece may lie anywhere in a run without spaces."""
    pieces = load_pieces(MODEL)
    keys = np.arange(200, dtype=np.uint64)
    drawn = lambda text: {pieces.data[i] for i in sample_pieces(pa.array([text] * len(keys)), keys, pieces, 1.0, 0)[0]}
    assert any(len(piece) > 1 and not piece.strip() for piece in drawn("x        y"))
    for before in range(50, 62):
        assert b"ation" in drawn("0" * before + "ation")


def test_keys_and_seeds_decide_the_sample(spark):
    docs = spark.createDataFrame([(i, "several words to cut into pieces") for i in range(50)], "doc_id long, text string")
    draw = lambda table, seed: {r.doc_id: tuple(r.ids) for r in encode(table, MODEL, seed, sharpness=0.3).collect()}
    once = draw(docs.repartition(7), 1)
    assert once == draw(docs.coalesce(1).orderBy("doc_id", ascending=False), 1) != draw(docs, 2)
    assert len(set(once.values())) > 20


def test_sample_documents(spark, odd_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    rows = sampled_documents(spark, odd_dir).collect()
    assert {r.doc_id: r.text_sha256 for r in rows} == {i: t if t is None else hashlib.sha256(t.encode()).hexdigest() for i, t in texts.items()}


def test_only_places_that_may_hold_a_piece_are_looked_up():
    """Many bytes begin a longer piece without being one themselves."""
    pieces = load_pieces(MODEL)
    assert 0 < np.count_nonzero(pieces.known & 1) <= len(pieces.ids) < np.count_nonzero(pieces.known)
