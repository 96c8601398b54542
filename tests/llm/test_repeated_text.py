from __future__ import annotations

import hashlib
import random

import pytest

from cashlane.llm import repeated_text
from cashlane.llm.repeated_text import cut_repeated, documents_without_repeats


def expected(texts, width):
    first = {}
    data = {i: (t or "").encode() for i, t in texts.items()}
    for i in sorted(data):
        for p in range(len(data[i]) - width + 1):
            first.setdefault(data[i][p:p + width], i)
    result = {}
    for i, text in data.items():
        gone = bytearray(len(text))
        for p in range(len(text) - width + 1):
            if first[text[p:p + width]] < i:
                gone[p:p + width] = b"\1" * width
        spans = sum(gone[p] and not (p and gone[p - 1]) for p in range(len(text)))
        result[i] = (len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g))
    return result


def got(df):
    return {r.doc_id: (r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept)) for r in df.collect()}


def made_texts():
    """Texts invented for the test, with passages that many of them share."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdeé ", k=rng.randint(2, 9)))
    passages = [" ".join(word() for _ in range(rng.randint(5, 60))) for _ in range(12)]
    texts = {}
    for i in range(120):
        texts[i * 7 % 121] = " ".join(rng.choice(passages) if rng.random() < 0.4 else word() for _ in range(rng.randint(1, 15)))
    odd = [None, "", "a" * 49, "a" * 50, "a" * 51, "a" * 5000, "b" + "a" * 300 + "b", "ab" * 200, "ba" * 200, passages[0], passages[0]]
    return texts | {500 + i: t for i, t in enumerate(odd)}


@pytest.mark.parametrize(("width", "batch"), [(50, 1 << 20), (50, 100), (16, 5000), (120, 100)])
def test_cuts_equal_brute_force(spark, monkeypatch, width, batch):
    monkeypatch.setattr(repeated_text, "_BATCH_BYTES", batch)
    texts = made_texts()
    rows = [row for i, row in enumerate(texts.items()) for _ in range(1 + i % 3)]  # some documents are stored more than once
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS digit", "0 AS start")
    assert got(cut_repeated(docs, width)) == expected(texts, width)


def test_a_document_stored_twice_still_counts_as_the_first(spark):
    passage = "".join(random.Random(3).choices("abcdefgh ", k=200))
    texts = {5: f"{passage} and an end", 7: f"a start and {passage}"}
    docs = spark.createDataFrame([(5, texts[5]), (5, texts[5]), (7, texts[7])], "doc_id long, text string")
    found = got(cut_repeated(docs))
    assert found == expected(texts, 50) and found[7][1] >= 200


def test_sample_documents(spark, sf_tiny):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_tiny}/documents.parquet").collect()}
    want = {i: (n, r, s, hashlib.sha256(kept).hexdigest()) for i, (n, r, s, kept) in expected(texts, 50).items()}
    assert {r.doc_id: tuple(r)[1:] for r in documents_without_repeats(spark, sf_tiny).collect()} == want


def test_empty_table_and_missing_ids(spark):
    assert cut_repeated(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    docs = spark.createDataFrame([(None, "x" * 80), (2, "x" * 80), (2, "x" * 80)], "doc_id long, text string")
    assert [r.n_removed for r in cut_repeated(docs).collect()] == [0, 0, 0]


def test_text_is_shuffled_once(spark, sf_tiny):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = documents_without_repeats(spark, sf_tiny)
        plan.collect()
        assert "ReusedExchange" in plan._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
