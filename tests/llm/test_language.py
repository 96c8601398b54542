from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from cashlane.llm.language import chain_probabilities, detect, document_languages, fit_model, labelled_sample


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(3)
    scores, moves = rng.normal(size=(3, 5, 3)), rng.normal(size=(3, 3))
    used = np.array([[1, 1, 1, 1, 1], [1, 1, 1, 0, 0], [1, 0, 0, 0, 0]], bool)
    found, expected = chain_probabilities(scores, used, moves)
    transitions = np.zeros((3, 3))
    for chain, words in enumerate(used.sum(axis=1)):
        paths = list(product(range(3), repeat=words))
        weights = np.exp([sum(scores[chain, t, y] for t, y in enumerate(p)) + sum(moves[a, b] for a, b in zip(p, p[1:])) for p in paths])
        weights /= weights.sum()
        for path, weight in zip(paths, weights):
            for a, b in zip(path, path[1:]):
                transitions[a, b] += weight
        for t in range(words):
            marginal = [sum(w for p, w in zip(paths, weights) if p[t] == y) for y in range(3)]
            assert np.allclose(found[chain, t], marginal)
    assert np.allclose(expected, transitions)


@pytest.fixture(scope="module")
def model():
    """Sentences made up for the test."""
    en = "the cat and the dog went with them to the old house of the king where they all have been before"
    de = "der hund und die katze sind mit ihnen zu dem alten haus gegangen wo sie alle schon gewesen sind"
    return fit_model([en, de] * 20, ["en", "de"] * 20)


def test_mixed_odd_and_long_texts(spark, model):
    texts = ["the dog was there", "die katze ist dort", "the cat and the dog went home und die katze sind mit ihnen gegangen", None, "", " 12 — 34 !",
             "é", "the house " * 60_000, "THE KING"]
    docs = spark.createDataFrame([*enumerate(texts), (1, texts[1])], "doc_id long, text string").selectExpr("*", "'x' AS lang", "1 AS score")
    rows = {r.doc_id: r for r in detect(docs, model).collect()}
    assert [rows[i].lang_pred for i in (0, 1, 3, 4, 5, 7, 8)] == ["en", "de", "und", "und", "und", "en", "en"]
    assert all(0 <= r.score <= 1 for r in rows.values()) and rows[3].score == 0 and rows[6].lang_pred in ("en", "de")
    assert min(rows[2].shares.values()) > 0.3  # both languages are seen


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert detect(docs, fit_model(*labelled_sample(docs))).first().lang_pred == "und"
    assert detect(docs.limit(0), fit_model([], [])).count() == 0


def test_accuracy_on_held_out_documents(spark, sf_small):
    found = document_languages(spark, sf_small)
    known = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "lang")
    right = found.filter("held_out").join(known, "doc_id").selectExpr("avg(int(lang_pred = lang))").first()[0]
    assert right > 0.97 and found.count() == known.count()
