from __future__ import annotations

import random
import re

import numpy as np

from cashlane.llm.components import connected_components
from cashlane.llm.near_dedup import _links_across, _shingled, document_groups, near_duplicates
from cashlane.llm.sketches import sketch

SPACE = r"[^\x20\x09-\x0D]+"


def shingles(text, words):
    found = re.findall(SPACE, "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if len(found) < words:
        return {tuple(found)} if found else set()
    return {tuple(found[i:i + words]) for i in range(len(found) - words + 1)}


def expected(texts, words):
    sets = {i: shingles(t, words) for i, t in texts.items()}
    parent = {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(sets[i]), root(i), root(i) == i) for i in texts}


def got(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def made_texts():
    """Texts invented for the test: copies with a growing number of changed words, so links form chains."""
    rng = random.Random(2)
    texts = {}
    for base in range(6):
        words = [f"w{rng.randrange(500)}" for _ in range(80)]
        for copy in range(25):
            words = list(words)
            for _ in range(base):
                words[rng.randrange(80)] = f"w{rng.randrange(500)}"
            texts[len(texts) * 3 + 1] = rng.choice([" ", "  ", "\n"]).join(words)
    odd = [None, "", " \t\n", "One", "one", "one two", "ONE\vTWO", "one two three", "Ä b", "ä b", "x " * 30_000, "x x"]
    return texts | {1000 + i: t for i, t in enumerate(odd)}


def test_groups_equal_brute_force(spark):
    texts = made_texts()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "'x' AS key", "0 AS component")
    assert got(near_duplicates(docs, words=2)) == expected(texts, 2)


def test_sample_documents(spark, sf_tiny):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_tiny}/documents.parquet").collect()}
    assert got(document_groups(spark, sf_tiny)) == expected(texts, 2)


def test_empty_table_and_missing_ids(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    docs = spark.createDataFrame([(None, "same text"), (None, "same text"), (4, "same text"), (4, "same text")], "doc_id long, text string")
    assert [tuple(r)[2:] for r in near_duplicates(docs).orderBy("doc_id").collect()] == [(None, True)] * 2 + [(4, True)] * 2


def test_links_between_groups_of_one_bucket(spark, monkeypatch):
    monkeypatch.setattr("cashlane.llm.near_dedup.BLOCK_SHINGLES", 100)
    texts = {i: t for i, t in made_texts().items() if i < 200 and t}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    members = docs.selectExpr("7L AS key", "doc_id", "doc_id AS component", "79L AS n_shingles")
    links = _links_across(members, _shingled(docs, 2), 80)
    groups = {r.node: r.component for r in connected_components(links).collect()}
    assert {i: groups.get(i, i) for i in texts} == {i: v[1] for i, v in expected(texts, 2).items()}


def test_components_of_a_long_chain(spark):
    links = spark.range(300).selectExpr("(id * 37) % 301 AS a", "((id + 1) * 37) % 301 AS b")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(1, 301)}


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(4)
    for size in (1, 5, 60, 3000):
        both, one, other = (rng.integers(0, 2**63, n, dtype=np.uint64) for n in (size * 4, size, size))
        equal = sketch(np.r_[both, one], 2000) == sketch(np.r_[both, other], 2000)
        assert abs(equal.mean() - 4 / 6) < 0.06
