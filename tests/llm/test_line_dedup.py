from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from cashlane.llm.cuckoo import CuckooFilter
from cashlane.llm.line_dedup import LineIndex, deduplicated_lines, drop_repeated_lines

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def key(line):
    return line.strip(" \t\n\v\f\r").translate(ASCII_LOWER)


def expected(texts):
    holders = defaultdict(set)
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                holders[key(line)].add(doc_id)
    result = {}
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if not (len(holders[key(x)]) > 1 and min(holders[key(x)]) != doc_id)]
        result[doc_id] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return result


def got(docs, index):
    return {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(docs, index).collect()}


def test_filter_finds_all_and_forgets_deleted():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 50_000, dtype=np.uint64))
    table = CuckooFilter.sized_for(len(keys))
    assert not len(table.insert(keys)) and table.contains(keys).all()
    table.delete(keys[:25_000])
    assert table.contains(keys[25_000:]).all() and table.contains(keys[:25_000]).mean() < 0.01


def test_full_filter_takes_nothing_and_loses_nothing():
    table = CuckooFilter.sized_for(10)
    first = np.arange(40, dtype=np.uint64)
    assert not len(table.insert(first))
    assert len(table.insert(np.arange(100, 300, dtype=np.uint64))) == 200 and table.contains(first).all()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    lines = ["", "short", "Über alle Berge", "\t the quick brown fox \r", "THE QUICK BROWN FOX", "exactly10c", "ÉCOLE DU SOIR",
             "école du soir"] + [f"line number {i:05d}" for i in range(30)]
    made = {i: "\n".join(rng.choices(lines, k=rng.randint(1, 12))) for i in range(60)}
    return made | {60: None, 61: "", 62: "\n\n", 63: "the quick brown fox", 64: "a long line " * 20_000}


def test_drops_equal_brute_force(spark, texts):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "'x' AS key", "1 AS shard")
    assert got(docs, LineIndex.build(docs)) == expected(texts)


def test_insertions_and_deletions_give_the_index_of_what_is_left(spark, texts):
    frame = lambda ids: spark.createDataFrame([(i, texts[i]) for i in ids], "doc_id long, text string")
    index = LineIndex.build(frame(range(0, 40))).insert(frame(range(40, 65))).delete(frame(range(0, 20)))
    left = {i: texts[i] for i in range(20, 65)}
    assert got(frame(left), index) == expected(left)


def test_deletions_from_a_shard_that_outgrew_its_filter_lose_no_other_line(spark):
    early, late = ("\n".join(f"{name} line {i:05d}" for i in range(n)) for name, n in (("early", 50), ("late", 40_000)))
    texts = {0: early, 1: early, 2: late, 3: late}
    frame = lambda ids: spark.createDataFrame([(i, texts[i]) for i in ids], "doc_id long, text string")
    index = LineIndex.build(frame([0, 1])).insert(frame([2, 3]))
    assert got(frame(texts), index) == expected(texts)
    left = {i: texts[i] for i in (0, 1, 2)}
    assert got(frame(left), index.delete(frame([3]))) == expected(left)


def test_empty_table_and_missing_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert got(empty, LineIndex.build(empty)) == {}
    docs = spark.createDataFrame([(None, "one and the same"), (1, "one and the same"), (1, "one and the same")],
                                 "doc_id long, text string")
    assert drop_repeated_lines(docs, LineIndex.build(docs)).agg({"n_dropped": "sum"}).first()[0] == 0


def test_sample_documents(spark, odd_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    want = {i: (n, d, hashlib.sha256(t.encode()).hexdigest()) for i, (t, n, d) in expected(texts).items()}
    rows = deduplicated_lines(spark, odd_dir).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in rows} == want
