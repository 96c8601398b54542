from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from cashlane.llm.exact_dedup import document_copies, group_copies


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    result = []
    for doc_id, text in rows:
        ids = groups[text or ""]
        keep = max((i for i in ids if i is not None), default=None)
        result.append((doc_id, keep, len(ids), doc_id == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    return sorted(result, key=str)


@pytest.mark.parametrize("share", [0.001, 0.3])
def test_groups_equal_brute_force(spark, share):
    rows = [(i, "hot") for i in range(40)] + [
        (100, None), (101, ""), (102, "a"), (103, "A"), (104, "a "), (105, "a"), (106, "é" * 50_000), (107, "é"),
        (108, "again"), (108, "again"), (None, "no id"), (None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS kept", "1 AS group_size")
    got = group_copies(docs, frequent_share=share)
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows)


def test_empty_table(spark):
    assert group_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sample_documents(spark, odd_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, document_copies(spark, odd_dir).collect()), key=str) == expected(rows)
