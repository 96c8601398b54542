from __future__ import annotations

import math

import numpy as np

from cashlane.llm.vector_search import nearest_vectors, search_shard, top_matches


def brute_force(queries, items, k):
    result = set()
    for query_id, q in queries:
        scores = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in items if i != query_id)
        result |= {(query_id, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return result


def test_pruned_shard_equals_full_scores():
    rng = np.random.default_rng(3)
    columns = np.floor(rng.normal(0, 1, (12, 4000)) * np.geomspace(300, 1, 12)[:, None])  # a few terms decide
    ids = rng.permutation(4000)
    for own in range(20):
        weights = np.floor(rng.normal(0, 40, 12))
        scores, found = search_shard(weights, own, columns, ids, 7)
        full = sorted((-s, i) for s, i in zip(weights @ columns, ids) if i != own)[:7]
        assert list(zip(-scores, found)) == full


def test_ties_odd_vectors_and_large_values(spark):
    items = [(i, [1, 2, 3]) for i in range(30)] + [(40, []), (41, [5]), (42, [-1, 0, 9, 7]), (43, [2**28, -2**28, 1])]
    rows = spark.createDataFrame([*items, (50, None), (None, [1, 1, 1])], "id long, vector array<long>").selectExpr("*", "1 AS block")
    got = top_matches(rows.filter("id % 7 = 0 OR id > 40"), rows, 4)
    queries = [(i, v) for i, v in items if i % 7 == 0 or i > 40]
    assert set(map(tuple, got.collect())) == brute_force(queries, items, 4)


def test_fewer_items_than_asked_for_and_none(spark):
    rows = spark.createDataFrame([(1, [1]), (2, [3])], "id long, vector array<long>")
    assert set(map(tuple, top_matches(rows, rows, 5).collect())) == {(1, 1, 2, 3), (2, 1, 1, 3)}
    assert top_matches(rows.limit(0), rows.limit(0), 5).count() == 0


def test_sample_embeddings(spark, odd_dir):
    items = []
    for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect():
        if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding):
            items.append((r.vec_id, [math.floor(256 * x) for x in r.embedding]))
    got = set(map(tuple, nearest_vectors(spark, odd_dir).collect()))
    assert got == brute_force([(i, v) for i, v in items if i % 50 == 0], items, 5)
