"""Exact top-k search by integer inner product, pruned by score bounds.

Items are packed into shards that store one column per term. For a query, each
term's largest possible contribution to a shard is known from the column's range.
The terms whose bounds together cannot lift an item into the result are
non-essential: the others are summed for all items first, and the non-essential
ones are looked up only for items still in the running. Every shard gives its own
best k, and the best k of those are the answer.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cashlane.llm.textbytes import durable

ITEMS_PER_SHARD = 8192
QUERIES_PER_BLOCK = 512
MAX_TASKS = 4096
#: Items scored in full at first, to learn what score the k-th result has at least.
OPENING = 256


def scaled_vector(column: Column, scale: int = 256) -> Column:
    """floor(scale * x) for every component x; null where a component is null, infinite or not a number."""
    bad = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    return F.when(~bad, F.transform(column, lambda x: F.floor(x.cast("double") * scale)))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > k:
        near = scores >= np.partition(scores, -k)[-k]
        scores, ids = scores[near], ids[near]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def search_shard(weights: np.ndarray, own_id: int, columns: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Best k scores and ids of one shard (terms by items) for one query, without ``own_id``; ties to smaller ids."""
    opening = ids[:OPENING] != own_id
    scores, found = _best((weights @ columns[:, :OPENING])[opening], ids[:OPENING][opening], k)
    columns, ids = columns[:, OPENING:], ids[OPENING:]
    if not len(ids):
        return scores, found
    ends = weights * columns.max(axis=1), weights * columns.min(axis=1)
    least = np.minimum(*ends)
    bounds = np.maximum(*ends) - least
    order = np.argsort(-bounds, kind="stable")
    left = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)  # what the terms from here on can still add
    needed = scores[-1] - least.sum() if len(scores) == k else -math.inf
    split = int(np.argmax(left < needed)) if left[-1] < needed else len(order)
    essential = order[:split]
    total = weights[essential] @ columns[essential] - least[essential].sum()
    alive = np.flatnonzero(total + left[split] >= needed)
    total = total[alive]
    for place in range(split, len(order)):
        term = order[place]
        total = total + weights[term] * columns[term, alive] - least[term]
        competitive = total + left[place + 1] >= needed
        alive, total = alive[competitive], total[competitive]
    others = ids[alive] != own_id
    return _best(np.append(scores, total[others] + least.sum()), np.append(found, ids[alive][others]), k)


def _pack(table: pa.Table) -> pa.Table:
    """One row for a block: its ids and its vectors padded with zeros to one length."""
    vectors = table.column("vector").combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(lengths), int(lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return pa.table({"block": table.column("block")[:1], "ids": [table.column("id").to_numpy().astype(np.int64).tobytes()],
                     "matrix": [matrix.tobytes()]}, pa.schema([("block", pa.int32()), ("ids", pa.binary()), ("matrix", pa.binary())]))


def _blocks(rows: DataFrame, count: int) -> DataFrame:
    """``rows`` (id, vector) in ``count`` packed blocks of about equal size."""
    return (rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))
            .groupBy("block").applyInArrow(_pack, "block int, ids binary, matrix binary"))


def top_matches(queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """query_id, rank, item_id, score: the k items with the highest inner product for each query, ties to smaller ids.

    Both tables have id (long, unique) and vector (array of long). An item never
    matches the query of its own id. Null ids or vectors take no part; a shorter
    vector counts as padded with zeros. With fewer than k items all are returned.
    """
    queries, items = (durable(rows.select("id", "vector").filter("id IS NOT NULL AND vector IS NOT NULL"))
                      for rows in (queries, items))
    query_blocks = max(1, math.ceil(queries.count() / QUERIES_PER_BLOCK))
    shards = max(1, math.ceil(items.count() / ITEMS_PER_SHARD))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids = (np.frombuffer(row[name], np.int64) for name in ("query_ids", "ids"))
                wanted = np.frombuffer(row["query_matrix"], np.int64).reshape(len(query_ids), -1)
                columns = np.frombuffer(row["matrix"], np.int64).reshape(len(ids), -1).T
                terms = min(wanted.shape[1], len(columns))
                wanted, columns = wanted[:, :terms], np.ascontiguousarray(columns[:terms])
                largest = float(np.abs(wanted).max(initial=0)) * float(np.abs(columns).max(initial=0)) * max(1, terms)
                if largest < 2**51:  # sums of doubles are exact up to here, and much faster
                    wanted, columns = wanted.astype(np.float64), columns.astype(np.float64)
                for query_id, weights in zip(query_ids, wanted):
                    scores, found = search_shard(weights, query_id, columns, ids, k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(found), query_id)), pa.array(found), pa.array(scores.astype(np.int64))],
                        ["query_id", "item_id", "score"])

    every_block = F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block")
    pairs = (_blocks(items, shards).select("*", every_block)
             .join(_blocks(queries, query_blocks).selectExpr("block AS query_block", "ids AS query_ids", "matrix AS query_matrix"),
                   "query_block")
             .repartition(min(MAX_TASKS, shards * query_blocks), "query_block", "block"))
    found = pairs.select("query_ids", "query_matrix", "ids", "matrix").mapInArrow(search, "query_id long, item_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "item_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "item_id", "score"))


def nearest_vectors(spark: SparkSession, path: str, every: int = 50, k: int = 5) -> DataFrame:
    """The k best matches among all embeddings for each one whose vec_id is divisible by ``every``."""
    vectors = spark.read.parquet(f"{path}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), scaled_vector(F.col("embedding")).alias("vector"))
    return top_matches(vectors.filter(F.col("id") % every == 0), vectors, k).select(
        "query_id", "rank", F.col("item_id").alias("vec_id"), "score")
