"""Line deduplication that can take documents in and out again.

``LineIndex`` keeps three tables: every document's line keys, an exact count of
the documents behind each key with the smallest of them, and per shard of keys a
cuckoo filter of those that two or more documents share. Most lines are unique,
so the filters turn nearly all of them away before the exact table is asked.
Counts and filters follow insertions and deletions alike: once a document is
deleted, lines that only it shared are unique again.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashlane.llm.cuckoo import CuckooFilter
from cashlane.llm.textbytes import durable

MIN_CODE_POINTS = 10
#: Keys a shard is planned for; its filter takes about 2.5 bytes for each that is shared.
KEYS_PER_SHARD = 250_000
#: Each shard's lines are probed in so many groups, so that one very common line is spread.
PROBE_GROUPS = 8

_SPACE = " \t\n\v\f\r"


def line_key(line: str, min_code_points: int = MIN_CODE_POINTS) -> bytes | None:
    """128-bit digest of the stripped line with A-Z lower-cased; None if it is too short to count."""
    line = line.strip(_SPACE)
    if len(line) < min_code_points:
        return None
    return hashlib.blake2b(line.encode("utf-8", "replace").lower(), digest_size=16).digest()


def _references(docs: DataFrame, min_code_points: int) -> DataFrame:
    """One row per document and distinct line key."""

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                own = {line_key(line, min_code_points) for line in (text or "").split("\n")} - {None}
                rows += [row] * len(own)
                found += own
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(found, pa.binary())], ["doc_id", "key"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.filter("doc_id IS NOT NULL").mapInArrow(keys, f"doc_id {kind}, key binary").distinct()


def _counts(references: DataFrame) -> DataFrame:
    return references.groupBy("shard", "key").agg(F.count("*").alias("documents"), F.min("doc_id").alias("first_doc"))


def _numbers(keys: Iterable[bytes]) -> np.ndarray:
    return np.array([int.from_bytes(key[:8], "little") for key in keys], np.uint64)


def _new_filter(rows: pd.DataFrame) -> pd.DataFrame:
    """The filter of one shard from all its shared keys."""
    numbers = np.unique(_numbers(rows["key"]))
    size = len(numbers)
    while len((made := CuckooFilter.sized_for(size)).insert(numbers)):
        size *= 2
    return pd.DataFrame({"shard": rows["shard"].iloc[:1], "filter": [made.to_bytes()]})


def _update_filter(rows: pd.DataFrame) -> pd.DataFrame:
    """One shard's filter after its changes, or null if it has no room for them."""
    old, changes = rows["filter"].dropna(), rows[rows["key"].notna()]
    if not len(old):
        return _new_filter(changes)
    changed, added = CuckooFilter.from_bytes(old.iloc[0]), changes["added"].to_numpy(bool)
    numbers = _numbers(changes["key"])
    changed.delete(numbers[~added])
    full = len(changed.insert(np.unique(numbers[added]))) > 0
    return pd.DataFrame({"shard": rows["shard"].iloc[:1], "filter": [None if full else changed.to_bytes()]})


def _changed_filters(filters: DataFrame | None, changes: DataFrame, counts: DataFrame) -> DataFrame:
    """``changes`` has shard, key and added; shards without a change keep their filter.

    A full filter gives way to a larger one made from ``counts``. A second filter
    beside it would not do: a key to delete may seem to lie in either, and taking it
    out of the wrong one would lose another key.
    """
    rows = changes.selectExpr("shard", "key", "added", "CAST(NULL AS binary) AS filter")
    if filters is None:
        return durable(rows.groupBy("shard").applyInPandas(_new_filter, "shard int, filter binary"))
    rows = rows.unionByName(filters.selectExpr("shard", "CAST(NULL AS binary) AS key", "false AS added", "filter"))
    changed = durable(rows.groupBy("shard").applyInPandas(_update_filter, "shard int, filter binary"))
    full = changed.filter("filter IS NULL").select("shard")
    if full.isEmpty():
        return changed
    shared = counts.filter("documents > 1").join(full, "shard", "left_semi").select("shard", "key")
    return durable(changed.filter("filter IS NOT NULL").unionByName(
        shared.groupBy("shard").applyInPandas(_new_filter, "shard int, filter binary")))


def _probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by shard with its filter first, those whose key the filter may hold."""
    shard, known = None, None
    for batch in batches:
        shards = batch.column(0).to_numpy()
        edges = np.flatnonzero(np.r_[True, shards[1:] != shards[:-1], True]) if len(shards) else []
        for start, stop in zip(edges[:-1], edges[1:]):
            part = batch.slice(start, stop - start)
            if shards[start] != shard:
                shard, known = shards[start], None
            held = part.column(3).is_valid().to_numpy(zero_copy_only=False)
            for data in part.column(3).filter(pa.array(held)).to_pylist():
                known = CuckooFilter.from_bytes(data)
            lines = part.filter(pa.array(~held)).select([1, 2])
            if known is not None:
                yield lines.filter(pa.array(known.contains(_numbers(lines.column(1).to_pylist()))))


@dataclass(frozen=True)
class LineIndex:
    """Lines of a corpus; ``insert`` and ``delete`` return the changed index and leave this one as it is."""

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    min_code_points: int

    @classmethod
    def build(cls, docs: DataFrame, min_code_points: int = MIN_CODE_POINTS) -> LineIndex:
        """Index ``docs`` (doc_id, text). Documents without an id are not indexed."""
        references = durable(_references(docs.select("doc_id", "text"), min_code_points))
        shards = max(1, math.ceil(references.count() / KEYS_PER_SHARD))
        references = references.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int"))
        counts = durable(_counts(references))
        shared = counts.filter("documents > 1").select("shard", "key", F.lit(True).alias("added"))
        return cls(references, counts, _changed_filters(None, shared, counts), shards, min_code_points)

    def insert(self, docs: DataFrame) -> LineIndex:
        """The index with more documents; ids that it holds already are replaced."""
        new = _references(docs.select("doc_id", "text"), self.min_code_points).withColumn(
            "shard", F.pmod(F.xxhash64("key"), F.lit(self.shards)).cast("int"))
        old = self.references.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        kept = self.references.join(docs.select("doc_id").distinct(), "doc_id", "left_anti")
        return self._with(kept.unionByName(new), old.unionByName(new))

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """The index without the documents named in ``doc_ids`` (doc_id)."""
        ids = doc_ids.select("doc_id").distinct()
        return self._with(self.references.join(ids, "doc_id", "left_anti"), self.references.join(ids, "doc_id", "left_semi"))

    def _with(self, references: DataFrame, touched: DataFrame) -> LineIndex:
        """Count the touched keys anew and pass on to the filters which became shared or unique."""
        references = durable(references)
        touched = durable(touched.select("shard", "key").distinct())
        recounted = durable(_counts(references.join(touched, ["shard", "key"], "left_semi")))
        counts = durable(self.counts.join(touched, ["shard", "key"], "left_anti").unionByName(recounted))
        before = self.counts.join(touched, ["shard", "key"], "left_semi").filter("documents > 1").select("shard", "key")
        after = recounted.filter("documents > 1").select("shard", "key")
        changes = (after.join(before, ["shard", "key"], "left_anti").withColumn("added", F.lit(True))
                   .unionByName(before.join(after, ["shard", "key"], "left_anti").withColumn("added", F.lit(False))))
        return replace(self, references=references, counts=counts, filters=_changed_filters(self.filters, changes, counts))

    def repeated(self) -> DataFrame:
        """doc_id and key of every line that a document with a smaller id holds too."""
        group = F.pmod(F.xxhash64("doc_id"), F.lit(PROBE_GROUPS)).cast("int")
        kind = self.references.schema["doc_id"].dataType.simpleString()
        lines = self.references.select("shard", "doc_id", "key", F.expr("CAST(NULL AS binary)").alias("filter"),
                                       group.alias("probe_group"))
        filters = self.filters.select(
            "shard", F.expr(f"CAST(NULL AS {kind})").alias("doc_id"), F.expr("CAST(NULL AS binary)").alias("key"), "filter",
            F.explode(F.sequence(F.lit(0), F.lit(PROBE_GROUPS - 1))).alias("probe_group"))
        candidates = (lines.unionByName(filters).repartition("shard", "probe_group")
                      .sortWithinPartitions("shard", "probe_group", F.col("filter").isNull())
                      .select("shard", "doc_id", "key", "filter").mapInArrow(_probe, f"doc_id {kind}, key binary"))
        shared = self.counts.filter("documents > 1").select("key", "first_doc")
        return candidates.join(shared, "key").filter("doc_id != first_doc").select("doc_id", "key")


def drop_repeated_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """doc_id, text, n_lines, n_dropped: each text without lines that a smaller doc_id in the index holds.

    Lines are cut at line feeds only; null or empty text is one empty line. Keys
    of fewer than ``min_code_points`` stay, and so does a key repeated within
    the one document that holds it. Rows that repeat a doc_id are treated as that
    document; rows without one keep all lines.
    """
    drops = index.repeated().groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
    shortest = index.min_code_points

    def rewrite(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, dropped = [], [], []
            for text, keys in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                lines = (text or "").split("\n")
                gone = set(keys or ())
                kept = [line for line in lines if line_key(line, shortest) not in gone] if gone else lines
                texts.append("\n".join(kept))
                before.append(len(lines))
                dropped.append(len(lines) - len(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(before, pa.int64()), pa.array(dropped, pa.int64())],
                ["doc_id", "text", "n_lines", "n_dropped"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").join(drops, "doc_id", "left").mapInArrow(
        rewrite, f"doc_id {kind}, text string, n_lines long, n_dropped long")


def deduplicated_lines(spark: SparkSession, path: str) -> DataFrame:
    """How many lines each document loses to documents with smaller ids, and a digest of what stays."""
    docs = spark.read.parquet(f"{path}/documents.parquet")
    return drop_repeated_lines(docs, LineIndex.build(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
