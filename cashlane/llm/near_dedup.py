"""Near-duplicate documents: all links of a Jaccard similarity, and the groups they form.

Texts become sets of word shingles, sets become similarity sketches, and bands of
sketch coordinates become bucket keys that similar sets share. Buckets may hold a
large part of a corpus, so pairs are never listed. First each bucket's members
are compared exactly with its smallest one, which joins almost all that belongs
together. Only where a bucket still holds several groups is each smaller group
compared, in blocks, with the rest, so that no link between groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashlane.llm.components import connected_components
from cashlane.llm.sketches import band_keys, shingle_sets, sketch
from cashlane.llm.textbytes import bounded, durable, utf8

#: 36 bands of 6 coordinates miss a pair of similarity 0.8 with probability 0.00002, more similar ones less.
BANDS, ROWS = 36, 6
#: Shingles of one block of a bucket that is compared within a task (8 bytes each).
BLOCK_SHINGLES = 1_000_000


def _similar(shared: np.ndarray, one: int, other: np.ndarray, percent: int) -> np.ndarray:
    return 100 * shared >= percent * (one + other - shared)


def _sketched(texts: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, digest of the shingle set, bucket keys; without words or id, digest and keys are null."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, 1):
            sets = shingle_sets(*utf8(batch.column(1)), words)
            used = [len(s) > 0 and known for s, known in zip(sets, batch.column(0).is_valid().to_pylist())]
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if u else None for s, u in zip(sets, used)]
            keys = [band_keys(sketch(s, BANDS * ROWS), ROWS).view(np.int64) if u else None for s, u in zip(sets, used)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "digest", "keys"])

    return texts.mapInArrow(rows, "doc_id long, n_shingles long, digest binary, keys array<long>")


def _shingled(texts: DataFrame, words: int) -> DataFrame:
    """doc_id and its sorted shingles as packed 64-bit numbers."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, 1):
            sets = shingle_sets(*utf8(batch.column(1)), words)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s.tobytes() for s in sets], pa.binary())], ["doc_id", "shingles"])

    return texts.mapInArrow(rows, "doc_id long, shingles binary")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets are similar enough."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(batch.column(2), batch.column(3)):
                one, other = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
                shared = len(one) + len(other) - len(np.union1d(one, other))
                linked.append(bool(_similar(shared, len(one), len(other), percent)))
            yield batch.filter(pa.array(linked, pa.bool_())).select([0, 1])

    both = (pairs.join(sets.selectExpr("doc_id AS a", "shingles AS a_shingles"), "a")
            .join(sets.selectExpr("doc_id AS b", "shingles AS b_shingles"), "b"))
    return both.select("a", "b", "a_shingles", "b_shingles").mapInArrow(rows, "a long, b long")


def _links_across(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between groups that share a bucket; ``members`` has key, doc_id, component, n_shingles.

    In each bucket every member outside the largest group (a seeker) is compared
    with all members of other groups. Seekers and members are dealt into blocks
    of bounded size, and each pair of blocks is one task's work.
    """
    groups = members.groupBy("key", "component").agg(
        F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"), F.sum(F.xxhash64("doc_id") % 2**40).alias("mark"))
    largest = F.max_by("component", F.struct("n", "component"))
    # Bands often repeat a bucket with the very same members; one of them is enough.
    mixed = (groups.groupBy("key").agg(F.count("*").alias("groups"), largest.alias("largest"), F.max_by("shingles", F.struct("n", "component")).alias("most"),
                                       F.sum("shingles").alias("shingles"), F.sum("n").alias("n"), F.sum("mark").alias("mark"))
             .filter("groups > 1").dropDuplicates(["n", "mark", "shingles"])
             .select("key", "largest", F.ceil((F.col("shingles") - F.col("most")) / BLOCK_SHINGLES).cast("int").alias("seeker_blocks"),
                     F.ceil(F.col("shingles") / BLOCK_SHINGLES).cast("int").alias("member_blocks")))
    dealt = members.join(mixed, "key")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    own = lambda blocks: F.pmod(F.xxhash64("doc_id"), F.col(blocks)).cast("int")
    seekers = dealt.filter("component != largest").select("key", "doc_id", "component", F.lit(True).alias("seeks"),
                                                          own("seeker_blocks").alias("s"), every("member_blocks").alias("m"))
    others = dealt.select("key", "doc_id", "component", F.lit(False).alias("seeks"), every("seeker_blocks").alias("s"), own("member_blocks").alias("m"))

    def compare(table: pa.Table) -> pa.Table:
        found: list[tuple[int, int]] = []
        ids, components = table.column("doc_id").to_numpy(), table.column("component").to_numpy()
        seeks = table.column("seeks").to_numpy()
        shingles = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles")]
        place = np.flatnonzero(~seeks)
        if len(place) and seeks.any():
            sizes = np.array([len(shingles[i]) for i in place])
            known, positions = np.unique(np.concatenate([shingles[i] for i in place]), return_inverse=True)
            starts = np.cumsum(sizes) - sizes
            for seeker in np.flatnonzero(seeks):
                own_set = shingles[seeker]
                at = np.minimum(np.searchsorted(known, own_set), len(known) - 1)
                marked = np.zeros(len(known), np.int64)
                marked[at[known[at] == own_set]] = 1
                shared = np.add.reduceat(marked[positions], starts)
                near = place[_similar(shared, len(own_set), sizes, percent) & (components[place] != components[seeker])]
                _, one_each = np.unique(components[near], return_index=True)  # one link joins two groups
                found += [(ids[seeker], ids[i]) for i in near[one_each]]
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return (seekers.unionByName(others).join(sets, "doc_id").select("key", "s", "m", "doc_id", "component", "seeks", "shingles")
            .groupBy("key", "s", "m").applyInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Per row: doc_id, n_shingles, component_id (smallest id reachable over links) and kept (whether it is that one).

    Two documents are linked if their sets of ``words``-word shingles have at
    least ``percent`` % of their union in common. A text with fewer words is one
    shingle; a null or empty text has none and is linked with nothing. Ids are
    whole numbers; a row without one stays by itself with component_id null.
    Rows that repeat an id are the same document.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    sketched = durable(_sketched(texts, words))
    # Equal sets need no comparison: the smallest id stands for them.
    equal = sketched.filter("digest IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys"))
    buckets = equal.select(F.explode("keys").alias("key"), F.col("first").alias("doc_id"), "n_shingles")
    shared = buckets.groupBy("key").agg(F.min("doc_id").alias("center"), F.max("doc_id").alias("last")).filter("center < last")
    members = durable(buckets.join(shared.select("key", "center"), "key"))
    sets = durable(_shingled(texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]), words))
    links = durable(_verified(members.filter("doc_id != center").selectExpr("center AS a", "doc_id AS b").distinct(), sets, percent))
    groups = connected_components(links).withColumnRenamed("node", "doc_id")
    grouped = members.join(groups, "doc_id", "left").select("key", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component"))
    across = durable(_links_across(grouped, sets, percent))
    groups = connected_components(links.unionByName(across)).withColumnRenamed("node", "first")
    joined = (sketched.select("doc_id", "n_shingles", "digest").join(equal.select("digest", "first"), "digest", "left")
              .join(groups, "first", "left"))
    component = F.coalesce("component", "first", "doc_id")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.col("doc_id").eqNullSafe(component).alias("kept"))


def document_groups(spark: SparkSession, path: str) -> DataFrame:
    """Groups of documents that share 80 % of their word pairs, one row per document."""
    return near_duplicates(spark.read.parquet(f"{path}/documents.parquet"), words=2)
