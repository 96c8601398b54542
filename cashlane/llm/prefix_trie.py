"""Which openings conversations share: a trie whose nodes are all distinct sequences of first turns.

Equal conversations collapse into one weighted sequence before anything else, so
only distinct sequences are taken apart into their prefixes. A node's figures are
sums over the sequences that pass through it. What must count once a node, not
once a sequence, is counted by the node's owner, the passing sequence of smallest
conv_id: a sequence owns its path from some depth down to its end, so its own
part is one number and no node looks at its whole subtree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashlane.llm.textbytes import durable

WORD = r"[^\x20\x09-\x0D]+"
#: Share of all nodes from which the children of one node are looked up apart; at most its inverse of such nodes exist.
CROWDED_SHARE = 0.001
#: conv_ids in a row that are joined to one text before all of a node's are hashed.
_ID_BLOCK = 1024

_STEPS = "conv_id long, depth long, node binary, parent binary, words long, ended boolean"


def _steps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For turns in order: the node after each turn and the words before it; at the end of a conversation its last node and all words.

    A node is the digest of the node above it and of the turn; the root is empty.
    """
    conv, node, depth, words = None, b"", 0, 0
    for batch in batches:
        rows = []
        for conv_id, turn, turn_words in zip(*(column.to_pylist() for column in batch.columns)):
            if conv_id != conv:
                if conv is not None:
                    rows.append((conv, depth, node, None, words, True))
                conv, node, depth, words = conv_id, b"", 0, 0
                rows.append((conv, 0, b"", None, 0, False))
            if turn is not None:
                above, node, depth = node, hashlib.blake2b(node + turn, digest_size=16).digest(), depth + 1
                rows.append((conv, depth, node, above, words, False))
                words += turn_words
        if rows:
            yield _batch(rows)
    if conv is not None:
        yield _batch([(conv, depth, node, None, words, True)])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)],
                                      ["conv_id", "depth", "node", "parent", "words", "ended"])


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add parent_conv_id, the smallest member of the node above; null for the root."""
    above = nodes.filter("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    # An owner's node further down its own path has a parent of the same owner; only the others are looked up.
    own = nodes.filter("depth != owned_from").withColumn("parent_conv_id", F.col("conv_id"))
    root = nodes.filter("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    heads = nodes.filter("depth = owned_from AND depth > 0")
    total = nodes.agg((F.count(F.lit(1)) * CROWDED_SHARE).alias("many"))
    crowded = F.broadcast(above.crossJoin(F.broadcast(total)).filter("n_children > many").select("parent", "parent_conv_id"))
    found = heads.join(crowded, "parent").unionByName(
        heads.join(crowded, "parent", "left_anti").join(above.drop("n_children"), "parent"))
    return root.unionByName(own).unionByName(found)


def shared_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie over ``turns`` (conv_id, turn, role, text), and where each conversation ends.

    Nodes: node (a digest), conv_id (its smallest member), depth, parent_conv_id,
    n_convs (conversations that begin so), n_children, n_leaves (childless nodes in
    its subtree), saved_tokens (words that needn't be read again if each node of the
    subtree is read once). Ends: node, conv_id.

    Turns are ordered by ``turn``, null first, ties by a digest of their content. Null
    role or text counts as empty; rows without conv_id are left out. Conversations
    named only in ``conversations`` (conv_id) have no turns and end at the root. Empty
    tables give no nodes.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.unhex(F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32))
    rows = turns.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), "turn", content.alias("content"),
                                                      F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    if conversations is not None:
        ids = conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
        rows = rows.unionByName(ids.join(rows.select("conv_id").distinct(), "conv_id", "left_anti"), allowMissingColumns=True)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "content")
    steps = durable(ordered.select("conv_id", "content", "words").mapInArrow(_steps, _STEPS))

    ends = steps.filter("ended").select("node", "conv_id", "depth", "words")
    sequences = ends.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight"),
                                         F.min("depth").alias("length"), F.min("words").alias("all_words"))
    sequences = durable(sequences.withColumnRenamed("node", "last"))
    paths = durable(steps.filter("NOT ended").drop("ended").join(sequences.drop("last"), "conv_id"))
    inner = paths.filter("depth < length").select(F.col("node").alias("last")).distinct()
    leaves = sequences.join(inner, "last", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    owned = (paths.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("words").alias("words"))
             .groupBy("conv_id").agg(F.min("depth").alias("owned_from"), F.min("words").alias("words_before")))
    shares = sequences.join(leaves, "conv_id", "left").join(owned, "conv_id", "left").select(
        "conv_id", F.coalesce("leaf", F.lit(0)).alias("leaf"), F.coalesce("owned_from", F.col("length") + 1).alias("owned_from"),
        F.coalesce(F.col("all_words") - F.col("words_before"), F.lit(0)).alias("owned_words"))
    left = F.col("all_words") - F.col("words")
    once = F.when(F.col("owned_from") <= F.col("depth"), left).otherwise(F.col("owned_words"))
    has_own_child = (F.col("owned_from") <= F.col("depth") + 1) & (F.col("depth") < F.col("length"))
    nodes = durable(paths.join(shares, "conv_id").groupBy("node").agg(
        F.min(F.struct("conv_id", "owned_from")).alias("owner"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.sum("weight").alias("n_convs"), F.count_if(has_own_child).alias("n_children"), F.sum("leaf").alias("n_leaves"),
        (F.sum(F.col("weight") * left) - F.sum(once)).alias("saved_tokens")).select("*", "owner.*").drop("owner"))
    columns = ["node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return _with_parents(nodes).select(columns), ends.select("node", "conv_id")


def _hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined texts of each node; the rows come by node and in order."""
    current, digest = None, None
    for batch in batches:
        done = []
        for node, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if node != current:
                if current is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = node, hashlib.sha256(text.encode())
            else:
                digest.update(b"," + text.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], ["node", "ends_sha256"])
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """node and ends_sha256, the digest of its conv_ids in ascending order, joined by commas.

    A node may end a large part of all conversations. Their ids are joined in blocks
    first, so the one task that hashes a node reads few rows and holds one at a time.
    """
    texts = ends.groupBy("node", F.shiftright("conv_id", _ID_BLOCK.bit_length() - 1).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ordered = texts.repartition("node").sortWithinPartitions("node", "block").select("node", "ids")
    return ordered.mapInArrow(_hashed, "node binary, ends_sha256 string")
