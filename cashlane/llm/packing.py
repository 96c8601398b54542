"""Training sequences without padding: each document is cut into power-of-two lengths.

A document of n tokens becomes n // limit pieces of the full limit and one piece
for every set bit of the rest. Each piece is a sequence of its own, so none holds
text of two documents and none needs padding. Batches are drawn from one length
at a time: the bucket column is the binary logarithm of the length.
"""

from __future__ import annotations

import base64
import functools
import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashlane.llm.textbytes import bounded

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0

# How byte_bpe_50k cuts a text before merging bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.cache
def _encoders(folder: str) -> tuple:
    """The byte-level BPE twice: the fast encoder, and the one that takes texts it can't (runs of a million blanks)."""
    import tiktoken
    from tokenizers import Tokenizer

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    slow = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    special = {token.content: number for number, token in slow.get_added_tokens_decoder().items()}
    for name in special:
        ranks.pop(name.encode(), None)
    return tiktoken.Encoding("byte_bpe_50k", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special), slow


def encode(text: str, folder: str) -> np.ndarray:
    """Token ids of one text; where it names a special token, that token's own id."""
    fast, slow = _encoders(folder)
    try:
        return fast.encode_to_numpy(text, allowed_special="all")
    except BaseException as error:
        # The encoder's native code panics when its pattern runs out of stack.
        if type(error).__name__ not in ("PanicException", "ValueError"):
            raise
        return np.array(slow.encode(text, add_special_tokens=False).ids, np.uint32)


def binary_lengths(tokens: int, limit: int = SEQUENCE_TOKENS) -> list[int]:
    """``limit`` as often as it fits, then the powers of two that make up the rest, falling."""
    rest = tokens % limit
    return [limit] * (tokens // limit) + [1 << bit for bit in range(limit.bit_length() - 1, -1, -1) if rest >> bit & 1]


def pack(docs: DataFrame, tokenizer_dir: str, id_column: str = "doc_id", text_column: str = "text",
         limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: doc_id, start, length, bucket, ids, doc_tokens, sequence_id, offset.

    Each document ends with one END_OF_DOCUMENT id, so a null or empty text gives
    one piece of length 1. Rows with a null or repeated id are packed like any
    other. ``limit`` must be a power of two. An empty table gives no rows.
    """
    if limit < 1 or limit & (limit - 1):
        raise ValueError(f"limit must be a power of two, not {limit}")

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, 1):
            ids, rows, starts, lengths, totals = [], [], [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                tokens = np.append(encode(text or "", tokenizer_dir), np.uint32(END_OF_DOCUMENT))
                ids.append(tokens.astype(np.int32))
                start = 0
                for length in binary_lengths(len(tokens), limit):
                    rows.append(row)
                    starts.append(start)
                    lengths.append(length)
                    totals.append(len(tokens))
                    start += length
            ends = pa.array(np.r_[0, np.cumsum(lengths)].astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids))), pa.array(totals, pa.int64())],
                ["doc_id", "start", "length", "ids", "doc_tokens"])

    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    schema = f"doc_id {texts.schema[0].dataType.simpleString()}, start long, length long, ids array<int>, doc_tokens long"
    return texts.mapInArrow(pieces, schema).select(
        "doc_id", "start", "length", F.log2("length").cast("int").alias("bucket"), "ids", "doc_tokens",
        F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))


def _checksums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the token ids by the CRC-32 of their little-endian unsigned 32-bit form."""
    for batch in batches:
        place = batch.schema.get_field_index("ids")
        lists = batch.column(place)
        values = memoryview(np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), "<u4")).cast("B")
        ends = lists.offsets.to_numpy() * 4
        sums = pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())
        yield batch.set_column(place, "ids_crc32", sums)


def packed_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every piece of every document with a checksum of its token ids."""
    packed = pack(spark.read.parquet(f"{path}/documents.parquet"), os.environ["TOKENIZER_DIR"]).select(
        "doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")
    fields = [f"{f.name} {f.dataType.simpleString()}" if f.name != "ids" else "ids_crc32 long" for f in packed.schema]
    return packed.mapInArrow(_checksums, ", ".join(fields))
