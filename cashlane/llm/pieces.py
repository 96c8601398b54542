"""Sampled SentencePiece segmentations that a row's key makes reproducible, and lossless decoding.

All ways to cut a word into pieces form a lattice. Filtering forward sums the
weight of every way to each byte; sampling backward from the word's end then
draws a segmentation with exactly its share of the total weight. Both work on
all words of a slice of texts at once.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashlane.llm.textbytes import SpanHasher, bounded, mix, utf8

#: Pieces that are decoded at once; a longer text stands alone.
SLICE_IDS = 1 << 18
_SPACE_MARK = "▁"
_KNOWN_BITS = np.uint64(21)
_WHOLE, _BEGUN = np.uint8(1), np.uint8(2)
_BYTE_WEIGHT = -30.0  # single bytes only where no piece covers a character
_STEP = np.uint64(0x9E3779B97F4A7C15)
_UNIT = 2.0**-53 * (1 - 1e-9)  # from 53 bits to a number so far below 1 that adding a rank can't round it up


@dataclass(frozen=True)
class Pieces:
    """Bytes of each piece, and the pieces that may stand in a lattice by hash of their bytes."""

    data: list[bytes]
    hashes: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    longest: int
    byte_ids: np.ndarray
    known: np.ndarray  # by the first bits of a hash: whether a piece may have it (_WHOLE), and whether a longer one may begin so (_BEGUN)


@functools.cache
def load_pieces(model_file: str) -> Pieces:
    """Read a SentencePiece model. Weights fall with the rank of a piece as word frequencies do (Zipf)."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    data, byte_ids, usable = [], np.zeros(256, np.int64), []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            data.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i):
            data.append(b"")
        else:
            data.append(piece.replace(_SPACE_MARK, " ").encode())
            if _SPACE_MARK not in piece.lstrip(_SPACE_MARK):  # a space after a letter starts another word
                usable.append(i)
    offsets = np.cumsum([0, *(len(data[i]) for i in usable)])
    hasher = SpanHasher(np.frombuffer(b"".join(data[i] for i in usable), np.uint8))
    hashes = hasher.spans(offsets[:-1], offsets[1:])
    known = np.zeros(1 << int(_KNOWN_BITS), np.uint8)
    inner = np.setdiff1d(np.arange(1, offsets[-1]), offsets)
    known[hasher.spans(offsets[np.searchsorted(offsets, inner) - 1], inner) >> (np.uint64(64) - _KNOWN_BITS)] = _BEGUN
    known[hashes >> (np.uint64(64) - _KNOWN_BITS)] |= _WHOLE
    order = np.argsort(hashes)
    ids = np.array(usable)[order]
    ranks = np.array([-model.get_score(int(i)) for i in ids])
    return Pieces(data, hashes[order], ids, -np.log(10 + ranks), max(len(data[i]) for i in usable), byte_ids, known)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text index of words, each with all spaces before it."""
    spaces = np.flatnonzero(data == 32)
    begins = np.zeros(len(data), bool)
    begins[spaces[np.r_[True, np.diff(spaces) > 1]]] = True
    begins[offsets[:-1]] = True
    starts = np.flatnonzero(begins)
    return starts, np.append(starts[1:], len(data)), np.searchsorted(offsets, starts, side="right") - 1


def _lattice(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, pieces: Pieces, sharpness: float):
    """Edges into each byte position of the given words, sorted by position, with each position's share by edge.

    Positions are numbered through all words, one more than bytes for each.
    Returns each word's last position; per edge its piece, the position it comes
    from, and its position's rank plus the shares of the edges before it; and per
    position its rank and its last edge.
    """
    sizes = ends - starts
    last = np.cumsum(sizes + 1) - 1
    begin = np.repeat(starts, sizes)
    inside = np.arange(len(begin)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at, node, left = begin + inside, np.repeat(last - sizes, sizes) + inside, np.repeat(sizes, sizes) - inside
    hasher = SpanHasher(data)
    origin, target, piece, weight = [node], [node + 1], [pieces.byte_ids[data[at]]], [np.full(len(at), _BYTE_WEIGHT)]
    for length in range(1, min(pieces.longest, int(sizes.max())) + 1):
        hashes = hasher.spans(at, at + length)
        # After some bytes few places still hold a piece or can begin a longer one; only they are looked up and carried on.
        known = pieces.known[hashes >> (np.uint64(64) - _KNOWN_BITS)]
        whole = np.flatnonzero(known & _WHOLE)
        hashes = hashes[whole]
        found = np.minimum(np.searchsorted(pieces.hashes, hashes), len(pieces.hashes) - 1)
        same = pieces.hashes[found] == hashes
        whole, found = node[whole[same]], found[same]
        origin.append(whole)
        target.append(whole + length)
        piece.append(pieces.ids[found])
        weight.append(pieces.weights[found] * sharpness)
        begun = np.flatnonzero((known >= _BEGUN) & (left > length))
        at, node, left = at[begun], node[begun], left[begun]
    origin, target, piece, weight = map(np.concatenate, (origin, target, piece, weight))
    by_target = np.argsort(target, kind="stable")
    origin, target, piece, weight = origin[by_target], target[by_target], piece[by_target], weight[by_target]
    # Every way passes a position that no piece spans, so what lies between two of them is a lattice of its own.
    spanned = np.cumsum(np.bincount(origin + 1, minlength=last[-1] + 2) - np.bincount(target, minlength=last[-1] + 2))[:-1] > 0
    passed = np.maximum.accumulate(np.where(spanned, 0, np.arange(len(spanned))))
    depth = target - passed[target - 1]
    by_depth = np.argsort(depth.astype(np.uint16) if depth.max() < 1 << 16 else depth, kind="stable")  # all edges to the first bytes, then to the second, ...
    total, shares = np.zeros(last[-1] + 1), np.empty(len(target))
    stops = np.cumsum(np.bincount(depth))
    for first, stop in zip(stops[:-1], stops[1:]):
        edges = by_depth[first:stop]
        goals, ways = target[edges], total[origin[edges]] + weight[edges]
        groups = np.flatnonzero(np.r_[True, np.diff(goals) != 0])
        counts = np.diff(np.r_[groups, stop - first])
        highest = np.maximum.reduceat(ways, groups)
        ways = np.exp(ways - np.repeat(highest, counts))
        sums = np.add.reduceat(ways, groups)
        total[goals[groups]] = np.where(spanned[goals[groups]], highest + np.log(sums), 0)
        shares[edges] = ways / np.repeat(sums, counts)
    # Every position's shares add up to 1, so the running sum before it is its rank among positions.
    closing = np.flatnonzero(np.r_[np.diff(target) != 0, True])
    rank = np.repeat(np.arange(len(closing)), np.diff(np.r_[-1, closing]))
    shares = np.minimum(np.cumsum(shares), rank + 1)
    shares[closing] = rank[closing] + 1
    ranks, final = np.zeros(last[-1] + 1), np.zeros(last[-1] + 1, np.int64)
    ranks[target[closing]], final[target[closing]] = rank[closing], closing
    return last, piece, origin, np.r_[0, shares[:-1]], ranks, final


def sample_pieces(texts: pa.Array, keys: np.ndarray, pieces: Pieces, sharpness: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts in a row, and how many each text has."""
    empty = pc.fill_null(pc.equal(pc.binary_length(texts), 0), True).to_numpy(zero_copy_only=False)
    filled = pa.array(np.flatnonzero(~empty))
    counts = np.zeros(len(texts), np.int64)
    if not len(filled):
        return np.zeros(0, np.int64), counts
    data, offsets = utf8(pc.binary_join_element_wise("", texts.take(filled), " "))
    starts, ends, owners = _words(data, offsets)
    _, examples, words = np.unique(SpanHasher(data).spans(starts, ends), return_index=True, return_inverse=True)
    last, piece, origin, floors, ranks, final = _lattice(data, starts[examples], ends[examples], pieces, sharpness)
    first = last - (ends - starts)[examples]
    number = np.arange(len(words)) - np.searchsorted(owners, owners)
    chance = mix(mix(keys[filled.to_numpy()][owners] + np.array([seed], np.uint64) * _STEP) + number.astype(np.uint64))
    active, at, drawn = np.arange(len(words)), last[words], []
    lengths = np.zeros(len(words), np.int64)
    while len(active):
        chance = mix(chance + _STEP)
        point, edge = ranks[at] + (chance >> np.uint64(11)) * _UNIT, final[at]
        above = np.flatnonzero(floors[edge] > point)
        while len(above):  # long pieces come last and are likeliest, so few steps back are needed
            edge[above] -= 1
            above = above[floors[edge[above]] > point[above]]
        drawn.append((active, piece[edge]))
        lengths[active] += 1
        at = origin[edge]
        more = at > first[words[active]]
        active, at, chance = active[more], at[more], chance[more]
    stops = np.cumsum(lengths)
    ids = np.empty(stops[-1], np.int64)
    for turn, (who, found) in enumerate(drawn):
        ids[stops[who] - 1 - turn] = found
    counts[~empty] = np.bincount(owners, lengths, len(filled)).astype(np.int64)
    return ids, counts


def _encoder(model_file: str, seed: int, sharpness: float):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, 2):
            keys = batch.column(1).to_numpy().view(np.uint64)
            ids, counts = sample_pieces(batch.column(2), keys, load_pieces(model_file), sharpness, seed)
            lists = pa.ListArray.from_arrays(np.r_[0, np.cumsum(counts)].astype(np.int32), pa.array(ids.astype(np.int32)),
                                             mask=pc.is_null(batch.column(2)))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc_id", "ids"])
    return rows


def _decoder(model_file: str):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, start = load_pieces(model_file).data, 0
            ends = batch.column(1).offsets.to_numpy()
            while start < batch.num_rows:
                stop = max(start + 1, int(np.searchsorted(ends, ends[start] + SLICE_IDS, side="right")) - 1)
                part = batch.slice(start, stop - start)
                texts = [b"".join([data[i] for i in ids.values.to_numpy().tolist()])[1:] if ids.is_valid else None for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "ids", "text"])
                start = stop
    return rows


def _keyed(docs: DataFrame, id_column: str, text_column: str) -> tuple[DataFrame, str]:
    texts = docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(F.col(id_column)).alias("key"), F.col(text_column).cast("string").alias("text"))
    return texts, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, ids array<int>"


def encode(docs: DataFrame, model_file: str, seed: int = 0, sharpness: float = 1.0, id_column: str = "doc_id",
           text_column: str = "text") -> DataFrame:
    """Per row: doc_id and ids, a sampled segmentation of the whole text.

    The same id, text and ``seed`` always give the same ids, however the table is
    split; another ``seed`` draws anew. A higher ``sharpness`` prefers frequent
    pieces more. Null text gives null, empty text no ids.
    """
    texts, schema = _keyed(docs, id_column, text_column)
    return texts.mapInArrow(_encoder(model_file, seed, sharpness), schema)


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Per row of ``encoded`` (doc_id, ids): doc_id, ids and text, exactly the text that was encoded."""
    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(_decoder(model_file), f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")


def encode_and_decode(docs: DataFrame, model_file: str, seed: int = 0, sharpness: float = 1.0, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """``decode`` of ``encode``, in one pass over the texts by one Python worker a task."""
    texts, schema = _keyed(docs, id_column, text_column)
    both = lambda batches: _decoder(model_file)(_encoder(model_file, seed, sharpness)(batches))
    return texts.mapInArrow(both, f"{schema}, text string")


def sampled_documents(spark: SparkSession, path: str) -> DataFrame:
    """A sampled segmentation of every document, with a digest of the text that its pieces decode to."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    drawn = encode_and_decode(spark.read.parquet(f"{path}/documents.parquet"), model_file)
    return drawn.select("doc_id", "ids", F.size("ids").alias("n_pieces"), F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"))
