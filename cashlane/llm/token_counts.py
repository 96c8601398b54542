"""How many tokens a SentencePiece byte-pair model cuts each text into, without listing the tokens.

Texts are cut where no piece of the model can cross, mostly at spaces, and each
distinct sequence is merged once. All sequences of a slice lie one after another
in one array. In each turn every sequence joins the pair that the model ranks
best, wherever the pair occurs in it; the symbols that are left are its tokens.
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

from cashlane.llm.textbytes import SpanHasher, bounded, utf8

_SPACE_MARK = "▁"
#: Bytes of text whose sequences are merged together.
SLICE_BYTES = 2 << 20
#: Rank of a pair that no piece joins directly, though a piece may hold it, and of one that no piece holds.
_LATER, _NEVER = 1 << 30, 1 << 31


@dataclass(frozen=True)
class Merges:
    """Symbols are numbered; a pair of them is one number, looked up in ``pairs``."""

    letters: np.ndarray  # symbol of each code point, or -1
    pairs: np.ndarray  # pairs that some piece holds side by side, sorted
    ranks: np.ndarray  # rank of the piece that the pair makes, or _LATER
    joined: np.ndarray  # symbol of that piece
    symbols: int
    longest: int  # letters of the longest piece
    prefix: str  # what the model puts before a text
    mark_apart: bool  # whether no piece goes on with a space after another letter
    blanks: int  # long runs of spaces are cut into pieces of so many from the left; 0 if they may be cut otherwise

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and symbol of each pair."""
        wanted = left * self.symbols + right
        found = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        known = (self.pairs[found] == wanted) & (left >= 0) & (right >= 0)
        return np.where(known, self.ranks[found], _NEVER), self.joined[found]


@functools.cache
def load_merges(model_file: str) -> Merges:
    """Read the pieces of a byte-pair model that falls back to bytes and leaves texts as they are."""
    from sentencepiece import SentencePieceProcessor
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    model = SentencePieceProcessor(model_file=model_file)
    spec = ModelProto.FromString(model.serialized_model_proto())
    if spec.trainer_spec.model_type != spec.trainer_spec.BPE or not spec.trainer_spec.byte_fallback:
        raise ValueError(f"{model_file} is no byte-pair model with byte fallback")
    if spec.normalizer_spec.precompiled_charsmap or spec.normalizer_spec.remove_extra_whitespaces or not spec.normalizer_spec.escape_whitespaces:
        raise ValueError(f"{model_file} changes texts before it cuts them")
    if any(piece.type in (piece.USER_DEFINED, piece.UNUSED) for piece in spec.pieces):
        raise ValueError(f"{model_file} has pieces that are not merged by rank")
    scores = {piece.piece: piece.score for piece in spec.pieces if piece.type == piece.NORMAL}
    symbol = {text: i for i, text in enumerate(dict.fromkeys([*scores, *(letter for text in scores for letter in text)]))}
    rank_of = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
    pairs = {}
    for text in scores:
        for end in range(2, len(text) + 1):
            for start in range(end - 1):
                held = text[start:end]
                for middle in range(1, len(held)):
                    left, right = symbol.get(held[:middle]), symbol.get(held[middle:])
                    if left is not None and right is not None:
                        pairs[left * len(symbol) + right] = held
    # Pieces of spaces usually tie in the last place. Then a run is taken from the left, as much at once as a piece holds.
    blanks = {text: score for text, score in scores.items() if text.startswith(2 * _SPACE_MARK)}
    tied = set(blanks.values()) == {min(scores.values())} and all(text == len(text) * _SPACE_MARK for text in blanks)
    keys = np.array(sorted(pairs), np.int64)
    made = [pairs[key] for key in keys.tolist()]
    letters = np.full(0x110000, -1, np.int32)
    for text, number in symbol.items():
        if len(text) == 1 and text in scores:
            letters[ord(text)] = number
    letters[ord(" ")] = letters[ord(_SPACE_MARK)]
    return Merges(letters, keys, np.array([rank_of[scores[text]] if text in scores else _LATER for text in made], np.int64),
                  np.array([symbol[text] if text in scores else -1 for text in made], np.int64), len(symbol), max(map(len, scores)),
                  " " if spec.normalizer_spec.add_dummy_prefix else "",
                  not any(before != _SPACE_MARK == after for text in scores for before, after in zip(text, text[1:])),
                  max(map(len, blanks)) if tied else 0)


def _alternate(places: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Places where a pair occurs without those that overlap one before them."""
    chained = np.r_[False, (np.diff(places) == 1) & (owners[places[1:]] == owners[places[:-1]])]
    firsts = np.flatnonzero(~chained)
    return places[(np.arange(len(places)) - np.repeat(firsts, np.diff(np.r_[firsts, len(places)]))) % 2 == 0]


def merged_lengths(symbols: np.ndarray, sizes: np.ndarray, merges: Merges) -> np.ndarray:
    """How many symbols all merges leave of each sequence; ``symbols`` holds the sequences one after another."""
    left, source = sizes.copy(), np.repeat(np.arange(len(sizes)), sizes)
    ranks, joined = merges.look_up(symbols, np.r_[symbols[1:], -1])
    ranks[:-1][source[:-1] != source[1:]] = _NEVER
    while len(symbols):
        # Where no piece holds two neighbours, none can ever cross: each side is a sequence of its own.
        closing = ranks == _NEVER
        starts = np.flatnonzero(np.r_[True, closing[:-1]])
        owners = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(symbols)]))
        lowest = np.minimum.reduceat(ranks, starts)[owners]
        active = lowest < _LATER
        symbols, source, ranks, joined, owners, lowest = (a[active] for a in (symbols, source, ranks, joined, owners, lowest))
        at = _alternate(np.flatnonzero(ranks == lowest), owners)
        # A merge can bring about a pair that ranks no worse and so goes first. What follows from that stays within a
        # piece's length, so only the places closer than two pieces to the right have to wait for another turn.
        made, touching = joined[at], np.r_[False, np.diff(at) == 2]
        before = np.where(touching, np.r_[-1, made[:-1]], symbols[at - 1])
        before[(at == 0) | (ranks[at - 1] == _NEVER)] = -1
        after = np.where(ranks[at + 1] == _NEVER, -1, np.r_[symbols, -1][at + 2])
        first = np.minimum(merges.look_up(before, made)[0], merges.look_up(made, after)[0]) <= lowest[at]
        if first.any():
            latest = np.r_[-1, np.maximum.accumulate(np.where(first, np.arange(len(at)), -1))[:-1]]
            at = at[(latest < 0) | (owners[at[latest]] != owners[at]) | (at - at[latest] > 2 * merges.longest + 2)]
        left -= np.bincount(source[at], minlength=len(left))
        symbols[at], ranks[at] = joined[at], ranks[at + 1]
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        at = (np.cumsum(stays) - 1)[at]
        symbols, source, ranks, joined = (a[stays] for a in (symbols, source, ranks, joined))
        beside = np.zeros(len(symbols), bool)
        beside[at] = beside[at[at > 0] - 1] = True
        changed = np.flatnonzero(beside & (ranks != _NEVER))
        ranks[changed], joined[changed] = merges.look_up(symbols[changed], symbols[changed + 1])
    return left


def token_counts(texts: pa.Array, merges: Merges) -> np.ndarray:
    """Tokens of each text; null counts as empty."""
    data, offsets = utf8(pc.replace_substring(texts, _SPACE_MARK, " "))  # the model takes one for the other
    filled = np.diff(offsets) > 0
    if merges.prefix:  # put before every text that isn't empty
        places = np.repeat(offsets[:-1][filled], len(merges.prefix))
        data, offsets = np.insert(data, places, ord(merges.prefix)), offsets + np.r_[0, np.cumsum(filled)] * len(merges.prefix)
    begins, spaces = np.zeros(len(data) + 1, bool), data == 32
    if merges.mark_apart:
        begins[1:-1] = spaces[1:] & ~spaces[:-1]
    if merges.blanks:
        edges = np.flatnonzero(np.diff(np.r_[False, spaces, False]))
        for start, end in zip(edges[::2], edges[1::2]) if len(edges) and np.diff(edges)[::2].max() > 4 * merges.blanks else ():
            begins[start + merges.blanks:max(start, end - 2 * merges.blanks):merges.blanks] = True
    begins[offsets] = True
    starts = np.flatnonzero(begins)
    starts, ends = starts[:-1], starts[1:]
    _, examples, words = np.unique(SpanHasher(data).spans(starts, ends), return_index=True, return_inverse=True)
    first, sizes = starts[examples], (ends - starts)[examples]
    stops = np.cumsum(sizes)
    held = data[np.arange(sizes.sum()) + np.repeat(first - stops + sizes, sizes)]
    letters = np.frombuffer(held.tobytes().decode().encode("utf-32-le"), np.uint32)
    lengths = np.diff(np.r_[0, np.cumsum((held & 0xC0) != 0x80)][np.r_[0, stops]])
    symbols = merges.letters[letters].astype(np.int64)
    # A letter without a piece becomes its bytes.
    further = np.where(symbols < 0, (letters > 0x7F).astype(np.int64) + (letters > 0x7FF) + (letters > 0xFFFF), 0)
    tokens = merged_lengths(symbols, lengths, merges) + np.diff(np.r_[0, np.cumsum(further)][np.r_[0, np.cumsum(lengths)]])
    return np.bincount(np.searchsorted(offsets, starts, side="right") - 1, tokens[words], len(texts)).astype(np.int64)


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: doc_id, n_bytes (of UTF-8), n_tokens and over_limit, whether n_tokens is over ``limit``.

    Tokens are those of the SentencePiece library without begin and end; names of
    special tokens in a text are ordinary text. Null counts as empty and has none.
    """

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, 1, SLICE_BYTES):
            n_bytes = np.diff(utf8(batch.column(1))[1])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_bytes), pa.array(token_counts(batch.column(1), load_merges(model_file)))],
                                             ["doc_id", "n_bytes", "n_tokens"])

    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    counted = texts.mapInArrow(rows, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, path: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return count_tokens(spark.read.parquet(f"{path}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
