"""Work on the UTF-8 bytes of whole Arrow columns: bounded slices, spans of words, hashes of spans.

Tasks receive Arrow batches of thousands of rows, which may hold very long
texts. ``bounded`` cuts them into pieces of about a megabyte, so the arrays built
from them stay small whatever the rows hold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cashlane.sources.storage import checkpoint_root

SLICE_BYTES = 1 << 20

# 64-bit odd multipliers: the base of the polynomial hash and two mixing steps.
_BASE = 0x9E3779B97F4A7C15
_MIX1, _MIX2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)

_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]

#: Bytes that separate words: space and \t \n \v \f \r.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def durable(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, where every executor can read it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def bounded(batches: Iterable[pa.RecordBatch], column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose text in ``column`` adds up to about ``limit`` bytes; a longer text stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = done = 0
        while start < len(sizes):
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(start, stop - start)
            start, done = stop, int(ends[stop - 1])


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the offset where each starts, plus the end; null counts as empty."""
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    values = values ^ (values >> np.uint64(33))
    values *= _MIX1
    values ^= values >> np.uint64(33)
    values *= _MIX2
    values ^= values >> np.uint64(33)
    return values


_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> list[np.ndarray]:
    """Powers 0 to n of the base and of its inverse modulo 2**64, kept for the next call."""
    if len(_powers[0]) <= n:
        for i, factor in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(max(n, SLICE_BYTES) + 1, factor, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers


class SpanHasher:
    """64-bit hashes of any spans of a byte buffer, from prefix sums of a polynomial.

    Equal spans hash alike wherever they stand. ``fold_case`` treats A-Z as a-z.
    """

    def __init__(self, data: np.ndarray, fold_case: bool = False) -> None:
        up, self._down = _powers_to(len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data] * up[:len(data)], out=self._sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of the span of ``width`` bytes at each position where one fits."""
        count = max(0, len(self._sums) - width)
        return mix((self._sums[width:] - self._sums[:count]) * self._down[:count])


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text index of each run of bytes without separators, in order; runs end with their text."""
    inside = ~separators[data]
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = True
    starts = np.flatnonzero(inside & (breaks[:-1] | np.r_[True, ~inside[:-1]])) if len(data) else np.zeros(0, np.int64)
    ends = np.flatnonzero(inside & (breaks[1:] | np.r_[~inside[1:], True])) + 1 if len(data) else starts
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1
