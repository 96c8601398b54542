"""Word shingles of whole texts and fast similarity sketches of their sets."""

from __future__ import annotations

import numpy as np

from cashlane.llm.textbytes import SpanHasher, mix, word_spans

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """Per text the sorted distinct 64-bit hashes of its ``words``-word shingles, A-Z lower-cased.

    A text with fewer words has its whole sequence as the one shingle; a text
    without words has none.
    """
    starts, ends, owners = word_spans(data, offsets)
    hashes = SpanHasher(data, fold_case=True).spans(starts, ends)
    counts = np.bincount(owners, minlength=len(offsets) - 1)
    ends = np.cumsum(counts)
    full = hashes[:max(0, len(hashes) - words + 1)].copy()
    for place in range(1, words):
        full = mix(full * _STEP + hashes[place:len(full) + place])
    sets = []
    for start, end in zip(ends - counts, ends):
        if end - start >= words:
            sets.append(np.unique(full[start:end - words + 1]))
        elif end > start:
            whole = hashes[start:start + 1]
            for place in range(start + 1, end):
                whole = mix(whole * _STEP + hashes[place])
            sets.append(whole)
        else:
            sets.append(hashes[:0])
    return sets


def sketch(elements: np.ndarray, size: int) -> np.ndarray:
    """``size`` coordinates that two sets share each with the probability of their Jaccard similarity.

    In each round every element is hashed to one bin and a value; earlier rounds
    win, then smaller values. Bins that ``size`` rounds leave empty are filled by
    one further round each, in which all elements compete for that bin alone. So
    no coordinate stays empty, and a large set needs only a round or two.
    """
    bins = np.zeros(size, np.uint64)
    empty = np.ones(size, bool)
    done = 0
    while done < size and empty.any():
        rounds = min(size - done, 1 + int(size * np.log(size + 1)) // len(elements))
        hashes = mix(elements + (np.arange(done, done + rounds, dtype=np.uint64)[:, None] + np.uint64(1)) * _STEP)
        places = (hashes >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)
        # Sorted by bin, then round, then value: the first of each bin is its winner.
        ranked = np.sort(((places << np.uint64(48)) | (np.arange(rounds, dtype=np.uint64)[:, None] << np.uint64(32))
                          | (hashes & np.uint64(0xFFFFFFFF))).ravel())
        owners = (ranked >> np.uint64(48)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]])
        first = first[empty[owners[first]]]
        bins[owners[first]] = (ranked[first] & np.uint64(0xFFFFFFFFFFFF)) + (np.uint64(done) << np.uint64(32))
        empty[owners[first]] = False
        done += rounds
    for place in np.flatnonzero(empty):
        bins[place] = mix(elements + _STEP * np.array(size + place + 1, np.uint64)[None]).min()
    return bins


def band_keys(coordinates: np.ndarray, rows: int) -> np.ndarray:
    """One key for every ``rows`` coordinates; keys of different bands differ."""
    bands = coordinates.reshape(-1, rows)
    keys = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for row in range(rows):
        keys = mix(keys * _STEP + bands[:, row])
    return keys
