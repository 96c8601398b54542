"""A cuckoo filter over 64-bit keys that inserts, finds and deletes whole arrays at a time."""

from __future__ import annotations

import numpy as np

from cashlane.llm.textbytes import mix

SLOTS = 4
_KICKS = 200


class CuckooFilter:
    """Buckets of four 16-bit fingerprints; each key has two buckets it may lie in.

    ``insert`` returns the keys that found no room. Keys must be inserted once
    and deleted only if inserted, as with any cuckoo filter.
    """

    def __init__(self, table: np.ndarray) -> None:
        self.table = table

    @classmethod
    def sized_for(cls, keys: int) -> CuckooFilter:
        """Room for ``keys`` at a load of at most 80 %."""
        buckets = 1 << max(4, int(np.ceil(np.log2(max(1, keys) / SLOTS / 0.8))))
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mixed = mix(keys)
        marks = ((mixed >> np.uint64(48)) | np.uint64(1)).astype(np.uint16)  # zero means a free slot
        return marks, (mixed & np.uint64(len(self.table) - 1)).astype(np.int64)

    def _other(self, marks: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ (mix(marks.astype(np.uint64)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, first = self._places(keys)
        both = np.stack([first, self._other(marks, first)])
        return (self.table[both] == marks[:, None]).any(axis=(0, 2))

    def insert(self, keys: np.ndarray) -> np.ndarray:
        """Add distinct keys; all waiting keys try one bucket each per turn, and losers move a lodger on."""
        marks, buckets = self._places(keys)
        owners = np.arange(len(keys))
        before = self.table.copy()
        for turn in range(_KICKS):
            if not len(owners):
                return keys[:0]
            _, chosen = np.unique(buckets, return_index=True)  # one newcomer per bucket and turn
            rows, free = buckets[chosen], self.table[buckets[chosen]] == 0
            has_room = free.any(axis=1)
            slots = np.where(has_room, free.argmax(axis=1), (turn + rows) % SLOTS)
            evicted = self.table[rows, slots]
            self.table[rows, slots] = marks[chosen]
            waiting = np.ones(len(owners), bool)
            waiting[chosen[has_room]] = False
            moved = chosen[~has_room]
            marks[moved] = evicted[~has_room]
            buckets[moved] = self._other(marks[moved], buckets[moved])
            if turn % 2 == 0:  # those that were not chosen try their other bucket
                idle = np.ones(len(owners), bool)
                idle[chosen] = False
                buckets[idle] = self._other(marks[idle], buckets[idle])
            marks, buckets, owners = marks[waiting], buckets[waiting], owners[waiting]
        self.table = before  # evictions mixed up who is left, so nothing of this call stays
        return keys

    def delete(self, keys: np.ndarray) -> None:
        """Remove one fingerprint for each of the distinct keys."""
        marks, first = self._places(keys)
        for mark, a, b in zip(marks, first, self._other(marks, first)):
            for bucket in (a, b):
                found = np.flatnonzero(self.table[bucket] == mark)
                if len(found):
                    self.table[bucket, found[0]] = 0
                    break
