"""A cuckoo filter over NumPy arrays: a set of hashes in two bytes each that supports deletion."""

from __future__ import annotations

import numpy as np

BUCKETS = 1 << 14
SLOTS = 4
_FULL = 0.9
_MOVES = 200


class CuckooFilter:
    """Holds items given as a ``mark`` (1 to 65535) and a 64-bit ``hash``; never misses one that it holds.

    Each item's mark lies in one of two buckets. Items with the same mark and
    the same two buckets look alike and are held once. Another table is added
    when the last one is nearly full.
    """

    def __init__(self, data: bytes = b"", buckets: int = BUCKETS):
        self.buckets = buckets
        self.tables = [t.copy() for t in np.frombuffer(data, np.uint16).reshape(-1, buckets, SLOTS)]
        self.used = int(np.count_nonzero(self.tables[-1])) if self.tables else 0

    def to_bytes(self) -> bytes:
        return b"".join(table.tobytes() for table in self.tables)

    def add(self, marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Add the items; True for each that was there already or comes more than once here."""
        marks, first, second = self._places(marks, hashes)
        held = self._held(marks, first, second)
        _, at, inverse, counts = np.unique(self._kinds(marks, first, second), return_index=True, return_inverse=True, return_counts=True)
        new = at[~held[at]]
        self._insert(marks[new], first[new], second[new])
        return held | (counts[inverse] > 1)

    def contains(self, marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return self._held(*self._places(marks, hashes))

    def remove(self, marks: np.ndarray, hashes: np.ndarray, staying: tuple[np.ndarray, np.ndarray]) -> None:
        """Remove the items that do not look like any of ``staying`` (marks and hashes)."""
        marks, first, second = self._places(marks, hashes)
        kinds = self._kinds(marks, first, second)
        kinds, at = np.unique(kinds, return_index=True)
        at = at[~np.isin(kinds, self._kinds(*self._places(*staying)))]
        for table in self.tables:
            for bucket in (first[at], second[at]):
                same = table[bucket] == marks[at, None]
                hit = same.any(axis=1)
                table[bucket[hit], same[hit].argmax(axis=1)] = 0
        self.used = int(np.count_nonzero(self.tables[-1])) if self.tables else 0

    def _places(self, marks: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        first = (hashes.astype(np.uint64) % np.uint64(self.buckets)).astype(np.int64)
        return marks.astype(np.uint16), first, self._other(first, marks)

    def _other(self, bucket, mark):
        return bucket ^ (np.asarray(mark).astype(np.int64) * 0x5BD1 & (self.buckets - 1))

    def _kinds(self, marks: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return np.minimum(first, second) << 16 | marks

    def _held(self, marks: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        held = np.zeros(len(marks), bool)
        for table in self.tables:
            held |= ((table[first] == marks[:, None]) | (table[second] == marks[:, None])).any(axis=1)
        return held

    def _grow(self) -> None:
        self.tables.append(np.zeros((self.buckets, SLOTS), np.uint16))
        self.used = 0

    def _insert(self, marks: np.ndarray, first: np.ndarray, second: np.ndarray) -> None:
        while len(marks):
            if not self.tables or self.used >= _FULL * self.buckets * SLOTS:
                self._grow()
            room = max(int(_FULL * self.buckets * SLOTS) - self.used, 1)
            left = (marks[:room], first[:room])
            for _ in range(2):
                left = self._fill(*left)
                left = (left[0], self._other(left[1], left[0]))
            for mark, bucket in zip(*left, strict=True):
                self._push(int(mark), int(bucket))
            marks, first, second = marks[room:], first[room:], second[room:]

    def _fill(self, marks: np.ndarray, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put marks into free slots of their buckets; returns those that found none."""
        order = np.argsort(buckets, kind="stable")
        marks, buckets = marks[order], buckets[order]
        rank = np.arange(len(buckets)) - np.searchsorted(buckets, buckets)
        taken = self.tables[-1][buckets] != 0
        fits = rank < SLOTS - taken.sum(axis=1)
        slot = np.argsort(taken, axis=1, kind="stable")[np.arange(len(buckets)), np.minimum(rank, SLOTS - 1)]
        self.tables[-1][buckets[fits], slot[fits]] = marks[fits]
        self.used += int(fits.sum())
        return marks[~fits], buckets[~fits]

    def _push(self, mark: int, bucket: int) -> None:
        """Put one mark into a full bucket by moving others to their second bucket; the last one may open a new table."""
        for move in range(_MOVES):
            row = self.tables[-1][bucket]
            free = np.flatnonzero(row == 0)
            if len(free):
                row[free[0]] = mark
                self.used += 1
                return
            slot = move % SLOTS
            mark, row[slot] = int(row[slot]), mark
            bucket = int(self._other(bucket, mark))
        self._grow()
        self.tables[-1][bucket, 0] = mark
        self.used += 1
