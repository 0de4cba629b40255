"""A cuckoo filter over 64-bit hashes that takes and forgets whole arrays at a time."""

from __future__ import annotations

import io

import numpy as np

from ingestgate.llm.text import mix

SLOTS = 4
MAX_ROUNDS = 200


class CuckooFilter:
    """Tells whether a hash was added: always yes if it was, and almost always no if it wasn't.

    Each hash has a 16-bit mark in one of two buckets.  Only what was added may be removed, and
    as often as it was added.  When a table is full, a table of twice the size is put beside it.
    """

    def __init__(self, expected: int = 1024):
        self.tables = [self._table(expected)]

    @staticmethod
    def _table(expected: int) -> np.ndarray:
        return np.zeros((1 << max(4, int(expected / SLOTS / 0.85)).bit_length(), SLOTS), np.uint16)

    @staticmethod
    def _places(hashes: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        marks = np.maximum(hashes >> np.uint64(48), np.uint64(1)).astype(np.uint16)
        return marks, (hashes & np.uint64(len(table) - 1)).astype(np.int64)

    @staticmethod
    def _other(bucket: np.ndarray, marks: np.ndarray, table: np.ndarray) -> np.ndarray:
        return bucket ^ (mix(marks.astype(np.uint64)) & np.uint64(len(table) - 1)).astype(np.int64)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        found = np.zeros(len(hashes), bool)
        for table in self.tables:
            marks, bucket = self._places(hashes, table)
            for place in (bucket, self._other(bucket, marks, table)):
                found |= (table[place] == marks[:, None]).any(axis=1)
        return found

    def add(self, hashes: np.ndarray) -> None:
        """Add every hash once for each time it occurs in the array."""
        table = self.tables[-1]
        free = int((table == 0).sum()) - int(0.1 * table.size)
        if len(hashes) > free:
            self.tables.append(self._table(max(len(hashes), 2 * table.size)))
            table = self.tables[-1]
        marks, bucket = self._places(hashes, table)
        for turn in range(MAX_ROUNDS):
            marks, bucket = self._settle(table, marks, bucket)
            if not len(marks):
                return
            bucket = self._other(bucket, marks, table)
            if turn:  # both places were tried: push a mark out of this one, at most one per bucket and round
                _, first = np.unique(bucket, return_index=True)
                slot = (mix(marks[first].astype(np.uint64) + np.uint64(turn)) % np.uint64(SLOTS)).astype(np.int64)
                full = (table[bucket[first]] != 0).all(axis=1)
                first, slot = first[full], slot[full]
                pushed = table[bucket[first], slot]
                table[bucket[first], slot] = marks[first]
                marks[first] = pushed
                bucket[first] = self._other(bucket[first], pushed, table)
        # What is left goes to a new table by mark and bucket, which the hashes' low and high bits give back.
        self.tables.append(np.zeros_like(table))
        while len(marks):
            marks, bucket = self._settle(self.tables[-1], marks, bucket)
            if len(marks):
                self.tables.append(np.zeros_like(table))

    @staticmethod
    def _settle(table: np.ndarray, marks: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put marks into free slots of their buckets; return those without one."""
        waiting = np.arange(len(marks))
        homeless = []
        while len(waiting):
            _, first = np.unique(bucket[waiting], return_index=True)
            chosen = waiting[first]
            empty = table[bucket[chosen]] == 0
            has_room = empty.any(axis=1)
            table[bucket[chosen[has_room]], empty[has_room].argmax(axis=1)] = marks[chosen[has_room]]
            full = np.isin(bucket[waiting], bucket[chosen[~has_room]])
            homeless.append(waiting[full])
            keep = ~full
            keep[first] = False
            waiting = waiting[keep]
        left = np.concatenate(homeless) if homeless else waiting
        return marks[left], bucket[left]

    def remove(self, hashes: np.ndarray) -> None:
        for h in hashes:
            one = np.array([h], np.uint64)
            for table in reversed(self.tables):
                marks, bucket = self._places(one, table)
                places = (int(bucket[0]), int(self._other(bucket, marks, table)[0]))
                spot = next(((p, s) for p in places for s in range(SLOTS) if table[p, s] == marks[0]), None)
                if spot:
                    table[spot] = 0
                    break

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez_compressed(out, *self.tables)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        self = cls.__new__(cls)
        with np.load(io.BytesIO(data)) as stored:
            self.tables = [stored[name] for name in stored.files]
        return self
