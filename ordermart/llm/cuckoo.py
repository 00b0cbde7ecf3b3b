"""A cuckoo filter on 64-bit keys: tells surely when a key is absent, and can forget keys."""

from __future__ import annotations

import random

import numpy as np

SLOTS = 4
KICKS = 200
MIX = 0x5BD1E995


class CuckooFilter:
    """One or more equally large tables of 16-bit fingerprints, four to a bucket.

    A key has two possible buckets; either follows from the other and the fingerprint, so entries
    can move without their key. When an entry finds no place, a further table takes it.
    """

    def __init__(self, tables: list[np.ndarray]):
        self.tables = tables

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        """An empty filter with room for about ``keys`` keys in its first table."""
        buckets = 1 << max(4, int(keys / (0.85 * SLOTS)).bit_length())
        return cls([np.zeros((buckets, SLOTS), np.uint16)])

    @classmethod
    def loaded(cls, parts: list[bytes]) -> CuckooFilter:
        return cls([np.frombuffer(part, np.uint16).reshape(-1, SLOTS).copy() for part in parts])

    def saved(self) -> list[bytes]:
        return [table.tobytes() for table in self.tables]

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each key's fingerprint (never 0) and its two buckets."""
        keys = keys.astype(np.int64).view(np.uint64)
        mask = np.uint64(len(self.tables[0]) - 1)
        marks = (keys >> np.uint64(48)) | np.uint64(1)
        first = keys & mask
        return marks.astype(np.uint16), first.astype(np.int64), (first ^ (marks * np.uint64(MIX) & mask)).astype(np.int64)

    def add(self, keys: np.ndarray) -> None:
        other = len(self.tables[0]) - 1
        for mark, *buckets in zip(*(x.tolist() for x in self._places(keys)), strict=True):
            bucket = buckets[0]
            for table in self.tables:
                free = next((b for b in buckets if not table[b].all()), None)
                if free is not None:
                    table[free, int(np.argmin(table[free]))] = mark
                    break
            else:
                chooser = random.Random(mark)
                for _ in range(KICKS):
                    slot = chooser.randrange(SLOTS)
                    mark, self.tables[-1][bucket, slot] = int(self.tables[-1][bucket, slot]), mark
                    bucket ^= mark * MIX & other
                    if not self.tables[-1][bucket].all():
                        self.tables[-1][bucket, int(np.argmin(self.tables[-1][bucket]))] = mark
                        break
                else:
                    self.tables.append(np.zeros_like(self.tables[0]))
                    self.tables[-1][bucket, 0] = mark

    def remove(self, keys: np.ndarray) -> None:
        """Forget keys that were added before."""
        for mark, *buckets in zip(*(x.tolist() for x in self._places(keys)), strict=True):
            for table, b in ((t, b) for t in self.tables for b in buckets):
                if (at := np.flatnonzero(table[b] == mark)).size:
                    table[b, at[0]] = 0
                    break

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """False only where a key is surely absent."""
        marks, first, second = self._places(keys)
        found = np.zeros(len(keys), bool)
        for table in self.tables:
            found |= (table[first] == marks[:, None]).any(1) | (table[second] == marks[:, None]).any(1)
        return found
