"""A cuckoo filter that takes insertions and deletions and can be kept as bytes."""

from __future__ import annotations

import numpy as np

SLOTS = 4
KICKS = 200
SPREAD = np.uint64(0x9E3779B97F4A7C15)  # 2**64 over the golden ratio, for multiplicative hashing


class CuckooFilter:
    """16-bit marks of 16-byte keys, each in one of two buckets.

    ``contains`` never misses a key that was inserted and not deleted; about one other
    key in 8,000 is reported too.  When a mark finds no place, another layer of buckets
    is added.  Delete only keys that were inserted.
    """

    def __init__(self, layers: np.ndarray):
        self.layers = layers  # layer, bucket, slot; 0 is free

    @classmethod
    def for_keys(cls, n: int) -> CuckooFilter:
        buckets = 1 << max(2, int(np.ceil(np.log2(max(n, 1) / (0.85 * SLOTS)))))
        return cls(np.zeros((1, buckets, SLOTS), np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        n_layers = int.from_bytes(data[:4], "little")
        return cls(np.frombuffer(data[4:], np.uint16).reshape(n_layers, -1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return len(self.layers).to_bytes(4, "little") + self.layers.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The marks of ``keys`` (rows of two unsigned 64-bit numbers) and their buckets."""
        marks = (keys[:, 1] % np.uint64(65535)).astype(np.uint16) + np.uint16(1)
        first = (keys[:, 0] & np.uint64(self.layers.shape[1] - 1)).astype(np.int64)
        return marks, first, self._other(first, marks)

    def _other(self, bucket: np.ndarray, marks: np.ndarray) -> np.ndarray:
        jump = (marks.astype(np.uint64) * SPREAD) >> np.uint64(40)
        return bucket ^ (jump.astype(np.int64) & (self.layers.shape[1] - 1))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, first, second = self._places(keys)
        found = np.zeros(len(keys), bool)
        for layer in self.layers:
            for bucket in (first, second):
                found |= (layer[bucket] == marks[:, None]).any(1)
        return found

    def insert(self, keys: np.ndarray) -> None:
        for mark, first, second in zip(*self._places(keys)):
            self._place(mark, int(first), int(second))

    def _place(self, mark: np.uint16, first: int, second: int) -> None:
        layer = self.layers[-1]
        for bucket in (first, second):
            free = np.flatnonzero(layer[bucket] == 0)
            if len(free):
                layer[bucket, free[0]] = mark
                return
        bucket = second
        for kick in range(KICKS):
            slot = (kick + int(mark)) % SLOTS
            mark, layer[bucket, slot] = layer[bucket, slot], mark
            bucket = int(self._other(np.array([bucket]), np.array([mark]))[0])
            free = np.flatnonzero(layer[bucket] == 0)
            if len(free):
                layer[bucket, free[0]] = mark
                return
        self.layers = np.concatenate([self.layers, np.zeros_like(self.layers[:1])])
        self.layers[-1, bucket, 0] = mark

    def delete(self, keys: np.ndarray) -> None:
        for mark, *buckets in zip(*self._places(keys)):
            for layer, bucket in ((x, b) for x in self.layers for b in buckets):
                held = np.flatnonzero(layer[bucket] == mark)
                if len(held):
                    layer[bucket, held[0]] = 0
                    break
