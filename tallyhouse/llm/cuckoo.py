"""A cuckoo filter: a compact probabilistic set of 64-bit hashes that supports deletion.

See Fan et al., "Cuckoo Filter: Practically Better Than Bloom" (2014). Each hash is stored as a
16-bit fingerprint in one of two buckets. The filter has no false negatives, and its false positive
rate is about 1 in 10,000. All operations are vectorized over arrays of hashes.
"""

from __future__ import annotations

import numpy as np

from tallyhouse.llm.arrays import mix64

_EMPTY = 0
_SLOTS = 4
_PLANNED_LOAD = 0.85
_MAX_LOAD = 0.95
_MIN_BUCKETS = 64
_MAX_KICKS = 500


class CuckooFilter:
    """A table of fingerprints with one row per bucket. The number of buckets is a power of two."""

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def with_room_for(cls, capacity: int) -> CuckooFilter:
        n_buckets = max(
            1 << int(capacity / (_SLOTS * _PLANNED_LOAD)).bit_length(), _MIN_BUCKETS
        )
        return cls(np.zeros((n_buckets, _SLOTS), "<u2"))

    @classmethod
    def from_bytes(cls, fingerprints: bytes, n_buckets: int) -> CuckooFilter:
        return cls(np.frombuffer(fingerprints, "<u2").reshape(n_buckets, -1).copy())

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        fingerprints, buckets = self._locate(hashes)
        candidates = np.hstack(
            [self.table[buckets], self.table[self._other(buckets, fingerprints)]]
        )
        return (candidates == fingerprints[:, None]).any(axis=1)

    def insert(self, hashes: np.ndarray) -> None:
        """Insert hashes. When full, widen buckets instead of failing, adding false positives."""
        while np.count_nonzero(self.table) + len(hashes) > _MAX_LOAD * self.table.size:
            self._widen()
        fingerprints, buckets = self._locate(hashes)
        rng, kicks = np.random.default_rng(0), 0
        while len(fingerprints):
            kicks += 1
            if kicks % _MAX_KICKS == 0:
                self._widen()
            # Insert one fingerprint per bucket, evicting a random entry if no slot is free.
            rows, first_idx = np.unique(buckets, return_index=True)
            is_free = self.table[rows] == _EMPTY
            eviction_slots = rng.integers(self.table.shape[1], size=len(rows))
            slots = np.where(
                is_free.any(axis=1), is_free.argmax(axis=1), eviction_slots
            )
            self.table[rows, slots], fingerprints[first_idx] = (
                fingerprints[first_idx],
                self.table[rows, slots],
            )
            is_pending = fingerprints != _EMPTY
            fingerprints, buckets = (
                fingerprints[is_pending],
                self._other(buckets, fingerprints)[is_pending],
            )

    def remove(self, hashes: np.ndarray) -> None:
        """Remove previously inserted hashes. Any other hash may delete a colliding fingerprint."""
        fingerprints, buckets = self._locate(hashes)
        is_missing = self._clear(fingerprints, buckets)
        if self._clear(
            fingerprints[is_missing], self._other(buckets, fingerprints)[is_missing]
        ).any():
            raise KeyError("A hash that is to be removed is not in the filter.")

    def _clear(self, fingerprints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Clear one slot per fingerprint and return a mask of those not found in their bucket."""
        is_missing = np.ones(len(fingerprints), bool)
        pending = np.arange(len(fingerprints))
        while len(pending):
            rows, first_idx = np.unique(buckets[pending], return_index=True)
            matches = self.table[rows] == fingerprints[pending[first_idx], None]
            is_found = matches.any(axis=1)
            self.table[rows[is_found], matches.argmax(axis=1)[is_found]] = _EMPTY
            is_missing[pending[first_idx[is_found]]] = False
            pending = np.delete(pending, first_idx)
        return is_missing

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return ((hashes >> 32) % 0xFFFF + 1).astype("<u2"), hashes % len(self.table)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ (
            mix64(fingerprints.astype(np.uint64)).view(np.int64) % len(self.table)
        )

    def _widen(self) -> None:
        self.table = np.pad(self.table, ((0, 0), (0, self.table.shape[1] // 2)))
