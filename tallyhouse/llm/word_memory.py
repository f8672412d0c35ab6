"""Cache per-word results, with vectorized lookups over a block of words.

The cache is direct-mapped: each word hashes to one slot and is compared in full with the stored
word, so a collision only causes recomputation. Capacity is fixed and nothing is evicted, so the
cache holds the earliest words seen, which tend to include the frequent ones. Caching never affects
results.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import to_bytes_and_offsets, hash_strings

_SLOTS_PER_WORD = 8
_MEAN_BYTES_PER_WORD = 32
_MAX_WORD_LENGTH = 64


class WordCache:
    """Memoizes ``compute_fn`` for up to ``capacity`` words.

    ``compute_fn`` takes an array of non-empty words and returns one byte string per word.
    """

    def __init__(self, compute_fn: Callable[[pa.Array], pa.Array], capacity: int):
        self._work_out = compute_fn
        self._slots = np.zeros(_SLOTS_PER_WORD * capacity + 1, np.int32)
        self._words = _ByteStringPool(capacity)
        self._results = _ByteStringPool(capacity)

    def __call__(self, words: pa.Array) -> pa.Array:
        slots = (hash_strings(words) % np.uint64(len(self._slots))).view(np.int64)
        pool_indices = self._slots[slots]
        miss_indices = np.flatnonzero(
            pc.not_equal(self._words.take(pool_indices), words)
        )
        uncached_words = words.take(miss_indices)
        computed_results = self._work_out(uncached_words)
        self._keep(slots[miss_indices], uncached_words, computed_results)
        result_indices = np.arange(len(words))
        result_indices[miss_indices] = len(words) + np.arange(len(miss_indices))
        return pa.concat_arrays(
            [self._results.take(pool_indices), computed_results]
        ).take(result_indices)

    def _keep(self, slots: np.ndarray, words: pa.Array, results: pa.Array) -> None:
        is_short = pc.binary_length(words).to_numpy() <= _MAX_WORD_LENGTH
        cacheable_indices = np.flatnonzero(is_short & (self._slots[slots] == 0))
        words = words.take(cacheable_indices)
        results = results.take(cacheable_indices)
        n_to_cache = min(self._words.room_for(words), self._results.room_for(results))
        self._results.add(results[:n_to_cache])
        self._slots[slots[cacheable_indices[:n_to_cache]]] = self._words.add(
            words[:n_to_cache]
        )


class _ByteStringPool:
    """Stores indexed byte strings in a contiguous buffer. Index 0 is the empty string."""

    def __init__(self, capacity: int):
        self._data = np.zeros(_MEAN_BYTES_PER_WORD * capacity, np.uint8)
        self._offsets = np.zeros(capacity + 2, np.int32)
        self._count = 1

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self._count, buffers).take(indices)

    def room_for(self, strings: pa.Array) -> int:
        """Return how many leading elements of ``strings`` fit in the remaining capacity."""
        ends = self._offsets[self._count] + np.cumsum(
            pc.binary_length(strings).to_numpy()
        )
        max_by_bytes = int(np.searchsorted(ends, len(self._data), "right"))
        return min(max_by_bytes, len(self._offsets) - 1 - self._count)

    def add(self, strings: pa.Array) -> np.ndarray:
        """Append ``strings`` to the pool and return their indices."""
        data, offsets = to_bytes_and_offsets(strings)
        first_index = self._count
        start_offset = self._offsets[self._count]
        self._count += len(strings)
        self._data[start_offset : start_offset + len(data)] = np.frombuffer(
            data, np.uint8
        )
        self._offsets[first_index : self._count + 1] = start_offset + offsets
        return np.arange(first_index, self._count)
