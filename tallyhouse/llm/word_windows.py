"""Split a block of texts into words and compute their sliding windows and anchors.

A window's *anchor* is the minimum hash of the shorter word n-grams within it, a minimizer as
defined by Roberts et al., "Reducing storage requirements for biological sequence comparison"
(2004). Identical windows always share an anchor, and adjacent windows usually do.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    WORD_BYTE_CLASSES,
    RaggedArray,
    hash_tokens,
    mix64,
    lengths_to_offsets,
    expand_ranges,
)

_HASH_BASE = 0x9E3779B97F4A7C15


class WordBlock:
    """Indexes words across a block of texts. A window is identified by its first word's index."""

    def __init__(self, texts: pa.Array, size: int):
        self._texts, self._size = texts, size
        # Shorter anchors would change less often between windows, but cause more chance matches.
        self._anchor_words = max(2 * size // 5, 1)
        self._per_window = size - self._anchor_words + 1

    @cached_property
    def offsets(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return self._split[1]

    def windows(self) -> RaggedArray:
        """Return the window start indices for each text."""
        tokens = self._tokens
        return expand_ranges(
            tokens.offsets[:-1], np.maximum(tokens.lengths - self._size + 1, 0)
        )

    def hashes(self, windows: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash for each of the given windows."""
        return mix64(self._rolling(self._size)[windows]).view(np.int64)

    def anchors(self, windows: np.ndarray) -> np.ndarray:
        """Return the anchor for each of the given windows."""
        min_hashes, width = self._candidates, 1
        while step := min(width, self._per_window - width):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        return min_hashes[windows]

    def holds_twice(
        self, run_starts: np.ndarray, counts: np.ndarray, anchors: np.ndarray
    ) -> np.ndarray:
        """Check whether each run of ``counts`` windows contains its anchor more than once."""
        positions = expand_ranges(run_starts, counts + self._per_window - 1)
        is_anchor = self._candidates[positions.values] == np.repeat(
            anchors, positions.lengths
        )
        return (
            np.diff(np.searchsorted(np.flatnonzero(is_anchor), positions.offsets)) > 1
        )

    def join(self, word_indices: RaggedArray) -> pa.Array:
        """Build one space-separated string for each list of word indices."""
        words = self._split[0].take(word_indices.values)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_indices.offsets, words), " "
        )

    @cached_property
    def _split(self) -> tuple[pa.Array, np.ndarray]:
        tokens = pc.ascii_split_whitespace(self._texts.cast(pa.string()))
        is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
        offsets = lengths_to_offsets(tokens.value_lengths())
        n_empty_before = np.searchsorted(np.flatnonzero(~is_word), offsets)
        return tokens.flatten().filter(is_word), offsets - n_empty_before

    @cached_property
    def _tokens(self) -> RaggedArray:
        return hash_tokens(self._texts, WORD_BYTE_CLASSES)

    @cached_property
    def _candidates(self) -> np.ndarray:
        return mix64(self._rolling(self._anchor_words)).view(np.int64)

    def _rolling(self, n_words: int) -> np.ndarray:
        """Compute a polynomial rolling hash over ``n_words`` words by recursively combining halves."""
        if n_words == 1:
            return self._tokens.values
        left = self._rolling(n_words - 1 if n_words % 2 else n_words // 2)
        right, n_right = (
            (self._tokens.values, 1) if n_words % 2 else (left, n_words // 2)
        )
        right = right[n_words - n_right :]
        return left[: len(right)] * np.uint64(pow(_HASH_BASE, n_right, 2**64)) + right


def span_coverage_mask(
    starts: np.ndarray, lengths: np.ndarray, n_positions: int
) -> np.ndarray:
    """Return a boolean mask of length ``n_positions`` marking positions covered by any span."""
    start_counts, end_counts = (
        np.bincount(indices, minlength=n_positions + 1)
        for indices in (starts, starts + lengths)
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0
