"""Vectorized array helpers that let tasks process blocks of text without looping over words."""

import string
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhouse.llm.frames import use_low_resource_conf

Batches = Iterable[pa.RecordBatch]

BLOCK_BYTES = 2**20

# Byte class lookup tables. A token is a run of bytes of one class; class 0 is the delimiter.
WORD_BYTE_CLASSES = bytes(chr(byte) not in string.whitespace for byte in range(256))
WORD_AND_PUNCTUATION_BYTE_CLASSES = bytes(
    WORD_BYTE_CLASSES[byte] + (chr(byte) in string.punctuation) for byte in range(256)
)

_NUM_TABLE_CHUNKS = 1024
_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows in a flat array. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum the per-value ``weights`` by row."""
        return np.bincount(self.rows, weights, len(self.offsets) - 1).astype(float)

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> RaggedArray:
    """Expand each start and length into a row of consecutive integers."""
    offsets = lengths_to_offsets(lengths)
    return RaggedArray(
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths), offsets
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all ``columns``."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def slice_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split rows into slices whose total weight, excluding the last row, is at most ``limit``."""
    starts = find_run_starts(lengths_to_offsets(weights)[:-1] // limit).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(weights)])]


def iter_text_blocks(
    batches: Batches, limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of about ``limit`` bytes of ``text`` to bound memory usage."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch["text"]).to_numpy() + 16, limit
        ):
            yield batch[row_slice]
    release_memory()


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Yield rows as Python tuples. Intended for rows that each represent many records."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))
    release_memory()


def release_memory() -> None:
    """Release unused Arrow memory to the OS so idle workers do not retain their peak allocation."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def to_bytes_and_offsets(strings: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the raw bytes and row offsets of a string or binary array without nulls."""
    offsets = lengths_to_offsets(pc.binary_length(strings).to_numpy())
    if offsets[-1] == 0:
        return b"", offsets
    is_large = strings.type in (pa.large_string(), pa.large_binary())
    _, offset_buffer, data = strings.buffers()
    start = np.frombuffer(
        offset_buffer, np.int64 if is_large else np.int32, strings.offset + 1
    )[-1]
    return data.slice(start, offsets[-1]).to_pybytes(), offsets


def to_binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and row offsets; the inverse of ``to_bytes_and_offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concatenate_pieces(
    pieces: pa.Array, indices: RaggedArray
) -> tuple[bytes, np.ndarray]:
    """Concatenate the ``pieces`` at each row's ``indices`` and return the bytes and row offsets."""
    data, offsets = to_bytes_and_offsets(pieces.take(indices.values))
    return data, offsets[indices.offsets]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def hash_tokens(
    texts: pa.Array, byte_classes: bytes, lower: bool = False
) -> RaggedArray:
    """Tokenize each text and return 64-bit token hashes. ``lower`` lowercases ASCII first."""
    data, offsets = to_bytes_and_offsets(texts)
    class_ids = np.frombuffer(data.translate(byte_classes), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    tokens = np.flatnonzero(class_ids[boundaries[:-1]] != 0)
    starts = boundaries[tokens]
    hashes = _hash_spans(
        data.lower() if lower else data, starts, boundaries[tokens + 1] - starts
    )
    return RaggedArray(hashes, np.searchsorted(starts, offsets))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each row of a string or binary array without nulls."""
    data, offsets = to_bytes_and_offsets(strings)
    return _hash_spans(data, offsets[:-1], np.diff(offsets))


def windows(tokens: RaggedArray, size: int) -> tuple[list[np.ndarray], RaggedArray]:
    """Return sliding token windows as one column per position, plus each text's row indices.

    A text with fewer than ``size`` tokens has one zero-padded window, or none if it has no tokens.
    """
    pad_width, lengths = size - 1, tokens.lengths
    padded = np.insert(tokens.values, np.repeat(tokens.offsets[1:], pad_width), 0)
    columns = [padded[i : len(padded) - pad_width + i] for i in range(size)]
    counts = np.maximum(lengths - pad_width, np.minimum(lengths, 1))
    return columns, expand_ranges(
        tokens.offsets[:-1] + pad_width * np.arange(len(lengths)), counts
    )


def hash_ngrams(tokens: RaggedArray, size: int) -> RaggedArray:
    """Return a 64-bit hash of each n-gram of hashed tokens, as produced by ``windows``."""
    (hashes, *remaining_columns), indices = windows(tokens, size)
    for column in remaining_columns:
        hashes = hashes * _GOLDEN_GAMMA + column
    return RaggedArray(mix64(hashes[indices.values]), indices.offsets)


def count_slots(
    texts_df: DataFrame, size: int, slot_fn: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    """Count the slot indices that ``slot_fn`` returns for all texts, in a table of fixed ``size``.

    Each task builds a partial count table. These are summed chunk by chunk on the executors, so
    only one table is collected to the driver.
    """

    def count_partition(batches: Batches) -> Batches:
        table = np.zeros(size, np.int64)
        for block in iter_text_blocks(batches):
            np.add.at(table, slot_fn(block["text"]), 1)
        yield _build_counts_batch(
            dict(enumerate(np.array_split(table, _NUM_TABLE_CHUNKS)))
        )

    def merge_counts(batches: Batches) -> Batches:
        totals = defaultdict(int)
        for batch in batches:
            for chunk_id, counts in zip(*batch.columns):
                totals[chunk_id.as_py()] += np.frombuffer(counts.as_buffer(), np.int64)
        yield _build_counts_batch(totals)

    schema = "part int, counts binary"
    partials_df = (
        texts_df.select("text").mapInArrow(count_partition, schema).repartition("part")
    )
    table = np.zeros(size, np.int64)
    chunk_views = np.array_split(table, _NUM_TABLE_CHUNKS)
    with use_low_resource_conf(texts_df.sparkSession):
        for chunk_id, counts in partials_df.mapInArrow(merge_counts, schema).collect():
            chunk_views[chunk_id][:] = np.frombuffer(counts, np.int64)
    return table


def _build_counts_batch(chunks: dict[int, np.ndarray]) -> pa.RecordBatch:
    nonzero = {
        chunk_id: counts.tobytes()
        for chunk_id, counts in chunks.items()
        if counts.any()
    }
    columns = [
        pa.array(list(nonzero), pa.int32()),
        pa.array(list(nonzero.values()), pa.binary()),
    ]
    return pa.record_batch(columns, ["part", "counts"])


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte spans in 8-byte words. Only spans longer than one word need the second pass."""
    words = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    hashes = mix64(words[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    word_indices = expand_ranges(1, (lengths[long_spans] - 1) // 8)
    spans = long_spans[word_indices.rows]
    byte_offsets = 8 * word_indices.values
    tail_words = (
        words[starts[spans] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[spans] - byte_offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(mix64(tail_words) + byte_offsets.view(np.uint64)),
        word_indices.offsets[:-1],
    )
    return mix64(hashes + lengths.view(np.uint64) * _GOLDEN_GAMMA)
