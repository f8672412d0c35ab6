"""Byte-level BPE tokenization that encodes each distinct word once for the whole corpus.

Texts are split into pre-tokens, here called words. A shuffle deduplicates the words, and each is
encoded once into a lookup table, the *lexicon*. The token ids are then joined back to every
occurrence. The most frequent words would skew that join, so they are looked up in a size-bounded
broadcast. All others are exploded with their positions and go through a shuffle join. Both parts
are reassembled by position. Decoding looks up each id in a table of token bytes.

The ids match tiktoken with ``pre_tokens.PATTERN`` and no special tokens. Null text is treated as
empty. Every input row produces one output row, even with a null or duplicate id. Long texts and
words are not truncated, and empty input returns no rows. Encoding reads no other columns, and
decoding overwrites any existing ``decoded`` column.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, length, struct
from pyspark.sql.types import BinaryType, StructField, StructType

from tallyhouse.llm.arrays import (
    Batches,
    RaggedArray,
    to_binary_array,
    concatenate_pieces,
    slice_by_weight,
    lengths_to_offsets,
    iter_text_blocks,
)
from tallyhouse.llm.frames import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    is_top_frequent,
    join_null_safe,
    select_keyed_texts,
    checkpoint_to_storage,
)
from tallyhouse.llm.pre_tokens import build_character_classes, split

MAX_FREQUENT_WORDS = 2**19
# Longer words are never broadcast, which also bounds the broadcast size in bytes.
MAX_FREQUENT_WORD_BYTES = 64

# A frequent word's slot is its 1-based index in the broadcast. All other words map to this slot.
_RARE_WORD_SLOT = 0
_BLOCK_BYTES = 2**21
_BLOCK_ITEMS = 2**18


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from token bytes to rank, which is both the token id and its merge priority."""

    ranks: dict[bytes, int]

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Read a tiktoken rank file, with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @property
    def id_type(self) -> np.dtype:
        """The smallest dtype that fits every token id, used to serialize ids for the shuffle."""
        return np.min_scalar_type(max(self.ranks.values()))


def encode(
    docs: DataFrame, vocabulary: Vocabulary, max_frequent: int = MAX_FREQUENT_WORDS
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` per row, broadcasting at most ``max_frequent`` words."""
    broadcast = docs.sparkSession.sparkContext.broadcast
    texts = select_keyed_texts(docs)
    char_classes = broadcast(_build_character_classes())
    lexicon = checkpoint_to_storage(
        _encode_words(_count_words(texts, char_classes), vocabulary)
    )
    is_short = length("word") <= MAX_FREQUENT_WORD_BYTES
    is_frequent = is_short & is_top_frequent(
        lexicon.where(is_short), "uses", max_frequent
    )
    frequent_words = (
        lexicon.where(is_frequent).toArrow().sort_by([("uses", "descending")])
    )
    words_by_slot, ids_by_slot = (
        broadcast(pa.concat_arrays([pa.array([b""]), *frequent_words[column].chunks]))
        for column in ("word", "ids")
    )

    rare_ids_df = checkpoint_to_storage(
        _extract_rare_words(texts, char_classes, words_by_slot)
        .join(lexicon.where(~is_frequent), "word")
        .groupBy(ROW_KEY)
        .agg(collect_set(struct("position", "ids")).alias("rare"))
    )
    joined_df = join_null_safe(
        _encode_word_slots(texts, char_classes, words_by_slot),
        rare_ids_df,
        ROW_KEY,
        "left",
    )
    return _assemble_token_ids(joined_df, ids_by_slot, vocabulary.id_type)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``ids`` with ``decoded`` bytes, or null for a null array or a null or unknown id.

    The token lookup table is only as large as the vocabulary, so it is broadcast, indexed by id.
    """
    tokens_by_id = {rank: token for token, rank in vocabulary.ranks.items()}
    unknown_id = max(tokens_by_id) + 1
    tokens = pa.array([tokens_by_id.get(rank, b"") for rank in range(unknown_id + 1)])
    token_table = encoded_df.sparkSession.sparkContext.broadcast(tokens)

    def decode_batches(batches: Batches) -> Batches:
        is_unknown = pc.binary_length(token_table.value).to_numpy() == 0
        for batch in batches:
            lengths = batch["ids"].value_lengths().fill_null(0).to_numpy()
            for row_slice in slice_by_weight(lengths + 1, _BLOCK_ITEMS):
                id_lists = batch["ids"][row_slice]
                ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
                ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
                indices = RaggedArray(ids, lengths_to_offsets(lengths[row_slice]))
                is_valid = id_lists.is_valid().to_numpy(zero_copy_only=False)
                is_valid[indices.rows[is_unknown[ids]]] = False
                decoded = pc.if_else(
                    is_valid,
                    to_binary_array(*concatenate_pieces(token_table.value, indices)),
                    None,
                )
                yield batch[row_slice].append_column("decoded", decoded).drop_columns(
                    "ids"
                )

    encoded_df = encoded_df.drop("decoded")
    schema = StructType(
        [*encoded_df.drop("ids").schema, StructField("decoded", BinaryType())]
    )
    return encoded_df.mapInArrow(decode_batches, schema)


def _count_words(texts: DataFrame, char_classes: Broadcast) -> DataFrame:
    def count_per_block(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            words, indices = split(block["text"], char_classes.value)
            yield pa.record_batch(
                [words, np.bincount(indices.values)], ["word", "uses"]
            )

    partial_counts = texts.select("text").mapInArrow(
        count_per_block, "word binary, uses long"
    )
    return partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))


def _encode_words(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    ranks = words.sparkSession.sparkContext.broadcast(vocabulary.ranks)
    id_type = vocabulary.id_type

    def encode_batches(batches: Batches) -> Batches:
        encode_word = _build_pattern_encoder(r"(?s).+", ranks.value).encode_ordinary
        for batch in batches:
            ids = [
                np.array(encode_word(word.decode(errors="replace")), id_type).tobytes()
                for word in batch["word"].to_numpy(zero_copy_only=False)
            ]
            yield batch.append_column("ids", pa.array(ids, pa.binary()))

    return words.mapInArrow(encode_batches, "word binary, uses long, ids binary")


def _lookup_slots(words: pa.Array, words_by_slot: Broadcast) -> np.ndarray:
    return pc.index_in(words, words_by_slot.value).fill_null(_RARE_WORD_SLOT).to_numpy()


def _extract_rare_words(
    texts: DataFrame, char_classes: Broadcast, words_by_slot: Broadcast
) -> DataFrame:
    def explode_rare_words(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            words, indices = split(block["text"], char_classes.value)
            flat_positions = np.flatnonzero(
                (_lookup_slots(words, words_by_slot) == _RARE_WORD_SLOT)[indices.values]
            )
            row_indices = indices.rows[flat_positions]
            yield (
                block.select(ROW_KEY)
                .take(row_indices)
                .append_column(
                    "position",
                    pa.array(flat_positions - indices.offsets[row_indices], pa.int32()),
                )
                .append_column("word", words.take(indices.values[flat_positions]))
            )

    return texts.mapInArrow(
        explode_rare_words, f"{ROW_KEY_SCHEMA}, position int, word binary"
    )


def _encode_word_slots(
    texts: DataFrame, char_classes: Broadcast, words_by_slot: Broadcast
) -> DataFrame:
    """Encode each text as a compressed array of word slots to reduce shuffle size."""

    def compress_slots(batches: Batches) -> Batches:
        compress = zstandard.ZstdCompressor(level=1).compress
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            words, indices = split(block["text"], char_classes.value)
            slots_by_row = RaggedArray(
                _lookup_slots(words, words_by_slot)[indices.values], indices.offsets
            )
            compressed = pa.array(
                [compress(slots) for slots in slots_by_row], pa.binary()
            )
            columns = [*block.select(ROW_KEY).columns, indices.lengths, compressed]
            yield pa.record_batch(columns, [*ROW_KEY, "n_words", "outline"])

    return texts.mapInArrow(
        compress_slots, f"{ROW_KEY_SCHEMA}, n_words long, outline binary"
    )


def _assemble_token_ids(
    joined_df: DataFrame, ids_by_slot: Broadcast, id_type: np.dtype
) -> DataFrame:
    def assemble(batches: Batches) -> Batches:
        decompress = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for row_slice in slice_by_weight(
                batch["n_words"].to_numpy() + 1, _BLOCK_ITEMS
            ):
                block = batch[row_slice]
                slot_bytes = bytearray().join(
                    map(decompress, block["outline"].to_pylist())
                )
                indices = RaggedArray(
                    np.frombuffer(slot_bytes, np.int32),
                    lengths_to_offsets(block["n_words"]),
                )
                positions, rare_ids = block["rare"].flatten().flatten()
                n_rare = block["rare"].value_lengths().fill_null(0).to_numpy()
                flat_positions = (
                    np.repeat(indices.offsets[:-1], n_rare) + positions.to_numpy()
                )
                indices.values[flat_positions] = len(ids_by_slot.value) + np.arange(
                    len(flat_positions)
                )
                data, offsets = concatenate_pieces(
                    pa.concat_arrays([ids_by_slot.value, rare_ids]), indices
                )
                values = np.frombuffer(data, id_type).astype(np.int32)
                ids = RaggedArray(values, offsets // id_type.itemsize)
                yield pa.record_batch(
                    [block["doc_id"], ids.to_arrow()], ["doc_id", "ids"]
                )

    return joined_df.drop("text_hash").mapInArrow(
        assemble, "doc_id long, ids array<int>"
    )


def _build_pattern_encoder(pattern: str, ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """Build an encoder that encodes each ``pattern`` match separately and skips unmatched text."""
    return tiktoken.Encoding(
        "corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def _build_character_classes() -> bytes:
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    return build_character_classes(
        lambda pattern, text: bytes(
            _build_pattern_encoder(pattern, byte_ranks).encode_ordinary(text)
        ).decode()
    )
