"""Store token ids in Parquet files that support selective reads during training.

A dataset is a folder with two tables. ``tokens`` has one row per document in ascending ``doc_id``
order, with the token ids in a list column. Row groups and pages are small and indexed, so reading a
subset of documents decodes only their pages, and reading lengths and positions skips the ids
entirely. ``manifest`` has one row per file and is written last.

Null text is encoded as an empty string, producing only the end token id. Null document ids sort
last, and rows with duplicate ids are all retained in a deterministic order. Empty input produces an
empty dataset. Long texts are not truncated. Other columns are ignored, regardless of name.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, spark_partition_id
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from tallyhouse.llm.arrays import (
    Batches,
    RaggedArray,
    to_binary_array,
    to_bytes_and_offsets,
    concatenate_pieces,
    lengths_to_offsets,
    iter_text_blocks,
)
from tallyhouse.llm.frames import use_low_resource_conf, select_keyed_texts
from tallyhouse.llm.pre_tokens import build_character_classes, split
from tallyhouse.llm.word_memory import WordCache

WORD_CACHE_SIZE = 2**20

_TOKENS_SCHEMA = "doc_id long, part int, offset long, n_tokens long, ids array<int>"
_WORDS_PER_CALL = 64
# This character is not in the byte-level alphabet, so no BPE merge can cross it.
_WORD_SEPARATOR = " "


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet encoding, compression and size settings for token files."""

    encoding: str = "dictionary"
    """Use ``dictionary`` for natural text and ``delta`` for ids that are numerically close."""
    compression: str = "zstd"
    row_group_bytes: int = 32 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 128

    def options(self) -> dict[str, str | int | bool]:
        """Return the Spark Parquet writer options for this layout."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"The encoding is dictionary or delta, not {self.encoding}."
            )
        return {
            "compression": self.compression,
            # Version 2 uses bit-packed delta encoding for all non-dictionary integer columns.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.dictionary.page.size": 4 * 2**20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
        }


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Tokenize each text, append ``end_id`` and write a dataset to ``folder``, which must be new.

    ``tokenizer_file`` is a JSON file in the ``tokenizers`` library format. No special tokens are
    added, and special token strings in the input are encoded as plain text.
    """
    spark = docs.sparkSession
    get_encoder = _broadcast_encoder(
        spark, Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def encode_batches(batches: Batches) -> Batches:
        tokens_written = 0
        for block in iter_text_blocks(batches):
            ids = get_encoder()(block["text"])
            ids = RaggedArray(
                np.insert(ids.values, ids.offsets[1:], end_id),
                lengths_to_offsets(ids.lengths + 1),
            )
            columns = [
                *block.columns[:2],
                tokens_written + ids.offsets[:-1],
                ids.lengths,
                ids.to_arrow(),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "part", "offset", "n_tokens", "ids"]
            )
            tokens_written += len(ids.values)

    sort_keys = [col("doc_id").asc_nulls_last(), "text_hash"]
    sorted_texts = (
        select_keyed_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    partitioned_texts = sorted_texts.select(
        "doc_id", spark_partition_id().alias("part"), "text"
    )
    with use_low_resource_conf(spark):
        writer = partitioned_texts.mapInArrow(
            encode_batches, _TOKENS_SCHEMA
        ).write.options(**layout.options())
        writer.parquet(f"{folder}/tokens")
    _build_manifest(_read_token_table(spark, folder)).write.parquet(
        f"{folder}/manifest"
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset (``start``), ``n_tokens`` and ``ids``.

    Supports predicate pushdown on ``doc_id`` and column pruning.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    partition_starts = manifest.groupBy("part").agg(F.min("start").alias("start"))
    tokens = _read_token_table(spark, folder).join(broadcast(partition_starts), "part")
    start = (col("start") + col("offset")).alias("start")
    return tokens.select("doc_id", start, "n_tokens", "ids")


def _read_token_table(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).parquet(f"{folder}/tokens")


def _build_manifest(tokens: DataFrame) -> DataFrame:
    """Compute statistics and the global token offset for each file.

    The unpartitioned window only processes one row per file. A ``part`` may span several files.
    """
    file_stats = tokens.groupBy("part", col("_metadata.file_name").alias("file")).agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("n_docs"),
        F.sum("n_tokens").alias("n_tokens"),
        F.min("offset").alias("offset"),
    )
    running_total = F.sum("n_tokens").over(Window.orderBy("part", "offset"))
    return file_stats.withColumn("start", running_total - col("n_tokens")).drop(
        "offset"
    )


class _TextEncoder:
    """Encodes a block one text at a time. Works with any tokenizer."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def __call__(self, texts: pa.Array) -> RaggedArray:
        encode = self._tokenizer.encode
        ids = [encode(text, add_special_tokens=False).ids for text in texts.to_pylist()]
        return RaggedArray(
            np.fromiter(chain(*ids), np.int32),
            lengths_to_offsets([len(sequence) for sequence in ids]),
        )


class _WordEncoder:
    """Encodes a block using a per-word cache. The tokenizer must pass ``_supports_word_encoding``.

    Words are already pre-tokenized, so they are passed directly to the tokenizer's model, with many
    words batched into each string.
    """

    def __init__(self, tokenizer_json: str, character_classes: bytes):
        model = json.loads(tokenizer_json)["model"]
        self._parting_id = model["vocab"][_WORD_SEPARATOR] = (
            max(model["vocab"].values()) + 1
        )
        self._tokenizer = Tokenizer.from_str(json.dumps({"model": model}))
        self._classes = character_classes
        self._ids_of = WordCache(self._encode_words, WORD_CACHE_SIZE)

    def __call__(self, texts: pa.Array) -> RaggedArray:
        distinct_words, word_indices = split(texts, self._classes)
        data, offsets = concatenate_pieces(self._ids_of(distinct_words), word_indices)
        return RaggedArray(np.frombuffer(data, np.int32), offsets // 4)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as a byte string of packed int32 values."""
        data, offsets = to_bytes_and_offsets(words)
        code_points = _byte_to_unicode_table()[np.frombuffer(data, np.uint8)]
        text = (
            np.insert(code_points, offsets[1:], ord(_WORD_SEPARATOR))
            .tobytes()
            .decode("utf-16-le")
        )
        starts = (offsets[:-1] + np.arange(len(words)))[::_WORDS_PER_CALL].tolist()
        # A single-string batch avoids spawning threads, and the fast variant skips offset tracking.
        encode = self._tokenizer.encode_batch_fast
        encoded_chunks = (
            encode([text[start:end]], add_special_tokens=False)[0].ids
            for start, end in pairwise([*starts, len(text)])
        )
        ids = np.fromiter(chain.from_iterable(encoded_chunks), np.int32)
        separator_indices = np.flatnonzero(ids == self._parting_id)
        ends = separator_indices - np.arange(len(words))
        return to_binary_array(
            np.delete(ids, separator_indices).tobytes(), 4 * np.append(0, ends)
        )


def _broadcast_encoder(
    spark: SparkSession, tokenizer_json: str
) -> Callable[[], _TextEncoder | _WordEncoder]:
    """Return a function that lazily builds one encoder per Python worker.

    The encoder is cached in a broadcast value, which persists on the worker across tasks.
    """
    if _supports_word_encoding(json.loads(tokenizer_json)):
        encoder_factory = partial(
            _WordEncoder, tokenizer_json, _tokenizer_character_classes()
        )
    else:
        encoder_factory = partial(_TextEncoder, tokenizer_json)
    broadcast_state = spark.sparkContext.broadcast({"build": encoder_factory})

    def get_encoder() -> _TextEncoder | _WordEncoder:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = broadcast_state.value["build"]()
        return broadcast_state.value["encoder"]

    return get_encoder


def _supports_word_encoding(tokenizer_config: dict) -> bool:
    """Check whether token ids depend only on BPE merges within byte-level pre-tokens."""
    pre_tokenizer = tokenizer_config.get("pre_tokenizer") or {}
    model = tokenizer_config["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not (
            tokenizer_config.get("normalizer")
            or any(map(model.get, unsupported_options))
        )
        and all(token["special"] for token in tokenizer_config["added_tokens"])
        and all(byte in model["vocab"] for byte in pre_tokenizers.ByteLevel.alphabet())
        and _WORD_SEPARATOR not in model["vocab"]
    )


@cache
def _byte_to_unicode_table() -> np.ndarray:
    """Map printable bytes to their own code points and the rest to consecutive ones from 256."""
    alphabet = np.sort([ord(char) for char in pre_tokenizers.ByteLevel.alphabet()])
    code_points = np.arange(256, dtype="<u2")
    code_points[~np.isin(code_points, alphabet)] = alphabet[alphabet >= 256]
    return code_points


@cache
def _tokenizer_character_classes() -> bytes:
    return build_character_classes(
        lambda char_class, text: normalizers.Replace(
            Regex(f"[^{char_class}]+"), ""
        ).normalize_str(text)
    )
