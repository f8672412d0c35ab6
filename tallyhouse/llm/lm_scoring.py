"""Score documents by how much better a target model predicts them than a background model.

Implements the cross-entropy difference of Moore and Lewis, "Intelligent Selection of Language Model
Training Data" (2010). Tokens are words and runs of punctuation. Both models are bigram models
over a shared vocabulary: every word that occurs at least twice across both corpora, an
out-of-vocabulary token and an end-of-text token::

    P(word | prev) = (count(prev, word) + prior * P(word)) / (count(prev) + prior)
    P(word) = (count(word) + extra) / (count of all tokens + extra * vocabulary size)

``prior`` and ``extra`` scale with corpus size, so both models are smoothed as if their corpus were
the size of the smaller one. Every word and bigram in either corpus is counted and stored in a
distributed table. The most frequent ones are broadcast to avoid hot keys, and the rest use a
shuffle join. The broadcast threshold does not affect the results.

A null or blank text contains only the end token. Rows with the same id, including null, are scored
as one document. A model trained on an empty corpus is uniform over all tokens. Long texts are not
truncated for counting or scoring. Other columns are ignored, regardless of name.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.arrays import (
    WORD_AND_PUNCTUATION_BYTE_CLASSES,
    Batches,
    RaggedArray,
    hash_tokens,
    lengths_to_offsets,
    iter_rows,
    find_run_starts,
    iter_text_blocks,
)
from tallyhouse.llm.buckets import (
    FAN_OUT,
    SCHEMA,
    BucketRouter,
    coalesce_arrays,
    pack,
    unpack,
)
from tallyhouse.llm.frames import (
    is_top_frequent,
    use_low_resource_conf,
    checkpoint_to_storage,
    text_or_empty,
)
from tallyhouse.operators.lookups import join_lookup
from tallyhouse.operators.reshaping import union_all

MAX_FREQUENT_WORDS = 2**19
MAX_FREQUENT_BIGRAMS = 2**19
# Bucket sizes for counting bigrams and for aggregating their losses per document.
TOKENS_PER_BUCKET = 2**20
DOCUMENTS_PER_BUCKET = 2**12

MODELS = ("target", "background")

_OTHER, _END, _FIRST_WORD = range(3)
_FIXED_POINT_SCALE = 2**17
# Documents are scored in sequential chunks, so only one chunk's shuffle files are on disk at once.
_SHARES = 2

# Packed table layouts used during scoring, in the order a task consumes them:
# _COUNTS: bigram key and its count in each model;
# _RARE_PAIRS: bigram key, doc_id, has_id, occurrences, and per model the document's own
#     contribution to the bigram count and the count of the bigram's second token;
# _SETTLED (partial scores): doc_id, has_id, n_tokens and each model's loss in fixed-point bits.
_COUNTS, _RARE_PAIRS, _SETTLED = range(3)
_N_COLUMNS = {_COUNTS: 3, _RARE_PAIRS: 8, _SETTLED: 5}


@dataclass(frozen=True)
class SmoothingParams:
    """Smoothing parameters for one model. ``total`` is the denominator of ``P(word)``."""

    total: float
    prior: float
    extra: float

    def bits(self, bigram_count: np.ndarray, word_count: np.ndarray) -> np.ndarray:
        """Return the loss in bits contributed by the numerator of ``P(word | prev)``."""
        return -np.log2(
            bigram_count + (word_count + self.extra) * (self.prior / self.total)
        )


@dataclass(frozen=True)
class Vocabulary:
    """All in-vocabulary words, keyed by hash."""

    head: Broadcast
    """An index of the most frequent words, and a table of their token ids and counts."""
    tail: DataFrame
    """The ``target`` and ``background`` counts of the remaining words. ``key`` is the token id."""


@dataclass(frozen=True)
class ModelPair:
    """A target and a background model."""

    vocabulary: Vocabulary
    smoothing: list[SmoothingParams]
    pairs: DataFrame
    """A ``packed`` table of bigram keys and per-model counts for each ``bucket``."""
    route: BucketRouter


def train_models(
    target: DataFrame,
    background: DataFrame,
    frequent_words: int = MAX_FREQUENT_WORDS,
    prior: float = 2000.0,
) -> ModelPair:
    """Train both models on their full corpora, broadcasting up to ``frequent_words`` words."""
    if frequent_words > 2**23:
        raise ValueError("At most 2**23 words can be broadcast.")
    spark = target.sparkSession
    corpora = dict(zip(MODELS, (target, background)))
    words = _count_words(corpora)
    is_known = col("uses") > 1
    is_frequent = is_top_frequent(words, "uses", frequent_words)
    n_known, n_words, n_oov = words.agg(
        count_if(is_known),
        array(*(zeroifnull(F.sum(name)) for name in MODELS)),
        array(*(zeroifnull(F.sum(when(~is_known, col(name)))) for name in MODELS)),
    ).first()
    n_texts = [docs.count() for docs in corpora.values()]

    head = words.where(is_frequent).toArrow().sort_by([("uses", "descending")])
    counts = np.column_stack(
        [n_oov, n_texts, [head[name].to_numpy() for name in MODELS]]
    )
    head_lookup = pd.Index(head["key"].to_numpy()), np.vstack(
        [np.arange(counts.shape[1]), counts]
    )
    tail = words.where(is_known & ~is_frequent).drop("uses")
    vocabulary = Vocabulary(spark.sparkContext.broadcast(head_lookup), tail)

    totals = np.add(n_words, n_texts)
    scales = np.maximum(totals, 1) / max(totals.min(), 1)
    smoothing = [
        SmoothingParams(total + scale * (n_known + _FIRST_WORD), prior * scale, scale)
        for total, scale in zip(totals, scales)
    ]
    router = BucketRouter(int(totals.sum()) // TOKENS_PER_BUCKET + 1, FAN_OUT)
    return ModelPair(
        vocabulary, smoothing, _count_bigrams(corpora, vocabulary, router), router
    )


def score_documents(
    docs: DataFrame,
    models: ModelPair,
    in_target: Column | bool = False,
    in_background: Column | bool = False,
    frequent: int = MAX_FREQUENT_BIGRAMS,
) -> DataFrame:
    """Return ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` per ``doc_id``.

    Losses are in bits per token. ``score`` is their difference, and lower is closer to the target.
    ``in_target`` and ``in_background`` flag the rows each model was trained on. These rows are
    scored leave-one-out: their own word and bigram counts are subtracted to prevent leakage.
    """
    frequent_bigrams = docs.sparkSession.sparkContext.broadcast(
        _collect_frequent_bigrams(models.pairs, frequent)
    )
    training_flags = [
        coalesce(lit(flag), lit(False)).cast("byte").alias(f"in_{name}")
        for name, flag in zip(MODELS, (in_target, in_background))
    ]
    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text"), *training_flags
    )
    doc_router = BucketRouter(docs.count() // DOCUMENTS_PER_BUCKET + 1, FAN_OUT)

    def score_chunk(chunk_id: int) -> DataFrame:
        chunk = texts.where(pmod(xxhash64("doc_id"), lit(_SHARES)) == chunk_id)
        totals = _sum_per_document(
            _score_rare_bigrams(
                _score_frequent_bigrams(chunk, models, frequent_bigrams),
                models,
                doc_router,
            )
        )
        mean_losses = [
            (col(m) / _FIXED_POINT_SCALE / col("n_tokens")).alias(f"{m}_loss")
            for m in MODELS
        ]
        return checkpoint_to_storage(totals.select("doc_id", "n_tokens", *mean_losses))

    scored = union_all(score_chunk(chunk_id) for chunk_id in range(_SHARES))
    return scored.withColumn("score", col("target_loss") - col("background_loss"))


def _collect_frequent_bigrams(
    bigrams: DataFrame, limit: int
) -> tuple[pd.Index, np.ndarray]:
    """Collect an index of the most frequent bigram keys, and their counts in each model."""

    def unpack_repeated_bigrams(batches: Batches) -> Batches:
        for (packed,) in iter_rows(batches):
            table = unpack(packed, _N_COLUMNS[_COUNTS])
            yield pa.record_batch(
                list(table[:, table[1:].sum(axis=0) > 1]), ["key", *MODELS]
            )

    counts = bigrams.select("packed").mapInArrow(
        unpack_repeated_bigrams, "key long, target long, background long"
    )
    counts = counts.withColumn("uses", col("target") + col("background"))
    with use_low_resource_conf(bigrams.sparkSession):
        frequent_bigrams = counts.where(
            is_top_frequent(counts, "uses", limit)
        ).toArrow()
    return pd.Index(frequent_bigrams["key"].to_numpy()), np.stack(
        [frequent_bigrams[name].to_numpy() for name in MODELS]
    )


def _score_frequent_bigrams(
    texts: DataFrame, models: ModelPair, frequent_bigrams: Broadcast
) -> DataFrame:
    """Return packed tables of each text's partial scores and its unscored rare bigrams."""
    words = models.vocabulary.head
    smoothing = models.smoothing
    router = models.route

    def score_batches(batches: Batches) -> Batches:
        buffered_scores = []

        def iter_rare_bigrams() -> Iterator[np.ndarray]:
            for block in iter_text_blocks(batches):
                partial_scores, rare_bigrams = _score_block(
                    block, smoothing, words, *frequent_bigrams.value
                )
                # Partial scores need no count lookup, so negative buckets spread them across tasks.
                bucket = -1 - block["text_key"][0].as_py() % 2**62
                buffered_scores.append(
                    pa.record_batch(
                        {"bucket": [bucket], "packed": [pack(partial_scores)]}
                    )
                )
                yield rare_bigrams

        for table in coalesce_arrays(iter_rare_bigrams()):
            yield router.deal(table)
            yield from buffered_scores
            buffered_scores.clear()
        yield from buffered_scores

    bucketed = _with_tail_words(texts, models.vocabulary).mapInArrow(
        score_batches, SCHEMA
    )
    kind = when(col("bucket") < 0, _SETTLED).otherwise(_RARE_PAIRS)
    return router.relay(bucketed, _N_COLUMNS[_RARE_PAIRS]).withColumn("kind", kind)


def _score_block(
    block: pa.RecordBatch,
    smoothing: list[SmoothingParams],
    words: Broadcast,
    frequent_keys: pd.Index,
    frequent_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's partial scores (``_SETTLED``) and rare bigrams (``_RARE_PAIRS``)."""
    token_indices, table = _look_up(block, words)
    shape = (len(block), table.shape[1], table.shape[1])
    bigrams = np.ravel_multi_index(
        (token_indices.rows, token_indices.values, np.roll(token_indices.values, 1)),
        shape,
    )
    unique_bigrams, occurrences = np.unique(bigrams, return_counts=True)
    rows, current, previous = np.unravel_index(unique_bigrams, shape)
    keys = _bigram_keys(table[0, current], table[0, previous], words)
    run_starts = find_run_starts(rows, current)
    own_word_counts = np.repeat(
        np.add.reduceat(occurrences, run_starts),
        np.diff(run_starts, append=len(occurrences)),
    )
    training_flags = np.stack([block[f"in_{name}"].to_numpy()[rows] for name in MODELS])
    own_bigram_counts = training_flags * occurrences
    word_counts = table[1:].take(current, axis=1) - training_flags * own_word_counts
    positions = frequent_keys.get_indexer(keys)
    frequent_indices = np.flatnonzero(positions >= 0)
    rare_indices = np.flatnonzero(positions < 0)

    def compute_partial_loss(model_index: int, model: SmoothingParams) -> np.ndarray:
        # Every token is also the context of one bigram, so this covers all the text's denominators.
        losses = _to_fixed_point(
            occurrences * np.log2(word_counts[model_index] + model.prior)
        )
        counts = (
            frequent_counts[model_index, positions[frequent_indices]]
            - own_bigram_counts[model_index, frequent_indices]
        )
        losses[frequent_indices] += _to_fixed_point(
            occurrences[frequent_indices]
            * model.bits(counts, word_counts[model_index, frequent_indices])
        )
        return np.add.reduceat(losses, find_run_starts(rows))

    ids = block["doc_id"]
    ids = np.stack(
        [ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False)]
    )
    partial_scores = np.vstack(
        [
            ids,
            token_indices.lengths,
            *(compute_partial_loss(*m) for m in enumerate(smoothing)),
        ]
    )
    entries = np.vstack(
        [keys, ids.take(rows, axis=1), occurrences, own_bigram_counts, word_counts]
    )
    return partial_scores, entries.take(rare_indices, axis=1)


def _score_rare_bigrams(
    parts: DataFrame, models: ModelPair, doc_router: BucketRouter
) -> DataFrame:
    """Join rare bigrams to their counts and return ``_SETTLED`` entries bucketed by document."""
    smoothing = models.smoothing

    def iter_partial_scores(batches: Batches) -> Iterator[np.ndarray]:
        for _, rows in groupby(iter_rows(batches), itemgetter(0)):
            bucket_counts = np.zeros((_N_COLUMNS[_COUNTS], 1), np.int64)
            for _, packed, kind in rows:
                table = unpack(packed, _N_COLUMNS[kind])
                if kind == _COUNTS:
                    bucket_counts = table
                else:
                    yield (
                        table
                        if kind == _SETTLED
                        else _score_rare_bucket(table, bucket_counts, smoothing)
                    )

    def score_batches(batches: Batches) -> Batches:
        for table in coalesce_arrays(iter_partial_scores(batches)):
            yield doc_router.deal(_sum_partial_scores(table))

    bucketed = (
        parts.unionByName(models.pairs.withColumn("kind", lit(_COUNTS)))
        .repartition("bucket")
        .sortWithinPartitions("bucket", "kind")
        .mapInArrow(score_batches, SCHEMA)
    )
    return doc_router.relay(bucketed, _N_COLUMNS[_SETTLED])


def _sum_per_document(settled: DataFrame) -> DataFrame:
    """Sum ``n_tokens`` and each model's fixed-point loss per ``doc_id``."""

    def aggregate_buckets(batches: Batches) -> Batches:
        for _, rows in groupby(iter_rows(batches), itemgetter(0)):
            totals = np.zeros((_N_COLUMNS[_SETTLED], 0), np.int64)
            for table in coalesce_arrays(
                unpack(packed, len(totals)) for _, packed in rows
            ):
                totals = _sum_partial_scores(np.hstack([totals, table]))
            ids, has_id, *sums = totals
            columns = [pa.array(ids, mask=has_id == 0), *sums]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", *MODELS])

    schema = "doc_id long, n_tokens long, target long, background long"
    return (
        settled.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(aggregate_buckets, schema)
    )


def _sum_partial_scores(table: np.ndarray) -> np.ndarray:
    """Sum partial scores into one ``_SETTLED`` entry per document."""
    order = np.argsort(table[0])
    order = order[np.argsort(table[1, order].astype(bool), kind="stable")]
    table = table.take(order, axis=1)
    run_starts = find_run_starts(*table[:2])
    return np.vstack(
        [
            table[:2].take(run_starts, axis=1),
            np.add.reduceat(table[2:], run_starts, axis=1),
        ]
    )


def _score_rare_bucket(
    rare_bigrams: np.ndarray,
    bucket_counts: np.ndarray,
    smoothing: list[SmoothingParams],
) -> np.ndarray:
    """Score ``_RARE_PAIRS`` against their bucket's ``_COUNTS``, returning ``_SETTLED`` entries."""
    (keys, ids, has_id, occurrences), own_bigram_counts, word_counts = np.split(
        rare_bigrams, [4, 6]
    )
    candidates = bucket_counts.take(
        np.searchsorted(bucket_counts[0], keys), axis=1, mode="clip"
    )
    counts = candidates[1:] * (candidates[0] == keys) - own_bigram_counts
    losses = [
        _to_fixed_point(occurrences * model.bits(counts[i], word_counts[i]))
        for i, model in enumerate(smoothing)
    ]
    return np.stack([ids, has_id, np.zeros_like(ids), *losses])


def _to_fixed_point(bits: np.ndarray) -> np.ndarray:
    """Convert to fixed-point integers so that totals do not depend on summation order."""
    return np.rint(bits * _FIXED_POINT_SCALE).astype(np.int64)


def _with_tail_words(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``tail`` column with the tail vocabulary entries that occur in each text."""
    head = vocabulary.head

    def extract_non_head_words(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches):
            words = hash_tokens(block["text"], WORD_AND_PUNCTUATION_BYTE_CLASSES)
            keys = words.values.view(np.int64)
            non_head_indices = np.flatnonzero(head.value[0].get_indexer(keys) < 0)
            columns = {
                "text_key": block["text_key"].take(words.rows[non_head_indices]),
                "key": keys[non_head_indices],
            }
            distinct = (
                pa.table(columns)
                .group_by(list(columns), use_threads=False)
                .aggregate([])
            )
            yield from distinct.to_batches()

    # Include the id in the join key so that duplicate texts do not skew a single task.
    texts = texts.withColumn(
        "text_key", xxhash64(*sorted({"doc_id", "text"} & {*texts.columns}))
    )
    tail_words = (
        texts.select("text_key", "text")
        .mapInArrow(extract_non_head_words, "text_key long, key long")
        .join(vocabulary.tail, "key")
        .groupBy("text_key")
        .agg(collect_set(struct("key", *MODELS)).alias("tail"))
    )
    return join_lookup(texts, tail_words, "text_key", "left")


def _look_up(block: pa.RecordBatch, head: Broadcast) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's token indices, including the end token, and the table they index.

    The table holds token ids and their counts in each model.
    """
    index, table = head.value
    tail = np.stack([field.to_numpy() for field in block["tail"].flatten().flatten()])
    tail = tail[:, np.unique(tail[0], return_index=True)[1]]
    words = hash_tokens(block["text"], WORD_AND_PUNCTUATION_BYTE_CLASSES)
    keys = words.values.view(np.int64)
    token_indices = index.get_indexer(keys) + _FIRST_WORD
    non_head_indices = np.flatnonzero(token_indices < _FIRST_WORD)
    tail_positions = pd.Index(tail[0]).get_indexer(keys[non_head_indices])
    token_indices[non_head_indices] = np.where(
        tail_positions < 0, _OTHER, tail_positions + table.shape[1]
    )
    token_indices = np.insert(token_indices, words.offsets[1:], _END)
    return RaggedArray(token_indices, lengths_to_offsets(words.lengths + 1)), np.hstack(
        [table, tail]
    )


def _bigram_keys(
    current: np.ndarray, before: np.ndarray, head: Broadcast
) -> np.ndarray:
    """Encode each bigram as a small integer if both tokens are in the head, else a 64-bit hash."""
    return current * ((len(head.value[0]) + _FIRST_WORD) | 1) + before


def _count_words(corpora: dict[str, DataFrame]) -> DataFrame:
    """Return each word's hash (``key``), its count per corpus and its total count (``uses``)."""

    def count_partition(batches: Batches) -> Batches:
        words = (
            hash_tokens(block["text"], WORD_AND_PUNCTUATION_BYTE_CLASSES)
            for block in iter_text_blocks(batches)
        )
        for keys in coalesce_arrays(hashes.values.view(np.int64) for hashes in words):
            yield pa.record_batch(
                list(np.unique(keys, return_counts=True)), ["key", "count"]
            )

    partial_counts = union_all(
        docs.select(text_or_empty().alias("text"))
        .mapInArrow(count_partition, "key long, count long")
        .withColumnRenamed("count", name)
        for name, docs in corpora.items()
    )
    counts = partial_counts.groupBy("key").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in MODELS)
    )
    return checkpoint_to_storage(counts).withColumn(
        "uses", col("target") + col("background")
    )


def _count_bigrams(
    corpora: dict[str, DataFrame], vocabulary: Vocabulary, route: BucketRouter
) -> DataFrame:
    """Return one ``packed`` table of bigram ``_COUNTS`` per ``bucket``, sorted by key."""
    head = vocabulary.head

    def extract_bigram_keys(block: pa.RecordBatch) -> np.ndarray:
        token_indices, table = _look_up(block, head)
        tokens = table[0, token_indices.values]
        return _bigram_keys(tokens, np.roll(tokens, 1), head)

    def compute_partial_counts(name: str, docs: DataFrame) -> DataFrame:
        def count_partition(batches: Batches) -> Batches:
            for keys in coalesce_arrays(
                map(extract_bigram_keys, iter_text_blocks(batches))
            ):
                keys, counts = np.unique(keys, return_counts=True)
                yield route.deal(
                    np.stack([keys, *(counts * (name == m) for m in MODELS)])
                )

        texts = docs.select(
            *{"doc_id"} & {*docs.columns}, text_or_empty().alias("text")
        )
        return _with_tail_words(texts, vocabulary).mapInArrow(count_partition, SCHEMA)

    def aggregate_buckets(batches: Batches) -> Batches:
        for bucket, rows in groupby(iter_rows(batches), itemgetter(0)):
            table = np.hstack(
                [unpack(packed, _N_COLUMNS[_COUNTS]) for _, packed in rows]
            )
            table = table.take(np.argsort(table[0]), axis=1)
            run_starts = find_run_starts(table[0])
            table = np.vstack(
                [table[0, run_starts], np.add.reduceat(table[1:], run_starts, axis=1)]
            )
            yield pa.record_batch({"bucket": [bucket], "packed": [pack(table)]})

    bucketed = union_all(
        compute_partial_counts(name, docs) for name, docs in corpora.items()
    )
    partial_counts = route.relay(bucketed, _N_COLUMNS[_COUNTS]).repartition("bucket")
    return checkpoint_to_storage(
        partial_counts.sortWithinPartitions("bucket").mapInArrow(
            aggregate_buckets, SCHEMA
        )
    )
