"""Select documents that resemble a target corpus using importance resampling.

This follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023).
Unigrams and bigrams of words and punctuation are hashed into a fixed number of buckets. One
generative bag-of-n-grams model is fitted to the target and one to the raw corpus. A document's
importance weight is the ratio of its probabilities under the two. Adding Gumbel noise to the log
weights and taking the top k samples k documents in proportion to weight, without replacement.

The noise depends only on the seed, id and text, so sampling is deterministic. Rows with the same
id and text are selected together, even if the sample then exceeds k. Null and blank texts rank
last. If either corpus is empty, all weights are 1 and the sample is uniform. Ties at rank k are
broken by highest id. Long texts are not truncated. Extra columns never cause name collisions.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    log,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    WORD_AND_PUNCTUATION_BYTE_CLASSES,
    Batches,
    RaggedArray,
    count_slots,
    hash_ngrams,
    hash_tokens,
    iter_text_blocks,
)
from tallyhouse.llm.frames import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    broadcast_if_small,
    carry,
    join_null_safe,
    select_keyed_texts,
    row_key_columns,
    checkpoint_to_storage,
)
from tallyhouse.operators.ordered import add_sequential_ids


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, n_buckets: int = 2**20, smoothing: float = 20.0
) -> np.ndarray:
    """Return the log ratio of ``target`` to ``raw`` probability for each hash bucket.

    ``smoothing`` is a pseudocount added to every target bucket, and scaled by relative corpus size
    for the raw buckets, so that a bucket with few observations has a ratio near 1.
    """

    def hash_to_buckets(texts: pa.Array) -> np.ndarray:
        return np.concatenate(
            [ngrams.values for ngrams in _hash_features(texts, n_buckets)]
        )

    target_counts, raw_counts = (
        count_slots(select_keyed_texts(docs), n_buckets, hash_to_buckets)
        for docs in (target, raw)
    )
    if not (target_counts.any() and raw_counts.any()):
        return np.zeros(n_buckets)
    expected_counts = raw_counts * (target_counts.sum() / raw_counts.sum())
    return np.log((target_counts + smoothing) / (expected_counts + smoothing))


def resample(
    docs: DataFrame, log_ratios: np.ndarray, k: int, seed: int = 0
) -> DataFrame:
    """Return each row's key, ``n_terms``, ``log_weight``, ``gumbel_key`` and top-k flag ``kept``."""
    hash_bits = shiftrightunsigned(xxhash64(lit(seed), *ROW_KEY), 12)
    noisy_log_weight = col("log_weight") - log(-log((hash_bits + 0.5) / 2**52))
    gumbel_key = when(col("n_terms") > 0, noisy_log_weight).otherwise(float("-inf"))
    scored = checkpoint_to_storage(
        _compute_log_weights(docs, log_ratios).withColumn("gumbel_key", gumbel_key)
    )
    # A range-partitioned sort finds the k-th row without sending the top k rows through one task.
    sort_key = struct("gumbel_key", *ROW_KEY)
    ranked = add_sequential_ids(
        scored.select(sort_key.alias("key")), [desc("key")], "place"
    )
    threshold = ranked.where(col("place") <= k).agg(F.min("key")).scalar()
    return scored.withColumn("kept", coalesce(sort_key >= threshold, lit(False)))


def filter_sampled(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` selected by ``resample``, preserving all columns."""
    rejected = broadcast_if_small(sample.where(~col("kept")).select(ROW_KEY))
    return join_null_safe(
        carry(docs, *row_key_columns()), rejected, ROW_KEY, "left_anti"
    ).select("row.*")


def _compute_log_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    model = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def score_partition(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches):
            unigrams, bigrams = _hash_features(block["text"], len(model.value))
            log_weights = unigrams.sums(model.value[unigrams.values]) + bigrams.sums(
                model.value[bigrams.values]
            )
            columns = [*block.select(ROW_KEY).columns, unigrams.lengths, log_weights]
            yield pa.record_batch(columns, [*ROW_KEY, "n_terms", "log_weight"])

    return select_keyed_texts(docs).mapInArrow(
        score_partition, f"{ROW_KEY_SCHEMA}, n_terms long, log_weight double"
    )


def _hash_features(texts: pa.Array, n_buckets: int) -> list[RaggedArray]:
    """Return the hash bucket indices of each text's unigrams and bigrams."""
    unigrams = hash_tokens(texts, WORD_AND_PUNCTUATION_BYTE_CLASSES)
    return [
        RaggedArray((ngrams.values % n_buckets).view(np.int64), ngrams.offsets)
        for ngrams in (unigrams, hash_ngrams(unigrams, 2))
    ]
