"""Build document selection inputs from a labels table (``doc_id``, ``quality``, ``toxic``).

Null ids and null labels are ignored. A document with multiple labels is counted once.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    lit,
    xxhash64,
)

from tallyhouse.llm.frames import checkpoint_to_storage
from tallyhouse.llm.resampling import fit_log_ratios, resample
from tallyhouse.operators.ordered import add_sequential_ids

MAX_TARGET_DOCS = 200_000


def resample_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_target_docs: int = MAX_TARGET_DOCS,
    seed: int = 0,
) -> DataFrame:
    """Decide which rows of ``docs`` to keep by importance resampling towards ``quality`` 1.

    The target model is fitted on a seeded sample of at most ``max_target_docs`` positively
    labelled documents, and the raw model on all of ``docs``. The fraction of rows kept is an upper
    confidence bound on the positive label rate. With no positive labels there is no target
    distribution, so all rows are kept.
    """
    doc_labels = _get_doc_labels(docs, labels)
    n_positive, n_labelled = doc_labels.agg(count_if("good"), count("*")).first()
    sample = _sample_labels(
        doc_labels.where("good").select("doc_id"), max_target_docs, seed
    )
    log_ratios = fit_log_ratios(docs.join(sample, "doc_id", "left_semi"), docs)
    keep_fraction = _wilson_upper_bound(n_positive, n_labelled) if n_positive else 1.0
    return resample(docs, log_ratios, math.ceil(keep_fraction * docs.count()), seed)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TARGET_DOCS, seed: int = 0
) -> DataFrame:
    """Return ``text`` and ``good`` for a seeded sample of up to ``max_docs`` labelled documents."""
    sample = _sample_labels(_get_doc_labels(docs, labels), max_docs, seed)
    return docs.select("doc_id", "text").join(sample, "doc_id").drop("doc_id")


def _get_doc_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(bool_or(col("quality") == 1).alias("good"))
        .dropna()
    )
    return checkpoint_to_storage(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    )


def _sample_labels(doc_labels: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample at most ``max_rows`` rows. The bounded size makes the result safe to broadcast."""
    ranked = add_sequential_ids(
        doc_labels, [xxhash64(lit(seed), "doc_id"), "doc_id"], "place"
    )
    return broadcast(ranked.where(col("place") <= max_rows).drop("place"))


def _wilson_upper_bound(successes: int, trials: int, z: float = 1.0) -> float:
    """Return the upper bound of the Wilson score interval at ``z`` standard errors."""
    margin = z * math.sqrt(successes * (trials - successes) / trials + z * z / 4)
    return (successes + z * z / 2 + margin) / (trials + z * z)
