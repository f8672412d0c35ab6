"""Brute-force and holdout accuracy tests for importance resampling and cross-entropy difference."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise
from statistics import mean
from string import punctuation

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length

from tallyhouse.llm import jobs, lm_scoring
from tallyhouse.llm.buckets import BucketRouter
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.labels import resample_by_quality
from tallyhouse.llm.lm_scoring import score_documents, train_models
from tallyhouse.llm.resampling import fit_log_ratios, filter_sampled, resample
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_noisy_text,
    make_label_table,
    make_prose,
)
from tests.support import assert_same_rows, rows, settings

MIXED_QUALITY_DOCS = [
    (100 + n, make_noisy_text(n) if n % 5 == 0 else make_prose(n)) for n in range(400)
]


def split_terms(text: str | None) -> list[str]:
    escaped_punctuation = re.escape(punctuation)
    return re.findall(
        rf"[{escaped_punctuation}]+|[^{escaped_punctuation}\x20\x09-\x0D]+", text or ""
    )


def test_documents_are_sampled_in_proportion_to_weight(spark):
    # With a ratio of 2 per feature, one term plus its bigram has weight 4, and two terms plus theirs 8.
    docs_df = make_corpus(spark, [(n, "a b" if n % 2 else "a") for n in range(40_000)])
    sample_df = resample(docs_df, np.full(16, math.log(2)), k=2000).where("kept")
    sample_counts = Counter(n_terms for (n_terms,) in rows(sample_df.select("n_terms")))
    assert sample_counts.total() == 2000 and sample_counts[2] / sample_counts[
        1
    ] == pytest.approx(2, rel=0.12)


def test_weights_and_top_k_match_brute_force(spark):
    def extract_features(text: str) -> list[tuple]:
        return [*zip(split_terms(text)), *pairwise(split_terms(text))]

    # Use few enough features to avoid hash bucket collisions.
    rng = random.Random(0)
    raw_docs = [
        (n, " ".join(rng.choices("abcd,", [1, 2, 3, 1 + n % 9, 1], k=9)))
        for n in range(200)
    ]
    target_docs = raw_docs[::9]
    target_counts, raw_counts = (
        Counter(f for _, text in docs for f in extract_features(text))
        for docs in (target_docs, raw_docs)
    )
    scale = target_counts.total() / raw_counts.total()
    log_ratios = {
        f: math.log((target_counts[f] + 20) / (scale * n + 20))
        for f, n in raw_counts.items()
    }

    fitted = fit_log_ratios(
        make_corpus(spark, target_docs), make_corpus(spark, raw_docs)
    )
    assert sorted(fitted[fitted != 0]) == pytest.approx(
        sorted(filter(None, log_ratios.values()))
    )
    sample_df = resample(make_corpus(spark, raw_docs), fitted, k=37)
    actual = rows(sample_df["gumbel_key", "doc_id", "log_weight", "kept"])
    expected_weights = {
        n: math.fsum(map(log_ratios.get, extract_features(text)))
        for n, text in raw_docs
    }
    assert {row[1]: row[2] for row in actual} == pytest.approx(expected_weights)
    assert [row[3] for row in sorted(actual, reverse=True)] == [True] * 37 + [
        False
    ] * 163


def test_sample_depends_only_on_seed(spark):
    def sample_ids(df, seed: int) -> set:
        return set(
            rows(resample(df, np.zeros(4), 50, seed).where("kept").select("doc_id"))
        )

    docs_df = make_corpus(spark, MIXED_QUALITY_DOCS)
    assert (
        sample_ids(docs_df, 0)
        == sample_ids(make_corpus(spark, MIXED_QUALITY_DOCS[::-1]).coalesce(1), 0)
        != sample_ids(docs_df, 1)
    )


def test_edge_case_rows_are_flagged_and_filtered_consistently(spark):
    docs_df = make_corpus(spark, EDGE_CASE_ROWS + MIXED_QUALITY_DOCS)
    labels = [(n, int(n % 5 > 0)) for n, _ in MIXED_QUALITY_DOCS[:200]] * 2 + [
        (None, 1),
        (1, None),
        (9999, 0),
    ]
    sample_df = resample_by_quality(
        docs_df, make_label_table(spark, labels), max_target_docs=120
    )
    actual = rows(sample_df.select("doc_id", "kept", "n_terms"))
    expected = [
        (doc_id, len(split_terms(text)))
        for doc_id, text in EDGE_CASE_ROWS + MIXED_QUALITY_DOCS
    ]
    assert_same_rows([(doc_id, n_terms) for doc_id, _, n_terms in actual], expected)
    assert not any(is_kept for _, is_kept, n_terms in actual if n_terms == 0)
    assert all(
        is_kept
        for doc_id, is_kept, _ in actual
        if doc_id in range(100, 500) and doc_id % 5
    )
    filtered_df = filter_sampled(docs_df, sample_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        rows(filtered_df.select("doc_id")), [row[:1] for row in actual if row[1]]
    )


@pytest.mark.parametrize("docs", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_keeps_all_documents_without_positive_labels(spark, docs):
    sample_df = resample_by_quality(
        make_corpus(spark, docs), make_label_table(spark, [(1, 0)])
    )
    assert rows(sample_df.select("kept")) == [(True,)] * len(docs)


def test_resampling_agrees_with_holdout_labels(spark, generated, generated_quality):
    labels_df = read_table(spark, generated, "labels").where("doc_id % 2 = 0")
    sample_df = resample_by_quality(
        read_table(spark, generated, "documents"), labels_df
    )
    kept_by_id = dict(rows(sample_df.select("doc_id", "kept")))
    holdout = {
        doc_id: quality for doc_id, quality in generated_quality.items() if doc_id % 2
    }
    assert (
        mean(kept_by_id[doc_id] for doc_id, quality in holdout.items() if quality)
        > 0.97
    )
    assert (
        mean(kept_by_id[doc_id] for doc_id, quality in holdout.items() if not quality)
        < 0.3
    )


def bigram_losses(
    docs: list[tuple], train_docs: list[tuple], vocab: set[str], scale: float
) -> dict:
    """Return each document's leave-one-out bits per token under a bigram model of ``train_docs``."""

    def extract_bigrams(text: str | None) -> list[tuple]:
        return list(
            pairwise(
                [
                    "",
                    *(term if term in vocab else None for term in split_terms(text)),
                    "",
                ]
            )
        )

    bigrams = Counter(
        bigram for _, text in train_docs for bigram in extract_bigrams(text)
    )
    unigrams = Counter(word for _, word in bigrams.elements())
    total = unigrams.total() + scale * (len(vocab) + 2)
    prior = 30 * scale
    token_losses = defaultdict(list)
    for doc_id, text in docs:
        doc_bigrams = Counter(
            extract_bigrams(text) if (doc_id, text) in train_docs else []
        )
        doc_unigrams = Counter(word for _, word in doc_bigrams.elements())
        for prev_word, word in extract_bigrams(text):
            backoff = prior * (unigrams[word] - doc_unigrams[word] + scale) / total
            bigram_count = bigrams[prev_word, word] - doc_bigrams[prev_word, word]
            probability = (bigram_count + backoff) / (
                unigrams[prev_word] - doc_unigrams[prev_word] + prior
            )
            token_losses[doc_id].append(-math.log2(probability))
    return {
        doc_id: math.fsum(losses) / len(losses)
        for doc_id, losses in token_losses.items()
    }


def test_losses_are_independent_of_broadcast_bigram_count(spark):
    background = EDGE_CASE_ROWS + MIXED_QUALITY_DOCS[:300]
    target = [row for row in MIXED_QUALITY_DOCS[:100] if row[0] % 5]
    term_counts = Counter(
        term for _, text in background + target for term in split_terms(text)
    )
    vocab = {term for term, count in term_counts.items() if count > 1}
    token_counts = [
        sum(len(split_terms(text)) + 1 for _, text in corpus)
        for corpus in (background, target)
    ]
    docs = EDGE_CASE_ROWS + MIXED_QUALITY_DOCS
    target_losses = bigram_losses(docs, target, vocab, 1)
    background_losses = bigram_losses(
        docs, background, vocab, token_counts[0] / token_counts[1]
    )

    models = train_models(
        make_corpus(spark, target), make_corpus(spark, background), prior=30
    )
    membership_flags = [expr("doc_id BETWEEN 100 AND 199 AND doc_id % 5 > 0")]
    membership_flags += [expr("doc_id IS NULL OR doc_id NOT BETWEEN 400 AND 499")]
    for n_broadcast in (0, 40, 10**6):
        scores = rows(
            score_documents(
                make_corpus(spark, docs),
                models,
                *membership_flags,
                frequent=n_broadcast,
            )
        )
        assert {row[0]: row[2] for row in scores} == pytest.approx(
            target_losses, abs=1e-5
        )
        assert {row[0]: row[3] for row in scores} == pytest.approx(
            background_losses, abs=1e-5
        )
        assert all(row[4] == row[2] - row[3] for row in scores)


def assert_exact_losses(
    spark, train_docs: list[tuple], eval_docs: list[tuple], **options
) -> None:
    term_counts = Counter(term for _, text in train_docs for term in split_terms(text))
    vocab = {term for term, count in term_counts.items() if count > 1}
    target = train_docs[::2]
    background = train_docs[1::2]
    token_counts = [
        sum(len(split_terms(text)) + 1 for _, text in corpus)
        for corpus in (target, background)
    ]
    models = train_models(
        make_corpus(spark, target), make_corpus(spark, background), prior=30, **options
    )
    scores = rows(score_documents(make_corpus(spark, eval_docs), models))
    for column_index, corpus, n_tokens in zip(
        (2, 3), (target, background), token_counts
    ):
        expected = bigram_losses(eval_docs, corpus, vocab, n_tokens / min(token_counts))
        assert {row[0]: row[column_index] for row in scores} == pytest.approx(
            expected, abs=1e-5
        )


def test_large_vocabulary_retains_counts_for_all_repeated_words(spark):
    texts = [" ".join([f"{letter}{n}" for n in range(20_000)] * 2) for letter in "ab"]
    eval_docs = [(2, "a7 a8 a9"), (3, "b7 b8 b9"), (4, "c7 c8 c9")]
    assert_exact_losses(spark, list(enumerate(texts)), eval_docs)


@pytest.mark.parametrize("frequent_words", [0, 40])
def test_losses_are_independent_of_broadcast_word_count(spark, frequent_words):
    train_docs = [
        (1000 + n, text)
        for n, (_, text) in enumerate(EDGE_CASE_ROWS + MIXED_QUALITY_DOCS[:100])
    ]
    assert_exact_losses(
        spark,
        train_docs,
        EDGE_CASE_ROWS + MIXED_QUALITY_DOCS[50:150],
        frequent_words=frequent_words,
    )


def test_losses_are_unchanged_by_multi_hop_routing(spark, monkeypatch):
    for name, value in {
        "TOKENS_PER_BUCKET": 500,
        "DOCUMENTS_PER_BUCKET": 20,
        "FAN_OUT": 3,
    }.items():
        monkeypatch.setattr(lm_scoring, name, value)
    assert_exact_losses(
        spark,
        MIXED_QUALITY_DOCS[:100],
        EDGE_CASE_ROWS[:12] + MIXED_QUALITY_DOCS[100:200],
    )


def test_router_output_row_count_is_capped_by_fan_out():
    table = np.arange(200_000).reshape(2, -1)
    assert [
        len(BucketRouter(n, fan_out=100).deal(table)) for n in (7, 100, 10**8)
    ] == [7, 100, 100]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_partial_sums_do_not_grow_quadratically_with_partition_count(
    spark, monkeypatch
):
    sizes = Counter()
    original_sum = lm_scoring._sum_per_document

    def record_size_and_sum(partial_sums_df):
        n_rows, n_bytes = partial_sums_df.agg(
            F.count("*"), F.sum(length("packed"))
        ).first()
        sizes.update({(n_partitions, "rows"): n_rows, (n_partitions, "bytes"): n_bytes})
        return original_sum(partial_sums_df)

    monkeypatch.setattr(lm_scoring, "_sum_per_document", record_size_and_sum)
    for n_partitions in (2, 12):
        with settings(spark, {"spark.sql.shuffle.partitions": str(n_partitions)}):
            docs_df = make_corpus(spark, MIXED_QUALITY_DOCS)
            score_documents(docs_df, train_models(docs_df, docs_df), frequent=0)
    assert (
        sizes[12, "rows"] <= 6 * sizes[2, "rows"]
        and sizes[12, "bytes"] < 2 * sizes[2, "bytes"]
    )


def test_unseen_noisy_text_scores_worse_than_unseen_prose(spark):
    target_df = make_corpus(spark, [(n, make_prose(n)) for n in range(1000, 1300)])
    models = train_models(
        target_df, make_corpus(spark, MIXED_QUALITY_DOCS[:300]), frequent_words=500
    )
    assert 400 < len(models.vocabulary.head.value[0]) <= 500
    scores = rows(
        score_documents(make_corpus(spark, MIXED_QUALITY_DOCS[300:]), models).select(
            "doc_id", "score"
        )
    )
    assert max(score for n, score in scores if n % 5) < min(
        score for n, score in scores if n % 5 == 0
    )


def test_scoring_with_models_trained_on_empty_corpora(spark):
    models = train_models(make_corpus(spark, []), make_corpus(spark, []))
    assert rows(score_documents(make_corpus(spark, []), models)) == []
    assert rows(score_documents(make_corpus(spark, [(1, "a b")]), models)) == [
        pytest.approx((1, 3, 1.0, 1.0, 0.0), abs=1e-5)
    ]


def test_selection_jobs_separate_documents_by_quality(
    spark, generated, generated_docs, generated_quality
):
    scores = dict(
        rows(jobs.run_cross_entropy_scoring(spark, generated).select("doc_id", "score"))
    )
    kept_by_id = dict(
        rows(jobs.run_quality_resampling(spark, generated).select("doc_id", "kept"))
    )
    assert scores.keys() == kept_by_id.keys() == dict(generated_docs).keys()
    good_ids, bad_ids = (
        [n for n, label in generated_quality.items() if label == quality]
        for quality in (1, 0)
    )
    assert (
        mean(
            scores[good_id] < scores[bad_id]
            for good_id in good_ids
            for bad_id in bad_ids
        )
        > 0.85
    )
    assert (
        mean(kept_by_id[n] for n in good_ids) > 0.98
        and mean(kept_by_id[n] for n in bad_ids) < 0.3
    )
