"""Tests for each stage of the corpus pipeline."""

from collections import Counter
from fractions import Fraction
from statistics import mean

import pytest

import corpus_pipeline
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.frames import checkpoint_to_storage
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_noisy_text,
    make_label_table,
    make_prose,
    split_words,
)
from tests.support import assert_same_rows, rows


def test_each_stage_processes_full_output_of_previous_stage(
    spark, generated, generated_quality
):
    stage_dfs = [read_table(spark, generated, "documents")]
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        stage_dfs.append(checkpoint_to_storage(stage(spark, stage_dfs[-1], generated)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, exact_deduped, near_deduped, mixed = (
        rows(df["doc_id", "text"]) for df in stage_dfs[:-1]
    )

    assert set(filtered) < set(raw)
    assert (
        mean(
            doc_id in dict(filtered)
            for doc_id, quality in generated_quality.items()
            if quality
        )
        > 0.98
    )
    assert sorted(dict(exact_deduped)) == sorted(
        {row[1] for row in brute_force.copies(filtered)}
    )
    clusters = brute_force.jaccard_clusters(exact_deduped, 5, Fraction(4, 5))
    assert sorted(row[0] for row in near_deduped) == sorted(
        {row[2] for row in clusters}
    )
    assert set(mixed) < set(near_deduped) and set(Counter(mixed).values()) == {1, 2}
    encode = brute_force.rank_encoding().encode_ordinary
    assert_same_rows(
        rows(stage_dfs[-1]),
        [(doc_id, encode(text), len(encode(text))) for doc_id, text in mixed],
    )


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    docs = [
        (100 + n, make_noisy_text(n) if n % 5 == 0 else make_prose(n))
        for n in range(200)
    ]
    labels_df = make_label_table(
        spark, [(n, int(n % 5 > 0)) for n, _ in docs] + [(None, 1), (1, None)]
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    stage_dfs = [
        make_corpus(
            spark, [(*row, None) for row in EDGE_CASE_ROWS + docs], "source string"
        )
    ]
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        stage_dfs.append(
            checkpoint_to_storage(stage(spark, stage_dfs[-1], str(tmp_path)))
        )
    assert all(df.columns == stage_dfs[0].columns for df in stage_dfs[:-1])
    _, filtered, exact_deduped, near_deduped, mixed = (
        rows(df["doc_id", "text"]) for df in stage_dfs[:-1]
    )

    assert (
        all(split_words(text) for _, text in filtered)
        and filtered.count((None, make_prose(19))) == 2
    )
    assert all(row in filtered for row in docs if row[0] % 5)
    assert mean(row in filtered for row in docs if row[0] % 5 == 0) < 0.3
    canonical_rows = [
        (row[0], row[4]) for row in brute_force.copies(filtered) if row[3]
    ]
    assert_same_rows(
        [(row[0], row[4]) for row in brute_force.copies(exact_deduped)], canonical_rows
    )
    clusters = brute_force.jaccard_clusters(exact_deduped, 5, Fraction(4, 5))
    assert {row[0] for row in near_deduped} == {row[2] for row in clusters}
    word_counts = [
        [len(split_words(text)) for _, text in corpus]
        for corpus in (near_deduped, mixed)
    ]
    assert (
        abs(sum(word_counts[1]) - 1.5 * sum(word_counts[0])) <= max(word_counts[0]) / 2
    )
    encode = brute_force.rank_encoding().encode_ordinary
    assert_same_rows(
        rows(stage_dfs[-1]["doc_id", "ids"]),
        [(doc_id, encode(text)) for doc_id, text in mixed],
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_corpus(spark, [], "source string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    make_label_table(spark, []).write.parquet(str(tmp_path / "labels.parquet"))
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
