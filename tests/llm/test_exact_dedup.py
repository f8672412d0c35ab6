"""Test exact deduplication against the brute-force reference."""

import pytest
from pyspark.sql.functions import col, encode

from tallyhouse.llm import exact_dedup, jobs, jobs_sql
from tallyhouse.llm.exact_dedup import (
    drop_duplicates,
    find_duplicates,
    find_heavy_hitters,
)
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    assert_scalable,
    before_each_write,
    rows,
)

SKEWED_DOCS = [
    (100 + n, "the hot  text" if n % 3 == 0 else f"text {n // 2}") for n in range(3000)
]


@pytest.mark.parametrize("counters", [8, 8192])
def test_find_duplicates_matches_reference_on_skewed_data(spark, counters):
    docs = (
        EDGE_CASE_ROWS + SKEWED_DOCS + [(100, "the hot\ttext"), (None, "the hot text")]
    )
    assert_same_rows(
        rows(find_duplicates(make_corpus(spark, docs), counters)),
        brute_force.copies(docs),
    )


@pytest.mark.parametrize("counters", [8, 8192])
def test_drop_duplicates_keeps_one_full_row_per_group(spark, counters):
    docs = make_corpus(spark, EDGE_CASE_ROWS + SKEWED_DOCS + SKEWED_DOCS[:1])
    deduped_df = drop_duplicates(docs, counters)
    assert deduped_df.columns == docs.columns
    expected_ids = [
        (row[0],) for row in brute_force.copies(EDGE_CASE_ROWS + SKEWED_DOCS) if row[3]
    ]
    assert_same_rows(rows(deduped_df.select("doc_id")), expected_ids)


def test_finds_heavy_hitter_with_exact_count_using_few_counters(spark):
    digests = make_corpus(spark, SKEWED_DOCS).select(
        "doc_id", encode("text", "utf-8").alias("digest")
    )
    heavy_hitters = find_heavy_hitters(
        digests.withColumn("row_no", col("doc_id")), counters=32
    )
    actual = rows(heavy_hitters.select("digest", "winner.doc_id", "group_size"))
    assert (b"the hot  text", 100, 1000) in actual and len(actual) <= 32


@pytest.mark.parametrize(("words", "most_shuffled"), [(2**20, 6), (1, 100)])
def test_unique_texts_bypass_the_shuffle(spark, monkeypatch, words, most_shuffled):
    shuffled_counts = []
    original_first_of_each = exact_dedup.first_of_each

    def spy_first_of_each(df, keys):
        shuffled_counts.append(df.count())
        return original_first_of_each(df, keys)

    monkeypatch.setattr(exact_dedup, "BITMAP_WORDS", words)
    monkeypatch.setattr(exact_dedup, "first_of_each", spy_first_of_each)
    deduped_df = drop_duplicates(
        make_corpus(spark, [(n, f"text {n % 500}") for n in range(503)])
    )
    assert sorted(rows(deduped_df.select("doc_id"))) == [(n,) for n in range(500)]
    assert shuffled_counts[0] <= most_shuffled


def test_empty_input_returns_no_rows(spark):
    assert rows(find_duplicates(make_corpus(spark, []))) == []
    assert drop_duplicates(make_corpus(spark, [])).isEmpty()


def test_job_matches_reference_without_python_udfs(spark, generated, generated_docs):
    with before_each_write(assert_scalable):
        result = jobs.run_exact_dedup(spark, generated)
    assert_scalable(result)
    assert_same_rows(rows(result), brute_force.copies(generated_docs))
    assert_matches_sql(result, generated, jobs_sql.EXACT_DEDUP_SQL)
