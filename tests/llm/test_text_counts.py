"""Tests for word and uppercase letter counts against a pure Python reference."""

import re

import pytest
from pyspark.sql.functions import col

from tallyhouse.llm.text_counts import text_counts
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, make_prose, split_words
from tests.support import assert_same_rows, rows

WHITESPACE_DOCS = [
    (50, " a\ta\x0bA\x0cÄ\r\n"),
    (51, "a\x1ca a\x85a a\xa0a a a \x00 \x00"),
]
# These documents span several blocks, and the first alone exceeds the block size.
LONG_DOCS = [
    (60, "Ab c " * 300_000),
    *((61 + n, f"{make_prose(n, 500)} " * 100) for n in range(8)),
]


@pytest.mark.parametrize(
    "docs",
    [
        EDGE_CASE_ROWS + LONG_DOCS + WHITESPACE_DOCS,
        [(1, None), (2, ""), (3, " \n")],
        [],
    ],
)
def test_counts_are_exact(spark, docs):
    def compute_counts(text: str) -> tuple:
        return (
            len(split_words(text)),
            len(set(split_words(text))),
            len(re.findall("[A-Z]", text)),
        )

    counts_df = (
        make_corpus(spark, docs)
        .coalesce(1)
        .withColumn("counts", text_counts(col("text")))
    )
    expected = [(doc_id, *compute_counts(text or "")) for doc_id, text in docs]
    assert_same_rows(rows(counts_df.select("doc_id", "counts.*")), expected)
