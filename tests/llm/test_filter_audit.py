"""Test the filter audit against a reference that runs every filter permutation on every document."""

import re
from collections import Counter
from itertools import permutations
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tallyhouse.llm import filter_audit, jobs
from tallyhouse.llm.filter_audit import (
    Filters,
    count_masks,
    compute_filter_interactions,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_noisy_text,
    make_prose,
    split_words,
)
from tests.support import assert_same_rows, make_dataframe, rows, sql_rows
from tests.test_streaming import fail_after_first_write

FILTERS = jobs.AUDITED_FILTERS
SUBSETS = ["en", "de", None, ""]
TEXTS = [
    (100 + n, make_noisy_text(n % 40, 120) if n % 3 else make_prose(0, 200))
    for n in range(300)
]
TEXTS += [(500 + n, " ".join(map(str, range(n, 100 + 2 * n - 3)))) for n in range(8)]
DOCS = [
    (*row, SUBSETS[i % len(SUBSETS)]) for i, row in enumerate(EDGE_CASE_ROWS + TEXTS)
]
DOCS += [(2**62 + 1, make_prose(1), "a part of its own")]
LABELS = [(n, n % 2, int(n % 7 == 0)) for n in range(400)] + [
    (None, 1, 1),
    (2, 1, None),
]


def failures(docs: list[tuple]) -> list[set[str]]:
    min_key_by_text = {}
    for doc_id, text, _ in docs:
        sort_key = (doc_id is None, doc_id)
        min_key_by_text[text or ""] = min(
            min_key_by_text.get(text or "", sort_key), sort_key
        )

    def get_failed_filters(doc_id: int | None, text: str) -> set[str]:
        words = split_words(text)
        failure_flags = [
            len(words) < 100,
            100 * len(set(words)) < 80 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            any(symbol in text for symbol in "#$%&*|"),
            min_key_by_text[text] != (doc_id is None, doc_id),
        ]
        return {name for name, fails in zip("ABCDE", failure_flags) if fails}

    return [get_failed_filters(doc_id, text or "") for doc_id, text, _ in docs]


def brute_force_audit(docs: list[tuple], labels: list[tuple]) -> list[tuple]:
    high_quality_ids, toxic_ids = (
        {row[0] for row in labels if row[i] == 1} - {None} for i in (1, 2)
    )
    evaluated_docs = [(*doc, failed) for doc, failed in zip(docs, failures(docs))]
    result = []
    for subset in {row[2] or "" for row in docs}:
        subset_docs = [
            (doc_id, failed)
            for doc_id, _, lang, failed in evaluated_docs
            if (lang or "") == subset
        ]
        steps, shapley = [], Counter()
        for order in permutations("ABCDE"):
            remaining = subset_docs
            for step, name in enumerate(order, 1):
                removed_ids = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [row for row in remaining if name not in row[1]]
                failure_sets = [failed for _, failed in subset_docs if name in failed]
                counts = [
                    len(remaining),
                    len(removed_ids),
                    len(failure_sets) - len(removed_ids),
                ]
                counts += [failure_sets.count({name})]
                counts += [
                    sum(doc_id in ids for doc_id in removed_ids)
                    for ids in (high_quality_ids, toxic_ids)
                ]
                steps.append(((subset, "".join(order), step, *counts), name))
                shapley[name] += len(removed_ids)
        result += [(*row, shapley[name]) for row, name in steps]
    return result


class StreamingCorpus:
    """A table that grows by one file per append, and an incremental audit over it."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.table = str(folder / "documents")
        self.state = folder / "audit"
        self.labels = make_dataframe(
            spark, "doc_id long, quality int, toxic int", LABELS
        )

    def deliver(self, docs: list[tuple]) -> None:
        make_corpus(self.spark, docs, "lang string").coalesce(1).write.parquet(
            self.table, "append"
        )

    def audit(self, **options) -> list[tuple]:
        mask_counts = count_masks(
            self.table, self.labels, FILTERS, str(self.state), **options
        )
        return rows(compute_filter_interactions(mask_counts, FILTERS.names))


def test_late_arriving_smaller_ids_retract_counts_across_restart(
    spark, tmp_path, monkeypatch
):
    corpus = StreamingCorpus(spark, tmp_path)
    ordered_docs = sorted(DOCS, key=lambda row: (row[0] is not None, -(row[0] or 0)))
    corpus.deliver(ordered_docs[:100])
    assert_same_rows(corpus.audit(), brute_force_audit(ordered_docs[:100], LABELS))

    corpus.deliver(ordered_docs[100:] + ordered_docs[:5])
    fail_after_first_write(monkeypatch, corpus.audit)
    corpus.deliver(ordered_docs[-20:])
    all_docs = ordered_docs + ordered_docs[:5] + ordered_docs[-20:]
    assert_same_rows(corpus.audit(), brute_force_audit(all_docs, LABELS))

    batch_paths = sorted(corpus.state.glob("*/*/counters/*"))
    deltas = [
        [n for (n,) in rows(spark.read.parquet(str(path)).select("n_docs"))]
        for path in batch_paths
    ]
    assert (
        list(map(sum, deltas)) == [100, len(ordered_docs) - 95, 20]
        and min(deltas[1]) < 0
    )


def test_state_is_rebuilt_when_corpus_exceeds_capacity(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(filter_audit, "TEXTS_PER_KEY", 8)
    monkeypatch.setattr(filter_audit, "MAX_TEXTS_PER_KEY", 64)
    corpus = StreamingCorpus(spark, tmp_path)
    corpus.deliver([])
    assert corpus.audit() == []
    corpus.deliver(DOCS[1::2])
    corpus.deliver(DOCS[::2])
    assert_same_rows(corpus.audit(batches=2), brute_force_audit(DOCS, LABELS))
    assert {path.name for path in corpus.state.glob("*/*")} == {"keys-1", "keys-42"}


def test_word_array_filter_matches_word_count_filter(spark, tmp_path):
    corpus = StreamingCorpus(spark, tmp_path)
    corpus.deliver(DOCS)
    equivalent_filters = Filters(
        {"W": "size(words) < 100", "N": "n_words < 100"}, copies="E"
    )
    mask_counts = count_masks(
        corpus.table, corpus.labels, equivalent_filters, str(corpus.state)
    )
    num_short_docs = sum(len(split_words(text)) < 100 for _, text, _ in DOCS)
    counts_by_outcome = mask_counts.groupBy(col("mask") % 4).sum("n_docs")
    assert dict(rows(counts_by_outcome)) == {
        0: len(DOCS) - num_short_docs,
        3: num_short_docs,
    }


@pytest.mark.parametrize("names", [["A", "E"], ["AB"], list("ABCDFGH")])
def test_rejects_duplicate_multi_letter_or_too_many_filter_names(names):
    with pytest.raises(ValueError):
        Filters(dict.fromkeys(names, "true"), copies="E")


def test_job_matches_reference(spark, generated):
    docs = sql_rows(generated, "SELECT doc_id, text, lang FROM documents")
    expected = brute_force_audit(
        docs, sql_rows(generated, "SELECT doc_id, quality, toxic FROM labels")
    )
    result = jobs.run_filter_audit(spark, generated)
    assert [dtype for _, dtype in result.dtypes] == [
        "string",
        "string",
        "int",
        *["bigint"] * 7,
    ]
    assert_same_rows(rows(result), expected)
