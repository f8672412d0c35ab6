"""Tests for quality counts against a brute-force reference and for cutoffs on unlabeled documents."""

import math
import random
from fractions import Fraction
from itertools import pairwise
from statistics import mean

import pytest
from pyspark.sql.functions import col, expr

from tallyhouse.llm import jobs
from tallyhouse.llm.quality_rules import (
    binomial_cdf,
    calibrate_cutoffs,
    evaluate_quality,
)
from tests.llm.brute_force import quality_counts
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, make_label_table, make_prose
from tests.support import (
    assert_same_rows,
    assert_scalable,
    before_each_write,
    make_dataframe,
    rows,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def make_prose_with_symbols(seed: int, symbol_rate: float) -> str:
    rng = random.Random(-seed)
    return " ".join(
        word + "#" * (rng.random() < symbol_rate)
        for word in make_prose(seed, 60).split()
    )


def test_applies_only_base_rules_without_usable_labels(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n"], k=length)) for length in range(60)
    ]
    texts += ["x\n\n \n \nx\nx \nx\r\n<a> & |b| #$%*"]
    texts += [f"{make_prose(1, 9)} {make_prose(2, 42)} {make_prose(1, 9)}"]
    docs = [
        (doc_id, text, None)
        for doc_id, text in EDGE_CASE_ROWS + list(enumerate(texts, 100))
    ]
    labels_df = make_label_table(spark, [(1, None), (None, 1), (17, 0), (17, 1)])
    result_df = evaluate_quality(
        make_corpus(spark, docs, "lang string"), labels_df, "lang"
    )
    expected = [
        (doc_id, *quality_counts(text), not quality_counts(text)[-1])
        for doc_id, text, _ in docs
    ]
    assert_same_rows(rows(result_df.select("doc_id", *COUNT_COLUMNS, "kept")), expected)


def test_per_stratum_cutoffs_meet_recall_guarantee(spark):
    # Stratum -> (document count, fraction of words with a symbol in good documents, in bad ones).
    strata = {
        "prose": (1500, 0.02, 0.4),
        None: (1500, 0.4, 0.9),
        "alike": (1500, 0.3, 0.33),
        "few": (60, 0.0, 0.9),
    }
    doc_groups = [
        (stratum, n % 3 > 0)
        for stratum, (size, *_) in strata.items()
        for n in range(size)
    ]
    docs = [
        (n, make_prose_with_symbols(n, strata[stratum][1 if is_good else 2]), stratum)
        for n, (stratum, is_good) in enumerate(doc_groups)
    ]
    labels_df = make_label_table(
        spark, [(n, int(is_good)) for n, (_, is_good) in enumerate(doc_groups) if n % 2]
    )
    result_df = evaluate_quality(
        make_corpus(spark, docs, "lang string"), labels_df, "lang"
    )
    kept_by_id = dict(rows(result_df.select("doc_id", "kept")))

    def retention_rate(*group) -> float:
        return mean(
            kept_by_id[n]
            for n in range(0, len(doc_groups), 2)
            if doc_groups[n] == group
        )

    assert all(retention_rate(stratum, True) >= 0.95 for stratum in strata)
    assert retention_rate("prose", False) < 0.05 and retention_rate(None, False) < 0.05
    assert retention_rate("few", False) == 1


def brute_force_cutoffs(
    training: list[dict], holdout: list[dict], level: float
) -> list[tuple]:
    """Search all cutoffs for both rules and validate the candidate sets with an exact binomial test."""

    def count_rejected(docs: list[dict], cutoffs: list[tuple]) -> tuple[int, int]:
        labels = [
            doc["quality"]
            for doc in docs
            if any(doc[rule] > threshold for rule, threshold in cutoffs)
        ]
        return labels.count(1), labels.count(0)

    def find_best_cutoff(rule: str, penalty: int) -> tuple:
        bins = sorted({math.ceil(doc[rule] * 1000) for doc in training})
        cutoffs = [(rule, (low + high - 1) / 2000) for low, high in pairwise(bins)]
        rejections = [
            (*count_rejected(training, [cutoff]), cutoff) for cutoff in cutoffs
        ]
        return min(
            (penalty * n_good - n_bad, n_good, cutoff)
            for n_good, n_bad, cutoff in rejections
        )

    n = sum(doc["quality"] for doc in holdout)
    certified = []
    for penalty in (2, 16, 128):
        ranked_cutoffs = sorted(find_best_cutoff(rule, penalty) for rule in "xy")
        cutoffs = [cutoff for loss, _, cutoff in ranked_cutoffs if loss < 0]
        for n_rules in range(1, len(cutoffs) + 1):
            n_good, n_bad = count_rejected(holdout, cutoffs[:n_rules])
            cdf_numerator = sum(
                math.comb(n, j) * 19 ** (n - j) for j in range(n_good + 1)
            )
            if Fraction(cdf_numerator, 20**n) <= level:
                certified.append((n_good - n_bad, n_rules, cutoffs[:n_rules]))
    return min(certified)[2] if certified else []


def test_calibrated_cutoffs_match_exhaustive_search(spark):
    rng, data = random.Random(2), []
    for n, stratum in enumerate(["apart"] * 900 + ["close"] * 900 + ["few"] * 60):
        shifts = [
            (0.5 if stratum != "close" else 0.25) * (n % 6 == remainder)
            for remainder in (0, 3)
        ]
        signals = [
            round(64 * (rng.betavariate(2, 12) + shift)) / 64 for shift in shifts
        ]
        data.append((n, stratum, False, *signals, int(n % 3 > 0)))
    schema = "doc_id long, stratum string, base_failed boolean, x double, y double, quality int"
    is_held_out = expr("pmod(xxhash64(doc_id), 3) > 0")
    df = make_dataframe(spark, schema, data).withColumn("held", is_held_out)
    docs, expected = df.toArrow().to_pylist(), {}
    for stratum in ("apart", "close", "few"):
        stratum_docs = [doc for doc in docs if doc["stratum"] == stratum]
        folds = (
            [doc for doc in stratum_docs if doc["held"] == held_out]
            for held_out in (False, True)
        )
        expected[stratum] = brute_force_cutoffs(*folds, level=0.05 / 9)

    labels_df = df["doc_id", "quality"]
    cutoffs_df = calibrate_cutoffs(
        df.drop("quality"), labels_df, signals={"x": "x", "y": "y"}
    )
    actual = {
        row.stratum: list(map(tuple, row.cutoffs)) for row in cutoffs_df.collect()
    }
    assert expected.pop("few") == [] and all(expected.values()) and actual == expected


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 59), (3, 100), (100, 100), (900, 20_000)]
    result_df = make_dataframe(spark, "k long, n long", cases).select(
        binomial_cdf(col("k"), col("n"), 0.05)
    )
    expected = [
        float(
            Fraction(sum(math.comb(n, j) * 19 ** (n - j) for j in range(k + 1)), 20**n)
        )
        for k, n in cases
    ]
    assert [row[0] for row in rows(result_df)] == pytest.approx(expected)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(
        make_corpus(spark, [], "lang string"), make_label_table(spark, []), "lang"
    ).isEmpty()


def test_quality_filter_job_uses_no_python_udfs(
    spark, generated, generated_docs, generated_quality
):
    with before_each_write(assert_scalable):
        result_df = jobs.run_quality_filter(spark, generated)
    assert_scalable(result_df)
    actual = rows(result_df)
    expected = [(doc_id, *quality_counts(text)) for doc_id, text in generated_docs]
    assert_same_rows([row[:7] for row in actual], expected)
    assert not any(is_kept for *_, base_failed, is_kept, _ in actual if base_failed)
    assert (
        mean(row[7] for row in actual if generated_quality.get(row[0]) and not row[6])
        > 0.97
    )
