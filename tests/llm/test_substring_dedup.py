"""Tests for substring deduplication against a brute-force index of all sliding windows."""

import random
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.substring_dedup import (
    find_phrases,
    extract_repeated_phrases,
    remove_repeated_substrings,
)
from tallyhouse.llm.word_windows import WordBlock
from tests.llm.brute_force import sha256
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    mutate_text,
    make_prose,
    split_words,
)
from tests.support import assert_same_rows, rows

PASSAGE = make_prose(7, 60)
DOCS = [
    (100 + n, f"{make_prose(n, n % 30)} {PASSAGE}\n{make_prose(-n, n % 7)}")
    for n in range(60)
]
DOCS += [(300 - n, mutate_text(make_prose(8, 700), n, edits=3)) for n in range(12)]
# Periodic texts contain windows that overlap their own earlier occurrence.
DOCS += [
    (400 + n, " ".join(f"p{n}-{pos % (1 + n % 6)}" for pos in range(19 + n)))
    for n in range(24)
]


def sliding_windows(words: list[str], size: int) -> list[tuple]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def remove_duplicate_substrings(docs: list[tuple], size: int = 20) -> list[tuple]:
    def get_keyed_windows(doc_id: int | None, words: list[str]) -> list[tuple]:
        windows = enumerate(sliding_windows(words, size))
        return [((doc_id is None, doc_id, pos), window) for pos, window in windows]

    first_occurrence, result = {}, []
    for doc_id, text in docs:
        for key, window in get_keyed_windows(doc_id, split_words(text)):
            first_occurrence[window] = min(first_occurrence.get(window, key), key)
    for doc_id, text in docs:
        words = split_words(text)
        duplicate_starts = [
            key[2]
            for key, window in get_keyed_windows(doc_id, words)
            if first_occurrence[window] < key
        ]
        removed = {
            start + offset for start in duplicate_starts for offset in range(size)
        }
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        removed_spans = [{"start": run[0], "n_words": len(run)} for run in runs]
        result.append((doc_id, deduped_text, len(words), len(removed), removed_spans))
    return result


def test_window_hashes_are_consistent_and_collision_free():
    texts = [text or "" for _, text in EDGE_CASE_ROWS[:12] + DOCS]
    block = WordBlock(pa.array(texts), 20)
    starts = block.windows().values
    windows = [
        window for text in texts for window in sliding_windows(split_words(text), 20)
    ]
    actual = set(zip(windows, block.hashes(starts), block.anchors(starts), strict=True))
    assert len(actual) == len(set(windows)) == len({row[1] for row in actual})
    assert len({row[2] for row in actual}) < len(actual) / 5


def test_handles_edge_case_rows_and_shared_passages(spark):
    docs = (
        EDGE_CASE_ROWS
        + DOCS
        + [(n, f"nul\x00   {'é ' * 9}{make_prose(9, 12)}") for n in (50, 51)]
    )
    assert_same_rows(
        rows(remove_repeated_substrings(make_corpus(spark, docs))),
        remove_duplicate_substrings(docs),
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_handles_small_shards_with_skewed_anchors_and_multiple_tasks(spark):
    rng = random.Random(1)
    docs = [
        (n, " ".join(rng.choices("abc", k=rng.randrange(60)))) for n in range(80)
    ] + DOCS
    result_df = remove_repeated_substrings(
        make_corpus(spark, docs), size=7, shard_bytes=300
    )
    assert_same_rows(rows(result_df), remove_duplicate_substrings(docs, 7))


def test_phrases_cover_each_repeated_window_once_and_match_new_documents(spark):
    counts = Counter(
        window for _, text in DOCS for window in sliding_windows(split_words(text), 20)
    )
    phrases_df = extract_repeated_phrases(make_corpus(spark, DOCS))
    phrase_rows = rows(phrases_df.select("phrase", "text", "n_occurrences"))
    phrase_windows = [
        (window, n)
        for _, text, n in phrase_rows
        for window in sliding_windows(text.split(" "), 20)
    ]
    assert sorted(phrase_windows) == sorted(
        (window, n) for window, n in counts.items() if n > 1
    )
    assert len(phrase_rows) < len(phrase_windows) / 2

    words = split_words(f"new words {PASSAGE} and again {PASSAGE}")
    expected = [
        (1, phrase, start, len(text.split(" ")))
        for phrase, text, _ in phrase_rows
        for start in range(len(words))
        if words[start : start + len(text.split(" "))] == text.split(" ")
    ]
    actual = rows(
        find_phrases(
            make_corpus(spark, [(1, "\n".join(words)), (2, make_prose(99))]), phrases_df
        )
    )
    assert len(actual) >= 2
    assert_same_rows(actual, expected)


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeated_substrings(make_corpus(spark, []))) == []


def test_substring_dedup_job_matches_brute_force(spark, generated, generated_docs):
    deduped = remove_duplicate_substrings(generated_docs)
    expected = [
        (doc_id, n_words, n_removed, sha256(text))
        for doc_id, text, n_words, n_removed, _ in deduped
    ]
    assert_same_rows(rows(jobs.run_substring_dedup(spark, generated)), expected)
