"""Test the cuckoo filter, and check the line index against brute force across inserts and deletes."""

from pathlib import Path

import numpy as np
import pytest

from tallyhouse.llm import jobs, jobs_sql, line_dedup
from tallyhouse.llm.cuckoo import CuckooFilter
from tallyhouse.llm.line_dedup import LineIndex
from tests.llm.brute_force import sha256, remove_duplicate_lines
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, make_prose
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    before_each_write,
    make_dataframe,
    rows,
)

FOOTER = "All Rights Reserved"
DOCS = [
    (100 + n, f"{make_prose(n // 2, 20)}\nshort\n{make_prose(500 + n, 9)}\n{FOOTER}")
    for n in range(90)
]
DOCS += [
    (40, f"{FOOTER}\n \t{FOOTER.upper()}\r\nninechars\nten chärs!\nÉcole normale\n"),
    (41, "ninechars\nten chärs!\nécole normale\nonly in this one\nonly in this one"),
]


def hashes(seed: int, count: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(-(2**63), 2**63, count)


def test_cuckoo_filter_has_no_false_negatives_and_few_false_positives():
    cuckoo = CuckooFilter.with_room_for(55_000)
    keys = hashes(1, 55_000)
    cuckoo.insert(keys)
    cuckoo = CuckooFilter.from_bytes(cuckoo.table.tobytes(), len(cuckoo.table))
    assert cuckoo.table.nbytes < 3 * len(keys) and cuckoo.contains(keys).all()
    assert cuckoo.contains(hashes(2, 200_000)).mean() < 0.0003
    cuckoo.remove(keys[:30_000])
    assert (
        cuckoo.contains(keys[30_000:]).all()
        and cuckoo.contains(keys[:30_000]).mean() < 0.001
    )


def test_cuckoo_filter_grows_past_initial_capacity_and_removes_all_keys():
    cuckoo = CuckooFilter.with_room_for(0)
    keys = np.append([7] * 40, hashes(3, 5_000))
    for chunk in np.array_split(keys, 100):
        cuckoo.insert(chunk)
    assert cuckoo.contains(keys).all()
    cuckoo.remove(keys)
    assert not cuckoo.table.any()
    with pytest.raises(KeyError):
        cuckoo.remove(keys[:1])


def test_deduplicate_matches_reference_on_edge_cases(spark, target):
    docs = EDGE_CASE_ROWS + DOCS
    index = LineIndex(spark, target)
    index.insert(make_corpus(spark, docs))
    assert_same_rows(
        rows(index.deduplicate(make_corpus(spark, docs))),
        remove_duplicate_lines(docs, docs),
    )


def test_index_matches_reference_after_inserts_deletes_and_compaction(spark, tmp_path):
    def assert_matches_reference(index: LineIndex, indexed_docs: list[tuple]) -> None:
        actual = rows(index.deduplicate(make_corpus(spark, DOCS)))
        assert_same_rows(actual, remove_duplicate_lines(DOCS, indexed_docs))

    folder = str(tmp_path / "index")
    LineIndex(spark, folder, keys_per_shard=70).insert(make_corpus(spark, DOCS[:51]))
    index = LineIndex(spark, folder, keys_per_shard=20)
    index.insert(make_corpus(spark, DOCS[45:]))
    assert_matches_reference(index, DOCS)

    deleted_docs = [row for row in DOCS if row[0] in (40, 100, 101) or row[0] % 3 == 0]
    remaining_docs = [row for row in DOCS if row not in deleted_docs]
    index.delete(
        make_dataframe(
            spark, "doc_id long", [row[:1] for row in deleted_docs * 2] + [(999,)]
        )
    )
    assert_matches_reference(index, remaining_docs)
    assert_matches_reference(index.compact(str(tmp_path / "compact")), remaining_docs)
    index.insert(make_corpus(spark, deleted_docs))
    assert_matches_reference(LineIndex(spark, folder), DOCS)


def test_index_reshards_for_insert_1000x_its_size(spark, target, monkeypatch):
    original_probe = line_dedup._probe

    def probe_with_key_limit(keys, stored_filters):
        if len(keys) > 2200:
            raise MemoryError(f"{len(keys)} keys in one task")
        return original_probe(keys, stored_filters)

    monkeypatch.setattr(line_dedup, "_probe", probe_with_key_limit)
    docs = [
        (n, "\n".join(f"this is line {9 * n + i}" for i in range(10)))
        for n in range(2002)
    ]
    index = LineIndex(spark, target, keys_per_shard=2000)
    index.insert(make_corpus(spark, docs[:2]))
    index.insert(make_corpus(spark, docs[2:]))

    filters_df = spark.read.parquet(f"{target}/change-000002/filters").where(
        "at_least = 1"
    )
    filters = [
        CuckooFilter.from_bytes(*row)
        for row in rows(filters_df["fingerprints", "buckets"])
    ]
    shard_sizes = [np.count_nonzero(cuckoo.table) for cuckoo in filters]
    assert sum(shard_sizes) == 9 * len(docs) + 1 and max(shard_sizes) <= 2000
    assert {cuckoo.table.shape[1] for cuckoo in filters} == {4}
    assert (
        max(cuckoo.contains(hashes(4, 200_000)).mean() for cuckoo in filters) < 0.0003
    )

    index.delete(make_corpus(spark, docs[::3]))
    remaining_docs = [row for row in docs if row[0] % 3]
    actual = rows(index.deduplicate(make_corpus(spark, docs)))
    assert_same_rows(actual, remove_duplicate_lines(docs, remaining_docs))


def test_partially_written_change_is_ignored(spark, target):
    def fail_before_filter_write(df):
        if "fingerprints" in df.columns:
            raise InterruptedError

    with before_each_write(fail_before_filter_write), pytest.raises(InterruptedError):
        LineIndex(spark, target).insert(make_corpus(spark, DOCS))
    assert Path(target, "change-000001", "counts").exists()
    index = LineIndex(spark, target)
    docs = DOCS[10:30]
    index.insert(make_corpus(spark, docs))
    assert_same_rows(
        rows(index.deduplicate(make_corpus(spark, docs))),
        remove_duplicate_lines(docs, docs),
    )


def test_handles_empty_input_and_empty_index(spark, target):
    index = LineIndex(spark, target)
    index.insert(make_corpus(spark, []))
    assert rows(index.deduplicate(make_corpus(spark, []))) == []
    assert_same_rows(
        rows(index.deduplicate(make_corpus(spark, DOCS))),
        remove_duplicate_lines(DOCS, []),
    )


def test_job_matches_reference(spark, generated, generated_docs):
    deduped_docs = remove_duplicate_lines(generated_docs, generated_docs)
    expected = [
        (doc_id, num_lines, len(dropped), sha256(text))
        for doc_id, text, num_lines, dropped in deduped_docs
    ]
    result = jobs.run_line_dedup(spark, generated)
    assert_same_rows(rows(result), expected)
    assert_matches_sql(result, generated, jobs_sql.LINE_DEDUP_SQL)
