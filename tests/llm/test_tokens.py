"""Tests for pre-tokenization, byte-level BPE and token files against reference tokenizer libraries."""

import json
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tallyhouse.llm import byte_bpe, jobs, pre_tokens
from tallyhouse.llm.corpus import RANK_FILE, TOKENIZER_FILE, tokenizer_path
from tallyhouse.llm.token_files import TokenFileLayout, read_tokens, write_tokens
from tests import support
from tests.llm.brute_force import reference_token_ids, rank_encoding, sha256
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, make_prose
from tests.support import assert_same_rows, make_dataframe, plan, rows

CHARACTER_CLASSES = pre_tokens.build_character_classes(
    lambda pattern, text: "".join(regex.findall(pattern, text))
)
# Characters from across Unicode planes, each between a letter and a digit to test pre-token boundaries.
UNICODE_SAMPLE = "".join(
    f"a{chr(code_point)}1 "
    for code_point in [*range(0x3000), *range(0xE000, 0x33500, 23)]
)
DOCS = [*EDGE_CASE_ROWS, (30, UNICODE_SAMPLE)]


def vocabulary(name: str = RANK_FILE) -> byte_bpe.Vocabulary:
    return byte_bpe.Vocabulary.from_file(tokenizer_path(name))


@settings(deadline=None, max_examples=1500)
@given(
    st.lists(
        st.text("'' \n\t\u00a0\u3000strevmldS1é½!\U0001f642", max_size=12) | st.text()
    )
)
def test_pre_tokenization_matches_regex(texts):
    words, word_indices = pre_tokens.split(
        pa.array(["skipped", *texts])[1:], CHARACTER_CLASSES
    )
    actual = [
        [word.decode() for word in words.take(indices).to_pylist()]
        for indices in word_indices
    ]
    assert actual == [regex.findall(pre_tokens.PATTERN, text) for text in texts]


@pytest.mark.parametrize(
    ("name", "frequent"),
    [(RANK_FILE, 0), (RANK_FILE, 50), ("byte_bpe_multi_50k.tiktoken", 10**6)],
)
def test_token_ids_match_tiktoken_for_any_broadcast_word_count(spark, name, frequent):
    encoded_df = byte_bpe.encode(make_corpus(spark, DOCS), vocabulary(name), frequent)
    encode = rank_encoding(name).encode_ordinary
    assert_same_rows(
        rows(encoded_df), [(doc_id, encode(text or "")) for doc_id, text in DOCS]
    )
    decoded_df = byte_bpe.decode(encoded_df, vocabulary(name))
    assert_same_rows(
        rows(decoded_df), [(doc_id, (text or "").encode()) for doc_id, text in DOCS]
    )


def test_frequent_long_word_is_not_collected_to_driver(spark, monkeypatch):
    text, collected = "some " + "x" * 5_000, []
    docs_df = make_corpus(spark, [(n, text) for n in range(5)])
    to_arrow = type(docs_df).toArrow
    monkeypatch.setattr(
        type(docs_df),
        "toArrow",
        lambda df: collected.append(to_arrow(df)) or collected[-1],
    )
    encoded_df = byte_bpe.encode(docs_df, vocabulary())
    assert [table["word"].to_pylist() for table in collected] == [[b"some"]]
    assert (
        rows(encoded_df.select("ids")) == [(rank_encoding().encode_ordinary(text),)] * 5
    )


def test_decode_returns_null_for_invalid_token_ids(spark):
    id_lists = [[64, 65], None, [], [64, None], [-1], [50_256], [10**9], [127]]
    data = [(n, ids, 0) for n, ids in enumerate(id_lists)]
    encoded_df = make_dataframe(spark, "n int, ids array<int>, decoded int", data)
    decoded = dict(rows(byte_bpe.decode(encoded_df, vocabulary())))
    assert list(decoded.values()) == [b"ab", None, b"", None, None, None, None, b"\xc3"]


def test_bpe_round_trip_handles_empty_input(spark):
    encoded_df = byte_bpe.encode(make_corpus(spark, []), vocabulary())
    assert rows(byte_bpe.decode(encoded_df, vocabulary())) == []


def test_bpe_round_trip_job_matches_tiktoken(spark, generated, generated_docs):
    encoded = [
        (n, text, rank_encoding().encode_ordinary(text)) for n, text in generated_docs
    ]
    assert_same_rows(
        rows(jobs.run_bpe_round_trip(spark, generated)),
        [
            (n, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
            for n, text, ids in encoded
        ],
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_files_contain_all_rows_in_order(spark, as_on_a_cluster, target, name):
    write_tokens(make_corpus(spark, DOCS), target, tokenizer_path(name), end_id=70_000)
    actual = rows(read_tokens(spark, target).orderBy("start"))
    expected = [
        (doc_id, [*reference_token_ids(text, name), 70_000]) for doc_id, text in DOCS
    ]
    assert_same_rows([(row[0], row[3]) for row in actual], expected)
    doc_ids, starts, lengths, id_lists = zip(*actual)
    assert list(doc_ids) == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert lengths == tuple(map(len, id_lists)) and starts == tuple(
        np.cumsum([0, *lengths[:-1]])
    )
    files = sorted(Path(target, "tokens").glob("*.parquet"))
    assert len(files) > 1
    assert [
        token_ids
        for file in files
        for token_ids in pq.read_table(file)["ids"].to_pylist()
    ] == list(id_lists)


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_layout_supports_predicate_pushdown_and_column_pruning(
    spark, target, encoding, stored_as
):
    layout = TokenFileLayout(
        encoding, row_group_bytes=30_000, page_bytes=2_000, page_rows=4
    )
    docs_df = make_corpus(spark, [(n, make_prose(n)) for n in range(600)])
    write_tokens(docs_df, target, tokenizer_path(TOKENIZER_FILE), 2, layout)
    footer = pq.read_metadata(next(Path(target, "tokens").glob("*.parquet")))
    doc_id_chunk, *_, ids_chunk = (
        footer.row_group(0).column(n) for n in range(footer.num_columns)
    )
    assert footer.num_row_groups > 2 and stored_as in ids_chunk.encodings
    assert doc_id_chunk.has_column_index and ids_chunk.has_offset_index

    filtered_df = read_tokens(spark, target).where("doc_id = 321")
    assert rows(filtered_df.select("ids")) == [
        ([*reference_token_ids(make_prose(321)), 2],)
    ]
    assert "EqualTo(doc_id,321)" in plan(filtered_df) and "ids" not in plan(
        filtered_df.select("start")
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(docs_df, target, tokenizer_path(TOKENIZER_FILE), 2)


def test_rows_are_unchanged_when_tasks_write_multiple_files(
    spark, as_on_a_cluster, tmp_path
):
    docs_df = make_corpus(spark, [(n, make_prose(n, n % 9)) for n in range(100)])
    results = []
    for max_records in ("0", "5"):
        with support.settings(
            spark, {"spark.sql.files.maxRecordsPerFile": max_records}
        ):
            write_tokens(
                docs_df, f"{tmp_path}/{max_records}", tokenizer_path(TOKENIZER_FILE), 2
            )
        results.append(sorted(rows(read_tokens(spark, f"{tmp_path}/{max_records}"))))
    assert len(list(tmp_path.glob("5/tokens/*.parquet"))) >= 20
    assert len(results[0]) == 100 and results[0] == results[1]


def test_ignore_merges_preserves_whole_word_token_ids(spark, tmp_path, target):
    config = json.loads(
        Path(tokenizer_path(TOKENIZER_FILE)).read_text(encoding="utf-8")
    )
    config["model"]["ignore_merges"] = True
    config["model"]["vocab"]["zqxj"] = whole_word_id = len(config["model"]["vocab"])
    config_path = tmp_path / "tokenizer.json"
    text = "zqxj and more"
    config_path.write_text(json.dumps(config))
    ids = Tokenizer.from_file(str(config_path)).encode(text).ids
    write_tokens(make_corpus(spark, [(1, text)]), target, str(config_path), 2)
    assert ids[0] == whole_word_id and rows(
        read_tokens(spark, target).select("ids")
    ) == [([*ids, 2],)]


def test_empty_corpus_writes_empty_dataset(spark, target):
    write_tokens(make_corpus(spark, []), target, tokenizer_path(TOKENIZER_FILE), 2)
    assert rows(read_tokens(spark, target)) == []


def test_tokenization_job_matches_reference(spark, generated, generated_docs):
    expected, start = [], 0
    for doc_id, text in generated_docs:
        ids = np.array([*reference_token_ids(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert_same_rows(rows(jobs.run_tokenization(spark, generated)), expected)
