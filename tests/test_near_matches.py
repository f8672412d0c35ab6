"""Tests for fuzzy matching within one edit, checked against pairwise Levenshtein distances."""

from itertools import product
from random import Random

import pytest

from tallyhouse.jobs import audits
from tallyhouse.operators.near_matches import find_nearest_matches
from tests.samples import HEADER
from tests.support import (
    assert_same_rows,
    make_dataframe,
    make_export_lines,
    rows,
    write_tables,
)


def edit_distance(left: str, right: str) -> int:
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (left_char != right_char),
                )
            )
        previous_row = row
    return previous_row[-1]


def nearest(spark, queries, candidates):
    queries = make_dataframe(spark, "text string", zip(queries))
    candidates = make_dataframe(spark, "id long, text string", enumerate(candidates))
    return rows(
        find_nearest_matches(queries, candidates).select(
            "text", "distance", "matches", "id"
        )
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_matches_brute_force_on_short_strings(spark):
    texts = [
        "".join(chars)
        for n in range(6)
        for chars in product("a\n\N{GRINNING FACE}", repeat=n)
    ]
    candidates = ["", *Random(3).choices(texts, k=50)]
    expected = []
    for text in texts:
        distances = [edit_distance(text, candidate) for candidate in candidates]
        ids = [n for n, distance in enumerate(distances) if distance == min(distances)]
        expected += (
            [(text, min(distances), len(ids), max(ids))] if min(distances) <= 1 else []
        )
    assert len(candidates) < len(expected) < len(texts)
    assert_same_rows(nearest(spark, texts * 2, candidates), expected)


def test_long_string_and_large_group_avoid_pairwise_comparison(spark):
    long_text = "éa" * 30_000
    letters = [chr(0x4E00 + n) for n in range(20_000)]
    actual = nearest(
        spark, [long_text[:-1], *letters[10_000:]], [long_text, *letters[:10_000]]
    )
    expected_letter_matches = [
        (letter, 1, 10_000, 10_000) for letter in letters[10_000:]
    ]
    assert_same_rows(actual, [(long_text[:-1], 1, 1, 0), *expected_letter_matches])


def test_suggests_matches_for_export_names(spark, tmp_path):
    names = ["Al Ash", "AL  ASH", "Al Asp", "Él Ash", "Al Ahs", "AlAsh"]
    export_lines = [
        HEADER,
        *(f"{name}\t\t\tAland" for name in names),
        "Al Ask\ttoo short",
    ]
    customers = [(1, "Al", "Ash"), (4, "Al", "Ash"), (2, "al", "ash"), (3, "él", "Ash")]
    folder = write_tables(
        tmp_path,
        export_lines=make_export_lines(
            "a.tsv", [*export_lines, "x\t\t\t\t\tNuts;;Nut; y"]
        ),
        dim_customer=[(*row, "", "", 1) for row in customers],
        dim_product=[(7, "Nut", 1, 1), (8, "", 1, 1)],
    )
    assert sorted(rows(audits.suggest_name_matches(spark, folder))) == [
        ("customer", "AL ASH", 0, 2, 4, "Al Ash"),
        ("customer", "Al Asp", 1, 2, 4, "Al Ash"),
        ("customer", "Él Ash", 1, 3, 4, "Al Ash"),
        ("product", "Nuts", 1, 1, 7, "Nut"),
        ("product", "y", 1, 1, 8, ""),
    ]
