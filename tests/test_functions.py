"""Tests for column expressions. The malformed values and SQL strings are synthetic test data."""

import sys
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyhouse.functions import dates, money, parsing, sql_text, text
from tests.support import make_dataframe, rows

hypothesis_settings = settings(
    max_examples=10,
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)


def apply_column_function(spark, function, values, data_type="string"):
    input_df = make_dataframe(
        spark, f"value {data_type}", [(value,) for value in values]
    )
    return [result for (result,) in rows(input_df.select(function(col("value"))))]


def assert_maps(spark, function, cases, data_type="string"):
    assert (
        dict(zip(cases, apply_column_function(spark, function, cases, data_type)))
        == cases
    )


def test_whitespace_characters_match_python():
    python_whitespace = [
        char for char in map(chr, range(sys.maxunicode + 1)) if char.isspace()
    ]
    assert list(text.WHITESPACE) == python_whitespace


@hypothesis_settings
@given(
    st.lists(
        st.text(text.WHITESPACE + "aé\N{ZERO WIDTH SPACE}\N{BOM}\N{GRINNING FACE}")
    )
)
def test_whitespace_normalization_matches_python(spark, values):
    for strip in (text.strip, text.strip_if_padded):
        assert apply_column_function(spark, strip, values) == [
            value.strip() for value in values
        ]
    assert apply_column_function(spark, text.single_spaced, values) == [
        " ".join(v.split()) for v in values
    ]


def test_splits_name_after_first_word(spark):
    assert_maps(spark, text.first_word, {"Bo van Dijk": "Bo", "Solo": "Solo"})
    assert_maps(spark, text.later_words, {"Bo van Dijk": "van Dijk", "Solo": None})


def test_parse_price_accepts_valid_values(spark):
    cases = {
        "4": "4",
        "-.5": "-0.5",
        "+4.": "4",
        "1.2e1": "12",
        "125E-2": "1.25",
        "0.00005": "0.0001",
        "-0.00005": "-0.0001",
        "5e-5": "0.0001",
        "0.000049999999999999999999999999999999999999999": "0",
        "0" * 60 + "7": "7",
        "99999999999999.99994": "99999999999999.9999",
        "0e99": "0",
        "1e-99999999999": "0",
    }
    assert_maps(
        spark,
        parsing.parse_price,
        {raw: Decimal(value) for raw, value in cases.items()},
    )


def test_parse_price_returns_null_for_invalid_values(spark):
    too_large = ["99999999999999.99995", "1e14", "1e99999999999", "9" * 60]
    malformed = [None, "", "1 0", *". - e1 1e 1,5 1_0 nan inf 1d 0x1 ٣".split()]
    assert_maps(spark, parsing.parse_price, dict.fromkeys(too_large + malformed))


DECIMAL_PATTERN = (
    r"[+-]?([0-9]{1,45}\.?[0-9]{0,45}|\.[0-9]{1,9})([eE][+-]?[0-4]?[0-9])?"
)


@hypothesis_settings
@given(st.lists(st.from_regex(DECIMAL_PATTERN, fullmatch=True)))
def test_parse_price_matches_exact_decimal_arithmetic(spark, values):
    with localcontext(prec=200):
        prices = [
            Decimal(value).quantize(Decimal("0.0001"), ROUND_HALF_UP)
            for value in values
        ]
    expected = [price if abs(price) < 10**14 else None for price in prices]
    assert apply_column_function(spark, parsing.parse_price, values) == expected


def test_parse_quantity(spark):
    valid = {
        "+2": 2,
        "007": 7,
        "-0": 0,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = dict.fromkeys([None, "", "+", "3.0", "1e2", "1_0", "1L", "٣", str(2**63)])
    assert_maps(spark, parsing.parse_quantity, valid | invalid)


def test_parse_date(spark):
    days = [date(2024, 2, 29), date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31)]
    valid = {day.isoformat().replace("-", ""): day for day in days}
    invalid = [
        None,
        "",
        "20230229",
        "15000229",
        "00000101",
        "20201301",
        "2020115",
        "2020-1-5",
    ]
    assert_maps(spark, parsing.parse_date, valid | dict.fromkeys(invalid))


def test_round_money_rounds_half_away_from_zero(spark):
    cents = {Decimal("1.005"): 1.01, Decimal("-1.005"): -1.01, Decimal("1.0049"): 1.0}
    units = {Decimal("0.5"): 1.0, Decimal("2.5"): 3.0, Decimal("-2.5"): -3.0}
    assert_maps(spark, money.round_money, cents, "decimal(38,4)")
    assert_maps(
        spark, lambda amount: money.round_money(amount, 0), units, "decimal(38,4)"
    )


def test_max_line_amount_preserves_precision(spark):
    max_values = (Decimal("99999999999999.9999"), 2**63 - 1)
    line_df = make_dataframe(
        spark, "unit_price decimal(18,4), quantity bigint", [max_values]
    )
    assert rows(line_df.select(money.line_amount())) == [
        (Decimal(f"{(10**18 - 1) * max_values[1]}e-4"),)
    ]


def test_longest_gap_breaks_ties_by_earliest_date(spark):
    days = [date(2020, 1, day) for day in (1, 3, 13, 23)]
    longest_gap, *short_input_gaps = apply_column_function(
        spark, dates.longest_gap, [days, days[:1], []], "array<date>"
    )
    assert (longest_gap["gap_start"], longest_gap["gap_end"]) == (days[1], days[2])
    assert short_input_gaps == [None, None]


def test_strips_code_fences(spark):
    cases = {
        " SELECT 1\n": "SELECT 1",
        "```\nSELECT 1\n```": "SELECT 1",
        "```` SqL\r\nSELECT `a` FROM t": "SELECT `a` FROM t",
        "```sqlite\nSELECT 1```": "ite\nSELECT 1",
        "Here: ```SELECT 1```": "Here: ```SELECT 1```",
        None: None,
    }
    assert_maps(spark, sql_text.unfence, cases)


def test_classifies_sql_statements(spark):
    cases = {
        None: "empty",
        "; -- nothing": "empty",
        "SELECT 1; DROP TABLE t": "several",
        "with r as (select 1) insert into t select * from r": "writes",
        "SELECT 'a; drop', last_update /* delete */ FROM t;": "query",
        "SELECT '" + "; drop " * 50_000: "query",
        "SELECT 1 /*" + "*" * 200_000: "query",
        "SHOW TABLES": "other",
    }
    assert_maps(spark, sql_text.verdict, cases)
