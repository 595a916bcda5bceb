"""Tests for cell-level parsing functions. The malformed values are synthetic."""

import sys

import pytest
from pyspark.sql.functions import col, lit

from gapmart.functions.flags import accepted_value, published_value, status_flags
from gapmart.functions.numbers import (
    decimal_number,
    leading_year,
    safe_share,
    whole_number,
)
from gapmart.functions.text import (
    WHITESPACE_CHARS,
    compose_label,
    normalize_category,
    plain_form,
    strip,
    tidy,
)
from gapmart.stars.enrolments import SEX_SPELLINGS
from tests.helpers import make_df, collect_sorted_rows, settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    """Return a helper that asserts a column function's output for each input string.

    Null input is expected to return null unless the test overrides it.
    """

    def assert_outputs(column_fn, expected: dict):
        expected = {None: None, **expected}
        input_df = make_df(spark, "text string", [(text,) for text in expected])
        with settings(spark, {"spark.sql.ansi.enabled": request.param}):
            assert (
                dict(input_df.select("text", column_fn(col("text"))).collect())
                == expected
            )

    return assert_outputs


def test_decimal_number_parses_only_finite_ascii_numbers(check):
    valid = {
        "7": 7,
        "7.": 7,
        ".5": 0.5,
        "-1.5e2": -150,
        "+3": 3,
        " \t7\r\n\v": 7,
        "1e-999": 0,
    }
    malformed = [
        "",
        ".",
        "-",
        "N.R.",
        "12,5",
        "33%",
        '"41"',
        "5d",
        "5f",
        "0x1p3",
        "1e",
        "1 2",
    ]
    non_finite = ["NaN", "inf", "-Infinity", "1e999", "9" * 400]
    unsupported_chars = ["٣", "７", "7\xa0", "7\u2028", "7\x85", "\x1f7"]
    check(
        decimal_number,
        {**valid, **dict.fromkeys(malformed + non_finite + unsupported_chars)},
    )


def test_whole_number_parses_only_64_bit_integers(check):
    valid = {
        " +8 ": 8,
        "-3": -3,
        "007": 7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    check(
        whole_number, {**valid, **dict.fromkeys(["4.0", "1e3", "<5", "", str(2**63)])}
    )


def test_leading_year_requires_four_digit_prefix(check):
    years = {
        "2023/2024": 2023,
        "2023-24": 2023,
        "2023": 2023,
        "20231": 2023,
        "0999": 999,
    }
    check(
        leading_year,
        {**years, **dict.fromkeys([" 2023", "a.a. 2023", "23/24", "202", "+202"])},
    )


def test_accepted_value_allows_only_whitespace_separated_accepted_flags(check):
    accepted = dict.fromkeys(["4.2", "4.2 ", " 4.2 b", "4.2 b u", "4.2\tu "], 4.2)
    rejected = dict.fromkeys(
        ["4.2 d", "4.2 bu", "4.2 B", "4.2b", "4.2 b d", "4,2", ":", ": u", ""]
    )
    check(accepted_value, {**accepted, **rejected})


def test_accepted_flags_are_configurable(check):
    check(
        lambda cell: accepted_value(cell, ["b", "bu"]),
        {"1 bu": 1, "1 b bu": 1, "1 u": None},
    )


def test_published_value_is_parsed_regardless_of_flags(check):
    check(published_value, {"4.2 d": 4.2, " 4.2 bu x": 4.2, "4.2b": None, ": u": None})
    check(
        status_flags,
        {"4.2 d": "d", "4.2  b\tU ": "bU", ": u": "u", "4.2b ": None, " ": None},
    )


def test_whitespace_chars_match_unicode_definition():
    python_whitespace = {
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    }
    assert set(WHITESPACE_CHARS) == python_whitespace - set("\x1c\x1d\x1e\x1f")


def test_strip_and_tidy_preserve_inner_text(check):
    unchanged = {text: text for text in ["è", "~x~", "\u200ba"]}
    check(strip, {f"{WHITESPACE_CHARS}a b{WHITESPACE_CHARS}": "a b", **unchanged})
    check(tidy, {'" n.d."\t': "n.d.", 'a "b" c': "a b c", '""': "", "a\xa0": "a"})


def test_plain_form_keeps_only_ascii_alphanumerics(check):
    check(plain_form, {" Caffè_2 S.p.A.": "CAFF2SPA", "ßı": None, "": None})


def test_sex_normalization_ignores_case_and_padding(check):
    expected = {"M": "M", " f\t": "F", "\xa0m": "M", "X": None, "MF": None}
    check(lambda text: normalize_category(text, SEX_SPELLINGS), expected)


def test_compose_label_uses_placeholder_for_null_but_not_empty_codes(check):
    check(
        lambda code: compose_label(lit("A"), code), {"B": "A_B", "": "A_", None: "A_NA"}
    )


def test_safe_share_is_null_for_zero_denominator(spark):
    counts_df = make_df(
        spark, "women long, men long", [(1, 3), (0, 0), (5, -5), (2**62, 2**62)]
    )
    shares_df = counts_df.select(safe_share(col("women"), col("men")).alias("share"))
    assert collect_sorted_rows(shares_df) == [(0.25,), (0.5,), (None,), (None,)]
