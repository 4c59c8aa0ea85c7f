"""Boundary-value tests for column functions."""

from __future__ import annotations

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from lendflow.functions import dates, identifiers, text
from lendflow.sources.literals import literal_table
from tests.library import make_timestamp


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases, data_type="string"):
        input_df = literal_table(spark, enumerate(cases), f"n int, value {data_type}")
        results = dict(input_df.select("n", column_fn(F.col("value"))).collect())
        assert {case: results[n] for n, case in enumerate(cases)} == cases

    return assert_cases


def test_utc_day_uses_utc_date_boundaries(check):
    cases = {
        make_timestamp(): date(2014, 6, 30),
        make_timestamp(microseconds=-1): date(2014, 6, 29),
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC): date(1969, 12, 31),
        None: None,
    }
    check(dates.utc_day, cases, "timestamp")


def test_format_minute_defaults_to_12_hour_clock(check):
    in_dst_gap = datetime(2014, 3, 9, 2, 30, tzinfo=UTC)
    cases = {
        make_timestamp(hours=15, minutes=4): "06-30-2014 03:04",
        make_timestamp(minutes=4): "06-30-2014 12:04",
        make_timestamp(hours=12): "06-30-2014 12:00",
        in_dst_gap: "03-09-2014 02:30",
        None: None,
    }
    check(dates.format_minute, cases, "timestamp")
    cases = {
        make_timestamp(hours=15, minutes=4): "06-30-2014 15:04",
        make_timestamp(): "06-30-2014 00:00",
    }
    check(
        lambda value: dates.format_minute(value, clock_24_hours=True),
        cases,
        "timestamp",
    )


def test_title_cleanup_strips_only_edge_punctuation(check):
    check(
        text.without_trailing_slashes,
        {"Dune /": "Dune ", "/a//": "/a", "/": "", None: None},
    )
    check(
        text.without_edge_punctuation,
        {"Dune /": "Dune", ". a.b :": "a.b", "\ta": "\ta"},
    )


def test_word_tokenization_is_unicode_aware(check):
    cases = {
        "L'Été, 2x_b": ["l", "été", "2x", "b"],
        "ΟΔΟΣ.Α": ["οδος", "α"],
        "--": [],
        None: None,
    }
    check(text.words, cases)


def test_text_truncation(check):
    cases = {
        "ab cd": "ab cd",
        "ab cde": "ab",
        "abcde f": "abcde",
        " abcde": "",
        None: None,
    }
    check(lambda value: text.truncate_at_word(value, 5), cases)
    suffix = "... <a href='u'>read more</a>"
    cases = {
        "abcd e": "abcd e",
        "abcde f": f"abcde{suffix}",
        "ab cd ef gh": f"ab cd ef{suffix}",
    }
    check(lambda value: text.format_teaser(value, F.lit("u"), 5), cases)
    check(
        lambda value: text.format_teaser(value, F.lit("u"), 5, cap=True),
        {"ab cd ef gh": f"ab{suffix}"},
    )


def test_identifier_tokens(check):
    cases = {
        "123X (pbk.)": "123X",
        "(pbk.)": "",
        "978-1": "978",
        "12x": "12",
        "\n1": "",
    }
    check(identifiers.search_token, {**cases, None: None})
    cases = {"ISBN 0-8044-2957-x (v.1)": "080442957X", "none": None}
    check(identifiers.cleaned_identifier, cases)


def test_check_digits(check):
    cases = {
        "0306406152": "9780306406157",
        "080442957X": "9780804429573",
        "9780306406157": "9780306406157",
        "0306406153": None,
        "9770306406158": None,
        "12": None,
    }
    check(identifiers.to_isbn13, cases)
    check(
        identifiers.is_valid_upc,
        {"036000291452": True, "036000291453": False, "0": False},
    )


def test_parse_record_number_returns_null_for_invalid_labels(check):
    cases = {
        "p12a": 12,
        "i12a": None,
        "p12": None,
        "p12a\n": None,
        f"p{'9' * 20}a": None,
    }
    check(lambda value: identifiers.parse_record_number("p", value), cases)
