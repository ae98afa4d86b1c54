"""Tests for the column functions that clean text and parse JSON, dates and numbers."""

import re
import time
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql.functions import col, concat, format_string, length, lit, repeat

from stayscout.functions import dates, json_fields, numbers
from stayscout.functions.text import clean_text, occurrences
from stayscout.session import session_settings
from stayscout.sources.tables import create_small_df
from tests.awkward import BAD_JSON
from tests.support import to_tuples

TEXT = "text"


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"], autouse=True)
def either_cast_mode(spark, request):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def texts(spark, values):
    return create_small_df(spark, [(value,) for value in values], f"{TEXT} string")


def assert_outputs(spark, column_fn, cases: dict) -> None:
    assert (
        dict(to_tuples(texts(spark, cases).select(TEXT, column_fn(col(TEXT))))) == cases
    )


def test_record_must_be_a_single_valid_json_object(spark):
    valid = ["{}", ' \t{"a": [1, {"b": null}]}\r\n', '{"a": 1, "a": {"b": 1, "b": 2}}']
    invalid = [
        *BAD_JSON,
        None,
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        "{a:1}",
        '{"a":"\t"}',
    ]
    parsed = json_fields.with_parsed_record(texts(spark, valid + invalid), col(TEXT))
    assert to_tuples(parsed.filter("record IS NOT NULL").select(TEXT)) == [
        (text,) for text in valid
    ]


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            "bigint",
            {"5": 5, "5.0": 5, "5.5": None, '"5"': None, "true": None, "[5]": None},
        ),
        ("bigint", {str(2**63 - 1): 2**63 - 1, str(2**63): None}),
        ("double", {"5": 5.0, "-1e-2": -0.01, '"5"': None, "true": None, "null": None}),
        ("boolean", {"true": True, '"true"': None, "1": None}),
        (
            "string",
            dict.fromkeys(
                ["5", "-1e999", "false", '["good"]', '{"a":1,"a":[2]}', "null"]
            ),
        ),
        (
            "string",
            {f'"{text}"': text for text in ("5", "false", "[1]", "{}", "null", "")},
        ),
        (
            "string",
            {'"first", "inner": "last"': "last", '"first", "inner": null': None},
        ),
    ],
)
def test_field_with_mismatched_type_is_null(spark, data_type, cases):
    line = format_string('{"outer": {"inner": %s}}', TEXT)
    parsed = json_fields.with_parsed_record(
        texts(spark, cases), line, f"outer struct<inner {data_type}>"
    )
    assert dict(to_tuples(parsed.select(TEXT, "record.outer.inner"))) == cases
    assert parsed.filter("record IS NULL").isEmpty()


def test_json_validation_handles_very_long_lines(spark):
    checkins = repeat(lit("2023-01-01 10:00:00, "), length(TEXT) * 0 + 1_000_000)
    line = concat(lit('{"date": "'), checkins, TEXT)
    suffixes = texts(spark, ['"}', '"', '"}]', "\", 'a': 1}"])
    parsed = json_fields.with_parsed_record(suffixes, line, "date string")
    lengths = to_tuples(parsed.select(length("record.date")))
    assert lengths == [(21_000_000,), (None,), (None,), (None,)]


def test_tags_are_removed_from_left_to_right(spark):
    inputs = ["".join(chars) for chars in product("<>é", repeat=6)]
    cases = {text: " ".join(re.sub("<[^>]+>", " ", text).split()) for text in inputs}
    assert_outputs(spark, clean_text, cases)


def test_clean_text_handles_many_unclosed_tags_quickly_without_truncation(spark):
    unclosed_tags = " ".join(["<3"] * 333_333)
    start_time = time.monotonic()
    assert_outputs(
        spark, clean_text, {f"<b>so> {unclosed_tags}": f"so> {unclosed_tags}"}
    )
    assert time.monotonic() - start_time < 20


def test_only_unquoted_nan_becomes_null(spark):
    cases = {'[NaN, "NaN", "\\"NaN", NaN]': '[null, "NaN", "\\"NaN", null]', None: None}
    assert_outputs(spark, json_fields.nan_as_null, cases)


def test_parses_only_valid_dates_and_timestamps(spark):
    invalid = dict.fromkeys(
        [None, "", "2023-02-29", "2023-1-5", "2023-01-05 24:00:00", "2023"]
    )
    valid_dates = {
        "2024-02-29": date(2024, 2, 29),
        "1969-12-31 23:59:59": date(1969, 12, 31),
    }
    valid_timestamps = {text: datetime.fromisoformat(text) for text in valid_dates}
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert_outputs(spark, dates.valid_day, invalid | valid_dates)
        assert_outputs(spark, dates.valid_time, invalid | valid_timestamps)
        assert_outputs(
            spark,
            lambda text: dates.to_utc_date(dates.valid_time(text)),
            invalid | valid_dates,
        )


def test_parses_dollar_amounts(spark):
    invalid = dict.fromkeys(
        [None, "", "$", "N/A", "$50-$90", "€70", "1e3", ".5", "5.", "NaN"]
    )
    assert_outputs(
        spark, numbers.dollar_amount, invalid | {" $1,234.50 ": 1234.5, "-$5": -5.0}
    )


def test_parses_integers_and_decimals(spark):
    integers = {
        "+7": 7,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "7.0": None,
        " 7": None,
    }
    assert_outputs(spark, numbers.whole_number, integers)
    decimals = {
        "-83": -83.0,
        ".5": 0.5,
        "1e-2": 0.01,
        "1e999": None,
        "NaN": None,
        "1d": None,
    }
    assert_outputs(spark, numbers.decimal_number, decimals)


def test_occurrences_counts_leading_and_trailing_matches(spark):
    cases = {None: None, "": 0, "?": 1, "?a??": 3}
    assert_outputs(spark, lambda text: occurrences(text, "?"), cases)
