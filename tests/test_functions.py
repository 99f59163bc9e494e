"""Tests for column expressions using hand-written edge cases. Unusual and malformed texts are synthetic."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, lit, parse_json

from stallwatch.functions import geo, text, times, variants
from stallwatch.operators.columns import localize_timestamps
from tests.builders import make_dataframe
from tests.comparing import collect_sorted_rows


@pytest.fixture
def check(spark):
    """Assert that an expression maps each key of `cases` to its value."""

    def assert_cases(expression, cases: dict, data_type: str = "string"):
        input_df = make_dataframe(
            spark, f"value {data_type}", [(value,) for value in cases]
        )
        results = (
            input_df.select(expression(col("value"))).toArrow().column(0).to_pylist()
        )
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_strip_translation_removes_wrappers(check):
    cases = {
        None: None,
        "plain": "plain",
        "(Translated by Engine) Good\n\n(Original)\nBagus\n\n(Original)": "Good",
        "(Translated by Engine) Good": "Goo",
        "(Translated by Engine) Good 🍗": "Good ",
        "(Transit was easy)": "",
        "(translated by Engine) Good": "(translated by Engine) Good",
        " (Translated by Engine) Good": " (Translated by Engine) Good",
    }
    check(text.strip_translation, cases)
    check(
        lambda value: text.strip_translation(value, keep_tail=True),
        {"(Translated by Engine) Good": "Good"},
    )


def test_translation_wrappers_are_classified(check):
    cases = {
        None: None,
        "plain": "untouched",
        "(Transit was easy)": "no_translation",
        "(Translated by Engine) Good": "without_original",
        "(Translated by Engine) Good\n\n(Original)\nBagus": "with_original",
    }
    check(text.translation_wrapper, cases)


def test_tokens_support_unicode_and_require_at_least_two_characters(check):
    cases = {
        None: None,
        "": [],
        "A Café isn't cheap_ish, CAFÉ": ["café", "isn", "cheap_ish", "café"],
        "海南鸡饭 $4.50🍗ok": ["海南鸡饭", "50", "ok"],
        "cafés well-known": ["cafe", "well", "known"],
    }
    check(text.tokens, cases)


def test_title_words_match_as_substrings_in_any_order(check):
    cases = {
        "RICE and Chicken": True,
        "Chicken Price Club": True,
        "Chicken": False,
        None: False,
    }
    check(lambda value: text.contains_all_words(value, "chicken rice"), cases)


def test_phrase_match_requires_exact_spacing(check):
    cases = {
        "best Chicken Rice!": True,
        "chicken-rice": False,
        "chicken rice": False,
        None: False,
    }
    check(lambda value: text.contains_phrase(value, "chicken rice"), cases)


def test_search_requires_a_phrase_from_every_group(check):
    phrase_groups = [["Chicken"], ["ban", "price"]]
    check(
        lambda value: text.matches_search(value, phrase_groups),
        {"urban chicken": True, "chicken": False, "ban": False},
    )
    check(
        lambda value: text.count_phrases(value, phrase_groups),
        {"chicken ban, chicken price": 3, "duck": 0},
    )


def test_postal_codes_require_ascii_digits(check):
    cases = {"069184": 69184, " 12 ": 12, "9" * 18: 10**18 - 1}
    check(
        text.digits_as_integer,
        cases
        | dict.fromkeys([None, "", "S069184", "-1", "1 2", "12\n", "١٢", "9" * 19]),
    )


def test_only_ascii_spaces_are_removed_from_phone_numbers(check):
    check(
        text.remove_spaces,
        {"+65 6000 0001": "+6560000001", "1 2\t3": "1 2\t3", " ": "", None: None},
    )


def test_dollar_amounts_are_truncated_to_two_decimals(check):
    check(
        text.dollar_amounts,
        {"$4.5 or S$3.999, $007. and $ 5": [4.5, 3.99, 7.0], "free": []},
    )


def test_only_strict_iso_timestamps_are_parsed(check):
    valid_cases = {
        "2022-06-01T17:30:00.123Z": datetime(2022, 6, 1, 17, 30, 0, 123_000),
        "2022-03-13T02:30:00Z": datetime(2022, 3, 13, 2, 30),
    }
    invalid_inputs = """
        2022-02-30T10:00:00Z 2022-06-01T24:00:00Z 2022-06-01T23:59:60Z 2022-06-01T10:00:00.12Z 2022-06-01
        2022-06-01T10:00:00+08:00 2022-06-01T10:00:00z 0000-01-01T00:00:00Z
    """.split()
    check(
        times.parse_reading,
        valid_cases | dict.fromkeys([None, "2022-06-01T10:00:00Z\n", *invalid_inputs]),
    )


def test_localize_uses_historical_utc_offset(check):
    cases = {
        None: None,
        datetime(2022, 6, 1, 17, 30, 0, 123_456): datetime(
            2022, 6, 1, 9, 30, 0, 123_456, UTC
        ),
        datetime(1975, 6, 1, 17, 30): datetime(1975, 6, 1, 10, 0, tzinfo=UTC),
    }
    check(lambda value: times.localize(value, "Asia/Singapore"), cases, "timestamp_ntz")


def test_timestamp_ntz_round_trips_through_epoch_microseconds(check):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime(2022, 3, 13, 2, 30),
        datetime(9999, 12, 31, 0, 0, 0, 7),
    ]
    check(
        lambda value: times.timestamp_ntz_from_micros(times.micros_since_epoch(value)),
        dict(zip(timestamps, timestamps)),
        "timestamp_ntz",
    )


def test_weeks_start_on_monday(check):
    cases = {
        datetime(2022, 6, 5, 23, 59): date(2022, 5, 30),
        datetime(2022, 6, 6): date(2022, 6, 6),
    }
    check(times.week_of, cases, "timestamp_ntz")


def test_localize_timestamps_converts_all_ntz_columns_and_is_idempotent(spark):
    noon = datetime(2022, 6, 1, 12)
    df = make_dataframe(
        spark,
        "`seen.at` timestamp_ntz, edited timestamp_ntz, note string",
        [(noon, None, str(noon))],
    )
    localized_df = localize_timestamps(df, "Asia/Singapore")
    assert localized_df.dtypes == [
        ("seen.at", "timestamp"),
        ("edited", "timestamp"),
        ("note", "string"),
    ]
    assert collect_sorted_rows(localized_df) == [
        (datetime(2022, 6, 1, 4), None, str(noon))
    ]
    assert collect_sorted_rows(
        localize_timestamps(localized_df, "Asia/Singapore")
    ) == collect_sorted_rows(localized_df)


@pytest.mark.parametrize(
    ("read", "accepted", "rejected"),
    [
        (
            variants.as_text,
            {
                '"a"': "a",
                "17": "17",
                "1" * 21: "1" * 21,
                "1" + "0" * 20: "1" + "0" * 20,
            },
            ["17.0", "1200.0", "4.5", "1e2", "true", "null", "[]", "{}"],
        ),
        (
            variants.as_integer,
            {
                "4.5": 5,
                '"-4.5"': -5,
                "4.49": 4,
                '"007"': 7,
                "1e2": 100,
                "1200.0": 1200,
                str(2**63 - 1): 2**63 - 1,
            },
            ['"1,204"', '" 7"', '"1e2"', '"+1"', '""', "true", str(2**63), "[1]"],
        ),
        (
            variants.as_double,
            {
                "1.25": 1.25,
                '"103.5"': 103.5,
                "1e-2": 0.01,
                "0.00000001": 1e-8,
                "100.0": 100,
                "0.0": 0,
            },
            ['"NaN"', "1e999", "false", "null"],
        ),
        (
            variants.as_boolean,
            {"true": True, '"false"': False},
            ['"True"', "1", "null"],
        ),
    ],
)
def test_incompatible_json_values_are_cast_to_null(check, read, accepted, rejected):
    check(lambda value: read(parse_json(value)), accepted | dict.fromkeys(rejected))


def test_usable_location_is_in_range_and_nonzero(check):
    cases = {
        1.3: True,
        -90.0: True,
        0.0: False,
        90.1: False,
        float("nan"): False,
        None: False,
    }
    check(lambda latitude: geo.is_usable_location(latitude, lit(0.0)), cases, "double")
