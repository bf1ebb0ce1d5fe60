"""Test column expressions. All malformed strings are synthetic."""

from datetime import date, datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from shelfledger.functions import dates, numbers
from shelfledger.functions.jumps import STANDARD_RULE, JumpRule, rel_change
from shelfledger.functions.literals import create_literal_df
from shelfledger.functions.text import ascii_upper, without_spaces
from tests.awkward import INF, NAN
from tests.compare import assert_rows

JAN_5 = date(2024, 1, 5)

NUMBERS = {
    "12": 12,
    "+3": 3,
    ".5": 0.5,
    "5.": 5,
    "120e-1": 12,
    "-0.0": 0,
    " 7\t": 7,
    "1E3": 1000,
}
INVALID_NUMBERS = [
    "DC",
    "n/k",
    "1,250",
    "NaN",
    "inf",
    "5d",
    "0x10",
    "１２",
    "7\xa0",
    "7\n",
    ".",
    "",
    None,
]

VALID_DATES = {
    "2024-Jan-05": JAN_5,
    "2024-JAN-05": JAN_5,
    "2024-jan-5": JAN_5,
    "2024-Jan-5x": JAN_5,
    "2024-Jan-005": JAN_5,
    " \t2024-January-05 (late)": JAN_5,
    "2024-Feb-29": date(2024, 2, 29),
    "24-May-1": date(24, 5, 1),
}
INVALID_DATES = [
    *(
        "2024-Jan-32",
        "2023-Feb-29",
        "2024-Jan-00",
        "2024-Jan-051",
        "2024-Sept-05",
        "2024-01-05",
    ),
    *(
        "Jan-05-2024",
        "12024-Jan-05",
        "0000-Jan-05",
        "+024-Jan-05",
        "\n024-Jan-05",
        "2024-Jan- 5",
    ),
    *("2024-Jan-", "2024-Jan-０5", "", None),
]


@pytest.fixture(
    params=[("true", "CORRECTED"), ("false", "LEGACY"), ("true", "EXCEPTION")]
)
def texts(request, spark):
    """Return a factory for string DataFrames, parametrized by ANSI mode and time parser policy."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param[0])
    session.conf.set("spark.sql.legacy.timeParserPolicy", request.param[1])
    return lambda values: create_literal_df(
        session, [(text,) for text in values], "text string"
    )


def test_parse_number_accepts_only_decimal_strings(texts):
    expected = NUMBERS | dict.fromkeys(INVALID_NUMBERS)
    parsed_df = texts(expected).select("text", numbers.parse_number(col("text")))
    assert_rows(parsed_df, expected.items())


def test_parse_date_is_lenient_but_returns_null_for_invalid_dates(texts):
    expected = VALID_DATES | dict.fromkeys(INVALID_DATES)
    assert_rows(
        texts(expected).select("text", dates.parse_date("text")), expected.items()
    )


def test_parses_all_leap_year_dates_with_short_and_full_month_names(frame):
    days = [date(2024, 1, 1) + timedelta(days=n) for n in range(366)]
    cases = [
        (text, day) for day in days for text in (f"{day:%Y-%b-%d}", f"{day:%Y-%B-%-d}")
    ]
    parsed_df = frame("text string", cases).select("text", dates.parse_date("text"))
    assert_rows(parsed_df, cases)


def test_reformat_date_supports_custom_input_and_output_formats(frame):
    df = frame("text string", [("05/01/2024",), ("31/02/2024",), ("2024-jan-5",)])
    reformatted_df = df.select(
        dates.reformat_date("text", "dd/MM/yyyy", "yyyyMMdd"),
        dates.reformat_date("text"),
    )
    assert_rows(
        reformatted_df, [("20240105", None), (None, None), (None, "2024-01-05")]
    )


def test_weekdays_between_matches_brute_force_count(frame):
    days = [date(1969, 12, 22) + timedelta(days=n) for n in range(20)]
    expected = [
        (start, end, sum(start < day < end and day.weekday() < 5 for day in days))
        for start, end in combinations(days, 2)
    ]
    df = frame("first date, last date", expected)
    assert_rows(df.select("*", dates.weekdays_between("first", "last")), expected)


def test_business_day_cutoff_is_11pm_inclusive(frame):
    expected = [
        (datetime(2024, 12, 31, 0), date(2024, 12, 31)),
        (datetime(2024, 12, 31, 23), date(2024, 12, 31)),
        (datetime(2024, 12, 31, 23, 0, 0, 1), date(2025, 1, 1)),
    ]
    df = frame("at timestamp_ntz", expected)
    assert_rows(df.select("at", dates.business_day(col("at"))), expected)


def test_is_in_dates_matches_nothing_for_empty_list(frame):
    df = frame("day date", [(JAN_5,), (date(24, 5, 1),), (None,)])
    assert_rows(
        df.filter(dates.is_in_dates("day", [date(24, 5, 1)])), [(date(24, 5, 1),)]
    )
    assert_rows(df.filter(dates.is_in_dates("day", [])), [])


def test_jump_must_strictly_exceed_either_threshold(frame):
    cases = [
        (1000.0, 1500.0, False),
        (1000.0, 1500.5, True),
        (10.0, 60.0, False),
        (10.0, 60.1, True),
        (600.0, 50.0, True),
        (-10.0, 45.0, True),
        (0.0, 500.0, False),
        (0.0, 501.0, True),
        (10.0, NAN, True),
        (NAN, 10.0, True),
        (None, 9000.0, False),
        (10.0, None, False),
    ]
    df = frame("previous double, value double", cases)
    assert_rows(
        df.select("*", STANDARD_RULE.jumps(col("value"), col("previous"))), cases
    )


def test_relative_change_from_zero_is_null(frame):
    df = frame("previous double, value double", [(0.0, 5.0), (-4.0, 6.0)])
    assert_rows(df.select(rel_change(col("value"), col("previous"))), [(None,), (2.5,)])


@pytest.mark.parametrize("thresholds", [(-1, 5), (500, -0.1), (NAN, 5)])
def test_rejects_negative_or_nan_thresholds(thresholds):
    with pytest.raises(ValueError, match="0 or more"):
        JumpRule(*thresholds)


def test_finite_or_zero_replaces_nan_infinity_and_null(frame):
    df = frame("value double", [(-2.5,), (NAN,), (INF,), (-INF,), (None,)])
    assert_rows(
        df.select(numbers.finite_or_zero(col("value"))), [(-2.5,), *[(0.0,)] * 4]
    )


def test_row_median_ignores_nulls(frame):
    cases = [
        (9, 1, 5, 5),
        (9, None, 5, 5),
        (None, 3, None, 3),
        (None, None, None, None),
    ]
    assert_rows(
        frame("a int, b int, c int", cases).select("*", numbers.row_median("abc")),
        cases,
    )


def test_text_normalization_affects_only_ascii_spaces_and_letters(frame):
    df = frame("text string", [(" a\tß \xa0é ",)])
    assert_rows(df.select(ascii_upper(without_spaces("text"))), [("A\tß\xa0é",)])
