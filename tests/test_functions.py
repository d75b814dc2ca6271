import math
import re
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotemill.functions.changes import pct_change, rate_direction, simple_return
from quotemill.functions.dates import (
    month_label,
    shift_month_end,
    utc_day,
    week_number,
    year_label,
)
from quotemill.functions.parsing import parse_date, parse_iso_date, parse_number
from tests.awkward_tables import INVALID_DATES, INVALID_NUMBERS
from tests.helpers import day, make_df, parse_utc_timestamp, session_settings


def apply(spark, column_fn, values, data_type="string"):
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn(F.col("x"))).collect()]


def test_parses_valid_numbers(spark):
    texts = ["1", " -2.5 ", "+.5", "3.", "1.2E+3", "007", "1e-999"]
    assert apply(spark, parse_number, texts) == [1, -2.5, 0.5, 3, 1200, 7, 0]


def test_invalid_numbers_parse_to_null(spark):
    assert set(apply(spark, parse_number, INVALID_NUMBERS)) == {None}


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("0123456789+-.eEdx ", max_size=6), min_size=50, max_size=200))
def test_parse_number_matches_python_float(spark, texts):
    def parse_with_python(text):
        try:
            return float(text) if math.isfinite(float(text)) else None
        except ValueError:
            return None

    assert apply(spark, parse_number, texts) == [
        parse_with_python(text) for text in texts
    ]


def test_date_format_is_detected_per_row(spark):
    texts = ["2024-02-09", "2024-2-9", "2024/2/09", "20240209", "  2024/02/9 "]
    assert set(apply(spark, parse_date, texts)) == {date(2024, 2, 9)}


def test_invalid_dates_parse_to_null(spark):
    assert set(apply(spark, parse_date, INVALID_DATES)) == {None}
    assert set(
        apply(spark, parse_iso_date, [*INVALID_DATES, "2024-2-9", " 2024-02-09"])
    ) == {None}


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.dates(), min_size=20, max_size=100))
def test_dates_round_trip_in_each_format(spark, dates):
    for separator in ("-", "/", ""):
        assert (
            apply(spark, parse_date, [re.sub("-", separator, str(d)) for d in dates])
            == dates
        )


def test_period_labels_are_fixed_width_strings(spark):
    dates = [day("2024-03-09"), day("0987-11-30")]
    assert apply(spark, month_label, dates, "date") == ["2024-03", "0987-11"]
    assert apply(spark, lambda x: year_label(F.year(x)), dates, "date") == [
        "2024",
        "0987",
    ]


def test_shift_from_short_month_returns_month_end(spark):
    shifted = apply(spark, lambda x: shift_month_end(x, 1), [day("2024-02-29")], "date")
    assert shifted == [day("2024-03-31")]


def test_weeks_start_on_monday_before_and_after_epoch(spark):
    dates = map(day, ["1969-12-28", "1969-12-29", "1970-01-04", "1970-01-05"])
    assert apply(spark, week_number, dates, "date") == [-1, 0, 0, 1]


def test_utc_day_ignores_session_time_zone(spark):
    timestamps = [
        parse_utc_timestamp("2025-01-06 23:59:59.9"),
        parse_utc_timestamp("1969-12-31 23:59:59.9"),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Shanghai"}):
        assert apply(spark, utc_day, timestamps, "timestamp") == [
            ts.date() for ts in timestamps
        ]


def test_changes_from_zero_or_null_are_null(spark):
    for change_fn in (simple_return, pct_change):
        actual = apply(
            spark, lambda x, f=change_fn: f(F.lit(5.0), x), [4.0, 0.0, None], "double"
        )
        assert actual == [0.25, None, None]


def test_rate_direction_has_no_tolerance(spark):
    labels = apply(spark, rate_direction, [1e-300, -1e-300, 0.0, None], "double")
    assert labels == ["hike", "cut", "flat", "flat"]
