"""Tests for monthly resampling, forward fill and incremental row selection."""

import pytest
from pyspark.sql import functions as F

from quotemill.analytics.macro import yield_spread
from quotemill.operators import monthly as months
from quotemill.operators.increments import latest_date, new_bars, new_months
from quotemill.operators.normalize import keyed_records
from tests.helpers import (
    assert_rows,
    make_bar,
    day,
    make_df,
    month_end,
    make_monthly_rows,
    make_raw_bar,
    collect_sorted_rows,
)

YIELDS = [
    ("DGS10", "2024-01-30", 4.0),
    ("DGS10", "2024-01-31", None),
    ("DGS10", "2024-02-15", 4.25),
    ("DGS10", "2024-06-03", 4.5),
    ("DGS2", "2024-01-31", 4.5),
    ("DGS2", "2024-02-29", 4.0),
]
OBSERVATION_SCHEMA = (
    "payload_id bigint, entry_no int, series_id string, date date, value double"
)


def observed(spark, entries):
    rows = [
        (1, n, series, day(dt), value) for n, (series, dt, value) in enumerate(entries)
    ]
    return make_df(spark, OBSERVATION_SCHEMA, rows)


def test_resampling_skips_nulls_and_includes_empty_months(spark):
    resampled = months.resample_month_end(observed(spark, YIELDS))
    expected = make_monthly_rows(
        "DGS10", [4.0, 4.25, None, None, None, 4.5]
    ) + make_monthly_rows("DGS2", [4.5, 4.0])
    assert_rows(resampled.select("date", "series_id", "value"), expected)


def test_monthly_value_is_latest_by_date_then_payload_id_then_entry_no(spark):
    rows = [(9, 9, "S", day("2024-01-09"), 1.0), (1, 9, "S", day("2024-01-10"), 2.0)]
    rows += [(2, 1, "S", day("2024-01-10"), 9.0), (2, 2, "S", day("2024-01-10"), 4.0)]
    assert_rows(
        months.aggregate_monthly_values(
            make_df(spark, OBSERVATION_SCHEMA, rows)
        ).select("value"),
        [(4.0,)],
    )


def test_panel_forward_fills_two_months_even_past_series_end(spark):
    spreads = yield_spread(months.build_macro_panel(observed(spark, YIELDS)))
    expected = zip((1, 2, 3, 4, 6), (-0.5, 0.25, 0.25, 0.25, None))
    assert spreads.collect() == [
        (month_end(2024, month), spread) for month, spread in expected
    ]


def test_panel_fill_limit_counts_grid_dates_not_calendar_months(spark):
    entries = [
        ("A", "2024-01-05", 1.0),
        ("B", "2024-08-05", None),
        ("B", "2024-10-05", 2.0),
    ]
    expected = [(1, "A", 1.0, False), (8, "A", 1.0, True), (9, "A", 1.0, True)]
    expected += [(10, "B", 2.0, False)]
    panel = months.build_macro_panel(observed(spark, entries))
    assert_rows(panel, [(month_end(2024, month), *rest) for month, *rest in expected])


def test_pivot_round_trip_handles_special_characters_in_series_ids(spark):
    rows = make_monthly_rows("a.b", [1.0, None, None, None]) + make_monthly_rows(
        "c`d", [2.0]
    )
    wide = months.to_wide(make_df(spark, "macro_data", rows), ["a.b", "c`d", "absent"])
    assert_rows(months.to_long(wide), [row for row in rows if row[2]])
    filled = months.to_long(months.forward_fill_wide(wide))
    assert_rows(
        filled,
        make_monthly_rows("a.b", [1.0] * 3) + make_monthly_rows("c`d", [2.0] * 3),
    )


@pytest.mark.parametrize(
    ("lookback", "expected"),
    [(0, {4: 6.0, 5: 6.0}), (1, {2: 5.0, 3: 5.0, 4: 6.0, 5: 6.0})],
)
def test_stored_months_are_reprocessed_only_within_lookback(spark, lookback, expected):
    stored = make_df(spark, "macro_data", make_monthly_rows("S", [3.0, 4.0]))
    values = {"01-20": 9.0, "02-20": 5.0, "03-05": None, "04-05": 6.0, "05-01": None}
    entries = observed(
        spark,
        [("S", f"2024-{month_day}", value) for month_day, value in values.items()],
    )
    rows = [(month_end(2024, month), "S", value) for month, value in expected.items()]
    assert_rows(new_months(entries, stored, lookback), rows)


def test_new_bars_keeps_rows_after_per_code_high_water_mark_and_new_codes(spark):
    stored = make_df(
        spark,
        "stock_price",
        [make_bar("A", "2024-01-03", 1.0), make_bar("B", "2024-02-01", 1.0)],
    )
    batch = [
        make_raw_bar(n, code, f"2024-01-0{n}", "2")
        for code, n in zip("AAAN", (2, 3, 4, 1))
    ]
    quotes = (1.0, 2.0, 1.0, 2.0, 100.0, 2.0)
    expected = [("A", day("2024-01-04"), *quotes), ("N", day("2024-01-01"), *quotes)]
    assert_rows(
        new_bars(keyed_records(make_df(spark, "raw_bars", batch)), stored), expected
    )


def test_latest_date_applies_optional_filter(spark):
    stored = make_df(
        spark,
        "macro_data",
        make_monthly_rows("A", [1.0, None]) + make_monthly_rows("B", [1.0]),
    )
    conditions = (None, F.col("series_id") == "B", F.col("series_id") == "C")
    results = [
        collect_sorted_rows(latest_date(stored, condition)) for condition in conditions
    ]
    assert results == [[(day("2024-02-29"),)], [(day("2024-01-31"),)], [(None,)]]
