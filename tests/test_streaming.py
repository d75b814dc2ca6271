"""Tests for streams with varying micro-batch boundaries, late data and mid-batch failures."""

import os
from itertools import cycle, groupby

import pytest
from pyspark.errors import StreamingQueryException

from quotemill.defaults import BENCHMARK
from quotemill.operators.increments import new_bars, new_months
from quotemill.operators.normalize import keyed_records
from quotemill.queries.market_sql import MONTHLY_RETURN_MOMENTS
from quotemill.sources.inputs import read_landing_stream
from quotemill.sources.payloads import PAYLOAD_QUARANTINE, observations, parse_payloads
from quotemill.streaming import bars, gaps, macro, monitors, volatility
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    make_bar,
    day,
    make_df,
    read_update_log,
    parse_utc_timestamp,
    make_monthly_rows,
    payload,
    make_raw_bar,
    collect_sorted_rows,
    run_sql,
    stop_before_writing,
    write_table,
)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a function that lands rows and runs a streaming query to completion.

    With ``crash_at``, the query first fails before writing that table and is then restarted.
    """
    landing_dir = tmp_path / "landing"

    def land_and_run(
        start_query, table: str, rows: list, crash_at: str | None = None
    ) -> None:
        write_table(
            landing_dir, table, rows, file=str(len(list(landing_dir.glob("*"))))
        )
        stream_df = read_landing_stream(spark, str(landing_dir), table)
        if crash_at:
            warehouse.create_tables()
            with stop_before_writing(crash_at, OSError), pytest.raises(
                StreamingQueryException
            ):
                start_query(stream_df, warehouse).awaitTermination()
        start_query(stream_df, warehouse).awaitTermination()

    return land_and_run


def get_logged_row_counts(warehouse) -> list[int]:
    return [count for _, count, _ in read_update_log(warehouse)]


def group_by_landing_day(data_dir: str, table: str) -> list[list[tuple]]:
    rows = sorted(
        collect_sorted_rows(run_sql(data_dir, f"FROM {table}")), key=lambda row: row[2]
    )
    return [
        list(day_rows) for _, day_rows in groupby(rows, key=lambda row: row[2].date())
    ]


def test_multi_day_bar_batch_matches_sequential_daily_loads(
    spark, deliver, warehouse, awkward_dir
):
    daily_loads = group_by_landing_day(awkward_dir, "raw_bars")
    expected_rows = collect_sorted_rows(warehouse.adopt(awkward_dir).stock_price.read())
    expected_counts = get_logged_row_counts(warehouse)
    for load in daily_loads:
        records_df = keyed_records(make_df(spark, "raw_bars", load))
        new_rows = collect_sorted_rows(
            new_bars(records_df, make_df(spark, "stock_price", expected_rows))
        )
        expected_rows = expected_rows + new_rows
        expected_counts = [*expected_counts, len(new_rows)]

    deliver(
        bars.load_new_bars,
        "raw_bars",
        daily_loads[0] + daily_loads[1] + daily_loads[2],
        crash_at="update_log",
    )
    deliver(bars.load_new_bars, "raw_bars", daily_loads[3])
    assert_rows(warehouse.stock_price.read(), expected_rows)
    assert get_logged_row_counts(warehouse) == expected_counts


def test_multi_day_macro_batch_matches_sequential_daily_loads(
    spark, deliver, warehouse, awkward_dir
):
    daily_loads = group_by_landing_day(awkward_dir, "macro_payloads")
    expected_rows = collect_sorted_rows(warehouse.adopt(awkward_dir).macro_data.read())
    expected_counts = get_logged_row_counts(warehouse)
    for load in daily_loads:
        observations_df = observations(
            parse_payloads(make_df(spark, "macro_payloads", load)), start=None
        )
        new_rows = collect_sorted_rows(
            new_months(observations_df, make_df(spark, "macro_data", expected_rows))
        )
        expected_rows = expected_rows + new_rows
        expected_counts = [*expected_counts, len(new_rows)]

    deliver(
        macro.load_new_months,
        "macro_payloads",
        sum(daily_loads, []),
        crash_at="update_log",
    )
    assert_rows(warehouse.macro_data.read(), expected_rows)
    assert get_logged_row_counts(warehouse) == expected_counts


@pytest.fixture(params=["one batch", "a batch per file", "a stop in each file"])
def deliver_files(request, spark, deliver, warehouse, tmp_path):
    """Return a function that runs a daily load over files in one of three micro-batching modes."""

    def run(
        start_query, table: str, files: list[list], crash_tables: list[str]
    ) -> None:
        if request.param == "a stop in each file":
            for rows, crash_at in zip(files, cycle(crash_tables)):
                deliver(start_query, table, rows, crash_at)
            return
        for index, rows in enumerate(files):
            os.utime(
                write_table(tmp_path / "files", table, rows, str(index)), (index, index)
            )
        max_files_per_trigger = 1 if request.param == "a batch per file" else None
        stream_df = read_landing_stream(
            spark, str(tmp_path / "files"), table, max_files_per_trigger
        )
        start_query(stream_df, warehouse).awaitTermination()

    return run


def test_daily_bar_load_is_independent_of_batch_boundaries(
    spark, deliver_files, warehouse
):
    warehouse.stock_price.append(
        make_df(spark, "stock_price", [make_bar("A", "2024-01-02", 1.0)])
    )
    files = [
        [
            make_raw_bar(1, "A", "2024-01-05", "5"),
            make_raw_bar(9, "B", "2024-01-05", "9"),
        ],
        [
            *(make_raw_bar(n, "A", f"2024-01-0{n}", str(n)) for n in (2, 4)),
            make_raw_bar(6, "A", "2024-01-05", "6"),
            make_raw_bar(8, "B", "2024-01-05", "8"),
            make_raw_bar(10, "A", "2024-01-09", "10", landed="2025-01-07"),
        ],
        [
            make_raw_bar(10 + n, "A", f"2024-01-0{n}", "11", landed="2025-01-07")
            for n in (3, 8)
        ],
    ]
    crash_tables = ["stock_price", "open_bar_load", "update_log"]
    deliver_files(bars.load_new_bars, "raw_bars", files, crash_tables)
    expected_closes = [
        ("A", 1.0),
        ("A", 4.0),
        ("A", 6.0),
        ("A", 10.0),
        ("A", 11.0),
        ("B", 9.0),
    ]
    assert_rows(warehouse.stock_price.read().select("code", "close"), expected_closes)
    assert get_logged_row_counts(warehouse) == [3, 2]


def test_daily_macro_load_is_independent_of_batch_boundaries(deliver_files, warehouse):
    files = [
        [payload(1, "S", {"2024-02-05": "1", "2024-03-05": "."})],
        [payload(2, "S", {"2024-01-05": "7", "2024-02-05": "2"})],
        [payload(3, "S", {"2024-03-09": "8", "2024-04-05": "4"}, "2025-01-07")],
    ]
    crash_tables = ["macro_data", "open_macro_load", "update_log"]
    deliver_files(macro.load_new_months, "macro_payloads", files, crash_tables)
    assert_rows(
        warehouse.macro_data.read(), make_monthly_rows("S", [7.0, 2.0, 2.0, 4.0])
    )
    assert get_logged_row_counts(warehouse) == [3, 1]


def test_late_record_from_closed_day_is_added_to_open_load(deliver, warehouse):
    deliver(
        bars.load_new_bars,
        "raw_bars",
        [make_raw_bar(2, "A", "2024-01-03", "2", "2025-01-07")],
    )
    deliver(
        bars.load_new_bars,
        "raw_bars",
        [make_raw_bar(1, "A", "2024-01-02", "1", "2025-01-06")],
    )
    assert_rows(warehouse.stock_price.read().select("close"), [(1.0,), (2.0,)])
    assert get_logged_row_counts(warehouse) == [2]


def test_missing_day_is_reported_after_benchmark_and_surrounding_bars_arrive(
    deliver, warehouse
):
    def make_bars(code: str, *days: int) -> list[tuple]:
        return [make_bar(code, f"2024-01-{n:02d}", None) for n in days]

    def get_reported_missing_days() -> list[tuple]:
        rows = collect_sorted_rows(warehouse.table(gaps.LIVE_MISSING_DAYS).read())
        return [(code, *(date.day for date in dates)) for _, code, *dates in rows]

    start_query = gaps.watch_missing_days
    deliver(start_query, "stock_price", make_bars("A", 1, 20) + make_bars("B", 3))
    assert get_reported_missing_days() == []
    deliver(
        start_query, "stock_price", make_bars(BENCHMARK, 1, 2, 10), crash_at="open_gaps"
    )
    assert get_reported_missing_days() == [("A", 2, 1, 20), ("A", 10, 1, 20)]
    deliver(
        start_query, "stock_price", make_bars(BENCHMARK, 19, 25) + make_bars("B", 13)
    )
    assert get_reported_missing_days() == [
        ("A", 2, 1, 20),
        ("A", 10, 1, 20),
        ("A", 19, 1, 20),
        ("B", 10, 3, 13),
    ]
    assert warehouse.table(gaps.OPEN_GAPS).read().count() == 2


def test_load_without_new_values_does_not_advance_high_water_mark(deliver, warehouse):
    payloads = [
        payload(1, "S", {"2024-01-05": "1", "2024-02-05": "."}, "2025-01-06"),
        payload(2, "S", {"2024-02-05": "2", "2024-04-05": "."}, "2025-01-07"),
        payload(3, "S", {"2024-03-05": "3"}, "2025-01-08"),
        (4, "S", parse_utc_timestamp("2025-01-09"), None),
    ]
    deliver(macro.load_new_months, "macro_payloads", payloads)
    assert_rows(warehouse.macro_data.read(), make_monthly_rows("S", [1.0, 1.0, 3.0]))
    assert get_logged_row_counts(warehouse) == [2, 0, 1, 0]
    assert_rows(warehouse.table(PAYLOAD_QUARANTINE).read().select("payload_id"), [(4,)])


def test_late_bar_record_overwrites_only_with_higher_seq(spark, deliver, warehouse):
    existing_rows = [make_bar("A", f"202{n}-01-02", 1.0) for n in (2, 3, 4)]
    warehouse.stock_price.append(make_df(spark, "stock_price", existing_rows))
    first_batch = [
        make_raw_bar(5, "A", "2023-01-02", None),
        make_raw_bar(-9, "A", "2024-01-02", "2"),
    ]
    second_batch = [
        make_raw_bar(4, "A", "20230102", "3"),
        make_raw_bar(6, "A", "2024-01-02", "4"),
    ]
    deliver(bars.apply_corrections, "raw_bars", first_batch)
    deliver(bars.apply_corrections, "raw_bars", second_batch, crash_at="stock_price")
    deliver(bars.apply_corrections, "raw_bars", [make_raw_bar(7, "A", "junk", "5")])
    result_df = warehouse.stock_price.read(provenance=True).select(
        "close", "source_seq"
    )
    assert_rows(result_df, [(1.0, None), (None, 5), (4.0, 6)])


def test_stale_records_do_not_rewrite_files(deliver, warehouse):
    deliver(
        bars.apply_corrections, "raw_bars", [make_raw_bar(5, "A", "2024-01-02", "1")]
    )
    files_before = warehouse.stock_price.read().inputFiles()
    stale_records = [
        make_raw_bar(5, "A", "2024-01-02", "1"),
        make_raw_bar(4, "A", "2024-01-02", "2"),
    ]
    deliver(bars.apply_corrections, "raw_bars", stale_records)
    assert warehouse.stock_price.read().inputFiles() == files_before


def test_late_payload_applies_only_where_its_observation_takes_precedence(
    deliver, warehouse
):
    newer = payload(2, "S", {"2024-01-31": "1", "2024-02-10": "2", "2024-03-31": "."})
    older = payload(1, "S", {"2024-01-31": "9", "2024-02-20": "3", "2024-03-01": "4"})
    deliver(macro.apply_revisions, "macro_payloads", [newer])
    deliver(
        macro.apply_revisions, "macro_payloads", [older, newer], crash_at="macro_data"
    )
    assert_rows(warehouse.macro_data.read(), make_monthly_rows("S", [1.0, 3.0, 4.0]))


def test_quality_monitor_compares_across_batches_and_reports_findings_once(
    deliver, warehouse
):
    start_query = monitors.watch_bar_quality
    deliver(
        start_query,
        "stock_price",
        [make_bar("A", "2024-01-03", 10.0, 0.0), make_bar("A", "2024-01-02", 9.0)],
    )
    deliver(
        start_query,
        "stock_price",
        [make_bar("B", "2024-01-02", 1.0), make_bar("B", "2024-01-03", None)],
    )
    third_batch = [make_bar("A", "2024-01-04", 15.0), make_bar("B", "2024-01-04", 9.0)]
    deliver(start_query, "stock_price", third_batch, crash_at="last_closes")
    expected = [
        ("zero_volume", "A", day("2024-01-03"), 0.0),
        ("price_anomaly", "A", day("2024-01-04"), 0.5),
    ]
    assert_rows(warehouse.table(monitors.LIVE_FINDINGS).read(), expected)


def test_late_bar_updates_or_removes_next_month_volatility(deliver, warehouse):
    start_query = volatility.track_monthly_volatility
    endpoints = [("2023-11-30", 10.0), ("2024-03-01", 20.0)]
    deliver(
        start_query,
        "stock_price",
        [make_bar(code, *endpoint) for code in "AB" for endpoint in endpoints],
    )
    volatility_df = volatility.get_current_monthly_volatility(warehouse)
    assert_rows(volatility_df, [(code, "2024-03", 1, 1.0, 0.0) for code in "AB"])

    late_bars = [make_bar("A", "2023-12-15", 16.0), make_bar("B", "2023-12-15", None)]
    deliver(start_query, "stock_price", late_bars, crash_at="monthly_returns")
    volatility_df = volatility.get_current_monthly_volatility(warehouse)
    assert_rows(
        volatility_df, [("A", "2023-12", 1, 0.6, 0.0), ("A", "2024-03", 1, 0.25, 0.0)]
    )


def test_volatility_from_out_of_order_bars_matches_batch_result(
    deliver, warehouse, awkward_dir
):
    rows = collect_sorted_rows(run_sql(awkward_dir, "FROM stock_price"))
    for batch_index in (2, 0, 1):
        batch_rows = [
            row for row in rows if row[1].toordinal() // 45 % 3 == batch_index
        ]
        deliver(volatility.track_monthly_volatility, "stock_price", batch_rows)
    result_df = volatility.get_current_monthly_volatility(warehouse)
    assert_matches_sql(result_df, awkward_dir, MONTHLY_RETURN_MOMENTS)


def test_provider_health_includes_late_rows_and_deduplicates(deliver, warehouse):
    def make_response(attempt: int, time_of_day: str, error: str | None) -> tuple:
        return (
            1,
            "A",
            "bars",
            attempt,
            parse_utc_timestamp(f"2025-01-06 {time_of_day}"),
            error,
            None,
            [],
            [[], []],
        )

    start_query = monitors.watch_provider_health
    first_batch = [make_response(1, "10:00", None), make_response(3, "10:15", "0")]
    deliver(start_query, "provider_responses", first_batch)
    late_batch = [*first_batch * 12_500, make_response(2, "10:14:59", "0")]
    deliver(start_query, "provider_responses", late_batch, crash_at="provider_health")
    expected = [
        (parse_utc_timestamp("2025-01-06 10:00"), "bars", 2, 1, 1, 2, 0.5),
        (parse_utc_timestamp("2025-01-06 10:15"), "bars", 1, 0, 1, 2, 0.0),
    ]
    assert_rows(warehouse.table(monitors.PROVIDER_HEALTH).read(), expected)
