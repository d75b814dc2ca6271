"""Tests for payloads, provider responses and raw records. Malformed inputs are synthetic."""

import pytest

from quotemill.errors import InputError
from quotemill.operators.audits import find_rejected_bar_records
from quotemill.operators.normalize import normalize_bars, normalize_instruments
from quotemill.sources import payloads
from quotemill.sources.provider import ProviderFeed
from tests.helpers import (
    assert_rows,
    day,
    make_df,
    parse_utc_timestamp,
    payload,
    make_raw_bar,
    response,
)

PAYLOAD_STATUS_CASES = [
    (None, "malformed", None, None),
    ('{"observations":[{"date":"2024-01-02"}]', "malformed", None, None),
    ('{"observations":[]}{}', "malformed", None, None),
    ('{"observations":[]},{}', "malformed", None, None),
    ('{"observations":[]}]}', "malformed", None, None),
    ('[{"observations":[]}]', "malformed", None, None),
    ("{}", "no_observations", None, None),
    ('{"Observations":[]}', "no_observations", None, None),
    ('{"observations":{"date":"2024-01-02"}}', "no_observations", None, None),
    (' {"observations":[ ]}\n', "empty", 0, 0),
    ('{"observations":[{"date":"2024-01-02"},7]}', "bad_date", None, None),
    ('{"observations":[{"date":"2023-02-29","value":"1"}]}', "bad_date", None, None),
    (
        '{"observations":[{"date":"1999-01-02","value":1e2}],"more":{"a":[1]}}',
        "ok",
        1,
        0,
    ),
    (
        '{"observations":[{"date":"2024-01-02","value":NaN},{"date":"2024-01-02"}]}',
        "ok",
        2,
        2,
    ),
    ('{"observations":[{"date":"2024-01-02","value":{"a":1}}]}', "ok", 1, 1),
]


def test_payloads_are_classified_reported_and_quarantined_once(
    spark, warehouse, caplog
):
    rows = [
        (n, "S", parse_utc_timestamp("2025-01-06"), body)
        for n, (body, *_) in enumerate(PAYLOAD_STATUS_CASES)
    ]
    quarantine = warehouse.table(payloads.PAYLOAD_QUARANTINE)
    for _ in range(2):
        parsed_df = payloads.validate_payloads(
            make_df(spark, "macro_payloads", rows * 2), quarantine
        )

    expected = [
        (n, "S", *summary) for n, (_, *summary) in enumerate(PAYLOAD_STATUS_CASES)
    ]
    assert_rows(payloads.summarize_payloads(parsed_df), expected)
    rejected = [
        (body, status)
        for body, status, count, _ in PAYLOAD_STATUS_CASES
        if count is None
    ]
    assert_rows(quarantine.read().select("payload", "status"), rejected)
    assert "Skipped macro payloads" in caplog.text


def test_observations_are_numbered_before_date_filter(spark):
    values = {
        "1999-12-31": "1",
        "2000-01-01": ".",
        "2000-01-02": "3",
        "2000-01-03": "4",
    }
    parsed_df = payloads.parse_payloads(
        make_df(spark, "macro_payloads", [payload(1, "S", values)])
    )
    observations_df = payloads.observations(parsed_df, end=day("2000-01-02"))
    assert_rows(observations_df.select("entry_no", "value"), [(2, None), (3, 3.0)])
    with pytest.raises(InputError):
        payloads.require_observations(parsed_df, start=day("2001-01-01"))


def make_provider_feed(spark, responses: list[tuple]) -> ProviderFeed:
    watchlist_df = make_df(spark, "watchlist", [("A",), ("A",), ("B",), ("C",)])
    return ProviderFeed(
        make_df(spark, "provider_responses", responses), watchlist_df, benchmark="IDX"
    )


def test_download_log_counts_attempts_up_to_retry_limit(spark):
    responses = [
        response("IDX", []),
        response("A", None, error="9"),
        response("A", [["junk"], None], attempt=2),
        response("A", [], attempt=3),
        *(response("B", None, attempt=n, error="9") for n in (1, 2, 3)),
        response("B", [], attempt=4),
        response("C", None, error=None),
        response("C", [], run=2),
    ]
    expected = [
        (1, "A", "success", 2, 2, "success"),
        (1, "B", "failed", 3, 0, "9: busy"),
        (1, "C", "failed", 1, 0, "busy"),
    ]
    assert_rows(make_provider_feed(spark, responses * 2).download_log(), expected)


def test_bars_come_from_latest_usable_run(spark):
    responses = [response("IDX", [], run=1), response("IDX", [], run=2)]
    responses += [
        response("A", [["2024-01-02", "A", str(run)]], run=run) for run in (1, 2, 3)
    ]
    responses += [
        response("Z", [["2024-01-02", "Z", "1"]]),
        response("B", [["2024-01-03", "B"]]),
    ]
    bars_df = make_provider_feed(spark, responses).bars(end=day("2024-01-02"))
    assert_rows(bars_df, [("A", day("2024-01-02"), None, None, None, 2.0, None, 2.0)])


def test_profile_does_not_fall_back_to_older_lookups(spark):
    responses = [
        response("IDX", [], run=1),
        response("IDX", [], run=2),
        response("A", [["old name"]], run=1, kind="basic"),
        response("A", [], run=2, kind="basic"),
        response("A", [["Steel"], ["second record"]], run=1, kind="industry"),
    ]
    profiles_df = (
        make_provider_feed(spark, responses)
        .profiles()
        .select("code", "code_name", "industry")
    )
    assert_rows(
        profiles_df, [("A", None, "Steel"), ("B", None, None), ("C", None, None)]
    )


def test_download_without_benchmark_raises_input_error(spark):
    responses = [response("IDX", None, error="9"), response("IDX", [], attempt=4)]
    with pytest.raises(InputError):
        make_provider_feed(spark, [*responses, response("A", [])]).require_usable_run()


DIRTY_BARS = [
    make_raw_bar(2, "A", "20240102", None),
    make_raw_bar(1, "A", "2024-01-02", "10"),
    make_raw_bar(3, "A", "junk", "10"),
    make_raw_bar(4, None, "junk", "10"),
    make_raw_bar(5, "a ", "2024/1/2", "12.5d"),
    make_raw_bar(6, "B", "2024-01-02", " 11 "),
]


def test_normalize_bars_keeps_latest_record_including_nulls(spark):
    bars_df = normalize_bars(make_df(spark, "raw_bars", DIRTY_BARS)).select(
        "code", "close", "adj_close"
    )
    assert_rows(bars_df, [("A", None, None), ("a ", None, None), ("B", 11.0, 11.0)])


def test_dropped_or_invalid_records_have_rejection_reason(spark):
    rejected_df = find_rejected_bar_records(make_df(spark, "raw_bars", DIRTY_BARS))
    reasons = [
        ("superseded", 2),
        ("bad_date", None),
        ("no_code", None),
        ("bad_number", None),
    ]
    assert_rows(
        rejected_df, [(*row, *reason) for row, reason in zip(DIRTY_BARS[1:], reasons)]
    )


def test_hot_key_duplicates_reference_same_winner_seq(spark):
    duplicates = [
        make_raw_bar(seq, "HOT", "2024-01-02", "1") for seq in range(10, 3_000)
    ]
    rejected_df = find_rejected_bar_records(
        make_df(spark, "raw_bars", duplicates + DIRTY_BARS[:2])
    )
    expected = [(1, 2), *((seq, 2_999) for seq in range(10, 2_999))]
    assert_rows(rejected_df.select("seq", "winner_seq"), expected)


def test_normalize_instruments_keeps_first_profile_per_watchlist_code(spark):
    raw_profiles = [
        (2, "A", "second", "2001-01-01", "Steel", "5"),
        (1, "A", "first", "2000/1/1", None, "n/a"),
        (3, "Z", "unwatched", None, None, None),
    ]
    watchlist_df = make_df(spark, "watchlist", [("A",), ("B",), ("B",)])
    profiles_df = normalize_instruments(
        make_df(spark, "raw_profiles", raw_profiles), watchlist_df
    )
    assert_rows(
        profiles_df, [("A", "first", None, day("2000-01-01"), None), ("B", *[None] * 4)]
    )


def test_payload_body_cannot_escape_json_wrapper(spark):
    valid_body = '{"observations":[{"date":"2024-01-02","value":"1"}]}'
    # These suffixes are crafted to mimic the end of an enclosing JSON document.
    suffixes = ['],"x":[1', '],"x":[{}', "]}", ",{}]}", ',{}],"x":[{}', ",{}"]
    rows = [(n, "S", None, valid_body + suffix) for n, suffix in enumerate(suffixes)]
    statuses_df = payloads.parse_payloads(
        make_df(spark, "macro_payloads", rows)
    ).select("status")
    assert_rows(statuses_df, [("malformed",)] * len(suffixes))
