"""Tests that the incremental quality check matches a full check after each kind of write."""

import pytest

from quotemill.defaults import BENCHMARK
from quotemill.operators.quality import findings
from quotemill.plans import rechecks
from quotemill.plans.rechecks import update_quality
from tests.helpers import (
    SimulatedCrash,
    assert_rows,
    make_bar,
    make_df,
    collect_sorted_rows,
    stop_before_writing,
)


def make_january_bar(
    code: str, day: int, close: float = 10.0, volume: float = 1.0
) -> tuple:
    return make_bar(code, f"2024-01-{day:02d}", close, volume)


STORED_BARS = [
    *(make_january_bar(BENCHMARK, day) for day in (1, 2, 3, 4, 8, 9, 10)),
    *(
        make_january_bar("A", 3),
        make_january_bar("A", 8, 20.0),
        make_january_bar("A", 9, 20.0, 0.0),
    ),
    *(make_january_bar("B", 1, volume=0.0), make_january_bar("B", 10)),
]
WRITE_SCENARIOS = {
    "a new day": [[make_january_bar(BENCHMARK, 11), make_january_bar("A", 11, 5.0)]],
    "corrections": [[make_january_bar("A", 3, 19.0), make_january_bar("A", 9, 20.0)]],
    "an earlier start and a new stock": [
        [make_january_bar("A", 1, 1.0)],
        [make_january_bar("C", 2), make_january_bar("C", 9, 1.0)],
    ],
    "a filled gap": [[make_january_bar("B", 4, 50.0)]],
    "a trading day in the past": [
        [make_january_bar(BENCHMARK, 5), make_january_bar("A", 12)]
    ],
}


@pytest.fixture
def checked(spark, warehouse):
    warehouse.stock_price.append(make_df(spark, "stock_price", STORED_BARS))
    update_quality(warehouse)
    return warehouse


def get_finding_stamps(warehouse) -> dict:
    findings_df = warehouse.data_quality.read().select(
        "check_name", "code", "date", "id", "created_at"
    )
    return {row[:3]: row[3:] for row in collect_sorted_rows(findings_df)}


def assert_equals_full_check(warehouse, **settings) -> None:
    stored_df = warehouse.data_quality.read().drop("id", "created_at")
    assert_rows(
        stored_df,
        collect_sorted_rows(findings(warehouse.stock_price.read(), **settings)),
    )


@pytest.mark.parametrize("name", WRITE_SCENARIOS)
def test_incremental_update_matches_full_check_and_preserves_ids_and_timestamps(
    spark, checked, monkeypatch, name
):
    before = get_finding_stamps(checked)
    for rows in WRITE_SCENARIOS[name]:
        checked.stock_price.upsert(make_df(spark, "stock_price", rows))
    monkeypatch.delattr(rechecks, "refresh_quality")
    counts = update_quality(checked)

    assert_equals_full_check(checked)
    after = get_finding_stamps(checked)
    assert after.keys() != before.keys()
    assert all(after[key] == before[key] for key in after.keys() & before.keys())
    assert len({finding_id for finding_id, _ in after.values()}) == sum(counts.values())


def test_daily_load_rechecks_only_new_and_preceding_bars(spark, checked, monkeypatch):
    checked_rows = []

    def spy_findings(bars_df, *settings):
        checked_rows.extend(
            row for row in collect_sorted_rows(bars_df) if row[0] != BENCHMARK
        )
        return findings(bars_df, *settings)

    monkeypatch.setattr(rechecks, "findings", spy_findings)
    checked.stock_price.append(
        make_df(spark, "stock_price", WRITE_SCENARIOS["a new day"][0])
    )
    update_quality(checked)
    assert checked_rows == [
        make_january_bar("A", 9, 20.0, 0.0),
        make_january_bar("A", 11, 5.0),
    ]


def test_update_recovers_from_crash_and_skips_write_when_unchanged(spark, checked):
    checked.stock_price.upsert(
        make_df(spark, "stock_price", WRITE_SCENARIOS["corrections"][0])
    )
    with stop_before_writing("data_quality"), pytest.raises(SimulatedCrash):
        update_quality(checked)
    update_quality(checked)
    version = checked.data_quality.version()
    update_quality(checked)
    assert checked.data_quality.version() == version
    assert_equals_full_check(checked)


def test_changed_settings_trigger_full_check(checked):
    for threshold in (5.0, 0.2):
        update_quality(checked, threshold=threshold)
        assert_equals_full_check(checked, threshold=threshold)
