"""Test helpers for building small DataFrames and comparing results."""

import json
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from itertools import accumulate
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.schemas import SCHEMAS_BY_NAME
from quotemill.storage.versions import VersionLog
from quotemill.storage.warehouse import Warehouse

# Disable automatic broadcast joins so small test tables get the same query plans as large tables.
NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

day = date.fromisoformat


def get_sample_dir(size: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], size)


def month_end(year: int, month: int) -> date:
    """Return the last day of a month. A ``month`` above 12 rolls over into later years."""
    return date(year + month // 12, month % 12 + 1, 1) - timedelta(days=1)


def parse_utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_bar(
    code: str, trade_date: str | date, close: float | None, volume: float | None = 100.0
) -> tuple:
    """Build a ``stock_price`` row with all prices derived from ``close``."""
    high, low = (None, None) if close is None else (close * 1.01, close * 0.99)
    return (
        code,
        day(trade_date) if isinstance(trade_date, str) else trade_date,
        close,
        high,
        low,
        close,
        volume,
        close,
    )


def make_bars_from_returns(
    code: str, returns: Iterable[float], start: date = date(2024, 1, 1)
) -> list[tuple]:
    """Build daily bars with the given returns, starting from a price of 100."""
    closes = accumulate(returns, lambda close, ret: close * (1 + ret), initial=100.0)
    return [
        make_bar(code, start + timedelta(days=n), float(close))
        for n, close in enumerate(closes)
    ]


def make_raw_bar(
    seq: int, code: str | None, trade_date: str, close: str | None, landed="2025-01-06"
) -> tuple:
    return (
        seq,
        1,
        parse_utc_timestamp(landed),
        "stock",
        trade_date,
        code,
        "1",
        "2",
        "1",
        close,
        "100",
    )


def profile(code: str, industry: str | None = None) -> tuple:
    return (code, f"{code} Ltd", industry, None, None)


def payload(
    payload_id: int, series: str, values: dict[str, str], landed="2025-01-06"
) -> tuple:
    observations = [
        {"date": obs_date, "value": value} for obs_date, value in values.items()
    ]
    return (
        payload_id,
        series,
        parse_utc_timestamp(landed),
        json.dumps({"observations": observations}),
    )


def response(
    code: str, records: list | None, run=1, attempt=1, error="0", kind="bars"
) -> tuple:
    """Build the response row for one request attempt.

    Each record is ``[date, code, close]`` for bars, or ``[value]`` for a lookup.
    """
    fields = {
        "bars": ["date", "code", "close"],
        "basic": ["code_name"],
        "industry": ["industry"],
    }
    return (
        run,
        code,
        kind,
        attempt,
        parse_utc_timestamp("2025-01-06"),
        error,
        "busy",
        fields[kind],
        records,
    )


def make_monthly_rows(
    series: str, values: Iterable[float | None], year: int = 2024
) -> list[tuple]:
    """Build ``macro_data`` rows for consecutive months, starting in January."""
    return [
        (month_end(year, month), series, value)
        for month, value in enumerate(values, start=1)
    ]


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


class SimulatedCrash(BaseException):
    """Simulates a killed process. Extends ``BaseException`` to bypass a job's error handling."""


@contextmanager
def stop_before_writing(
    table: str, error: type[BaseException] = SimulatedCrash
) -> Iterator[None]:
    """Raise ``error`` after the table's files are written but before the version is published."""
    original_publish = VersionLog.publish

    def publish_or_raise(version_log: VersionLog, *args) -> None:
        if version_log.root.endswith(f"/{table}"):
            raise error
        original_publish(version_log, *args)

    with patch.object(VersionLog, "publish", publish_or_raise):
        yield


def read_update_log(warehouse: Warehouse) -> list[tuple]:
    """Return the table, row count and note of each update log entry, ordered by ID."""
    return [row[2:] for row in collect_sorted_rows(warehouse.update_log.read())]


def make_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame. ``schema`` is either a known table name or a DDL string."""
    struct = SCHEMAS_BY_NAME.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(struct, rows), struct)


def write_table(
    data_dir: Path, name: str, rows: Iterable[Sequence], file: str | None = None
) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    path = data_dir / f"{file or name}.parquet"
    pq.write_table(make_arrow_table(SCHEMAS_BY_NAME[name], rows), path)
    return str(path)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS_BY_NAME:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(str(path)).create_view(name)
        return pa.table(connection.sql(sql))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    actual_rows = collect_sorted_rows(result)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        is_match = all(
            _is_close(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert is_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert result.columns == expected.column_names, (
        result.columns,
        expected.column_names,
    )
    assert_rows(result, collect_sorted_rows(expected))


def _sort_key(row: tuple) -> tuple:
    """Return a null-safe sort key that compares floats last, so rounding error cannot reorder rows."""
    exact_key = tuple(
        () if value is None or isinstance(value, float) else (value,) for value in row
    )
    return exact_key, tuple(
        (value,) if isinstance(value, float) else () for value in row
    )


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-10)
    return a == b
