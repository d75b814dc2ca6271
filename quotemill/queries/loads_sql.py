"""DuckDB SQL reference queries for ``loads``."""

from quotemill.queries.deliveries_sql import ANALYSIS_REPORT
from quotemill.queries.ingest_sql import (
    PROVIDER_RESPONSE_CTES,
    INSTRUMENT_PROFILE,
    MACRO_PANEL,
    NORMALIZE_BARS,
    NORMALIZE_INSTRUMENTS,
    OBSERVATIONS_FROM_JSON,
    PROVIDER_BARS,
    RESAMPLE_MONTH_END,
    USABLE_OBSERVATIONS,
    day,
    month_values_sql,
    macro_panel_sql,
)
from quotemill.queries.quality_sql import findings


def merged(table: str, batch_query: str, key: str) -> str:
    """Build SQL for the contents of ``table`` after upserting the rows of ``batch_query``."""
    return f"""
        SELECT * EXCLUDE (is_new)
        FROM (SELECT *, false AS is_new FROM {table}
              UNION ALL BY NAME SELECT *, true AS is_new FROM ({batch_query}))
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY is_new DESC) = 1"""


def new_bars_sql(batch_query: str) -> str:
    """Build SQL for the bars in ``batch_query`` dated after their code's high-water mark."""
    return f"""
        SELECT * FROM ({batch_query}) b
        WHERE NOT EXISTS (FROM (SELECT code, max(date) AS mark FROM stock_price GROUP BY code) s
                          WHERE s.code = b.code AND mark >= b.date)"""


def filled_months_sql(observations_query: str) -> str:
    """Build SQL for month-end values, forward-filled within each series' date range."""
    return f"""
        WITH kept AS ({observations_query})
        SELECT date, series_id, filled AS value
        FROM (SELECT *, coalesce(value, lag(value) OVER w, lag(value, 2) OVER w) AS filled
              FROM ({month_values_sql("kept")}) WINDOW w AS (PARTITION BY series_id ORDER BY date))
        WHERE filled IS NOT NULL"""


def _observations_since_sql(start_date_expr: str) -> str:
    return f"""
        SELECT * FROM ({USABLE_OBSERVATIONS}) o
        WHERE o.date >= coalesce(
            (SELECT {start_date_expr} FROM macro_data m WHERE m.series_id = o.series_id),
            DATE '2000-01-01')"""


NEW_MACRO_MONTHS = filled_months_sql(_observations_since_sql("max(m.date) + 1"))
REOPENED_MACRO_MONTHS = filled_months_sql(
    _observations_since_sql("date_trunc('month', max(m.date)) - INTERVAL 2 MONTH")
)
NEW_PROVIDER_BARS = new_bars_sql(PROVIDER_BARS)
ROWS_AFTER_HIGH_WATER = new_bars_sql(NORMALIZE_BARS)

INCREMENTAL_MACRO = f"SELECT * FROM macro_data UNION ALL ({NEW_MACRO_MONTHS})"
INCREMENTAL_MACRO_LOOKBACK = merged(
    "macro_data", REOPENED_MACRO_MONTHS, "series_id, date"
)
INCREMENTAL_BARS = f"SELECT * FROM stock_price UNION ALL {ROWS_AFTER_HIGH_WATER}"

UPSERT_MACRO = merged(
    "macro_data",
    f"SELECT date, series_id, value FROM ({RESAMPLE_MONTH_END})",
    "series_id, date",
)
UPSERT_BARS = merged("stock_price", NORMALIZE_BARS, "code, date")
UPSERT_INSTRUMENTS = merged("stock_info", NORMALIZE_INSTRUMENTS, "code")

BOOTSTRAP_WAREHOUSE = f"""
WITH loaded AS ({NORMALIZE_BARS})
SELECT 'macro_rows' AS metric, count(*) AS n FROM ({MACRO_PANEL})
UNION ALL SELECT 'stock_price_rows', count(*) FROM loaded
UNION ALL SELECT 'stock_info_rows', count(DISTINCT code) FROM watchlist
UNION ALL SELECT 'dq_' || check_name, count(*) FROM ({findings("loaded")}) GROUP BY check_name
"""

_RELOADED_MACRO = merged(
    "macro_data",
    f"SELECT date, series_id, value FROM ({MACRO_PANEL})",
    "series_id, date",
)
_OBSERVATIONS_AFTER_RELOAD = f"""
SELECT * FROM ({USABLE_OBSERVATIONS}) o
WHERE o.date > coalesce(
    (SELECT max(date) FROM reloaded_macro m WHERE m.series_id = o.series_id), DATE '1999-12-31')
"""

RELOAD_EXISTING_WAREHOUSE = f"""
WITH reloaded_bars AS ({UPSERT_BARS}), reloaded_macro AS ({_RELOADED_MACRO})
SELECT 'macro_data' AS table_name, count(*) AS rows_before,
       (SELECT count(*) FROM reloaded_macro)
       + (SELECT count(*) FROM ({filled_months_sql(_OBSERVATIONS_AFTER_RELOAD)})) AS rows_after
FROM macro_data
UNION ALL SELECT 'stock_price', count(*), (SELECT count(*) FROM reloaded_bars) FROM stock_price
UNION ALL SELECT 'stock_info', count(*), (SELECT count(*) FROM ({UPSERT_INSTRUMENTS}))
          FROM stock_info
UNION ALL SELECT 'update_log', count(*), count(*) + 4 FROM update_log
UNION ALL SELECT 'data_quality', 0, count(*) FROM ({findings("reloaded_bars")})
"""

TABLE_ROW_COUNTS = """
SELECT 'macro_data' AS table_name, count(*) AS n_rows, 3 AS n_columns, max(date) AS latest_date
FROM macro_data
UNION ALL SELECT 'stock_price', count(*), 8, max(date) FROM stock_price
UNION ALL SELECT 'stock_info', count(*), 5, max(list_date) FROM stock_info
UNION ALL SELECT 'update_log', count(*), 5, CAST(make_timestamp(epoch_us(max(run_time))) AS DATE)
          FROM update_log
UNION ALL SELECT 'data_quality', 0, 7, NULL
"""

HIGH_WATER_MARKS = """
SELECT 'stock_price' AS table_name, code AS item, max(date) AS latest_date,
       coalesce(max(date) + 1, DATE '2010-01-01') AS next_start
FROM stock_price FULL JOIN (SELECT DISTINCT code FROM watchlist) USING (code) GROUP BY code
UNION ALL
SELECT 'macro_data', series_id, max(date), coalesce(max(date) + 1, DATE '2000-01-01')
FROM macro_data
FULL JOIN (SELECT series_a AS series_id FROM series_pairs UNION SELECT series_b FROM series_pairs)
USING (series_id) GROUP BY series_id
"""

DAILY_REFRESH = f"""
SELECT 1 AS step, 'macro_data' AS table_name, count(*) AS inserted_rows,
       count(*) + (SELECT count(*) FROM macro_data) AS table_rows, 'incremental update' AS note
FROM ({NEW_MACRO_MONTHS})
UNION ALL
SELECT 2, 'stock_price', count(*), count(*) + (SELECT count(*) FROM stock_price),
       'incremental load via provider API'
FROM ({NEW_PROVIDER_BARS})
UNION ALL
SELECT 3, 'stock_info', count(DISTINCT code), (SELECT count(*) FROM ({UPSERT_INSTRUMENTS})),
       'refresh stock_info via provider API'
FROM watchlist
"""

DOWNLOAD_LOAD_ANALYZE = f"""
WITH stock_price AS ({PROVIDER_BARS}),
macro_data AS (SELECT date, series_id, value FROM ({MACRO_PANEL})),
stock_info AS (
    SELECT code, nullif(code_name, '') AS name, nullif(industry, '') AS industry,
           {day("ipo_date")} AS list_date
    FROM ({INSTRUMENT_PROFILE}))
SELECT * FROM ({ANALYSIS_REPORT})
UNION ALL SELECT 'macro_rows', count(*) FROM macro_data
UNION ALL SELECT 'stock_price_rows', count(*) FROM stock_price
UNION ALL SELECT 'stock_info_rows', count(*) FROM stock_info
UNION ALL SELECT 'dq_' || check_name, count(*) FROM ({findings("stock_price")}) GROUP BY check_name
"""

_REPAIRED_BARS = (
    f"FROM ({PROVIDER_BARS}) WHERE date BETWEEN '2024-12-02' AND '2024-12-31'"
)
_REPAIRED_MONTHS = macro_panel_sql(
    f"FROM ({OBSERVATIONS_FROM_JSON}) WHERE date BETWEEN '2020-01-01' AND '2024-10-31'"
)

RELOAD_DATE_RANGE = f"""
SELECT 'stock_price' AS table_name, code AS item, date, adj_close AS value
FROM ({merged("stock_price", _REPAIRED_BARS, "code, date")})
UNION ALL
SELECT 'macro_data', series_id, date, value
FROM ({merged("macro_data", _REPAIRED_MONTHS, "series_id, date")})
"""

LATEST_DATE = """
SELECT 'all_bars' AS probe, max(date) AS latest_date FROM stock_price
UNION ALL SELECT 'benchmark_before_2024', max(date) FROM stock_price
          WHERE code = 'sh.000300' AND year(date) < 2024
UNION ALL SELECT 'zero_close', max(date) FROM stock_price WHERE close = 0
UNION ALL SELECT 'policy_rate', max(date) FROM macro_data WHERE series_id = 'FEDFUNDS'
UNION ALL SELECT 'unknown_series', max(date) FROM macro_data WHERE series_id = 'NO_SUCH_SERIES'
UNION ALL SELECT 'newest_bank', max(list_date) FROM stock_info WHERE industry LIKE '%货币金融服务%'
"""

PROFILE_HISTORY = f"""
{PROVIDER_RESPONSE_CTES},
lookups AS (
    SELECT code, run_id, kind, records[1][list_position(field_names, 'code_name')] AS name,
           records[1][list_position(field_names, 'industry')] AS industry,
           {day("records[1][list_position(field_names, 'ipoDate')]")} AS list_date
    FROM answers SEMI JOIN watchlist USING (code)
    WHERE kind IN ('basic', 'industry') AND len(records) > 0),
states AS (
    SELECT code, name, industry, list_date, NULL AS from_run FROM stock_info
    UNION
    SELECT r.code, if(b.code IS NULL, s.name, b.name), if(i.code IS NULL, s.industry, i.industry),
           if(b.code IS NULL, s.list_date, b.list_date), r.run_id
    FROM lookups r
    LEFT JOIN stock_info s ON s.code = r.code
    ASOF LEFT JOIN (FROM lookups WHERE kind = 'basic') b ON b.code = r.code AND b.run_id <= r.run_id
    ASOF LEFT JOIN (FROM lookups WHERE kind = 'industry') i
    ON i.code = r.code AND i.run_id <= r.run_id),
changes AS (
    FROM states WINDOW w AS (PARTITION BY code ORDER BY from_run NULLS FIRST)
    QUALIFY lag((name, industry, list_date)) OVER w IS DISTINCT FROM (name, industry, list_date))
SELECT code, CAST(row_number() OVER w AS INTEGER) AS version, name, industry, list_date, from_run,
       lead(from_run) OVER w AS to_run
FROM changes WINDOW w AS (PARTITION BY code ORDER BY from_run NULLS FIRST)
"""
