"""DuckDB SQL reference queries for ``deliveries``."""

from quotemill.defaults import DEFAULT_MACRO_SERIES
from quotemill.queries.ingest_sql import (
    BARS_FROM_RESULTSETS,
    INGEST_LOG,
    INSTRUMENT_PROFILE,
    RESAMPLE_MONTH_END,
)
from quotemill.queries.macro_sql import (
    RATE_CYCLE_DETAIL,
    RATE_CYCLE_SUMMARY,
    YIELD_SPREAD,
)
from quotemill.queries.market_sql import (
    ANNUAL_EXCESS_RETURN,
    ANNUAL_PRICE_VOLUME,
    MONTHLY_RETURN_VOLATILITY,
    SEASONED_IN_INDUSTRY,
)

_PIVOT_COLUMNS = ", ".join(
    f"max(value) FILTER (series_id = '{s}') AS {s.lower()}"
    for s in DEFAULT_MACRO_SERIES
)
_FORWARD_FILL_COLUMNS = ", ".join(
    f"coalesce({s}, lag({s}) OVER w, lag({s}, 2) OVER w)" for s in DEFAULT_MACRO_SERIES
)

MACRO_CACHE_BUILD = f"""
WITH wide AS (
    SELECT date, {_PIVOT_COLUMNS} FROM ({RESAMPLE_MONTH_END})
    WHERE series_id IN {DEFAULT_MACRO_SERIES} GROUP BY date)
SELECT 'raw' AS variant, * FROM wide
UNION ALL SELECT 'clean', date, {_FORWARD_FILL_COLUMNS} FROM wide WINDOW w AS (ORDER BY date)
"""

MARKET_CACHE_BUILD = f"""
WITH bar_records AS ({BARS_FROM_RESULTSETS})
SELECT 'index_bars' AS cache_name, count(*) AS n_rows, 7 AS n_columns,
       count(DISTINCT code) AS n_codes
FROM bar_records WHERE request_code = 'sh.000300'
UNION ALL SELECT 'stock_bars', count(*), 7, count(DISTINCT code)
          FROM bar_records WHERE request_code <> 'sh.000300'
UNION ALL SELECT 'profiles', count(*), 5, count(DISTINCT code) FROM ({INSTRUMENT_PROFILE})
UNION ALL SELECT 'download_log', count(*), 5, count(DISTINCT code) FROM ({INGEST_LOG})
"""

ANALYSIS_REPORT = f"""
WITH series_pairs(pair_id, kind, series_a, series_b) AS (
    VALUES (1, 'cycle', 'FEDFUNDS', 'DEXCHUS')),
summary AS ({RATE_CYCLE_SUMMARY})
SELECT 'query1_rows' AS metric, CAST(count(*) AS DOUBLE) AS value FROM ({YIELD_SPREAD})
UNION ALL SELECT 'query2_rows', count(*) FROM ({ANNUAL_PRICE_VOLUME})
UNION ALL SELECT 'query3_rows', count(*) FROM ({SEASONED_IN_INDUSTRY})
UNION ALL SELECT 'query4_rows', count(*) FROM ({MONTHLY_RETURN_VOLATILITY})
UNION ALL SELECT 'query5_rows', count(*) FROM ({ANNUAL_EXCESS_RETURN})
UNION ALL SELECT 'cycle_months', count(*) FROM ({RATE_CYCLE_DETAIL})
UNION ALL SELECT 'hike_avg_fx_change', max(avg_fx_change) FROM summary WHERE cycle_type = 'hike'
UNION ALL SELECT 'cut_avg_fx_change', max(avg_fx_change) FROM summary WHERE cycle_type = 'cut'
"""

SORTED_BARS_EXPORT = (
    "SELECT row_number() OVER (ORDER BY code, date) AS row_no, * FROM stock_price"
)

HEAD_TAIL_PREVIEW = f"""
WITH numbered AS ({SORTED_BARS_EXPORT})
SELECT 'head' AS part, * EXCLUDE (row_no) FROM numbered WHERE row_no <= 5
UNION ALL SELECT 'tail', * EXCLUDE (row_no) FROM numbered QUALIFY row_no > count(*) OVER () - 5
"""
