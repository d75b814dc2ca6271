"""DuckDB SQL reference implementations of the ``quality`` queries."""

from quotemill.queries.ingest_sql import (
    NORMALIZE_BARS,
    PROVIDER_BARS,
    RESAMPLE_MONTH_END,
    day,
    number,
)
from quotemill.queries.market_sql import expected_days
from quotemill.schemas import QUOTE_COLUMNS


def findings(bars: str) -> str:
    """Build SQL that runs the three quality checks on the relation ``bars``."""
    return f"""
        SELECT 'price_anomaly' AS check_name, code, date,
               (adj_close - lag(adj_close) OVER w)
                   / nullif(lag(adj_close) OVER w, 0) AS issue_value,
               'Absolute daily return > 20% (excluding one-price bars)' AS detail
        FROM {bars} WHERE code <> 'sh.000300'
        WINDOW w AS (PARTITION BY code ORDER BY date)
        QUALIFY abs(issue_value) > 0.2 AND (open <> high OR high <> low OR low <> close)
        UNION ALL
        SELECT 'zero_volume', code, date, volume, 'Volume equals 0, likely suspension or data issue'
        FROM {bars} WHERE code <> 'sh.000300' AND (volume = 0 OR volume IS NULL)
        UNION ALL
        SELECT 'date_missing_against_hs300', code, date, NULL,
               'Missing trading day compared with HS300 calendar'
        FROM ({expected_days(bars)} EXCEPT SELECT code, date FROM {bars})"""


QUALITY_TABLE_REFRESH = findings("stock_price")

INCREMENTAL_QUALITY_REFRESH = f"""
WITH cached AS ({NORMALIZE_BARS}),
merged AS (FROM cached UNION ALL FROM stock_price ANTI JOIN cached USING (code, date))
{findings("merged")}
"""

FINDINGS_PER_CHECK = f"""
SELECT check_name, count(*) AS cnt FROM ({QUALITY_TABLE_REFRESH}) GROUP BY check_name
"""

PRICE_ANOMALIES = f"""
SELECT code, date, issue_value AS ret FROM ({QUALITY_TABLE_REFRESH})
WHERE check_name = 'price_anomaly'
"""

ZERO_VOLUME_DAYS = f"""
SELECT code, date, issue_value AS volume FROM ({QUALITY_TABLE_REFRESH})
WHERE check_name = 'zero_volume'
"""

BAR_CONSISTENCY_FINDINGS = """
SELECT code, date,
       concat_ws(',',
           CASE WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'price_not_positive' END,
           CASE WHEN high < low THEN 'high_below_low' END,
           CASE WHEN open < low OR open > high THEN 'open_outside_range' END,
           CASE WHEN close < low OR close > high THEN 'close_outside_range' END,
           CASE WHEN volume < 0 THEN 'negative_volume' END) AS problems
FROM stock_price WHERE problems <> ''
"""

EXPECTED_TRADING_DAYS = f"""
SELECT *, EXISTS (FROM stock_price p WHERE p.code = e.code AND p.date = e.date) AS has_bar
FROM ({expected_days("stock_price")}) e
"""

MISSING_TRADING_DAYS = (
    f"{expected_days('stock_price')} EXCEPT SELECT code, date FROM stock_price"
)

QUALITY_SCORECARD = f"""
SELECT code, name, n_bars,
       count(*) FILTER (check_name = 'price_anomaly') AS price_anomalies,
       count(*) FILTER (check_name = 'zero_volume') AS zero_volume_days,
       count(*) FILTER (check_name = 'date_missing_against_hs300') AS missing_days,
       count(check_name) / (n_bars + missing_days) AS finding_rate
FROM (SELECT code, count(*) AS n_bars FROM stock_price WHERE code <> 'sh.000300' GROUP BY code)
LEFT JOIN stock_info USING (code)
LEFT JOIN ({QUALITY_TABLE_REFRESH}) USING (code)
GROUP BY code, name, n_bars
"""

DATE_COVERAGE = """
WITH calendar AS (SELECT date FROM stock_price WHERE code = 'sh.000300'),
spans AS (
    SELECT code, strftime(date, '%Y') AS year, min(date) AS first_date, max(date) AS last_date,
           count(*) AS n_bars,
           count(*) FILTER (date NOT IN (FROM calendar)) AS off_calendar_bars
    FROM stock_price GROUP BY code, year)
SELECT s.code, year, first_date, last_date, n_bars, count(c.date) AS expected_days,
       count(c.date) - count(p.date) AS missing_days, off_calendar_bars
FROM spans s
LEFT JOIN calendar c ON c.date BETWEEN first_date AND last_date
LEFT JOIN stock_price p ON p.code = s.code AND p.date = c.date
GROUP BY ALL
"""

TRADING_HALTS = f"""
WITH days AS (
    SELECT e.code, e.date, p.date IS NULL AS is_missing, coalesce(volume, 0) = 0 AS is_idle,
           row_number() OVER (PARTITION BY e.code ORDER BY e.date) AS day_no
    FROM ({expected_days("stock_price")}) e
    LEFT JOIN stock_price p ON p.code = e.code AND p.date = e.date),
spells AS (
    SELECT code, min(date) AS start_date, max(date) AS end_date, count(*) AS n_days,
           count(*) FILTER (is_missing) AS missing_days
    FROM (SELECT *, day_no - row_number() OVER (PARTITION BY code ORDER BY date) AS spell
          FROM days WHERE is_idle)
    GROUP BY code, spell)
SELECT *, EXISTS (FROM stock_price p
                  WHERE p.code = s.code AND date > end_date AND volume <> 0) AS resumed
FROM spells s
"""

BACKFILL_MISSING_DAYS = f"""
SELECT code, count(*) AS missing_before, count(is_offered) AS repaired,
       missing_before - repaired AS missing_after
FROM ({MISSING_TRADING_DAYS})
LEFT JOIN (SELECT code, date, true AS is_offered FROM ({NORMALIZE_BARS})) USING (code, date)
GROUP BY code
"""

_HAS_INVALID_NUMBER = " OR ".join(
    f"(trim({q}, ' ') <> '' AND {number(q)} IS NULL)" for q in QUOTE_COLUMNS
)

RAW_BAR_REJECTS = f"""
SELECT seq, extract_id, reason, CASE WHEN reason = 'superseded' THEN last_seq END AS winner_seq
FROM (SELECT seq, extract_id, max(seq) OVER (PARTITION BY code, parsed) AS last_seq,
             CASE WHEN coalesce(code, '') = '' THEN 'no_code'
                  WHEN parsed IS NULL THEN 'bad_date'
                  WHEN seq <> last_seq THEN 'superseded'
                  WHEN {_HAS_INVALID_NUMBER} THEN 'bad_number' END AS reason
      FROM (SELECT *, {day("date")} AS parsed FROM raw_bars))
WHERE reason IS NOT NULL
"""

_MISMATCHED_QUOTE_NAMES = ", ".join(
    f"CASE WHEN i.{q} IS DISTINCT FROM s.{q} THEN '{q}' END" for q in QUOTE_COLUMNS
)

BAR_CORRECTIONS_AUDIT = f"""
SELECT i.code, i.date, CASE WHEN s.code IS NULL THEN 'backfill' ELSE 'correction' END AS kind,
       CASE WHEN s.code IS NOT NULL THEN concat_ws(',', {_MISMATCHED_QUOTE_NAMES}) END AS changed,
       s.close AS stored_close, i.close AS incoming_close
FROM ({NORMALIZE_BARS}) i LEFT JOIN stock_price s ON s.code = i.code AND s.date = i.date
WHERE (kind = 'backfill' OR changed <> '')
  AND i.date <= (SELECT max(date) FROM stock_price p WHERE p.code = i.code)
"""

PROVIDER_CACHE_RECONCILIATION = f"""
SELECT code, date, concat_ws(',', {_MISMATCHED_QUOTE_NAMES}) AS changed,
       i.close AS provider_close, s.close AS cached_close
FROM ({PROVIDER_BARS}) i JOIN ({NORMALIZE_BARS}) s USING (code, date)
WHERE changed <> ''
"""

MACRO_REVISION_AUDIT = f"""
SELECT series_id, date, stored.value AS stored_value, now.value AS current_value,
       now.value - stored.value AS revision
FROM macro_data stored JOIN ({RESAMPLE_MONTH_END}) now USING (series_id, date)
WHERE now.value IS NOT NULL AND stored.value IS DISTINCT FROM now.value
"""

UNIVERSE_RECONCILIATION = """
SELECT code, code IN (FROM watchlist) AS on_watchlist,
       code IN (SELECT code FROM stock_info) AS has_profile, latest_date IS NOT NULL AS has_bars,
       latest_date,
       CASE WHEN latest_date IS NOT NULL THEN
           (SELECT count(*) FROM stock_price p WHERE p.code = 'sh.000300' AND date > latest_date)
       END AS days_behind
FROM (FROM watchlist UNION SELECT code FROM stock_info UNION SELECT code FROM stock_price)
LEFT JOIN (SELECT code, max(date) AS latest_date FROM stock_price GROUP BY code) USING (code)
WHERE code <> 'sh.000300'
"""

UPDATE_LOG_AUDIT = """
SELECT CAST(make_timestamp(epoch_us(run_time)) AS DATE) AS run_date, table_name,
       count(*) FILTER (sort = 'load') AS n_loads,
       count(*) FILTER (sort = 'fallback') AS n_fallbacks,
       count(*) FILTER (sort = 'skip') AS n_skips,
       CAST(coalesce(sum(inserted_rows) FILTER (sort = 'load'), 0) AS BIGINT) AS loaded_rows
FROM (SELECT *, CASE WHEN note LIKE 'fallback:%' THEN 'fallback'
                     WHEN note LIKE 'skip%' THEN 'skip' ELSE 'load' END AS sort
      FROM update_log)
GROUP BY ALL
"""
