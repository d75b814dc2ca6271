"""Brute-force DuckDB reference implementations of the ``models`` queries expressible in SQL."""

from quotemill.queries.macro_sql import MACRO_YEAR_OVER_YEAR
from quotemill.queries.market_sql import DAILY_RETURN

PAIR_CORRELATIONS = f"""
WITH ordinary AS (
    SELECT code, date, ret, industry FROM ({DAILY_RETURN}) JOIN stock_info USING (code)
    WHERE code <> 'sh.000300' AND abs(ret) <= 0.2 AND industry <> '')
SELECT a.code, b.code AS peer, corr(a.ret, b.ret) AS correlation, count(*) AS n_days
FROM ordinary a JOIN ordinary b USING (industry, date)
WHERE a.code <> b.code
GROUP BY a.code, b.code
HAVING count(*) >= 60 AND min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret)
"""

RETURN_CORRELATION_PEERS = f"""
SELECT code,
       row_number() OVER (PARTITION BY code ORDER BY correlation DESC, peer)::INTEGER AS place,
       peer, correlation, n_days
FROM ({PAIR_CORRELATIONS}) QUALIFY place <= 5
"""

COMOVEMENT_GROUPS = f"""
WITH RECURSIVE links AS MATERIALIZED (FROM ({PAIR_CORRELATIONS}) WHERE correlation >= 0.7),
reach(code, other) AS (
    SELECT code, code FROM stock_price WHERE code <> 'sh.000300'
    UNION
    SELECT reach.code, peer FROM reach JOIN links ON links.code = other)
SELECT code, min(other) AS group_code, count(*) AS group_size FROM reach GROUP BY code
"""

CLIPPED_RETURN_BANDS = f"""
WITH RECURSIVE passes(code, n_returns, kept, n_rounds) AS (
    SELECT code, count(*), list(ret), 0 FROM ({DAILY_RETURN})
    WHERE code <> 'sh.000300' AND ret IS NOT NULL GROUP BY code
    UNION ALL
    SELECT code, n_returns, list_filter(kept, lambda r: abs(r - center) <= 3.5 * spread) AS inside,
           n_rounds + 1
    FROM (SELECT *, list_avg(kept) AS center, list_stddev_pop(kept) AS spread FROM passes)
    WHERE len(inside) < len(kept) AND list_min(kept) < list_max(kept))
SELECT code, n_returns, n_returns - len(kept) AS n_outliers, n_rounds, list_avg(kept) AS center,
       list_stddev_pop(kept) AS spread
FROM passes QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY code)
"""

MACRO_NEXT_MONTH_FORECAST = f"""
WITH changes AS (FROM ({MACRO_YEAR_OVER_YEAR}) WHERE value IS NOT NULL),
cases AS (
    SELECT now.series_id, earlier.diff_1m AS x, now.diff_1m AS y
    FROM changes now JOIN changes earlier
      ON earlier.series_id = now.series_id AND earlier.date = last_day(now.date - INTERVAL 1 MONTH)
    WHERE x IS NOT NULL AND y IS NOT NULL),
lines AS (
    SELECT series_id, count(*) AS n_pairs,
           CASE WHEN stddev_pop(x) < 1e-9 THEN avg(y) ELSE regr_intercept(y, x) END AS intercept,
           CASE WHEN stddev_pop(x) < 1e-9 THEN 0 ELSE regr_slope(y, x) END AS slope
    FROM cases GROUP BY series_id HAVING count(*) >= 12)
SELECT lines.*, last_day(date + 1) AS forecast_date, value + intercept + slope * diff_1m AS forecast
FROM lines
JOIN (FROM changes QUALIFY date = max(date) OVER (PARTITION BY series_id)) USING (series_id)
WHERE diff_1m IS NOT NULL
"""
