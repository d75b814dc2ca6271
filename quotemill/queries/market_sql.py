"""DuckDB SQL reference implementations of the ``market`` queries."""

DAILY_RETURN = """
SELECT code, date, lag(adj_close) OVER (PARTITION BY code ORDER BY date) AS prev_close,
       (adj_close - prev_close) / nullif(prev_close, 0) AS ret
FROM stock_price
"""

STOCK_RETURNS = f"""
SELECT code, date, ret, coalesce(nullif(industry, ''), 'unknown') AS industry
FROM ({DAILY_RETURN}) LEFT JOIN stock_info USING (code)
WHERE code <> 'sh.000300' AND ret IS NOT NULL
"""


def expected_days(bars: str) -> str:
    """Build SQL for all trading days from each stock's first to last bar in relation ``bars``."""
    return f"""
        SELECT spans.code, calendar.date
        FROM (SELECT code, min(date) AS since, max(date) AS until FROM {bars} GROUP BY code) spans
        JOIN {bars} calendar ON calendar.date >= since AND calendar.date <= until
        WHERE calendar.code = 'sh.000300' AND spans.code <> 'sh.000300'"""


ANNUAL_PRICE_VOLUME = """
SELECT code, strftime(date, '%Y') AS year, avg(adj_close) AS avg_close, sum(volume) AS total_volume
FROM stock_price GROUP BY ALL
"""

MONTHLY_BARS = """
SELECT code, month_end AS date,
       first(open ORDER BY day) FILTER (open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       last(close ORDER BY day) FILTER (close IS NOT NULL) AS close,
       sum(volume) AS volume,
       last(adj_close ORDER BY day) FILTER (adj_close IS NOT NULL) AS adj_close,
       count(*) AS n_bars
FROM (SELECT * RENAME (date AS day), last_day(date) AS month_end FROM stock_price)
GROUP BY code, month_end
"""

CALENDAR_ALIGNED_PRICES = f"""
SELECT code, date, carried AS adj_close,
       CASE WHEN carried IS NULL THEN 'missing' WHEN own IS NULL THEN 'filled' ELSE 'observed'
       END AS status
FROM (SELECT code, date, adj_close AS own,
             coalesce(adj_close, lag(adj_close) OVER w, lag(adj_close, 2) OVER w) AS carried
      FROM ({expected_days("stock_price")}) LEFT JOIN stock_price USING (code, date)
      WINDOW w AS (PARTITION BY code ORDER BY date))
"""

BARS_WITH_MACRO_ASOF = """
WITH known AS (SELECT * FROM macro_data WHERE value IS NOT NULL)
SELECT p.code, p.date, p.adj_close, rate.value AS fedfunds, fx.value AS dexchus, fx.date AS fx_date,
       p.adj_close / nullif(fx.value, 0) AS usd_close
FROM stock_price p
ASOF LEFT JOIN (FROM known WHERE series_id = 'FEDFUNDS') rate ON p.date >= rate.date
ASOF LEFT JOIN (FROM known WHERE series_id = 'DEXCHUS') fx ON p.date >= fx.date
"""

ANNUAL_RETURN = """
SELECT code, year, (closes[-1] - closes[1]) / nullif(closes[1], 0) AS annual_return
FROM (SELECT code, strftime(date, '%Y') AS year, list(adj_close ORDER BY date) AS closes
      FROM stock_price GROUP BY ALL)
"""

MONTHLY_RETURN_MOMENTS = f"""
SELECT code, strftime(date, '%Y-%m') AS ym, count(*) AS n_returns, avg(ret) AS avg_daily_return,
       stddev_pop(ret) AS volatility
FROM ({STOCK_RETURNS}) GROUP BY ALL
"""

MONTHLY_RETURN_VOLATILITY = (
    f"SELECT * EXCLUDE (n_returns) FROM ({MONTHLY_RETURN_MOMENTS})"
)

ROLLING_RETURN_STATS = f"""
SELECT code, date, avg(adj_close) OVER w AS avg_close, avg(volume) OVER w AS avg_volume,
       count(ret) OVER w AS n_returns, avg(ret) OVER w AS avg_return,
       stddev_pop(ret) OVER w AS volatility
FROM stock_price JOIN ({DAILY_RETURN}) USING (code, date)
WINDOW w AS (PARTITION BY code ORDER BY date ROWS 19 PRECEDING)
"""

EWMA_VOLATILITY = f"""
SELECT code, date,
       sqrt(list_reduce(squares, lambda v, square: 0.94 * v + 0.06 * square)) AS ewma_volatility
FROM (SELECT code, date, list(ret * ret) OVER (PARTITION BY code ORDER BY date) AS squares
      FROM ({STOCK_RETURNS}))
"""

MAX_DRAWDOWN = """
WITH worst AS (
    SELECT * FROM (
        SELECT code, date, max(adj_close) OVER (PARTITION BY code ORDER BY date) AS peak,
               adj_close / peak - 1 AS depth
        FROM stock_price WHERE adj_close > 0)
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY depth, date) = 1)
SELECT code, min(depth) AS max_drawdown,
       max(p.date) FILTER (depth < 0 AND p.date < w.date AND adj_close = peak) AS peak_date,
       min(w.date) FILTER (depth < 0) AS trough_date,
       min(p.date) FILTER (depth < 0 AND p.date > w.date AND adj_close >= peak) AS recovery_date
FROM worst w JOIN stock_price p USING (code) GROUP BY code
"""

ANNUAL_EXCESS_RETURN = f"""
WITH years AS ({ANNUAL_RETURN})
SELECT own.code, name, own.year, own.annual_return, market.annual_return AS hs300_return,
       own.annual_return - market.annual_return AS excess_return
FROM years own
LEFT JOIN stock_info USING (code)
LEFT JOIN years market ON market.year = own.year AND market.code = 'sh.000300'
WHERE own.code <> 'sh.000300'
"""

TOP_EXCESS_RETURNS = f"""
WITH known AS (FROM ({ANNUAL_EXCESS_RETURN}) WHERE excess_return IS NOT NULL)
SELECT year, side, CAST(place AS INTEGER) AS place, code, name, excess_return
FROM (SELECT *, 'best' AS side,
             row_number() OVER (PARTITION BY year ORDER BY excess_return DESC, code) AS place
      FROM known
      UNION ALL
      SELECT *, 'worst', row_number() OVER (PARTITION BY year ORDER BY excess_return, code)
      FROM known)
WHERE place <= 10
"""

MARKET_MODEL_FIT = f"""
WITH ordinary AS (FROM ({DAILY_RETURN}) WHERE abs(ret) <= 0.2)
SELECT y.code, strftime(date, '%Y') AS year, count(*) AS n_days,
       regr_intercept(y.ret, x.ret) AS alpha, regr_slope(y.ret, x.ret) AS beta,
       CASE WHEN count(DISTINCT y.ret) > 1 THEN regr_r2(y.ret, x.ret) END AS r_squared
FROM ordinary y JOIN ordinary x USING (date)
WHERE x.code = 'sh.000300' AND y.code <> 'sh.000300'
GROUP BY y.code, year HAVING count(*) >= 20 AND count(DISTINCT x.ret) > 1
"""

SEASONED_IN_INDUSTRY = """
SELECT code, name, industry, list_date FROM stock_info
WHERE contains(industry, '货币金融服务') AND DATE '2025-01-10' - list_date >= 3650
"""

INDUSTRY_ANNUAL_PERFORMANCE = f"""
SELECT coalesce(nullif(industry, ''), 'unknown') AS industry, year, count(*) AS n_stocks,
       avg(excess_return) AS avg_excess, median(excess_return) AS median_excess,
       count(*) FILTER (excess_return > 0) AS n_beating
FROM ({ANNUAL_EXCESS_RETURN}) LEFT JOIN stock_info USING (code)
WHERE excess_return IS NOT NULL GROUP BY 1, 2
"""

INDUSTRY_INDEX = f"""
SELECT industry, date, count(*) AS n_stocks, count(*) FILTER (ret > 0) AS advancers,
       count(*) FILTER (ret < 0) AS decliners, avg(ret) AS avg_return,
       100 * exp(sum(ln(1 + avg(ret))) OVER (PARTITION BY industry ORDER BY date)) AS index_level
FROM ({STOCK_RETURNS}) WHERE abs(ret) <= 0.2 GROUP BY industry, date
"""

STOCK_RETURNS_BY_RATE_REGIME = f"""
WITH months AS (
    SELECT strftime(date, '%Y-%m') AS ym,
           CASE sign(value - lag(value) OVER (ORDER BY date))
               WHEN 1 THEN 'hike' WHEN -1 THEN 'cut' ELSE 'flat' END AS direction
    FROM macro_data WHERE series_id = 'FEDFUNDS')
SELECT industry, coalesce(direction, 'unknown') AS cycle_type, count(*) AS n_returns,
       avg(ret) AS avg_return, stddev_pop(ret) AS volatility
FROM ({STOCK_RETURNS}) LEFT JOIN months ON ym = strftime(date, '%Y-%m') GROUP BY ALL
"""

MOMENTUM_BACKTEST = """
WITH prices AS (
    SELECT code, date_trunc('month', date) AS m, arg_max(adj_close, date) AS p
    FROM stock_price WHERE adj_close > 0 GROUP BY ALL),
market AS (
    SELECT a.m, a.p / b.p - 1 AS market_return
    FROM prices a JOIN prices b ON a.code = b.code AND a.m = b.m + INTERVAL 1 MONTH
    WHERE a.code = 'sh.000300'),
members AS (
    SELECT market.*, a.code, coalesce(c.p / a.p - 1, 0) AS ret,
           CAST(ceil(5 * row_number() OVER (PARTITION BY market.m ORDER BY a.p / b.p, a.code)
                     / count(*) OVER (PARTITION BY market.m)) AS INTEGER) AS portfolio
    FROM market
    JOIN prices a ON a.m = market.m - INTERVAL 1 MONTH AND a.code <> 'sh.000300'
    JOIN prices b ON b.m = market.m - INTERVAL 7 MONTH AND b.code = a.code
    LEFT JOIN prices c ON c.m = market.m AND c.code = a.code)
SELECT strftime(now.m, '%Y-%m') AS ym, now.portfolio, count(*) AS n_stocks,
       count(*) - count(earlier.code) AS n_entered, avg(now.ret) AS portfolio_return,
       avg(now.ret) - max(now.market_return) AS excess_return,
       product(1 + avg(now.ret)) OVER (PARTITION BY now.portfolio ORDER BY now.m) AS wealth
FROM members now
LEFT JOIN members earlier
ON earlier.code = now.code AND earlier.portfolio = now.portfolio
   AND earlier.m = now.m - INTERVAL 1 MONTH
GROUP BY now.m, now.portfolio
"""
