"""DuckDB SQL reference implementations of the ``macro`` queries."""

PAIRED_VALUES = """
SELECT pair_id, kind, a.date, a.value AS value_a, b.value AS value_b
FROM series_pairs
JOIN macro_data a ON a.series_id = series_a
JOIN macro_data b ON b.series_id = series_b AND b.date = a.date
"""

PAIR_SERIES = f"SELECT * EXCLUDE (kind) FROM ({PAIRED_VALUES})"

FORWARD_FILL_LIMITED = """
SELECT months.series_id, months.date, value
FROM (SELECT series_id,
             last_day(unnest(generate_series(
                 date_trunc('month', min(date)), max(date), INTERVAL 1 MONTH))) AS date
      FROM macro_data GROUP BY series_id) months
ASOF JOIN (FROM macro_data WHERE value IS NOT NULL) known
       ON months.series_id = known.series_id AND months.date >= known.date
WHERE date_diff('month', known.date, months.date) <= 2
"""

YIELD_SPREAD = """
SELECT date, long.value - short.value AS spread_10_2
FROM (SELECT DISTINCT date FROM macro_data)
LEFT JOIN (FROM macro_data WHERE series_id = 'DGS10') long USING (date)
LEFT JOIN (FROM macro_data WHERE series_id = 'DGS2') short USING (date)
"""

MACRO_YEAR_OVER_YEAR = """
SELECT now.series_id, now.date, now.value,
       now.value - m.value AS diff_1m, now.value / nullif(m.value, 0) - 1 AS pct_1m,
       now.value - y.value AS diff_12m, now.value / nullif(y.value, 0) - 1 AS pct_12m
FROM macro_data now
LEFT JOIN macro_data m
       ON m.series_id = now.series_id AND m.date = last_day(now.date - INTERVAL 1 MONTH)
LEFT JOIN macro_data y
       ON y.series_id = now.series_id AND y.date = last_day(now.date - INTERVAL 12 MONTH)
"""

CURVE_INVERSION_EPISODES = f"""
WITH spreads AS (
    SELECT pair_id, date, value_a - value_b AS spread FROM ({PAIRED_VALUES})
    WHERE kind = 'spread' AND spread IS NOT NULL),
inverted AS (
    SELECT *, lag(date) OVER (PARTITION BY pair_id ORDER BY date)
              IS DISTINCT FROM last_day(date - INTERVAL 1 MONTH) AS starts
    FROM spreads WHERE spread < 0),
episodes AS (
    SELECT pair_id, start_date, max(date) AS end_date, count(*) AS n_months,
           min(spread) AS min_spread, first(date ORDER BY spread, date) AS deepest_date
    FROM (SELECT *,
                 max(date) FILTER (starts) OVER (PARTITION BY pair_id ORDER BY date) AS start_date
          FROM inverted)
    GROUP BY ALL)
SELECT *, NOT EXISTS (FROM spreads s WHERE s.pair_id = e.pair_id AND s.date > e.end_date) AS ongoing
FROM episodes e
"""

RATE_CYCLE_DETAIL = f"""
WITH changes AS (
    SELECT pair_id, date, value_a AS rate, value_b AS fx,
           value_a - lag(value_a) OVER w AS rate_diff,
           value_b / nullif(lag(value_b) OVER w, 0) - 1 AS fx_change,
           CASE sign(rate_diff) WHEN 1 THEN 'hike' WHEN -1 THEN 'cut' ELSE 'flat' END AS cycle_type
    FROM ({PAIRED_VALUES}) WHERE kind = 'cycle'
    WINDOW w AS (PARTITION BY pair_id ORDER BY date)),
starts AS (
    SELECT pair_id, date FROM changes
    QUALIFY cycle_type IS DISTINCT FROM lag(cycle_type) OVER (PARTITION BY pair_id ORDER BY date))
SELECT c.*,
       (SELECT count(*) FROM starts s WHERE s.pair_id = c.pair_id AND s.date <= c.date) AS group_key
FROM changes c
"""

RATE_CYCLE_RUNS = f"""
SELECT pair_id, group_key, cycle_type, min(date) AS start_date, max(date) AS end_date,
       avg(fx_change) AS avg_fx_change, count(*) AS n_obs
FROM ({RATE_CYCLE_DETAIL}) WHERE cycle_type IN ('hike', 'cut') GROUP BY ALL
"""

RATE_CYCLE_SUMMARY = f"""
SELECT pair_id, cycle_type, count(*) AS n_runs, avg(avg_fx_change) AS avg_fx_change
FROM ({RATE_CYCLE_RUNS}) GROUP BY ALL
"""

RATE_RESPONSE_REGRESSION = f"""
WITH cases AS (
    SELECT pair_id, rate_diff AS x, fx_change AS y FROM ({RATE_CYCLE_DETAIL})
    WHERE x IS NOT NULL AND y IS NOT NULL),
lines AS (
    SELECT pair_id, count(*) AS n_obs, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM cases GROUP BY pair_id HAVING count(*) >= 12 AND stddev_pop(x) > 1e-9)
SELECT pair_id, n_obs, intercept, slope,
       sqrt(sum((y - intercept - slope * x) ** 2) / (n_obs - 2) / regr_sxx(y, x)) AS slope_error
FROM lines JOIN cases USING (pair_id) GROUP BY pair_id, n_obs, intercept, slope
"""

RATE_RESPONSE_LEAD_LAG = f"""
WITH changes AS ({MACRO_YEAR_OVER_YEAR}),
lags AS (
    SELECT *, CAST(unnest(range(13)) AS INTEGER) AS lag_months FROM series_pairs
    WHERE kind = 'cycle'),
cases AS (
    SELECT pair_id, lag_months, a.diff_1m AS x, b.pct_1m AS y
    FROM lags
    JOIN changes a ON a.series_id = series_a
    JOIN changes b ON b.series_id = series_b AND b.date = last_day(a.date + to_months(lag_months))
    WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT pair_id, lag_months, count(x) AS n_obs,
       CASE WHEN count(x) >= 12 AND stddev_pop(x) >= 1e-9 AND stddev_pop(y) >= 1e-9
            THEN corr(x, y) END AS correlation
FROM lags LEFT JOIN cases USING (pair_id, lag_months) GROUP BY ALL
"""
