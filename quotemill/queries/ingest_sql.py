"""DuckDB SQL reference queries for ``ingest``. Each query can be used as a subquery of another."""

from quotemill.schemas import BAR_FIELDS, QUOTE_COLUMNS


def number(expr: str) -> str:
    return f"""
        CASE WHEN regexp_full_match(
                      {expr}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
              AND isfinite(TRY_CAST({expr} AS DOUBLE))
             THEN TRY_CAST({expr} AS DOUBLE) END"""


def day(expr: str) -> str:
    return f"""
        CAST(CASE WHEN trim({expr}, ' ') LIKE '0000%' THEN NULL
                  WHEN regexp_full_match({expr}, ' *[0-9]{{4}}-[0-9][0-9]?-[0-9][0-9]? *')
                  THEN try_strptime(trim({expr}), '%Y-%m-%d')
                  WHEN regexp_full_match({expr}, ' *[0-9]{{4}}/[0-9][0-9]?/[0-9][0-9]? *')
                  THEN try_strptime(trim({expr}), '%Y/%m/%d')
                  WHEN regexp_full_match({expr}, ' *[0-9]{{8}} *')
                  THEN try_strptime(trim({expr}), '%Y%m%d') END AS DATE)"""


def month_values_sql(relation: str) -> str:
    """Build SQL that resamples each series in ``relation`` to month end over its date range."""
    return f"""
        SELECT series_id, date, value, observed_on
        FROM (SELECT series_id,
                     last_day(unnest(generate_series(
                         date_trunc('month', min(date)), max(date), INTERVAL 1 MONTH))) AS date
              FROM {relation} GROUP BY series_id)
        LEFT JOIN (SELECT series_id, last_day(o.date) AS date, value, o.date AS observed_on
                   FROM {relation} o WHERE value IS NOT NULL
                   QUALIFY row_number() OVER (
                       PARTITION BY series_id, last_day(o.date)
                       ORDER BY o.date DESC, payload_id DESC, entry_no DESC) = 1)
        USING (series_id, date)"""


TYPED_QUOTES = ", ".join(f"{number(name)} AS {name}" for name in QUOTE_COLUMNS)

TYPED_BAR_RECORDS = f"""
SELECT * FROM (SELECT seq, landed_at, code, {day("date")} AS date, {TYPED_QUOTES} FROM raw_bars)
WHERE code <> '' AND date IS NOT NULL
"""

NORMALIZE_BARS = f"""
SELECT code, date, open, high, low, close, volume, close AS adj_close
FROM ({TYPED_BAR_RECORDS})
QUALIFY row_number() OVER (PARTITION BY code, date ORDER BY seq DESC) = 1
"""

NORMALIZE_INSTRUMENTS = f"""
SELECT code, code_name AS name, industry, {day("ipo_date")} AS list_date,
       {number("latest_total_market_value")} AS market_cap
FROM watchlist LEFT JOIN raw_profiles USING (code)
QUALIFY row_number() OVER (PARTITION BY code ORDER BY seq) = 1
"""

_PAYLOAD_ENTRIES = f"""
WITH bodies AS (
    SELECT DISTINCT payload_id, series_id, fetched_at,
           CASE WHEN json_valid(payload) THEN payload END AS body
    FROM macro_payloads),
lists AS (
    SELECT * EXCLUDE (body), json_type(body) AS body_type,
           json_type(body, '$.observations') AS list_type,
           json_extract(body, '$.observations[*]') AS list
    FROM bodies),
cells AS (
    SELECT payload_id, series_id, fetched_at, generate_subscripts(list, 1) AS entry_no,
           unnest(list) ->> 'date' AS date_text, unnest(list) ->> 'value' AS value_text
    FROM lists),
entries AS (
    SELECT payload_id, CAST(entry_no AS INTEGER) AS entry_no, series_id, fetched_at,
           CASE WHEN date_text SIMILAR TO '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'
                THEN {day("date_text")} END AS date,
           {number("value_text")} AS value
    FROM cells)
"""

USABLE_OBSERVATIONS = f"""
{_PAYLOAD_ENTRIES}
SELECT * FROM entries WHERE payload_id NOT IN (SELECT payload_id FROM entries WHERE date IS NULL)
"""

OBSERVATIONS_FROM_JSON = f"""
SELECT payload_id, entry_no, series_id, date, value
FROM ({USABLE_OBSERVATIONS}) WHERE date >= DATE '2000-01-01'
"""

MACRO_PAYLOAD_VALIDATION = f"""
{_PAYLOAD_ENTRIES}
SELECT payload_id, series_id,
       CASE WHEN body_type IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN list_type IS DISTINCT FROM 'ARRAY' THEN 'no_observations'
            WHEN n IS NULL THEN 'empty'
            WHEN dated < n THEN 'bad_date'
            ELSE 'ok' END AS status,
       CASE WHEN status IN ('ok', 'empty') THEN coalesce(n, 0) END AS n_observations,
       CASE WHEN status IN ('ok', 'empty') THEN coalesce(n - valued, 0) END AS n_missing
FROM lists
LEFT JOIN (SELECT payload_id, count(*) AS n, count(date) AS dated, count(value) AS valued
           FROM entries GROUP BY payload_id) USING (payload_id)
"""

RESAMPLE_MONTH_END = (
    f"WITH observed AS ({OBSERVATIONS_FROM_JSON}) {month_values_sql('observed')}"
)


def macro_panel_sql(observations_query: str) -> str:
    """Build SQL for the forward-filled monthly panel of the rows in ``observations_query``."""
    return f"""
        WITH months AS (WITH observed AS ({observations_query}) {month_values_sql("observed")}),
        panel AS (
            SELECT date, series_id, m.value IS NULL AS filled,
                   coalesce(m.value, lag(m.value) OVER w, lag(m.value, 2) OVER w) AS value
            FROM (SELECT series_id, unnest((SELECT list(DISTINCT date) FROM months)) AS date
                  FROM (SELECT DISTINCT series_id FROM months))
            LEFT JOIN months m USING (series_id, date)
            WINDOW w AS (PARTITION BY series_id ORDER BY date))
        SELECT date, series_id, value, filled FROM panel WHERE value IS NOT NULL"""


MACRO_PANEL = macro_panel_sql(OBSERVATIONS_FROM_JSON)

PROVIDER_RESPONSE_CTES = """
WITH attempts AS (
    SELECT DISTINCT * FROM provider_responses
    WHERE attempt <= 3 AND run_id IN (
        SELECT run_id FROM provider_responses
        WHERE code = 'sh.000300' AND kind = 'bars' AND error_code = '0' AND attempt <= 3)),
answers AS (
    SELECT * FROM attempts WHERE error_code = '0'
    QUALIFY row_number() OVER (PARTITION BY run_id, code, kind ORDER BY attempt) = 1)
"""

_BAR_CELLS = ", ".join(
    f"cells[list_position(field_names, '{field}')] AS {field}" for field in BAR_FIELDS
)

BARS_FROM_RESULTSETS = f"""
{PROVIDER_RESPONSE_CTES},
listed AS (
    SELECT run_id, code AS request_code, field_names, unnest(records) AS cells,
           CAST(generate_subscripts(records, 1) AS INTEGER) AS record_no
    FROM answers
    WHERE kind = 'bars' AND (code = 'sh.000300' OR code IN (SELECT code FROM watchlist))),
named AS (SELECT run_id, request_code, record_no, {_BAR_CELLS} FROM listed)
SELECT * FROM (
    SELECT run_id, request_code, record_no, {day("date")} AS date, code, {TYPED_QUOTES} FROM named)
WHERE code <> '' AND date BETWEEN DATE '2010-01-01' AND DATE '2025-01-10'
"""

PROVIDER_BARS = f"""
SELECT code, date, open, high, low, close, volume, close AS adj_close FROM ({BARS_FROM_RESULTSETS})
QUALIFY row_number() OVER (
    PARTITION BY code, date ORDER BY run_id DESC, request_code DESC, record_no DESC) = 1
"""

INGEST_LOG = f"""
{PROVIDER_RESPONSE_CTES},
outcomes AS (
    SELECT run_id, code, kind, 'success' AS status, attempt AS attempts,
           coalesce(len(records), 0) AS n_rows, 'success' AS message
    FROM answers
    UNION ALL
    SELECT run_id, code, kind, 'failed', attempt, 0,
           coalesce(error_code || ': ', '') || coalesce(error_msg, '')
    FROM attempts ANTI JOIN answers USING (run_id, code, kind)
    QUALIFY row_number() OVER (PARTITION BY run_id, code, kind ORDER BY attempt DESC) = 1)
SELECT * EXCLUDE (kind) FROM outcomes
WHERE kind = 'bars' AND code <> 'sh.000300' AND code IN (SELECT code FROM watchlist)
"""

INSTRUMENT_PROFILE = f"""
{PROVIDER_RESPONSE_CTES},
latest AS (
    SELECT code, kind, field_names, records[1] AS cells FROM answers
    QUALIFY row_number() OVER (PARTITION BY code, kind ORDER BY run_id DESC) = 1)
SELECT DISTINCT w.code,
       b.cells[list_position(b.field_names, 'code_name')] AS code_name,
       b.cells[list_position(b.field_names, 'ipoDate')] AS ipo_date,
       i.cells[list_position(i.field_names, 'industry')] AS industry,
       CAST(NULL AS VARCHAR) AS latest_total_market_value
FROM watchlist w
LEFT JOIN latest b ON b.code = w.code AND b.kind = 'basic'
LEFT JOIN latest i ON i.code = w.code AND i.kind = 'industry'
"""
