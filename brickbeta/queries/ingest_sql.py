"""Reference SQL for the raw data ingestion queries."""

from brickbeta.queries.shared_sql import (
    FEED_RECORDS_CTES,
    INDEX_FILES_CTES,
    PRICE_LINES_CTES,
    QUOTE_VALUE_COLUMNS,
    label,
    split_lines,
    trimmed,
    try_parse_date,
    try_parse_number,
    try_parse_volume,
)

_EXPECTED_COLUMNS = "['Date', 'Adj Close', 'Close', 'High', 'Low', 'Open', 'Volume']"
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_UNQUOTED_CELL = (
    """CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END"""
)

_EXPORTS_CTES = f"""
export_cells AS (
    SELECT [{trimmed("cell")} FOR cell IN regexp_extract_all(',' || line_text, ',((?:"[^"]*"|[^,"])*)', 1)] AS cells
    FROM combined_csv_lines
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) > 1
        AND {trimmed("line_text")} <> '' AND len(string_split(line_text, '"')) % 2 = 1
),
exports AS (
    SELECT nullif(f[1], '') AS ticker,
           {try_parse_date("f[2]")}
               + (CASE WHEN regexp_matches(f[2], '^.{{10}} {_TIME_PATTERN}') THEN f[2][12:19] ELSE '00:00:00' END)::TIME
               AS quoted_at,
           {try_parse_number("f[3]")} AS adj_close, {try_parse_number("f[4]")} AS close_price,
           {try_parse_number("f[5]")} AS high_price, {try_parse_number("f[6]")} AS low_price,
           {try_parse_number("f[7]")} AS open_price, {try_parse_volume("f[8]")} AS volume
    FROM (SELECT [{trimmed(_UNQUOTED_CELL)} FOR cell IN cells] AS f FROM export_cells)
)"""

CONSOLIDATE_PRICE_FILES = (
    f"WITH {PRICE_LINES_CTES} SELECT * EXCLUDE (file_name) FROM named_prices"
)

LOAD_PRICE_TABLE = f"WITH {_EXPORTS_CTES} SELECT * FROM exports"

PARSE_PRICE_LINES = f"WITH {PRICE_LINES_CTES} SELECT * FROM closes"

QUARANTINE_PRICE_LINES = f"""
WITH {PRICE_LINES_CTES}
SELECT file_name, line_no,
       CASE WHEN {trimmed("line_text")} = '' THEN 'blank'
            WHEN lower(f[1]) = 'date' THEN 'header'
            WHEN len(f) < 3 THEN 'too_few_fields'
            WHEN {try_parse_number("f[3]")} IS NULL THEN 'bad_price'
            WHEN {try_parse_date("f[1]")} IS NULL THEN 'bad_date' END AS reason,
       line_text
FROM lines WHERE reason IS NOT NULL"""

READ_HOUSING_FILES = f"""
WITH {INDEX_FILES_CTES} SELECT file_name, {label("month")} AS month, level AS index_value, n_lines FROM index_files"""

SPLIT_MIXED_FEED = f"WITH {FEED_RECORDS_CTES} SELECT * FROM records"

CHECK_FILE_HEADERS = f"""
WITH {PRICE_LINES_CTES},
files AS (
    SELECT file_name, names, count(*) FILTER (is_data) AS n_data_lines,
           [name FOR name IN {_EXPECTED_COLUMNS} IF NOT list_contains(names, name)] AS missing
    FROM lines GROUP BY file_name, names
)
SELECT file_name,
       CASE WHEN len(missing) > 0 THEN 'missing_columns'
            WHEN len(names) > 7 THEN 'extra_columns'
            WHEN names <> {_EXPECTED_COLUMNS} THEN 'reordered' ELSE 'standard' END AS status,
       coalesce(array_to_string(missing, ','), '') AS missing_names,
       len(names) - 7 + len(missing) AS n_extra,
       list_position(names, 'Close') AS close_position,
       n_data_lines
FROM files"""

SCAN_STANDARD_PRICE_FILES = f"""
WITH {PRICE_LINES_CTES}
SELECT replace(file_name, '.csv', '') AS ticker, trade_date, {QUOTE_VALUE_COLUMNS}
FROM named_prices WHERE file_name IN (SELECT file_name FROM lines WHERE names = {_EXPECTED_COLUMNS})"""

POOL_PRICE_DELIVERIES = f"""
WITH {PRICE_LINES_CTES}, {_EXPORTS_CTES}, {FEED_RECORDS_CTES}
SELECT * FROM (
    SELECT 'price_files' AS source, replace(file_name, '.csv', '') AS ticker, trade_date, {QUOTE_VALUE_COLUMNS}
    FROM named_prices
    UNION ALL SELECT 'exports', ticker, quoted_at::DATE, {QUOTE_VALUE_COLUMNS} FROM exports
    UNION ALL SELECT 'feed', ticker, record_date, NULL, amount, NULL, NULL, NULL, NULL FROM records
)
WHERE ticker IS NOT NULL AND trade_date IS NOT NULL"""

CHECK_DELIVERIES_AGAINST_TABLE = f"""
WITH delivered AS (
    SELECT source, ticker, trade_date, min(close_price) AS low, max(close_price) AS high
    FROM ({POOL_PRICE_DELIVERIES}) WHERE close_price IS NOT NULL GROUP BY ALL
),
stored AS (
    SELECT ticker, quoted_at::DATE AS trade_date, min(close_price) AS low, max(close_price) AS high
    FROM stock_prices WHERE isfinite(close_price) GROUP BY ALL
)
SELECT source, ticker, count(*) AS n_days, count(*) - count(s.low) AS n_new_days,
       count(*) FILTER (abs(d.low - s.low) > 1e-6 * abs(s.low) OR abs(d.high - s.high) > 1e-6 * abs(s.high))
           AS n_conflicting_days
FROM delivered d LEFT JOIN stored s USING (ticker, trade_date) GROUP BY source, ticker"""

INFER_FILE_SCHEMAS = f"""
WITH {PRICE_LINES_CTES},
cells AS (
    SELECT file_name, column_no::INT AS column_no, names[column_no] AS column_name,
           CASE WHEN is_data THEN nullif(f[column_no], '') END AS cell
    FROM (SELECT *, generate_subscripts(names, 1) AS column_no FROM lines WHERE ends_with(file_name, '.csv'))
),
counted AS (
    SELECT file_name, column_no, column_name, count(cell) AS n_values,
           count(try_cast(cell AS BIGINT)) FILTER (regexp_full_match(cell, '[+-]?[0-9]+')) AS n_integers,
           count({try_parse_number("cell")}) AS n_numbers,
           count({try_parse_date("cell")}) FILTER (length(cell) = 10) AS n_dates,
           count({try_parse_date("cell")})
               FILTER (regexp_full_match(cell, '.{{10}}( {_TIME_PATTERN}([+-][0-9]{{2}}:[0-9]{{2}})?)?')) AS n_times
    FROM cells GROUP BY ALL
)
SELECT file_name, column_no, column_name,
       CASE n_values WHEN 0 THEN 'string' WHEN n_integers THEN 'bigint' WHEN n_numbers THEN 'double'
            WHEN n_dates THEN 'date' WHEN n_times THEN 'timestamp' ELSE 'string' END AS inferred_type,
       n_values
FROM counted"""

SCAN_INFERRED_PRICES = f"""
WITH types AS (
    SELECT file_name, arg_min(inferred_type, column_no) FILTER (column_name = 'Date') AS date_type,
           arg_min(inferred_type, column_no) FILTER (column_name = 'Adj Close') AS price_type
    FROM ({INFER_FILE_SCHEMAS}) GROUP BY file_name
), {PRICE_LINES_CTES}
SELECT file_name AS stock_id, trade_date, adj_close AS price, date_type, price_type
FROM named_prices JOIN types USING (file_name) WHERE trade_date IS NOT NULL AND adj_close > 0"""

BUILD_DAILY_PRICE_MASTER = f"""
WITH {PRICE_LINES_CTES}, {_EXPORTS_CTES}, {FEED_RECORDS_CTES},
votes AS (
    SELECT source_no, ticker, quoted_at::DATE AS trade_date, close_price FROM (
        SELECT 1 AS source_no, ticker, quoted_at, close_price FROM stock_prices
        UNION ALL SELECT 2, replace(file_name, '.csv', ''), trade_date, close_price FROM named_prices
        UNION ALL SELECT 3, ticker, quoted_at, close_price FROM exports
        UNION ALL SELECT 4, ticker, record_date, amount FROM records
    )
    WHERE ticker IS NOT NULL AND quoted_at IS NOT NULL AND isfinite(close_price) AND close_price > 0
    QUALIFY row_number() OVER (PARTITION BY source_no, ticker, trade_date ORDER BY quoted_at DESC, close_price DESC) = 1
),
tallies AS (
    SELECT ticker, trade_date, close_price, min(source_no) AS best, count(*)::INT AS n_agreeing FROM votes GROUP BY ALL
)
SELECT ticker, trade_date, close_price, ['table', 'files', 'exports', 'feed'][best] AS source,
       sum(n_agreeing) OVER (PARTITION BY ticker, trade_date)::INT AS n_sources, n_agreeing
FROM tallies QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY n_agreeing DESC, best) = 1"""

FILE_TICKER_KEYS = """
SELECT file_name, replace(file_name, '.csv', '') AS stem_ticker, split_part(file_name, '.', 1) AS first_dot_ticker,
       count(*) OVER (PARTITION BY split_part(file_name, '.', 1)) AS n_sharing,
       length(split_part(file_name, '.', 1)) > 10 AS too_long, count(*) AS n_lines
FROM price_file_lines GROUP BY file_name"""

DELIVERY_COUNTS = " UNION ALL ".join(
    f"""(
WITH {split_lines(table)},
files AS (SELECT count(*) AS n_all, count(*) FILTER (is_data) AS n_data FROM lines GROUP BY file_name)
SELECT '{table}' AS delivery, count(*) AS n_files, coalesce(sum(n_all), 0)::BIGINT AS n_lines,
       coalesce(sum(n_data), 0)::BIGINT AS n_data_rows, count(*) FILTER (n_data = 0) AS n_empty_files,
       coalesce(max(n_data), 0) AS max_file_rows
FROM files)"""
    for table in ("price_file_lines", "combined_csv_lines", "housing_file_lines")
)

MONTH_PREFIX_AUDIT = f"""
WITH {PRICE_LINES_CTES}
SELECT replace(file_name, '.csv', '') AS ticker, substr(f[1], 1, 7) AS month_prefix, count(*) AS n_lines,
       avg({try_parse_number("f[3]")}) AS avg_close, count(*) - count({try_parse_date("f[1]")}) AS n_bad_dates,
       regexp_full_match(month_prefix, '[0-9]{{4}}-(0[1-9]|1[0-2])') AS is_calendar_month
FROM lines WHERE length(f[1]) >= 7 AND {try_parse_number("f[3]")} IS NOT NULL GROUP BY 1, 2"""
