"""Reference SQL for the streaming jobs' expected output tables, computed over their full input."""

from brickbeta.queries.correlations_sql import CORRELATE_MIXED_FEED
from brickbeta.queries.shared_sql import (
    PRICE_LINES_CTES,
    QUOTE_VALUE_COLUMNS,
    QUOTES_CTE,
    RETURNS_CTES,
    LATEST_UPDATES_CTE,
    change,
    label,
    month_of,
)

STREAM_INGEST_PRICE_FILES = f"""
WITH {PRICE_LINES_CTES}
SELECT ticker, year(trade_date)::INT AS calendar_year, count(*) AS n_rows, min(trade_date) AS first_date,
       max(trade_date) AS last_date, avg(close_price) AS avg_close
FROM closes GROUP BY 1, 2"""

STREAM_MONTHLY_MEANS = f"""
WITH {QUOTES_CTE}
SELECT ticker, {label("month")} AS month, count(*) AS n_prices, avg(close_price) AS avg_close,
       max(quoted_at) AS last_quoted_at
FROM quotes WHERE isfinite(close_price) GROUP BY 1, 2"""

STREAM_FEED_CORRELATIONS = CORRELATE_MIXED_FEED

STREAM_LATEST_RETURNS = f"""
WITH {RETURNS_CTES}
SELECT ticker, last_quoted_at, price, {label("prev_month")} AS prev_month, prev_price, pct AS monthly_return_pct
FROM month_ends QUALIFY month = max(month) OVER (PARTITION BY ticker)"""

STREAM_CURRENT_QUOTES = f"""
WITH {LATEST_UPDATES_CTE} SELECT ticker, quoted_at, update_id, {QUOTE_VALUE_COLUMNS} FROM winners WHERE NOT is_delete"""

STREAM_UPDATE_LATENESS = """
SELECT issued_at::DATE AS issue_date, count(*) AS n_updates, count(*) FILTER (is_delete) AS n_deletes,
       count(*) FILTER (delay > 86400) AS n_late, count(*) FILTER (delay < 0) AS n_early,
       floor(max(delay))::BIGINT AS max_delay_seconds
FROM (
    SELECT DISTINCT update_id, issued_at, is_delete, (epoch_us(issued_at) - epoch_us(quoted_at)) / 1e6 AS delay
    FROM price_updates
)
GROUP BY 1"""

STREAM_OUTLIER_ALERTS = f"""
WITH {RETURNS_CTES},
incoming AS (
    SELECT DISTINCT update_id, ticker, quoted_at, adj_close, {month_of("quoted_at")} AS month FROM price_updates
    WHERE NOT is_delete AND isfinite(adj_close) AND adj_close > 0
),
moves AS (
    SELECT update_id, incoming.ticker, quoted_at, price AS base_price,
           {change("adj_close", "price")} * 100 AS return_pct
    FROM incoming ASOF JOIN month_ends ON incoming.ticker = month_ends.ticker AND incoming.month > month_ends.month
)
SELECT moves.* FROM moves, fences WHERE return_pct < lower_fence OR return_pct > upper_fence"""

STREAM_RELEASE_REACTIONS = """
SELECT DISTINCT released_at, update_id, ticker, quoted_at, close_price,
       (epoch_us(quoted_at) - epoch_us(released_at)) // 1000000 AS seconds_after
FROM index_releases JOIN price_updates ON quoted_at >= released_at AND quoted_at < released_at + INTERVAL 72 HOUR
WHERE series_name = 'NATIONAL' AND isfinite(index_value)
  AND NOT is_delete AND ticker IS NOT NULL AND isfinite(close_price)"""
