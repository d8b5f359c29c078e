"""SQL equivalents of the per-asset and peer queries."""

from brickbeta.queries.shared_sql import (
    FINITE_PRICES,
    HOUSING_CTE,
    QUOTES_CTE,
    RETURNS_CTES,
    finite_or_null,
    label,
    pearson,
)

MONTH_END_RETURNS = f"""
WITH {RETURNS_CTES}
SELECT ticker, {label("month")} AS month, last_quoted_at, price, pct AS monthly_return_pct, months_spanned
FROM month_ends"""

ANNUAL_COMPOUND_RETURNS = f"""
WITH {RETURNS_CTES}, firsts AS (SELECT ticker, arg_min(price, month) AS first_price FROM month_ends GROUP BY ticker)
SELECT ticker, year(month)::INT AS calendar_year, count(*) AS n_returns, product(1 + pct / 100) AS growth,
       ln(growth) AS log_growth, arg_max(price, month) / first_price AS cum_growth
FROM returns JOIN firsts USING (ticker) GROUP BY ticker, calendar_year, first_price"""

REBASED_ASSET_PRICES = f"""
WITH {RETURNS_CTES}, {HOUSING_CTE},
positive AS (SELECT * FROM housing WHERE level > 0),
bases AS (SELECT ticker, price AS base FROM month_ends WHERE month = DATE '2000-01-01'),
rebased AS (
    SELECT ticker, {label("month")} AS month, price / base * 100 AS asset_index,
           level / (SELECT level FROM positive WHERE month = DATE '2000-01-01') * 100 AS housing_index
    FROM month_ends JOIN bases USING (ticker) LEFT JOIN positive USING (month)
)
SELECT *, asset_index / housing_index * 100 AS relative_index FROM rebased"""

DAILY_PRICE_BARS = f"""
WITH {QUOTES_CTE},
cleaned AS (
    SELECT DISTINCT ticker, quoted_at, {FINITE_PRICES}, CASE WHEN volume >= 0 THEN volume END AS volume FROM quotes
)
SELECT ticker, quoted_at::DATE AS trade_date, count(*) AS n_quotes,
       first(open_price ORDER BY quoted_at, open_price) FILTER (open_price IS NOT NULL) AS open_price,
       max(high_price) AS high_price, min(low_price) AS low_price,
       last(close_price ORDER BY quoted_at, close_price) FILTER (close_price IS NOT NULL) AS close_price,
       try_cast(sum(volume) AS BIGINT) AS volume
FROM cleaned GROUP BY 1, 2"""

FILL_MISSING_MONTHS = f"""
WITH {RETURNS_CTES},
calendar AS (
    SELECT ticker, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM month_ends GROUP BY ticker
)
SELECT calendar.ticker, {label("calendar.month")} AS month, price,
       date_diff('month', seen.month, calendar.month)::INT AS months_stale
FROM calendar ASOF JOIN month_ends seen ON calendar.ticker = seen.ticker AND calendar.month >= seen.month"""

ASSET_DRAWDOWNS = f"""
WITH {RETURNS_CTES},
troughs AS (
    SELECT ticker, month AS trough, high, 100 * (1 - price / high) AS depth
    FROM (SELECT *, max(price) OVER (PARTITION BY ticker ORDER BY month) AS high FROM month_ends) WHERE price < high
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY round(depth, 9) DESC, month) = 1
)
SELECT ticker, depth AS max_drawdown_pct,
       {label("max(month) FILTER (month < trough AND price = high)")} AS peak_month, {label("trough")} AS trough_month,
       {label("min(month) FILTER (month > trough AND price >= high)")} AS recovery_month
FROM troughs JOIN month_ends USING (ticker) GROUP BY ticker, depth, trough"""

REALIZED_VOLATILITY = f"""
WITH {QUOTES_CTE},
days AS (
    SELECT ticker, month, quoted_at::DATE AS day, last(adj_close ORDER BY quoted_at, adj_close) AS price
    FROM quotes WHERE isfinite(adj_close) AND adj_close > 0 GROUP BY 1, 2, 3
),
moves AS (SELECT *, ln(price / lag(price) OVER (PARTITION BY ticker ORDER BY day)) AS step FROM days)
SELECT ticker, {label("month")} AS month, count(*) AS n_moves, sqrt(sum(step * step)) AS volatility,
       max(abs(step)) AS largest_move
FROM moves WHERE step IS NOT NULL GROUP BY 1, 2"""

HISTORY_COVERAGE = f"""
WITH {QUOTES_CTE},
months AS (
    SELECT ticker, month, count(*) AS n,
           date_diff('month', lag(month) OVER (PARTITION BY ticker ORDER BY month), month) - 1 AS gap
    FROM quotes GROUP BY ticker, month
)
SELECT ticker, sum(n)::BIGINT AS n_rows, sum(n) / (SELECT count(*) FROM quotes) AS row_share, count(*) AS n_months,
       {label("min(month)")} AS first_month, {label("max(month)")} AS last_month,
       date_diff('month', min(month), max(month)) + 1 - count(*) AS missing_months,
       coalesce(max(gap), 0) AS longest_gap, count(*) < 50 AS is_short
FROM months GROUP BY ticker"""

PRICE_QUALITY_AUDIT = f"""
SELECT ticker, count(*) AS n_rows, count(*) - count(quoted_at) AS n_no_time,
       count(*) - count({finite_or_null("close_price")}) AS n_no_close,
       count(*) FILTER ({finite_or_null("close_price")} <= 0) AS n_nonpositive_close,
       count(*) FILTER ({finite_or_null("high_price")} < {finite_or_null("low_price")}) AS n_high_below_low,
       count(*) FILTER (volume < 0) AS n_negative_volume,
       count(*) - count(DISTINCT (quoted_at, adj_close, close_price, high_price, low_price, open_price, volume))
           AS n_repeats,
       count(DISTINCT quoted_at) FILTER (n_closes > 1) AS n_conflicts
FROM (
    SELECT *, count(DISTINCT {finite_or_null("close_price")}) OVER (PARTITION BY ticker, quoted_at) AS n_closes
    FROM stock_prices
)
GROUP BY ticker"""

STALE_PRICE_RUNS = f"""
WITH {QUOTES_CTE},
days AS (
    SELECT ticker, quoted_at::DATE AS day, last(close_price ORDER BY quoted_at, close_price) AS close_price
    FROM quotes WHERE isfinite(close_price) GROUP BY 1, 2
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY day)
              - row_number() OVER (PARTITION BY ticker, close_price ORDER BY day) AS run
    FROM days
)
SELECT ticker, min(day) AS start_date, max(day) AS end_date, count(*) AS n_days, close_price
FROM runs GROUP BY ticker, close_price, run HAVING n_days >= 5"""

_PEERS_CTES = f"""{RETURNS_CTES},
members AS (SELECT * FROM returns JOIN asset_listings USING (ticker) WHERE months_spanned = 1),
peers AS (
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, industry_id, count(*) AS n_months,
           {pearson("a.pct", "b.pct")} AS pearson_r
    FROM members a JOIN members b USING (industry_id, month) WHERE a.ticker < b.ticker
    GROUP BY 1, 2, 3 HAVING n_months >= 12
)"""

PEER_CORRELATIONS = f"WITH {_PEERS_CTES} SELECT * FROM peers"

COMOVEMENT_GROUPS = f"""
WITH RECURSIVE {_PEERS_CTES},
strong AS (SELECT ticker_a, ticker_b FROM peers WHERE round(pearson_r, 9) >= 0.7),
links AS MATERIALIZED (SELECT * FROM strong UNION ALL SELECT ticker_b, ticker_a FROM strong),
reach(ticker, other) AS (
    SELECT ticker, ticker FROM returns WHERE months_spanned = 1
    UNION SELECT ticker, ticker_b FROM reach JOIN links ON other = ticker_a
)
SELECT ticker, min(other) AS group_ticker, count(*) AS group_size FROM reach GROUP BY ticker"""

DERIVE_CORPORATE_ACTIONS = f"""
WITH {QUOTES_CTE},
days AS (
    SELECT ticker, quoted_at::DATE AS trade_date, close_price, adj_close / close_price AS factor FROM quotes
    WHERE isfinite(close_price) AND isfinite(adj_close) AND close_price > 0 AND adj_close > 0
    QUALIFY row_number()
        OVER (PARTITION BY ticker, trade_date ORDER BY quoted_at DESC, close_price DESC, adj_close DESC) = 1
),
steps AS (
    SELECT ticker, trade_date, lag(trade_date) OVER w AS previous_date, factor / lag(factor) OVER w AS ratio,
           lag(close_price) OVER w AS previous_close
    FROM days WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
)
SELECT ticker, trade_date, previous_date, ratio,
       CASE WHEN round(ratio, 9) >= 1.2 THEN 'split' WHEN round(ratio, 9) <= 0.8 THEN 'reverse_split'
            WHEN ratio > 1 THEN 'dividend' ELSE 'inconsistent' END AS kind,
       CASE WHEN kind = 'dividend' THEN previous_close * (1 - 1 / ratio) END AS dividend_amount
FROM steps WHERE round(ratio, 9) NOT BETWEEN 0.999 AND 1.001"""
