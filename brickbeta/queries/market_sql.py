"""Reference SQL for the market-wide queries."""

from brickbeta.queries.shared_sql import (
    INDEX_FILES_CTES,
    PRICE_LINES_CTES,
    QUOTES_CTE,
    RETURNS_CTES,
    change,
    label,
    returns_ctes,
)


def _compounded_index_ctes(
    source: str, return_pct_col: str, partition_clause: str = ""
) -> str:
    """Build CTEs ending in ``indexed``, which compounds monthly returns into a ``level`` (January 2000 = 100)."""
    return f"""
grown AS (SELECT *, product(1 + {return_pct_col} / 100) OVER ({partition_clause} ORDER BY month) AS growth FROM {source}),
indexed AS (
    SELECT *, growth / max(growth) FILTER (month = DATE '2000-01-01') OVER ({partition_clause}) * 100 AS level FROM grown
)"""


INDEX_ROUTE_CTES = f"""{PRICE_LINES_CTES}, {INDEX_FILES_CTES}, {returns_ctes("named_prices", "file_name", "trade_date")},
mean_returns AS (SELECT month, avg(pct) AS avg_return FROM kept GROUP BY month),
{_compounded_index_ctes("mean_returns", "avg_return")},
market AS (SELECT month, avg_return, level AS stock_index FROM indexed WHERE level IS NOT NULL),
comparison AS (
    SELECT month, stock_index,
           level / (SELECT nullif(level, 0) FROM adjusted WHERE month = DATE '2000-01-01') * 100 AS housing_index
    FROM market JOIN adjusted USING (month) WHERE housing_index IS NOT NULL
)"""

BUILD_MARKET_INDEX = (
    f"WITH {INDEX_ROUTE_CTES} SELECT * REPLACE ({label('month')} AS month) FROM market"
)

COMPARE_MARKET_WITH_HOUSING = f"WITH {INDEX_ROUTE_CTES} SELECT * REPLACE ({label('month')} AS month) FROM comparison"

COMPARISON_CHART_SERIES = f"""
WITH {INDEX_ROUTE_CTES}, points AS (SELECT *, row_number() OVER (ORDER BY month) AS point_no FROM comparison)
SELECT month AS month_start, 'Stock Index' AS series_label, point_no, stock_index AS index_value FROM points
UNION ALL SELECT month, 'Housing Index', point_no, housing_index FROM points"""

DIVERGENCE_EPISODES = f"""
WITH {INDEX_ROUTE_CTES},
diverging AS (
    SELECT now.month, {change("now.stock_index", "earlier.stock_index")} * 100 AS stocks,
           {change("now.housing_index", "earlier.housing_index")} * 100 AS houses,
           CASE WHEN stocks > 0 THEN 'stocks_up' ELSE 'housing_up' END AS direction
    FROM comparison now JOIN comparison earlier ON now.month = earlier.month + INTERVAL 12 MONTH
    WHERE sign(stocks) * sign(houses) = -1
),
starts AS (
    SELECT *, lag(month) OVER (PARTITION BY direction ORDER BY month) IS DISTINCT FROM month - INTERVAL 1 MONTH AS opens
    FROM diverging
),
episodes AS (SELECT *, max(month) FILTER (opens) OVER (ORDER BY month) AS first_month FROM starts)
SELECT {label("first_month")} AS start_month, {label("max(month)")} AS end_month, direction, count(*) AS n_months,
       max(abs(stocks - houses)) AS widest_gap_pct
FROM episodes GROUP BY first_month, direction"""

SECTOR_MARKET_INDICES = f"""
WITH {RETURNS_CTES},
sectors AS (
    SELECT sector, month, count(*) AS n_assets, avg(pct) AS avg_return
    FROM kept JOIN asset_listings USING (ticker) WHERE sector IS NOT NULL GROUP BY ALL
),
{_compounded_index_ctes("sectors", "avg_return", "PARTITION BY sector")}
SELECT sector, {label("month")} AS month, n_assets, avg_return, level AS sector_index FROM indexed"""

TURNOVER_WEIGHTED_INDEX = f"""
WITH {RETURNS_CTES}, {QUOTES_CTE},
weights AS (
    SELECT ticker, (month + INTERVAL 1 MONTH)::DATE AS month, sum(close_price * volume) AS weight
    FROM quotes WHERE isfinite(close_price) AND close_price > 0 AND volume > 0 GROUP BY 1, 2
),
market AS (
    SELECT month, count(*) AS n_assets, sum(pct * weight) / sum(weight) AS weighted_return
    FROM kept JOIN weights USING (ticker, month) GROUP BY month
),
{_compounded_index_ctes("market", "weighted_return")}
SELECT {label("month")} AS month, n_assets, weighted_return, level AS stock_index FROM indexed"""

RETURN_OUTLIERS = f"""
WITH {RETURNS_CTES}
SELECT ticker, {label("month")} AS month, pct AS monthly_return_pct,
       CASE WHEN pct < lower_fence THEN 'low' ELSE 'high' END AS side, lower_fence, upper_fence
FROM returns, fences WHERE pct < lower_fence OR pct > upper_fence"""

MONTHLY_RETURN_DISTRIBUTION = f"""
WITH {RETURNS_CTES}
SELECT {label("month")} AS month, count(*) AS n_assets, count(*) FILTER (pct > 0) AS n_up,
       count(*) FILTER (pct < 0) AS n_down, avg(pct) AS avg_return, stddev_samp(pct) AS sd_return,
       list(pct ORDER BY pct)[ceil(count(*) / 4)::INT] AS q1,
       list(pct ORDER BY pct)[ceil(count(*) / 2)::INT] AS q2,
       list(pct ORDER BY pct)[ceil(3 * count(*) / 4)::INT] AS q3
FROM returns GROUP BY 1"""

RETURN_HISTOGRAM = f"""
WITH {RETURNS_CTES},
bins AS (
    SELECT floor(round(pct, 9)) + 0.0 AS bin_start, count(*) AS n_returns,
           count(*) FILTER (pct BETWEEN lower_fence AND upper_fence) AS n_kept
    FROM returns, fences GROUP BY 1
)
SELECT *, sum(n_returns) OVER (ORDER BY bin_start) / sum(n_returns) OVER () AS cum_share FROM bins"""
