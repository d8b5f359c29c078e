"""Reference SQL for the expected results of the maintenance queries and the studies."""

from brickbeta.queries.market_sql import INDEX_ROUTE_CTES
from brickbeta.queries.shared_sql import (
    CORRELATIONS_CTES,
    FINITE_PRICES,
    HOUSING_CTE,
    MEANS_CTE,
    PRICE_LINES_CTES,
    QUOTE_VALUE_COLUMNS,
    QUOTES_CTE,
    LATEST_UPDATES_CTE,
    label,
    month_of,
    monthly_means,
    table_route_ctes,
)

RUN_RELATIONAL_STUDY = f"""
WITH {PRICE_LINES_CTES}, {HOUSING_CTE}, {monthly_means("means", "named_prices", "trade_date")}, {table_route_ctes("means", "housing")}
SELECT 0 AS step_no, 'prices' AS stage, count(*) AS n_rows FROM named_prices
UNION ALL SELECT 1, 'monthly_means', count(*) FROM means
UNION ALL SELECT 2, 'joined', count(*) FROM means JOIN housing USING (month)
UNION ALL SELECT 3, 'changes', count(*) FROM changes
UNION ALL SELECT 4, 'correlations', count(*) FROM correlations"""

_STAGE_STATS = f"count(*) AS n_rows, {label('min(month)')} AS first_month, {label('max(month)')} AS last_month"

RUN_INDEX_STUDY = f"""
WITH {INDEX_ROUTE_CTES}
SELECT 1 AS step_no, 'returns' AS stage, {_STAGE_STATS} FROM kept
UNION ALL SELECT 2, 'market_index', {_STAGE_STATS} FROM market
UNION ALL SELECT 3, 'comparison', {_STAGE_STATS} FROM comparison"""

COMPACT_PRICE_STORE = f"""
WITH {QUOTES_CTE}, cleaned AS (SELECT ticker, quoted_at, {FINITE_PRICES}, volume FROM quotes)
SELECT *, count(*) OVER (PARTITION BY ticker, quoted_at) AS n_copies, year(quoted_at)::INT AS calendar_year
FROM cleaned
QUALIFY 1 = row_number() OVER (
    PARTITION BY ticker, quoted_at
    ORDER BY adj_close DESC NULLS LAST, close_price DESC NULLS LAST, high_price DESC NULLS LAST,
             low_price DESC NULLS LAST, open_price DESC NULLS LAST, volume DESC NULLS LAST
)"""

_MERGED_CTES = f"""{LATEST_UPDATES_CTE},
merged AS (
    SELECT stock_prices.*, NULL::BIGINT AS update_id FROM stock_prices ANTI JOIN winners USING (ticker, quoted_at)
    UNION ALL SELECT ticker, quoted_at, {QUOTE_VALUE_COLUMNS}, update_id FROM winners WHERE NOT is_delete
)"""

MERGE_PRICE_UPDATES = f"WITH {_MERGED_CTES} SELECT * FROM merged"

REFRESH_MONTHLY_MEANS = f"""
WITH {_MERGED_CTES}, {MEANS_CTE}, {monthly_means("new_means", "merged")},
touched AS (SELECT DISTINCT ticker, {month_of("quoted_at")} AS month FROM winners)
SELECT ticker, {label("month")} AS month,
       CASE WHEN means.n_prices IS NULL THEN 'inserted' WHEN new_means.n_prices IS NULL THEN 'deleted'
            ELSE 'updated' END AS change_kind,
       means.avg_close AS old_avg_close, new_means.avg_close AS new_avg_close
FROM means FULL JOIN new_means USING (ticker, month) JOIN touched USING (ticker, month)"""

REFRESH_CORRELATIONS = f"""
WITH {_MERGED_CTES}, {CORRELATIONS_CTES}, {monthly_means("new_means", "merged")}, {table_route_ctes("new_means", "housing", "new_")}
SELECT ticker, was.n_months AS old_n_months, was.pearson_r AS old_r, now.n_months AS new_n_months,
       now.pearson_r AS new_r
FROM correlations was FULL JOIN new_correlations now USING (ticker) WHERE ticker IN (SELECT ticker FROM winners)"""

INDEX_REVISION_HISTORY = """
WITH releases AS (
    SELECT * FROM index_releases WHERE isfinite(index_value)
    QUALIFY row_number() OVER (PARTITION BY series_name, record_date, released_at ORDER BY release_id DESC) = 1
),
versions AS (
    SELECT * FROM releases
    QUALIFY index_value IS DISTINCT FROM
            lag(index_value) OVER (PARTITION BY series_name, record_date ORDER BY released_at)
)
SELECT series_name, record_date, row_number() OVER w AS version_no, index_value,
       index_value - lag(index_value) OVER w AS revision, released_at AS valid_from,
       lead(released_at) OVER w AS valid_to, lead(released_at) OVER w IS NULL AS is_current
FROM versions WINDOW w AS (PARTITION BY series_name, record_date ORDER BY released_at)"""

QUOTES_WITH_KNOWN_INDEX = f"""
WITH {QUOTES_CTE},
known AS (
    SELECT quoted_at, record_date, released_at, index_value
    FROM (SELECT DISTINCT quoted_at FROM quotes) JOIN index_releases ON released_at <= quoted_at
    WHERE series_name = 'NATIONAL' AND isfinite(index_value)
    QUALIFY row_number() OVER (PARTITION BY quoted_at ORDER BY record_date DESC, released_at DESC, release_id DESC) = 1
)
SELECT ticker, quoted_at, close_price, record_date, released_at, index_value
FROM quotes LEFT JOIN known USING (quoted_at) WHERE isfinite(close_price)"""
