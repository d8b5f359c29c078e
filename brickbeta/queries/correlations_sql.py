"""SQL equivalents of the correlation queries."""

from brickbeta.queries.shared_sql import (
    CORRELATIONS_CTES,
    FEED_RECORDS_CTES,
    INDEX_FILES_CTES,
    MEANS_CTE,
    ONE_MONTH_CHANGES_CTES,
    PRICE_LINES_CTES,
    QUOTES_CTE,
    change,
    file_route_ctes,
    finite_or_null,
    label,
    lagged_change,
    month_of,
    monthly_means,
    pearson,
    table_route_ctes,
)

_ORDER_BY_CORRELATION_DESC = "ORDER BY round(pearson_r, 9) DESC NULLS LAST, ticker"

CORRELATE_PRICE_TABLE = f"WITH {CORRELATIONS_CTES} SELECT *, row_number() OVER ({_ORDER_BY_CORRELATION_DESC}) AS rank_no FROM correlations"

_FILE_ROUTE_CTES = f"""
{PRICE_LINES_CTES}, {INDEX_FILES_CTES}, {monthly_means("file_means", "closes", "trade_date")},
{file_route_ctes("file_means", "unadjusted")}"""

CORRELATE_PRICE_FILES = f"WITH {_FILE_ROUTE_CTES} SELECT * FROM file_correlations"

CORRELATE_MIXED_FEED = f"""
WITH {FEED_RECORDS_CTES}, {monthly_means("means", "records", "record_date", "amount")},
feed_index AS (
    SELECT {month_of("record_date")} AS month, arg_max(amount, line_id) AS level
    FROM records WHERE record_kind = 'index' GROUP BY 1
),
{file_route_ctes("means", "feed_index")}
SELECT * FROM file_correlations"""

MONTHLY_AVERAGE_CLOSE = (
    f"WITH {MEANS_CTE} SELECT * REPLACE ({label('month')} AS month) FROM means"
)

ALIGN_MONTHS_WITH_HOUSING = f"""
WITH {MEANS_CTE}
SELECT ticker, {label("month")} AS month, record_date, avg_close, {finite_or_null("housing_index")} AS housing_index
FROM means JOIN housing_data ON month = {month_of("record_date")}"""

MONTHLY_CHANGE_FEATURES = f"""
WITH {CORRELATIONS_CTES}
SELECT ticker, {label("month")} AS month, {label("prev_month")} AS prev_month, x AS asset_change, y AS index_change
FROM changes"""

PAIR_MOMENTS = f"""
WITH {CORRELATIONS_CTES}
SELECT ticker, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x * y) AS sxy, sum(x * x) AS sxx, sum(y * y) AS syy,
       CASE WHEN {pearson("x", "y")} IS NOT NULL THEN sqrt((n * sxx - sx * sx) * (n * syy - sy * sy)) END AS spread
FROM pairs GROUP BY ticker"""

TOP_CORRELATED_ASSETS = f"""
WITH {CORRELATIONS_CTES}
SELECT row_number() OVER ({_ORDER_BY_CORRELATION_DESC}) AS rank_no, * FROM correlations
WHERE n_months >= 100 AND pearson_r IS NOT NULL QUALIFY rank_no <= 10"""

CORRELATION_SUMMARY = f"""
WITH {CORRELATIONS_CTES}
SELECT count(*) AS n_assets, count(pearson_r) AS n_defined, count(*) FILTER (abs(pearson_r) < 0.2) AS n_weak,
       n_weak / nullif(n_defined, 0) AS weak_share, count(pearson_r) FILTER (n_months >= 100) AS n_long,
       max(pearson_r) FILTER (n_months >= 100) AS max_long_r
FROM correlations"""

_RANK_WITH_TIES = "CASE WHEN pearson_r IS NOT NULL THEN rank() OVER (ORDER BY round(pearson_r, 9) DESC NULLS LAST) END"

RECONCILE_CORRELATION_ROUTES = f"""
WITH {_FILE_ROUTE_CTES}, {monthly_means("means", "named_prices", "trade_date")}, {table_route_ctes("means", "unadjusted")},
t AS (SELECT *, {_RANK_WITH_TIES} AS place FROM correlations),
f AS (SELECT *, {_RANK_WITH_TIES} AS place FROM file_correlations)
SELECT ticker,
       CASE WHEN f.n_months IS NULL THEN 'only_table' WHEN t.n_months IS NULL THEN 'only_files'
            WHEN t.n_months = f.n_months AND abs(t.pearson_r - f.pearson_r) <= 1e-6 THEN 'match'
            ELSE 'differs' END AS status,
       t.n_months AS n_table, f.n_months AS n_files, t.pearson_r AS r_table, f.pearson_r AS r_files,
       t.place AS rank_table, f.place AS rank_files
FROM t FULL JOIN f USING (ticker)"""

EQUITY_ONLY_RANKING = f"""
WITH {CORRELATIONS_CTES}
SELECT ticker, sector, n_months, pearson_r, row_number() OVER ({_ORDER_BY_CORRELATION_DESC}) AS rank_no,
       row_number() OVER (PARTITION BY sector {_ORDER_BY_CORRELATION_DESC}) AS sector_rank
FROM correlations LEFT JOIN asset_listings USING (ticker)
WHERE n_months >= 100 AND pearson_r IS NOT NULL AND NOT ends_with(ticker, '-X')
  AND (asset_class IS NULL OR asset_class = 'equity')"""


def _lagged_correlations_sql(changes_table: str, group_key: str, max_lag: int) -> str:
    return f"""
by_lag AS (
    SELECT {group_key}, date_diff('month', a.month, h.month)::INT AS lag_months, count(*) AS n_months,
           {pearson("x", "y")} AS pearson_r
    FROM {changes_table} a JOIN housing_changes h ON abs(date_diff('month', a.month, h.month)) <= {max_lag}
    GROUP BY 1, 2 HAVING n_months >= 12
)
SELECT *, pearson_r IS NOT NULL AND row_number() OVER strongest_first = 1 AS is_best FROM by_lag
WINDOW strongest_first AS (PARTITION BY {group_key} ORDER BY round(abs(pearson_r), 9) DESC NULLS LAST, lag_months)"""


LAGGED_CORRELATIONS = f"WITH {ONE_MONTH_CHANGES_CTES}, {_lagged_correlations_sql('asset_changes', 'ticker', 12)}"

SECTOR_LAGGED_CORRELATIONS = f"""
WITH {ONE_MONTH_CHANGES_CTES},
medians AS (
    SELECT sector, month, median(x) AS x FROM asset_changes JOIN asset_listings USING (ticker)
    WHERE sector IS NOT NULL GROUP BY ALL
),
{_lagged_correlations_sql("medians", "sector", 24)}"""

SECTOR_CORRELATIONS = f"""
WITH {ONE_MONTH_CHANGES_CTES},
members AS (
    SELECT * FROM asset_changes JOIN asset_listings USING (ticker) JOIN housing_changes USING (month)
    WHERE sector IS NOT NULL
),
medians AS (SELECT sector, month, y, median(x) AS x FROM members GROUP BY ALL),
sizes AS (SELECT sector, count(DISTINCT ticker) AS n_assets FROM members GROUP BY sector)
SELECT sector, n_assets, count(*) AS n_months, {pearson("x", "y")} AS pearson_r
FROM medians JOIN sizes USING (sector) GROUP BY 1, 2 HAVING n_months >= 12"""

PERIOD_CORRELATIONS = f"""
WITH {CORRELATIONS_CTES}
SELECT ticker,
       CASE WHEN year(month) <= 2006 THEN 'to_2006' WHEN year(month) <= 2012 THEN '2007_2012'
            ELSE 'from_2013' END AS period_name,
       count(*) AS n_months, {pearson("x", "y")} AS pearson_r
FROM pairs GROUP BY 1, 2 HAVING n_months >= 12"""


def _scaled_pearson(x: str, y: str) -> str:
    variance_checks = (
        f"stddev_pop({column}) >= 1e-12 * greatest(1, abs(avg({column})))"
        for column in (x, y)
    )
    return f"CASE WHEN {' AND '.join(variance_checks)} THEN corr({x}, {y}) END"


LEVEL_VERSUS_CHANGE_CORRELATIONS = f"""
WITH {CORRELATIONS_CTES}
SELECT ticker, count(*) AS n_months, {_scaled_pearson("avg_close", "level")} AS r_level,
       {_scaled_pearson("x", "y")} AS r_change
FROM pairs GROUP BY ticker HAVING n_months >= 12"""

ROLLING_CORRELATIONS = f"""
WITH {CORRELATIONS_CTES}
SELECT now.ticker, {label("now.month")} AS month, count(*) AS n_months, {pearson("past.x", "past.y")} AS pearson_r
FROM pairs now JOIN pairs past
  ON now.ticker = past.ticker AND date_diff('month', past.month, now.month) BETWEEN 0 AND 35
GROUP BY 1, 2 HAVING n_months >= 12"""

HORIZON_CORRELATIONS = " UNION ALL ".join(
    f"""(
WITH {QUOTES_CTE},
assets AS (
    SELECT ticker, date_trunc('{horizon}', month) AS start, avg({finite_or_null("close_price")}) AS price
    FROM quotes GROUP BY ALL
),
housing AS (
    SELECT date_trunc('{horizon}', record_date) AS start, avg({finite_or_null("housing_index")}) AS level
    FROM housing_data GROUP BY ALL
),
levels AS (SELECT * FROM assets JOIN housing USING (start)),
pairs AS (
    SELECT now.ticker, {change("now.price", "earlier.price")} AS x, {change("now.level", "earlier.level")} AS y
    FROM levels now JOIN levels earlier
      ON now.ticker = earlier.ticker AND now.start = earlier.start + INTERVAL {months} MONTH
    WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT ticker, '{horizon}' AS horizon, count(*) AS n_periods, {pearson("x", "y")} AS pearson_r
FROM pairs GROUP BY ticker HAVING n_periods >= 12)"""
    for horizon, months in (("quarter", 3), ("year", 12))
)

RANK_CORRELATIONS = f"""
WITH {CORRELATIONS_CTES},
places AS (
    SELECT ticker, round(x, 9) AS tied_x, round(y, 9) AS tied_y,
           row_number() OVER (PARTITION BY ticker ORDER BY x) AS place_x,
           row_number() OVER (PARTITION BY ticker ORDER BY y) AS place_y
    FROM pairs
),
ranks AS (
    SELECT ticker, avg(place_x) OVER (PARTITION BY ticker, tied_x) AS x,
           avg(place_y) OVER (PARTITION BY ticker, tied_y) AS y
    FROM places
)
SELECT ticker, count(*) AS n_months, {pearson("x", "y")} AS spearman_r
FROM ranks GROUP BY ticker HAVING n_months >= 12"""

SEASONAL_ADJUSTMENT_EFFECT = f"""
WITH {MEANS_CTE}, {INDEX_FILES_CTES},
changes AS (
    SELECT ticker, {lagged_change("avg_close")} AS x, {lagged_change("unadjusted.level")} AS y,
           {lagged_change("adjusted.level")} AS z
    FROM means JOIN unadjusted USING (month) JOIN adjusted USING (month) WHERE avg_close IS NOT NULL
    WINDOW w AS (PARTITION BY ticker ORDER BY month)
)
SELECT ticker, count(*) AS n_months, {pearson("x", "y")} AS r_unadjusted, {pearson("x", "z")} AS r_adjusted
FROM changes WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL GROUP BY ticker HAVING n_months >= 12"""

REGIONAL_INDEX_CORRELATIONS = f"""
WITH {MEANS_CTE},
published AS (
    SELECT series_name, {month_of("record_date")} AS month, list(index_value ORDER BY released_at, release_id) AS levels
    FROM index_releases WHERE isfinite(index_value) GROUP BY 1, 2
),
vintages AS (
    SELECT series_name, month, 'first' AS vintage, levels[1] AS level FROM published
    UNION ALL SELECT series_name, month, 'latest', levels[-1] FROM published
),
changes AS (
    SELECT ticker, series_name, vintage, {lagged_change("avg_close")} AS x, {lagged_change("level")} AS y
    FROM means JOIN vintages USING (month) WHERE avg_close IS NOT NULL
    WINDOW w AS (PARTITION BY ticker, series_name, vintage ORDER BY month)
)
SELECT ticker, series_name, vintage, count(*) AS n_months, {pearson("x", "y")} AS pearson_r
FROM changes WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY 1, 2, 3 HAVING n_months >= 12"""

CORRELATION_QUINTILE_BACKTEST = f"""
WITH {ONE_MONTH_CHANGES_CTES},
formed AS (
    SELECT december.ticker, year(december.month)::INT AS formation_year, {pearson("past.x", "y")} AS r
    FROM asset_changes december
    JOIN asset_changes past
      ON past.ticker = december.ticker AND date_diff('month', past.month, december.month) BETWEEN 0 AND 35
    JOIN housing_changes ON housing_changes.month = past.month
    WHERE month(december.month) = 12 GROUP BY 1, 2 HAVING count(*) >= 12 AND r IS NOT NULL
),
fifths AS (
    SELECT *, (5 * (row_number() OVER (PARTITION BY formation_year ORDER BY round(r, 9), ticker) - 1)
               // count(*) OVER (PARTITION BY formation_year) + 1)::INT AS quintile
    FROM formed
),
outcomes AS (
    SELECT formation_year, quintile, avg(x) AS next_avg_change
    FROM fifths JOIN asset_changes USING (ticker) WHERE year(month) = formation_year + 1 GROUP BY ALL
)
SELECT formation_year, quintile, count(*) AS n_assets, avg(r) AS avg_r, next_avg_change
FROM fifths LEFT JOIN outcomes USING (formation_year, quintile) GROUP BY ALL"""
