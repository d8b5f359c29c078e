"""Reference SQL for the models with closed-form solutions."""

from brickbeta.queries.shared_sql import HOUSING_CTE, RETURNS_CTES

HOUSING_FACTOR_MODEL = f"""
WITH {RETURNS_CTES}, {HOUSING_CTE},
observed AS (SELECT *, median(pct) OVER (PARTITION BY month) AS market FROM returns WHERE months_spanned = 1),
moments AS (
    SELECT ticker, count(*) AS n_months, avg(pct) AS mean_r, avg(market) AS mean_m, avg(y * 100) AS mean_h,
           stddev_pop(pct) AS sd_r, stddev_pop(market) AS sd_m, stddev_pop(y * 100) AS sd_h,
           corr(pct, market) AS r_m, corr(pct, y) AS r_h, corr(market, y) AS m_h
    FROM observed JOIN housing_changes USING (month) GROUP BY ticker
),
fits AS (
    SELECT *, (r_m - r_h * m_h) / (1 - m_h * m_h) * sd_r / sd_m AS market_beta,
           (r_h - r_m * m_h) / (1 - m_h * m_h) * sd_r / sd_h AS housing_beta
    FROM moments WHERE n_months >= 12 AND least(sd_r, sd_m, sd_h) >= 1e-12 AND m_h * m_h < 0.999999
)
SELECT ticker, n_months, mean_r - market_beta * mean_m - housing_beta * mean_h AS alpha, market_beta, housing_beta,
       (r_m * r_m + r_h * r_h - 2 * r_m * r_h * m_h) / (1 - m_h * m_h) AS r_squared
FROM fits"""

HOUSING_COINTEGRATION = f"""
WITH {RETURNS_CTES}, {HOUSING_CTE},
levels AS (
    SELECT ticker, month, ln(price) AS p, ln(level) AS h FROM month_ends JOIN housing USING (month) WHERE level > 0
),
fits AS (
    SELECT ticker, regr_slope(p, h) AS elasticity, regr_intercept(p, h) AS a
    FROM levels GROUP BY ticker HAVING stddev_pop(h) >= 1e-9
),
residuals AS (SELECT ticker, month, p - a - elasticity * h AS e FROM levels JOIN fits USING (ticker)),
steps AS (
    SELECT now.ticker, earlier.e AS x, now.e - earlier.e AS y FROM residuals now
    JOIN residuals earlier ON now.ticker = earlier.ticker AND now.month = earlier.month + INTERVAL 1 MONTH
),
slopes AS (
    SELECT ticker, count(*) AS n_steps, sum(x * y) / sum(x * x) AS reversion
    FROM steps GROUP BY ticker HAVING n_steps >= 100 AND stddev_pop(x) >= 1e-9
),
errors AS (
    SELECT ticker, n_steps, reversion, sqrt(sum((y - reversion * x) ^ 2) / ((n_steps - 1) * sum(x * x))) AS spread
    FROM steps JOIN slopes USING (ticker) GROUP BY ticker, n_steps, reversion
)
SELECT ticker, n_steps, elasticity, reversion, CASE WHEN spread >= 1e-12 THEN reversion / spread END AS t_stat,
       coalesce(t_stat < -3.34, false) AS is_cointegrated,
       CASE WHEN reversion > -1 AND reversion < 0 THEN ln(0.5) / ln(1 + reversion) END AS half_life_months
FROM errors JOIN fits USING (ticker)"""
