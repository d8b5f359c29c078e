"""Building blocks for stating the queries in plain SQL (DuckDB dialect), over views named as the input tables.

The statements say what a query returns in the most direct way, with no thought for scale and no code in common
with the jobs. The tests compare the two. Names in capitals hold one or more common table expressions.
"""

WHITE_SPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def trimmed(text: str) -> str:
    return f"trim({text}, {WHITE_SPACE})"


def fields(line: str) -> str:
    return f"[{trimmed('part')} FOR part IN string_split({line}, ',')]"


def finite_or_null(value: str) -> str:
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def try_parse_date(text: str) -> str:
    starts_with_day = f"regexp_matches({text}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND left({text}, 4) <> '0000'"
    return f"(CASE WHEN {starts_with_day} THEN try_cast(left({text}, 10) AS DATE) END)"


def try_parse_number(text: str) -> str:
    is_decimal = f"regexp_full_match({text}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
    return f"(CASE WHEN {is_decimal} THEN {finite_or_null(f'try_cast({text} AS DOUBLE)')} END)"


def try_parse_volume(text: str) -> str:
    return f"(CASE WHEN {try_parse_number(text)} % 1 = 0 THEN try_cast({text} AS BIGINT) END)"


def month_of(time: str) -> str:
    return f"date_trunc('month', {time})::DATE"


def label(month: str) -> str:
    return f"strftime({month}, '%Y-%m')"


def change(value: str, previous: str) -> str:
    return f"(({value} - {previous}) / nullif({previous}, 0))"


def lagged_change(value: str) -> str:
    """The fractional change since the previous row of the window ``w``."""
    return change(value, f"lag({value}) OVER w")


def pearson(x: str, y: str) -> str:
    return f"(CASE WHEN stddev_pop({x}) >= 1e-12 AND stddev_pop({y}) >= 1e-12 THEN corr({x}, {y}) END)"


def named_field(name: str) -> str:
    return f"f[list_position(names, '{name}')]"


def split_lines(table: str) -> str:
    """``lines``: each line with its trimmed fields ``f``, its file's header ``names``, and whether it is data."""
    return f"""
lines AS (
    SELECT *, first_value(f) OVER w AS names, row_number() OVER w > 1 AND {trimmed("line_text")} <> '' AS is_data
    FROM (SELECT *, {fields("line_text")} AS f FROM {table})
    WINDOW w AS (PARTITION BY file_name ORDER BY line_no)
)"""


PRICE_LINES_CTES = f"""{split_lines("price_file_lines")},
named_prices AS (
    SELECT file_name, split_part(file_name, '.', 1) AS ticker,
           {try_parse_date(named_field("Date"))} AS trade_date,
           {try_parse_number(named_field("Adj Close"))} AS adj_close,
           {try_parse_number(named_field("Close"))} AS close_price,
           {try_parse_number(named_field("High"))} AS high_price,
           {try_parse_number(named_field("Low"))} AS low_price,
           {try_parse_number(named_field("Open"))} AS open_price,
           {try_parse_volume(named_field("Volume"))} AS volume
    FROM lines WHERE is_data AND ends_with(file_name, '.csv')
),
closes AS (
    SELECT file_name, line_no, replace(file_name, '.csv', '') AS ticker,
           {try_parse_date("f[1]")} AS trade_date, {try_parse_number("f[3]")} AS close_price
    FROM lines WHERE trade_date IS NOT NULL AND close_price IS NOT NULL
)"""

INDEX_FILES_CTES = f"""
index_points AS (
    SELECT file_name, line_no, {month_of(try_parse_date("f[1]"))} AS month, {try_parse_number("f[2]")} AS level
    FROM (SELECT *, {fields(f"rtrim({trimmed('line_text')}, ',')")} AS f FROM housing_file_lines)
    WHERE len(f) = 2 AND month IS NOT NULL AND level IS NOT NULL
),
index_files AS (
    SELECT file_name, month, arg_max(level, line_no) AS level, count(*) AS n_lines FROM index_points GROUP BY ALL
),
unadjusted AS (SELECT month, level FROM index_files WHERE file_name = 'HPI_NSA.csv'),
adjusted AS (SELECT month, level FROM index_files WHERE file_name = 'HPI_SA.csv')"""

FEED_RECORDS_CTES = f"""
feed AS (SELECT line_id, {fields("line_text")} AS f FROM mixed_feed_lines),
records AS (
    SELECT * FROM (
        SELECT line_id, 'price' AS record_kind, f[1] AS ticker,
               {try_parse_date("f[2]")} AS record_date, {try_parse_number("f[6]")} AS amount
        FROM feed WHERE len(f) >= 7 AND f[1] NOT IN ('', 'Ticker', 'Symbol')
        UNION ALL
        SELECT line_id, 'index', NULL, {try_parse_date("f[1]")}, {try_parse_number("f[2]")} FROM feed WHERE len(f) = 2
    )
    WHERE record_date IS NOT NULL AND amount IS NOT NULL
)"""

QUOTES_CTE = f"""
quotes AS (
    SELECT *, {month_of("quoted_at")} AS month FROM stock_prices WHERE ticker IS NOT NULL AND quoted_at IS NOT NULL
)"""

HOUSING_CTE = f"""
housing AS (
    SELECT {month_of("record_date")} AS month, {finite_or_null("housing_index")} AS level FROM housing_data
    QUALIFY row_number() OVER (PARTITION BY month ORDER BY record_date DESC) = 1
),
housing_changes AS (
    SELECT now.month, {change("now.level", "earlier.level")} AS y
    FROM housing now JOIN housing earlier ON now.month = earlier.month + INTERVAL 1 MONTH
    WHERE y IS NOT NULL
)"""


def monthly_means(
    name: str, source: str, time: str = "quoted_at", value: str = "close_price"
) -> str:
    return f"""
{name} AS (
    SELECT ticker, {month_of(time)} AS month, avg({finite_or_null(value)}) AS avg_close, count({finite_or_null(value)}) AS n_prices
    FROM {source} WHERE ticker IS NOT NULL AND {time} IS NOT NULL GROUP BY 1, 2
)"""


def table_route_ctes(means: str, index: str, prefix: str = "") -> str:
    """``changes``, ``pairs`` and ``correlations`` when months are joined first and lagged afterwards."""
    return f"""
{prefix}changes AS (
    SELECT ticker, month, lag(month) OVER w AS prev_month, avg_close, level,
           {lagged_change("avg_close")} AS x, {lagged_change("level")} AS y
    FROM {means} JOIN {index} USING (month) WINDOW w AS (PARTITION BY ticker ORDER BY month)
),
{prefix}pairs AS (SELECT * FROM {prefix}changes WHERE x IS NOT NULL AND y IS NOT NULL),
{prefix}correlations AS (
    SELECT ticker, count(*) AS n_months, {pearson("x", "y")} AS pearson_r
    FROM {prefix}pairs GROUP BY ticker HAVING n_months >= 12
)"""


def file_route_ctes(means: str, index: str) -> str:
    """``file_correlations``, for which months are lagged first and looked up afterwards."""
    return f"""
steps AS (
    SELECT ticker, month, lag(month) OVER w AS prev_month, {lagged_change("avg_close")} AS x
    FROM {means} WINDOW w AS (PARTITION BY ticker ORDER BY month)
),
step_pairs AS (
    SELECT ticker, x, {change("now.level", "earlier.level")} AS y
    FROM steps JOIN {index} now ON now.month = steps.month JOIN {index} earlier ON earlier.month = steps.prev_month
    WHERE x IS NOT NULL AND y IS NOT NULL
),
file_correlations AS (
    SELECT ticker, count(*) AS n_months, {pearson("x", "y")} AS pearson_r
    FROM step_pairs GROUP BY ticker HAVING n_months >= 12 AND pearson_r IS NOT NULL
)"""


MEANS_CTE = monthly_means("means", "stock_prices")

CORRELATIONS_CTES = (
    f"{MEANS_CTE}, {HOUSING_CTE}, {table_route_ctes('means', 'housing')}"
)

ONE_MONTH_CHANGES_CTES = f"""{MEANS_CTE}, {HOUSING_CTE},
asset_changes AS (
    SELECT now.ticker, now.month, {change("now.avg_close", "earlier.avg_close")} AS x
    FROM means now JOIN means earlier ON now.ticker = earlier.ticker AND now.month = earlier.month + INTERVAL 1 MONTH
    WHERE x IS NOT NULL
)"""


def returns_ctes(source: str, asset: str = "ticker", time: str = "quoted_at") -> str:
    """``month_ends``, their percent ``returns``, the exact ``fences`` and the returns ``kept`` within them."""
    return f"""
last_prices AS (
    SELECT {asset} AS ticker, {month_of(time)} AS month, {time} AS last_quoted_at, adj_close AS price
    FROM {source} WHERE {asset} IS NOT NULL AND {time} IS NOT NULL AND isfinite(adj_close) AND adj_close > 0
    QUALIFY row_number() OVER (PARTITION BY {asset}, {month_of(time)} ORDER BY {time} DESC, adj_close DESC) = 1
),
month_ends AS (
    SELECT *, lag(month) OVER w AS prev_month, lag(price) OVER w AS prev_price, {lagged_change("price")} * 100 AS pct,
           date_diff('month', lag(month) OVER w, month)::INT AS months_spanned
    FROM last_prices WINDOW w AS (PARTITION BY ticker ORDER BY month)
),
returns AS (SELECT * FROM month_ends WHERE pct IS NOT NULL),
fences AS (
    SELECT max(pct) FILTER (place = ceil(n / 4)) AS q1, max(pct) FILTER (place = ceil(3 * n / 4)) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM (SELECT pct, row_number() OVER (ORDER BY pct) AS place, count(*) OVER () AS n FROM returns)
),
kept AS (SELECT returns.* FROM returns, fences WHERE pct BETWEEN lower_fence AND upper_fence)"""


RETURNS_CTES = returns_ctes("stock_prices")

LATEST_UPDATES_CTE = """
winners AS (
    SELECT * FROM price_updates WHERE ticker IS NOT NULL AND quoted_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, quoted_at ORDER BY issued_at DESC, update_id DESC) = 1
)"""

QUOTE_VALUE_COLUMNS = (
    "adj_close, close_price, high_price, low_price, open_price, volume"
)

FINITE_PRICES = ", ".join(
    f"{finite_or_null(column)} AS {column}"
    for column in ("adj_close", "close_price", "high_price", "low_price", "open_price")
)
