"""Schemas of the input tables, raw files and persisted stages."""

PRICE_COLUMNS = ("adj_close", "close_price", "high_price", "low_price", "open_price")
QUOTE_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
QUOTE_KEY = ("ticker", "quoted_at")

# Maps each column of a per-asset price file to its header name, in the standard order.
PRICE_FILE_HEADER = {
    "trade_date": "Date",
    "adj_close": "Adj Close",
    "close_price": "Close",
    "high_price": "High",
    "low_price": "Low",
    "open_price": "Open",
    "volume": "Volume",
}
COMBINED_FILE_HEADER = {"ticker": "Ticker", **PRICE_FILE_HEADER}

QUOTE_VALUE_FIELDS = "adj_close double, close_price double, high_price double, low_price double, open_price double, volume bigint"

PRICES_SCHEMA = f"ticker string, quoted_at timestamp_ntz, {QUOTE_VALUE_FIELDS}"
PRICE_UPDATES_SCHEMA = (
    f"update_id bigint, issued_at timestamp_ntz, is_delete boolean, {PRICES_SCHEMA}"
)
FILE_LINES_SCHEMA = "file_name string, line_no bigint, line_text string"
FEED_LINES_SCHEMA = "line_id bigint, line_text string"
LISTINGS_SCHEMA = "ticker string, asset_name string, asset_class string, sector string, industry_id bigint"
HOUSING_SCHEMA = "record_date date, housing_index double"
RELEASES_SCHEMA = "release_id bigint, series_name string, record_date date, released_at timestamp_ntz, index_value double"

COMBINED_FILE_SCHEMA = "Ticker string, Date date, `Adj Close` double, Close double, High double, Low double, Open double, Volume bigint"
CORRELATIONS_SCHEMA = "ticker string, n_months bigint, pearson_r double"
RETURNS_SCHEMA = "month string, monthly_return_pct double"
MARKET_INDEX_SCHEMA = "month string, avg_return double, stock_index double"
COMPARISON_SCHEMA = "month string, stock_index double, housing_index double"
