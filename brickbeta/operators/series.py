"""Resample quotes to one value per asset and period, and compute period-over-period changes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count, lag, max_by, to_date

from brickbeta.functions.aggregates import latest
from brickbeta.functions.months import month_label, month_start
from brickbeta.functions.numeric import finite, is_positive, relative_change
from brickbeta.operators.relational import drop_incomplete


def drop_unkeyed_quotes(prices: DataFrame, time: str = "quoted_at") -> DataFrame:
    """Drop quotes with a null ticker or timestamp."""
    return drop_incomplete(prices, ["ticker", time])


def clean_prices(
    prices: DataFrame, price: str = "adj_close", time: str = "quoted_at"
) -> DataFrame:
    """Select ``ticker``, ``quoted_at`` and ``price`` from quotes with non-null keys and a finite, positive price."""
    valid_quotes = drop_unkeyed_quotes(prices, time).filter(is_positive(col(price)))
    return valid_quotes.select(
        "ticker", col(time).alias("quoted_at"), col(price).alias("price")
    )


def monthly_average(
    prices: DataFrame,
    value: str = "close_price",
    time: str = "quoted_at",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the unweighted mean ``avg_close`` and count ``n_prices`` of finite values per ticker and observed month.

    Duplicates, zeros and negative values are included. A month with rows but no finite values gets a null mean.
    """
    price = finite(col(value))
    grouped = drop_unkeyed_quotes(prices, time).groupBy(
        *by, "ticker", month_start(time).alias("month")
    )
    return grouped.agg(avg(price).alias("avg_close"), count(price).alias("n_prices"))


def get_month_end_prices(prices: DataFrame) -> DataFrame:
    """Return the latest ``price`` and its timestamp per ticker and month, breaking ties by highest price."""
    latest_quote = latest("quoted_at", "price")
    grouped = prices.groupBy("ticker", month_start("quoted_at").alias("month"))
    return grouped.agg(
        latest_quote["quoted_at"].alias("last_quoted_at"),
        latest_quote["price"].alias("price"),
    )


def get_day_end_values(prices: DataFrame, value: str = "price") -> DataFrame:
    """Return the latest value per ticker and ``trade_date``, breaking ties by highest value."""
    grouped = prices.groupBy("ticker", to_date("quoted_at").alias("trade_date"))
    return grouped.agg(latest("quoted_at", value)[value].alias(value))


def get_month_end_index_values(observations: DataFrame, order_by: str) -> DataFrame:
    """Return the last ``index_value``, ordered by ``order_by``, for each month of ``record_date``."""
    grouped = observations.groupBy(month_start("record_date").alias("month"))
    return grouped.agg(max_by("index_value", order_by).alias("index_value"))


def with_lagged_columns(
    df: DataFrame,
    columns: Sequence[str],
    key: Sequence[str] = ("ticker",),
    order: str = "month",
) -> DataFrame:
    """Add ``prev_<column>``, the value from the previous row with the same key, regardless of time gaps."""
    window = Window.partitionBy(*key).orderBy(order)
    return df.withColumns(
        {f"prev_{column}": lag(column).over(window) for column in columns}
    )


def pct_change(
    df: DataFrame,
    change_columns: Mapping[str, str],
    scale: float = 1,
    key: Sequence[str] = ("ticker",),
    order: str = "month",
) -> DataFrame:
    """Add each level's relative change from the key's previous row, plus ``prev_`` columns for the levels and ``order``.

    ``change_columns`` maps each level column to its output column. A change is null on the first row, when either
    level is null, or when the previous level is zero.
    """
    lagged = with_lagged_columns(df, [order, *change_columns], key, order)
    return lagged.withColumns(
        {
            name: relative_change(col(level), col(f"prev_{level}"), scale)
            for level, name in change_columns.items()
        }
    )


def format_month_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Format month columns (``month`` by default) as ``yyyy-MM`` strings."""
    return df.withColumns(
        {column: month_label(column) for column in columns or ["month"]}
    )


def sort_by_month(df: DataFrame) -> DataFrame:
    """Sort by ``month``. The other columns break ties, which also lets Spark split a skewed month across partitions."""
    return df.orderBy("month", *(column for column in df.columns if column != "month"))
