"""Monthly asset returns and index changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col

from brickbeta.functions.months import month_number
from brickbeta.functions.numeric import relative_change
from brickbeta.operators.joins import join_on_month
from brickbeta.operators.relational import drop_incomplete
from brickbeta.operators.series import (
    clean_prices,
    get_month_end_prices,
    monthly_average,
    pct_change,
)

RETURN_COLUMN = "monthly_return_pct"


def month_ends(prices: DataFrame, time: str = "quoted_at") -> DataFrame:
    """Return the last valid adjusted close per ticker and month."""
    return get_month_end_prices(clean_prices(prices, time=time))


def with_returns(month_end_prices: DataFrame) -> DataFrame:
    """Add the percent return since the ticker's previous observed month and the number of calendar months it spans."""
    returns = pct_change(month_end_prices, {"price": RETURN_COLUMN}, scale=100)
    return returns.withColumn(
        "months_spanned", month_number("month") - month_number("prev_month")
    )


def compute_monthly_returns(prices: DataFrame, time: str = "quoted_at") -> DataFrame:
    """Compute percent returns between successive observed month-ends. A return across a gap uses the later month."""
    return drop_incomplete(
        with_returns(month_ends(prices, time)), [RETURN_COLUMN]
    ).select("ticker", "month", RETURN_COLUMN)


def compute_one_month_returns(prices: DataFrame) -> DataFrame:
    """Compute returns that span exactly one calendar month and are therefore comparable across assets."""
    return (
        with_returns(month_ends(prices))
        .filter(col("months_spanned") == 1)
        .select("ticker", "month", RETURN_COLUMN)
    )


def compute_one_month_changes(prices: DataFrame) -> DataFrame:
    """Compute the fractional ``asset_change`` in each ticker's average close from the previous calendar month."""
    changes = pct_change(monthly_average(prices), {"avg_close": "asset_change"})
    consecutive = changes.filter(add_months("prev_month", 1) == col("month"))
    return drop_incomplete(consecutive, ["asset_change"]).select(
        "ticker", "month", "asset_change"
    )


def compute_index_changes(index: DataFrame, scale: float = 1) -> DataFrame:
    """Compute the ``index_change`` from the previous calendar month, dropping months where it is undefined."""
    lagged = index.select(
        add_months("month", 1).alias("month"), col("index_value").alias("previous")
    )
    change = relative_change(col("index_value"), col("previous"), scale)
    changes = join_on_month(index, lagged).select("month", change.alias("index_change"))
    return drop_incomplete(changes, ["index_change"])
