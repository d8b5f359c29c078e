"""Compound monthly returns into an index and rebase series.

These operate on series with one row per month, so window partitions are always small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, product, when

from brickbeta.defaults import BASE_MONTH
from brickbeta.errors import MissingBaseMonthError
from brickbeta.functions.months import parse_month
from brickbeta.functions.numeric import growth_multiplier, rebase
from brickbeta.operators.returns import RETURN_COLUMN


def cross_sectional_mean(returns: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each month's equal-weighted ``avg_return`` across the ``n_assets`` that have a return."""
    return returns.groupBy(*by, "month").agg(
        count("*").alias("n_assets"), avg(RETURN_COLUMN).alias("avg_return")
    )


def compound_growth(
    series: DataFrame, multiplier: Column, by: Sequence[str] = (), order: str = "month"
) -> DataFrame:
    """Add ``cum_growth``, the cumulative product of ``multiplier`` up to and including the current period."""
    window = (
        Window.partitionBy(*by)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return series.withColumn("cum_growth", product(multiplier).over(window))


def base_value(value: str, month: str = BASE_MONTH, by: Sequence[str] = ()) -> Column:
    """Return a window expression for the series' base-month value, which is null if that month is missing."""
    base_month_value = when(col("month") == parse_month(lit(month)), col(value))
    return F.max(base_month_value).over(Window.partitionBy(*by))


def with_index(
    series: DataFrame,
    percent_return: str,
    name: str,
    base_month: str = BASE_MONTH,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compound monthly returns into an index rebased to 100 in ``base_month``, or null if that month is missing."""
    compounded = compound_growth(series, growth_multiplier(col(percent_return)), by)
    return compounded.withColumn(
        name, rebase(col("cum_growth"), base_value("cum_growth", base_month, by))
    ).drop("cum_growth")


def get_required_base_value(
    series: DataFrame, value: str, month: str = BASE_MONTH
) -> float:
    """Return the series' base-month value. Raise if it is missing or zero, since rebasing would be undefined."""
    row = series.filter(col("month") == parse_month(lit(month))).first()
    if row is None or not row[value]:
        raise MissingBaseMonthError(
            f"Cannot rebase {value}: the base month {month} is missing or zero"
        )
    return row[value]
