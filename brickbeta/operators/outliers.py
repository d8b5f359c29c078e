"""Outlier detection using the interquartile range (IQR) of the whole table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, percentile_approx

from brickbeta.defaults import IQR_MULTIPLIER, QUARTILE_RELATIVE_ERROR
from brickbeta.operators.quantiles import exact_quantiles

QUARTILES = {"q1": 0.25, "q3": 0.75}


def approx_quartiles(
    value: str, relative_error: float = QUARTILE_RELATIVE_ERROR
) -> list[Column]:
    """Return ``q1`` and ``q3`` aggregates: observed values with rank error at most ``relative_error`` times the count."""
    # Request half the error to allow for rank rounding in small groups.
    sketch = percentile_approx(
        value, list(QUARTILES.values()), round(2 / relative_error)
    )
    return [
        get(sketch, position).alias(name) for position, name in enumerate(QUARTILES)
    ]


def compute_quartiles(
    df: DataFrame, value: str, relative_error: float = QUARTILE_RELATIVE_ERROR
) -> DataFrame:
    """Return one row with ``q1`` and ``q3``, approximated in a single pass, or exact if ``relative_error`` is 0."""
    if relative_error == 0:
        return exact_quantiles(df, value, QUARTILES)
    return df.agg(*approx_quartiles(value, relative_error))


def with_fences(quartiles: DataFrame, k: float = IQR_MULTIPLIER) -> DataFrame:
    """Add ``lower_fence`` and ``upper_fence``, ``k`` interquartile ranges below ``q1`` and above ``q3``."""
    margin = k * (col("q3") - col("q1"))
    return quartiles.withColumns(
        {"lower_fence": col("q1") - margin, "upper_fence": col("q3") + margin}
    )


def compute_iqr_fences(
    df: DataFrame, value: str, k: float = IQR_MULTIPLIER, relative_error: float = 0
) -> tuple[Column, Column]:
    """Return the lower and upper IQR fences of a materialized table as literals, which are null if it is empty.

    They are computed eagerly, so every later action sees the same estimate and scans can use them for data skipping.
    """
    row = with_fences(compute_quartiles(df, value, relative_error), k).first()
    return lit(row["lower_fence"]).cast("double"), lit(row["upper_fence"]).cast(
        "double"
    )


def filter_iqr_outliers(
    df: DataFrame, value: str, k: float = IQR_MULTIPLIER, relative_error: float = 0
) -> DataFrame:
    """Drop rows of a materialized table that fall outside its IQR fences. Bounds are inclusive; nothing is clipped."""
    return df.filter(
        col(value).between(*compute_iqr_fences(df, value, k, relative_error))
    )
