"""Aggregate expressions. All support partial aggregation, so Spark combines rows before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, covar_pop, stddev_pop, struct, when

from brickbeta.defaults import MIN_STDDEV
from brickbeta.functions.numeric import finite


def varies(value: Column | str) -> Column:
    """Return whether a group's values vary beyond floating-point noise, or null if the standard deviation overflows."""
    return finite(stddev_pop(value)) >= MIN_STDDEV


def pearson(x: Column | str, y: Column | str) -> Column:
    """Compute the Pearson correlation over complete pairs, or null if either series is constant.

    Spark's ``corr`` raises on a constant series under ANSI mode, and treats rounding noise in a near-constant series
    as real variance. Central moments are used here to avoid precision loss when the mean is large.
    """
    return pearson_from_moments(**centred_moments(x, y))


def centred_moments(x: Column | str, y: Column | str) -> dict[str, Column]:
    """Return the covariance and standard deviation aggregates for ``pearson_from_moments``."""
    return {"covariance": covar_pop(x, y), "sd_x": stddev_pop(x), "sd_y": stddev_pop(y)}


def pearson_from_moments(covariance: Column, sd_x: Column, sd_y: Column) -> Column:
    """Compute the Pearson correlation from central moments, or null if either series is constant."""
    return when(
        (finite(sd_x) >= MIN_STDDEV) & (finite(sd_y) >= MIN_STDDEV),
        covariance / sd_x / sd_y,
    )


def latest(time_col: str, value_col: str) -> Column:
    """Return the latest non-null observation as a (time, value) struct, breaking ties by highest value."""
    return F.max(when(col(value_col).isNotNull(), struct(time_col, value_col)))


def earliest_observation(time_col: str, value_col: str) -> Column:
    """Return the earliest non-null observation as a (time, value) struct, breaking ties by lowest value."""
    return F.min(when(col(value_col).isNotNull(), struct(time_col, value_col)))
