"""Arithmetic on prices and returns. Undefined operations return null instead of raising."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import java_method, lit, log, sqrt, try_divide, when

from brickbeta.defaults import BASE_LEVEL, TIE_DECIMALS


def is_finite(value: Column) -> Column:
    """Return whether a double is finite. Spark orders NaN above infinity, and the check allows predicate pushdown."""
    return (value > -math.inf) & (value < math.inf)


def is_positive(value: Column) -> Column:
    """Return whether a double is finite and greater than zero."""
    return (value > 0) & (value < math.inf)


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning null if the denominator is zero."""
    return try_divide(numerator, denominator)


def relative_change(value: Column, previous: Column, scale: float = 1) -> Column:
    """Compute the change from a previous value as a fraction, or as a percentage with ``scale=100``."""
    change = safe_ratio(value - previous, previous)
    return change if scale == 1 else change * scale


def growth_multiplier(return_pct: Column) -> Column:
    """Convert a percentage return to a growth factor."""
    return 1 + return_pct / 100


def log_growth(multiplier: Column) -> Column:
    """Return the natural logarithm of a growth factor, or null if the factor is not positive."""
    return log(multiplier)


def rebase(value: Column, base: Column, level: float = BASE_LEVEL) -> Column:
    """Rescale a value so that ``base`` maps to ``level``."""
    return safe_ratio(value, base) * level


def pearson_denominator(
    n: Column, sum_x: Column, sum_xx: Column, sum_y: Column, sum_yy: Column
) -> Column:
    """Compute the Pearson correlation denominator from raw sums, or null if it is not positive."""
    squared_denominator = (n * sum_xx - sum_x * sum_x) * (n * sum_yy - sum_y * sum_y)
    return when(squared_denominator > 0, sqrt(squared_denominator))


def round_for_ties(score: Column | str) -> Column:
    """Round off floating-point noise so that equal scores tie regardless of summation order."""
    return F.round(score, TIE_DECIMALS)


def two_sided_p_value(z_score: Column) -> Column:
    """Compute the two-sided p-value of a z-score under the standard normal distribution.

    Spark SQL has no error function, so this calls ``erfc`` from Apache Commons Math, which ships with Spark.
    """
    erfc = (lit("org.apache.commons.math3.special.Erf"), lit("erfc"))
    return java_method(*erfc, F.abs(z_score) / math.sqrt(2)).cast("double")


def clip(value: Column, limit: float) -> Column:
    """Clip a value to ``[-limit, limit]``, preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
