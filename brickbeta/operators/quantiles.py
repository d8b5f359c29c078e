"""Exact quantiles for groups of any size, without sorting the data.

Spark's exact percentiles hold every distinct value of a group in one task. However, clamping values to any interval
that contains a quantile leaves that quantile unchanged. Sketches with a bounded rank error therefore narrow the
interval until few values remain inside, and the exact percentile runs on the clamped values. Each pass shrinks the
interval by a factor of about 200, so three passes suffice for a trillion values.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from brickbeta.operators.lookups import attach_scalars, join_lookup
from brickbeta.storage.scratch import checkpoint

MAX_EXACT_VALUES = 200_000

_GRID_STEPS = 500
_SKETCH_ACCURACY = 5000
# Pad the interval around the target rank by twice the sketch error, plus a few rows for rounding.
_RANK_MARGIN = 2 / _SKETCH_ACCURACY
_ROW_MARGIN = 3
_SHARE_KEPT_PER_PASS = 2 * (1 / _GRID_STEPS + _RANK_MARGIN + 1 / _SKETCH_ACCURACY)


def exact_quantiles(
    df: DataFrame,
    value: str,
    fractions: Mapping[str, float],
    by: Sequence[str] = (),
    interpolate: bool = False,
    alongside: Sequence[Column] = (),
) -> DataFrame:
    """Compute exact quantiles, returning one row per group and one column per named fraction.

    The quantile at fraction ``f`` of ``n`` values is the value at ascending position ``ceil(f * n)``. With
    ``interpolate``, it is interpolated between adjacent values, so the median of an even count is the mean of the
    middle two. ``alongside`` lists extra aggregates to compute in the final pass. The input is scanned several times
    and should be materialized; its values and group keys must not be null.
    """
    n_candidates = (
        df.groupBy(*by).count().agg(F.max("count")).first()[0] if by else df.count()
    )
    rows = df.withColumns(
        {
            _interval(name): struct(
                lit(-math.inf).alias("low"), lit(math.inf).alias("high")
            )
            for name in fractions
        }
    )
    while (n_candidates or 0) > MAX_EXACT_VALUES:
        bounds = rows.groupBy(*by).agg(
            *(
                _narrow_quantile_bounds(value, name, fraction)
                for name, fraction in fractions.items()
            )
        )
        rows = (
            join_lookup(df, bounds, by)
            if by
            else attach_scalars(df, checkpoint(bounds))
        )
        n_candidates *= _SHARE_KEPT_PER_PASS

    sql_function = "percentile_cont" if interpolate else "percentile_disc"
    clamped = {
        name: f"least(greatest(`{value}`, {_interval(name)}.low), {_interval(name)}.high)"
        for name in fractions
    }
    quantiles = (
        expr(
            f"{sql_function}({fraction}) WITHIN GROUP (ORDER BY {clamped[name]})"
        ).alias(name)
        for name, fraction in fractions.items()
    )
    return rows.groupBy(*by).agg(*alongside, *quantiles)


def exact_median(df: DataFrame, value: str, by: Sequence[str], name: str) -> DataFrame:
    """Compute the exact median of each group, averaging the two middle values for an even count."""
    return exact_quantiles(df, value, {name: 0.5}, by, interpolate=True)


def _interval(name: str) -> str:
    return f"{name}_interval"


def _narrow_quantile_bounds(value: str, name: str, fraction: float) -> Column:
    """Return an aggregate expression that narrows the interval containing one quantile."""
    x = col(value)
    low = col(_interval(name))["low"]
    high = col(_interval(name))["high"]
    candidate = when((x > low) & (x < high), x)
    grid_fractions = expr(
        f"array({', '.join(f'{step / _GRID_STEPS}D' for step in range(_GRID_STEPS + 1))})"
    )
    grid = percentile_approx(candidate, grid_fractions, _SKETCH_ACCURACY)

    local_rank = fraction * count("*") - count_if(x <= low)
    low_index = floor(
        (try_divide(local_rank - _ROW_MARGIN, count(candidate)) - _RANK_MARGIN)
        * _GRID_STEPS
    )
    high_index = ceil(
        (try_divide(local_rank + _ROW_MARGIN, count(candidate)) + _RANK_MARGIN)
        * _GRID_STEPS
    )
    # If the margin puts an index outside the grid, the lookup returns null and the previous bound is kept.
    new_low = get(
        grid, greatest(least(low_index, lit(_GRID_STEPS)), lit(-1)).cast("int")
    )
    new_high = get(
        grid, least(greatest(high_index, lit(0)), lit(_GRID_STEPS + 1)).cast("int")
    )
    bounds = coalesce(new_low, F.min(low)).alias("low"), coalesce(
        new_high, F.max(high)
    ).alias("high")
    return struct(*bounds).alias(_interval(name))
