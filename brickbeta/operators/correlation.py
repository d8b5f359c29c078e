"""Pair asset changes with index changes and compute their correlation.

"Month over month" means since the asset's previous month, and the index change spans the same interval. Index changes
therefore differ between assets and cannot be precomputed on the index. A month missing from the index is handled in
one of two ways: ``pair_changes_on_shared_months`` computes the change across the gap, while
``pair_changes_on_asset_months`` drops both pairs that include that month.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, var_pop, when

from brickbeta.defaults import MIN_PAIRS
from brickbeta.functions.aggregates import pearson, varies
from brickbeta.functions.numeric import (
    round_for_ties,
    relative_change,
    pearson_denominator,
)
from brickbeta.operators.joins import join_both_endpoints, join_on_month
from brickbeta.operators.relational import drop_incomplete
from brickbeta.operators.series import pct_change, with_lagged_columns

CHANGE_COLUMNS = {"avg_close": "asset_change", "index_value": "index_change"}


def with_paired_changes(aligned: DataFrame) -> DataFrame:
    """Add the fractional changes of ``avg_close`` and ``index_value`` since each ticker's previous row."""
    return pct_change(aligned, CHANGE_COLUMNS)


def filter_complete_pairs(changes: DataFrame) -> DataFrame:
    """Keep rows where both the asset change and the index change are non-null."""
    return drop_incomplete(changes, list(CHANGE_COLUMNS.values()))


def pair_changes_on_shared_months(monthly: DataFrame, index: DataFrame) -> DataFrame:
    """Compute paired changes between successive months present in both the asset and the index."""
    return filter_complete_pairs(with_paired_changes(join_on_month(monthly, index)))


def pair_changes_on_asset_months(monthly: DataFrame, index: DataFrame) -> DataFrame:
    """Compute paired changes between an asset's successive observed months, where the index has both months."""
    levels = join_both_endpoints(
        with_lagged_columns(monthly, ["month", "avg_close"]), index
    )
    changes = {
        name: relative_change(col(level), col(f"prev_{level}"))
        for level, name in CHANGE_COLUMNS.items()
    }
    return filter_complete_pairs(levels.withColumns(changes))


def pearson_by_key(
    pairs: DataFrame,
    x: str = "asset_change",
    y: str = "index_change",
    key: Sequence[str] = ("ticker",),
) -> DataFrame:
    """Compute ``n_months`` and ``pearson_r`` per key from complete pairs. A constant series gives a null correlation."""
    return pairs.groupBy(*key).agg(
        count("*").alias("n_months"), pearson(x, y).alias("pearson_r")
    )


def filter_min_observations(df: DataFrame, min_pairs: int = MIN_PAIRS) -> DataFrame:
    """Keep rows computed from at least ``min_pairs`` pairs."""
    return df.filter(col("n_months") >= min_pairs)


def drop_undefined(correlations: DataFrame) -> DataFrame:
    """Drop the null correlations produced by constant series."""
    return drop_incomplete(correlations, ["pearson_r"])


def compute_pair_moments(
    pairs: DataFrame, x: str = "asset_change", y: str = "index_change"
) -> DataFrame:
    """Compute the count and five sums per ticker needed to reconstruct or incrementally update a correlation.

    The correlation is ``(n * sxy - sx * sy) / spread``; ``spread`` is null if either series is constant.
    """
    terms = {
        "sx": col(x),
        "sy": col(y),
        "sxy": col(x) * col(y),
        "sxx": col(x) * col(x),
        "syy": col(y) * col(y),
    }
    # Mean-centred sums give the same denominator and avoid precision loss when a series is nearly constant.
    n, zero = count("*"), lit(0.0)
    denominator = when(
        varies(x) & varies(y),
        pearson_denominator(n, zero, n * var_pop(x), zero, n * var_pop(y)),
    )
    sums = (F.sum(term).alias(name) for name, term in terms.items())
    return pairs.groupBy("ticker").agg(n.alias("n"), *sums, denominator.alias("spread"))


def correlation_sort_order() -> list[Column]:
    """Return the sort keys for ranking correlations: descending, nulls last, ties broken by ticker."""
    return [round_for_ties("pearson_r").desc_nulls_last(), col("ticker").asc()]


def sort_correlations(correlations: DataFrame, by: str = "pearson_r") -> DataFrame:
    """Sort correlations by ``pearson_r`` descending or by ``ticker`` ascending."""
    if by not in ("pearson_r", "ticker"):
        raise ValueError(
            f"Cannot sort correlations by {by!r}; use 'pearson_r' or 'ticker'"
        )
    return correlations.orderBy(
        correlation_sort_order() if by == "pearson_r" else "ticker"
    )
