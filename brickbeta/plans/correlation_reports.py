"""Reports built from a computed correlation table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atanh,
    coalesce,
    col,
    count,
    count_if,
    lit,
    row_number,
    sqrt,
    when,
)

from brickbeta.defaults import LONG_HISTORY_MONTHS, WEAK_CORRELATION_THRESHOLD
from brickbeta.functions.numeric import round_for_ties, safe_ratio, two_sided_p_value
from brickbeta.operators.correlation import (
    correlation_sort_order,
    drop_undefined,
    filter_min_observations,
    sort_correlations,
)
from brickbeta.operators.lookups import attach_scalars
from brickbeta.operators.ordering import (
    sort_into_blocks,
    with_group_position,
    with_position,
    with_rank,
    with_remaining_min,
)

CURRENCY_PAIR_SUFFIX = "-X"

# Above this magnitude a correlation is effectively perfect, and its Fisher transform is unstable or infinite.
_MAX_ABS_CORRELATION = 0.999999


def get_top_correlations(
    correlations: DataFrame, k: int = 10, min_months: int = LONG_HISTORY_MONTHS
) -> DataFrame:
    """Return the ``k`` highest correlations with at least ``min_months`` observations, ranked from 1."""
    top_k = sort_correlations(
        drop_undefined(filter_min_observations(correlations, min_months))
    ).limit(k)
    return top_k.select(
        row_number()
        .over(Window.orderBy(correlation_sort_order()))
        .cast("bigint")
        .alias("rank_no"),
        "*",
    )


def summarize_correlations(
    correlations: DataFrame,
    weak_threshold: float = WEAK_CORRELATION_THRESHOLD,
    min_months: int = LONG_HISTORY_MONTHS,
) -> DataFrame:
    """Return a one-row summary of asset counts, weak correlations and the highest long-history correlation."""
    r = col("pearson_r")
    long_history_r = when(col("n_months") >= min_months, r)
    n_weak = count_if(F.abs(r) < weak_threshold)
    return correlations.agg(
        count("*").alias("n_assets"),
        count(r).alias("n_defined"),
        n_weak.alias("n_weak"),
        safe_ratio(n_weak, count(r)).alias("weak_share"),
        count(long_history_r).alias("n_long"),
        F.max(long_history_r).alias("max_long_r"),
    )


def reconcile_results(
    left: DataFrame,
    right: DataFrame,
    suffixes: tuple[str, str] = ("table", "files"),
    tolerance: float = 1e-6,
) -> DataFrame:
    """Compare two correlation tables per ticker on membership, pair count, value and rank."""

    def rank_and_rename(correlations: DataFrame, suffix: str) -> DataFrame:
        ranked = with_rank(correlations, round_for_ties("pearson_r"), f"rank_{suffix}")
        return ranked.withColumnsRenamed(
            {"n_months": f"n_{suffix}", "pearson_r": f"r_{suffix}"}
        )

    left_suffix, right_suffix = suffixes
    is_match = (col(f"n_{left_suffix}") == col(f"n_{right_suffix}")) & (
        F.abs(col(f"r_{left_suffix}") - col(f"r_{right_suffix}")) <= tolerance
    )
    status = (
        when(col(f"n_{right_suffix}").isNull(), f"only_{left_suffix}")
        .when(col(f"n_{left_suffix}").isNull(), f"only_{right_suffix}")
        .when(is_match, "match")
        .otherwise("differs")
    )
    joined = rank_and_rename(left, left_suffix).join(
        rank_and_rename(right, right_suffix), "ticker", "full_outer"
    )
    metric_columns = (
        f"{metric}_{suffix}" for metric in ("n", "r", "rank") for suffix in suffixes
    )
    return joined.select("ticker", status.alias("status"), *metric_columns)


def rank_equities(
    correlations: DataFrame, listings: DataFrame, min_months: int = LONG_HISTORY_MONTHS
) -> DataFrame:
    """Rank equities with at least ``min_months`` observations by correlation, overall and within each sector.

    Tickers missing from ``listings`` are treated as equities unless they are currency pairs.
    """
    candidates = drop_undefined(filter_min_observations(correlations, min_months)).join(
        listings, "ticker", "left"
    )
    is_equity = coalesce("asset_class", lit("equity")) == "equity"
    equities = candidates.filter(
        is_equity & ~col("ticker").endswith(CURRENCY_PAIR_SUFFIX)
    )
    ranked = with_position(
        equities.select("ticker", "sector", "n_months", "pearson_r"),
        correlation_sort_order(),
        "rank_no",
    )
    return with_group_position(ranked, "sector", ["rank_no"], "sector_rank").drop(
        "group_size"
    )


def compute_significance(
    correlations: DataFrame, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Run Fisher z-tests on the correlations, with Benjamini-Hochberg q-values to correct for multiple testing."""
    testable = correlations.filter(F.abs("pearson_r") < _MAX_ABS_CORRELATION)
    z_tests = testable.withColumn(
        "z_score", atanh("pearson_r") * sqrt(col("n_months") - 3)
    )
    z_tests = z_tests.withColumn("p_value", two_sided_p_value(col("z_score")))
    ordered = sort_into_blocks(z_tests, ["p_value", "ticker"])
    with_test_count = attach_scalars(ordered, ordered.agg(count("*").alias("n_tests")))
    scaled = with_test_count.withColumn(
        "scaled_p", col("p_value") * col("n_tests") / col("position")
    )
    return with_remaining_min(scaled, "scaled_p", "q_value").select(
        *z_tests.columns,
        "q_value",
        (col("q_value") <= false_discovery_rate).alias("is_significant"),
    )
