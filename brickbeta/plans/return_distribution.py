"""Distribution statistics and IQR outlier analysis for monthly returns.

Functions that take ``materialized_returns`` scan it several times, so pass a table or a checkpoint.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_format,
    floor,
    stddev_samp,
    when,
)

from brickbeta.defaults import IQR_MULTIPLIER, QUARTILE_RELATIVE_ERROR
from brickbeta.frames import create_local_df
from brickbeta.functions.numeric import round_for_ties
from brickbeta.operators.ordering import sort_into_blocks, with_running_sum
from brickbeta.operators.outliers import (
    approx_quartiles,
    compute_iqr_fences,
    with_fences,
)
from brickbeta.operators.quantiles import exact_quantiles
from brickbeta.operators.returns import RETURN_COLUMN
from brickbeta.storage.scratch import checkpoint

_TRIM_LOG_SCHEMA = "round_no int, n_returns bigint, q1 double, q3 double, lower_fence double, upper_fence double, n_dropped bigint"

# Every double of this magnitude or greater is an integer.
_DOUBLE_INTEGER_THRESHOLD = float(1 << 52)


def find_outliers(
    materialized_returns: DataFrame, k: float = IQR_MULTIPLIER
) -> DataFrame:
    """Select returns strictly outside the exact IQR fences, with ``side`` marking each as low or high."""
    lower, upper = compute_iqr_fences(materialized_returns, RETURN_COLUMN, k)
    side = when(col(RETURN_COLUMN) < lower, "low").otherwise("high")
    outliers = materialized_returns.filter(~col(RETURN_COLUMN).between(lower, upper))
    return outliers.withColumns(
        {"side": side, "lower_fence": lower, "upper_fence": upper}
    )


def compute_monthly_distribution(materialized_returns: DataFrame) -> DataFrame:
    """Compute each month's up/down counts, mean, standard deviation and exact quartiles of returns across assets."""
    aggregations = [
        count("*").alias("n_assets"),
        count_if(col(RETURN_COLUMN) > 0).alias("n_up"),
        count_if(col(RETURN_COLUMN) < 0).alias("n_down"),
        avg(RETURN_COLUMN).alias("avg_return"),
        stddev_samp(RETURN_COLUMN).alias("sd_return"),
    ]
    return exact_quantiles(
        materialized_returns,
        RETURN_COLUMN,
        {"q1": 0.25, "q2": 0.5, "q3": 0.75},
        ["month"],
        alongside=aggregations,
    )


def build_histogram(
    materialized_returns: DataFrame, k: float = IQR_MULTIPLIER
) -> DataFrame:
    """Count returns per one-percentage-point bin, before and after outlier filtering, with the cumulative share."""
    value = col(RETURN_COLUMN)
    bin_start = when(
        F.abs(value) < _DOUBLE_INTEGER_THRESHOLD,
        floor(round_for_ties(value)).cast("double"),
    ).otherwise(value)
    is_inlier = value.between(
        *compute_iqr_fences(materialized_returns, RETURN_COLUMN, k)
    )
    bins = materialized_returns.groupBy(bin_start.alias("bin_start"))
    bins = bins.agg(count("*").alias("n_returns"), count_if(is_inlier).alias("n_kept"))
    cumulative_counts = with_running_sum(
        sort_into_blocks(bins, ["bin_start"]), "n_returns", "n_so_far"
    )
    return cumulative_counts.select(
        *bins.columns,
        (col("n_so_far") / materialized_returns.count()).alias("cum_share"),
    )


def estimate_fences(
    returns: DataFrame,
    k: float = IQR_MULTIPLIER,
    relative_error: float = QUARTILE_RELATIVE_ERROR,
) -> DataFrame:
    """Estimate quartiles and IQR fences per year and for ``all`` years, using single-pass quantile sketches."""
    period_stats = (
        returns.withColumn("period_name", date_format("month", "yyyy"))
        .rollup("period_name")
        .agg(
            count("*").alias("n_returns"),
            *approx_quartiles(RETURN_COLUMN, relative_error),
        )
    )
    return with_fences(
        period_stats.filter(col("n_returns") > 0).fillna("all", "period_name"), k
    )


def trim_until_stable(returns: DataFrame, k: float = IQR_MULTIPLIER) -> DataFrame:
    """Apply the exact IQR filter repeatedly until no rows are dropped, and return one log row per iteration.

    Trimming only removes rows from the ends of the sorted returns, so they are sorted and numbered once. Each
    iteration looks up the two quartile positions and counts the new outliers. Parquet statistics enable data
    skipping for the remaining rows.
    """
    ranked = checkpoint(
        sort_into_blocks(returns, [RETURN_COLUMN, "ticker", "month"]).select(
            RETURN_COLUMN, "position"
        )
    )
    value = col(RETURN_COLUMN)
    position = col("position")
    first_pos, last_pos = 1, ranked.count()
    log_entries = []
    while n := last_pos - first_pos + 1:
        positions = (first_pos - 1 + (quartile * n + 3) // 4 for quartile in (1, 3))
        quartiles = ranked.filter(position.isin(*positions)).agg(
            F.min(value).alias("q1"), F.max(value).alias("q3")
        )
        fences = with_fences(quartiles, k).first()
        is_low_outlier = value < fences.lower_fence
        is_high_outlier = value > fences.upper_fence
        outliers = ranked.filter(
            position.between(first_pos, last_pos) & (is_low_outlier | is_high_outlier)
        )
        n_low, n_high = outliers.agg(
            count_if(is_low_outlier), count_if(is_high_outlier)
        ).first()
        log_entries.append(
            {
                "round_no": len(log_entries) + 1,
                "n_returns": n,
                **fences.asDict(),
                "n_dropped": n_low + n_high,
            }
        )
        if n_low + n_high == 0:
            break
        first_pos, last_pos = first_pos + n_low, last_pos - n_high
    return create_local_df(returns.sparkSession, log_entries, _TRIM_LOG_SCHEMA)
