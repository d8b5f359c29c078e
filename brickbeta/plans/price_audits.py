"""Profile the price table for coverage, data quality issues, stale prices and market activity."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_format,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    last,
    lead,
    lit,
    rank,
    row_number,
    struct,
    to_date,
    when,
    xxhash64,
    zeroifnull,
)

from brickbeta.defaults import SHORT_HISTORY_MONTHS
from brickbeta.functions.months import month_label, month_number, month_start
from brickbeta.functions.numeric import finite, is_finite
from brickbeta.operators.lookups import attach_scalars
from brickbeta.operators.series import (
    get_day_end_values,
    drop_unkeyed_quotes,
    with_lagged_columns,
)
from brickbeta.operators.skew import split_hot_keys
from brickbeta.schemas import QUOTE_KEY, QUOTE_VALUE_COLUMNS
from brickbeta.storage.scratch import checkpoint

MIN_STALE_DAYS = 5

# Sketch sizes for a standard error near 0.5% in distinct counts, and a rank error below 0.3% in quantiles.
_DISTINCT_SKETCH_BITS = 15
_QUANTILE_SKETCH_SIZE = 1000


def compute_history_coverage(
    prices: DataFrame, short_history_months: int = SHORT_HISTORY_MONTHS
) -> DataFrame:
    """Compute each ticker's share of all rows, history length and gaps in monthly coverage."""
    monthly_counts = (
        drop_unkeyed_quotes(prices)
        .groupBy("ticker", month_start("quoted_at").alias("month"))
        .count()
    )
    gap = zeroifnull(month_number("month") - month_number("prev_month") - 1).cast(
        "bigint"
    )
    ticker_stats = checkpoint(
        with_lagged_columns(monthly_counts, ["month"])
        .groupBy("ticker")
        .agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_months"),
            month_label(F.min("month")).alias("first_month"),
            month_label(F.max("month")).alias("last_month"),
            F.sum(gap).alias("missing_months"),
            F.max(gap).alias("longest_gap"),
        )
    )
    return attach_scalars(
        ticker_stats, ticker_stats.agg(F.sum("n_rows").alias("all_rows"))
    ).select(
        "ticker",
        "n_rows",
        (col("n_rows") / col("all_rows")).alias("row_share"),
        *ticker_stats.columns[2:],
        (col("n_months") < short_history_months).alias("is_short"),
    )


def audit_price_quality(prices: DataFrame) -> DataFrame:
    """Count missing values, invalid values, duplicates and conflicts per ticker, including the null ticker.

    Rows with the same ticker and timestamp are compared in one task, except for hot keys, which are pre-aggregated.
    This avoids skew from heavily quoted tickers, null timestamps or large numbers of duplicates.
    """
    close = finite(col("close_price"))
    checks = {
        "n_no_time": col("quoted_at").isNull(),
        "n_no_close": close.isNull(),
        "n_nonpositive_close": close <= 0,
        "n_high_below_low": finite(col("high_price")) < finite(col("low_price")),
        "n_negative_volume": col("volume") < 0,
    }
    regular_rows, hot_key_rows = split_hot_keys(
        prices.select(*QUOTE_KEY, *QUOTE_VALUE_COLUMNS), *QUOTE_KEY
    )
    counts = _count_issues_per_row(regular_rows, close, checks).unionByName(
        _count_issues_per_timestamp(hot_key_rows, close, checks)
    )
    totals = (F.sum(name).alias(name) for name in ("n_rows", *checks, "n_repeats"))
    return counts.groupBy("ticker").agg(
        *totals, count_if("has_conflict").alias("n_conflicts")
    )


def _count_issues_per_row(
    prices: DataFrame, close: Column, checks: Mapping[str, Column]
) -> DataFrame:
    """Count issues per row with one shuffle and one sort. A conflict is flagged only on the first row of its key."""
    ordered_window = Window.partitionBy(*QUOTE_KEY).orderBy(*QUOTE_VALUE_COLUMNS)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_no = row_number().over(ordered_window)
    closes_differ = F.min(close).over(full_window) < F.max(close).over(full_window)
    # Repartition explicitly, since the window's implicit shuffle would include the finite close as an extra column.
    return prices.repartition(*QUOTE_KEY).select(
        "ticker",
        lit(1).alias("n_rows"),
        *(
            when(has_issue, 1).otherwise(0).alias(name)
            for name, has_issue in checks.items()
        ),
        (row_no > rank().over(ordered_window)).cast("int").alias("n_repeats"),
        (col("quoted_at").isNotNull() & (row_no == 1) & closes_differ).alias(
            "has_conflict"
        ),
    )


def _count_issues_per_timestamp(
    prices: DataFrame, close: Column, checks: Mapping[str, Column]
) -> DataFrame:
    """Count issues per ticker and timestamp. Both steps use map-side partial aggregation, which suits hot keys."""

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    distinct_rows = prices.groupBy(*QUOTE_KEY, *QUOTE_VALUE_COLUMNS).count()
    counts = distinct_rows.groupBy(*QUOTE_KEY).agg(
        F.sum("count").alias("n_rows"),
        *(
            count_rows_where(has_issue).alias(name)
            for name, has_issue in checks.items()
        ),
        F.sum(col("count") - 1).alias("n_repeats"),
        (col("quoted_at").isNotNull() & (F.min(close) < F.max(close))).alias(
            "has_conflict"
        ),
    )
    return counts.drop("quoted_at")


def reconcile_deliveries(
    delivered: DataFrame, prices: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Reconcile delivered closes with the price table, counting total, new and conflicting days per source and ticker.

    A day conflicts when its lowest or highest close differs from the table's by more than the relative ``tolerance``.
    """
    stored = drop_unkeyed_quotes(prices).withColumn("trade_date", to_date("quoted_at"))
    daily_key = ["ticker", "trade_date"]

    def get_daily_range(quotes: DataFrame, key: list[str], alias: str) -> DataFrame:
        close_range = struct(
            F.min("close_price").alias("low"), F.max("close_price").alias("high")
        )
        return (
            quotes.filter(is_finite(col("close_price")))
            .groupBy(*key)
            .agg(close_range.alias(alias))
        )

    def exceeds_tolerance(field: str) -> Column:
        return F.abs(
            col("delivered")[field] - col("stored")[field]
        ) > tolerance * F.abs(col("stored")[field])

    daily_ranges = get_daily_range(delivered, ["source", *daily_key], "delivered").join(
        get_daily_range(stored, daily_key, "stored"), daily_key, "left"
    )
    return daily_ranges.groupBy("source", "ticker").agg(
        count("*").alias("n_days"),
        count_if(col("stored").isNull()).alias("n_new_days"),
        count_if(exceeds_tolerance("low") | exceeds_tolerance("high")).alias(
            "n_conflicting_days"
        ),
    )


def find_stale_runs(prices: DataFrame, min_days: int = MIN_STALE_DAYS) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive observed days on which a ticker had exactly the same close.

    Nearly every day starts a new run, so grouping by run would build a hash table of almost all of a task's rows.
    Instead, the start of each run is forward-filled and only the run's last row is kept.
    """
    daily = get_day_end_values(
        drop_unkeyed_quotes(prices).filter(is_finite(col("close_price"))), "close_price"
    )
    daily = with_lagged_columns(daily, ["close_price"], order="trade_date")
    ticker_window = Window.partitionBy("ticker").orderBy("trade_date")
    close = col("close_price")
    daily = daily.withColumns(
        {
            "day_no": row_number().over(ticker_window),
            "next_close": lead(close).over(ticker_window),
        }
    )
    run_start = when(
        ~close.eqNullSafe(col("prev_close_price")),
        struct("day_no", "trade_date", "close_price"),
    )
    cumulative_window = ticker_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    daily = daily.withColumn(
        "first", last(run_start, ignorenulls=True).over(cumulative_window)
    )
    runs = daily.filter(~close.eqNullSafe(col("next_close"))).select(
        "ticker",
        col("first.trade_date").alias("start_date"),
        col("trade_date").alias("end_date"),
        (col("day_no") - col("first.day_no") + 1).cast("bigint").alias("n_days"),
        col("first.close_price").alias("close_price"),
    )
    return runs.filter(col("n_days") >= min_days)


def _build_monthly_sketches(prices: DataFrame) -> DataFrame:
    positive_volume = when(col("volume") > 0, col("volume"))
    by_month = drop_unkeyed_quotes(prices).groupBy(
        month_start("quoted_at").alias("month")
    )
    return by_month.agg(
        count("*").alias("n_rows"),
        count(positive_volume).alias("n_volumes"),
        # Hash first so that an empty ticker is counted; the HLL sketch skips empty strings.
        hll_sketch_agg(xxhash64("ticker"), _DISTINCT_SKETCH_BITS).alias("assets"),
        kll_sketch_agg_bigint(positive_volume, _QUANTILE_SKETCH_SIZE).alias("volumes"),
    )


def estimate_market_activity(prices: DataFrame) -> DataFrame:
    """Count rows and estimate distinct assets and volume percentiles per month, per year and overall.

    Sketches are built once per month, then merged for the yearly and overall rollups.
    """

    def estimate_volume_quantile(quantile: float) -> Column:
        merged_sketch = kll_merge_agg_bigint("volumes", _QUANTILE_SKETCH_SIZE)
        return when(
            F.sum("n_volumes") > 0,
            kll_sketch_get_quantile_bigint(merged_sketch, lit(quantile)),
        )

    metrics = {
        "n_rows": F.sum("n_rows"),
        "approx_assets": hll_sketch_estimate(hll_union_agg("assets")),
        "volume_p50": estimate_volume_quantile(0.5),
        "volume_p99": estimate_volume_quantile(0.99),
    }
    monthly_sketches = _build_monthly_sketches(prices).withColumn(
        "year", date_format("month", "yyyy")
    )
    periods = monthly_sketches.rollup("year", "month").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    period_name = coalesce(month_label("month"), "year", lit("all"))
    return periods.filter(col("n_rows") > 0).select(
        period_name.alias("period_name"), *metrics
    )
