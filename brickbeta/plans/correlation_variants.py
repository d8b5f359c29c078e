"""Variants of the housing correlation: lagged, segmented, rank-based, resampled and against other index series.

Once the monthly rows are partitioned by ticker, the index is broadcast and every grouping key includes the ticker.
Exploding rows by lag, series or year therefore adds no shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bool_or,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    min_by,
    month,
    rank,
    row_number,
    sequence,
    stack,
    stddev_pop,
    struct,
    when,
)

from brickbeta.defaults import MIN_STDDEV
from brickbeta.functions.aggregates import (
    centred_moments,
    pearson,
    pearson_from_moments,
)
from brickbeta.functions.months import month_number, month_start
from brickbeta.functions.numeric import round_for_ties, is_finite, safe_ratio
from brickbeta.operators.correlation import (
    CHANGE_COLUMNS,
    pair_changes_on_shared_months,
    filter_complete_pairs,
    drop_undefined,
    filter_min_observations,
    pearson_by_key,
)
from brickbeta.operators.joins import join_on_month
from brickbeta.operators.lookups import join_lookup
from brickbeta.operators.ordering import with_group_position
from brickbeta.operators.quantiles import exact_median
from brickbeta.operators.relational import drop_incomplete, spread
from brickbeta.operators.returns import compute_index_changes, compute_one_month_changes
from brickbeta.operators.series import monthly_average, pct_change, drop_unkeyed_quotes
from brickbeta.storage.scratch import checkpoint

# First and last year of the housing downturn, inclusive.
SLUMP_YEARS = (2007, 2012)


def _correlate_at_lags(
    changes: DataFrame, key_col: str, index: DataFrame, max_lag: int
) -> DataFrame:
    """Correlate each key's changes with the index changes ``lag_months`` later.

    ``is_best`` flags the lag with the highest absolute correlation.
    """
    index_lags = compute_index_changes(index).withColumn(
        "lag_months", explode(sequence(lit(-max_lag), lit(max_lag)))
    )
    shifted_index = index_lags.withColumn(
        "month", add_months("month", -col("lag_months"))
    )
    correlations = filter_min_observations(
        pearson_by_key(
            join_on_month(changes, shifted_index), key=[key_col, "lag_months"]
        )
    )
    rank_window = Window.partitionBy(key_col).orderBy(
        round_for_ties(F.abs("pearson_r")).desc(), "lag_months"
    )
    is_best = (row_number().over(rank_window) == 1) & col("pearson_r").isNotNull()
    return correlations.withColumn("is_best", is_best)


def by_lag(prices: DataFrame, index: DataFrame, max_lag: int = 12) -> DataFrame:
    """Correlate each asset with the index at every lag. A positive lag means that the asset leads."""
    return _correlate_at_lags(
        compute_one_month_changes(prices), "ticker", index, max_lag
    )


def _with_sector(changes: DataFrame, listings: DataFrame) -> DataFrame:
    return changes.join(
        drop_incomplete(listings, ["sector"]).select("ticker", "sector"), "ticker"
    )


def _compute_sector_medians(checkpointed_changes: DataFrame) -> DataFrame:
    return exact_median(
        checkpointed_changes, "asset_change", ["sector", "month"], "asset_change"
    )


def correlate_by_sector(
    prices: DataFrame, index: DataFrame, listings: DataFrame
) -> DataFrame:
    """Correlate the median monthly change of each sector's assets with the index."""
    index_changes = compute_index_changes(index)
    changes = checkpoint(
        _with_sector(
            join_on_month(
                compute_one_month_changes(prices), index_changes, "left_semi"
            ),
            listings,
        )
    )
    correlations = filter_min_observations(
        pearson_by_key(
            join_on_month(_compute_sector_medians(changes), index_changes),
            key=["sector"],
        )
    )
    return (
        changes.groupBy("sector")
        .agg(count_distinct("ticker").alias("n_assets"))
        .join(correlations, "sector")
    )


def correlate_by_sector_and_lag(
    prices: DataFrame, index: DataFrame, listings: DataFrame, max_lag: int = 24
) -> DataFrame:
    """Correlate each sector's median change with the index at every lag. Useful when single assets are too noisy."""
    medians = _compute_sector_medians(
        checkpoint(
            _with_sector(compute_one_month_changes(prices), listings).drop("ticker")
        )
    )
    return _correlate_at_lags(medians, "sector", index, max_lag)


def correlate_by_period(
    pairs: DataFrame, slump_years: tuple[int, int] = SLUMP_YEARS
) -> DataFrame:
    """Correlate the pairs before, during and after ``slump_years``, assigning each pair by its later month."""
    start_year, end_year = slump_years
    year = F.year("month")
    period = (
        when(year < start_year, f"to_{start_year - 1}")
        .when(year > end_year, f"from_{end_year + 1}")
        .otherwise(f"{start_year}_{end_year}")
    )
    return filter_min_observations(
        pearson_by_key(
            pairs.withColumn("period_name", period), key=["ticker", "period_name"]
        )
    )


def correlate_levels_and_changes(pairs: DataFrame) -> DataFrame:
    """Correlate both levels and changes per ticker. A shared trend inflates the correlation of levels."""

    def has_sufficient_variance(column: str) -> Column:
        return stddev_pop(column) >= MIN_STDDEV * greatest(lit(1.0), F.abs(avg(column)))

    def safe_pearson(x: str, y: str) -> Column:
        return when(
            has_sufficient_variance(x) & has_sufficient_variance(y), pearson(x, y)
        )

    correlations = pairs.groupBy("ticker").agg(
        count("*").alias("n_months"),
        safe_pearson(*CHANGE_COLUMNS.keys()).alias("r_level"),
        safe_pearson(*CHANGE_COLUMNS.values()).alias("r_change"),
    )
    return filter_min_observations(correlations)


def rolling(prices: DataFrame, index: DataFrame, window_months: int = 36) -> DataFrame:
    """Compute each ticker's rolling correlation over the ``window_months`` calendar months ending at each pair."""
    pairs = pair_changes_on_shared_months(
        spread(monthly_average(prices), "ticker"), index
    )
    trailing_window = (
        Window.partitionBy("ticker")
        .orderBy("month_no")
        .rangeBetween(1 - window_months, Window.currentRow)
    )
    # Spark recomputes a window aggregate for every reference to it, so project each one into a column first.
    moments = centred_moments("asset_change", "index_change")
    window_aggregates = {
        name: aggregate.over(trailing_window)
        for name, aggregate in {"n_months": count("*"), **moments}.items()
    }
    rolling_stats = filter_min_observations(
        pairs.withColumn("month_no", month_number("month")).withColumns(
            window_aggregates
        )
    )
    return rolling_stats.select(
        "ticker",
        "month",
        "n_months",
        pearson_from_moments(*map(col, moments)).alias("pearson_r"),
    )


def _compute_period_means(
    df: DataFrame, time_col: str, value_col: str, output_col: str, key_cols: list[str]
) -> DataFrame:
    """Average the finite values per key, ``horizon`` and ``period``. Years are rolled up from quarterly aggregates."""
    quarter = (F.year(time_col) * 4 + F.quarter(time_col) - 1).alias("quarter")
    quarterly = df.filter(is_finite(col(value_col))).groupBy(*key_cols, quarter)
    quarterly = quarterly.agg(F.sum(value_col).alias("total"), count("*").alias("n"))
    if key_cols:
        quarterly = quarterly.repartition(*key_cols)
    period_by_horizon = create_map(
        lit("quarter"), col("quarter"), lit("year"), expr("quarter div 4")
    )
    grouped = quarterly.select(
        "*", explode(period_by_horizon).alias("horizon", "period")
    ).groupBy(*key_cols, "horizon", "period")
    return grouped.agg((F.sum("total") / F.sum("n")).alias(output_col))


def correlate_by_horizon(prices: DataFrame, housing: DataFrame) -> DataFrame:
    """Correlate quarter-over-quarter and year-over-year changes, using only consecutive calendar periods."""
    assets = _compute_period_means(
        drop_unkeyed_quotes(prices), "quoted_at", "close_price", "avg_close", ["ticker"]
    )
    index = _compute_period_means(
        housing, "record_date", "housing_index", "index_value", []
    )
    # The index has only five rows per calendar year, so it is safe to broadcast.
    aligned = assets.join(broadcast(index), ["horizon", "period"])
    changes = pct_change(
        aligned, CHANGE_COLUMNS, key=["ticker", "horizon"], order="period"
    )
    pairs = filter_complete_pairs(
        changes.filter(col("period") == col("prev_period") + 1)
    )
    return filter_min_observations(
        pearson_by_key(pairs, key=["ticker", "horizon"])
    ).withColumnRenamed("n_months", "n_periods")


def compute_spearman_correlations(pairs: DataFrame) -> DataFrame:
    """Compute Spearman's rank correlation per ticker, using average ranks for ties."""

    def average_rank(column: str) -> Column:
        rank_window = Window.partitionBy("ticker").orderBy(column)
        return (rank().over(rank_window) + count("*").over(rank_window)) / 2

    rounded = pairs.select(
        "ticker",
        *(round_for_ties(column).alias(column) for column in CHANGE_COLUMNS.values()),
    )
    ranks = rounded.select(
        "ticker",
        *(average_rank(column).alias(column) for column in CHANGE_COLUMNS.values()),
    )
    return filter_min_observations(pearson_by_key(ranks)).withColumnRenamed(
        "pearson_r", "spearman_r"
    )


def correlate_by_seasonal_adjustment(
    prices: DataFrame, unadjusted: DataFrame, adjusted: DataFrame
) -> DataFrame:
    """Correlate each asset with the unadjusted and seasonally adjusted indices over the same months."""
    joined_indices = join_on_month(
        unadjusted.withColumnRenamed("index_value", "unadjusted"),
        adjusted.withColumnRenamed("index_value", "adjusted"),
    )
    change_columns = {
        "avg_close": "asset_change",
        "unadjusted": "unadjusted_change",
        "adjusted": "adjusted_change",
    }
    changes = pct_change(
        join_on_month(
            drop_incomplete(monthly_average(prices), ["avg_close"]), joined_indices
        ),
        change_columns,
    )
    correlations = (
        drop_incomplete(changes, list(change_columns.values()))
        .groupBy("ticker")
        .agg(
            count("*").alias("n_months"),
            pearson("asset_change", "unadjusted_change").alias("r_unadjusted"),
            pearson("asset_change", "adjusted_change").alias("r_adjusted"),
        )
    )
    return filter_min_observations(correlations)


def correlate_by_series_and_vintage(
    prices: DataFrame, releases: DataFrame
) -> DataFrame:
    """Correlate each asset with the ``first`` release and the ``latest`` revision of every index series."""
    release_order = struct("released_at", "release_id")
    vintages = (
        releases.filter(is_finite(col("index_value")))
        .groupBy("series_name", month_start("record_date").alias("month"))
        .agg(
            min_by("index_value", release_order).alias("first"),
            max_by("index_value", release_order).alias("latest"),
        )
    )
    monthly = spread(drop_incomplete(monthly_average(prices), ["avg_close"]), "ticker")
    aligned = join_lookup(monthly, vintages, ["month"])
    # Both vintages cover the same months, so compute their changes in one window and unpivot afterwards.
    change_columns = {
        "avg_close": "asset_change",
        "first": "first_change",
        "latest": "latest_change",
    }
    changes = pct_change(aligned, change_columns, key=["ticker", "series_name"])
    stacked_vintages = stack(
        lit(2), lit("first"), "first_change", lit("latest"), "latest_change"
    )
    pairs = filter_complete_pairs(
        changes.select("*", stacked_vintages.alias("vintage", "index_change"))
    )
    return filter_min_observations(
        pearson_by_key(pairs, key=["ticker", "series_name", "vintage"])
    )


def run_quintile_backtest(
    prices: DataFrame, index: DataFrame, lookback_years: int = 3
) -> DataFrame:
    """Form quintiles by trailing correlation each December and compute their mean monthly change in the next year."""
    changes = join_on_month(
        compute_one_month_changes(prices), compute_index_changes(index), "left"
    )
    # Each change is in the lookback window of its own and later formation years, and is a forward change for the
    # previous formation year.
    exploded = changes.withColumn(
        "years_ahead", explode(sequence(lit(-1), lit(lookback_years - 1)))
    )
    is_lookback_pair = (col("years_ahead") >= 0) & col("index_change").isNotNull()
    forward_change = when(col("years_ahead") < 0, col("asset_change"))
    asset_stats = exploded.groupBy(
        "ticker", (F.year("month") + col("years_ahead")).alias("formation_year")
    ).agg(
        bool_or((col("years_ahead") == 0) & (month("month") == 12)).alias(
            "trades_in_december"
        ),
        count_if(is_lookback_pair).alias("n_months"),
        pearson(
            *(when(is_lookback_pair, col(column)) for column in CHANGE_COLUMNS.values())
        ).alias("pearson_r"),
        F.sum(forward_change).alias("outcome_sum"),
        count(forward_change).alias("n_outcomes"),
    )
    eligible = drop_undefined(
        filter_min_observations(asset_stats.filter("trades_in_december"))
    )
    scored = eligible.withColumn("score", round_for_ties("pearson_r"))
    ranked = with_group_position(scored, "formation_year", ["score", "ticker"], "place")
    quintile = expr("5 * (place - 1) div group_size + 1").cast("int")
    return ranked.groupBy("formation_year", quintile.alias("quintile")).agg(
        count("*").alias("n_assets"),
        avg("pearson_r").alias("avg_r"),
        safe_ratio(F.sum("outcome_sum"), F.sum("n_outcomes")).alias("next_avg_change"),
    )
