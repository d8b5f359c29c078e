"""Per-asset time series: daily bars, forward-filled prices, returns, drawdowns and volatility."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    lead,
    lit,
    product,
    rank,
    row_number,
    sequence,
    sqrt,
    struct,
    to_date,
    try_divide,
    try_sum,
    when,
    year,
    zeroifnull,
)

from brickbeta.defaults import BASE_MONTH
from brickbeta.functions.aggregates import earliest_observation, latest
from brickbeta.functions.months import month_number, month_start
from brickbeta.functions.numeric import (
    round_for_ties,
    finite,
    growth_multiplier,
    is_positive,
    log_growth,
    rebase,
)
from brickbeta.operators.indices import base_value, compound_growth
from brickbeta.operators.joins import join_on_month
from brickbeta.operators.relational import drop_incomplete
from brickbeta.operators.returns import (
    RETURN_COLUMN,
    month_ends,
    compute_monthly_returns,
)
from brickbeta.operators.series import (
    clean_prices,
    get_day_end_values,
    drop_unkeyed_quotes,
    with_lagged_columns,
)
from brickbeta.operators.skew import split_hot_keys
from brickbeta.schemas import PRICE_COLUMNS

# Bounds on the day-over-day ratio of the adjustment factor. Ratios inside UNCHANGED_RATIO_BOUNDS are rounding noise,
# and ratios at or beyond SPLIT_RATIO_BOUNDS are splits or reverse splits.
UNCHANGED_RATIO_BOUNDS = (0.999, 1.001)
SPLIT_RATIO_BOUNDS = (0.8, 1.2)


def build_daily_bars(prices: DataFrame) -> DataFrame:
    """Aggregate deduplicated quotes into one OHLCV bar per ticker and day.

    Non-finite prices and negative volumes are treated as null. Quotes are shuffled once, by ticker and day. To avoid
    skew, hot keys are instead distributed across all tasks and partially aggregated before being merged.
    """
    # Adding zero normalizes -0.0 to 0.0, so the result does not depend on which duplicate is kept.
    cleaned_columns = {column: finite(col(column)) + 0.0 for column in PRICE_COLUMNS}
    cleaned_columns["volume"] = when(col("volume") >= 0, col("volume"))
    trade_date = to_date("quoted_at")
    regular_quotes, hot_quotes = split_hot_keys(
        drop_unkeyed_quotes(prices).withColumns(cleaned_columns), "ticker", trade_date
    )
    return _aggregate_bars(
        _deduplicate_daily_quotes(regular_quotes, trade_date)
    ).unionByName(
        _aggregate_bars(hot_quotes.distinct().withColumn("trade_date", trade_date))
    )


def _deduplicate_daily_quotes(quotes: DataFrame, trade_date: Column) -> DataFrame:
    """Deduplicate quotes, leaving them partitioned and sorted by ticker and ``trade_date``.

    The bar aggregation needs this sort anyway, whereas ``distinct`` would also hold each task's quotes in two hash
    tables.
    """
    dedup_window = Window.partitionBy("ticker", "trade_date").orderBy(
        *quotes.drop("ticker").columns
    )
    is_duplicate = row_number().over(dedup_window) > rank().over(dedup_window)
    partitioned = quotes.repartition("ticker", trade_date).withColumn(
        "trade_date", trade_date
    )
    return (
        partitioned.withColumn("is_copy", is_duplicate)
        .filter(~col("is_copy"))
        .drop("is_copy")
    )


def _aggregate_bars(quotes: DataFrame) -> DataFrame:
    return quotes.groupBy("ticker", "trade_date").agg(
        count("*").alias("n_quotes"),
        earliest_observation("quoted_at", "open_price")["open_price"].alias(
            "open_price"
        ),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        latest("quoted_at", "close_price")["close_price"].alias("close_price"),
        try_sum("volume").alias("volume"),
    )


def forward_fill_monthly_prices(prices: DataFrame) -> DataFrame:
    """Forward-fill gaps in each ticker's month-end prices, recording the age of each price in ``months_stale``."""
    next_month = lead("month").over(Window.partitionBy("ticker").orderBy("month"))
    observed = month_ends(prices).withColumn("next_month", next_month)
    gap_months = zeroifnull(month_number("next_month") - month_number("month") - 1)
    filled = observed.withColumn("months_stale", explode(sequence(lit(0), gap_months)))
    return filled.select(
        "ticker",
        add_months("month", "months_stale").alias("month"),
        "price",
        "months_stale",
    )


def compute_annual_returns(prices: DataFrame) -> DataFrame:
    """Compound each ticker's monthly returns per calendar year and cumulatively from its first month."""
    annual_growth = (
        compute_monthly_returns(prices)
        .groupBy("ticker", year("month").alias("calendar_year"))
        .agg(
            count("*").alias("n_returns"),
            product(growth_multiplier(col(RETURN_COLUMN))).alias("growth"),
        )
        .withColumn("log_growth", log_growth(col("growth")))
    )
    return compound_growth(
        annual_growth, col("growth"), by=["ticker"], order="calendar_year"
    )


def rebase_against_housing(
    prices: DataFrame, index: DataFrame, base_month: str = BASE_MONTH
) -> DataFrame:
    """Rebase asset prices and the housing index to 100 in the base month, and compute their ratio.

    Assets without a price in the base month are dropped.
    """
    asset_index = rebase(col("price"), base_value("price", base_month, by=["ticker"]))
    assets = drop_incomplete(
        month_ends(prices).withColumn("asset_index", asset_index), ["asset_index"]
    )
    housing_index = rebase(col("index_value"), base_value("index_value", base_month))
    housing = index.filter(is_positive(col("index_value"))).select(
        "month", housing_index.alias("housing_index")
    )
    relative_index = rebase(col("asset_index"), col("housing_index"))
    return join_on_month(assets, housing, "left").select(
        "ticker",
        "month",
        "asset_index",
        "housing_index",
        relative_index.alias("relative_index"),
    )


def compute_max_drawdowns(prices: DataFrame) -> DataFrame:
    """Return the maximum drawdown and its peak, trough and recovery months for each ticker that had a drawdown."""
    running_window = Window.partitionBy("ticker").orderBy("month")
    monthly = month_ends(prices).withColumn(
        "peak", F.max(struct("price", "month")).over(running_window)
    )
    drawdown = 100 * (1 - col("price") / col("peak.price"))
    trough_candidate = struct(
        (-round_for_ties(drawdown)).alias("deepest_first"),
        "month",
        drawdown.alias("depth"),
        "peak",
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    monthly = monthly.withColumn(
        "trough",
        F.min(when(col("price") < col("peak.price"), trough_candidate)).over(
            full_window
        ),
    )
    has_recovered = (col("month") > col("trough.month")) & (
        col("price") >= col("trough.peak.price")
    )
    drawdowns_by_ticker = drop_incomplete(monthly, ["trough"]).groupBy("ticker")
    return drawdowns_by_ticker.agg(
        F.max("trough.depth").alias("max_drawdown_pct"),
        F.max("trough.peak.month").alias("peak_month"),
        F.max("trough.month").alias("trough_month"),
        F.min(when(has_recovered, col("month"))).alias("recovery_month"),
    )


def realized_volatility(prices: DataFrame) -> DataFrame:
    """Compute realized volatility per ticker and month from log returns between consecutive observed days."""
    daily_prices = with_lagged_columns(
        get_day_end_values(clean_prices(prices)), ["price"], order="trade_date"
    )
    log_returns = drop_incomplete(daily_prices, ["prev_price"]).withColumn(
        "move", log_growth(col("price") / col("prev_price"))
    )
    return log_returns.groupBy("ticker", month_start("trade_date").alias("month")).agg(
        count("*").alias("n_moves"),
        sqrt(F.sum(col("move") * col("move"))).alias("volatility"),
        F.max(F.abs("move")).alias("largest_move"),
    )


def detect_corporate_actions(prices: DataFrame) -> DataFrame:
    """Find the days on which the adjustment factor (adjusted close / close) changes, and classify each by ``kind``."""
    quotes = drop_unkeyed_quotes(prices).filter(
        is_positive(col("close_price")) & is_positive(col("adj_close"))
    )
    latest_quote = F.max(struct("quoted_at", "close_price", "adj_close"))
    daily_factors = quotes.groupBy(
        "ticker", to_date("quoted_at").alias("trade_date")
    ).agg(
        latest_quote["close_price"].alias("close_price"),
        (latest_quote["adj_close"] / latest_quote["close_price"]).alias("factor"),
    )
    factor_changes = with_lagged_columns(
        daily_factors, ["trade_date", "close_price", "factor"], order="trade_date"
    )
    factor_changes = factor_changes.withColumn(
        "ratio", try_divide("factor", "prev_factor")
    )
    ratio = round_for_ties("ratio")
    action_kind = (
        when(ratio >= max(SPLIT_RATIO_BOUNDS), "split")
        .when(ratio <= min(SPLIT_RATIO_BOUNDS), "reverse_split")
        .when(ratio > 1, "dividend")
        .otherwise("inconsistent")
    )
    return factor_changes.filter(~ratio.between(*UNCHANGED_RATIO_BOUNDS)).select(
        "ticker",
        "trade_date",
        col("prev_trade_date").alias("previous_date"),
        "ratio",
        action_kind.alias("kind"),
        when(
            action_kind == "dividend", col("prev_close_price") * (1 - 1 / col("ratio"))
        ).alias("dividend_amount"),
    )
