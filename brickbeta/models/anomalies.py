"""Quote anomaly detection based on each asset's daily volatility."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    datediff,
    floor,
    get,
    greatest,
    lead,
    lit,
    log,
    nullifzero,
    percentile,
    size,
    sort_array,
    sqrt,
    struct,
    to_date,
    when,
)

from brickbeta.functions.numeric import is_positive
from brickbeta.operators.lookups import join_lookup
from brickbeta.operators.series import drop_unkeyed_quotes

# Converts the median absolute deviation (MAD) of a normal variable to its standard deviation.
_MAD_TO_STDDEV = 1.4826
# Lower bound on daily volatility, and the fallback for an asset whose price never changes.
_MIN_VOLATILITY, _DEFAULT_VOLATILITY = 0.002, 0.02
# Dividends shift the ratio of close to adjusted close by a few percent; a five-for-four split exceeds this threshold.
_MIN_SPLIT_LOG_RETURN = math.log(1.2)
# Days on each side of the rolling median window, enough to be robust to three consecutive bad days.
_WINDOW_RADIUS_DAYS = 7


def score_quotes(prices: DataFrame, threshold: float = 8.0) -> DataFrame:
    """Compute an ``anomaly_score`` and a ``verdict`` for each quote.

    The score is the absolute log return from ``previous_close``, the last trusted daily close, divided by the asset's
    volatility over the same number of days. The verdicts are:

    * ``invalid``: the close is missing, not finite or not positive, and has no score;
    * ``bad_tick``: far above or far below both the previous and next closes, alone or in a short run;
    * ``split``: a persistent jump in the close relative to the adjusted close;
    * ``real_move``: a jump confirmed by later closes;
    * ``unconfirmed``: a jump or suspected split with no later close yet;
    * ``normal``: everything else.
    """
    close = col("close_price")
    adj_close = col("adj_close")
    is_valid = coalesce(is_positive(close), lit(False))
    adjustment = when(is_valid & is_positive(adj_close), log(close / adj_close))
    quotes = drop_unkeyed_quotes(prices).withColumns(
        {"day": to_date("quoted_at"), "adjustment": adjustment}
    )
    daily_stats = _with_trusted_neighbours(
        _flag_spikes(_get_daily_closes(quotes.filter(is_valid)), threshold)
    )
    enriched_quotes = join_lookup(quotes, daily_stats, ["ticker", "day"], "left")

    score = F.abs(
        coalesce(
            _standardised_return("before"), _standardised_return("after"), lit(0.0)
        )
    )
    return enriched_quotes.select(
        "ticker",
        "quoted_at",
        "close_price",
        col("before.close_price").alias("previous_close"),
        when(is_valid, score).alias("anomaly_score"),
        when(is_valid, _classify_quote(score, threshold))
        .otherwise("invalid")
        .alias("verdict"),
    )


def _classify_quote(score: Column, threshold: float) -> Column:
    is_jump = score > threshold
    adjustment_change = col("adjustment") - col("before.adjustment")
    is_split = (F.abs(adjustment_change) > _MIN_SPLIT_LOG_RETURN) & (
        F.abs(_log_return("before") - adjustment_change) < F.abs(adjustment_change)
    )
    return (
        when(
            col("before").isNull(),
            when(is_jump & col("is_spike"), "bad_tick").otherwise("normal"),
        )
        .when(_is_local_outlier(threshold), "bad_tick")
        .when((is_jump | is_split) & col("after").isNull(), "unconfirmed")
        .when(is_split, "split")
        .when(is_jump, "real_move")
        .otherwise("normal")
    )


def _log_return(side: str) -> Column:
    """Return the log ratio of a row's close to the reference close in ``side``, such as ``before`` or ``after``."""
    return log(col("close_price") / col(f"{side}.close_price"))


def _daily_log_return(side: str) -> Column:
    return _log_return(side) / sqrt(
        greatest(F.abs(datediff("day", f"{side}.day")), lit(1))
    )


def _standardised_return(side: str) -> Column:
    return _daily_log_return(side) / col("volatility")


def _is_local_outlier(
    threshold: float, sides: tuple[str, str] = ("before", "after")
) -> Column:
    """Check whether a close is far above or far below both reference closes."""
    z1, z2 = map(_standardised_return, sides)
    return coalesce(
        ((z1 > threshold) & (z2 > threshold)) | ((z1 < -threshold) & (z2 < -threshold)),
        lit(False),
    )


def _get_daily_closes(quotes: DataFrame) -> DataFrame:
    """Return the last close per ticker and day, with a ``point`` struct for comparisons across days."""
    latest_quote = F.max(struct("quoted_at", "close_price", "adjustment"))
    daily_closes = (
        quotes.groupBy("ticker", "day")
        .agg(latest_quote.alias("last"))
        .select("ticker", "day", "last.*")
    )
    return daily_closes.withColumn("point", struct("close_price", "day", "adjustment"))


def _median_point(points_col: str) -> Column:
    return get(sort_array(points_col), floor(size(points_col) / 2).cast("int"))


def _flag_spikes(daily_closes: DataFrame, threshold: float) -> DataFrame:
    """Add each ticker's daily ``volatility`` and an ``is_spike`` flag for each day.

    A spike is an outlier against both the centred rolling median and the median of the following days. The first
    tracks a level shift immediately; the second avoids flagging a level shift near the end of the history.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("day")
    unbounded_window = ticker_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    windows = {
        "around": ticker_window.rowsBetween(-_WINDOW_RADIUS_DAYS, _WINDOW_RADIUS_DAYS),
        "later": ticker_window.rowsBetween(1, _WINDOW_RADIUS_DAYS),
    }
    points = {
        name: collect_list("point").over(window) for name, window in windows.items()
    }
    daily_closes = daily_closes.withColumns(
        {**points, "after": lead("point").over(ticker_window)}
    )
    daily_closes = daily_closes.withColumns(
        {name: _median_point(name) for name in windows}
    )
    # Exclude zero returns, otherwise stale prices would understate volatility and inflate later scores.
    median_abs_return = percentile(
        nullifzero(F.abs(_daily_log_return("after"))), 0.5
    ).over(unbounded_window)
    volatility = coalesce(median_abs_return * _MAD_TO_STDDEV, lit(_DEFAULT_VOLATILITY))
    daily_closes = daily_closes.withColumn(
        "volatility", greatest(volatility, lit(_MIN_VOLATILITY))
    )
    return daily_closes.withColumn(
        "is_spike", _is_local_outlier(threshold, ("around", "later"))
    )


def _with_trusted_neighbours(daily_closes: DataFrame) -> DataFrame:
    """Add the nearest non-spike points ``before`` and ``after`` each day, per ticker."""
    window_clause = "IGNORE NULLS OVER (PARTITION BY ticker ORDER BY day)"
    return daily_closes.withColumn(
        "trusted", when(~col("is_spike"), col("point"))
    ).selectExpr(
        "ticker",
        "day",
        "volatility",
        "is_spike",
        f"lag(trusted) {window_clause} AS before",
        f"lead(trusted) {window_clause} AS after",
    )
