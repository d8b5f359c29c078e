"""Alternative market indices: per-sector, turnover-weighted and repeat-sales."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, exp, when

from brickbeta.defaults import BASE_LEVEL, BASE_MONTH
from brickbeta.functions.aggregates import latest
from brickbeta.functions.months import month_start
from brickbeta.functions.numeric import is_positive, log_growth
from brickbeta.operators.indices import cross_sectional_mean, with_index
from brickbeta.operators.outliers import filter_iqr_outliers
from brickbeta.operators.relational import drop_incomplete
from brickbeta.operators.returns import (
    RETURN_COLUMN,
    month_ends,
    compute_monthly_returns,
    with_returns,
)
from brickbeta.operators.series import drop_unkeyed_quotes, with_lagged_columns
from brickbeta.storage.scratch import checkpoint


def build_sector_indices(
    prices: DataFrame, listings: DataFrame, base_month: str = BASE_MONTH
) -> DataFrame:
    """Build an equal-weighted index per sector. IQR outlier bounds are computed across the whole market."""
    # Join the sectors before checkpointing, while the returns are still partitioned by ticker.
    returns = (
        compute_monthly_returns(prices)
        .join(listings, "ticker", "left")
        .select("sector", "month", RETURN_COLUMN)
    )
    valid_returns = drop_incomplete(
        filter_iqr_outliers(checkpoint(returns), RETURN_COLUMN), ["sector"]
    )
    return with_index(
        cross_sectional_mean(valid_returns, by=["sector"]),
        "avg_return",
        "sector_index",
        base_month,
        by=["sector"],
    )


def build_turnover_weighted_index(
    prices: DataFrame, base_month: str = BASE_MONTH
) -> DataFrame:
    """Build a market index that weights each return by the asset's turnover (traded value) in the previous month."""
    quotes = drop_unkeyed_quotes(prices).withColumn(
        "price", when(is_positive(col("adj_close")), col("adj_close"))
    )
    close = col("close_price")
    volume = col("volume")
    monthly = quotes.groupBy("ticker", month_start("quoted_at").alias("month")).agg(
        latest("quoted_at", "price")["price"].alias("price"),
        F.sum(when(is_positive(close) & (volume > 0), close * volume)).alias(
            "turnover"
        ),
    )
    weight = when(add_months("prev_month", 1) == col("month"), col("prev_turnover"))
    valid_prices = drop_incomplete(
        with_lagged_columns(monthly, ["month", "turnover"]).withColumn(
            "weight", weight
        ),
        ["price"],
    )
    returns = checkpoint(
        drop_incomplete(with_returns(valid_prices), [RETURN_COLUMN]).select(
            "month", RETURN_COLUMN, "weight"
        )
    )
    valid_returns = drop_incomplete(
        filter_iqr_outliers(returns, RETURN_COLUMN), ["weight"]
    )
    weighted_mean = F.sum(col(RETURN_COLUMN) * col("weight")) / F.sum("weight")
    market_returns = valid_returns.groupBy("month").agg(
        count("*").alias("n_assets"), weighted_mean.alias("weighted_return")
    )
    return with_index(market_returns, "weighted_return", "stock_index", base_month)


def build_repeat_sales_index(
    prices: DataFrame, base_month: str = BASE_MONTH
) -> DataFrame:
    """Build a market index using the repeat-sales regression of Bailey, Muth and Nourse (1963).

    Each pair of consecutive prices of an asset estimates the change in the log index between their months, so a
    return that spans a gap is distributed over the months it covers. Spark aggregates these price pairs by start and
    end month. The result size is bounded by the date range, not the number of assets, so the regression is solved in
    a single task.
    """
    price_pairs = drop_incomplete(
        with_lagged_columns(month_ends(prices), ["month", "price"]), ["prev_month"]
    )
    pair_totals = price_pairs.groupBy("prev_month", "month").agg(
        count("*").alias("n_links"),
        F.sum(log_growth(col("price") / col("prev_price"))).alias("log_change"),
    )
    schema = "month date, n_links bigint, level double"
    log_levels = pair_totals.groupBy().applyInArrow(
        lambda table: _solve_levels(table, base_month), schema
    )
    return log_levels.select(
        "month", "n_links", (BASE_LEVEL * exp("level")).alias("stock_index")
    )


def _solve_levels(pair_totals: pa.Table, base_month: str) -> pa.Table:
    """Solve the normal equations for the log index levels of the months connected to the base month.

    The coefficient matrix is the graph Laplacian, with months as nodes and price pairs as edges.
    """
    endpoints = np.stack(
        [pair_totals["prev_month"].to_numpy(), pair_totals["month"].to_numpy()]
    )
    months, (start_idx, end_idx) = np.unique(endpoints, return_inverse=True)
    adjacency = np.zeros((len(months), len(months)), dtype=np.int64)
    adjacency[start_idx, end_idx] = adjacency[end_idx, start_idx] = pair_totals[
        "n_links"
    ].to_numpy()
    log_change = pair_totals["log_change"].to_numpy()
    net_change = np.bincount(end_idx, log_change, len(months)) - np.bincount(
        start_idx, log_change, len(months)
    )

    is_base = months == np.datetime64(f"{base_month}-01")
    is_connected, frontier = is_base, is_base
    while frontier.any():
        frontier = adjacency[frontier].any(axis=0) & ~is_connected
        is_connected = is_connected | frontier

    is_unknown = is_connected & ~is_base
    n_links = adjacency.sum(axis=0)
    log_levels = np.zeros(len(months))
    log_levels[is_unknown] = np.linalg.solve(
        (np.diag(n_links) - adjacency)[np.ix_(is_unknown, is_unknown)],
        net_change[is_unknown],
    )
    return pa.table({"month": months, "n_links": n_links, "level": log_levels}).filter(
        is_connected
    )
