"""Nearest-centroid classification of equity sectors using only returns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    sequence,
    struct,
)

from brickbeta.functions.numeric import clip, round_for_ties
from brickbeta.functions.text import code_point_sum
from brickbeta.operators.joins import join_on_month
from brickbeta.operators.lookups import join_lookup
from brickbeta.operators.relational import drop_incomplete
from brickbeta.operators.returns import RETURN_COLUMN, compute_monthly_returns
from brickbeta.storage.scratch import checkpoint

# Added to the member count when averaging a monthly sector profile, to shrink it towards the market.
_MEMBER_PSEUDOCOUNT = 2


def classify_sectors(
    prices: DataFrame,
    listings: DataFrame,
    min_returns: int = 36,
    n_folds: int = 5,
    max_return_pct: float = 25.0,
) -> DataFrame:
    """Predict each equity's sector as the one whose monthly excess returns over the market are nearest to its own.

    Equities are assigned to folds by ticker and scored only against out-of-fold sector profiles. Comparing
    ``predicted_sector`` with ``known_sector`` therefore gives a cross-validated error rate.
    """
    equities = listings.filter(col("asset_class") == "equity").select(
        "ticker",
        (code_point_sum(col("ticker")) % n_folds).cast("int").alias("fold"),
        "sector",
    )
    returns = compute_monthly_returns(prices).withColumn(
        "n_returns", count("*").over(Window.partitionBy("ticker"))
    )
    returns = returns.filter(col("n_returns") >= min_returns).join(equities, "ticker")
    clipped_returns = checkpoint(
        returns.select(
            *equities.columns,
            "month",
            clip(col(RETURN_COLUMN), max_return_pct).alias("move")
        )
    )
    market_returns = clipped_returns.groupBy("month").agg(avg("move").alias("market"))
    excess_returns = join_on_month(clipped_returns, market_returns).withColumn(
        "excess", col("move") - col("market")
    )

    profiles = checkpoint(_build_out_of_fold_profiles(excess_returns, n_folds))
    # Reduction in squared error from the profile; a larger gain means it is closer to the equity's excess returns.
    gain = F.sum(col("profile") * (2 * col("excess") - col("profile")))
    gains = (
        join_lookup(excess_returns, profiles, ["fold", "month"])
        .groupBy("ticker", "candidate")
        .agg(gain.alias("gain"))
    )
    best_sectors = gains.groupBy("ticker").agg(
        max_by("candidate", struct(round_for_ties("gain"), "candidate")).alias("best")
    )

    # If no month overlaps a labelled equity, fall back to the sector with the most observations. One row per fold.
    observation_counts = profiles.groupBy("fold", "candidate").agg(
        F.sum("n_members").alias("weight")
    )
    fallback_sectors = observation_counts.groupBy("fold").agg(
        max_by("candidate", struct("weight", "candidate")).alias("commonest")
    )
    assets = clipped_returns.select(*equities.columns).distinct()
    assets = assets.join(best_sectors, "ticker", "left").join(
        broadcast(fallback_sectors), "fold", "left"
    )
    predicted_sector = coalesce("best", "commonest")
    return assets.select(
        "ticker",
        "fold",
        col("sector").alias("known_sector"),
        predicted_sector.alias("predicted_sector"),
    )


def _build_out_of_fold_profiles(excess_returns: DataFrame, n_folds: int) -> DataFrame:
    """Compute the smoothed mean excess return per fold, ``candidate`` sector and month, using only the other folds."""
    fold_totals = (
        drop_incomplete(excess_returns, ["sector"])
        .groupBy(
            col("sector").alias("candidate"), col("fold").alias("own_fold"), "month"
        )
        .agg(F.sum("excess").alias("total"), count("*").alias("n_members"))
    )
    replicated_totals = fold_totals.withColumn(
        "fold", explode(sequence(lit(0), lit(n_folds - 1)))
    )
    profile = F.sum("total") / (F.sum("n_members") + _MEMBER_PSEUDOCOUNT)
    out_of_fold = replicated_totals.filter(col("fold") != col("own_fold")).groupBy(
        "fold", "candidate", "month"
    )
    return out_of_fold.agg(
        profile.alias("profile"), F.sum("n_members").alias("n_members")
    )
