"""Latent factor models of returns, fitted on month-by-month matrices that Spark sums over all assets in one pass."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    aggregate,
    broadcast,
    col,
    explode,
    lit,
    sequence,
    when,
    zeroifnull,
    zip_with,
)

from brickbeta.frames import create_empty_df, create_local_df
from brickbeta.functions.months import month_number
from brickbeta.functions.numeric import clip, finite
from brickbeta.functions.text import code_point_sum
from brickbeta.operators.histories import HistoryMatrix, pack_histories
from brickbeta.operators.joins import join_on_month
from brickbeta.operators.quantiles import exact_median
from brickbeta.operators.relational import drop_incomplete
from brickbeta.operators.returns import RETURN_COLUMN, month_ends, with_returns
from brickbeta.storage.scratch import checkpoint

# Added to the asset count when averaging covariances, to shrink those with little overlap towards zero.
_ASSET_PSEUDOCOUNT = 10


def compute_leading_factor(vectors: HistoryMatrix) -> DataFrame:
    """Return each asset's ``loading`` on the first principal component, and that component's explained share."""
    if vectors.is_empty():
        schema = (
            "ticker string, n_returns bigint, loading double, explained_share double"
        )
        return create_empty_df(vectors.rows.sparkSession, schema)
    totals = vectors.total(
        lambda values, _: np.vstack([values.sum(axis=0), values.T @ values])
    )
    vector_sum, gram = totals[0], totals[1:]
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    factor = (
        eigenvectors[:, -1]
        if vector_sum @ eigenvectors[:, -1] >= 0
        else -eigenvectors[:, -1]
    )
    loadings = vectors.derive(
        lambda values, _: {"loading": values @ factor},
        "loading double",
        ["ticker", "n_months"],
    )
    explained_share = float(eigenvalues[-1] / np.trace(gram))
    return loadings.withColumnRenamed("n_months", "n_returns").withColumn(
        "explained_share", lit(explained_share)
    )


def is_holdout_return() -> Column:
    """Return a deterministic holdout predicate that selects different months for different tickers."""
    return (month_number("month") + code_point_sum(col("ticker"))) % 10 == 0


def impute_returns(
    prices: DataFrame,
    held_out: Column | None = None,
    n_factors: int = 8,
    max_excess_pct: float = 15.0,
) -> DataFrame:
    """Impute missing one-month returns within each asset's history.

    Each estimate is the month's median return plus its latent factor returns, weighted by the asset's exposures
    (probabilistic PCA; Tipping and Bishop, 1999). Returns matching the ``held_out`` predicate on ``ticker`` and
    ``month`` are excluded from training and also estimated, with the observed value in ``actual_pct``.
    """
    returns = drop_incomplete(with_returns(month_ends(prices)), [RETURN_COLUMN])
    is_training = (col("months_spanned") == 1) & ~(
        lit(False) if held_out is None else held_out
    )
    returns = checkpoint(
        returns.select(
            "ticker",
            "month",
            RETURN_COLUMN,
            "months_spanned",
            is_training.alias("is_training"),
        )
    )

    train_df = returns.filter("is_training")
    medians = checkpoint(exact_median(train_df, RETURN_COLUMN, ["month"], "median"))
    # Clip outliers so that splits and bad ticks are not fitted as factors.
    excess = clip(col(RETURN_COLUMN) - col("median"), max_excess_pct)
    histories = pack_histories(
        join_on_month(train_df, medians).withColumn("excess", excess),
        {"excess": "values"},
    )
    exposures, factors = _fit_factors(HistoryMatrix.store(histories), n_factors)

    months_back = explode(sequence(lit(0), col("months_spanned") - 1))
    target_df = returns.filter(~col("is_training")).withColumn(
        "months_back", months_back
    )
    target_df = target_df.withColumn("month", add_months("month", -col("months_back")))
    monthly_factors = medians.join(
        broadcast(factors), month_number("month") == col("month_no"), "left"
    )
    contributions = zip_with(
        "exposures", "factors", lambda exposure, factor: exposure * factor
    )
    estimate = col("median") + zeroifnull(
        aggregate(contributions, lit(0.0), lambda acc, x: acc + x)
    )
    return join_on_month(
        target_df.join(exposures, "ticker", "left"), monthly_factors, "left"
    ).select(
        "ticker",
        "month",
        when(col("months_spanned") == 1, col(RETURN_COLUMN)).alias("actual_pct"),
        zeroifnull(finite(estimate)).alias("estimated_pct"),
    )


def _fit_factors(excess: HistoryMatrix, n_factors: int) -> tuple[DataFrame, DataFrame]:
    """Fit per-ticker ``exposures`` and per-month ``factors``, as arrays of equal length."""
    spark = excess.rows.sparkSession
    factor_schema = "month_no int, factors array<double>"
    rank = min(n_factors, len(excess.months) - 1)
    if rank < 1:
        return create_empty_df(
            spark, "ticker string, exposures array<double>"
        ), create_empty_df(spark, factor_schema)

    gram, overlap_counts = np.split(
        excess.total(lambda x, observed: np.vstack([x.T @ x, observed.T @ observed])), 2
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        gram / (overlap_counts + _ASSET_PSEUDOCOUNT)
    )
    noise_variance = max(np.abs(eigenvalues[:-rank]).mean(), 1e-9)
    factors = eigenvectors[:, -rank:] * np.sqrt(
        np.maximum(eigenvalues[-rank:] - noise_variance, 0)
    )
    outer_products = np.einsum("mi,mj->mij", factors, factors).reshape(len(factors), -1)

    def compute_exposures(
        values: np.ndarray, observed: np.ndarray
    ) -> dict[str, pa.Array]:
        precision = (observed @ outer_products).reshape(
            -1, rank, rank
        ) + noise_variance * np.eye(rank)
        exposures = np.linalg.solve(precision, (values @ factors)[:, :, None])
        return {
            "exposures": pa.ListArray.from_arrays(
                np.arange(len(values) + 1) * rank, exposures.ravel()
            )
        }

    factor_rows = [
        {"month_no": month, "factors": row}
        for month, row in zip(excess.months.tolist(), factors.tolist())
    ]
    return excess.derive(compute_exposures, "exposures array<double>"), create_local_df(
        spark, factor_rows, factor_schema
    )
