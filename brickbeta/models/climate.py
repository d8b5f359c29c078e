"""Monthly market signals and regime detection with a hidden Markov model."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, stddev_samp

from brickbeta.errors import JobError
from brickbeta.functions.numeric import clip, finite
from brickbeta.operators.returns import (
    RETURN_COLUMN,
    compute_index_changes,
    month_ends,
    with_returns,
)

# Regime names, ordered from weakest to strongest growth.
REGIMES = ("crisis", "recovery", "boom")

_SIGNALS = ["market_return_pct", "housing_trend_pct", "dispersion_pct"]
# Variance floor for standardised signals, which stops a regime from collapsing onto a single month.
_MIN_VARIANCE = 0.05
# Prior pseudocounts for self-transitions and for transitions to another regime.
_PRIOR_STAYS, _PRIOR_MOVES = 10.0, 0.5
_MAX_STEPS = 20_000


def compute_monthly_market_signals(
    prices: DataFrame, index: DataFrame, max_return_pct: float = 25.0
) -> DataFrame:
    """Return the mean and dispersion of clipped asset returns and the house price change, one row per month."""
    clipped_return = clip(col(RETURN_COLUMN), max_return_pct)
    market = (
        with_returns(month_ends(prices))
        .groupBy("month")
        .agg(
            avg(clipped_return).alias("market_return_pct"),
            stddev_samp(clipped_return).alias("dispersion_pct"),
        )
    )
    housing = compute_index_changes(index, scale=100).withColumnRenamed(
        "index_change", "housing_change_pct"
    )
    return market.join(housing, "month", "full_outer")


def market_regimes(prices: DataFrame, index: DataFrame) -> DataFrame:
    """Label each month with its most likely ``regime`` and its ``probability`` under a Gaussian hidden Markov model.

    Spark aggregates all quotes into a few signals per month. Fitting is inherently sequential and needs only one row
    per month, so it runs in a single task.
    """
    monthly_signals = compute_monthly_market_signals(prices, index)
    housing_change = finite(col("housing_change_pct"))
    # Seasonally adjust house prices, which rise every spring; otherwise the regimes would just capture seasonality.
    adjusted_signals = monthly_signals.withColumn(
        "housing_trend_pct",
        housing_change - avg(housing_change).over(Window.partitionBy(F.month("month"))),
    )
    columns = monthly_signals.columns

    def label_regimes(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month")
        values = pdf[_SIGNALS].astype(float)
        probabilities = _fit_regime_probabilities(
            ((values - values.mean()) / values.std().clip(lower=1e-9)).to_numpy()
        )
        regimes = np.take(REGIMES, probabilities.argmax(axis=1))
        return pdf[columns].assign(
            regime=regimes, probability=probabilities.max(axis=1)
        )

    labelled = adjusted_signals.groupBy().applyInPandas(
        label_regimes,
        f"{monthly_signals.schema.toDDL()}, regime string, probability double",
    )
    return labelled.select("month", "regime", "probability", *columns[1:])


def _fit_regime_probabilities(signals: np.ndarray) -> np.ndarray:
    """Fit with Baum-Welch and return each month's posteriors in ``REGIMES`` order. NaNs are treated as missing."""
    observed = ~np.isnan(signals)
    signals = np.nan_to_num(signals)
    growth = signals[:, 0] + signals[:, 1]
    trend = pd.Series(growth).rolling(7, center=True, min_periods=1).mean().to_numpy()
    identity = np.eye(len(REGIMES))
    posteriors = identity[
        trend.argsort(kind="stable").argsort() * len(REGIMES) // len(signals)
    ]
    transition_counts = posteriors[:-1].T @ posteriors[1:]

    for _ in range(_MAX_STEPS):
        weights = posteriors.T @ observed + 1e-9
        squared_deviations = (
            signals[:, None] - (posteriors.T @ signals) / weights
        ) ** 2 * observed[:, None]
        variances = np.maximum(
            np.einsum("mr,mrs->rs", posteriors, squared_deviations) / weights,
            _MIN_VARIANCE,
        )
        log_emissions = (
            -(
                squared_deviations / variances + np.log(variances) * observed[:, None]
            ).sum(axis=2)
            / 2
        )
        smoothed_counts = transition_counts + np.where(
            identity, _PRIOR_STAYS, _PRIOR_MOVES
        )
        emissions = np.exp(log_emissions - log_emissions.max(axis=1, keepdims=True))
        transitions = smoothed_counts / smoothed_counts.sum(axis=1)[:, None]
        previous_posteriors, (posteriors, transition_counts) = (
            posteriors,
            _forward_backward(emissions, transitions),
        )
        if np.abs(posteriors - previous_posteriors).max() < 1e-6:
            return posteriors[
                :,
                np.argsort(
                    growth @ posteriors / (posteriors.sum(axis=0) + 1e-9), kind="stable"
                ),
            ]
    raise JobError(f"The regimes did not settle in {_MAX_STEPS} steps")


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each month's posterior state probabilities given all months, and the expected transition counts."""
    forward = emissions / emissions.sum(axis=1, keepdims=True)
    backward = np.ones_like(emissions)
    for month in range(1, len(emissions)):
        forward[month] = forward[month - 1] @ transitions * emissions[month]
        forward[month] /= forward[month].sum()
        backward[-month - 1] = transitions @ (emissions[-month] * backward[-month])
        backward[-month - 1] /= backward[-month - 1].sum()
    posteriors = forward * backward
    pairwise_posteriors = (
        forward[:-1, :, None] * transitions * (emissions * backward)[1:, None, :]
    )
    return posteriors / posteriors.sum(axis=1, keepdims=True), (
        pairwise_posteriors / pairwise_posteriors.sum(axis=(1, 2), keepdims=True)
    ).sum(axis=0)
