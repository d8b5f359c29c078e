"""Asset sensitivity to house prices: regression betas and bootstrap confidence intervals for correlations."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, covar_pop, var_pop

from brickbeta.defaults import MIN_STDDEV
from brickbeta.errors import JobError
from brickbeta.functions.aggregates import pearson, varies
from brickbeta.functions.numeric import safe_ratio
from brickbeta.operators.correlation import drop_undefined, filter_min_observations
from brickbeta.operators.histories import flatten_column, lengths, pack_histories
from brickbeta.operators.joins import join_on_month
from brickbeta.operators.quantiles import exact_median
from brickbeta.operators.relational import spread
from brickbeta.operators.returns import (
    RETURN_COLUMN,
    compute_index_changes,
    compute_one_month_returns,
)
from brickbeta.storage.scratch import checkpoint

HUBER_FACTOR = 1.5

_PAIR_ARRAYS = {"asset_change": "asset", "index_change": "housing"}
# Squared correlation at or above which two factors are treated as collinear.
_COLLINEAR = 0.999999
# A fit with a smaller mean absolute residual is treated as exact and has no outliers to downweight.
_EXACT_FIT = 1e-9
_FIT_TOLERANCE = 1e-13
_MAX_FIT_STEPS = 20_000


def fit_factor_model(prices: DataFrame, index: DataFrame) -> DataFrame:
    """Regress each asset's returns on the market's median return and on the change in house prices.

    Two-factor least squares has a closed-form solution in the centred moments, so the fit is a single aggregation.
    """
    returns = checkpoint(compute_one_month_returns(prices))
    factors = join_on_month(
        exact_median(returns, RETURN_COLUMN, ["month"], "market"),
        compute_index_changes(index, scale=100),
    )
    y = RETURN_COLUMN
    market = "market"
    housing = "index_change"

    factor_cov = covar_pop(market, housing)
    variance_product = var_pop(market) * var_pop(housing)
    determinant = variance_product - factor_cov * factor_cov
    market_cov = covar_pop(y, market)
    housing_cov = covar_pop(y, housing)
    market_beta = safe_ratio(
        market_cov * var_pop(housing) - housing_cov * factor_cov, determinant
    )
    housing_beta = safe_ratio(
        housing_cov * var_pop(market) - market_cov * factor_cov, determinant
    )
    is_identified = (
        varies(y)
        & varies(market)
        & varies(housing)
        & (factor_cov * factor_cov < _COLLINEAR * variance_product)
    )

    fits = (
        join_on_month(returns, factors)
        .groupBy("ticker")
        .agg(
            count("*").alias("n_months"),
            (avg(y) - market_beta * avg(market) - housing_beta * avg(housing)).alias(
                "alpha"
            ),
            market_beta.alias("market_beta"),
            housing_beta.alias("housing_beta"),
            safe_ratio(
                market_beta * market_cov + housing_beta * housing_cov, var_pop(y)
            ).alias("r_squared"),
            is_identified.alias("identified"),
        )
    )
    return filter_min_observations(fits).filter("identified").drop("identified")


def fit_robust_betas(pairs: DataFrame, huber_factor: float = HUBER_FACTOR) -> DataFrame:
    """Regress each asset's changes on housing changes using both ordinary least squares (OLS) and Huber regression.

    The Huber loss becomes linear at ``huber_factor`` times the mean absolute OLS residual.
    """

    def fit_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_pairs = lengths(batch, "asset")
            observed = np.arange(n_pairs.max()) < n_pairs[:, None]
            x, y = np.zeros((2, *observed.shape))
            x[observed], y[observed] = flatten_column(batch, "housing"), flatten_column(
                batch, "asset"
            )
            estimates = _fit_huber_regression(
                x, y, observed.astype(float), huber_factor
            )
            yield pa.record_batch(
                {"ticker": batch["ticker"], "n_months": batch["n_months"], **estimates}
            )

    histories = pack_histories(
        pairs, _PAIR_ARRAYS, varies("index_change").alias("housing_varies")
    )
    valid_histories = (
        filter_min_observations(histories)
        .filter("housing_varies")
        .select("ticker", "n_months", "asset", "housing")
    )
    schema = "ticker string, n_months bigint, ols_beta double, robust_alpha double, robust_beta double, scale double"
    return (
        valid_histories.mapInArrow(fit_batches, schema)
        .filter(col("scale") > _EXACT_FIT)
        .drop("scale")
    )


def _fit_weighted_least_squares(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weighted least-squares intercept and slope for each row, as column vectors."""
    normalised_weights = weights / weights.sum(axis=1, keepdims=True)
    mean_x = np.vecdot(normalised_weights, x)[:, None]
    mean_y = np.vecdot(normalised_weights, y)[:, None]
    weighted_dx = normalised_weights * (x - mean_x)
    slope = (np.vecdot(weighted_dx, y - mean_y) / np.vecdot(weighted_dx, x - mean_x))[
        :, None
    ]
    return mean_y - slope * mean_x, slope


def _fit_huber_regression(
    x: np.ndarray, y: np.ndarray, observed: np.ndarray, huber_factor: float
) -> dict[str, np.ndarray]:
    """Fit all rows at once by iteratively reweighted least squares (IRLS), updating each until it converges."""
    alpha, beta = _fit_weighted_least_squares(x, y, observed)
    ols_beta = beta.copy()
    scale = np.average(
        np.abs(y - alpha - beta * x), axis=1, weights=observed, keepdims=True
    )
    max_abs_x = np.abs(x).max(axis=1, keepdims=True)
    active_rows = np.flatnonzero(scale > _EXACT_FIT)
    for _ in range(_MAX_FIT_STEPS):
        if not len(active_rows):
            break
        threshold = huber_factor * scale[active_rows]
        residuals = np.abs(
            y[active_rows] - alpha[active_rows] - beta[active_rows] * x[active_rows]
        )
        new_alpha, new_beta = _fit_weighted_least_squares(
            x[active_rows],
            y[active_rows],
            observed[active_rows] * threshold / np.maximum(residuals, threshold),
        )
        update_size = (
            np.abs(new_alpha - alpha[active_rows])
            + np.abs(new_beta - beta[active_rows]) * max_abs_x[active_rows]
        )
        fit_magnitude = (
            scale[active_rows]
            + np.abs(new_alpha)
            + np.abs(new_beta) * max_abs_x[active_rows]
        )
        alpha[active_rows], beta[active_rows] = new_alpha, new_beta
        active_rows = active_rows[
            (update_size > _FIT_TOLERANCE * fit_magnitude).ravel()
        ]
    if len(active_rows):
        raise JobError(
            f"The robust fits of {len(active_rows)} assets did not settle in {_MAX_FIT_STEPS} steps"
        )
    estimates = {
        "ols_beta": ols_beta,
        "robust_alpha": alpha,
        "robust_beta": beta,
        "scale": scale,
    }
    return {name: column.ravel() for name, column in estimates.items()}


def bootstrap_intervals(
    pairs: DataFrame, confidence: float = 0.95, n_resamples: int = 1000, seed: int = 0
) -> DataFrame:
    """Compute a percentile interval for each defined correlation by resampling the asset's pairs with replacement.

    Resampling depends only on the seed and the number of pairs, so partitioning has no effect on the result.
    """
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]
    passthrough_cols = ("ticker", "n_months", "pearson_r")

    def bootstrap_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_pairs = lengths(batch, "asset")
            asset = flatten_column(batch, "asset")
            housing = flatten_column(batch, "housing")
            offsets = np.cumsum(n_pairs) - n_pairs
            uniform = np.random.default_rng(seed).random((n_pairs.max(), n_resamples))
            bounds = np.empty((2, len(batch)))
            for n in np.unique(n_pairs):
                weights = _to_bootstrap_weights(uniform[:n])
                for row in np.flatnonzero(n_pairs == n):
                    row_slice = slice(offsets[row], offsets[row] + n)
                    bounds[:, row] = np.quantile(
                        _resampled_correlations(
                            asset[row_slice], housing[row_slice], weights
                        ),
                        quantiles,
                    )
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in passthrough_cols},
                    "r_low": bounds[0],
                    "r_high": bounds[1],
                }
            )

    histories = pack_histories(
        pairs, _PAIR_ARRAYS, pearson(*_PAIR_ARRAYS).alias("pearson_r")
    )
    valid_histories = drop_undefined(filter_min_observations(histories)).select(
        *passthrough_cols, "asset", "housing"
    )
    schema = (
        "ticker string, n_months bigint, pearson_r double, r_low double, r_high double"
    )
    return spread(valid_histories, "ticker").mapInArrow(bootstrap_batches, schema)


def _to_bootstrap_weights(uniform: np.ndarray) -> np.ndarray:
    """Convert ``n`` uniform random numbers per resample into the relative frequency of each of the ``n`` pairs."""
    n, n_resamples = uniform.shape
    flat_indices = (uniform * n).astype(np.int64) + np.arange(n_resamples) * n
    weights = (
        np.bincount(flat_indices.ravel(), minlength=n_resamples * n).reshape(
            n_resamples, n
        )
        / n
    )
    # The original sample is a valid resample; including it guarantees at least one defined correlation.
    weights[0] = 1 / n
    return weights


def _resampled_correlations(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the correlation of each resample in which neither series is constant."""
    # Centring on the median gives exact zeros for a mostly stale series and avoids precision loss from outliers.
    x, y = (
        series - np.partition(series, len(series) // 2)[len(series) // 2]
        for series in (x, y)
    )
    mean_x, mean_y, mean_xx, mean_yy, mean_xy = (
        np.stack([x, y, x * x, y * y, x * y]) @ weights.T
    )
    variance_x = mean_xx - mean_x**2
    variance_y = mean_yy - mean_y**2
    tolerance_x, tolerance_y = (
        np.maximum(MIN_STDDEV**2 / 2, 1e-13 * mean_square)
        for mean_square in (mean_xx, mean_yy)
    )
    is_defined = (variance_x > tolerance_x) & (variance_y > tolerance_y)
    return np.clip(
        (mean_xy - mean_x * mean_y)[is_defined]
        / np.sqrt((variance_x * variance_y)[is_defined]),
        -1,
        1,
    )
