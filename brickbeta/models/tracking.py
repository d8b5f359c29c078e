"""Long-run house price tracking: per-asset cointegration tests and an index-tracking portfolio."""

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    lit,
    log,
    log1p,
    sqrt,
    stddev_pop,
    var_pop,
    when,
)

from brickbeta.defaults import LONG_HISTORY_MONTHS, MIN_STDDEV
from brickbeta.errors import JobError
from brickbeta.frames import create_empty_df
from brickbeta.functions.months import month_number, parse_month
from brickbeta.functions.numeric import is_finite, is_positive, safe_ratio
from brickbeta.operators.histories import HistoryMatrix, pack_histories
from brickbeta.operators.joins import join_on_month
from brickbeta.operators.returns import (
    RETURN_COLUMN,
    compute_index_changes,
    month_ends,
    compute_one_month_returns,
)
from brickbeta.operators.series import with_lagged_columns
from brickbeta.storage.scratch import checkpoint

# The 5% critical value of the Engle-Granger test for two series.
CRITICAL_T_STAT = -3.34
FIRST_TEST_MONTH = "2010-01"

_MIN_SPREAD = 1e-9
_MAX_NEWTON_STEPS = 500
_LINE_SEARCH_STEP_SIZES = np.append(0, np.logspace(-12, 0, 121))


def run_cointegration_test(
    prices: DataFrame, index: DataFrame, min_steps: int = LONG_HISTORY_MONTHS
) -> DataFrame:
    """Run the Engle-Granger cointegration test for each asset against the index.

    ``elasticity`` is the slope of log price regressed on log index. ``reversion`` is the slope of the residual's
    one-month change regressed on the lagged residual; a significantly negative value indicates cointegration.
    """
    levels = join_on_month(
        month_ends(prices), index.filter(is_positive(col("index_value")))
    )
    levels = levels.select(
        "ticker",
        "month",
        log("price").alias("asset"),
        log("index_value").alias("housing"),
    )
    by_ticker = Window.partitionBy("ticker")
    centred = {
        name: col(name) - avg(name).over(by_ticker) for name in ("asset", "housing")
    }
    slope = safe_ratio(
        covar_pop("asset", "housing").over(by_ticker),
        var_pop("housing").over(by_ticker),
    )
    fits = levels.withColumns(
        {
            **centred,
            "elasticity": slope,
            "spread": stddev_pop("housing").over(by_ticker),
        }
    )
    fits = fits.filter(col("spread") >= _MIN_SPREAD)
    residuals = fits.withColumn(
        "residual", col("asset") - col("elasticity") * col("housing")
    )

    x = col("prev_residual")
    y = col("residual") - col("prev_residual")
    lagged = with_lagged_columns(residuals, ["month", "residual"]).filter(
        add_months("prev_month", 1) == col("month")
    )
    lagged = lagged.withColumn(
        "reversion",
        safe_ratio(F.sum(x * y).over(by_ticker), F.sum(x * x).over(by_ticker)),
    )
    reversion = col("reversion")
    stats = lagged.groupBy("ticker", "elasticity", "reversion").agg(
        count("*").alias("n_steps"),
        stddev_pop(x).alias("spread"),
        sqrt(
            safe_ratio(F.sum((y - reversion * x) ** 2), (count("*") - 1) * F.sum(x * x))
        ).alias("error"),
    )
    t_stat = when(col("error") >= MIN_STDDEV, reversion / col("error"))
    return stats.filter(
        (col("n_steps") >= min_steps) & (col("spread") >= _MIN_SPREAD)
    ).select(
        "ticker",
        "n_steps",
        "elasticity",
        "reversion",
        t_stat.alias("t_stat"),
        coalesce(t_stat < CRITICAL_T_STAT, lit(False)).alias("is_cointegrated"),
        when(
            (reversion > -1) & (reversion < 0), math.log(0.5) / log1p(reversion)
        ).alias("half_life_months"),
    )


def fit_tracking_portfolio(
    prices: DataFrame,
    listings: DataFrame,
    index: DataFrame,
    first_test_month: str = FIRST_TEST_MONTH,
    min_months: int = LONG_HISTORY_MONTHS,
) -> DataFrame:
    """Fit a long-only index-tracking portfolio and return each equity's ``weight`` with the train and test RMSE.

    The weights sum to one and minimise the mean squared monthly tracking error before ``first_test_month`` plus an
    L2 penalty. An equity needs ``min_months`` training returns, and missing returns are treated as zero.
    """
    changes = compute_index_changes(
        index.filter(is_positive(col("index_value"))), scale=100
    )
    changes = changes.withColumn(
        "trains", col("month") < parse_month(lit(first_test_month))
    )
    returns = checkpoint(
        join_on_month(
            compute_one_month_returns(prices).filter(is_finite(col(RETURN_COLUMN))),
            changes,
        )
    )
    equities = returns.join(
        listings.filter(col("asset_class") == "equity"), "ticker", "semi"
    )
    histories = pack_histories(
        equities, {RETURN_COLUMN: "values"}, count_if("trains").alias("n_training")
    )
    eligible = checkpoint(histories.filter(col("n_training") >= min_months))
    if not (n_assets := eligible.count()):
        return create_empty_df(
            prices.sparkSession,
            "ticker string, weight double, train_error double, test_error double",
        )

    calendar = (
        returns.select(month_number("month").alias("month"), "index_change", "trains")
        .distinct()
        .toArrow()
    )
    months, target, train_mask = (
        column.to_numpy() for column in calendar.sort_by("month")
    )
    matrix = HistoryMatrix(eligible, months)
    multipliers = _solve_dual(matrix, target[train_mask], train_mask, n_assets)

    def compute_weights(values: np.ndarray) -> np.ndarray:
        return np.maximum(_build_exposures(values, train_mask) @ multipliers, 0)

    residuals = (
        matrix.total(lambda values, _: (compute_weights(values) @ values)[None])[0]
        - target
    )
    errors = {
        name: lit(
            math.sqrt(np.mean(split_residuals**2)) if len(split_residuals) else None
        ).cast("double")
        for name, split_residuals in {
            "train_error": residuals[train_mask],
            "test_error": residuals[~train_mask],
        }.items()
    }
    return matrix.derive(
        lambda values, _: {"weight": compute_weights(values)}, "weight double"
    ).withColumns(errors)


def _build_exposures(values: np.ndarray, train_mask: np.ndarray) -> np.ndarray:
    """Return each asset's training returns, with a column of ones appended for the sum-to-one constraint."""
    return np.column_stack([values[:, train_mask], np.ones(len(values))])


def _solve_dual(
    matrix: HistoryMatrix, target: np.ndarray, train_mask: np.ndarray, n_assets: int
) -> np.ndarray:
    """Solve for the Lagrange multipliers using Newton's method with a line search.

    There is one multiplier per training month and one for the sum-to-one constraint. An asset's weight is the dot
    product of its exposures and the multipliers, clipped at zero. The problem size therefore depends only on the
    number of months, and each pass over the assets returns only month-by-month sums.
    """
    curvature = np.append(np.full(len(target), len(target)), 0)
    rhs = np.append(target, 1)
    multipliers = np.append(np.zeros(len(target)), 1 / n_assets)

    def compute_active_gram_matrix(values: np.ndarray, _: np.ndarray) -> np.ndarray:
        exposures = _build_exposures(values, train_mask)
        active = exposures[exposures @ multipliers > 0]
        return active.T @ active

    def compute_line_search_terms(values: np.ndarray, _: np.ndarray) -> np.ndarray:
        """Return the assets' slope contribution at each step size and the total weight crossing zero on a full step."""
        scores, deltas = (
            np.array([multipliers, step]) @ _build_exposures(values, train_mask).T
        )
        crossing_weight = np.abs(scores + deltas)[
            (scores > 0) != (scores + deltas > 0)
        ].sum()
        return np.append(
            deltas
            @ np.maximum(
                scores[:, None] + np.outer(deltas, _LINE_SEARCH_STEP_SIZES), 0
            ),
            crossing_weight,
        )[None]

    for _ in range(_MAX_NEWTON_STEPS):
        hessian = matrix.total(compute_active_gram_matrix) + np.diag(curvature)
        hessian[-1, -1] = max(hessian[-1, -1], 1)
        step = np.linalg.solve(hessian, rhs) - multipliers
        *slopes, crossing_weight = matrix.total(compute_line_search_terms)[0]
        if crossing_weight < MIN_STDDEV:
            return multipliers + step
        slopes = (
            slopes
            + (
                curvature * (multipliers + np.outer(_LINE_SEARCH_STEP_SIZES, step))
                - rhs
            )
            @ step
        )
        multipliers = multipliers + np.interp(0, slopes, _LINE_SEARCH_STEP_SIZES) * step
    raise JobError(f"The portfolio did not settle in {_MAX_NEWTON_STEPS} steps")
