"""One-month-ahead forecasts of house price changes."""

import math
from functools import partial

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    lit,
    month,
    percentile,
    sin,
    when,
    zeroifnull,
)

from brickbeta.frames import create_empty_df
from brickbeta.functions.months import month_number, parse_month
from brickbeta.functions.numeric import is_finite
from brickbeta.models.climate import compute_monthly_market_signals
from brickbeta.storage.scratch import checkpoint

FIRST_FORECAST_MONTH = "2010-01"

# Candidate lookback windows; the best is selected using the training period only.
LOOKBACK_MONTHS = (1, 3, 6, 12)


def forecast_housing(
    prices: DataFrame,
    index: DataFrame,
    first_month: str = FIRST_FORECAST_MONTH,
    penalty: float = 0.02,
) -> DataFrame:
    """Return one-month-ahead forecasts from ``first_month`` on, with actuals and the training mean as a baseline.

    The model is a ridge regression on lagged housing changes, lagged market returns and seasonality. It is trained
    on the months before ``first_month``, the last 25% of which first serve as a validation set to select the
    lookback. No forecast uses data from its own month or later.
    """
    monthly_signals = checkpoint(
        compute_monthly_market_signals(prices, index)
    ).withColumn("month_no", month_number("month"))
    has_label = is_finite(col("housing_change_pct"))
    is_training = col("month") < parse_month(lit(first_month))
    train_df = monthly_signals.filter(has_label & is_training)
    baseline, validation_cutoff = train_df.agg(
        avg("housing_change_pct"), percentile("month_no", 0.75)
    ).first()
    if baseline is None:
        schema = (
            "month date, actual_pct double, baseline_pct double, predicted_pct double"
        )
        return create_empty_df(prices.sparkSession, schema)

    def lag_by_months(value: Column, lag: int) -> Column:
        """Return the value ``lag`` calendar months earlier, or zero if it is missing."""
        return zeroifnull(
            F.max(value).over(Window.orderBy("month_no").rangeBetween(-lag, -lag))
        )

    centred_change = when(has_label, col("housing_change_pct") - baseline)
    month_angle = 2 * math.pi * month("month") / 12
    lags = range(1, max(LOOKBACK_MONTHS) + 1)
    features = {
        **{f"housing_{lag}": lag_by_months(centred_change, lag) for lag in lags},
        **{
            f"market_{lag}": lag_by_months(col("market_return_pct"), lag)
            for lag in lags
        },
        "season_sine": sin(month_angle),
        "season_cosine": cos(month_angle),
    }
    features_df = checkpoint(monthly_signals.withColumns(features).filter(has_label))
    fit_predict = partial(_fit_predict_ridge, penalty=penalty)

    def compute_validation_error(lookback: int) -> float:
        predictions = fit_predict(
            features_df.filter(is_training),
            col("month_no") <= validation_cutoff,
            lookback,
        )
        return (
            predictions.agg(
                F.sum((col("predicted_pct") - col("housing_change_pct")) ** 2)
            ).first()[0]
            or 0.0
        )

    forecasts = fit_predict(
        features_df, is_training, min(LOOKBACK_MONTHS, key=compute_validation_error)
    )
    return forecasts.select(
        "month",
        col("housing_change_pct").alias("actual_pct"),
        lit(baseline).alias("baseline_pct"),
        "predicted_pct",
    )


def _fit_predict_ridge(
    months: DataFrame, is_fitted: Column, memory: int, penalty: float
) -> DataFrame:
    """Train on rows matching ``is_fitted`` using ``memory`` lags, and return the rest with ``predicted_pct``."""
    lag_cols = [
        f"{series}_{lag}"
        for series in ("housing", "market")
        for lag in range(1, memory + 1)
    ]
    assembled_df = VectorAssembler(
        inputCols=[*lag_cols, "season_sine", "season_cosine"], outputCol="features"
    ).transform(months)
    ridge = LinearRegression(
        labelCol="housing_change_pct", predictionCol="predicted_pct", regParam=penalty
    )
    return ridge.fit(assembled_df.filter(is_fitted)).transform(
        assembled_df.filter(~is_fitted)
    )
