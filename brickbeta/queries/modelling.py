"""Queries that fit statistical models."""

from pyspark.sql import DataFrame, SparkSession

from brickbeta.models import (
    anomalies,
    climate,
    clusters,
    factors,
    forecast,
    neighbours,
    sectors,
    sensitivity,
    tracking,
)
from brickbeta.operators.histories import build_unit_return_vectors
from brickbeta.operators.series import format_month_columns
from brickbeta.plans.correlation import build_housing_pairs
from brickbeta.sources.tables import Tables


def housing_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each asset's housing beta, controlling for the market return."""
    tables = Tables(spark, data_dir)
    return sensitivity.fit_factor_model(tables.prices, tables.index)


def housing_cointegration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each asset for cointegration with house prices and estimate the speed of mean reversion."""
    tables = Tables(spark, data_dir)
    return tracking.run_cointegration_test(tables.prices, tables.index)


def housing_tracking_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the long-only equity portfolio that best tracks house prices, and test it out of sample on later months."""
    tables = Tables(spark, data_dir)
    return tracking.fit_tracking_portfolio(tables.prices, tables.listings, tables.index)


def robust_housing_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each asset's housing beta using a regression that is robust to stock splits and bad ticks."""
    tables = Tables(spark, data_dir)
    return sensitivity.fit_robust_betas(
        build_housing_pairs(tables.prices, tables.index)
    )


def bootstrap_correlation_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each asset's housing correlation, without assuming normal returns."""
    tables = Tables(spark, data_dir)
    return sensitivity.bootstrap_intervals(
        build_housing_pairs(tables.prices, tables.index)
    )


def leading_return_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the common factor that explains the most return variance, and each asset's loading on it."""
    return factors.compute_leading_factor(
        build_unit_return_vectors(Tables(spark, data_dir).prices)
    )


def impute_missing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing monthly returns for thinly traded assets, plus a 10% holdout set to measure the error."""
    return format_month_columns(
        factors.impute_returns(
            Tables(spark, data_dir).prices, factors.is_holdout_return()
        )
    )


def cluster_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group assets into eight clusters by return similarity, without using sector labels."""
    return clusters.cluster_assets(
        build_unit_return_vectors(Tables(spark, data_dir).prices)
    )


def approx_similar_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each asset's five approximate nearest neighbours by return similarity across the whole market."""
    return neighbours.find_similar_assets(
        build_unit_return_vectors(Tables(spark, data_dir).prices)
    ).neighbours


def classify_asset_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sectors from returns, so that unlabelled equities can be included in sector analyses."""
    tables = Tables(spark, data_dir)
    return sectors.classify_sectors(tables.prices, tables.listings)


def forecast_housing_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next month's house-price change from lagged asset returns and house prices."""
    tables = Tables(spark, data_dir)
    return format_month_columns(forecast.forecast_housing(tables.prices, tables.index))


def detect_market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each month to a crisis, recovery or boom regime learned from asset returns and house prices."""
    tables = Tables(spark, data_dir)
    return format_month_columns(climate.market_regimes(tables.prices, tables.index))


def score_quote_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each quote against its asset's typical returns, distinguishing bad ticks from splits and real moves."""
    return anomalies.score_quotes(Tables(spark, data_dir).prices)
