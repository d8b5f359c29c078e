"""Queries for per-asset price history, data quality and peer analysis."""

from pyspark.sql import DataFrame, SparkSession

from brickbeta.operators.returns import month_ends, with_returns
from brickbeta.operators.series import format_month_columns
from brickbeta.plans import asset_history, peers, price_audits
from brickbeta.sources.tables import Tables


def month_end_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's month-end adjusted price and percent return, before outlier filtering."""
    return format_month_columns(
        with_returns(month_ends(Tables(spark, data_dir).prices))
    ).drop("prev_month", "prev_price")


def annual_compound_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound each asset's monthly returns into annual and cumulative growth."""
    return asset_history.compute_annual_returns(Tables(spark, data_dir).prices)


def rebased_asset_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase every asset to January 2000 = 100 and compare its growth with that of house prices."""
    tables = Tables(spark, data_dir)
    return format_month_columns(
        asset_history.rebase_against_housing(tables.prices, tables.index)
    )


def daily_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate intraday, duplicate and conflicting quotes into one OHLCV bar per asset and day."""
    return asset_history.build_daily_bars(Tables(spark, data_dir).prices)


def fill_missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each asset's month-end prices to build a monthly panel with no gaps."""
    return format_month_columns(
        asset_history.forward_fill_monthly_prices(Tables(spark, data_dir).prices)
    )


def asset_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's maximum drawdown, with its peak, trough and recovery months."""
    drawdowns = asset_history.compute_max_drawdowns(Tables(spark, data_dir).prices)
    return format_month_columns(
        drawdowns, "peak_month", "trough_month", "recovery_month"
    )


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized volatility per asset and month, capturing daily variation that monthly averages hide."""
    return format_month_columns(
        asset_history.realized_volatility(Tables(spark, data_dir).prices)
    )


def derive_corporate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer splits and dividends from changes in the ratio of adjusted close to close."""
    return asset_history.detect_corporate_actions(Tables(spark, data_dir).prices)


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each asset's history coverage, including short histories, gaps and contribution to data skew."""
    return price_audits.compute_history_coverage(Tables(spark, data_dir).prices)


def price_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, invalid values, duplicates and conflicts per asset in the price table."""
    return price_audits.audit_price_quality(Tables(spark, data_dir).prices)


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each asset's runs of unchanged closing prices, which cause undefined correlations."""
    return price_audits.find_stale_runs(Tables(spark, data_dir).prices)


def approx_market_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct asset counts and typical and extreme volumes per month, per year and overall."""
    return price_audits.estimate_market_activity(Tables(spark, data_dir).prices)


def peer_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of monthly returns for assets in the same industry."""
    tables = Tables(spark, data_dir)
    return peers.compute_peer_correlations(tables.prices, tables.listings)


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group highly correlated peers into connected components, so they are not treated as independent evidence."""
    tables = Tables(spark, data_dir)
    return peers.find_comovement_groups(tables.prices, tables.listings)
