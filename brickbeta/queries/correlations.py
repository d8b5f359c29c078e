"""Queries that correlate assets with house prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from brickbeta.defaults import ADJUSTED_INDEX_FILE, UNADJUSTED_INDEX_FILE
from brickbeta.functions.months import month_start
from brickbeta.functions.numeric import finite
from brickbeta.operators import correlation as operators
from brickbeta.operators.joins import join_on_month
from brickbeta.operators.series import format_month_columns, monthly_average
from brickbeta.plans import correlation as routes
from brickbeta.plans import correlation_reports as reports
from brickbeta.plans import correlation_variants as variants
from brickbeta.sources.archive import unpack_archive, unpack_file
from brickbeta.sources.deliveries import ArchivedDelivery
from brickbeta.sources.housing import read_index_from_delivery
from brickbeta.sources.tables import Tables
from brickbeta.storage.catalog import create_scratch_database
from brickbeta.storage.scratch import create_scratch_folder


def _build_pairs(tables: Tables) -> DataFrame:
    return routes.build_housing_pairs(tables.prices, tables.index)


def _compute_correlations(tables: Tables) -> DataFrame:
    return routes.correlate_table(tables.prices, tables.index)


def correlate_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank assets by the correlation of monthly price and housing changes, materializing all four stages as tables."""
    tables = Tables(spark, data_dir)
    return routes.store_table_stages(
        tables.prices, tables.index, create_scratch_database(spark)
    )


def correlate_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each asset with house prices directly from the raw files, and write the TSV report."""
    tables = Tables(spark, data_dir)
    folder = unpack_archive(tables.price_file_lines)
    index_file = unpack_file(tables.housing_file_lines, UNADJUSTED_INDEX_FILE)
    return routes.report_file_correlations(
        spark, folder, create_scratch_folder(spark, "report"), index_file
    )


def correlate_mixed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each asset with house prices from the mixed price and index feed, and write the TSV report."""
    correlations = routes.correlate_mixed_feed(Tables(spark, data_dir).feed_lines)
    return routes.publish_correlations(
        correlations, create_scratch_folder(spark, "report")
    )


def monthly_average_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the price table to one average close per asset and month."""
    return format_month_columns(monthly_average(Tables(spark, data_dir).prices))


def align_months_with_housing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each asset's monthly average close to every housing index row for the same month."""
    tables = Tables(spark, data_dir)
    housing = tables.housing.withColumn("month", month_start("record_date"))
    joined = format_month_columns(
        join_on_month(monthly_average(tables.prices), housing)
    )
    index_level = finite(col("housing_index")).alias("housing_index")
    return joined.select("ticker", "month", "record_date", "avg_close", index_level)


def monthly_change_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute changes in each asset's price and in the housing index over matching month intervals."""
    tables = Tables(spark, data_dir)
    changes = routes.change_features(
        join_on_month(monthly_average(tables.prices), tables.index)
    )
    return format_month_columns(changes, "month", "prev_month")


def pair_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's sufficient statistics (count and five sums) for rebuilding or updating its correlation."""
    return operators.compute_pair_moments(_build_pairs(Tables(spark, data_dir)))


def top_correlated_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten assets with long histories that are most positively correlated with house prices."""
    return reports.get_top_correlations(_compute_correlations(Tables(spark, data_dir)))


def correlation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize correlations in one row: asset counts, weakly correlated share and the maximum for long histories."""
    return reports.summarize_correlations(
        _compute_correlations(Tables(spark, data_dir))
    )


def reconcile_correlation_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the table-based and file-based pipelines on the same raw files, and reconcile their results per asset."""
    tables = Tables(spark, data_dir)
    index = read_index_from_delivery(
        ArchivedDelivery(tables.housing_file_lines), UNADJUSTED_INDEX_FILE
    )
    return reports.reconcile_results(
        *routes.correlate_both_routes(ArchivedDelivery(tables.price_file_lines), index)
    )


def equity_only_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank equities by housing correlation, overall and within their sector, excluding other asset classes."""
    tables = Tables(spark, data_dir)
    return reports.rank_equities(_compute_correlations(tables), tables.listings)


def correlation_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test correlations for statistical significance, using p-values and a false discovery rate correction."""
    return reports.compute_significance(_compute_correlations(Tables(spark, data_dir)))


def lagged_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each asset with house prices at leads and lags of up to 12 months."""
    tables = Tables(spark, data_dir)
    return variants.by_lag(tables.prices, tables.index)


def sector_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sector-level correlations with house prices."""
    tables = Tables(spark, data_dir)
    return variants.correlate_by_sector(tables.prices, tables.index, tables.listings)


def sector_lagged_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sector-level correlations with house prices at leads and lags of up to 24 months."""
    tables = Tables(spark, data_dir)
    return variants.correlate_by_sector_and_lag(
        tables.prices, tables.index, tables.listings
    )


def period_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each asset's correlation before, during and after the housing downturn."""
    return variants.correlate_by_period(_build_pairs(Tables(spark, data_dir)))


def level_versus_change_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each asset's housing correlation in levels and in changes, to show how a shared trend inflates it."""
    return variants.correlate_levels_and_changes(_build_pairs(Tables(spark, data_dir)))


def rolling_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's rolling correlation with house prices over a trailing three-year window."""
    tables = Tables(spark, data_dir)
    return format_month_columns(variants.rolling(tables.prices, tables.index))


def horizon_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate assets with house prices at quarterly and annual frequency to reduce monthly noise."""
    tables = Tables(spark, data_dir)
    return variants.correlate_by_horizon(tables.prices, tables.housing)


def rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's Spearman rank correlation with house prices, which is robust to splits and spikes."""
    return variants.compute_spearman_correlations(_build_pairs(Tables(spark, data_dir)))


def seasonal_adjustment_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each asset's correlations with the seasonally adjusted and unadjusted housing indexes."""
    tables = Tables(spark, data_dir)
    delivery = ArchivedDelivery(tables.housing_file_lines)
    unadjusted = read_index_from_delivery(delivery, UNADJUSTED_INDEX_FILE)
    adjusted = read_index_from_delivery(delivery, ADJUSTED_INDEX_FILE)
    return variants.correlate_by_seasonal_adjustment(
        tables.prices, unadjusted, adjusted
    )


def regional_index_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each asset with the first and latest vintages of every housing index series."""
    tables = Tables(spark, data_dir)
    return variants.correlate_by_series_and_vintage(tables.prices, tables.releases)


def correlation_quintile_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest whether quintiles of trailing housing correlation predict the following year's returns."""
    tables = Tables(spark, data_dir)
    return variants.run_quintile_backtest(tables.prices, tables.index)
