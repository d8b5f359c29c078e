"""Market-wide queries: returns, indices and comparisons with house prices."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from brickbeta import schemas
from brickbeta.defaults import ADJUSTED_INDEX_FILE, QUARTILE_RELATIVE_ERROR
from brickbeta.errors import MissingBaseMonthError
from brickbeta.frames import create_empty_df
from brickbeta.operators.returns import compute_monthly_returns
from brickbeta.operators.series import format_month_columns
from brickbeta.plans import index_variants, market_index, return_distribution
from brickbeta.sources.archive import unpack_archive, unpack_file
from brickbeta.sources.deliveries import ArchivedDelivery, FolderDelivery
from brickbeta.sources.housing import read_index_from_delivery
from brickbeta.sources.tables import Tables
from brickbeta.storage.scratch import checkpoint, create_scratch_folder

log = logging.getLogger(__name__)


def _build_or_empty_if_base_missing(
    spark: SparkSession, stage_schema: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Build a monthly series, or log a warning and return an empty DataFrame if its base month is missing."""
    try:
        return build()
    except MissingBaseMonthError as error:
        log.warning("%s", error)
        return market_index.parse_month_labels(create_empty_df(spark, stage_schema))


def _read_archived_prices(tables: Tables) -> DataFrame:
    return market_index.read_file_prices(
        FolderDelivery(tables.spark, unpack_archive(tables.price_file_lines))
    )


def _compute_market_index(tables: Tables) -> DataFrame:
    prices = market_index.read_file_prices(ArchivedDelivery(tables.price_file_lines))
    return market_index.market_index(market_index.clean_monthly_returns(prices))


def _build_comparison(tables: Tables) -> DataFrame:
    housing_index = read_index_from_delivery(
        ArchivedDelivery(tables.housing_file_lines), ADJUSTED_INDEX_FILE
    )
    return market_index.compare_indices(_compute_market_index(tables), housing_index)


def _checkpoint_returns(tables: Tables) -> DataFrame:
    return checkpoint(compute_monthly_returns(tables.prices))


def clean_monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-end returns from the raw price files, remove outliers and write the return distribution."""
    prices = _read_archived_prices(Tables(spark, data_dir))
    output_dir = create_scratch_folder(spark, "returns")
    returns = market_index.write_returns(
        prices, output_dir, relative_error=QUARTILE_RELATIVE_ERROR
    )
    return format_month_columns(returns).withColumnRenamed("ticker", "file_name")


def build_market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the equal-weighted market index (January 2000 = 100) from the stored returns."""
    returns_dir = create_scratch_folder(spark, "returns")
    output_dir = create_scratch_folder(spark, "market-index")
    prices = market_index.read_file_prices(
        ArchivedDelivery(Tables(spark, data_dir).price_file_lines)
    )
    market_index.write_returns(prices, returns_dir)

    def build() -> DataFrame:
        return market_index.write_market_index(spark, returns_dir, output_dir)

    return format_month_columns(
        _build_or_empty_if_base_missing(spark, schemas.MARKET_INDEX_SCHEMA, build)
    )


def compare_market_with_housing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join and write the market and seasonally adjusted housing indices, both rebased to January 2000 = 100."""
    tables = Tables(spark, data_dir)
    market_dir = create_scratch_folder(spark, "market-index")
    output_dir = create_scratch_folder(spark, "comparison")

    def build() -> DataFrame:
        market_index.write_monthly_csv(_compute_market_index(tables), market_dir)
        housing_file = unpack_file(tables.housing_file_lines, ADJUSTED_INDEX_FILE)
        return market_index.write_comparison(
            spark, market_dir, housing_file, output_dir
        )

    return format_month_columns(
        _build_or_empty_if_base_missing(spark, schemas.COMPARISON_SCHEMA, build)
    )


def comparison_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the stored comparison into labelled stock and housing time series for charting."""
    comparison_dir = create_scratch_folder(spark, "comparison")

    def build() -> DataFrame:
        market_index.write_monthly_csv(
            _build_comparison(Tables(spark, data_dir)), comparison_dir
        )
        return market_index.read_monthly_csv(
            spark, comparison_dir, schemas.COMPARISON_SCHEMA
        )

    return market_index.chart_series(
        _build_or_empty_if_base_missing(spark, schemas.COMPARISON_SCHEMA, build)
    )


def divergence_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive months in which the market and house prices moved in opposite directions year over year."""
    comparison = _build_or_empty_if_base_missing(
        spark,
        schemas.COMPARISON_SCHEMA,
        lambda: _build_comparison(Tables(spark, data_dir)),
    )
    return market_index.find_divergence_episodes(comparison)


def sector_market_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an equal-weighted, outlier-trimmed index for every sector."""
    tables = Tables(spark, data_dir)
    return format_month_columns(
        index_variants.build_sector_indices(tables.prices, tables.listings)
    )


def turnover_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a market index weighted by turnover (traded value) to downweight thinly traded assets."""
    return format_month_columns(
        index_variants.build_turnover_weighted_index(Tables(spark, data_dir).prices)
    )


def gap_aware_market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a repeat-sales market index, so a return spanning a gap is not attributed to a single month."""
    return format_month_columns(
        index_variants.build_repeat_sales_index(Tables(spark, data_dir).prices)
    )


def return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the monthly returns outside the interquartile range (IQR) fences, along with the fence values."""
    return format_month_columns(
        return_distribution.find_outliers(_checkpoint_returns(Tables(spark, data_dir)))
    )


def monthly_return_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the cross-sectional return distribution for each month."""
    return format_month_columns(
        return_distribution.compute_monthly_distribution(
            _checkpoint_returns(Tables(spark, data_dir))
        )
    )


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of all returns, with counts before and after outlier filtering."""
    return return_distribution.build_histogram(
        _checkpoint_returns(Tables(spark, data_dir))
    )


def approx_return_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate return quartiles and outlier fences, overall and per year, with at most 1% rank error."""
    return return_distribution.estimate_fences(
        compute_monthly_returns(Tables(spark, data_dir).prices)
    )


def trim_outliers_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reapply the outlier filter until no more rows are removed, and report each iteration."""
    return return_distribution.trim_until_stable(
        compute_monthly_returns(Tables(spark, data_dir).prices)
    )
