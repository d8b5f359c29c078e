"""Table maintenance queries and the two resumable study pipelines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from brickbeta.defaults import ADJUSTED_INDEX_FILE
from brickbeta.operators.series import format_month_columns, monthly_average
from brickbeta.plans import price_store, releases, studies
from brickbeta.plans.correlation import correlate_table
from brickbeta.sources.archive import unpack_archive, unpack_file
from brickbeta.sources.tables import Tables
from brickbeta.storage.scratch import create_scratch_folder


def run_relational_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the relational pipeline from raw files to stored correlations, and return the execution log."""
    tables = Tables(spark, data_dir)
    prices_dir = unpack_archive(tables.price_file_lines)
    return studies.run_relational_pipeline(
        spark, prices_dir, tables.index, create_scratch_folder(spark, "study")
    )


def run_index_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the index pipeline from raw files to the comparison with house prices, and return the execution log."""
    tables = Tables(spark, data_dir)
    prices_dir = unpack_archive(tables.price_file_lines)
    housing_file = unpack_file(tables.housing_file_lines, ADJUSTED_INDEX_FILE)
    return studies.run_index_pipeline(
        spark, prices_dir, housing_file, create_scratch_folder(spark, "study")
    )


def compact_price_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the unkeyed price table by asset and timestamp, and write it partitioned by year."""
    target_table = price_store.compacted_table(
        spark, create_scratch_folder(spark, "store")
    )
    price_store.compact(
        Tables(spark, data_dir).prices,
        target_table,
        create_scratch_folder(spark, "quarantine"),
    )
    return target_table.read().withColumn("calendar_year", year("quoted_at"))


def merge_price_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge inserts, updates and deletes into a stored copy of the price table."""
    tables = Tables(spark, data_dir)
    target_table = price_store.updatable_table(
        spark, create_scratch_folder(spark, "store")
    )
    price_store.initialize_price_table(tables.prices, target_table)
    price_store.merge_updates(
        tables.updates, target_table, create_scratch_folder(spark, "quarantine")
    )
    return price_store.read_current_prices(target_table)


def refresh_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly means, upsert only the months affected by updates, and return the changes."""
    tables = Tables(spark, data_dir)
    target_table = price_store.monthly_means_table(
        spark, create_scratch_folder(spark, "store")
    )
    target_table.create(monthly_average(tables.prices))
    return format_month_columns(
        price_store.refresh_monthly_means(tables.prices, tables.updates, target_table)
    )


def refresh_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the correlations, upsert only the assets affected by updates, and return the changes."""
    tables = Tables(spark, data_dir)
    target_table = price_store.correlations_table(
        spark, create_scratch_folder(spark, "store")
    )
    target_table.create(correlate_table(tables.prices, tables.index))
    return price_store.refresh_correlations(
        tables.prices, tables.updates, tables.index, target_table
    )


def index_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge index releases into a revision history table that records each value's validity interval."""
    return releases.merge_releases(
        Tables(spark, data_dir).releases, create_scratch_folder(spark, "store")
    )


def quotes_with_known_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each quote to the latest national housing index value known as of quote time, avoiding look-ahead bias."""
    tables = Tables(spark, data_dir)
    return releases.join_index_as_of(tables.prices, tables.releases)
