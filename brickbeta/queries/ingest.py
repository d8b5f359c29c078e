"""Queries that read, load and audit the raw deliveries."""

from pyspark.sql import DataFrame, SparkSession

from brickbeta.plans import file_audits, ingest, price_audits, price_master
from brickbeta.sources.archive import unpack_archive
from brickbeta.sources.deliveries import ArchivedDelivery, FolderDelivery
from brickbeta.sources.price_files import parse_closes
from brickbeta.sources.tables import Tables
from brickbeta.storage.catalog import create_scratch_database
from brickbeta.storage.scratch import create_scratch_folder
from brickbeta.storage.sinks import write_parquet


def consolidate_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine per-asset files with varying schemas into one CSV dataset, with ticker as the first column."""
    folder = unpack_archive(Tables(spark, data_dir).price_file_lines)
    return ingest.combine_price_files(
        spark, folder, create_scratch_folder(spark, "combined")
    )


def load_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the typed price table and bulk-load the combined exports into it."""
    folder = unpack_archive(Tables(spark, data_dir).combined_csv_lines)
    return ingest.load_combined_csv(create_scratch_database(spark), folder)


def parse_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse closing prices by column position from ragged per-asset files, retaining the source file and line."""
    return parse_closes(Tables(spark, data_dir).price_file_lines)


def quarantine_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write lines rejected by the positional parser to a quarantine folder, with their rejection reasons."""
    rejected = file_audits.find_rejected_lines(Tables(spark, data_dir).price_file_lines)
    return write_parquet(rejected, create_scratch_folder(spark, "quarantine"))


def read_housing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the two-column index files into a typed table with one value per file and month."""
    delivery = ArchivedDelivery(Tables(spark, data_dir).housing_file_lines)
    return ingest.load_index_files(create_scratch_database(spark), delivery)


def split_mixed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the mixed feed into a table of price records and a table of index records."""
    return ingest.load_feed(
        create_scratch_database(spark), Tables(spark, data_dir).feed_lines
    )


def _run_strict_scan(
    spark: SparkSession, data_dir: str
) -> file_audits.StrictScanResult:
    delivery = ArchivedDelivery(Tables(spark, data_dir).price_file_lines)
    return file_audits.run_strict_scan(delivery, create_scratch_folder(spark, "scan"))


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each price file's header against the standard schema, and report the files a strict scan rejects."""
    return _run_strict_scan(spark, data_dir).report


def scan_standard_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read files that have the standard header using an explicit schema, keeping share classes separate."""
    return _run_strict_scan(spark, data_dir).prices


def scan_inferred_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read positive adjusted prices from a folder of per-asset files using schema inference."""
    return file_audits.read_prices_with_inferred_schema(
        FolderDelivery(spark, unpack_archive(Tables(spark, data_dir).price_file_lines))
    )


def pool_price_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the dated quotes from the price files, exports and feed into a common schema, tagged by source."""
    tables = Tables(spark, data_dir)
    price_files = ArchivedDelivery(tables.price_file_lines)
    exports = ArchivedDelivery(tables.combined_csv_lines)
    return ingest.union_deliveries(price_files, exports, tables.feed_lines)


def check_deliveries_against_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw deliveries against the price table, counting new and conflicting days per source and asset."""
    return price_audits.reconcile_deliveries(
        pool_price_deliveries(spark, data_dir), Tables(spark, data_dir).prices
    )


def build_daily_price_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a consensus close per asset and day from the price table and raw deliveries, and record conflicts."""
    tables = Tables(spark, data_dir)
    price_files = ArchivedDelivery(tables.price_file_lines)
    exports = ArchivedDelivery(tables.combined_csv_lines)
    closes_by_source = price_master.get_closes_by_source(
        tables.prices, price_files, exports, tables.feed_lines
    )
    return price_master.build_price_master(
        closes_by_source, create_scratch_database(spark)
    )


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of every price file from its header and all its values."""
    return file_audits.infer_schemas(
        ArchivedDelivery(Tables(spark, data_dir).price_file_lines)
    )


def file_ticker_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive tickers from file names using both parsing rules, and flag key collisions and column overflows."""
    return file_audits.audit_ticker_keys(
        FolderDelivery(spark, unpack_archive(Tables(spark, data_dir).price_file_lines))
    )


def delivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files and rows of each raw delivery, as control totals for a run."""
    tables = Tables(spark, data_dir)
    return file_audits.compute_control_totals(
        {
            "price_file_lines": ArchivedDelivery(tables.price_file_lines),
            "combined_csv_lines": ArchivedDelivery(tables.combined_csv_lines),
            "housing_file_lines": ArchivedDelivery(tables.housing_file_lines),
        }
    )


def month_prefix_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average closes by unvalidated date prefix to expose invalid month keys and months that include bad dates."""
    return file_audits.compute_month_prefix_means(
        Tables(spark, data_dir).price_file_lines
    )
