"""Command-line interface with one subcommand per job, run on user-supplied paths."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from brickbeta import schemas
from brickbeta.defaults import (
    BASE_MONTH,
    IQR_MULTIPLIER,
    MIN_PAIRS,
    QUARTILE_RELATIVE_ERROR,
)
from brickbeta.errors import JobError
from brickbeta.plans import correlation, ingest, market_index, studies
from brickbeta.queries import all_queries
from brickbeta.sources.archive import archive_folder
from brickbeta.sources.deliveries import FolderDelivery
from brickbeta.sources.feed import CLOSE_POSITION, read_feed
from brickbeta.sources.housing import read_macro_index
from brickbeta.storage.catalog import PRICE_TABLE, Database
from brickbeta.storage.scratch import scratch_scope
from brickbeta.storage.sinks import write_csv, write_parquet


def combine(
    spark: SparkSession,
    price_folder: str,
    output: str,
    *,
    ticker_rule: str = "first_dot",
    quoted: bool = False,
) -> None:
    """Combine a folder of per-asset CSV files into CSV with the ticker first; --quoted allows quoted fields."""
    ingest.combine_price_files(spark, price_folder, output, ticker_rule, quoted)


def load(spark: SparkSession, combined_csv: str, database: str) -> None:
    """Append combined CSV to the price table of the database in a folder."""
    ingest.load_combined_csv(Database.open(spark, database), combined_csv)


def correlate_table(
    spark: SparkSession,
    database: str,
    index_file: str,
    *,
    min_pairs: int = MIN_PAIRS,
    date_format: str | None = None,
) -> None:
    """Correlate the loaded price table with an index file, storing four stages in the same database."""
    db = Database.open(spark, database)
    prices_df = db.read(PRICE_TABLE)
    correlation.store_table_stages(
        prices_df, read_macro_index(spark, index_file, date_format), db, min_pairs
    )


def correlate_files(
    spark: SparkSession,
    price_folder: str,
    output: str,
    *,
    index_file: str | None = None,
    min_pairs: int = MIN_PAIRS,
    date_format: str | None = None,
) -> None:
    """Correlate per-asset files with the index file among them, into a tab-separated report."""
    correlation.report_file_correlations(
        spark, price_folder, output, index_file, min_pairs, date_format
    )


def correlate_feed(
    spark: SparkSession,
    feed: str,
    output: str,
    *,
    price_position: int = CLOSE_POSITION,
    min_pairs: int = MIN_PAIRS,
) -> None:
    """Correlate the prices of a mixed feed with its index lines, into a tab-separated report."""
    correlations = correlation.correlate_mixed_feed(
        read_feed(spark, feed), price_position, min_pairs
    )
    correlation.publish_correlations(correlations, output)


def clean_returns(
    spark: SparkSession,
    price_folder: str,
    output: str,
    *,
    fence_factor: float = IQR_MULTIPLIER,
    quartile_error: float = QUARTILE_RELATIVE_ERROR,
) -> None:
    """Write the month-end returns of per-asset files, without outliers."""
    prices_df = market_index.read_file_prices(FolderDelivery(spark, price_folder))
    market_index.write_returns(prices_df, output, fence_factor, quartile_error)


def build_index(
    spark: SparkSession, returns: str, output: str, *, base_month: str = BASE_MONTH
) -> None:
    """Build the equal-weighted market index from stored returns."""
    market_index.write_market_index(spark, returns, output, base_month)


def compare(
    spark: SparkSession,
    market: str,
    index_file: str,
    output: str,
    *,
    base_month: str = BASE_MONTH,
    date_format: str | None = None,
) -> None:
    """Put a stored market index beside the house-price index in a file."""
    market_index.write_comparison(
        spark, market, index_file, output, base_month, date_format
    )


def chart_series(spark: SparkSession, comparison: str, output: str) -> None:
    """Write the dated, labelled points of a stored comparison, for a plotting tool."""
    points_df = market_index.chart_series(
        market_index.read_monthly_csv(spark, comparison, schemas.COMPARISON_SCHEMA)
    )
    write_csv(points_df.orderBy("series_label", "point_no"), output, single_file=True)


def relational_study(
    spark: SparkSession,
    price_folder: str,
    index_file: str,
    output: str,
    *,
    min_pairs: int = MIN_PAIRS,
    date_format: str | None = None,
) -> None:
    """Run or resume the study from per-asset files to a table of correlations."""
    index_df = read_macro_index(spark, index_file, date_format)
    studies.run_relational_pipeline(
        spark, price_folder, index_df, output, min_pairs
    ).show()


def index_study(
    spark: SparkSession,
    price_folder: str,
    index_file: str,
    output: str,
    *,
    base_month: str = BASE_MONTH,
    date_format: str | None = None,
) -> None:
    """Run or resume the study from per-asset files to the comparison with house prices."""
    studies.run_index_pipeline(
        spark, price_folder, index_file, output, base_month, date_format=date_format
    ).show()


def archive(spark: SparkSession, folder: str, output: str) -> None:
    """Store a folder of raw files as a Parquet table of lines, for the named queries to read."""
    write_parquet(archive_folder(spark, folder), output)


def query(
    spark: SparkSession, name: str, data_dir: str, *, output: str | None = None
) -> None:
    """Run a named query over a folder of tables; show its first rows, or write all as Parquet."""
    queries = all_queries()
    if name not in queries:
        raise JobError(
            f"There is no query {name!r}. Choose from: {', '.join(sorted(queries))}"
        )
    result_df = queries[name](spark, data_dir)
    if output:
        write_parquet(result_df, output)
    else:
        result_df.show(truncate=40)


COMMANDS: tuple[Callable[..., None], ...] = (
    combine,
    load,
    correlate_table,
    correlate_files,
    correlate_feed,
    clean_returns,
    build_index,
    compare,
    chart_series,
    relational_study,
    index_study,
    archive,
    query,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, mapping each command's positional parameters to arguments and keyword-only ones to options."""
    parser = argparse.ArgumentParser(
        prog="brickbeta", description="Compare asset prices with house prices on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.description = command.__doc__
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            if parameter.kind is parameter.KEYWORD_ONLY:
                option_type = (
                    str if parameter.default is None else type(parameter.default)
                )
                flag = f"--{name.replace('_', '-')}"
                option_kwargs = (
                    {"action": "store_true"}
                    if option_type is bool
                    else {"type": option_type}
                )
                subparser.add_argument(
                    flag,
                    **option_kwargs,
                    default=parameter.default,
                    help="default: %(default)s",
                )
            else:
                subparser.add_argument(name)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 for a job error or missing input path, and 2 for a usage error."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("brickbeta").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("brickbeta").getOrCreate()
    try:
        with scratch_scope():
            args.pop("command")(spark, **args)
    except (JobError, AnalysisException) as error:
        if (
            isinstance(error, AnalysisException)
            and error.getCondition() != "PATH_NOT_FOUND"
        ):
            raise
        print(f"brickbeta: {error}", file=sys.stderr)
        return 1
    return 0
