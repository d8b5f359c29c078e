"""Core pipelines that correlate each asset with house prices, from table, file or feed input.

The table pipeline computes changes across months missing from the index and keeps constant-price assets with a null
correlation. The file and feed pipelines drop the pairs adjacent to those months, and drop constant-price assets.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, max_by, when

from brickbeta.defaults import MIN_PAIRS, UNADJUSTED_INDEX_FILE
from brickbeta.functions.months import month_start
from brickbeta.operators.correlation import (
    correlation_sort_order,
    pair_changes_on_shared_months,
    filter_complete_pairs,
    drop_undefined,
    filter_min_observations,
    with_paired_changes,
    pearson_by_key,
    pair_changes_on_asset_months,
)
from brickbeta.operators.joins import join_on_month
from brickbeta.operators.ordering import with_position
from brickbeta.operators.series import monthly_average
from brickbeta.sources.deliveries import ArchivedDelivery
from brickbeta.sources.feed import CLOSE_POSITION, parse_feed, split_records
from brickbeta.sources.housing import read_macro_index
from brickbeta.sources.price_files import (
    parse_closes_by_position_and_name,
    read_price_lines,
)
from brickbeta.storage.catalog import Database, materialize
from brickbeta.storage.scratch import checkpoint
from brickbeta.storage.sinks import write_correlation_tsv


def build_housing_pairs(
    prices: DataFrame, index: DataFrame, time_col: str = "quoted_at"
) -> DataFrame:
    """Pair each asset's changes in monthly average close with the index changes over the same intervals."""
    return pair_changes_on_shared_months(monthly_average(prices, time=time_col), index)


def correlate_table(
    prices: DataFrame,
    index: DataFrame,
    min_obs: int = MIN_PAIRS,
    time_col: str = "quoted_at",
) -> DataFrame:
    """Build the table pipeline as a single lazy plan with one scan and two shuffles of monthly rows."""
    return filter_min_observations(
        pearson_by_key(build_housing_pairs(prices, index, time_col)), min_obs
    )


def change_features(aligned: DataFrame) -> DataFrame:
    """Compute the asset and index changes for every aligned month, keeping rows with null changes."""
    return with_paired_changes(aligned).select(
        "ticker", "month", "prev_month", "asset_change", "index_change"
    )


def compute_ranked_correlations(
    changes: DataFrame, min_obs: int = MIN_PAIRS
) -> DataFrame:
    """Correlate the paired changes per ticker and rank the results, with ``rank_no`` 1 for the highest."""
    return with_position(
        filter_min_observations(
            pearson_by_key(filter_complete_pairs(changes)), min_obs
        ),
        correlation_sort_order(),
        "rank_no",
    )


def build_table_stages(
    index: DataFrame, min_obs: int = MIN_PAIRS
) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Return the four stages of the table pipeline, keyed by output table name.

    The first stage takes the prices, and each later stage takes the output of the previous one.
    """
    return {
        "monthly_means": monthly_average,
        "joined": lambda monthly: join_on_month(monthly, index).select(
            "ticker", "month", "avg_close", "index_value"
        ),
        "changes": change_features,
        "correlations": lambda changes: compute_ranked_correlations(changes, min_obs),
    }


def store_table_stages(
    prices: DataFrame, index: DataFrame, database: Database, min_obs: int = MIN_PAIRS
) -> DataFrame:
    """Run the table pipeline, overwriting one table per stage, and return the materialized correlations."""
    df = prices
    for table_name, transform in build_table_stages(index, min_obs).items():
        df = materialize(transform(df), database, table_name)
    return df


def correlate_successive_months(
    monthly: DataFrame, index: DataFrame, min_obs: int = MIN_PAIRS
) -> DataFrame:
    """Correlate changes in monthly means using the file and feed pipelines' pairing rules, dropping null results."""
    return drop_undefined(
        filter_min_observations(
            pearson_by_key(pair_changes_on_asset_months(monthly, index)), min_obs
        )
    )


def correlate_closes(
    closes: DataFrame, index: DataFrame, min_obs: int = MIN_PAIRS
) -> DataFrame:
    """Run the file pipeline on already parsed closing prices."""
    return correlate_successive_months(
        monthly_average(closes, time="trade_date"), index, min_obs
    )


def correlate_files(
    spark: SparkSession,
    input_dir: str,
    index_file: str,
    min_obs: int = MIN_PAIRS,
    date_format: str | None = None,
) -> DataFrame:
    """Run the file pipeline directly on per-asset files, with no intermediate merge or load."""
    return correlate_closes(
        read_price_lines(spark, input_dir),
        read_macro_index(spark, index_file, date_format),
        min_obs,
    )


def correlate_both_routes(
    delivery: ArchivedDelivery, index: DataFrame, min_obs: int = MIN_PAIRS
) -> tuple[DataFrame, DataFrame]:
    """Return the table and file pipeline results for the same raw files, parsing the lines only once."""
    monthly = checkpoint(
        monthly_average(
            parse_closes_by_position_and_name(delivery),
            time="trade_date",
            by=["by_name"],
        )
    )
    monthly_by_name, monthly_by_position = (
        monthly.filter(col("by_name") == by_name).drop("by_name")
        for by_name in (True, False)
    )
    table_correlations = filter_min_observations(
        pearson_by_key(pair_changes_on_shared_months(monthly_by_name, index)), min_obs
    )
    return table_correlations, correlate_successive_months(
        monthly_by_position, index, min_obs
    )


def feed_months(records: DataFrame) -> DataFrame:
    """Aggregate feed records by month into ``avg_close`` per ticker and the last ``index_value`` under a null ticker."""
    return records.groupBy("ticker", month_start("record_date").alias("month")).agg(
        avg(when(col("record_kind") == "price", col("amount"))).alias("avg_close"),
        max_by("amount", when(col("record_kind") == "index", col("line_id"))).alias(
            "index_value"
        ),
    )


def correlate_feed_months(monthly: DataFrame, min_obs: int = MIN_PAIRS) -> DataFrame:
    """Run the feed pipeline on the materialized output of ``feed_months``."""
    assets, index = split_records(monthly)
    return correlate_successive_months(
        assets.drop("index_value"), index.drop("avg_close"), min_obs
    )


def correlate_mixed_feed(
    lines: DataFrame, price_pos: int = CLOSE_POSITION, min_obs: int = MIN_PAIRS
) -> DataFrame:
    """Run the feed pipeline, reading the feed once. Every ticker joins to the full index regardless of line order."""
    return correlate_feed_months(
        checkpoint(feed_months(parse_feed(lines, price_pos))), min_obs
    )


def publish_correlations(correlations: DataFrame, output_path: str) -> DataFrame:
    """Overwrite the TSV report at ``output_path`` and return the unrounded correlations."""
    checkpointed = checkpoint(correlations)
    write_correlation_tsv(checkpointed, output_path, overwrite=True)
    return checkpointed


def report_file_correlations(
    spark: SparkSession,
    input_dir: str,
    output_path: str,
    index_file: str | None = None,
    min_obs: int = MIN_PAIRS,
    date_format: str | None = None,
) -> DataFrame:
    """Run the file pipeline and publish the report. By default, the index file is read from ``input_dir``."""
    index_file = index_file or f"{input_dir}/{UNADJUSTED_INDEX_FILE}"
    return publish_correlations(
        correlate_files(spark, input_dir, index_file, min_obs, date_format), output_path
    )
