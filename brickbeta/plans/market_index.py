"""Build an equal-weighted market index from cleaned returns and compare it with house prices.

Each stage has a DataFrame transformation and a ``write_`` job that saves its result as a CSV folder.
"""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, lit, row_number, when

from brickbeta import schemas
from brickbeta.defaults import BASE_MONTH, IQR_MULTIPLIER
from brickbeta.functions.months import month_label, month_number, parse_month
from brickbeta.functions.numeric import growth_multiplier, rebase, relative_change
from brickbeta.operators.indices import (
    compound_growth,
    cross_sectional_mean,
    get_required_base_value,
)
from brickbeta.operators.joins import join_indices
from brickbeta.operators.outliers import filter_iqr_outliers
from brickbeta.operators.returns import RETURN_COLUMN, compute_monthly_returns
from brickbeta.operators.series import format_month_columns, sort_by_month
from brickbeta.sources.deliveries import Delivery
from brickbeta.sources.housing import read_macro_index
from brickbeta.sources.price_files import read_named_columns
from brickbeta.storage.scratch import checkpoint
from brickbeta.storage.sinks import read_stage, write_csv

log = logging.getLogger(__name__)

# Display labels for the two series in the comparison chart.
SERIES_LABELS = {"stock_index": "Stock Index", "housing_index": "Housing Index"}


def read_file_prices(delivery: Delivery) -> DataFrame:
    """Read adjusted closes from a delivery with one ``.csv`` file per asset, using the file name as the ticker."""
    prices = read_named_columns(delivery, col("file_name"), ["trade_date", "adj_close"])
    return prices.withColumnRenamed("trade_date", "quoted_at")


def clean_monthly_returns(
    prices: DataFrame, iqr_multiplier: float = IQR_MULTIPLIER, relative_error: float = 0
) -> DataFrame:
    """Compute month-end percent returns and drop outliers using global IQR bounds.

    Dropping an outlier does not change the following return.
    """
    return filter_iqr_outliers(
        checkpoint(compute_monthly_returns(prices)),
        RETURN_COLUMN,
        iqr_multiplier,
        relative_error,
    )


def market_index(returns: DataFrame, base: str = BASE_MONTH) -> DataFrame:
    """Compound each month's mean return into a ``stock_index`` that is 100 in the base month."""
    compounded = checkpoint(
        compound_growth(
            cross_sectional_mean(returns), growth_multiplier(col("avg_return"))
        )
    )
    compounded = compounded.withColumnRenamed("cum_growth", "stock_index")
    return _rebase_series(compounded, "stock_index", base).select(
        "month", "avg_return", "stock_index"
    )


def compare_indices(
    market: DataFrame, housing: DataFrame, base: str = BASE_MONTH
) -> DataFrame:
    """Rebase the housing index and join it to the market index on their common months.

    ``market`` must already be 100 in the base month.
    """
    housing = _rebase_series(
        housing.withColumnRenamed("index_value", "housing_index"), "housing_index", base
    )
    return join_indices(market, housing).select("month", *SERIES_LABELS)


def _rebase_series(series: DataFrame, value_col: str, base: str) -> DataFrame:
    return series.withColumn(
        value_col,
        rebase(col(value_col), lit(get_required_base_value(series, value_col, base))),
    )


def chart_series(comparison: DataFrame) -> DataFrame:
    """Unpivot the comparison to long format for plotting, with a date, series label and point number per row."""
    labelled = comparison.withColumnsRenamed({"month": "month_start", **SERIES_LABELS})
    points = labelled.unpivot(
        "month_start", list(SERIES_LABELS.values()), "series_label", "index_value"
    )
    point_no = (
        row_number()
        .over(Window.partitionBy("series_label").orderBy("month_start"))
        .cast("bigint")
    )
    return points.select(
        "month_start", "series_label", point_no.alias("point_no"), "index_value"
    )


def find_divergence_episodes(comparison: DataFrame) -> DataFrame:
    """Find runs of consecutive months in which the two indices' year-over-year changes have opposite signs."""
    prior_year = comparison.select(
        add_months("month", 12).alias("month"),
        *(col(index).alias(f"prev_{index}") for index in SERIES_LABELS),
    )
    stocks_yoy, housing_yoy = (
        relative_change(col(index), col(f"prev_{index}"), 100)
        for index in SERIES_LABELS
    )
    direction = when((stocks_yoy > 0) & (housing_yoy < 0), "stocks_up").when(
        (stocks_yoy < 0) & (housing_yoy > 0), "housing_up"
    )
    divergent_months = (
        join_indices(comparison, prior_year)
        .withColumn("direction", direction)
        .filter("direction IS NOT NULL")
    )
    # Gaps and islands: month number minus row number is constant across consecutive months.
    episode_id = month_number("month") - row_number().over(
        Window.partitionBy("direction").orderBy("month")
    )
    episodes = (
        divergent_months.withColumn("episode", episode_id)
        .groupBy("direction", "episode")
        .agg(
            month_label(F.min("month")).alias("start_month"),
            month_label(F.max("month")).alias("end_month"),
            count("*").alias("n_months"),
            F.max(F.abs(stocks_yoy - housing_yoy)).alias("widest_gap_pct"),
        )
    )
    return episodes.select(
        "start_month", "end_month", "direction", "n_months", "widest_gap_pct"
    )


def write_monthly_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write CSV sorted by month with ``yyyy-MM`` labels. Use ``single_file`` for series with one row per month."""
    write_csv(
        format_month_columns(sort_by_month(df.coalesce(1) if single_file else df)),
        path,
        single_file,
    )


def parse_month_labels(df: DataFrame) -> DataFrame:
    """Parse the ``month`` column from a label back into a date."""
    return df.withColumn("month", parse_month(col("month")))


def read_monthly_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV folder written by ``write_monthly_csv``."""
    return parse_month_labels(read_stage(spark, path, schema))


def write_returns(
    prices: DataFrame,
    output_path: str,
    iqr_multiplier: float = IQR_MULTIPLIER,
    relative_error: float = 0,
) -> DataFrame:
    """Write the cleaned returns without the ``ticker`` column. The returned DataFrame still includes it."""
    returns = clean_monthly_returns(prices, iqr_multiplier, relative_error)
    write_monthly_csv(returns.drop("ticker"), output_path, single_file=False)
    return returns


def write_market_index(
    spark: SparkSession, returns_path: str, output_path: str, base: str = BASE_MONTH
) -> DataFrame:
    """Build and write the market index from stored returns. Raises before writing if the base month is missing."""
    index = market_index(
        read_monthly_csv(spark, returns_path, schemas.RETURNS_SCHEMA), base
    )
    write_monthly_csv(index, output_path)
    return index


def write_comparison(
    spark: SparkSession,
    index_path: str,
    housing_path: str,
    output_path: str,
    base: str = BASE_MONTH,
    date_format: str | None = None,
) -> DataFrame:
    """Rebase a stored market index and a housing file to 100 in the base month and write their comparison.

    Raises before writing if the base month is missing.
    """
    market = _rebase_series(
        read_monthly_csv(spark, index_path, schemas.MARKET_INDEX_SCHEMA),
        "stock_index",
        base,
    )
    write_monthly_csv(
        compare_indices(
            market, read_macro_index(spark, housing_path, date_format), base
        ),
        output_path,
    )
    comparison = read_monthly_csv(spark, output_path, schemas.COMPARISON_SCHEMA)
    log.info("Compared %d months into %s", comparison.count(), output_path)
    return comparison
