"""Ingestion jobs that parse raw deliveries and store them as typed data."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, max_by, to_date

from brickbeta.defaults import BASE_MONTH
from brickbeta.functions.months import month_label, month_start
from brickbeta.functions.numeric import rebase
from brickbeta.functions.text import file_stem
from brickbeta.operators.indices import base_value
from brickbeta.operators.relational import union_by_name
from brickbeta.operators.series import format_month_columns, drop_unkeyed_quotes
from brickbeta.schemas import PRICE_FILE_HEADER
from brickbeta.sources.combined import (
    parse_exports,
    read_combined_csv,
    write_combined_csv,
)
from brickbeta.sources.deliveries import Delivery, FolderDelivery
from brickbeta.sources.feed import (
    CLOSE_POSITION,
    parse_feed,
    split_mixed_feed,
    split_records,
)
from brickbeta.sources.housing import parse_index_points
from brickbeta.sources.price_files import is_csv_file, read_named_columns
from brickbeta.storage.catalog import (
    PRICE_TABLE,
    Database,
    create_price_table,
    materialize,
)
from brickbeta.storage.scratch import checkpoint
from brickbeta.storage.sinks import write_parquet

log = logging.getLogger(__name__)


def consolidate_prices(
    delivery: Delivery,
    rule: str = "first_dot",
    columns: Sequence[str] = tuple(PRICE_FILE_HEADER),
    quoted: bool = False,
) -> DataFrame:
    """Read the per-asset ``.csv`` files into one DataFrame, ticker column first. No data rows are filtered out."""
    return read_named_columns(
        delivery, file_stem(col("file_name"), rule), columns, quoted
    )


def combine_price_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    rule: str = "first_dot",
    quoted: bool = False,
) -> DataFrame:
    """Write a folder of per-asset files as combined CSV and return the written rows.

    With ``quoted``, the folder may also contain spreadsheet exports with quoted fields and a byte-order mark.
    """
    delivery = FolderDelivery(spark, input_path)
    write_combined_csv(consolidate_prices(delivery, rule, quoted=quoted), output_path)
    log.info(
        "Combined %d files into %s",
        delivery.select_files(is_csv_file()).listing().count(),
        output_path,
    )
    return read_combined_csv(spark, output_path)


def load_combined_csv(
    database: Database, path: str, table: str = PRICE_TABLE
) -> DataFrame:
    """Append the combined exports at ``path`` to the price table, creating it if needed, and return the table."""
    create_price_table(database, table)
    return database.insert(parse_exports(FolderDelivery(database.spark, path)), table)


def load_index_files(
    database: Database, delivery: Delivery, table: str = "housing_series"
) -> DataFrame:
    """Store the value of the last valid line and the count of valid lines for each index file and month."""
    by_month = parse_index_points(delivery).groupBy(
        "file_name", month_label("record_date").alias("month")
    )
    series = by_month.agg(
        max_by("index_value", "line_no").alias("index_value"),
        count("*").alias("n_lines"),
    )
    return materialize(series, database, table)


def rebase_index_files(
    delivery: Delivery, date_format: str | None = None, base: str = BASE_MONTH
) -> DataFrame:
    """Return the last record per index file and month, with ``housing_index`` rebased to 100 in the base month.

    ``housing_index`` is null for all rows of a file whose base value is missing or zero. A warning reports the
    number of such files.
    """
    by_month = parse_index_points(delivery, date_format).groupBy(
        "file_name", month_start("record_date").alias("month")
    )
    monthly_values = by_month.agg(
        *(
            max_by(column, "line_no").alias(column)
            for column in ("record_date", "index_value")
        )
    )
    housing_index = rebase(
        col("index_value"), base_value("index_value", base, ["file_name"])
    )
    rebased = checkpoint(
        format_month_columns(monthly_values.withColumn("housing_index", housing_index))
    )
    invalid_base_rows = rebased.filter(col("housing_index").isNull())
    n_files, example_file = invalid_base_rows.agg(
        count_distinct("file_name"), F.min("file_name")
    ).first()
    if n_files:
        log.warning(
            "The base month %s is missing or zero in %d index files, such as %s",
            base,
            n_files,
            example_file,
        )
    return rebased


def load_feed(
    database: Database, lines: DataFrame, price_pos: int = CLOSE_POSITION
) -> DataFrame:
    """Load a feed into the ``feed_prices`` and ``feed_index`` tables and return the records of both.

    A single write partitioned by record kind populates both tables, so the feed is read and parsed only once.
    """
    feed_path = database.path("feed")
    records = write_parquet(parse_feed(lines, price_pos), feed_path, "record_kind")
    prices, index = split_records(records.drop("record_kind"))
    database.declare(
        "feed_prices", prices.schema.toDDL(), f"{feed_path}/record_kind=price"
    )
    database.declare(
        "feed_index", index.schema.toDDL(), f"{feed_path}/record_kind=index"
    )
    return records


def union_deliveries(
    price_files: Delivery, exports: Delivery, feed_lines: DataFrame
) -> DataFrame:
    """Union the dated quotes of all three raw sources, tagged by ``source``. The feed provides only close prices."""
    feed_prices, _ = split_mixed_feed(feed_lines)
    sources = {
        "price_files": consolidate_prices(price_files, rule="stem"),
        "exports": parse_exports(exports)
        .withColumn("trade_date", to_date("quoted_at"))
        .drop("quoted_at"),
        "feed": feed_prices.selectExpr(
            "ticker", "record_date AS trade_date", "amount AS close_price"
        ),
    }
    all_quotes = union_by_name(
        quotes.select(lit(name).alias("source"), "*")
        for name, quotes in sources.items()
    )
    return drop_unkeyed_quotes(all_quotes, "trade_date")
