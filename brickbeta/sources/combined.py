"""Read and write combined CSV files, which hold quotes for many assets with the ticker in the first column."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif

from brickbeta.functions.text import (
    has_balanced_quotes,
    parse_timestamp,
    split_quoted_fields,
    trimmed,
    unquoted,
)
from brickbeta.operators.relational import select_without_pushdown, project_columns
from brickbeta.schemas import (
    COMBINED_FILE_HEADER,
    COMBINED_FILE_SCHEMA,
    QUOTE_KEY,
    QUOTE_VALUE_COLUMNS,
)
from brickbeta.sources.deliveries import Delivery
from brickbeta.sources.lines import get_field
from brickbeta.sources.price_files import PARSERS
from brickbeta.storage.sinks import read_stage, write_csv


def write_combined_csv(prices: DataFrame, path: str) -> None:
    """Write consolidated prices with the standard header, overwriting any existing output."""
    write_csv(project_columns(prices, COMBINED_FILE_HEADER), path)


def read_combined_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read back exactly what ``write_combined_csv`` wrote."""
    prices = read_stage(spark, path, COMBINED_FILE_SCHEMA).toDF(*COMBINED_FILE_HEADER)
    return prices.fillna("", "ticker")


def parse_exports(delivery: Delivery) -> DataFrame:
    """Parse combined exports from other systems into the price table schema, mapping columns by position.

    Each line is parsed independently. A line with an unclosed quote is skipped so that it cannot consume subsequent
    lines. Empty or invalid fields become null.
    """
    line = col("line_text")
    fields = (
        delivery.data_lines()
        .filter(has_balanced_quotes(line))
        .select(split_quoted_fields(line).alias("fields"))
    )
    columns = (*QUOTE_KEY, *QUOTE_VALUE_COLUMNS)
    raw_df = fields.select(
        *(
            unquoted(get_field(position)).alias(column)
            for position, column in enumerate(columns)
        )
    )
    parse_exprs = {
        "ticker": nullif(trimmed(col("ticker")), lit("")),
        "quoted_at": parse_timestamp(col("quoted_at")),
        **{column: PARSERS[column](col(column)) for column in QUOTE_VALUE_COLUMNS},
    }
    return select_without_pushdown(raw_df, [], parse_exprs)
