"""Parse a mixed text feed whose price lines and index lines are distinguished by field count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, struct, when

from brickbeta.functions.text import parse_date, parse_double, trimmed
from brickbeta.sources.deliveries import FolderDelivery
from brickbeta.sources.lines import (
    drop_header_lines,
    drop_malformed,
    get_field,
    with_fields,
)

# A price line is ``Ticker,Date,Open,High,Low,Close,Adj Close,Volume``; an index line is ``date,value``.
CLOSE_POSITION = 5
MIN_PRICE_FIELDS = 7
INDEX_FIELDS = 2
HEADER_TOKENS = ("Ticker", "Symbol")


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read feed lines from a path, with a ``line_id`` that sorts by file name and then by position."""
    return (
        FolderDelivery(spark, path)
        .lines()
        .select(struct("file_name", "line_no").alias("line_id"), "line_text")
    )


def parse_feed(lines: DataFrame, price_pos: int = CLOSE_POSITION) -> DataFrame:
    """Parse each valid line into a ``price`` record with a ticker or an ``index`` record with a null ticker.

    Supports streaming DataFrames. For a feed in the combined CSV layout, pass ``price_pos=3``.
    """
    is_index = size("fields") == INDEX_FIELDS
    is_price = (size("fields") >= MIN_PRICE_FIELDS) & (col("ticker") != "")
    raw_df = with_fields(drop_header_lines(lines, HEADER_TOKENS)).withColumns(
        {
            "ticker": when(~is_index, trimmed(get_field(0))),
            "date_text": get_field(when(is_index, 0).otherwise(1)),
            "amount_text": get_field(when(is_index, 1).otherwise(price_pos)),
        }
    )
    parse_exprs = {
        "record_kind": when(is_index, "index").when(is_price, "price"),
        "record_date": parse_date(col("date_text")),
        "amount": parse_double(col("amount_text")),
    }
    records = drop_malformed(raw_df, parse_exprs, ["line_id", "ticker"], INDEX_FIELDS)
    return records.select("line_id", "record_kind", "ticker", "record_date", "amount")


def split_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed or aggregated feed records into price rows and index rows."""
    return records.filter(col("ticker").isNotNull()), records.filter(
        col("ticker").isNull()
    ).drop("ticker")


def split_mixed_feed(
    lines: DataFrame, price_pos: int = CLOSE_POSITION
) -> tuple[DataFrame, DataFrame]:
    """Parse a feed and split it into price records and index records."""
    return split_records(parse_feed(lines, price_pos).drop("record_kind"))
