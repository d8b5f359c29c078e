"""Read the house-price index from its table or from two-column files, as one ``index_value`` per ``month``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, rtrim

from brickbeta.errors import MissingInputError
from brickbeta.functions.numeric import finite
from brickbeta.functions.text import parse_date, parse_double, trimmed
from brickbeta.operators.series import get_month_end_index_values
from brickbeta.sources.deliveries import Delivery, FolderDelivery
from brickbeta.sources.lines import drop_malformed, get_field, with_fields
from brickbeta.storage.paths import HadoopPath


def get_monthly_index(housing: DataFrame) -> DataFrame:
    """Return the latest index record for each month. A non-finite value becomes null, but its month is retained."""
    return get_month_end_index_values(
        housing.withColumn("index_value", finite(col("housing_index"))), "record_date"
    )


def parse_index_points(delivery: Delivery, date_format: str | None = None) -> DataFrame:
    """Parse the lines that contain exactly a date and a number, ignoring trailing commas and header names.

    Dates must start with ``yyyy-MM-dd`` or match a ``date_format`` such as ``M/d/yyyy``. Month names must be English.
    """
    lines = delivery.lines().withColumn(
        "line_text", rtrim(trimmed(col("line_text")), lit(","))
    )
    parse_exprs = {
        "record_date": parse_date(get_field(0), date_format),
        "index_value": parse_double(get_field(1)),
    }
    # With limit=2, extra fields stay attached to the second field, which then fails to parse as a number.
    return drop_malformed(
        with_fields(lines, limit=2), parse_exprs, ["file_name", "line_no"], min_fields=2
    )


def read_index_from_delivery(delivery: Delivery, file_name: str) -> DataFrame:
    """Read the monthly index from one file of a delivery, keeping the last valid line for each month."""
    return get_month_end_index_values(
        parse_index_points(delivery.select_files(col("file_name") == file_name)),
        "line_no",
    )


def read_macro_index(
    spark: SparkSession, path: str, date_format: str | None = None
) -> DataFrame:
    """Read the monthly index from the file at ``path``, keeping the last valid line for each month."""
    if not HadoopPath(spark, path).exists():
        raise MissingInputError(f"The index file {path} does not exist")
    return get_month_end_index_values(
        parse_index_points(FolderDelivery(spark, path), date_format), "line_no"
    )
