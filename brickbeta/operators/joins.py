"""Broadcast joins with a monthly series.

A series has one row per month, or at most one per day, regardless of the size of the source data. It is therefore
always broadcast, which preserves the partitioning of the asset panel.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col


def join_on_month(panel: DataFrame, series: DataFrame, how: str = "inner") -> DataFrame:
    """Broadcast-join a monthly series to the panel on ``month``."""
    return panel.join(broadcast(series), "month", how)


def join_both_endpoints(lagged: DataFrame, index: DataFrame) -> DataFrame:
    """Join the index on both ``month`` and ``prev_month``, dropping rows where either is unmatched."""
    prev_index = index.select(
        col("month").alias("prev_month"), col("index_value").alias("prev_index_value")
    )
    return join_on_month(lagged, index).join(broadcast(prev_index), "prev_month")


def join_indices(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner-join two monthly series on ``month``."""
    return join_on_month(left, right)
