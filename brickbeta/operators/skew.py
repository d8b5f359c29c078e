"""Isolate hot keys that have too many rows to process in a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, struct

from brickbeta.storage.scratch import checkpoint

# A key is hot if it exceeds both this row count and this fraction of all rows, so there are under 100,000 hot keys.
HOT_KEY_ROWS = 20_000
HOT_KEY_SHARE = 0.00001
SIZE_SAMPLE = 0.001


def split_hot_keys(rows: DataFrame, *keys: Column | str) -> tuple[DataFrame, DataFrame]:
    """Split the input into regular-key and hot-key rows. Each key goes entirely to one side; matching is null-safe.

    Sampling only affects which side a key is assigned to. The hot keys are checkpointed so both sides use the same set.
    """
    key = struct(*keys)
    estimated_rows = col("count") / SIZE_SAMPLE
    key_counts = rows.sample(SIZE_SAMPLE, seed=0).groupBy(key.alias("hot_key")).count()
    threshold = greatest(
        lit(HOT_KEY_ROWS),
        key_counts.agg(F.sum(estimated_rows)).scalar() * HOT_KEY_SHARE,
    )
    hot_keys = broadcast(
        checkpoint(key_counts.filter(estimated_rows > threshold).select("hot_key"))
    )
    is_hot = key == col("hot_key")
    return rows.join(hot_keys, is_hot, "left_anti"), rows.join(
        hot_keys, is_hot, "left_semi"
    )
