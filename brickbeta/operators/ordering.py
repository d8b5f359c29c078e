"""Global row numbers, ranks and running totals.

An unpartitioned window would move the whole table into one task. Instead, the table is range-partitioned into sorted
blocks that are processed independently, and one summary row per block propagates results across blocks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    desc_nulls_last,
    least,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from brickbeta.operators.lookups import join_lookup
from brickbeta.storage.scratch import Checkpoint, checkpoint

# Tables up to this size on disk use a single block, since adaptive query execution would coalesce them anyway.
SINGLE_BLOCK_BYTES = 1 << 20

# Per the Spark docs, the low 33 bits of monotonically_increasing_id hold the row number within the partition.
_ROW_IN_PARTITION = (1 << 33) - 1


def sort_into_blocks(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort by a total order and add each row's 1-based global ``position`` and ``block`` ID."""
    row_in_block = monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION)
    position_columns = {"block": spark_partition_id(), "position": row_in_block + 1}
    # Checkpoint the input so that range-bound sampling does not recompute it and task retries see the same data.
    checkpointed = Checkpoint.of(df)
    if checkpointed.size_in_bytes() <= SINGLE_BLOCK_BYTES:
        return (
            checkpointed.rows.coalesce(1)
            .sortWithinPartitions(*order)
            .withColumns(position_columns)
        )
    blocks = checkpoint(checkpointed.rows.orderBy(*order).withColumns(position_columns))
    with_offsets = _with_block_carry(blocks, count("*"), F.sum, col("block"))
    return with_offsets.withColumn(
        "position", col("position") + zeroifnull("carried")
    ).drop("carried")


def _with_block_carry(
    blocks: DataFrame,
    block_agg: Column,
    combine: Callable[[str], Column],
    block_order: Column,
) -> DataFrame:
    """Add ``carried``, the combined aggregate of all preceding blocks. There is one block per shuffle partition."""
    window = Window.orderBy(block_order).rowsBetween(Window.unboundedPreceding, -1)
    summaries = blocks.groupBy("block").agg(block_agg.alias("summary"))
    prefix_aggs = summaries.select(
        "block", combine("summary").over(window).alias("carried")
    )
    return blocks.join(broadcast(prefix_aggs), "block")


def with_running_sum(blocks: DataFrame, value: str, name: str) -> DataFrame:
    """Add the running sum of a column across sorted blocks, including the current row."""
    window = Window.partitionBy("block").orderBy("position")
    with_carry = _with_block_carry(blocks, F.sum(value), F.sum, col("block"))
    return with_carry.withColumn(
        name, F.sum(value).over(window) + zeroifnull("carried")
    ).drop("carried")


def with_remaining_min(blocks: DataFrame, value: str, name: str) -> DataFrame:
    """Add the minimum of a column over the current and all following rows across sorted blocks."""
    window = Window.partitionBy("block").orderBy(desc("position"))
    with_carry = _with_block_carry(blocks, F.min(value), F.min, desc("block"))
    return with_carry.withColumn(
        name, least(F.min(value).over(window), "carried")
    ).drop("carried")


def with_position(df: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Add a 1-based global row number according to a total order."""
    return sort_into_blocks(df, order).select(*df.columns, col("position").alias(name))


def with_group_position(
    df: DataFrame, group: str, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based row number within each group, and ``group_size``. Supports null keys and very large groups."""
    # Wrap the key in a struct to make the join below null-safe.
    rows = with_position(df, [group, *order], name).withColumn(
        "group_key", struct(group)
    )
    groups = rows.groupBy("group_key").agg(
        F.min(name).alias("group_start"), count("*").alias("group_size")
    )
    position = col(name) - col("group_start") + 1
    return join_lookup(rows, groups, ["group_key"]).select(
        *df.columns, position.alias(name), "group_size"
    )


def with_rank(df: DataFrame, score: Column, name: str) -> DataFrame:
    """Rank rows by descending score, handling ties like SQL ``RANK``. Null scores get a null rank."""
    rows = sort_into_blocks(
        df.withColumn("score", score), [desc_nulls_last("score"), *df.columns]
    )
    ranks = rows.groupBy("score").agg(F.min("position").alias(name))
    return join_lookup(rows, ranks, ["score"], "left").select(*df.columns, name)
