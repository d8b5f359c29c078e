"""Join small and medium lookup tables to large tables. Sizes are always known before broadcasting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from brickbeta.storage.scratch import Checkpoint, checkpoint

# A lookup is broadcast if its size on disk is within TINY_BYTES, or if it is within both MAX_BROADCAST limits.
TINY_BYTES = 256 << 10
MAX_BROADCAST_BYTES = 32 << 20
MAX_BROADCAST_ROWS = 1_000_000

ROWS_PER_SALT = 500_000
HOT_KEY_SAMPLE = 0.001


def _materialize_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the checkpointed DataFrame and whether it is small enough to broadcast."""
    checkpointed = Checkpoint.of(df)
    size = checkpointed.size_in_bytes()
    is_small = size <= MAX_BROADCAST_BYTES and (
        size <= TINY_BYTES or checkpointed.rows.count() <= MAX_BROADCAST_ROWS
    )
    return checkpointed.rows, is_small


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it is small; otherwise the join shuffles.

    Adaptive query execution would also detect that a derived table is small, but only after it had started to
    shuffle the large side.
    """
    checkpointed, is_small = _materialize_and_check_size(df)
    return broadcast(checkpointed) if is_small else checkpointed


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table that has few rows per key.

    A small lookup is broadcast. Otherwise this uses a shuffle join, salting each hot key in proportion to its row
    count and replicating only the lookup rows for those keys. Rows with a null join key never match, so they are
    distributed across all tasks. ``how`` is inner or any left join type; ``condition`` is an extra join predicate.
    """
    keys = list(keys)
    checkpointed, is_small = _materialize_and_check_size(lookup)
    if is_small:
        return _join(rows, broadcast(checkpointed), keys, how, condition)
    hot_keys = broadcast(_find_hot_keys(rows, keys))
    n_salts = coalesce("n_salts", lit(1))
    has_null_key = array_contains(array(*map(isnull, keys)), True)
    salt = when(has_null_key, _salt_hash(rows)).otherwise(
        pmod(_salt_hash(rows), n_salts)
    )
    salted_rows = rows.join(hot_keys, keys, "left").withColumn("salt", salt)
    salted_lookup = checkpointed.join(hot_keys, keys, "left").withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    return _join(
        salted_rows, salted_lookup.drop("n_salts"), [*keys, "salt"], how, condition
    ).drop("salt", "n_salts")


def _join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    if condition is None:
        return rows.join(lookup, keys, how)
    key_aliases = {key: f"lookup_{key}" for key in keys}
    predicates = [
        condition,
        *(col(key) == col(alias) for key, alias in key_aliases.items()),
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), predicates, how).drop(
        *key_aliases.values()
    )


def _salt_hash(rows: DataFrame) -> Column:
    """Return the row hash plus the partition ID, so that duplicates in different partitions can get different salts.

    Unlike a row number, this is independent of row order, so a retried task assigns each row the same salt.
    """
    hashable_columns = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return F.hash(*hashable_columns).cast("bigint") + spark_partition_id()


def _find_hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Find the keys that need more than one salt. Sampling affects only partitioning, not the join result.

    For very large tables, each salt covers a fixed fraction of the rows, which keeps the result broadcastable.
    """
    sampled = rows.select(*keys).sample(HOT_KEY_SAMPLE, seed=0)
    key_counts = sampled.groupBy(*keys).agg(
        (count("*") / HOT_KEY_SAMPLE).alias("n_rows")
    )
    rows_per_salt = greatest(
        lit(ROWS_PER_SALT),
        key_counts.agg(F.sum("n_rows")).scalar() / MAX_BROADCAST_ROWS,
    )
    salt_counts = key_counts.select(
        *keys, ceil(col("n_rows") / rows_per_salt).alias("n_salts")
    )
    return checkpoint(salt_counts.filter(col("n_salts") > 1))


def attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame, such as global statistics, to every row (nulls if it is empty).

    This uses a scalar subquery: it is lazy, runs once per action and fails if ``scalars`` has more than one row.
    """
    with_scalars = df.withColumn(
        "scalars", scalars.select(struct(*scalars.columns)).scalar()
    )
    return with_scalars.select(*df.columns, "scalars.*")
