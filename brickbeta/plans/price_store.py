"""Incremental maintenance of stored prices and the tables derived from them.

The ``refresh_`` jobs take one batch of updates and prices that include all earlier batches. The result is the same
whether or not the prices also include the current batch, so a refresh may run before or after the merge.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from brickbeta import schemas
from brickbeta.functions.months import month_start
from brickbeta.functions.numeric import finite
from brickbeta.operators.lookups import join_lookup
from brickbeta.operators.series import monthly_average, drop_unkeyed_quotes
from brickbeta.plans.correlation import correlate_table
from brickbeta.schemas import PRICE_COLUMNS, QUOTE_KEY, QUOTE_VALUE_COLUMNS
from brickbeta.storage.partitioned import (
    PartitionedTable,
    Partitioning,
    partition_by_hash,
    partition_by_year,
)
from brickbeta.storage.paths import HadoopPath
from brickbeta.storage.scratch import checkpoint
from brickbeta.storage.sinks import check_replaceable


def compacted_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the deduplicated price table: one row per ticker and timestamp, with its source row count."""
    return PartitionedTable(
        spark,
        path,
        f"{schemas.PRICES_SCHEMA}, n_copies bigint",
        QUOTE_KEY,
        partition_by_year("quoted_at"),
    )


def updatable_table(
    spark: SparkSession, path: str, partitioning: Partitioning | None = None
) -> PartitionedTable:
    """Return the price table that tracks the last update applied to each row.

    Deleted quotes are kept as tombstones so that an older update cannot restore them.
    """
    return PartitionedTable(
        spark,
        path,
        schemas.PRICE_UPDATES_SCHEMA,
        QUOTE_KEY,
        partitioning or partition_by_year("quoted_at"),
    )


def monthly_means_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of average closes per ticker and month."""
    schema = "ticker string, month date, avg_close double, n_prices bigint"
    return PartitionedTable(
        spark, path, schema, ("ticker", "month"), partition_by_year("month")
    )


def correlations_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of paired-month counts and housing correlations per ticker."""
    return PartitionedTable(
        spark,
        path,
        schemas.CORRELATIONS_SCHEMA,
        ("ticker",),
        partition_by_hash("ticker"),
    )


def quarantine_unkeyed_rows(df: DataFrame, quarantine_path: str) -> None:
    """Append rows with a null ticker or timestamp to the quarantine folder, skipping those already quarantined."""
    spark = df.sparkSession
    null_key_rows = df.filter(col("ticker").isNull() | col("quoted_at").isNull())
    check_replaceable(spark, quarantine_path)
    if HadoopPath(spark, quarantine_path).count_children("part-*"):
        null_key_rows = null_key_rows.exceptAll(
            spark.read.schema(df.schema).parquet(quarantine_path)
        )
        if null_key_rows.isEmpty():
            return
    null_key_rows.write.mode("append").parquet(quarantine_path)


def compact(prices: DataFrame, table: PartitionedTable, quarantine_path: str) -> None:
    """Deduplicate prices by ticker and timestamp and overwrite the table with the result.

    Keeps the entire row with the highest values, compared in column order. ``prices`` may be read from ``table``.
    """
    quarantine_unkeyed_rows(
        prices.select(*QUOTE_KEY, *QUOTE_VALUE_COLUMNS), quarantine_path
    )
    quotes = drop_unkeyed_quotes(prices).withColumns(
        {column: finite(col(column)) for column in PRICE_COLUMNS}
    )
    deduplicated = quotes.groupBy(*QUOTE_KEY).agg(
        F.max(struct(*QUOTE_VALUE_COLUMNS)).alias("best"), count("*").alias("n_copies")
    )
    table.create(deduplicated.select(*QUOTE_KEY, "best.*", "n_copies"))


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per quote, breaking ties by highest ``update_id``. Supports streaming DataFrames."""
    latest_update = F.max(
        struct("issued_at", "update_id", "is_delete", *QUOTE_VALUE_COLUMNS)
    )
    return (
        drop_unkeyed_quotes(updates)
        .groupBy(*QUOTE_KEY)
        .agg(latest_update.alias("winner"))
        .select(*QUOTE_KEY, "winner.*")
    )


def initialize_price_table(prices: DataFrame, table: PartitionedTable) -> None:
    """Create an updatable table from an initial price snapshot with no updates applied."""
    table.create(
        prices.withColumns(
            {"update_id": lit(None), "issued_at": lit(None), "is_delete": lit(False)}
        )
    )


def read_current_prices(table: PartitionedTable) -> DataFrame:
    """Read the non-deleted quotes of an updatable table, each with its last applied ``update_id``, if any."""
    return (
        table.read()
        .filter(~col("is_delete"))
        .select(*QUOTE_KEY, *QUOTE_VALUE_COLUMNS, "update_id")
    )


def merge_updates(
    updates: DataFrame, table: PartitionedTable, quarantine_path: str
) -> None:
    """Merge new quotes, corrections and deletions into an updatable table. Only the affected quotes are written.

    The later of the incoming and stored updates is kept, so the merge is idempotent and accepts out-of-order batches.
    """
    quarantine_unkeyed_rows(updates.distinct(), quarantine_path)
    incoming = checkpoint(get_latest_updates(updates))
    stored_updates = table.read(table.partitions_of(incoming)).filter(
        col("update_id").isNotNull()
    )
    table.merge(
        get_latest_updates(
            incoming.unionByName(
                stored_updates.join(incoming, list(QUOTE_KEY), "left_semi")
            )
        )
    )


def _get_updated_closes(
    prices: DataFrame, updates: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the affected keys (tickers or ticker-months) and all their closes with the updates applied."""

    def select_closes(quotes: DataFrame, *extra_cols: str) -> DataFrame:
        return quotes.select(
            *QUOTE_KEY,
            month_start("quoted_at").alias("month"),
            "close_price",
            *extra_cols,
        )

    latest_updates = checkpoint(select_closes(get_latest_updates(updates), "is_delete"))
    affected_keys = checkpoint(latest_updates.select(*key).distinct())
    existing = join_lookup(
        select_closes(drop_unkeyed_quotes(prices)), affected_keys, key, "left_semi"
    )
    unchanged = join_lookup(
        existing, latest_updates.select(*QUOTE_KEY), QUOTE_KEY, "left_anti"
    )
    return affected_keys, unchanged.unionByName(
        latest_updates.filter(~col("is_delete")).drop("is_delete")
    )


def refresh_monthly_means(
    prices: DataFrame, updates: DataFrame, table: PartitionedTable
) -> DataFrame:
    """Recompute the stored means for only the ticker-months affected by ``updates`` and return the changes."""
    key = list(table.key)
    affected_keys, closes = _get_updated_closes(prices, updates, key)
    recomputed = affected_keys.join(monthly_average(closes), key, "left").withColumn(
        "is_gone", col("n_prices").isNull()
    )
    existing = join_lookup(table.read(), affected_keys, key, "left_semi")
    existing = existing.select(
        *key, col("avg_close").alias("old_avg_close"), lit(True).alias("was_stored")
    )
    changes = checkpoint(
        recomputed.join(existing, key, "left").filter(
            col("was_stored") | ~col("is_gone")
        )
    )
    table.merge(changes, delete_flag="is_gone")
    change_kind = (
        when(col("is_gone"), "deleted")
        .when(col("was_stored"), "updated")
        .otherwise("inserted")
    )
    return changes.select(
        *key,
        change_kind.alias("change_kind"),
        "old_avg_close",
        col("avg_close").alias("new_avg_close"),
    )


def refresh_correlations(
    prices: DataFrame, updates: DataFrame, index: DataFrame, table: PartitionedTable
) -> DataFrame:
    """Recompute the stored correlations for only the tickers affected by ``updates`` and return the changes."""
    affected_tickers, closes = _get_updated_closes(prices, updates, table.key)
    return upsert_correlations(affected_tickers, correlate_table(closes, index), table)


def upsert_correlations(
    tickers: DataFrame, recomputed: DataFrame, table: PartitionedTable
) -> DataFrame:
    """Upsert correlations for ``tickers``, delete those that no longer have a result, and return old and new values."""
    existing = table.read().toDF("ticker", "old_n_months", "old_r")
    joined = tickers.join(recomputed, "ticker", "left").join(existing, "ticker", "left")
    joined = joined.withColumn("is_gone", col("n_months").isNull())
    changes = checkpoint(
        joined.filter(col("old_n_months").isNotNull() | ~col("is_gone"))
    )
    is_unchanged = col("n_months").eqNullSafe(col("old_n_months")) & col(
        "pearson_r"
    ).eqNullSafe(col("old_r"))
    table.merge(changes.filter(~is_unchanged), delete_flag="is_gone")
    return changes.select(
        *existing.columns,
        col("n_months").alias("new_n_months"),
        col("pearson_r").alias("new_r"),
    )
