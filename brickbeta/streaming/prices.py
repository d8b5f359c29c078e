"""Streaming jobs for price files, quotes and feed lines."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    desc,
    lit,
    raise_error,
    row_number,
    when,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from brickbeta import schemas
from brickbeta.functions.months import month_start
from brickbeta.functions.numeric import is_finite
from brickbeta.operators.relational import drop_incomplete
from brickbeta.operators.returns import with_returns
from brickbeta.operators.series import (
    clean_prices,
    get_month_end_prices,
    drop_unkeyed_quotes,
    with_lagged_columns,
)
from brickbeta.plans.correlation import correlate_feed_months, feed_months
from brickbeta.plans.price_store import upsert_correlations
from brickbeta.sources.deliveries import FolderDelivery
from brickbeta.sources.feed import parse_feed
from brickbeta.sources.file_names import has_escaped_names, source_file_name
from brickbeta.sources.price_files import parse_closes
from brickbeta.storage.partitioned import (
    PartitionedTable,
    partition_by_hash,
    partition_by_year,
)
from brickbeta.storage.scratch import checkpoint
from brickbeta.streaming.runtime import StreamJob, files_per_batch, session_defaults


def watch_price_folder(
    spark: SparkSession, folder: str, max_files_per_batch: int = 1000
) -> DataFrame:
    """Stream lines from price files as they land in a folder. Files must be moved in atomically and are read once."""
    # By default, Spark ignores files modified over a week before the newest one, which would skip backfills.
    reader = spark.readStream.options(
        maxFilesPerTrigger=max_files_per_batch, maxFileAge="36500d"
    )
    # If one file name contains a glob character, Spark's file source reads every other file in the batch twice.
    encoded_name = col("_metadata.file_name")
    is_glob = encoded_name.contains("*") | (
        encoded_name.contains("%") & encoded_name.rlike("%(3F|5B|5C|5D|7B|7D)")
    )
    error = raise_error(
        concat(
            lit("A streamed file must not have any of *?[]{}\\ in its name: "),
            encoded_name,
        )
    )
    file_name = when(is_glob, error).otherwise(
        source_file_name(has_escaped_names(spark, folder))
    )
    return reader.text(folder, lineSep="\n").select(
        file_name.alias("file_name"), col("value").alias("line_text")
    )


class PriceFileIngest(StreamJob):
    """Appends valid closing prices from incoming price files to a table."""

    def start(self, lines: DataFrame) -> StreamingQuery:
        return self.append(parse_closes(lines).drop("file_name"), "closes")

    def result(self) -> DataFrame:
        return self.read_appended(
            "closes", "ticker string, trade_date date, close_price double"
        )

    def backfill(self, folder: str) -> None:
        """Ingest a folder's existing files in a few large batches."""
        batch_size = files_per_batch(
            FolderDelivery(self.spark, folder).listing().count()
        )
        # Cap listing parallelism, or Spark launches one task per file in the batch just to fetch its metadata.
        n_cores = self.spark.sparkContext.defaultParallelism
        with session_defaults(
            self.spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": n_cores},
        ):
            replace(self, interval=None).start(
                watch_price_folder(self.spark, folder, batch_size)
            ).awaitTermination()

    def yearly_summary(self) -> DataFrame:
        """Return the row count, date range and average close per ticker and year."""
        by_ticker_year = self.result().groupBy(
            "ticker", year("trade_date").alias("calendar_year")
        )
        return by_ticker_year.agg(
            count("*").alias("n_rows"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            avg("close_price").alias("avg_close"),
        )


class MonthlyMeans(StreamJob):
    """Maintains each ticker's monthly average close. Late-arriving quotes always update their month."""

    @property
    def table(self) -> PartitionedTable:
        schema = "ticker string, month date, n_prices bigint, avg_close double, last_quoted_at timestamp_ntz"
        return self.keyed_table(
            "monthly_means", schema, ("ticker", "month"), partition_by_year("month")
        )

    def start(self, quotes: DataFrame) -> StreamingQuery:
        valid_quotes = drop_unkeyed_quotes(quotes).filter(is_finite(col("close_price")))
        monthly_means = valid_quotes.groupBy(
            "ticker", month_start("quoted_at").alias("month")
        ).agg(
            count("*").alias("n_prices"),
            avg("close_price").alias("avg_close"),
            F.max("quoted_at").alias("last_quoted_at"),
        )
        return self.upsert(monthly_means, self.table)

    def result(self) -> DataFrame:
        return self.table.read()


def _get_latest_two_month_ends(quotes: DataFrame) -> DataFrame:
    recency_rank = row_number().over(
        Window.partitionBy("ticker").orderBy(desc("month"))
    )
    return (
        get_month_end_prices(quotes)
        .withColumn("recency", recency_rank)
        .filter(col("recency") <= 2)
    )


class LatestReturns(StreamJob):
    """Maintains each ticker's latest price and its return since the previous month-end.

    Each row stores the last quote from each of the two latest months, which is all that a later batch can supersede.
    The table therefore doubles as the job's state, and merging a batch is idempotent.
    """

    @property
    def table(self) -> PartitionedTable:
        schema = (
            "ticker string, last_quoted_at timestamp_ntz, price double, prev_month date, prev_price double, "
            "monthly_return_pct double, prev_last_quoted_at timestamp_ntz"
        )
        return self.keyed_table(
            "latest_returns", schema, ("ticker",), partition_by_hash("ticker")
        )

    def start(self, quotes: DataFrame) -> StreamingQuery:
        return self.for_each_batch(
            clean_prices(quotes), self._fold_in, reduce=_get_latest_two_month_ends
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("prev_last_quoted_at")

    def _fold_in(self, month_ends: DataFrame, _: int) -> None:
        existing = self.table.read().join(month_ends, "ticker", "left_semi")
        prices = (
            month_ends.select(
                "ticker", col("last_quoted_at").alias("quoted_at"), "price"
            )
            .union(existing.select("ticker", "last_quoted_at", "price"))
            .union(
                drop_incomplete(existing, ["prev_price"]).select(
                    "ticker", "prev_last_quoted_at", "prev_price"
                )
            )
        )
        returns = with_lagged_columns(
            with_returns(_get_latest_two_month_ends(prices.repartition("ticker"))),
            ["last_quoted_at"],
        )
        self.table.merge(checkpoint(returns.filter(col("recency") == 1)))


class FeedCorrelations(StreamJob):
    """Maintains each ticker's housing correlation from a mixed feed of prices and index values.

    A price-only batch recomputes just the tickers it contains. A new or restated index value recomputes all tickers.
    """

    @property
    def months(self) -> PartitionedTable:
        schema = "ticker string, month date, avg_close double, index_value double"
        return self.keyed_table(
            "feed_months", schema, ("ticker", "month"), partition_by_hash("ticker")
        )

    @property
    def table(self) -> PartitionedTable:
        return self.keyed_table(
            "correlations",
            schemas.CORRELATIONS_SCHEMA,
            ("ticker",),
            partition_by_hash("ticker"),
        )

    def start(self, lines: DataFrame) -> StreamingQuery:
        return self.for_each_batch(feed_months(parse_feed(lines)), self._revise)

    def result(self) -> DataFrame:
        return self.table.read()

    def _revise(self, changes: DataFrame, _: int) -> None:
        self.months.merge(changes)
        months = self.months.read()
        is_index = col("ticker").isNull()
        if changes.filter(is_index).isEmpty():
            months = months.join(changes, "ticker", "left_semi").unionByName(
                months.filter(is_index)
            )
        affected_tickers = months.filter(~is_index).select("ticker").distinct()
        upsert_correlations(affected_tickers, correlate_feed_months(months), self.table)
