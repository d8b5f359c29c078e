"""Queries that replay stored data through a streaming job in micro-batches and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from brickbeta.operators.series import format_month_columns
from brickbeta.sources.archive import unpack_archive
from brickbeta.sources.tables import Tables
from brickbeta.storage.scratch import create_scratch_folder
from brickbeta.streaming import prices, updates
from brickbeta.streaming.runtime import replay


def stream_ingest_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each price file exactly once from a landing directory, and summarise the output table by year."""
    job = prices.PriceFileIngest(spark, create_scratch_folder(spark, "stream"))
    job.backfill(unpack_archive(Tables(spark, data_dir).price_file_lines))
    return job.yearly_summary()


def stream_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each asset's monthly average close from a quote stream, including late-arriving quotes."""
    job = prices.MonthlyMeans(spark, create_scratch_folder(spark, "stream"))
    job.start(replay(Tables(spark, data_dir).prices)).awaitTermination()
    return format_month_columns(job.result())


def stream_feed_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each asset's housing correlation from a mixed stream of price and index records."""
    job = prices.FeedCorrelations(spark, create_scratch_folder(spark, "stream"))
    job.start(replay(Tables(spark, data_dir).feed_lines)).awaitTermination()
    return job.result()


def stream_latest_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each asset's latest price and its return since the previous month-end."""
    job = prices.LatestReturns(spark, create_scratch_folder(spark, "stream"))
    job.start(replay(Tables(spark, data_dir).prices)).awaitTermination()
    return format_month_columns(job.result(), "prev_month")


def stream_current_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply out-of-order upserts and deletes to a table that holds each quote's current version."""
    job = updates.CurrentQuotes(spark, create_scratch_folder(spark, "stream"))
    job.start(replay(Tables(spark, data_dir).updates)).awaitTermination()
    return job.result()


def stream_update_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of distinct messages and late updates in the update feed."""
    job = updates.UpdateLateness(spark, create_scratch_folder(spark, "stream"))
    job.start(replay(Tables(spark, data_dir).updates)).awaitTermination()
    return job.result()


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming quotes whose return since the last stored month-end is outside the historical outlier fences."""
    tables = Tables(spark, data_dir)
    job = updates.OutlierAlerts(spark, create_scratch_folder(spark, "stream"))
    job.start(replay(tables.updates), tables.prices).awaitTermination()
    return job.result()


def stream_release_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each national housing index release to quotes in the next three days using a stream-stream join."""
    tables = Tables(spark, data_dir)
    job = updates.ReleaseReactions(spark, create_scratch_folder(spark, "stream"))
    job.start(replay(tables.releases), replay(tables.updates)).awaitTermination()
    return job.result()
