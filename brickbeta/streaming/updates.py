"""Streaming jobs for quote updates, which may be duplicated or arrive out of order."""

import datetime
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lead,
    lit,
    pmod,
    sequence,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from brickbeta.defaults import IQR_MULTIPLIER
from brickbeta.functions.months import month_start, seconds_between
from brickbeta.functions.numeric import is_finite, is_positive, relative_change
from brickbeta.operators.lookups import attach_scalars, broadcast_if_small, join_lookup
from brickbeta.operators.outliers import compute_quartiles, with_fences
from brickbeta.operators.relational import drop_incomplete
from brickbeta.operators.returns import RETURN_COLUMN, month_ends, with_returns
from brickbeta.operators.series import drop_unkeyed_quotes
from brickbeta.plans.price_store import get_latest_updates
from brickbeta.plans.releases import NATIONAL_SERIES, filter_valid_releases
from brickbeta.schemas import QUOTE_KEY, QUOTE_VALUE_FIELDS
from brickbeta.storage.partitioned import PartitionedTable, partition_by_year
from brickbeta.storage.paths import HadoopPath
from brickbeta.storage.sinks import write_parquet
from brickbeta.streaming.runtime import StreamJob

LATE_AFTER = datetime.timedelta(days=1)
REACTION_WINDOW = datetime.timedelta(hours=72)


def _deduplicate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        encoded_ids = batch["update_id"].dictionary_encode("encode").indices
        yield batch.take(np.unique(encoded_ids, return_index=True)[1])


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``update_id``.

    Spark shuffles all duplicates of a message to the same state partition, so deduplicate map-side first to limit skew.
    """
    return updates.mapInArrow(_deduplicate_batches, updates.schema).dropDuplicates(
        ["update_id"]
    )


class CurrentQuotes(StreamJob):
    """Maintains the latest version of each quote. Tombstones stay in state, so older updates cannot undo a delete."""

    @property
    def table(self) -> PartitionedTable:
        schema = f"ticker string, quoted_at timestamp_ntz, update_id bigint, {QUOTE_VALUE_FIELDS}"
        return self.keyed_table(
            "current_quotes", schema, QUOTE_KEY, partition_by_year("quoted_at")
        )

    def start(self, updates: DataFrame) -> StreamingQuery:
        return self.upsert(
            get_latest_updates(updates), self.table, delete_flag="is_delete"
        )

    def result(self) -> DataFrame:
        return self.table.read()


class UpdateLateness(StreamJob):
    """Counts distinct updates per issue date, and how many were issued late or early relative to their quote time."""

    @property
    def table(self) -> PartitionedTable:
        schema = (
            "issue_date date, n_updates bigint, n_deletes bigint, n_late bigint, n_early bigint, "
            "max_delay_seconds bigint"
        )
        return self.keyed_table(
            "lateness", schema, ("issue_date",), partition_by_year("issue_date")
        )

    def start(
        self, updates: DataFrame, late_after: datetime.timedelta = LATE_AFTER
    ) -> StreamingQuery:
        delay = col("delay")
        update_delays = updates.select(
            "update_id",
            "is_delete",
            to_date("issued_at").alias("issue_date"),
            seconds_between("quoted_at", "issued_at").alias("delay"),
        )
        daily_stats = (
            deduplicate_updates(update_delays)
            .groupBy("issue_date")
            .agg(
                count("*").alias("n_updates"),
                count_if("is_delete").alias("n_deletes"),
                count_if(delay > int(late_after.total_seconds())).alias("n_late"),
                count_if(delay < 0).alias("n_early"),
                F.max(floor(delay).cast("bigint")).alias("max_delay_seconds"),
            )
        )
        return self.upsert(daily_stats, self.table)

    def result(self) -> DataFrame:
        return self.table.read()


class OutlierAlerts(StreamJob):
    """Appends an alert when an update's return since the last stored month-end is outside the historical IQR fences.

    The month-end prices and fences are persisted on the first run, so a resumed job uses the same baseline.
    """

    def start(
        self, updates: DataFrame, history: DataFrame, k: float = IQR_MULTIPLIER
    ) -> StreamingQuery:
        if not HadoopPath(self.spark, self.path("fences")).is_complete():
            self._save_baseline(history, k)
        valid_quotes = drop_unkeyed_quotes(updates).filter(
            ~col("is_delete") & is_positive(col("adj_close"))
        )
        deduplicated = deduplicate_updates(
            valid_quotes.select("update_id", *QUOTE_KEY, "adj_close")
        )
        return self.for_each_batch(deduplicated, self._alert)

    def result(self) -> DataFrame:
        schema = "update_id bigint, ticker string, quoted_at timestamp_ntz, base_price double, return_pct double"
        return self.read_appended("alerts", schema).drop("batch_no")

    def _save_baseline(self, history: DataFrame, k: float) -> None:
        next_month = lead("month").over(Window.partitionBy("ticker").orderBy("month"))
        prices = with_returns(month_ends(history)).withColumn("next_month", next_month)
        prices = prices.selectExpr(
            "ticker",
            "month AS base_month",
            "next_month",
            "price AS base_price",
            RETURN_COLUMN,
        )
        returns = drop_incomplete(
            write_parquet(prices, self.path("month_ends")), [RETURN_COLUMN]
        )
        write_parquet(
            with_fences(compute_quartiles(returns, RETURN_COLUMN, relative_error=0), k),
            self.path("fences"),
        )

    def _alert(self, quotes: DataFrame, batch_id: int) -> None:
        # Run the as-of join on the batch's distinct (ticker, month) keys to avoid skew from high-volume tickers.
        quotes = quotes.withColumn("month", month_start("quoted_at"))
        join_keys = broadcast_if_small(quotes.select("ticker", "month").distinct())
        is_base_month = (col("base_month") < col("month")) & (
            col("month") <= coalesce("next_month", "month")
        )
        base_prices = (
            self.spark.read.parquet(self.path("month_ends"))
            .join(join_keys, "ticker")
            .filter(is_base_month)
        )
        returns = join_lookup(
            quotes,
            base_prices.select("ticker", "month", "base_price"),
            ["ticker", "month"],
        )
        returns = returns.withColumn(
            "return_pct", relative_change(col("adj_close"), col("base_price"), 100)
        )
        returns_with_fences = attach_scalars(
            returns, self.spark.read.parquet(self.path("fences"))
        )
        alerts = returns_with_fences.filter(
            ~col("return_pct").between(col("lower_fence"), col("upper_fence"))
        )
        # A retried batch overwrites its own partition, which keeps the write idempotent.
        folder = f"{self.path('alerts')}/batch_no={batch_id}"
        write_parquet(
            alerts.select("update_id", *QUOTE_KEY, "base_price", "return_pct"), folder
        )


class ReleaseReactions(StreamJob):
    """Joins each index release to quotes in the window after it and appends the matches, regardless of arrival order.

    Progress reports show ``numRowsTotal`` as zero unless the session enables ``trackTotalNumberOfRows``.
    """

    state_settings = {
        # Each quote requires three state store writes, and tracking the row count would add a read to each.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        # The job has several state stores per partition, and each would preallocate 4 MB of disk regardless of size.
        "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    }

    def start(
        self,
        releases: DataFrame,
        updates: DataFrame,
        series: str = NATIONAL_SERIES,
        window: datetime.timedelta = REACTION_WINDOW,
        n_salts: int = 32,
    ) -> StreamingQuery:
        """Join the streams on calendar day. Live quotes all share one day, so the join key is salted to avoid skew."""
        released_at = col("released_at")
        quoted_at = col("quoted_at")
        exploded_releases = (
            filter_valid_releases(releases, series)
            .select("released_at")
            .dropDuplicates()
            .withColumn(
                "day",
                explode(
                    sequence(to_date(released_at), to_date(released_at + lit(window)))
                ),
            )
            .withColumn("salt", explode(sequence(lit(0), lit(n_salts - 1))))
        )
        valid_quotes = drop_unkeyed_quotes(updates).filter(
            ~col("is_delete") & is_finite(col("close_price"))
        )
        quotes = deduplicate_updates(
            valid_quotes.select("update_id", *QUOTE_KEY, "close_price")
        )
        salted = quotes.withColumns(
            {"day": to_date(quoted_at), "salt": pmod(F.hash("update_id"), lit(n_salts))}
        )
        in_window = (quoted_at >= released_at) & (quoted_at < released_at + lit(window))
        seconds_after = (
            floor(seconds_between("released_at", "quoted_at"))
            .cast("bigint")
            .alias("seconds_after")
        )
        matches = exploded_releases.join(salted, ["day", "salt"]).filter(in_window)
        return self.append(
            matches.select("released_at", *quotes.columns, seconds_after), "reactions"
        )

    def result(self) -> DataFrame:
        schema = (
            "released_at timestamp_ntz, update_id bigint, ticker string, quoted_at timestamp_ntz, close_price double, "
            "seconds_after bigint"
        )
        return self.read_appended("reactions", schema)
