"""Build a price master with one consensus close per asset and day, chosen by plurality vote across sources."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    row_number,
    to_date,
    to_timestamp_ntz,
)

from brickbeta.functions.aggregates import latest
from brickbeta.operators.relational import union_by_name
from brickbeta.operators.series import clean_prices
from brickbeta.plans.ingest import consolidate_prices
from brickbeta.sources.combined import parse_exports
from brickbeta.sources.deliveries import Delivery
from brickbeta.sources.feed import split_mixed_feed
from brickbeta.storage.catalog import Database, materialize
from brickbeta.storage.scratch import checkpoint

MASTER_TABLE = "daily_price_master"
DISPUTES_TABLE = "disputed_closes"

_DAILY_KEY = ["ticker", "trade_date"]


def get_closes_by_source(
    prices: DataFrame, price_files: Delivery, exports: Delivery, feed_lines: DataFrame
) -> dict[str, DataFrame]:
    """Return the valid closes from the price table and the three raw deliveries, highest-priority source first."""
    file_prices = consolidate_prices(
        price_files, rule="stem", columns=["trade_date", "close_price"]
    )
    return {
        "table": clean_prices(prices, "close_price"),
        "files": clean_prices(file_prices, "close_price", "trade_date"),
        "exports": clean_prices(parse_exports(exports), "close_price"),
        "feed": clean_prices(split_mixed_feed(feed_lines)[0], "amount", "record_date"),
    }


def _count_daily_votes(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return each source's latest close per ticker and day, with counts of reporting and agreeing sources."""
    quotes = union_by_name(
        closes.withColumns(
            {
                "source": lit(name),
                "rank": lit(rank),
                "quoted_at": to_timestamp_ntz("quoted_at"),
            }
        )
        for rank, (name, closes) in enumerate(sources.items())
    )
    by_day = quotes.groupBy(
        "ticker", to_date("quoted_at").alias("trade_date"), "source", "rank"
    )
    votes = by_day.agg(latest("quoted_at", "price")["price"].alias("close_price"))
    windows = {
        "n_sources": Window.partitionBy(*_DAILY_KEY),
        "n_agreeing": Window.partitionBy(*_DAILY_KEY, "close_price"),
    }
    return votes.withColumns(
        {name: count("*").over(window).cast("int") for name, window in windows.items()}
    )


def build_price_master(
    sources: Mapping[str, DataFrame], database: Database
) -> DataFrame:
    """Store and return the close with the most votes per ticker and day. Ties go to the source listed first.

    When sources disagree, all closes for that ticker and day are written to the disputes table for review.
    """
    votes = checkpoint(_count_daily_votes(sources))
    disputed = votes.filter(col("n_agreeing") < col("n_sources"))
    materialize(
        disputed.select(*_DAILY_KEY, "source", "close_price"), database, DISPUTES_TABLE
    )
    row_no = row_number().over(
        Window.partitionBy(*_DAILY_KEY).orderBy(desc("n_agreeing"), "rank")
    )
    consensus = votes.withColumn("place", row_no).filter(col("place") == 1)
    master = consensus.select(
        *_DAILY_KEY, "close_price", "source", "n_sources", "n_agreeing"
    )
    return materialize(master, database, MASTER_TABLE)
