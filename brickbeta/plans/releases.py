"""Revision history and point-in-time lookups for house-price values, which are published late and revised often."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    max_by,
    row_number,
    sequence,
)

from brickbeta import schemas
from brickbeta.functions.months import month_number
from brickbeta.functions.numeric import is_finite
from brickbeta.operators.lookups import attach_scalars, join_lookup
from brickbeta.operators.series import drop_unkeyed_quotes
from brickbeta.storage.partitioned import PartitionedTable, partition_by_year
from brickbeta.storage.scratch import checkpoint

NATIONAL_SERIES = "NATIONAL"

_HISTORY_SCHEMA = (
    "series_name string, record_date date, version_no bigint, index_value double, revision double, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
)
_VERSION_KEY = ("series_name", "record_date", "version_no")


def filter_valid_releases(
    releases: DataFrame, series_name: str | None = None
) -> DataFrame:
    """Return the releases with a finite index value, optionally filtered to one series."""
    valid_releases = releases.filter(is_finite(col("index_value")))
    return (
        valid_releases
        if series_name is None
        else valid_releases.filter(col("series_name") == series_name)
    )


def _deduplicate_releases(releases: DataFrame) -> DataFrame:
    """Keep the value with the highest ``release_id`` for each series, record date and release time."""
    grouped = releases.groupBy("series_name", "record_date", "released_at")
    return grouped.agg(max_by("index_value", "release_id").alias("index_value"))


def build_revision_history(releases: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of value changes per series and date, with half-open validity intervals."""
    release_window = Window.partitionBy("series_name", "record_date").orderBy(
        "released_at"
    )
    with_previous = _deduplicate_releases(filter_valid_releases(releases)).withColumn(
        "previous", lag("index_value").over(release_window)
    )
    versions = with_previous.filter(~col("index_value").eqNullSafe(col("previous")))
    valid_to = lead("released_at").over(release_window)
    return versions.select(
        "series_name",
        "record_date",
        row_number().over(release_window).cast("bigint").alias("version_no"),
        "index_value",
        (col("index_value") - col("previous")).alias("revision"),
        col("released_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def merge_releases(releases: DataFrame, path: str) -> DataFrame:
    """Merge a batch of releases into the history stored under ``path`` and return the full history.

    The releases are stored alongside the history. A release that repeats the previous value creates no version, but
    can become one if a late-arriving release falls between the two.
    """
    spark = releases.sparkSession
    partitioning = partition_by_year("record_date")
    releases_table = PartitionedTable(
        spark, f"{path}/releases", schemas.RELEASES_SCHEMA, ["release_id"], partitioning
    )
    history_table = PartitionedTable(
        spark, f"{path}/history", _HISTORY_SCHEMA, _VERSION_KEY, partitioning
    )
    batch = checkpoint(filter_valid_releases(releases).distinct())
    releases_table.merge(batch)
    affected_partitions = releases_table.partitions_of(batch)
    existing = history_table.read(affected_partitions)
    rebuilt = checkpoint(
        build_revision_history(releases_table.read(affected_partitions))
    )
    deletes = existing.join(rebuilt, list(_VERSION_KEY), "left_anti").withColumn(
        "is_gone", lit(True)
    )
    history_table.merge(
        rebuilt.subtract(existing)
        .withColumn("is_gone", lit(False))
        .unionByName(deletes),
        delete_flag="is_gone",
    )
    return history_table.read()


def get_point_in_time_values(
    releases: DataFrame, series_name: str = NATIONAL_SERIES
) -> DataFrame:
    """Return each release that was once the latest available value, valid over ``[released_at, known_until)``.

    A release is superseded when it is revised or a later record date is first published. Revisions of older record
    dates are excluded.
    """
    deduplicated = _deduplicate_releases(filter_valid_releases(releases, series_name))
    # This unpartitioned window and the broadcast below hold only one row per calendar date.
    later_dates_window = Window.orderBy(desc("record_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    dates = deduplicated.groupBy("record_date").agg(
        F.min("released_at").alias("first_released_at")
    )
    dates = dates.select(
        "record_date",
        F.min("first_released_at").over(later_dates_window).alias("superseded_at"),
    )
    revised_at = lead("released_at").over(
        Window.partitionBy("record_date").orderBy("released_at")
    )
    intervals = deduplicated.join(broadcast(dates), "record_date").select(
        "record_date",
        "released_at",
        "index_value",
        least(revised_at, "superseded_at").alias("known_until"),
    )
    return intervals.filter(
        col("known_until").isNull() | (col("released_at") < col("known_until"))
    )


def join_index_as_of(
    prices: DataFrame, releases: DataFrame, series_name: str = NATIONAL_SERIES
) -> DataFrame:
    """Join each close to the latest index value published as of its timestamp.

    Validity intervals are exploded into calendar months, which turns the as-of join into an equi-join with few
    candidates per quote. As long as the intervals are small enough to broadcast, the quotes are not shuffled.
    """
    last_month = filter_valid_releases(releases, series_name).agg(
        F.max(month_number("released_at")).alias("last_month_no")
    )
    intervals = attach_scalars(
        get_point_in_time_values(releases, series_name), last_month
    )
    months = sequence(
        month_number("released_at"),
        coalesce(month_number("known_until"), "last_month_no"),
    )
    intervals = intervals.withColumn("month_no", explode(months)).drop("last_month_no")

    quotes = (
        drop_unkeyed_quotes(prices)
        .filter(is_finite(col("close_price")))
        .select("ticker", "quoted_at", "close_price")
    )
    # Cap the join key at the last release month so that later quotes match the open-ended interval.
    month_no = least(month_number("quoted_at"), "last_month_no")
    quoted_at = col("quoted_at")
    known_until = col("known_until")
    in_interval = (col("released_at") <= quoted_at) & (
        known_until.isNull() | (quoted_at < known_until)
    )
    quotes_with_month = attach_scalars(quotes, last_month).withColumn(
        "month_no", month_no
    )
    joined = join_lookup(
        quotes_with_month, intervals, ["month_no"], "left", in_interval
    )
    return joined.select(*quotes.columns, "record_date", "released_at", "index_value")
