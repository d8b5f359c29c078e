"""Tests that streaming jobs match batch results regardless of arrival order or interruptions."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from brickbeta import schemas
from brickbeta.operators.series import format_month_columns
from brickbeta.queries import streams_sql
from brickbeta.sources.tables import Tables
from brickbeta.storage.partitioned import PartitionedTable, partition_by_month
from brickbeta.streaming import prices, updates
from brickbeta.streaming.runtime import replay
from tests.awkward_tables import MONTHS, random_walk
from tests.support import (
    HEADER,
    NAN,
    assert_rows_equal,
    day,
    frame,
    parse_timestamp,
    make_quote,
    run_sql,
    settings,
    stop_at_call,
    update,
    write_files,
)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


class LandingZone:
    """A landing directory that receives one Parquet file at a time, and the stream that reads it."""

    def __init__(self, rows, folder):
        self.folder = str(folder)
        self.thirds = rows.randomSplit([1.0] * 3, seed=0)
        folder.mkdir()
        self.stream = rows.sparkSession.readStream.schema(rows.schema).parquet(
            self.folder
        )

    def deliver(self, rows):
        rows.coalesce(1).write.mode("append").parquet(self.folder)


JOBS = {
    prices.MonthlyMeans: ("prices", streams_sql.STREAM_MONTHLY_MEANS),
    prices.LatestReturns: ("prices", streams_sql.STREAM_LATEST_RETURNS),
    prices.FeedCorrelations: ("feed_lines", streams_sql.STREAM_FEED_CORRELATIONS),
    updates.CurrentQuotes: ("updates", streams_sql.STREAM_CURRENT_QUOTES),
    updates.UpdateLateness: ("updates", streams_sql.STREAM_UPDATE_LATENESS),
    updates.OutlierAlerts: ("updates", streams_sql.STREAM_OUTLIER_ALERTS),
}


@pytest.mark.parametrize("kind", JOBS)
def test_retrying_uncommitted_batch_does_not_duplicate_rows(
    spark, awkward_tables, tmp_path, kind
):
    tables, (source, reference_sql) = Tables(spark, awkward_tables), JOBS[kind]
    landing = LandingZone(getattr(tables, source), tmp_path / "landing")
    job = kind(spark, str(tmp_path / "job"))
    static_inputs = [tables.prices] if kind is updates.OutlierAlerts else []
    patch_target = (
        (updates, "write_parquet") if static_inputs else (PartitionedTable, "merge")
    )

    landing.deliver(landing.thirds[0])
    job.start(landing.stream, *static_inputs).awaitTermination()
    landing.deliver(landing.thirds[1])
    with stop_at_call(*patch_target, afterwards=True), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        job.start(landing.stream, *static_inputs).awaitTermination()
    landing.deliver(tables.updates if source == "updates" else landing.thirds[2])
    job.start(landing.stream, *static_inputs).awaitTermination()

    result = job.result()
    for column in {"month", "prev_month"}.intersection(result.columns):
        result = format_month_columns(result, column)
    assert_rows_equal(result, run_sql(awkward_tables, reference_sql))


def test_deleted_quote_is_restored_only_by_newer_update(spark, tmp_path):
    landing = LandingZone(
        frame(spark, [], schemas.PRICE_UPDATES_SCHEMA), tmp_path / "landing"
    )
    job = updates.CurrentQuotes(
        spark, str(tmp_path / "job"), partitioning=partition_by_month("quoted_at")
    )
    for update_id, is_delete, expected in [
        (2, False, [(2,)]),
        (3, True, []),
        (1, False, []),
        (4, False, [(4,)]),
    ]:
        price_update = update(
            update_id, f"2015-01-0{update_id}", "A", "2014-12-31", 1, is_delete
        )
        landing.deliver(frame(spark, [price_update], schemas.PRICE_UPDATES_SCHEMA))
        job.start(landing.stream).awaitTermination()
        assert_rows_equal(job.result().select("update_id"), expected)
    assert list((tmp_path / "job" / "current_quotes").glob("*/calendar_month=201412"))


def test_processing_time_trigger_keeps_running_without_leaking_scratch_dirs(
    spark, tmp_path
):
    landing = LandingZone(frame(spark, [], schemas.PRICES_SCHEMA), tmp_path / "landing")
    scratch_root = Path(spark.conf.get("spark.checkpoint.dir"))
    original_dirs = set(scratch_root.glob("brickbeta-checkpoint-*"))
    job = prices.MonthlyMeans(spark, str(tmp_path / "job"), interval="100 milliseconds")
    query = job.start(landing.stream)
    try:
        for price, expected_mean in [(1, 1.0), (3, 2.0)]:
            landing.deliver(
                frame(
                    spark, [make_quote("A", "2000-01-03", price)], schemas.PRICES_SCHEMA
                )
            )
            query.processAllAvailable()
            assert_rows_equal(job.result().select("avg_close"), [(expected_mean,)])
    finally:
        query.stop()
    assert set(scratch_root.glob("brickbeta-checkpoint-*")) == original_dirs


def test_late_prices_and_restated_index_values_update_correlations(spark, tmp_path):
    landing = LandingZone(
        frame(spark, [], schemas.FEED_LINES_SCHEMA), tmp_path / "landing"
    )
    job = prices.FeedCorrelations(spark, str(tmp_path / "job"))
    levels = list(zip(MONTHS[:14], random_walk("index")))

    def process_lines(first_id, lines):
        landing.deliver(
            frame(spark, list(enumerate(lines, first_id)), schemas.FEED_LINES_SCHEMA)
        )
        job.start(landing.stream).awaitTermination()
        return job.result()

    def make_price_lines(ticker):
        return [f"{ticker},{month},,,,{level}," for month, level in levels]

    expected = [("A", 13, 1.0), ("B", 13, 1.0)]
    assert_rows_equal(
        process_lines(
            100, [f"{month},{level}" for month, level in levels] + make_price_lines("A")
        ),
        expected[:1],
    )
    assert_rows_equal(process_lines(200, make_price_lines("B")), expected)
    assert_rows_equal(process_lines(0, [f"{month},1" for month, _ in levels]), expected)
    assert_rows_equal(process_lines(300, [f"{month},1" for month, _ in levels]), [])


@pytest.mark.parametrize("first", [0, 1])
def test_release_reactions_join_is_independent_of_arrival_order(
    spark, awkward_tables, tmp_path, first
):
    tables = Tables(spark, awkward_tables)
    join_inputs = [tables.releases, tables.updates]
    landings = [
        LandingZone(df, tmp_path / f"landing{n}") for n, df in enumerate(join_inputs)
    ]
    job = updates.ReleaseReactions(spark, str(tmp_path / "job"))
    for arriving_sides in ([first], [0, 1], [1 - first]):
        for side in arriving_sides:
            landings[side].deliver(join_inputs[side])
        job.start(*(landing.stream for landing in landings)).awaitTermination()
    assert_rows_equal(
        job.result().select("update_id", "seconds_after"),
        [(11, 0), (12, 72 * 3600 - 1)],
    )


@pytest.fixture
def react(spark, tmp_path):
    """Return a function that feeds national releases and price updates to a single ReleaseReactions job.

    Each call returns the cumulative join matches and the latest state operator metrics.
    """
    input_schemas = [schemas.RELEASES_SCHEMA, schemas.PRICE_UPDATES_SCHEMA]
    landings = [
        LandingZone(frame(spark, [], schema), tmp_path / f"landing{n}")
        for n, schema in enumerate(input_schemas)
    ]
    job = updates.ReleaseReactions(spark, str(tmp_path / "job"))

    def process_batch(release_events, price_updates):
        releases = [
            (n, "NATIONAL", day("2014-11-01"), parse_timestamp(time), value)
            for n, time, value in release_events
        ]
        for landing, rows, schema in zip(
            landings, [releases, price_updates], input_schemas
        ):
            landing.deliver(frame(spark, rows, schema))
        query = job.start(*(landing.stream for landing in landings))
        query.awaitTermination()
        return (
            job.result().select("update_id", "seconds_after"),
            query.lastProgress.stateOperators,
        )

    return process_batch


def test_release_reactions_disable_state_row_count_tracking(spark, react):
    original_conf = spark.conf.getAll
    _, operators = react(
        [], [update(n, "2015-01-05", "A", "2015-01-05", 1) for n in range(100)]
    )
    dedupe_operators = [
        operator for operator in operators if operator.operatorName == "dedupe"
    ]
    assert (
        sum(operator.customMetrics["rocksdbGetCount"] for operator in dedupe_operators)
        == 100
    )
    assert not any(operator.numRowsTotal for operator in operators)
    assert spark.conf.getAll == original_conf


def test_release_reactions_resume_from_state_with_row_counts_and_drop_nulls_and_duplicates(
    spark, react
):
    def make_update(update_id, quoted_at, ticker="A", price=1, is_delete=False):
        return update(update_id, "2015-02-01", ticker, quoted_at, price, is_delete)

    first_batch = [
        make_update(1, "2015-01-05 00:01"),
        make_update(1, "2015-01-05 00:01"),
        make_update(2, "2015-01-20"),
    ]
    with settings(
        spark, {"spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"}
    ):
        matches, operators = react([], first_batch)
    assert_rows_equal(matches, [])
    assert sum(operator.numRowsTotal for operator in operators) > 0

    release_events = [
        (1, "2015-01-05", 1.0),
        (2, "2015-01-05", 2.0),
        (3, "2015-01-04", NAN),
        (4, None, 1.0),
    ]
    ineligible = [
        make_update(3, None),
        make_update(4, "2015-01-05", ticker=None),
        make_update(5, "2015-01-05", price=NAN),
    ]
    ineligible += [
        make_update(6, "2015-01-05", is_delete=True),
        make_update(7, "2015-01-05", is_delete=None),
    ]
    duplicates = [
        first_batch[0],
        make_update(2, "2015-01-05"),
        make_update(None, "2015-01-05"),
        make_update(None, "2015-01-05"),
    ]
    assert_rows_equal(
        react(release_events, ineligible + duplicates)[0], [(1, 60), (None, 0)]
    )
    assert_rows_equal(react([], [])[0], [(1, 60), (None, 0)])


def test_each_price_file_is_ingested_once(spark, tmp_path):
    job = prices.PriceFileIngest(spark, str(tmp_path / "job"))
    for file_name in ("^A+.csv", "B B.csv"):
        folder = write_files(
            tmp_path / "landing",
            {file_name: [HEADER, "2000-01-03,1,2", "2000-01-03,1,2"]},
        )
        job.start(prices.watch_price_folder(spark, folder)).awaitTermination()
    expected = [(ticker, day("2000-01-03"), 2.0) for ticker in ("^A+", "B B")] * 2
    assert_rows_equal(job.result(), expected)

    write_files(
        tmp_path / "landing",
        {"C[1].csv": ["2000-01-03,1,2"], "D.csv": ["2000-01-03,1,2"]},
    )
    with pytest.raises(StreamingQueryException, match="must not have"):
        job.start(prices.watch_price_folder(spark, folder)).awaitTermination()
    assert_rows_equal(job.result(), expected)


def test_replay_runs_multiple_micro_batches_and_restores_session_config(
    spark, awkward_tables, tmp_path
):
    quotes = Tables(spark, awkward_tables).prices
    original_conf = spark.conf.getAll
    job = prices.MonthlyMeans(spark, str(tmp_path))
    query = job.start(replay(quotes))
    query.awaitTermination()
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) >= 3
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.getAll == original_conf
