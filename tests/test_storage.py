"""Tests for sinks, scratch storage and updatable tables, including recovery from interrupted jobs."""

import datetime
import random
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from brickbeta import schemas
from brickbeta.errors import UnrecognizedOutputError, JobError, MissingInputError
from brickbeta.operators.series import monthly_average
from brickbeta.plans import price_store
from brickbeta.plans.correlation import correlate_table
from brickbeta.plans.releases import merge_releases
from brickbeta.queries.upkeep import merge_price_updates
from brickbeta.queries.upkeep_sql import INDEX_REVISION_HISTORY, MERGE_PRICE_UPDATES
from brickbeta.sources.tables import Tables
from brickbeta.storage import partitioned
from brickbeta.storage.catalog import materialize, create_scratch_database
from brickbeta.storage.partitioned import PartitionedTable, partition_by_year
from brickbeta.storage.scratch import (
    create_scratch_folder,
    scratch_scope,
    get_scratch_root,
)
from brickbeta.storage.sinks import read_stage, write_correlation_tsv, write_csv
from tests.support import (
    Stopped,
    assert_rows_equal,
    frame,
    read_output_lines,
    run_sql,
    settings,
    stop_at_call,
    update,
    write_files,
)

JAN_2000, JAN_2001, JAN_2002 = (
    datetime.date(year, 1, 1) for year in (2000, 2001, 2002)
)


def test_csv_stage_round_trip_preserves_values(spark, tmp_path):
    rows = [("2000-01", 0.1 + 0.2), (' a,"b" \\ ', -1e-300), ("#x", None)]
    write_csv(frame(spark, rows, schemas.RETURNS_SCHEMA).repartition(3), str(tmp_path))
    assert_rows_equal(
        read_stage(spark, str(tmp_path), schemas.RETURNS_SCHEMA), rows, tolerance=0
    )


def test_read_stage_rejects_missing_or_incomplete_output(spark, tmp_path):
    with pytest.raises(MissingInputError, match="No CSV files"):
        read_stage(spark, str(tmp_path / "absent"), schemas.RETURNS_SCHEMA)
    with pytest.raises(MissingInputError, match="not written to the end"):
        read_stage(
            spark,
            write_files(tmp_path, {"part-0.csv": ["month"]}),
            schemas.RETURNS_SCHEMA,
        )


def test_correlation_report_is_tab_separated_and_sorted_by_ticker(
    spark, tmp_path, as_if_large
):
    correlations = frame(
        spark,
        [("b", 12, -0.5), ('A "x"', 13, 1 / 3), ("C", 14, None)],
        schemas.CORRELATIONS_SCHEMA,
    )
    write_correlation_tsv(correlations.limit(1), str(tmp_path / "report"))
    with pytest.raises(Exception, match="already exists"):
        write_correlation_tsv(correlations, str(tmp_path / "report"))
    write_correlation_tsv(correlations, str(tmp_path / "report"), overwrite=True)
    assert read_output_lines(tmp_path / "report") == [
        'A "x"\t13\t0.333333',
        "C\t14\t",
        "b\t12\t-0.500000",
    ]


def test_write_csv_does_not_overwrite_unrecognized_files(spark, tmp_path):
    folder = write_files(tmp_path, {"AAA.csv": ["precious"], "_SUCCESS": []})
    for path in (folder, f"{folder}/AAA.csv"):
        with pytest.raises(UnrecognizedOutputError, match="AAA.csv"):
            write_csv(spark.range(1), path)
    assert (tmp_path / "AAA.csv").read_text() == "precious\n"


def test_scratch_uses_checkpoint_dir_and_is_cleaned_up_on_scope_exit(spark):
    outer_dir = Path(create_scratch_folder(spark, "test"))
    with scratch_scope():
        scoped_dir = Path(create_scratch_folder(spark, "test"))
        database = create_scratch_database(spark)
        materialize(spark.range(1), database, "numbers")
        assert scoped_dir.exists() and scoped_dir.parent == Path(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert (
        outer_dir.exists()
        and not scoped_dir.exists()
        and not spark.catalog.databaseExists(database.name)
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)


def test_scratch_root_falls_back_to_warehouse_dir_in_local_mode():
    spark_context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    local_session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "file:/tables"}, sparkContext=spark_context
    )
    assert get_scratch_root(local_session) == "file:/tables/scratch"


@pytest.fixture
def table(spark, tmp_path):
    table = PartitionedTable(
        spark,
        str(tmp_path),
        "name string, day date, value int",
        ["name", "day"],
        partition_by_year("day"),
    )
    rows = [
        ("a", JAN_2000, 1),
        (None, JAN_2000, 2),
        ("a", JAN_2001, 3),
        ("a", JAN_2002, 4),
    ]
    table.create(frame(spark, rows, table.schema))
    return table


def merge_sample_changes(table):
    changes = [
        (None, JAN_2000, 20, False),
        ("new", JAN_2000, 5, False),
        ("a", JAN_2001, None, True),
    ]
    table.merge(frame(table.spark, changes, f"{table.schema}, gone boolean"), "gone")


EXPECTED_MERGED_ROWS = [
    ("a", JAN_2000, 1),
    (None, JAN_2000, 20),
    ("new", JAN_2000, 5),
    ("a", JAN_2002, 4),
]


def get_data_file_sizes(folder):
    return {file: file.stat().st_size for file in Path(folder).rglob("*.parquet")}


def test_merge_is_idempotent_and_preserves_existing_files(table):
    original_file_sizes = get_data_file_sizes(table.path)
    for _ in range(2):
        merge_sample_changes(table)
        assert_rows_equal(table.read(), EXPECTED_MERGED_ROWS)
    assert_rows_equal(table.read([2001, 2002]), EXPECTED_MERGED_ROWS[-1:])
    assert original_file_sizes.items() <= get_data_file_sizes(table.path).items()


def test_interrupted_merge_leaves_table_unchanged(spark, table):
    original_rows = table.read().collect()
    with stop_at_call(PartitionedTable, "_publish"), pytest.raises(Stopped):
        merge_sample_changes(table)
    assert_rows_equal(table.read(), original_rows)
    merge_sample_changes(table)
    table.merge(frame(spark, [("a", JAN_2000, 9)], table.schema))
    assert_rows_equal(table.read(), [("a", JAN_2000, 9), *EXPECTED_MERGED_ROWS[1:]])


def test_upsert_write_size_is_independent_of_table_size(spark, tmp_path):
    bytes_written = []
    for n_rows in (10, 100_000):
        store = price_store.updatable_table(spark, str(tmp_path / str(n_rows)))
        quotes = spark.range(n_rows).selectExpr(
            "string(id) AS ticker", "TIMESTAMP_NTZ '2000-01-03' AS quoted_at"
        )
        price_store.initialize_price_table(quotes, store)
        original_file_sizes = get_data_file_sizes(store.path)
        batch = frame(
            spark,
            [update(1, "2015-01-01", "7", "2000-01-03", 5)],
            schemas.PRICE_UPDATES_SCHEMA,
        )
        price_store.merge_updates(batch, store, str(tmp_path / "quarantine"))
        bytes_written.append(
            sum(
                size
                for file, size in get_data_file_sizes(store.path).items()
                if file not in original_file_sizes
            )
        )
        assert price_store.read_current_prices(store).agg(
            count("*"), F.sum("close_price")
        ).first() == (n_rows, 5)
    assert bytes_written[0] == bytes_written[1] < 10_000


def test_layer_compaction_preserves_rows_and_limits_directory_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioned, "MAX_LAYERS", 3)
    table = PartitionedTable(
        spark,
        str(tmp_path),
        "name int, value int",
        ["name"],
        partitioned.partition_by_hash("name", 6),
    )
    rng, expected = random.Random(0), dict.fromkeys([*range(30), None], 0)
    table.create(frame(spark, list(expected.items()), table.schema))
    for batch_id in range(1, 11):
        keys = range(10, 5000) if batch_id == 7 else rng.sample([*range(8), None], 4)
        changes = [(key, batch_id, rng.random() < 0.4) for key in keys]
        table.merge(
            frame(spark, changes, f"{table.schema}, gone boolean").coalesce(1), "gone"
        )
        expected |= {
            key: None if is_delete else value for key, value, is_delete in changes
        }
        assert_rows_equal(
            table.read(), [row for row in expected.items() if row[1] is not None]
        )
    assert (
        len(list(tmp_path.glob("base-*"))) == 2
        and len(list(tmp_path.glob("changes-*"))) <= 5
    )


def test_table_missing_success_markers_or_manifest_is_not_treated_as_empty(
    spark, tmp_path
):
    def open_table(name):
        return PartitionedTable(
            spark,
            str(tmp_path / name),
            "name string, day date",
            ["name"],
            partition_by_year("day"),
        )

    with settings(spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}):
        for name in "AB":
            open_table("table").merge(
                frame(spark, [(name, JAN_2000)], "name string, day date")
            )
    assert_rows_equal(open_table("table").read(), [("A", JAN_2000), ("B", JAN_2000)])

    copied_file_sizes = get_data_file_sizes(
        shutil.copytree(
            tmp_path / "table",
            tmp_path / "copy",
            ignore=shutil.ignore_patterns("*.json"),
        )
    )
    for operation in (
        lambda _: open_table("copy").read(),
        open_table("copy").merge,
        open_table("copy").create,
    ):
        with pytest.raises(UnrecognizedOutputError, match="no list of versions"):
            operation(open_table("table").read())
    assert get_data_file_sizes(tmp_path / "copy") == copied_file_sizes


def test_quarantine_accumulates_batches_without_duplicates(spark, tmp_path):
    store = price_store.updatable_table(spark, str(tmp_path / "store"))
    quarantine_path = str(tmp_path / "quarantine")
    for update_id, ticker in [(1, None), (2, None), (1, None), (3, "A")]:
        batch = [
            update(update_id, "2015-01-01", ticker, "2000-01-03", float("nan"))
        ] * 2
        price_store.merge_updates(
            frame(spark, batch, schemas.PRICE_UPDATES_SCHEMA), store, quarantine_path
        )
    assert_rows_equal(
        spark.read.parquet(quarantine_path).select("update_id"), [(1,), (2,)]
    )


def test_merge_handles_out_of_order_duplicate_and_retried_updates(
    spark, awkward_tables, tmp_path
):
    tables = Tables(spark, awkward_tables)
    store = price_store.updatable_table(spark, str(tmp_path / "store"))
    quarantine_path = str(tmp_path / "quarantine")
    price_store.initialize_price_table(tables.prices, store)
    price_store.merge_updates(
        tables.updates.filter("update_id IN (2, 4)"), store, quarantine_path
    )
    price_store.merge_updates(
        tables.updates.filter("update_id IN (1, 3)"), store, quarantine_path
    )
    assert_rows_equal(
        price_store.read_current_prices(store).select("update_id").dropna(), [(2,)]
    )
    with stop_at_call(PartitionedTable, "_publish"), pytest.raises(Stopped):
        price_store.merge_updates(tables.updates, store, quarantine_path)
    price_store.merge_updates(tables.updates, store, quarantine_path)
    assert_rows_equal(
        price_store.read_current_prices(store),
        run_sql(awkward_tables, MERGE_PRICE_UPDATES),
    )
    assert_rows_equal(
        spark.read.parquet(quarantine_path).select("update_id"), [(8,), (9,)]
    )


def test_compaction_reconciles_row_counts_and_can_be_rerun_in_place(
    spark, awkward_tables, tmp_path
):
    prices = Tables(spark, awkward_tables).prices
    quarantine_path = str(tmp_path / "unkeyed")
    store = price_store.compacted_table(spark, str(tmp_path / "store"))
    price_store.compact(prices, store, quarantine_path)
    n_quarantined = spark.read.parquet(quarantine_path).count()
    compacted_rows = store.read().drop("n_copies").collect()
    assert (
        store.read().agg(F.sum("n_copies")).first()[0] + n_quarantined == prices.count()
    )
    with stop_at_call(PartitionedTable, "_publish"), pytest.raises(Stopped):
        price_store.compact(store.read(), store, quarantine_path)
    for _ in range(3):
        price_store.compact(store.read(), store, quarantine_path)
    assert_rows_equal(store.read().drop("n_copies"), compacted_rows)
    assert spark.read.parquet(quarantine_path).count() == n_quarantined > 0


def test_incremental_refresh_matches_full_rebuild(spark, awkward_tables, tmp_path):
    tables = Tables(spark, awkward_tables)
    updated_prices = merge_price_updates(spark, awkward_tables)
    means = price_store.monthly_means_table(spark, str(tmp_path / "means"))
    correlations = price_store.correlations_table(spark, str(tmp_path / "correlations"))
    means.create(monthly_average(tables.prices))
    correlations.create(correlate_table(tables.prices, tables.index))
    for _ in range(2):
        price_store.refresh_monthly_means(tables.prices, tables.updates, means)
        price_store.refresh_correlations(
            tables.prices, tables.updates, tables.index, correlations
        )
        assert_rows_equal(means.read(), monthly_average(updated_prices))
        assert_rows_equal(
            correlations.read(), correlate_table(updated_prices, tables.index)
        )


def test_revision_history_is_independent_of_release_batching(
    spark, awkward_tables, tmp_path
):
    releases = Tables(spark, awkward_tables).releases
    for batch in (
        releases.filter("day(released_at) <> 20"),
        releases.filter("day(released_at) = 20"),
    ):
        history = merge_releases(batch, str(tmp_path))
    assert_rows_equal(history, run_sql(awkward_tables, INDEX_REVISION_HISTORY))
    assert_rows_equal(
        merge_releases(releases, str(tmp_path)),
        run_sql(awkward_tables, INDEX_REVISION_HISTORY),
    )
