"""Tests for the resumable study pipelines and the CLI, using synthetic price files."""

import shutil

import pytest

from brickbeta import cli, schemas
from brickbeta.errors import MissingInputError
from brickbeta.plans.studies import run_index_pipeline, run_relational_pipeline
from brickbeta.sources.housing import read_macro_index
from brickbeta.storage.catalog import Database
from brickbeta.storage.paths import HadoopPath
from brickbeta.storage.sinks import read_stage
from tests.awkward_tables import MONTHS, random_walk
from tests.support import (
    HEADER,
    Stopped,
    assert_rows_equal,
    read_output_lines,
    stop_at_call,
    write_files,
)

INDEX_LINES = [
    "observation_date,HPI",
    *(f"{month},{level}" for month, level in zip(MONTHS, random_walk("index", 0.01))),
]
TICKERS = ("AAA", "BBB ", "^C")


@pytest.fixture(scope="module")
def price_folder(tmp_path_factory):
    files = {
        f"{ticker}.csv": [
            HEADER,
            *(
                f"{month},{price},{price},1,1,1,1"
                for month, price in zip(MONTHS, random_walk(ticker))
            ),
        ]
        for ticker in TICKERS
    }
    return write_files(tmp_path_factory.mktemp("prices"), files)


@pytest.fixture(scope="module")
def index_file(tmp_path_factory):
    return (
        write_files(tmp_path_factory.mktemp("index"), {"index.csv": INDEX_LINES})
        + "/index.csv"
    )


@pytest.fixture(params=["relational", "index"])
def study(request, spark, price_folder, index_file):
    """Return a function that runs a pipeline and returns its stage log and each stage's output DataFrame."""

    def run_pipeline(output_dir, **options):
        if request.param == "index":
            log = run_index_pipeline(
                spark, price_folder, index_file, str(output_dir), **options
            ).collect()
            return log, [
                spark.read.csv(
                    str(output_dir / row.stage), header=True, inferSchema=True
                )
                for row in log
            ]
        log = run_relational_pipeline(
            spark,
            price_folder,
            read_macro_index(spark, index_file),
            str(output_dir),
            **options,
        )
        return log.collect(), [
            spark.read.parquet(str(output_dir / row.stage)) for row in log.collect()
        ]

    return run_pipeline


def test_resumed_pipeline_matches_uninterrupted_run(spark, study, tmp_path):
    """Interrupt each stage twice after its data is written: just before and just after its commit marker is written."""
    expected_log, expected_stages = study(tmp_path / "unbroken")
    output_dir = tmp_path / "stopped"
    committed_files = {}
    for row in expected_log:
        for after_commit in (False, True):
            with stop_at_call(
                HadoopPath, "write_text", afterwards=after_commit
            ), pytest.raises(Stopped):
                study(output_dir)
            database = Database.open(spark, str(output_dir))
            for table in spark.catalog.listTables(database.name):
                spark.sql(f"DROP TABLE {database.qualified(table.name)}")
        committed_files[row.stage] = sorted((output_dir / row.stage).iterdir())

    resumed_log, resumed_stages = study(output_dir)
    assert resumed_log == expected_log and all(row.n_rows for row in expected_log)
    assert {
        stage: sorted((output_dir / stage).iterdir()) for stage in committed_files
    } == committed_files
    for resumed_df, expected_df in zip(resumed_stages, expected_stages):
        assert_rows_equal(resumed_df, expected_df)


def test_config_change_reruns_pipeline_and_logs_missing_base_month(
    spark, price_folder, index_file, tmp_path, caplog
):
    first_log_row = run_index_pipeline(
        spark, price_folder, index_file, str(tmp_path)
    ).first()
    log = run_index_pipeline(
        spark, price_folder, index_file, str(tmp_path), base="1980-01"
    )
    assert_rows_equal(
        log,
        [
            first_log_row,
            (2, "market_index", 0, None, None),
            (3, "comparison", 0, None, None),
        ],
    )
    assert "base month 1980-01 is missing" in caplog.text


def test_rerun_without_base_month_invalidates_stale_stages(
    spark, price_folder, index_file, tmp_path
):
    output_dir = tmp_path / "study"
    original_log = run_index_pipeline(
        spark, price_folder, index_file, str(output_dir)
    ).collect()
    later_price_folder = write_files(
        tmp_path / "later", {"A.csv": [HEADER, "2005-01-03,1", "2005-02-03,2"]}
    )
    log = run_index_pipeline(
        spark, later_price_folder, index_file, str(output_dir)
    ).collect()
    assert [row.n_rows for row in log] == [
        read_stage(spark, str(output_dir / "returns"), schemas.RETURNS_SCHEMA).count(),
        0,
        0,
    ]
    for stage, schema in {
        "market_index": schemas.MARKET_INDEX_SCHEMA,
        "comparison": schemas.COMPARISON_SCHEMA,
    }.items():
        with pytest.raises(MissingInputError, match="outdated"):
            read_stage(spark, str(output_dir / stage), schema)
    assert (
        run_index_pipeline(spark, price_folder, index_file, str(output_dir)).collect()
        == original_log
    )


def test_input_change_reruns_only_dependent_stages(
    spark, price_folder, index_file, tmp_path
):
    input_dir = shutil.copytree(price_folder, str(tmp_path / "prices"))
    output_dir = tmp_path / "study"
    index = read_macro_index(spark, index_file)

    def run_and_count_rows(index):
        return [
            row.n_rows
            for row in run_relational_pipeline(
                spark, input_dir, index, str(output_dir)
            ).collect()
        ]

    assert run_and_count_rows(index) == [600, 600, 600, 600, 3]
    monthly_means_files = sorted((output_dir / "monthly_means").iterdir())
    assert run_and_count_rows(index.filter("year(month) = 2000")) == [
        600,
        600,
        36,
        36,
        0,
    ]
    assert sorted((output_dir / "monthly_means").iterdir()) == monthly_means_files
    write_files(tmp_path / "prices", {"NEW.csv": [HEADER, "2000-01-03,1,1,1,1,1,1"]})
    assert run_and_count_rows(index) == [601, 601, 601, 601, 3]


def run(*args):
    return cli.main([str(arg) for arg in args])


def test_all_three_correlation_commands_produce_same_result(
    spark, price_folder, index_file, tmp_path
):
    assert run("combine", price_folder, tmp_path / "combined") == 0
    assert run("load", tmp_path / "combined", tmp_path / "database") == 0
    assert run("correlate-table", tmp_path / "database", index_file) == 0
    correlations = (
        spark.read.parquet(str(tmp_path / "database" / "correlations"))
        .orderBy("ticker")
        .collect()
    )
    expected_lines = [
        f"{row.ticker}\t{row.n_months}\t{row.pearson_r:.6f}" for row in correlations
    ]
    assert len(expected_lines) == len(TICKERS)

    assert (
        run(
            "correlate-files",
            price_folder,
            tmp_path / "from-files",
            "--index-file",
            index_file,
        )
        == 0
    )
    assert [
        line.replace(" ", "") for line in read_output_lines(tmp_path / "from-files")
    ] == expected_lines

    feed_dir = write_files(
        tmp_path / "feed",
        {
            "prices.csv": read_output_lines(tmp_path / "combined"),
            "index.csv": INDEX_LINES,
        },
    )
    assert (
        run("correlate-feed", feed_dir, tmp_path / "from-feed", "--price-position", 3)
        == 0
    )
    assert read_output_lines(tmp_path / "from-feed") == expected_lines


def test_correlate_files_finds_index_file_in_price_folder(spark, tmp_path):
    files = {
        "HPI_NSA.csv": INDEX_LINES,
        "TWIN.csv": [line.replace(",", ",0,") for line in INDEX_LINES],
    }
    assert (
        run("correlate-files", write_files(tmp_path / "in", files), tmp_path / "out")
        == 0
    )
    assert read_output_lines(tmp_path / "out") == ["TWIN\t199\t1.000000"]


def test_commands_accept_quoted_csv_and_custom_date_formats(spark, tmp_path):
    folder = write_files(
        tmp_path / "quoted", {"A.csv": ['"Date","Close"', '"2000-01-03","2"']}
    )
    assert run("combine", folder, tmp_path / "combined", "--quoted") == 0
    assert read_output_lines(tmp_path / "combined")[1:] == ["A,2000-01-03,,2.0,,,,"]

    index_lines = [
        f"{month:%d %b %Y},{line.partition(',')[2]}"
        for month, line in zip(MONTHS, INDEX_LINES[1:])
    ]
    files = {
        "HPI_NSA.csv": index_lines,
        "TWIN.csv": [line.replace(",", ",0,") for line in INDEX_LINES],
    }
    folder = write_files(tmp_path / "dated", files)
    assert (
        run("correlate-files", folder, tmp_path / "out", "--date-format", "d MMM yyyy")
        == 0
    )
    assert read_output_lines(tmp_path / "out") == ["TWIN\t199\t1.000000"]


def test_index_commands_run_end_to_end(spark, price_folder, index_file, tmp_path):
    assert run("clean-returns", price_folder, tmp_path / "returns") == 0
    assert run("build-index", tmp_path / "returns", tmp_path / "market") == 0
    assert run("compare", tmp_path / "market", index_file, tmp_path / "comparison") == 0
    assert run("chart-series", tmp_path / "comparison", tmp_path / "chart") == 0
    assert "2000-01,100.0,100.0" in read_output_lines(tmp_path / "comparison")
    assert "2000-01-01,Housing Index,36,100.0" in read_output_lines(tmp_path / "chart")


def test_price_folder_can_be_archived_and_audited(spark, price_folder, tmp_path):
    assert run("archive", price_folder, tmp_path / "price_file_lines.parquet") == 0
    assert (
        run("query", "check_file_headers", tmp_path, "--output", tmp_path / "report")
        == 0
    )
    report = spark.read.parquet(str(tmp_path / "report")).select("file_name", "status")
    assert_rows_equal(report, [(f"{ticker}.csv", "standard") for ticker in TICKERS])


def test_invalid_input_prints_error_and_returns_nonzero_exit_code(
    spark, tmp_path, capsys
):
    assert run("build-index", tmp_path / "absent", tmp_path / "market") == 1
    assert run("correlate-feed", tmp_path / "absent", tmp_path / "report") == 1
    assert run("query", "absent", tmp_path) == 1
    assert run("correlate-table", tmp_path / "absent", tmp_path / "index.csv") == 1
    assert capsys.readouterr().err.count("absent") == 4


@pytest.mark.parametrize("paths", [[], ["in"], ["in", "out", "more"]])
def test_correlate_files_requires_exactly_two_paths(paths):
    with pytest.raises(SystemExit, match="2"):
        run("correlate-files", *paths)
