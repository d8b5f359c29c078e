"""Test that physical plans retain the properties needed to scale to large datasets."""

import re

import pytest

from brickbeta.operators.components import connected_components
from brickbeta.plans.ingest import consolidate_prices
from brickbeta.queries import all_queries
from brickbeta.sources.combined import parse_exports
from brickbeta.sources.deliveries import ArchivedDelivery, FolderDelivery
from brickbeta.sources.price_files import (
    parse_closes_by_position_and_name,
    read_price_lines,
)
from brickbeta.sources.tables import Tables
from tests.support import HEADER, get_physical_plan, settings, write_files

# The JVM does not JIT-compile methods above this bytecode size, so larger generated methods run several times slower.
JIT_METHOD_LIMIT = 8000

# Expected number of shuffles of asset rows per query. Each read of the housing index adds one more shuffle.
EXPECTED_SHUFFLE_COUNTS = {
    "parse_price_lines": 0,
    "quotes_with_known_index": 0,
    "monthly_average_close": 1,
    "align_months_with_housing": 1,
    "top_correlated_assets": 2,
    "lagged_correlations": 2,
    "rolling_correlations": 2,
    "horizon_correlations": 2,
    "rank_correlations": 2,
    "regional_index_correlations": 2,
    "annual_compound_returns": 2,
    "asset_drawdowns": 2,
    "fill_missing_months": 2,
    "realized_volatility": 2,
    "stale_price_runs": 2,
}


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_plan_has_expected_shuffles_and_no_expensive_joins_or_python_udfs(
    spark, sample_tables, name
):
    plan = get_physical_plan(all_queries()[name](spark, sample_tables))
    assert (
        plan.count("Exchange hashpartitioning(ticker") == EXPECTED_SHUFFLE_COUNTS[name]
    )
    assert not re.search("SortMergeJoin|NestedLoop|Cartesian|Python|Arrow|Pandas", plan)


def test_column_pruning_pushdown_and_partial_aggregation_precede_first_shuffle(
    spark, sample_tables
):
    plan = get_physical_plan(
        all_queries()["top_correlated_assets"](spark, sample_tables)
    )
    before_first_shuffle = plan.rpartition("Exchange hashpartitioning(ticker")[2]
    assert "partial_avg" in before_first_shuffle
    assert (
        "PushedFilters: [IsNotNull(ticker), IsNotNull(quoted_at)]"
        in before_first_shuffle
    )
    assert (
        "ReadSchema: struct<ticker:string,quoted_at:timestamp_ntz,close_price:double>"
        in before_first_shuffle
    )
    assert "TakeOrderedAndProject" in plan


def test_stale_runs_avoid_aggregation_after_last_shuffle(spark, sample_tables):
    plan = get_physical_plan(all_queries()["stale_price_runs"](spark, sample_tables))
    after_last_shuffle = plan.partition("Exchange hashpartitioning(ticker")[0]
    assert "Aggregate" not in after_last_shuffle
    assert after_last_shuffle.count("Sort [") == 1


def test_connected_components_limits_file_count_without_aqe_coalescing(spark):
    n_cores = spark.sparkContext.defaultParallelism
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": 3 * n_cores,
    }
    with settings(spark, conf):
        roots = connected_components(
            spark.range(1, 1000).selectExpr("id", "0L AS hub"), "id", "hub"
        )
    assert len(roots.inputFiles()) <= n_cores
    assert sorted(roots.collect()) == [(node, 0) for node in range(1, 1000)]


def test_large_file_is_split_across_partitions(spark, tmp_path):
    folder = write_files(tmp_path, {"A.csv": ["x" * 99] * 40})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = FolderDelivery(spark, folder, whole_file_bytes=1000).data_lines()
        assert lines.rdd.getNumPartitions() == 4


def test_lines_are_split_once_and_codegen_stays_under_jit_limit(spark, tmp_path):
    folder = write_files(tmp_path, {"A.csv": [HEADER]})
    delivery = FolderDelivery(spark, folder)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for df in (
            read_price_lines(spark, folder),
            consolidate_prices(delivery),
            parse_exports(delivery),
        ):
            filtered = df.where("close_price > 0")
            assert (
                len(re.findall(r"split\(line_text#\d+, ,", get_physical_plan(filtered)))
                == 1
            )
            assert "Exchange" not in get_physical_plan(filtered)
            method_sizes = re.findall(
                r"maxMethodCodeSize:(\d+)", get_physical_plan(filtered, "codegen")
            )
            assert max(map(int, method_sizes)) < JIT_METHOD_LIMIT


def test_headers_are_found_without_sorting_lines(spark, sample_tables):
    delivery = ArchivedDelivery(Tables(spark, sample_tables).price_file_lines)
    assert "Sort" not in get_physical_plan(delivery.headers()) + get_physical_plan(
        delivery.files()
    )


def test_parsing_by_position_and_name_shares_one_scan_and_split(spark, sample_tables):
    plan = get_physical_plan(
        parse_closes_by_position_and_name(
            ArchivedDelivery(Tables(spark, sample_tables).price_file_lines)
        )
    )
    assert (
        plan.count("line_text:string")
        == len(re.findall(r"split\(line_text", plan))
        == 1
    )
