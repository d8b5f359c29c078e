"""Test the generic operators against brute-force results, using the code paths for large datasets."""

import itertools
import math
import random
import re
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, spark_partition_id

from brickbeta.operators import lookups
from brickbeta.operators.components import connected_components
from brickbeta.operators.lookups import attach_scalars, join_lookup
from brickbeta.operators.ordering import (
    sort_into_blocks,
    with_group_position,
    with_rank,
    with_remaining_min,
    with_running_sum,
)
from brickbeta.operators.outliers import filter_iqr_outliers, compute_quartiles
from brickbeta.operators.quantiles import exact_median, exact_quantiles
from brickbeta.operators.relational import project_columns, union_by_name
from brickbeta.storage.scratch import checkpoint
from tests.support import INF, assert_rows_equal, frame, get_physical_plan, settings

QUANTILES = {"low": 0.25, "middle": 0.5, "high": 0.75}


@pytest.fixture(scope="module")
def samples():
    rng = random.Random(0)
    return {
        "smooth": [rng.gauss(0, 1) for _ in range(60_000)],
        "mostly zero": [0.0] * 20_000 + [rng.expovariate(1) for _ in range(10_001)],
        "crowded": [1 + rng.randrange(5000) * 2**-52 for _ in range(20_000)],
        "two values": [1.0, 2.0] * 5000,
        "extreme": [-INF, -INF, -1e308, 5e-324, 1e308, INF, INF],
        "single": [3.0],
    }


@pytest.fixture(scope="module")
def stored_samples(spark, samples):
    rows = [(name, value) for name, values in samples.items() for value in values]
    return checkpoint(frame(spark, rows, "name string, value double").repartition(7))


def order_statistics(values):
    return tuple(
        sorted(values)[math.ceil(probability * len(values)) - 1]
        for probability in QUANTILES.values()
    )


def test_global_quantiles_are_exact(samples, stored_samples, as_if_large):
    all_values = list(itertools.chain(*samples.values()))
    assert_rows_equal(
        exact_quantiles(stored_samples, "value", QUANTILES),
        [order_statistics(all_values)],
        tolerance=0,
    )


def test_grouped_quantiles_are_exact(samples, stored_samples, as_if_large):
    expected = [(name, *order_statistics(values)) for name, values in samples.items()]
    assert_rows_equal(
        exact_quantiles(stored_samples, "value", QUANTILES, ["name"]),
        expected,
        tolerance=0,
    )


def test_median_averages_two_middle_values(samples, stored_samples, as_if_large):
    expected = [(name, statistics.median(values)) for name, values in samples.items()]
    assert_rows_equal(
        exact_median(stored_samples, "value", ["name"], "median"), expected, tolerance=0
    )


@pytest.mark.parametrize("relative_error", [0, 0.01])
def test_iqr_filter_bounds_are_inclusive(spark, relative_error):
    values = [-50, -5, 1, 2, 3, 3, 3, 4, 5, 11, 60]
    df = frame(spark, [(float(value),) for value in values], "value double")
    assert_rows_equal(compute_quartiles(df, "value", relative_error), [(1.0, 5.0)])
    filtered = filter_iqr_outliers(df, "value", relative_error=relative_error)
    assert sorted(row.value for row in filtered.collect()) == values[1:-1]


@pytest.fixture
def scored(spark):
    """Return rows and their DataFrame, with about a third of the scores tied and another third null."""
    rng = random.Random(1)
    rows = [
        (n, rng.choice("aab"), rng.choice([None, 0.5, rng.random()]))
        for n in range(900)
    ]
    rows += [(900 + n, None, 0.25) for n in range(50)]
    return rows, frame(spark, rows, "id bigint, team string, points double")


def test_positions_and_running_aggregates_span_blocks(scored, as_if_large):
    rows, df = scored
    blocks = sort_into_blocks(df, [desc_nulls_last("points"), "id"])
    assert blocks.select("block").distinct().count() > 4
    ids = [row[0] for row in sorted(rows, key=lambda row: (-(row[2] or -1), row[0]))]
    expected = [
        (id_, position, sum(ids[:position]), min(ids[position - 1 :]))
        for position, id_ in enumerate(ids, 1)
    ]
    result = with_remaining_min(with_running_sum(blocks, "id", "sum"), "id", "least")
    assert_rows_equal(result.select("id", "position", "sum", "least"), expected)


def test_group_positions_treat_null_as_a_group(scored, as_if_large):
    rows, df = scored
    ids_by_team = {
        team: [row[0] for row in rows if row[1] == team] for team in ("a", "b", None)
    }
    expected = [
        (*row, ids_by_team[row[1]].index(row[0]) + 1, len(ids_by_team[row[1]]))
        for row in rows
    ]
    assert_rows_equal(with_group_position(df, "team", ["id"], "place"), expected)


def test_ties_share_a_rank(scored, as_if_large):
    rows, df = scored
    expected = [
        (*row, row[2] and 1 + sum((other[2] or 0) > row[2] for other in rows))
        for row in rows
    ]
    assert_rows_equal(with_rank(df, col("points"), "rank"), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, scored, as_if_large, how):
    _, df = scored
    lookup = frame(
        spark, [("a", 1), ("a", 2), ("z", 3), (None, 4)], "team string, value int"
    )
    joined = join_lookup(df, lookup, ["team"], how)
    assert re.search(r"SortMergeJoin \[team#\d+, salt#", get_physical_plan(joined))
    assert_rows_equal(joined, df.join(lookup, ["team"], how))


@pytest.mark.parametrize("flood", ["'hot'", "NULL"])
def test_salting_spreads_duplicate_rows_and_null_keys_across_partitions(
    spark, as_if_large, monkeypatch, flood
):
    monkeypatch.setattr(lookups, "ROWS_PER_SALT", 1000)
    df = spark.range(0, 40_000, numPartitions=32).selectExpr(
        f"string({flood}) AS team", "id * 0 AS points"
    )
    with settings(spark, {"spark.sql.files.minPartitionNum": "32"}):
        joined = join_lookup(
            checkpoint(df),
            frame(spark, [("hot", 1)], "team string, value int"),
            ["team"],
            "left",
        )
        partition_sizes = Counter(
            joined.select(spark_partition_id(), "value").toArrow()[0].to_pylist()
        )
    assert partition_sizes.total() == 40_000 and max(partition_sizes.values()) <= 12_500


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = random.Random(2).sample(range(100, 250), 150)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(500, 600)),
        (1, 2),
        (2, 1),
        (7, 7),
    ]
    expected = [(node, 100) for node in range(101, 250)] + [
        (node, 500) for node in [*range(501, 600), 999]
    ]
    assert_rows_equal(
        connected_components(frame(spark, edges, "a int, b int"), "a", "b"),
        [*expected, (2, 1)],
    )


def test_scalars_are_attached_to_every_row(spark):
    df = spark.range(2)
    assert_rows_equal(
        attach_scalars(df, df.agg(F.max("id").alias("top"))), [(0, 1), (1, 1)]
    )
    assert_rows_equal(
        attach_scalars(df, df.toDF("none").limit(0)), [(0, None), (1, None)]
    )


def test_projection_and_union_resolve_columns_by_name(spark):
    raw = frame(spark, [(1, 2)], "`Adj Close` int, `a.b` int")
    renamed = project_columns(raw, {"a.b": "b", "Adj Close": "a"})
    assert_rows_equal(
        union_by_name([renamed, renamed, renamed.select("a")]),
        [(2, 1), (2, 1), (None, 1)],
    )
