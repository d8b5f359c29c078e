"""Tests for the correlation pipelines, using series small enough to verify by hand."""

import math
import random
import statistics

import pytest
from pyspark.sql.functions import col

from brickbeta import schemas
from brickbeta.operators.correlation import compute_pair_moments, sort_correlations
from brickbeta.operators.series import monthly_average
from brickbeta.plans.correlation import (
    correlate_mixed_feed,
    correlate_successive_months,
    correlate_table,
    build_housing_pairs,
    store_table_stages,
)
from brickbeta.plans.correlation_reports import (
    reconcile_results,
    compute_significance,
    get_top_correlations,
)
from brickbeta.storage.catalog import Database
from tests.support import (
    assert_rows_equal,
    frame,
    make_index_df,
    month_after,
    make_monthly_quotes,
    make_prices_df,
)

HOUSING = [100, 102, 101, 104, 108, 107, 110, 109, 113, 118, 116, 120, 119, 125]
MIXED = [10, 12, 11, 11, 13, 15, 14, 14, 17, 16, 18, 21, 20, 19]


def replace_june_value(series, value):
    return [*series[:5], value, *series[6:]]


SERIES = {
    "POS": [2 * level for level in HOUSING],
    "INV": [1000 - 5 * level for level in HOUSING],
    "MIX": MIXED,
    "FLAT": [50] * 14,
    "N12": MIXED[:13],
    "N11": MIXED[:12],
    "GAP": replace_june_value(MIXED, None),
    "ZERO": replace_june_value(MIXED, 0),
}
EXPECTED_CORRELATIONS = [
    ("POS", 13, 1.0),
    ("ZERO", 12, 0.371277),
    ("GAP", 12, 0.208670),
    ("N12", 12, 0.203283),
    ("MIX", 13, 0.068532),
    ("INV", 13, -0.988688),
]


@pytest.fixture
def prices(spark):
    return make_prices_df(spark, SERIES)


def test_only_table_pipeline_keeps_constant_price_assets(spark, prices):
    index_df = make_index_df(spark, HOUSING)
    assert_rows_equal(
        correlate_table(prices, index_df),
        [*EXPECTED_CORRELATIONS, ("FLAT", 13, None)],
        1e-6,
    )
    assert_rows_equal(
        correlate_successive_months(monthly_average(prices), index_df),
        EXPECTED_CORRELATIONS,
        1e-6,
    )


def test_only_table_pipeline_computes_changes_across_missing_index_month(spark, prices):
    index_df = make_index_df(spark, replace_june_value(HOUSING, None))
    expected = [("POS", 12, 1.0), ("INV", 12, -0.988046), ("FLAT", 12, None)]
    expected += [(ticker, 12, 0.208670) for ticker in ("MIX", "GAP", "ZERO")]
    assert_rows_equal(correlate_table(prices, index_df), expected, 1e-6)
    assert_rows_equal(
        correlate_successive_months(monthly_average(prices), index_df),
        [("GAP", 12, 0.208670)],
        1e-6,
    )


def test_feed_pipeline_is_independent_of_line_order(spark):
    lines = [
        f"{ticker},{timestamp},1,1,1,{price},1,1"
        for ticker, timestamp, price, *_ in make_monthly_quotes(SERIES)
    ]
    lines += [
        f"{month_after('2000-01', offset)},{level}"
        for offset, level in enumerate(HOUSING)
    ]
    random.Random(0).shuffle(lines)
    assert_rows_equal(
        correlate_mixed_feed(
            frame(spark, list(enumerate(lines)), schemas.FEED_LINES_SCHEMA)
        ),
        EXPECTED_CORRELATIONS,
        1e-6,
    )


def test_correlation_is_invariant_to_scaling_duplicates_and_partitioning(spark, prices):
    index_df = make_index_df(spark, HOUSING)
    modified_df = (
        prices.union(prices)
        .union(prices)
        .withColumn("close_price", col("close_price") * 0.002)
        .repartition(5)
    )
    assert_rows_equal(
        correlate_table(modified_df, index_df), correlate_table(prices, index_df)
    )


def test_pair_moments_reproduce_pearson_correlation(spark):
    moments = compute_pair_moments(
        build_housing_pairs(
            make_prices_df(spark, {"MIX": MIXED}), make_index_df(spark, HOUSING)
        )
    ).first()
    changes = (
        [b / a - 1 for a, b in zip(series, series[1:])] for series in (MIXED, HOUSING)
    )
    correlation = (moments.n * moments.sxy - moments.sx * moments.sy) / moments.spread
    assert correlation == pytest.approx(statistics.correlation(*changes))


def test_rerun_overwrites_all_stage_tables(spark, prices, tmp_path):
    database = Database.open(spark, str(tmp_path))
    index_df = make_index_df(spark, HOUSING)
    ranked_df = store_table_stages(prices, index_df, database).orderBy("rank_no")
    assert [row.ticker for row in ranked_df.collect()] == [
        *(row[0] for row in EXPECTED_CORRELATIONS),
        "FLAT",
    ]
    store_table_stages(prices.filter("ticker = 'POS'"), index_df, database)
    row_counts = {
        table.name: database.read(table.name).count()
        for table in spark.catalog.listTables(database.name)
    }
    assert row_counts == {
        "monthly_means": 14,
        "joined": 14,
        "changes": 14,
        "correlations": 1,
    }


def test_ranking_ignores_floating_point_error(spark):
    rows = [
        ("B", 100, 0.5 + 1e-12),
        ("A", 100, 0.5),
        ("SHORT", 99, 0.9),
        ("NONE", 100, None),
        ("C", 100, -0.1),
    ]
    df = frame(spark, rows, schemas.CORRELATIONS_SCHEMA)
    assert_rows_equal(
        get_top_correlations(df).select("rank_no", "ticker"),
        [(1, "A"), (2, "B"), (3, "C")],
    )
    assert [row.ticker for row in sort_correlations(df).collect()] == [
        "SHORT",
        "A",
        "B",
        "C",
        "NONE",
    ]
    assert [row.ticker for row in sort_correlations(df, "ticker").collect()] == sorted(
        row[0] for row in rows
    )


def test_reconciliation_statuses(spark):
    left = [
        ("same", 12, 0.5),
        ("count", 12, 0.5),
        ("value", 12, 0.5),
        ("null", 12, None),
        ("left", 12, 0.1),
    ]
    right = [
        ("same", 12, 0.5000009),
        ("count", 13, 0.5),
        ("value", 12, 0.6),
        ("null", 12, 0.5),
        ("right", 12, 0.1),
    ]
    result_df = reconcile_results(
        frame(spark, left, schemas.CORRELATIONS_SCHEMA),
        frame(spark, right, schemas.CORRELATIONS_SCHEMA),
    )
    mismatches = dict.fromkeys(["count", "value", "null"], "differs")
    expected = {
        "same": "match",
        "left": "only_table",
        "right": "only_files",
        **mismatches,
    }
    assert dict(result_df.select("ticker", "status").collect()) == expected


@pytest.mark.parametrize("is_large", [False, True])
def test_q_values_match_brute_force(spark, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(0)
    testable = [
        (f"T{n}", rng.randrange(12, 200), rng.gauss(0, 0.2)) for n in range(300)
    ]
    testable += [(f"TIE{n}", 50, 0.3) for n in range(100)]
    z_scores = [math.atanh(r) * math.sqrt(n - 3) for _, n, r in testable]
    p_values = [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores]
    scaled_p_values = [
        (p, p * len(testable) / rank) for rank, p in enumerate(sorted(p_values), 1)
    ]
    q_values = [
        min(scaled_p for raw_p, scaled_p in scaled_p_values if raw_p >= p)
        for p in p_values
    ]
    expected = [
        (*row, z, p, q, q <= 0.05)
        for row, z, p, q in zip(testable, z_scores, p_values, q_values)
    ]
    untestable = [("PERFECT", 20, -1.0), ("FLAT", 20, None)]
    assert_rows_equal(
        compute_significance(
            frame(spark, testable + untestable, schemas.CORRELATIONS_SCHEMA)
        ),
        expected,
    )
