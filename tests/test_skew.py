"""Test skew handling: the fast path for regular keys and the distributed path for hot keys give the same results."""

import math
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from brickbeta import schemas
from brickbeta.operators import skew
from brickbeta.plans.asset_history import build_daily_bars
from brickbeta.plans.price_audits import audit_price_quality
from brickbeta.sources.tables import Tables
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    day,
    frame,
    parse_timestamp,
    get_physical_plan,
    make_quote,
)


@pytest.fixture(params=[0, 2, 1000], ids=["all hot", "some hot", "none hot"])
def any_route(request, monkeypatch):
    monkeypatch.setattr(skew, "SIZE_SAMPLE", 1.0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", request.param)


def get_executed_plan(df):
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


def test_split_isolates_all_rows_of_hot_keys_including_null(spark):
    df = spark.range(500_000).selectExpr(
        "CASE id % 5 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id END AS key"
    )
    regular_df, hot_df = skew.split_hot_keys(df, "key")
    assert_rows_equal(hot_df.groupBy("key").count(), [(None, 100_000), (-1, 100_000)])
    assert_rows_equal(regular_df.agg(count("*"), F.min("key")), [(300_000, 2)])


def test_hot_key_requires_minimum_fraction_of_rows(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_SHARE", 0.4)
    _, hot_df = skew.split_hot_keys(
        spark.range(500_000).selectExpr("least(id % 5, 2) AS key"), "key"
    )
    assert_rows_equal(hot_df.distinct(), [(2,)])


def test_daily_bars_use_one_shuffle_and_one_sort_without_skew(spark, sample_tables):
    plan = get_executed_plan(build_daily_bars(Tables(spark, sample_tables).prices))
    assert plan.count("Exchange") == plan.count("Sort [") == plan.count("FileScan") == 1
    assert not re.search("HashAggregate|Join", plan)


def test_daily_bars_handle_edge_cases_regardless_of_skew(spark, any_route):
    ticks = [
        ("09:00", NAN, -1),
        ("09:00", INF, -2),
        ("09:00", None, None),
        ("10:00", 5, 1),
        ("10:00", 4, 2),
    ]
    ticks += [("16:00", 6, 4), ("16:00", 6, 4), ("16:00", -1, 8)]
    rows = [make_quote("A", f"2000-01-03 {time}", *values) for time, *values in ticks]
    rows += [
        make_quote("A", "2000-01-04", 1),
        ("A", parse_timestamp("2000-01-04"), 2.0, 1.0, 1.0, 1.0, 1.0, 100),
    ]
    rows += [
        make_quote("a", "2000-01-03", None, None),
        make_quote(None, "2000-01-03", 1),
        make_quote("A", None, 1),
    ]
    rows += [make_quote("", "2000-01-03", price, 2**63 - 1) for price in (1, 2)]
    expected = [
        ("A", day("2000-01-03"), 5, 4.0, 6.0, -1.0, 6.0, 15),
        ("A", day("2000-01-04"), 2, 1.0, 1.0, 1.0, 1.0, 200),
        ("a", day("2000-01-03"), 1, None, None, None, None, None),
        ("", day("2000-01-03"), 2, 1.0, 2.0, 1.0, 2.0, None),
    ]
    assert_rows_equal(
        build_daily_bars(frame(spark, rows * 2, schemas.PRICES_SCHEMA)), expected
    )
    assert_rows_equal(build_daily_bars(frame(spark, [], schemas.PRICES_SCHEMA)), [])


def test_daily_bars_normalize_negative_zero(spark, any_route):
    (bar,) = build_daily_bars(
        frame(
            spark,
            [make_quote("A", "2000-01-03", p) for p in (-0.0, 0.0)],
            schemas.PRICES_SCHEMA,
        )
    ).collect()
    assert bar.n_quotes == 1
    assert [math.copysign(1, price) for price in bar[3:7]] == [1] * 4


def test_audit_shuffles_unskewed_rows_once_then_only_aggregates(spark, sample_tables):
    plan = get_executed_plan(audit_price_quality(Tables(spark, sample_tables).prices))
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", re.sub(r"#\d+", "", plan)
    )
    assert shuffle_keys == ["ticker", "ticker, quoted_at"]
    assert plan.count("Sort [") == plan.count("FileScan") == 1
    assert not re.search(r"keys=\[[^]]*quoted_at", plan)


def test_audit_handles_edge_cases_regardless_of_skew(spark, any_route):
    closes = {
        ("A", "2000-01-03"): [NAN, NAN, None, None, INF, 1],
        ("A", "2000-01-04"): [3, 1, 2, 1, -INF],
        ("A", "2000-01-05"): [0.0, -0.0],
        ("A", None): [1, 2, 2],
        ("", "2000-01-03"): [-1],
        (None, "2000-01-03"): [1, 2],
        (None, None): [1, 1, 2],
    }
    rows = [
        make_quote(*key, close) for key, values in closes.items() for close in values
    ]
    rows += [
        ("a", parse_timestamp("2000-01-03"), 1.0, 1.0, 1.0, 2.0, 1.0, volume)
        for volume in (-1, -2, None)
    ]
    expected = [
        ("A", 16, 3, 6, 2, 0, 0, 5, 1),
        ("", 1, 0, 0, 1, 0, 0, 0, 0),
        (None, 5, 3, 0, 0, 0, 0, 1, 1),
        ("a", 3, 0, 0, 0, 3, 2, 0, 0),
    ]
    assert_rows_equal(
        audit_price_quality(frame(spark, rows, schemas.PRICES_SCHEMA)), expected
    )
    assert_rows_equal(audit_price_quality(frame(spark, [], schemas.PRICES_SCHEMA)), [])
