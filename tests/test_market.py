"""Tests for returns, indices and distributions, using hand-computed cases, brute-force references and error bounds."""

import bisect
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from brickbeta import schemas
from brickbeta.errors import MissingBaseMonthError
from brickbeta.operators.returns import compute_monthly_returns
from brickbeta.plans.index_variants import build_repeat_sales_index
from brickbeta.plans.market_index import (
    compare_indices,
    market_index,
    write_comparison,
    write_market_index,
    write_monthly_csv,
    write_returns,
)
from brickbeta.queries import assets, market
from brickbeta.queries.market_sql import INDEX_ROUTE_CTES
from brickbeta.queries.shared_sql import QUOTES_CTE, RETURNS_CTES
from tests.support import (
    assert_rows_equal,
    day,
    frame,
    make_index_df,
    read_output_lines,
    month_after,
    make_prices_df,
    make_quote,
    collect_rows,
    run_sql,
)


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def make_returns_df(spark, returns_pct, start_month):
    rows = [
        (month_after(start_month, offset), float(pct))
        for offset, pct in enumerate(returns_pct)
    ]
    return frame(spark, rows, "month date, monthly_return_pct double")


def is_approx_quantile(sorted_values, value, probability):
    """Return whether ``value`` is in the list within 1% rank error (plus one position) of the target quantile."""
    min_rank = bisect.bisect_left(sorted_values, value) + 1
    max_rank = bisect.bisect_right(sorted_values, value)
    target_rank = probability * len(sorted_values)
    tolerance = 0.01 * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank <= target_rank + tolerance
        and max_rank >= target_rank - tolerance
    )


def test_monthly_returns_use_last_valid_quote(spark):
    quotes = [
        ("2000-01-03", 90),
        ("2000-01-28", 100),
        ("2000-01-31", 0),
        ("2000-02-29", 105),
        ("2000-02-29", 110),
    ]
    prices_df = frame(
        spark,
        [make_quote("A", *row) for row in [*quotes, ("2000-04-28", 99), (None, 500)]],
        schemas.PRICES_SCHEMA,
    )
    assert_rows_equal(
        compute_monthly_returns(prices_df),
        [("A", day("2000-02-01"), 10.0), ("A", day("2000-04-01"), -10.0)],
    )


def test_rebases_months_before_base_month(spark):
    index_df = market_index(make_returns_df(spark, [10, -10, 20, -25], "1999-12"))
    assert [
        row.stock_index for row in index_df.orderBy("month").collect()
    ] == pytest.approx([1000 / 9, 100, 120, 90])
    comparison_df = compare_indices(
        index_df, make_index_df(spark, [200, 210, None, 230])
    )
    assert_rows_equal(
        comparison_df,
        [(day("2000-01-01"), 100.0, 100.0), (day("2000-02-01"), 120.0, 105.0)],
    )


def test_compares_stored_index_with_different_base_month(spark, tmp_path):
    index_path = str(tmp_path / "index")
    housing_path = tmp_path / "housing.csv"
    write_monthly_csv(
        market_index(make_returns_df(spark, [10, 25], "2000-01")), index_path
    )
    housing_path.write_text("observation_date,HPI\n2000-01-01,150\n2000-02-01,200\n")
    comparison_df = write_comparison(
        spark,
        index_path,
        str(housing_path),
        str(tmp_path / "comparison"),
        base="2000-02",
    )
    assert_rows_equal(
        comparison_df,
        [(day("2000-01-01"), 80.0, 75.0), (day("2000-02-01"), 100.0, 100.0)],
    )


def test_missing_or_zero_base_raises_descriptive_error(spark):
    returns_df = make_returns_df(spark, [1, 2], "2000-01")
    with pytest.raises(MissingBaseMonthError, match="1990-01"):
        market_index(returns_df, base="1990-01")
    with pytest.raises(MissingBaseMonthError, match="housing_index"):
        compare_indices(market_index(returns_df), make_index_df(spark, [0, 1]))


def test_stage_output_is_sorted_by_month_and_not_written_without_base_month(
    spark, tmp_path
):
    returns_path = str(tmp_path / "returns")
    index_path = tmp_path / "index"
    write_returns(make_prices_df(spark, {"A": [8, 16, 8, 12]}, "1999-11"), returns_path)
    assert read_output_lines(returns_path) == [
        "month,monthly_return_pct",
        "1999-12,100.0",
        "2000-01,-50.0",
        "2000-02,50.0",
    ]
    with pytest.raises(MissingBaseMonthError):
        write_market_index(spark, returns_path, str(index_path), base="2010-01")
    assert not index_path.exists()
    write_market_index(spark, returns_path, str(index_path))
    expected_lines = [
        "1999-12,100.0,200.0",
        "2000-01,-50.0,100.0",
        "2000-02,50.0,150.0",
    ]
    assert read_output_lines(index_path) == [
        "month,avg_return,stock_index",
        *expected_lines,
    ]


def test_approx_iqr_bounds_only_affect_borderline_returns(spark, folder):
    returns = collect_rows(
        run_sql(
            folder,
            f"WITH {INDEX_ROUTE_CTES} SELECT ticker, strftime(month, '%Y-%m'), pct FROM returns",
        )
    )
    sorted_returns = sorted(row[2] for row in returns)
    n = len(returns)

    def filter_by_iqr(q1_rank, q3_rank):
        q1 = sorted_returns[q1_rank - 1]
        q3 = sorted_returns[q3_rank - 1]
        return {
            row
            for row in returns
            if q1 - 1.5 * (q3 - q1) <= row[2] <= q3 + 1.5 * (q3 - q1)
        }

    actual = collect_rows(market.clean_monthly_returns(spark, folder))
    strict_inliers = filter_by_iqr(math.floor(0.26 * n + 1), math.ceil(0.74 * n - 1))
    lenient_inliers = filter_by_iqr(math.ceil(0.24 * n - 1), math.floor(0.76 * n + 1))
    assert (
        len(actual) == len(set(actual))
        and strict_inliers <= set(actual) <= lenient_inliers
    )


def test_approx_quartiles_are_within_rank_tolerance(spark, folder):
    period_returns = defaultdict(list)
    for month, pct in collect_rows(
        run_sql(
            folder, f"WITH {RETURNS_CTES} SELECT month, pct FROM returns ORDER BY pct"
        )
    ):
        period_returns["all"].append(pct)
        period_returns[str(month.year)].append(pct)
    rows = market.approx_return_quartiles(spark, folder).collect()
    assert sorted(row.period_name for row in rows) == sorted(period_returns)
    for period, n, q1, q3, lower, upper in rows:
        assert (
            n == len(period_returns[period])
            and is_approx_quantile(period_returns[period], q1, 0.25)
            and is_approx_quantile(period_returns[period], q3, 0.75)
        )
        assert (lower, upper) == (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))


def test_approx_market_activity_is_within_error_bounds(spark, folder):
    period_quotes = defaultdict(list)
    for month, *row in collect_rows(
        run_sql(folder, f"WITH {QUOTES_CTE} SELECT month, ticker, volume FROM quotes")
    ):
        for period in ("all", f"{month:%Y}", f"{month:%Y-%m}"):
            period_quotes[period].append(row)
    rows = assets.approx_market_activity(spark, folder).collect()
    assert sorted(row.period_name for row in rows) == sorted(period_quotes)
    for period, n_rows, n_assets, median, p99 in rows:
        tickers = {ticker for ticker, _ in period_quotes[period]}
        volumes = sorted(
            volume for _, volume in period_quotes[period] if volume and volume > 0
        )
        assert n_rows == len(period_quotes[period]) and abs(
            n_assets - len(tickers)
        ) <= max(2, 0.05 * len(tickers))
        assert is_approx_quantile(volumes, median, 0.5) and is_approx_quantile(
            volumes, p99, 0.99
        )


def test_iterative_outlier_trimming_matches_brute_force(spark, folder, as_if_large):
    remaining = [
        row[0]
        for row in collect_rows(
            run_sql(folder, f"WITH {RETURNS_CTES} SELECT pct FROM returns ORDER BY pct")
        )
    ]
    expected = []
    while not expected or expected[-1][-1]:
        q1, q3 = (
            remaining[math.ceil(probability * len(remaining)) - 1]
            for probability in (0.25, 0.75)
        )
        lower, upper = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        inliers = [value for value in remaining if lower <= value <= upper]
        expected.append(
            (
                len(expected) + 1,
                len(remaining),
                q1,
                q3,
                lower,
                upper,
                len(remaining) - len(inliers),
            )
        )
        remaining = inliers
    assert_rows_equal(market.trim_outliers_until_stable(spark, folder), expected)


def test_repeat_sales_index_matches_least_squares_fit(spark, folder):
    query = f"WITH {RETURNS_CTES} SELECT prev_month, month, ln(price / prev_price) FROM returns WHERE ticker <> 'APART'"
    pairs = collect_rows(run_sql(folder, query))
    pair_counts = Counter(month for pair in pairs for month in pair[:2])
    month_to_column = {
        month: column
        for column, month in enumerate(pair_counts.keys() - {day("2000-01-01")})
    }
    design = np.zeros((len(pairs), len(month_to_column) + 1))
    for row, (prev_month, curr_month, _) in enumerate(pairs):
        (
            design[row, month_to_column.get(prev_month, -1)],
            design[row, month_to_column.get(curr_month, -1)],
        ) = (-1, 1)
    log_levels = [*np.linalg.lstsq(design[:, :-1], [pair[2] for pair in pairs])[0], 0]
    expected = [
        (
            f"{month:%Y-%m}",
            n,
            100 * math.exp(log_levels[month_to_column.get(month, -1)]),
        )
        for month, n in pair_counts.items()
    ]
    assert_rows_equal(market.gap_aware_market_index(spark, folder), expected)


def test_repeat_sales_index_is_empty_without_price_pair_in_base_month(spark):
    assert build_repeat_sales_index(
        make_prices_df(spark, {"SKIPS": [1, None, 2], "ONCE": [None, 5]}, "1999-12")
    ).isEmpty()
