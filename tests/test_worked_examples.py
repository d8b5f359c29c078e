"""Tests on small synthetic datasets with hand-calculated results, mostly covering boundary conditions."""

import itertools
import math
import operator

import pytest

from brickbeta import schemas
from brickbeta.models.sensitivity import fit_factor_model
from brickbeta.models.tracking import run_cointegration_test
from brickbeta.operators.series import format_month_columns
from brickbeta.plans import asset_history, file_audits, price_audits, price_master
from brickbeta.plans import correlation_variants as variants
from brickbeta.plans.correlation import build_housing_pairs
from brickbeta.plans.correlation_reports import summarize_correlations, rank_equities
from brickbeta.plans.index_variants import build_turnover_weighted_index
from brickbeta.plans.ingest import union_deliveries
from brickbeta.plans.market_index import find_divergence_episodes
from brickbeta.plans.releases import join_index_as_of
from brickbeta.sources.deliveries import ArchivedDelivery
from brickbeta.storage.catalog import create_scratch_database
from tests.support import (
    INF,
    NAN,
    make_archive_df,
    assert_rows_equal,
    day,
    frame,
    make_index_df,
    parse_timestamp,
    month_after,
    make_prices_df,
    make_quote,
)

# Twelve monthly changes of +/-10%. Each series has mean zero, and the two are uncorrelated.
ZIGZAG = [0.1, -0.1] * 6
SLOW_ZIGZAG = [0.1, 0.1, -0.1, -0.1] * 3
INVERSE_CHANGES = [-change for change in ZIGZAG]


def compound_changes(changes):
    return list(
        itertools.accumulate(
            (1 + change for change in changes), operator.mul, initial=100.0
        )
    )


@pytest.fixture
def quotes(spark):
    return lambda *rows: frame(
        spark, [make_quote(*row) for row in rows], schemas.PRICES_SCHEMA
    )


@pytest.fixture
def delivery(spark):
    return lambda files: ArchivedDelivery(make_archive_df(spark, files))


@pytest.fixture
def sectors(spark):
    return lambda **sector_by_ticker: frame(
        spark,
        [
            (ticker, None, "equity", sector)
            for ticker, sector in sector_by_ticker.items()
        ],
        schemas.LISTINGS_SCHEMA,
    )


def test_correlation_summary_thresholds(spark):
    rows = [
        ("A", 12, 0.2),
        ("B", 99, 0.9),
        ("C", 100, -0.19),
        ("D", 100, -0.5),
        ("E", 100, None),
    ]
    assert_rows_equal(
        summarize_correlations(frame(spark, rows, schemas.CORRELATIONS_SCHEMA)),
        [(5, 4, 1, 0.25, 2, -0.19)],
    )
    assert_rows_equal(
        summarize_correlations(frame(spark, [], schemas.CORRELATIONS_SCHEMA)),
        [(0, 0, 0, None, 0, None)],
    )


def test_equity_ranking_keeps_unlisted_tickers_and_breaks_ties_by_ticker(spark):
    rows = [
        ("B", 100, 0.5 + 1e-11),
        ("A", 100, 0.5),
        ("NEW", 100, 0.7),
        ("SHORT", 99, 0.9),
        ("FLAT", 100, None),
    ]
    rows += [("EUR-X", 100, 0.9), ("FUND", 100, 0.9)]
    listings = [
        ("A", None, "equity", "banks"),
        ("B", None, "equity", "banks"),
        ("FUND", None, "fund"),
    ]
    ranked_df = rank_equities(
        frame(spark, rows, schemas.CORRELATIONS_SCHEMA),
        frame(spark, listings, schemas.LISTINGS_SCHEMA),
    )
    assert_rows_equal(
        ranked_df,
        [
            ("NEW", None, 100, 0.7, 1, 1),
            ("A", "banks", 100, 0.5, 2, 1),
            ("B", "banks", 100, 0.5, 3, 2),
        ],
    )


def test_history_coverage_counts_gaps_and_flags_fewer_than_fifty_months(spark):
    prices = make_prices_df(
        spark,
        {
            "FULL": [1] * 50,
            "GAPS": [NAN, None, 1, None, None, None, *[1] * 47],
            "ONE": [1],
        },
    )
    expected = [
        ("FULL", 50, 0.5, 50, "2000-01", "2004-02", 0, 0, False),
        ("GAPS", 49, 0.49, 49, "2000-01", "2004-05", 4, 3, True),
        ("ONE", 1, 0.01, 1, "2000-01", "2000-01", 0, 0, True),
    ]
    assert_rows_equal(price_audits.compute_history_coverage(prices), expected)


def test_price_audit_counts_each_data_quality_issue(spark):
    rows = [make_quote("A", "2000-01-03", price) for price in (NAN, NAN, 1)] + [
        make_quote("A", "2000-01-04", p) for p in (0, 1)
    ]
    rows += [("A", None, 1.0, INF, 1.0, 2.0, 1.0, -1), (None,), (None,)]
    expected = [("A", 6, 1, 3, 1, 1, 1, 1, 1), (None, 2, 2, 2, 0, 0, 0, 1, 0)]
    assert_rows_equal(
        price_audits.audit_price_quality(frame(spark, rows, schemas.PRICES_SCHEMA)),
        expected,
    )


def test_stale_run_requires_five_days_and_ignores_missing_closes(quotes):
    prices = quotes(
        *(
            ("A", f"2000-01-{n:02}", p)
            for n, p in enumerate([2, 2, 2, 2, 0, 0, NAN, 0, 0, 0, 2], 1)
        )
    )
    assert_rows_equal(
        price_audits.find_stale_runs(prices),
        [("A", day("2000-01-05"), day("2000-01-10"), 5, 0.0)],
    )


def test_stale_runs_are_detected_when_adjacent_or_at_series_boundaries(quotes):
    closes_by_ticker = {"A": [1, 1, 2, 2, 2, 3, 1, 1], "B": [1, 1], "C": [1]}
    prices = quotes(
        *(
            (ticker, f"2000-01-{n:02}", p)
            for ticker, closes in closes_by_ticker.items()
            for n, p in enumerate(closes, 1)
        )
    )
    runs = price_audits.find_stale_runs(prices.union(prices), min_days=2)
    expected = [
        ("A", 1, 2, 2, 1.0),
        ("A", 3, 5, 3, 2.0),
        ("A", 7, 8, 2, 1.0),
        ("B", 1, 2, 2, 1.0),
    ]
    assert_rows_equal(
        runs.selectExpr(
            "ticker", "day(start_date)", "day(end_date)", "n_days", "close_price"
        ),
        expected,
    )


def test_control_totals_skip_first_and_blank_lines(delivery):
    files = {
        "a.csv": ["", "x", "x", " \r"],
        "b.csv": ["Date", ""],
        "c.txt": ["Date", "Date"],
    }
    assert_rows_equal(
        file_audits.compute_delivery_counts(delivery(files)), [(3, 8, 3, 1, 2)]
    )


def test_mismatched_value_widens_inferred_type_without_affecting_other_rows(delivery):
    lines = ["Date,Adj Close,a,b,c,d", f"2000-01-03,1,+{2**63 - 1},1,2000-01-03,"]
    lines += [f"2000-01-04 23:00:00-05:00,NaN,,{2**63}"]
    files = delivery({"A.csv": lines, "A.bak": lines})
    column_profiles = [
        ("timestamp", 2),
        ("string", 2),
        ("bigint", 1),
        ("double", 2),
        ("date", 1),
        ("string", 0),
    ]
    expected = [
        ("A.csv", n, name, *profile)
        for n, (name, profile) in enumerate(
            zip(lines[0].split(","), column_profiles), 1
        )
    ]
    assert_rows_equal(file_audits.infer_schemas(files), expected)
    assert_rows_equal(
        file_audits.read_prices_with_inferred_schema(files),
        [("A.csv", day("2000-01-03"), 1.0, "timestamp", "string")],
    )


@pytest.fixture
def raw_sources(spark, delivery):
    files = delivery(
        {"A.B.csv": ["Close,Date", "1,2000-01-03", "2,2000-01-04", "3,never"]}
    )
    exports = delivery(
        {
            "x.csv": [
                "header",
                '"A.B",2000-01-04 16:00:00,,2',
                "A.B,2000-01-04 09:00:00,,9",
            ]
        }
    )
    return (
        files,
        exports,
        frame(
            spark,
            [(1, "A.B,2000-01-03,,,,5,"), (2, "2000-01-01,100")],
            schemas.FEED_LINES_SCHEMA,
        ),
    )


def test_unioned_deliveries_are_reconciled_against_price_table(raw_sources, quotes):
    unioned_df = union_deliveries(*raw_sources)
    expected_closes = [("price_files", 3, 1.0), ("price_files", 4, 2.0)]
    expected_closes += [("exports", 4, 2.0), ("exports", 4, 9.0), ("feed", 3, 5.0)]
    assert_rows_equal(
        unioned_df.selectExpr("source", "day(trade_date)", "close_price"),
        expected_closes,
    )
    expected = [
        ("price_files", "A.B", 2, 1, 0),
        ("exports", "A.B", 1, 1, 0),
        ("feed", "A.B", 1, 0, 1),
    ]
    assert_rows_equal(
        price_audits.reconcile_deliveries(unioned_df, quotes(("A.B", "2000-01-03", 1))),
        expected,
    )


def test_price_master_resolves_conflicts_by_majority_then_source_priority(
    spark, raw_sources, quotes
):
    prices = quotes(
        ("A.B", "2000-01-03", 0), ("A.B", "2000-01-04", 7), ("A.B", "2000-01-05", 8)
    )
    database = create_scratch_database(spark)
    master_df = price_master.build_price_master(
        price_master.get_closes_by_source(prices, *raw_sources), database
    )
    expected = {
        3: (1.0, "files", 2, 1),
        4: (2.0, "files", 3, 2),
        5: (8.0, "table", 1, 1),
    }
    assert_rows_equal(
        master_df, [("A.B", day(f"2000-01-0{n}"), *row) for n, row in expected.items()]
    )
    assert database.read(price_master.DISPUTES_TABLE).count() == 5


def test_divergence_episodes_end_at_flat_month_or_reversal(spark):
    second_year_levels = [(110, 90), (120, 95), (100, 90), (110, 90), (90, 130)]
    rows = [
        (month_after("2000-01", n), float(stock), float(housing))
        for n, (stock, housing) in enumerate([(100, 100)] * 12 + second_year_levels)
    ]
    expected = [
        ("2001-01", "2001-02", "stocks_up", 2, 25.0),
        ("2001-04", "2001-04", "stocks_up", 1, 20.0),
        ("2001-05", "2001-05", "housing_up", 1, 40.0),
    ]
    comparison = frame(
        spark, rows, "month date, stock_index double, housing_index double"
    )
    assert_rows_equal(find_divergence_episodes(comparison), expected)


def test_returns_are_weighted_by_previous_month_turnover(quotes):
    prices = quotes(
        *[
            ("A", "1999-12-15", 10, 30),
            ("A", "2000-01-15", 11, 1),
            ("A", "2000-02-15", 13.2, 1),
        ],
        *[
            ("B", "1999-12-15", 100, 1),
            ("B", "2000-01-15", 130, 0),
            ("B", "2000-02-15", 169, 1),
        ],
    )
    expected = [("2000-01", 2, 15.0, 100.0), ("2000-02", 1, 20.0, 120.0)]
    assert_rows_equal(
        format_month_columns(build_turnover_weighted_index(prices)), expected
    )


def test_as_of_join_prefers_latest_month_over_revision_of_older_month(spark, quotes):
    release_events = [
        ("2000-01-01", "2000-03-01", 1.0),
        ("2000-02-01", "2000-04-01", 2.0),
    ]
    release_events += [("2000-01-01", "2000-05-01", 3.0)]
    releases = [
        (n, "NATIONAL", day(month), parse_timestamp(released_at), value)
        for n, (month, released_at, value) in enumerate(release_events)
    ] * 2
    expected_by_time = {
        "2000-02-29 23:59:59": None,
        "2000-03-01": 1.0,
        "2000-04-01": 2.0,
        "2009-01-01": 2.0,
    }
    joined_df = join_index_as_of(
        quotes(*(("A", time, 1) for time in expected_by_time)),
        frame(spark, releases, schemas.RELEASES_SCHEMA),
    )
    assert_rows_equal(
        joined_df.select("quoted_at", "index_value"),
        [(parse_timestamp(time), value) for time, value in expected_by_time.items()],
    )


def test_factor_model_recovers_known_loadings(spark):
    asset_returns = [
        0.01 + 2 * market - 0.5 * housing
        for market, housing in zip(SLOW_ZIGZAG, ZIGZAG)
    ]
    prices = make_prices_df(
        spark,
        {
            "A": compound_changes(asset_returns),
            "M": compound_changes(SLOW_ZIGZAG),
            "N": compound_changes(SLOW_ZIGZAG),
        },
    )
    expected = [
        ("A", 12, 1.0, 2.0, -0.5, 1.0),
        ("M", 12, 0.0, 1.0, 0.0, 1.0),
        ("N", 12, 0.0, 1.0, 0.0, 1.0),
    ]
    assert_rows_equal(
        fit_factor_model(prices, make_index_df(spark, compound_changes(ZIGZAG))),
        expected,
    )


def test_cointegration_with_known_residuals(spark):
    """Residuals 1, 1, -1, -1 have first differences 0, -2, 0, giving a mean reversion coefficient of -2/3 (standard error 2/3)."""
    log_housing_levels = [0, 1, 1, 0]
    residuals = [1, 1, -1, -1]
    prices = make_prices_df(
        spark,
        {
            "A": [
                math.exp(2 * level + residual)
                for level, residual in zip(log_housing_levels, residuals)
            ]
        },
    )
    result = run_cointegration_test(
        prices, make_index_df(spark, map(math.exp, log_housing_levels)), min_steps=3
    )
    assert_rows_equal(
        result, [("A", 3, 2.0, -2 / 3, -1.0, False, math.log(2) / math.log(3))]
    )


def test_lagged_correlation_detects_one_month_lead_for_asset_and_sector(spark, sectors):
    prices = make_prices_df(
        spark,
        {
            "A": compound_changes(SLOW_ZIGZAG),
            "B": compound_changes(SLOW_ZIGZAG),
            "C": compound_changes([5] * 11),
        },
    )
    index = make_index_df(spark, compound_changes([-0.1, *SLOW_ZIGZAG]))
    listings = sectors(A="banks", B="banks", C="banks")
    expected_lags = [(0, 12, 0.0, False), (1, 12, 1.0, True)]
    assert_rows_equal(
        variants.by_lag(prices, index),
        [(ticker, *lag) for ticker in "AB" for lag in expected_lags],
    )
    assert_rows_equal(
        variants.correlate_by_sector_and_lag(prices, index, listings),
        [("banks", *lag) for lag in expected_lags],
    )
    assert_rows_equal(
        variants.correlate_by_sector(prices, index, listings), [("banks", 3, 12, 0.0)]
    )


def test_period_and_rolling_correlations_detect_sign_reversal(spark):
    prices = make_prices_df(
        spark, {"A": compound_changes(ZIGZAG + INVERSE_CHANGES)}, first="2005-12"
    )
    index = make_index_df(spark, compound_changes(ZIGZAG * 2), first="2005-12")
    period_correlations = variants.correlate_by_period(
        build_housing_pairs(prices, index)
    )
    assert_rows_equal(
        period_correlations, [("A", "to_2006", 12, 1.0), ("A", "2007_2012", 12, -1.0)]
    )
    rolling_correlations = format_month_columns(
        variants.rolling(prices, index, window_months=12).filter("month(month) % 6 = 0")
    )
    assert_rows_equal(
        rolling_correlations,
        [
            ("A", "2006-12", 12, 1.0),
            ("A", "2007-06", 12, 0.0),
            ("A", "2007-12", 12, -1.0),
        ],
    )


def test_constant_growth_gives_perfect_level_correlation_and_null_change_correlation(
    spark,
):
    pairs = build_housing_pairs(
        make_prices_df(spark, {"A": compound_changes([1] * 12)}),
        make_index_df(spark, compound_changes([1] * 12)),
    )
    assert_rows_equal(
        variants.correlate_levels_and_changes(pairs), [("A", 12, 1.0, None)]
    )


def test_spearman_correlation_ignores_outlier_magnitude(spark):
    increasing_changes = [n / 100 for n in range(12)]
    prices = make_prices_df(
        spark, {"A": compound_changes([*increasing_changes[:-1], 99]), "B": [1] * 13}
    )
    pairs = build_housing_pairs(
        prices, make_index_df(spark, compound_changes(increasing_changes))
    )
    assert_rows_equal(
        variants.compute_spearman_correlations(pairs), [("A", 12, 1.0), ("B", 12, None)]
    )


def test_quarterly_correlation_averages_out_intra_quarter_noise(spark):
    prices = make_prices_df(
        spark,
        {
            "A": [
                level + noise
                for level in compound_changes(ZIGZAG)
                for noise in (30, -30, 0)
            ]
        },
    )
    housing = frame(
        spark,
        [
            (month_after("2000-01", 3 * n), v)
            for n, v in enumerate(compound_changes(ZIGZAG))
        ],
        schemas.HOUSING_SCHEMA,
    )
    assert_rows_equal(
        variants.correlate_by_horizon(prices, housing), [("A", "quarter", 12, 1.0)]
    )


def test_correlations_differ_by_seasonal_adjustment_and_vintage(spark):
    prices = make_prices_df(spark, {"A": compound_changes(ZIGZAG)})
    initial_levels = compound_changes(ZIGZAG)
    revised_levels = compound_changes(SLOW_ZIGZAG)
    seasonal_correlations = variants.correlate_by_seasonal_adjustment(
        prices,
        make_index_df(spark, initial_levels),
        make_index_df(spark, revised_levels),
    )
    assert_rows_equal(seasonal_correlations, [("A", 12, 1.0, 0.0)])
    released_at = parse_timestamp("2002-01-01")
    releases = [
        (n, "WEST", month_after("2000-01", n % 13), released_at, v)
        for n, v in enumerate(initial_levels + revised_levels)
    ]
    vintage_correlations = variants.correlate_by_series_and_vintage(
        prices, frame(spark, releases, schemas.RELEASES_SCHEMA)
    )
    assert_rows_equal(
        vintage_correlations,
        [("A", "WEST", "first", 12, 1.0), ("A", "WEST", "latest", 12, 0.0)],
    )


def test_backtest_assigns_three_assets_to_first_second_and_fourth_quintiles(spark):
    series = {
        "WITH": compound_changes([*ZIGZAG, 0.2, 0.4]),
        "APART": compound_changes(SLOW_ZIGZAG),
        "AGAINST": compound_changes([*INVERSE_CHANGES, -0.5]),
    }
    result = variants.run_quintile_backtest(
        make_prices_df(spark, series, "1999-12"),
        make_index_df(spark, compound_changes(ZIGZAG), "1999-12"),
    )
    assert_rows_equal(
        result,
        [(2000, 1, 1, -1.0, -0.5), (2000, 2, 1, 0.0, None), (2000, 4, 1, 1.0, 0.3)],
    )


def test_daily_bars_deduplicate_quotes_and_skip_missing_values(quotes):
    ticks = [
        ("09:00", NAN, -1),
        ("10:00", 5, 1),
        ("10:00", 4, 2),
        ("16:00", 6, 4),
        ("16:00", 6, 4),
        ("16:00", 0, 8),
    ]
    bars = asset_history.build_daily_bars(
        quotes(*(("A", f"2000-01-03 {time}", *values) for time, *values in ticks))
    )
    assert_rows_equal(bars, [("A", day("2000-01-03"), 5, 4.0, 6.0, 0.0, 6.0, 15)])


def test_forward_fill_annual_returns_rebasing_and_drawdown_on_short_history(spark):
    prices = make_prices_df(spark, {"A": [4, 8, 8, None, 2, 8]}, first="1999-11")
    expected_filled = [
        (11, 4.0, 0),
        (12, 8.0, 0),
        (1, 8.0, 0),
        (2, 8.0, 1),
        (3, 2.0, 0),
        (4, 8.0, 0),
    ]
    assert_rows_equal(
        asset_history.forward_fill_monthly_prices(prices).selectExpr(
            "month(month)", "price", "months_stale"
        ),
        expected_filled,
    )
    expected_returns = [
        ("A", 1999, 1, 2.0, math.log(2), 2.0),
        ("A", 2000, 3, 1.0, 0.0, 2.0),
    ]
    assert_rows_equal(asset_history.compute_annual_returns(prices), expected_returns)
    rebased_df = asset_history.rebase_against_housing(
        prices, make_index_df(spark, [50, 60, 100, 0])
    ).drop("ticker", "month")
    assert_rows_equal(
        rebased_df,
        [
            (50.0, None, None),
            *[(100.0, None, None)] * 2,
            (100.0, 100.0, 100.0),
            (25.0, 200.0, 12.5),
        ],
    )
    expected_drawdown = (
        "A",
        75.0,
        day("2000-01-01"),
        day("2000-03-01"),
        day("2000-04-01"),
    )
    assert_rows_equal(asset_history.compute_max_drawdowns(prices), [expected_drawdown])


def test_realized_volatility_sums_squared_log_returns_across_month_boundary(quotes):
    prices = quotes(
        ("A", "2000-01-31", 1),
        ("A", "2000-02-01", math.exp(3)),
        ("A", "2000-02-20", math.exp(-1)),
    )
    assert_rows_equal(
        format_month_columns(asset_history.realized_volatility(prices)),
        [("A", "2000-02", 2, 5.0, 4.0)],
    )


def test_corporate_action_detection_thresholds(spark):
    adjustment_factors = itertools.accumulate(
        [1.2, 0.8, 1.001, 0.999, 1 / 0.98, 0.9], operator.mul, initial=1.0
    )
    rows = [
        ("A", parse_timestamp(f"2000-01-0{n}"), 50 * factor, 50.0)
        for n, factor in enumerate(adjustment_factors, 1)
    ]
    actions = asset_history.detect_corporate_actions(
        frame(spark, rows, schemas.PRICES_SCHEMA)
    )
    expected = [
        (2, "split", None),
        (3, "reverse_split", None),
        (6, "dividend", 1.0),
        (7, "inconsistent", None),
    ]
    assert_rows_equal(
        actions.selectExpr("day(trade_date)", "kind", "dividend_amount"), expected
    )
