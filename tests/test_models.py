"""Test models against brute-force results where the solution is unique, and against held-out data otherwise."""

import datetime
import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, to_date, when

from brickbeta import schemas
from brickbeta.errors import JobError
from brickbeta.models import climate, sensitivity
from brickbeta.models.anomalies import score_quotes
from brickbeta.models.climate import market_regimes
from brickbeta.models.clusters import cluster_assets
from brickbeta.models.factors import impute_returns, compute_leading_factor
from brickbeta.models.forecast import forecast_housing
from brickbeta.models.neighbours import find_similar_assets
from brickbeta.models.sectors import classify_sectors
from brickbeta.operators.histories import HistoryMatrix, build_unit_return_vectors
from brickbeta.plans.peers import find_comovement_groups, compute_peer_correlations
from brickbeta.queries import modelling
from brickbeta.queries.assets_sql import COMOVEMENT_GROUPS, PEER_CORRELATIONS
from brickbeta.queries.shared_sql import CORRELATIONS_CTES, HOUSING_CTE, RETURNS_CTES
from brickbeta.sources.tables import Tables
from tests.awkward_tables import random_walk
from tests.support import (
    NAN,
    assert_rows_equal,
    frame,
    make_index_df,
    make_prices_df,
    run_sql,
    settings,
)

OTHER_PARTITIONING = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
}


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def load_unit_vectors(folder):
    returns = run_sql(
        folder, f"WITH {RETURNS_CTES} SELECT ticker, month, pct FROM returns"
    ).to_pandas()
    matrix = returns.pivot(index="ticker", columns="month", values="pct")
    matrix = matrix[(matrix.count(axis=1) >= 12) & (matrix.std(axis=1) >= 1e-12)]
    matrix = matrix.sub(matrix.mean(axis=1), axis=0).fillna(0)
    return matrix.div(np.linalg.norm(matrix, axis=1), axis=0)


def load_pairs_by_ticker(folder):
    pairs = run_sql(
        folder, f"WITH {CORRELATIONS_CTES} SELECT ticker, x, y FROM pairs"
    ).to_pandas()
    return {
        ticker: (group.x.to_numpy(), group.y.to_numpy())
        for ticker, group in pairs.groupby("ticker")
        if len(group) >= 12
    }


def test_peers_and_groups_match_sql_with_small_block_size(spark, folder):
    tables = Tables(spark, folder)
    assert_rows_equal(
        compute_peer_correlations(tables.prices, tables.listings, block_size=3),
        run_sql(folder, PEER_CORRELATIONS),
    )
    assert_rows_equal(
        find_comovement_groups(tables.prices, tables.listings, block_size=3),
        run_sql(folder, COMOVEMENT_GROUPS),
    )


def test_huber_fit_solves_its_estimating_equations(spark, folder):
    fits = {
        row.ticker: row
        for row in modelling.robust_housing_beta(spark, folder).collect()
    }
    for ticker, (asset, housing) in load_pairs_by_ticker(folder).items():
        design = np.column_stack([np.ones_like(housing), housing])
        ols_coefs = np.linalg.lstsq(design, asset)[0]
        scale = np.abs(asset - design @ ols_coefs).mean()
        assert (ticker in fits) == (scale > 1e-9)
        if fit := fits.pop(ticker, None):
            residuals = asset - design @ [fit.robust_alpha, fit.robust_beta]
            inliers = design[np.abs(residuals) <= 1.5 * scale]
            newton_step = np.linalg.solve(
                inliers.T @ inliers,
                design.T @ residuals.clip(-1.5 * scale, 1.5 * scale),
            )
            assert np.abs(newton_step).max() < 1e-7
            assert (fit.n_months, fit.ols_beta) == (
                len(asset),
                pytest.approx(ols_coefs[1], abs=1e-8),
            )
    assert not fits


def test_bootstrap_bounds_fall_within_expected_quantiles(spark, folder):
    pairs = load_pairs_by_ticker(folder)
    rng = np.random.default_rng(1)
    rows = modelling.bootstrap_correlation_intervals(spark, folder).collect()
    expected = run_sql(
        folder,
        f"WITH {CORRELATIONS_CTES} SELECT * FROM correlations WHERE pearson_r IS NOT NULL",
    )
    assert_rows_equal([row[:3] for row in rows], expected)
    in_range = []
    for row in rows:
        indices = rng.integers(row.n_months, size=(5000, row.n_months))
        x, y = (
            series[indices] - series[indices].mean(axis=1, keepdims=True)
            for series in pairs[row.ticker]
        )
        has_variance = np.minimum(x.std(axis=1), y.std(axis=1)) >= 1e-12
        correlations = (x * y).mean(axis=1)[has_variance] / (
            x.std(axis=1) * y.std(axis=1)
        )[has_variance]
        low_min, low_max, high_min, high_max = np.quantile(
            correlations, [0.005, 0.05, 0.95, 0.995]
        )
        in_range.append(
            low_min <= row.r_low <= low_max and high_min <= row.r_high <= high_max
        )
    assert np.mean(in_range) >= 0.95
    with settings(spark, OTHER_PARTITIONING):
        assert_rows_equal(
            modelling.bootstrap_correlation_intervals(spark, folder), rows
        )


def test_leading_factor_is_the_first_singular_vector(spark, folder):
    vectors = load_unit_vectors(folder)
    loadings = vectors @ np.linalg.svd(vectors, full_matrices=False).Vh[0]
    loadings *= np.sign(loadings.sum())
    expected = [
        (ticker, loading, float((loadings**2).mean()))
        for ticker, loading in loadings.items()
    ]
    assert_rows_equal(
        modelling.leading_return_factor(spark, folder).drop("n_returns"), expected
    )


def test_leading_factor_excludes_assets_with_overflowing_returns(spark):
    vectors = build_unit_return_vectors(
        make_prices_df(spark, {"A": random_walk(1)[:20], "HUGE": [5e-324, 1e308] * 10})
    )
    assert_rows_equal(compute_leading_factor(vectors), [("A", 19, 1.0, 1.0)])


def check_neighbours(neighbours, vectors):
    similarity = (vectors @ vectors.T).mask(np.eye(len(vectors), dtype=bool), -9)
    top5_cutoff = dict(zip(vectors.index, np.sort(similarity, axis=1)[:, -5]))
    assert sorted((row.ticker, row.rank_no) for row in neighbours) == [
        (t, n) for t in vectors.index for n in range(1, 6)
    ]
    assert len({(row.ticker, row.neighbour) for row in neighbours}) == len(neighbours)
    assert all(
        abs(row.similarity - similarity.at[row.ticker, row.neighbour]) < 1e-12
        for row in neighbours
    )
    assert (
        np.mean(
            [row.similarity >= top5_cutoff[row.ticker] - 1e-9 for row in neighbours]
        )
        >= 0.8
    )


def test_approx_similar_assets_meets_recall_threshold(spark, folder):
    check_neighbours(
        modelling.approx_similar_assets(spark, folder).collect(),
        load_unit_vectors(folder),
    )


def test_recall_holds_with_many_small_cells(spark, large_sample_tables):
    vectors = build_unit_return_vectors(Tables(spark, large_sample_tables).prices)
    result = find_similar_assets(vectors, n_cells=60, block_size=16)
    check_neighbours(
        result.neighbours.collect(), load_unit_vectors(large_sample_tables)
    )


def make_synthetic_market(spark, n_assets):
    """Simulate 20 years of returns driven by eight sectors and small industries, as an array and a HistoryMatrix."""
    rng = np.random.default_rng(0)
    industry_ids = rng.integers(n_assets // 20, size=n_assets)
    sector_factors, industry_factors, noise = (
        rng.normal(size=(n, 240)) for n in (8, n_assets // 20, n_assets)
    )
    points = (
        0.6 * sector_factors[industry_ids % 8]
        + 0.6 * industry_factors[industry_ids]
        + noise
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    columns = {
        "ticker": list(map(str, range(n_assets))),
        "months": [np.arange(240)] * n_assets,
        "values": [*points],
    }
    return points, HistoryMatrix.store(spark.createDataFrame(pa.table(columns)))


def test_fraction_of_pairs_compared_decreases_with_asset_count(spark):
    compared_fractions = []
    for n_assets in (500, 6000):
        points, vectors = make_synthetic_market(spark, n_assets)
        top5_cutoff = np.array(
            [np.partition(points @ point, -6)[-6] for point in points]
        )
        result = find_similar_assets(vectors)
        rows = result.neighbours.collect()
        assert len(rows) == 5 * n_assets
        assert (
            np.mean(
                [row.similarity >= top5_cutoff[int(row.ticker)] - 1e-9 for row in rows]
            )
            >= 0.8
        )
        compared_fractions.append(result.n_compared / n_assets**2)
    assert (
        compared_fractions[1] < compared_fractions[0] / 2
        and compared_fractions[1] < 0.2
    )


def kmeans_cost(points, seed):
    centroids = np.random.default_rng(seed).choice(points, 8, replace=False)
    for _ in range(50):
        labels = (points @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in range(8)]
        )
    return ((points - centroids[labels]) ** 2).sum()


def test_clustering_cost_is_close_to_best_kmeans_restart(spark, large_sample_tables):
    vectors = load_unit_vectors(large_sample_tables)
    rows = modelling.cluster_assets(spark, large_sample_tables).collect()
    clusters = (
        pd.DataFrame(rows, columns=["ticker", "number", "distance"])
        .set_index("ticker")
        .loc[vectors.index]
    )
    centroids = vectors.groupby(clusters.number).transform("mean")
    assert np.allclose(
        clusters.distance,
        np.linalg.norm(vectors - centroids, axis=1),
        rtol=0,
        atol=1e-12,
    )
    assert list(clusters.number.unique()) == list(range(1, 9))

    max_cost = 1.05 * min(kmeans_cost(vectors.to_numpy(), seed) for seed in range(10))
    assert (clusters.distance**2).sum() <= max_cost
    with settings(spark, OTHER_PARTITIONING):
        assert_rows_equal(modelling.cluster_assets(spark, large_sample_tables), rows)


def test_clustering_has_low_cost_and_is_deterministic_at_scale(spark):
    points, vectors = make_synthetic_market(spark, 6000)
    rows = cluster_assets(vectors).collect()
    assert sum(row.distance**2 for row in rows) <= 1.05 * min(
        kmeans_cost(points, seed) for seed in range(10)
    )
    assert_rows_equal(
        cluster_assets(HistoryMatrix.store(vectors.rows.repartition(3))), rows
    )


@pytest.mark.parametrize("n_distinct", [1, 3])
def test_duplicates_share_a_cluster_and_small_inputs_return_all_neighbours(
    spark, n_distinct
):
    series = {
        f"T{n}": random_walk(n % n_distinct)[:20] for n in range(2 * n_distinct - 1)
    }
    vectors = build_unit_return_vectors(make_prices_df(spark, series))
    expected = [(ticker, n % n_distinct + 1, 0.0) for n, ticker in enumerate(series)]
    assert_rows_equal(cluster_assets(vectors), expected)
    all_pairs = [
        (ticker, other) for ticker in series for other in series if other != ticker
    ]
    assert_rows_equal(
        find_similar_assets(vectors, n_cells=3).neighbours.select(
            "ticker", "neighbour"
        ),
        all_pairs,
    )


def test_sector_classifier_beats_majority_class_baseline(spark, large_sample_tables):
    rows = modelling.classify_asset_sector(spark, large_sample_tables).collect()
    assert all(
        row.predicted_sector and row.fold == sum(map(ord, row.ticker)) % 5
        for row in rows
    )
    labelled = [row for row in rows if row.known_sector]
    baseline_errors = len(labelled) - max(
        Counter(row.known_sector for row in labelled).values()
    )
    assert (
        sum(row.known_sector != row.predicted_sector for row in labelled)
        <= baseline_errors / 2
    )


def test_sector_cross_validation_has_no_label_leakage(spark):
    series = {
        "A": random_walk(1)[:40],
        "F": random_walk(1)[:40],
        "B": random_walk(1)[:40],
        "C": [None] * 50 + random_walk(2)[:40],
    }
    listings = [
        (ticker, None, "equity", "banks" if ticker in "AF" else None)
        for ticker in series
    ]
    result = classify_sectors(
        make_prices_df(spark, series), frame(spark, listings, schemas.LISTINGS_SCHEMA)
    )
    expected = [
        ("A", 0, "banks", None),
        ("F", 0, "banks", None),
        ("B", 1, None, "banks"),
        ("C", 2, None, "banks"),
    ]
    assert_rows_equal(result, expected)


def test_imputation_beats_the_monthly_median(spark, large_sample_tables):
    statement = f"WITH {RETURNS_CTES} SELECT ticker, strftime(month, '%Y-%m') AS month, pct, months_spanned FROM returns"
    returns = run_sql(large_sample_tables, statement).to_pandas()
    result = (
        modelling.impute_missing_returns(spark, large_sample_tables)
        .toArrow()
        .to_pandas()
    )
    assert (
        result.actual_pct.isna().sum()
        == returns.query("months_spanned > 1").months_spanned.sum()
    )
    merged = returns.query("months_spanned == 1").merge(result, how="left")
    held_out = merged[merged.actual_pct.notna()]
    training = merged[merged.actual_pct.isna()]
    medians = held_out.month.map(training.groupby("month").pct.median()).fillna(0)
    assert np.isfinite(result.estimated_pct).all() and len(held_out) >= 5000
    assert (held_out.pct - held_out.estimated_pct).abs().mean() < (
        held_out.pct - medians
    ).abs().mean()


def test_imputation_fills_gaps_and_ignores_held_out_values(spark):
    def impute(jump_factor):
        series = {f"T{n}": random_walk(n)[:30] for n in range(12)}
        series["T0"] = [
            *series["T0"][:10],
            *(price * jump_factor for price in series["T0"][10:]),
        ]
        series["GAP"] = [1, None, 3]
        return impute_returns(
            make_prices_df(spark, series),
            expr("ticker = 'T0' AND month = DATE '2000-11-01'"),
        )

    assert sorted((row.ticker, row.month.month) for row in impute(1).collect()) == [
        ("GAP", 2),
        ("GAP", 3),
        ("T0", 11),
    ]
    assert_rows_equal(impute(1).drop("actual_pct"), impute(4).drop("actual_pct"))


def test_forecast_beats_baseline_without_lookahead_bias(spark, sample_tables):
    tables = Tables(spark, sample_tables)
    forecasts = forecast_housing(tables.prices, tables.index)
    _, actual, baseline, predicted = (
        np.array(column) for column in zip(*forecasts.collect())
    )
    assert np.linalg.norm(actual - predicted) <= 0.9 * np.linalg.norm(actual - baseline)

    def triple_from_june_2012(df, time_col, value_col):
        return df.withColumn(
            value_col,
            col(value_col) * when(to_date(time_col) >= "2012-06-01", 3).otherwise(1),
        )

    perturbed = forecast_housing(
        triple_from_june_2012(tables.prices, "quoted_at", "adj_close"),
        triple_from_june_2012(tables.index, "month", "index_value"),
    )
    assert_rows_equal(
        *(
            df.where("month <= '2012-06-01'").drop("actual_pct")
            for df in (forecasts, perturbed)
        )
    )


@pytest.mark.parametrize("n_training_months", [0, 1, 2])
def test_forecast_handles_minimal_training_data(spark, n_training_months):
    index = make_index_df(spark, [100, 101, 103, 102, 104, 105], first="2000-01")
    rows = forecast_housing(
        make_prices_df(spark, {}), index, first_month=f"2000-0{2 + n_training_months}"
    ).collect()
    assert len(rows) == (5 - n_training_months if n_training_months else 0)
    assert np.isfinite([row.predicted_pct for row in rows]).all()


def test_detects_simulated_market_regimes(spark):
    rng = random.Random(0)
    true_regimes = ["boom"] * 36 + ["crisis"] * 24 + ["recovery"] * 36 + ["boom"] * 24
    drift = {"boom": 0.03, "recovery": 0.005, "crisis": -0.03}

    def simulate_levels(drift_scale, sigma):
        return np.cumprod(
            [
                100,
                *(
                    1 + rng.gauss(drift_scale * drift[regime], sigma)
                    for regime in true_regimes
                ),
            ]
        ).tolist()

    prices = make_prices_df(
        spark, {f"T{n}": simulate_levels(1, 0.05) for n in range(15)}
    )
    detected = (
        market_regimes(prices, make_index_df(spark, simulate_levels(0.3, 0.003)))
        .orderBy("month")
        .collect()
    )
    assert len(detected) == len(true_regimes) + 1
    assert (
        np.mean(
            [row.regime == regime for row, regime in zip(detected[1:], true_regimes)]
        )
        > 0.95
    )
    assert (
        market_regimes(
            make_prices_df(spark, {"A": [1]}), make_index_df(spark, [])
        ).count()
        == 1
    )


def test_classifies_injected_anomalies(spark):
    anomalies = {
        0: "bad_tick",
        20: "bad_tick",
        40: "split",
        60: "real_move",
        70: "invalid",
        99: "unconfirmed",
    }
    rows = []
    for n, level in enumerate(random_walk("daily", 0.01)[:100]):
        adj_close = (
            level
            * (1.5 if n >= 60 else 1)
            * {0: 100, 20: 100, 70: NAN, 99: 2}.get(n, 1)
        )
        quoted_at = datetime.datetime(2001, 1, 1, 16) + datetime.timedelta(days=n)
        rows.append(("A", quoted_at, adj_close, adj_close * (2 if n < 40 else 1)))
    expected = [(row[1], anomalies.get(n, "normal")) for n, row in enumerate(rows)]
    intraday_time = rows[30][1].replace(hour=10)
    scored = score_quotes(
        frame(spark, [*rows, ("A", intraday_time, 0.5, 1.0)], schemas.PRICES_SCHEMA)
    )
    assert_rows_equal(
        scored.select("quoted_at", "verdict"), [*expected, (intraday_time, "bad_tick")]
    )


def test_flags_short_bad_tick_runs_and_marks_final_jump_unconfirmed(spark):
    factors = {
        20: 100,
        21: 100,
        40: 100,
        41: 100,
        42: 100,
        60: 0.01,
        61: 0.01,
        62: 0.01,
        79: 100,
    }
    verdicts = dict.fromkeys(factors, "bad_tick") | {79: "unconfirmed"}
    rows, expected = [], []
    for n, level in enumerate(random_walk("daily", 0.01)[:80]):
        quoted_at, close = datetime.datetime(2001, 1, 1) + datetime.timedelta(
            days=n
        ), level * factors.get(n, 1)
        rows += [
            ("BOTH", quoted_at, close, close),
            ("CLOSE ONLY", quoted_at, level, close),
        ]
        expected += [
            (ticker, quoted_at, verdicts.get(n, "normal"))
            for ticker in ("BOTH", "CLOSE ONLY")
        ]
    assert_rows_equal(
        score_quotes(frame(spark, rows, schemas.PRICES_SCHEMA)).select(
            "ticker", "quoted_at", "verdict"
        ),
        expected,
    )


def test_fit_raises_when_not_converged(monkeypatch):
    monkeypatch.setattr(sensitivity, "_MAX_FIT_STEPS", 1)
    monkeypatch.setattr(climate, "_MAX_STEPS", 1)
    values = np.random.default_rng(0).standard_t(2, size=(3, 1, 40))
    with pytest.raises(JobError, match="did not settle"):
        sensitivity._fit_huber_regression(values[0], values[1], np.ones((1, 40)), 1.5)
    with pytest.raises(JobError, match="did not settle"):
        climate._fit_regime_probabilities(values[:, 0].T)


def test_tracking_portfolio_satisfies_optimality_conditions(spark, large_sample_tables):
    statement = f"""
        WITH {RETURNS_CTES}, {HOUSING_CTE}
        SELECT ticker, asset_class, strftime(month, '%Y-%m') AS month, pct, y * 100 AS target
        FROM returns JOIN housing_changes USING (month) LEFT JOIN asset_listings USING (ticker)
        WHERE months_spanned = 1"""
    rows = run_sql(large_sample_tables, statement).to_pandas()
    target = rows.groupby("month").target.first()
    returns = rows.query("asset_class == 'equity'").pivot(
        index="month", columns="ticker", values="pct"
    )
    returns = returns.reindex(target.index)
    train_mask = target.index < "2010-01"
    returns = returns.loc[:, returns[train_mask].count() >= 100].fillna(0)

    result = (
        modelling.housing_tracking_portfolio(spark, large_sample_tables)
        .toArrow()
        .to_pandas()
        .set_index("ticker")
    )
    assert sorted(result.index) == list(returns.columns)
    weights = result.weight[returns.columns]
    residuals = returns @ weights - target
    gradient = residuals[train_mask] @ returns[train_mask] / train_mask.sum() + weights
    assert weights.min() == 0 and weights.sum() == pytest.approx(1, abs=1e-9)
    assert gradient[weights > 0].max() - gradient.min() < 1e-6
    tracking_errors = [
        np.sqrt((residuals[mask] ** 2).mean()) for mask in (train_mask, ~train_mask)
    ]
    assert np.allclose(
        result[["train_error", "test_error"]], tracking_errors, rtol=0, atol=1e-9
    )
