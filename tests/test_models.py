"""Test estimators and models on synthetic returns using brute force and held-out accuracy."""

from collections import Counter
from itertools import combinations, product
from statistics import mean, stdev

import numpy as np
import pandas as pd
import pytest

from tests.building import (
    CURRENT_RETURNS_SCHEMA,
    make_archived_tick,
    make_close_returns_df,
    date_at,
    make_df,
)
from tests.comparing import assert_rows_equal, assert_tables_equal, collect_rows
from tickfold.functions.clock import DAY
from tickfold.models import (
    correlation,
    direction,
    factor,
    forecast,
    garch,
    portfolio,
    profiles,
    regimes,
    robust,
)
from tickfold.schemas import ARCHIVED_TICK_SCHEMA


@pytest.fixture(scope="module")
def market():
    """Return three correlated symbol groups with gaps, plus duplicate, constant and short series."""
    rng = np.random.default_rng(0)
    group_factors = rng.standard_t(5, size=(3, 80))
    series = {}
    for i in range(14):
        returns = (group_factors[i % 3] + rng.normal(size=80) * (0.3 + i / 10)) / 100
        series[f"S{i:02}"] = [
            None if rng.random() < 0.15 else value for value in returns
        ]
    series["twin"] = series["S00"]
    series["constant"] = [0.1] * 80
    series["constant at first"] = [0.1] * 40 + list(rng.normal(size=40))
    series["first half"] = list(rng.normal(size=40))
    series["short"] = [0.1, 0.2]
    return series


def to_pandas_df(series):
    return pd.DataFrame(
        {symbol: pd.Series(series[symbol], dtype=float) for symbol in series}
    )


def varied(series, min_days):
    pdf = to_pandas_df(series)
    return pdf.loc[:, (pdf.count() >= min_days) & (pdf.nunique() > 1)]


def reference_correlations(series):
    pdf = to_pandas_df(series)
    for left, right in combinations(series, 2):
        overlap = pdf[[left, right]].dropna()
        if len(overlap) >= 30 and overlap.nunique().min() > 1:
            corr = np.corrcoef(overlap.to_numpy().T)[0, 1]
            yield from (
                (left, right, len(overlap), corr),
                (right, left, len(overlap), corr),
            )


def test_correlated_peers_match_brute_force_across_symbol_blocks(spark, market):
    expected = []
    for symbol in market:
        pairs = [pair for pair in reference_correlations(market) if pair[0] == symbol]
        top_pairs = sorted(pairs, key=lambda pair: (-round(pair[3], 9), pair[1]))[:3]
        expected += [
            (symbol, rank, *pair[1:]) for rank, pair in enumerate(top_pairs, start=1)
        ]
    peers_df = correlation.correlated_peers(
        make_close_returns_df(spark, market), 3, symbols_per_block=3
    )
    assert_rows_equal(peers_df, expected)


def test_correlated_peers_match_brute_force_across_many_periods(spark):
    rng = np.random.default_rng(1)
    noise = (rng.normal(size=3500) + rng.normal(size=(8, 3500))) / 100
    series = {
        "whole": list(noise[0]),
        "early": list(noise[1, :1200]),
        "late": [None] * 2300 + list(noise[2, 2300:]),
        "suspended": [*noise[3, :100], *[None] * 3300, *noise[3, 3400:]],
        "rare": [None if i % 100 else value for i, value in enumerate(noise[4])],
        "constant at first": [0.1] * 1200 + list(noise[5, 1200:]),
        "far off at first": [*(noise[6, :1200] + 1e4), *noise[6, 1200:]],
        "far off at last": [*noise[7, :2300], *(noise[7, 2300:] - 1e4)],
    }
    pairs = sorted(
        reference_correlations(series), key=lambda pair: (-round(pair[3], 9), pair[1])
    )
    expected = []
    for symbol in series:
        symbol_pairs = [pair for pair in pairs if pair[0] == symbol]
        expected += [
            (symbol, rank, *pair[1:]) for rank, pair in enumerate(symbol_pairs, start=1)
        ]
    assert_rows_equal(
        correlation.correlated_peers(make_close_returns_df(spark, series), len(series)),
        expected,
    )


def test_correlation_clusters_match_reference_connected_components(spark, market):
    edges = [pair[:2] for pair in reference_correlations(market) if pair[3] >= 0.6]
    clusters = {symbol: {symbol} for symbol in market}
    for src, dst in edges:
        merged = clusters[src] | clusters[dst]
        clusters |= dict.fromkeys(merged, merged)
    degrees = Counter(src for src, _ in edges)
    expected = [
        (symbol, min(members), len(members), degrees[symbol])
        for symbol, members in clusters.items()
    ]
    clusters_df = correlation.correlation_clusters(
        make_close_returns_df(spark, market), symbols_per_block=3
    )
    assert_rows_equal(clusters_df, expected)


def test_principal_factor_matches_leading_eigenvector(spark, market):
    pdf = varied(market, 30)
    z_scores = ((pdf - pdf.mean()) / pdf.std()).fillna(0).to_numpy()
    eigenvalues, eigenvectors = np.linalg.eigh(z_scores.T @ z_scores)
    loadings = eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum())
    explained_variance_ratio = eigenvalues[-1] / eigenvalues.sum()
    expected = [
        (*row, explained_variance_ratio)
        for row in zip(pdf.columns, pdf.count(), loadings)
    ]
    assert_rows_equal(
        factor.principal_factor(make_close_returns_df(spark, market)), expected
    )


def garch_loss_and_forecast(returns, alpha, beta):
    squared_residuals = (returns - returns.mean()) ** 2
    long_run_variance = variance = squared_residuals.mean()
    total_loss = 0.0
    for squared_residual in squared_residuals:
        total_loss += np.log(variance) + squared_residual / variance
        variance = (
            long_run_variance * (1 - alpha - beta)
            + alpha * squared_residual
            + beta * variance
        )
    return total_loss / len(returns), variance**0.5


def test_garch_loss_is_no_worse_than_grid_search(spark, market):
    pdf = varied(market, 50)
    fits = garch.fit_garch_per_symbol(make_close_returns_df(spark, market)).collect()
    assert {fit.symbol for fit in fits} == set(pdf.columns)
    grid = [
        (alpha / 50, beta / 50) for alpha in range(50) for beta in range(50 - alpha)
    ]
    for fit in fits:
        returns = pdf[fit.symbol].dropna().to_numpy()
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.999
        expected = garch_loss_and_forecast(returns, fit.alpha, fit.beta)
        assert (fit.loss, fit.next_std) == pytest.approx(expected)
        assert (
            fit.loss
            <= min(garch_loss_and_forecast(returns, *params)[0] for params in grid)
            + 1e-9
        )


def test_sigma_clipping_iterates_until_no_outliers_remain(spark):
    inliers = [0.01, -0.01] * 20
    series = {"A": [*inliers, 1.0, 1e3, 1e6], "equal": [0.1] * 20 + [9.0], "one": [0.5]}
    expected = [
        ("A", 3, 40, 3, 0.0, stdev(inliers), 0.0),
        ("equal", 1, 20, 1, 0.1, 0.0, None),
        ("one", 0, 1, 0, 0.5, None, None),
    ]
    assert_rows_equal(
        robust.compute_sigma_clipped_metrics(make_close_returns_df(spark, series)),
        expected,
    )


def test_bootstrap_interval_approximates_reference_percentiles(spark, market):
    pdf = varied(market, 30)
    returns_df = make_close_returns_df(spark, market)
    intervals_df = robust.compute_bootstrap_ratio_interval(returns_df)
    assert_tables_equal(
        intervals_df, robust.compute_bootstrap_ratio_interval(returns_df.repartition(5))
    )
    assert {row[0] for row in collect_rows(intervals_df)} == set(pdf.columns)
    for symbol, n, _, low, high in collect_rows(intervals_df):
        resamples = np.random.default_rng(1).choice(
            pdf[symbol].dropna(), size=(20_000, n)
        )
        ratios = resamples.mean(axis=1) / resamples.std(axis=1, ddof=1)
        assert (
            0.02 <= (ratios < low).mean() <= 0.09
            and 0.91 <= (ratios < high).mean() <= 0.98
        )


def test_cluster_symbols_is_close_to_brute_force_optimum(spark, market):
    series = {
        symbol: market[symbol]
        for symbol in [*list(market)[:7], "twin", "constant", "short"]
    }
    result_pdf = (
        profiles.cluster_symbols(make_close_returns_df(spark, series))
        .orderBy("symbol")
        .toPandas()
    )

    pdf = varied(series, 30)
    z_scores = (pdf - pdf.mean()) / pdf.std(ddof=0)
    higher_moments = [(z_scores**power).mean() for power in (3, 4)]
    statistics = pd.concat([pdf.mean(), pdf.std(), *higher_moments], axis=1)
    features = (
        ((statistics.rank(method="min") - 1) / len(statistics)).sort_index().to_numpy()
    )
    assert result_pdf[list(profiles.RANK_COLUMNS)].to_numpy() == pytest.approx(features)

    def compute_centroid_distances(labels):
        centroids = {
            label: features[labels == label].mean(axis=0) for label in set(labels)
        }
        return np.linalg.norm(features - [centroids[label] for label in labels], axis=1)

    assert list(result_pdf["profile"].unique()) == [0, 1, 2, 3]
    assert result_pdf["distance"].to_numpy() == pytest.approx(
        compute_centroid_distances(result_pdf["profile"].to_numpy())
    )
    assignments = (
        np.array([0, *labels]) for labels in product(range(4), repeat=len(features) - 1)
    )
    min_inertia = min(
        (compute_centroid_distances(assignment) ** 2).sum()
        for assignment in assignments
    )
    assert (result_pdf["distance"] ** 2).sum() <= 1.25 * min_inertia


def test_cluster_symbols_fits_on_all_symbols_of_large_input(spark):
    rng = np.random.default_rng(0)
    base_series = rng.normal(size=(4, 30)) ** np.arange(1, 5)[:, None]
    series = {
        f"S{n:04}": base_series[n % 4] + rng.normal(size=30) / 1e4 for n in range(2400)
    }
    profiles_df = profiles.cluster_symbols(
        make_close_returns_df(spark, series), restarts=3
    )
    assert_rows_equal(
        profiles_df.select("symbol", "profile"),
        [(symbol, int(symbol[1:]) % 4) for symbol in series],
    )


@pytest.mark.parametrize("symbols_per_block", [4, portfolio.SYMBOLS_PER_BLOCK])
def test_portfolio_variance_is_within_tolerance_of_minimum(
    spark, market, symbols_per_block
):
    pdf = varied(market, 30).sort_index(axis=1)
    deviations = ((pdf - pdf.mean()) / np.sqrt(pdf.count() - 1)).fillna(0).to_numpy()
    portfolio_df = portfolio.min_variance_portfolio(
        make_close_returns_df(spark, market), symbols_per_block=symbols_per_block
    )
    assert_rows_equal(
        portfolio_df.drop("weight", "portfolio_std"),
        zip(pdf.columns, pdf.count(), pdf.std()),
    )
    weights, stds = np.array(
        collect_rows(portfolio_df.orderBy("symbol").select("weight", "portfolio_std"))
    ).T
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    portfolio_vec = deviations @ weights
    assert stds == pytest.approx(np.linalg.norm(portfolio_vec))
    # The smallest single-symbol projection onto this portfolio bounds any long-only std from below.
    assert portfolio_vec @ portfolio_vec <= 1.01 * (
        portfolio_vec @ deviations
    ).min() ** 2 / (portfolio_vec @ portfolio_vec)


def test_portfolio_variance_is_zero_with_many_more_symbols_than_days(spark):
    series = dict(
        zip(map(str, range(300)), np.random.default_rng(0).normal(size=(300, 30)) / 50)
    )
    portfolio_df = portfolio.min_variance_portfolio(
        make_close_returns_df(spark, series)
    )
    assert portfolio_df.first().portfolio_std ** 2 <= 1e-12


def test_identical_series_share_one_profile(spark, market):
    profiles_df = profiles.cluster_symbols(
        make_close_returns_df(spark, dict.fromkeys("ABC", market["S00"]))
    )
    assert_rows_equal(profiles_df.select("profile", "distance"), [(0, 0.0)] * 3)


def test_recovers_simulated_regimes_despite_stock_split(spark):
    is_turbulent = np.arange(600) // 100 % 2 == 1
    returns = np.random.default_rng(0).normal(size=600) * np.where(
        is_turbulent, 0.03, 0.01
    )
    returns[50] = -0.5
    series = {"A": returns, "constant": [0.1] * 40, "one": [0.1]}
    labelled_pdf = (
        regimes.label_volatility_regimes(make_close_returns_df(spark, series))
        .orderBy("trade_date")
        .toPandas()
    )
    target_pdf, other_pdf = (
        labelled_pdf[(labelled_pdf["symbol"] == "A") == is_target]
        for is_target in (True, False)
    )
    assert ((target_pdf["regime"] == "turbulent") == is_turbulent).mean() > 0.95
    assert sorted(target_pdf["regime_std"].unique()) == pytest.approx(
        [0.01, 0.03], rel=0.2
    )
    assert target_pdf["converged"].all() and list(other_pdf["regime"]) == [None] * 41


def test_regime_model_fits_short_series_and_reports_non_convergence(spark):
    returns_df = make_close_returns_df(
        spark, {"A": [0.001, -0.001] * 6 + [0.1, -0.1] * 4}
    )
    labelled_df = regimes.label_volatility_regimes(returns_df).orderBy("trade_date")
    assert [row.regime for row in labelled_df.collect()] == ["calm"] * 12 + [
        "turbulent"
    ] * 8
    assert (
        regimes.label_volatility_regimes(returns_df, max_iterations=1)
        .where("converged")
        .isEmpty()
    )


def test_forecast_matches_least_squares_fit_on_training_days(spark):
    rng = np.random.default_rng(0)
    open_returns = rng.normal(size=51)
    close_returns = 0.1 + 0.8 * open_returns + rng.normal(size=51) / 10
    rows = [
        ("A", date_at(2 * i), *pair)
        for i, pair in enumerate(zip(open_returns, close_returns))
    ]
    rows += [("A", date_at(3), None, 5.0), ("one day", date_at(999), 0.1, 0.1)]
    returns_df = make_df(spark, CURRENT_RETURNS_SCHEMA, rows)

    features = np.column_stack(
        [np.ones(50), open_returns[1:], open_returns[:-1], close_returns[:-1]]
    )
    predicted = features @ np.linalg.lstsq(features[:40], close_returns[1:41])[0]
    expected = [
        ("A", date_at(2 * n), close_returns[n], predicted[n - 1]) for n in range(41, 51)
    ]
    assert_rows_equal(forecast.close_return_forecast(returns_df), expected)


def test_direction_model_learns_mean_reversion(spark):
    rng = np.random.default_rng(0)
    price_changes = np.cumprod(np.where(rng.random(900) < 0.8, -1, 1))
    prices = 100.0 + np.cumsum(price_changes)
    rows = [
        make_archived_tick(n, n // 300 * DAY + n % 300, prices[n]) for n in range(900)
    ]
    ticks_df = make_df(
        spark,
        ARCHIVED_TICK_SCHEMA,
        [*rows, *rows[::9], make_archived_tick(-1, 2 * DAY + 5, None)],
    )
    predictions = direction.tick_direction_model(ticks_df).collect()
    labels = {row.tick_id: row.went_up for row in predictions}
    assert labels == {n: price_changes[n + 1] > 0 for n in range(601, 899)}
    assert mean((row.probability_up - row.went_up) ** 2 for row in predictions) < 0.19
