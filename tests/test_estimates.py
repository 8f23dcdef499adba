"""Test analytics and models with no SQL equivalent against brute-force results or holdout data."""

from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from barledger.analytics import queries as analytics
from barledger.models import queries as models
from barledger.sources.files import table_path
from tests.support import run_sql

TRAINING_END = date(2023, 5, 1)
BAR_KEYS = ["ticker", "trade_day"]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_pandas_bars(data_dir):
    bars = (
        run_sql(data_dir, "daily_bars")
        .to_pandas()
        .sort_values(BAR_KEYS, ignore_index=True)
    )
    return bars.astype(
        dict.fromkeys(["openn", "high", "low", "close", "difference"], float)
    )


def to_sorted_pandas(df, keys):
    return df.toArrow().to_pandas().sort_values(keys, ignore_index=True)


def test_exponential_averages(spark, data_dir):
    bars = read_pandas_bars(data_dir)
    result = to_sorted_pandas(analytics.exponential_averages(spark, data_dir), BAR_KEYS)

    def compute_ema(values, alpha):
        by_ticker = values.groupby(bars.ticker)
        return by_ticker.transform(
            lambda series: series.ewm(alpha=alpha, adjust=False).mean()
        )

    change = bars.groupby("ticker").close.diff()
    gain = compute_ema(change.clip(lower=0), 1 / 14)
    loss = compute_ema((-change).clip(lower=0), 1 / 14)
    assert result[BAR_KEYS].equals(bars[BAR_KEYS])
    np.testing.assert_allclose(
        result.ema_12, compute_ema(bars.close, 2 / 13), rtol=1e-10
    )
    np.testing.assert_allclose(
        result.ema_26, compute_ema(bars.close, 2 / 27), rtol=1e-10
    )
    np.testing.assert_allclose(result.strength, 100 * gain / (gain + loss), rtol=1e-9)


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    snapshots = pd.read_parquet(table_path(data_dir, "price_snapshots")).dropna(
        subset="difference"
    )
    groups = snapshots.groupby(snapshots.process_date.map(repr)).difference
    result = analytics.approx_difference_quantiles(spark, data_dir).collect()
    assert len(result) == 7 * groups.ngroups
    for process_date, percentile, count, estimate in result:
        values = groups.get_group(repr(process_date))
        assert count == len(values) and (values == estimate).any()
        assert (values < estimate).mean() <= percentile / 100 + 0.001
        assert (values <= estimate).mean() >= percentile / 100 - 0.001


def test_approx_distinct_bar_counts_are_within_five_percent(spark, data_dir):
    keys = ["process_date", "ticker", "date"]
    bars = pd.read_parquet(
        table_path(data_dir, "price_snapshots"), columns=keys
    ).dropna()
    result = analytics.approx_distinct_bars(spark, data_dir).collect()
    assert len(result) == bars.process_date.nunique()
    for process_date, count, distinct, cumulative in result:
        on_date = bars.process_date == process_date
        up_to_date = bars.process_date <= process_date
        assert count == on_date.sum()
        for estimate, mask in [(distinct, on_date), (cumulative, up_to_date)]:
            exact = len(bars[mask].drop_duplicates(keys[1:]))
            assert estimate == pytest.approx(exact, rel=0.05, abs=2)


def test_similar_tickers(spark, data_dir):
    bars = read_pandas_bars(data_dir)
    trailing_year = bars[bars.trade_day.between(date(2022, 7, 29), date(2023, 7, 28))]
    moves = trailing_year.pivot(index="trade_day", columns="ticker", values="move")
    moves = moves.dropna(axis=1, thresh=60).fillna(0)
    normalized = moves / np.linalg.norm(moves, axis=0)
    cosines = {
        (a, b): normalized[a] @ normalized[b]
        for a, b in combinations(sorted(normalized), 2)
    }
    expected = {pair: cosine for pair, cosine in cosines.items() if cosine >= 0.9}
    result = analytics.approx_similar_tickers(spark, data_dir).collect()
    assert {(a, b): cosine for a, b, cosine in result} == pytest.approx(expected)


def test_leading_factor_matches_first_singular_vector(spark, data_dir):
    moves = (
        read_pandas_bars(data_dir)
        .pivot(index="trade_day", columns="ticker", values="move")
        .fillna(0)
    )
    _, values, vectors = np.linalg.svd(moves, full_matrices=False)
    result = to_sorted_pandas(models.leading_move_factor(spark, data_dir), "ticker")
    assert list(result.ticker) == list(moves)
    np.testing.assert_allclose(
        result.loading, vectors[0] * np.sign(vectors[0].sum()), atol=1e-9
    )
    np.testing.assert_allclose(
        result.explained_share, values[0] ** 2 / (values**2).sum()
    )


def test_range_forecasts_cover_all_eligible_holdout_bars(spark, data_dir):
    bars = read_pandas_bars(data_dir)
    result = to_sorted_pandas(models.forecast_daily_range(spark, data_dir), BAR_KEYS)
    holdout = bars[
        (bars.trade_day >= TRAINING_END) & (bars.groupby("ticker").cumcount() >= 20)
    ]
    assert result[BAR_KEYS].equals(holdout[BAR_KEYS].reset_index(drop=True))
    np.testing.assert_allclose(
        result.actual, (holdout.high - holdout.low).abs() / holdout.close
    )
    assert np.isfinite(result.forecast).all() and (result.forecast >= 0).all()


def test_range_forecasts_beat_both_baselines_on_holdout_days(spark, sample_dir):
    bars = read_pandas_bars(sample_dir)
    result = to_sorted_pandas(models.forecast_daily_range(spark, sample_dir), BAR_KEYS)
    ranges = (bars.high - bars.low).abs() / bars.close
    scored = result.merge(
        bars[BAR_KEYS].assign(previous=ranges.groupby(bars.ticker).shift())
    )

    def rmse(forecast):
        return np.sqrt(((scored.actual - forecast) ** 2).mean())

    training_mean = ranges[bars.trade_day < TRAINING_END].mean()
    assert rmse(scored.forecast) <= 0.9 * min(
        rmse(scored.previous), rmse(training_mean)
    )


def test_direction_probabilities_match_maximum_likelihood_fit(spark, data_dir):
    bars = read_pandas_bars(data_dir)
    result = to_sorted_pandas(models.predict_move_direction(spark, data_dir), BAR_KEYS)
    signs = np.sign(bars.difference).groupby(bars.ticker)
    features = np.column_stack(
        [np.ones(len(bars)), *(signs.shift(lag) for lag in (1, 2, 3))]
    )
    is_valid = np.isfinite(features).all(axis=1)
    is_train = (bars.trade_day < TRAINING_END).to_numpy()
    train_features = features[is_valid & is_train]
    went_up = (bars.difference > 0).to_numpy()
    weights = np.zeros(4)
    for _ in range(2000):
        residuals = went_up[is_valid & is_train] - 1 / (
            1 + np.exp(-train_features @ weights)
        )
        weights += train_features.T @ residuals / len(train_features)
    assert list(result.went_up) == list(went_up[is_valid & ~is_train])
    expected = 1 / (1 + np.exp(-features[is_valid & ~is_train] @ weights))
    np.testing.assert_allclose(result.probability, expected, rtol=1e-9)


def test_volatility_models_match_or_beat_grid_search(spark, data_dir):
    series = {
        ticker: bars.move
        for ticker, bars in read_pandas_bars(data_dir).groupby("ticker")
    }
    fits = models.fit_volatility_models(spark, data_dir).collect()
    assert {fit.ticker for fit in fits} == {
        name for name in series if len(series[name]) >= 100
    }
    grid = [
        (alpha / 50, beta / 50) for alpha in range(50) for beta in range(50 - alpha)
    ]
    for fit in fits:
        squares = series[fit.ticker] ** 2
        alpha, beta = np.array([(fit.alpha, fit.beta), *grid]).T
        variance = np.full(len(alpha), squares.mean())
        loss = 0
        for square in squares:
            loss += (np.log(variance) + square / variance) / len(squares)
            variance = (
                squares.mean() * (1 - alpha - beta) + alpha * square + beta * variance
            )
        assert loss[0] <= loss.min() + 1e-9 and fit.alpha + fit.beta <= 0.999
        assert (fit.bars, fit.long_run_variance) == (
            len(squares),
            pytest.approx(squares.mean()),
        )
        assert fit.next_volatility == pytest.approx(np.sqrt(variance[0]))


def test_clusters_have_low_inertia_and_are_deterministic(spark, data_dir):
    bars = read_pandas_bars(data_dir)
    result = to_sorted_pandas(models.cluster_tickers(spark, data_dir), "ticker")
    metrics = {
        "mean_move": bars.move.abs(),
        "up_share": bars.move > 0,
        "log_close": np.log(bars.close),
    }
    by_ticker = pd.DataFrame(metrics).groupby(bars.ticker)
    features = by_ticker.mean()[by_ticker.size() >= 60].to_numpy()
    np.testing.assert_allclose(result[list(metrics)], features)
    points = features / features.std(axis=0)
    rng = np.random.default_rng(1)

    def get_centroids(labels):
        return np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )

    def inertia(labels):
        return (
            (points - get_centroids(labels)[np.unique_inverse(labels).inverse_indices])
            ** 2
        ).sum()

    def run_kmeans():
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(15):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = get_centroids(labels)
        return inertia(labels)

    assert set(result.cluster) == {0, 1, 2, 3}
    assert inertia(result.cluster.to_numpy()) <= 1.05 * min(
        run_kmeans() for _ in range(300)
    )
    assert to_sorted_pandas(
        models.cluster_tickers(spark, data_dir), "ticker"
    ).cluster.equals(result.cluster)
