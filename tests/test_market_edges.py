"""Test edge cases and large-input code paths of analytics and models with synthetic bars."""

from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barledger import schemas
from barledger.analytics import market, peers
from barledger.models import anomalies, clusters, factor, forecasts
from barledger.operators.bars import daily_bars, previous
from barledger.sources.files import read_bars
from tests.support import bars_from_moves, make_df, landed, rows_of, stored


def test_top_movers_are_ranked_by_exact_ratio(spark):
    # Both ratios round to the same double, but B's exact ratio is greater.
    rows = [
        stored(
            "2023-07-28",
            ticker="A",
            openn="99999999.98",
            difference=Decimal("99999999.97"),
        ),
        stored(
            "2023-07-28",
            ticker="B",
            openn="99999999.99",
            difference=Decimal("99999999.98"),
        ),
    ]
    movers = market.top_daily_movers(
        daily_bars(make_df(spark, rows, schemas.PRICE_SNAPSHOTS))
    )
    assert rows_of(movers, "place", "ticker") == [(1, "B"), (2, "A")]
    assert movers.select("move").distinct().count() == 1


def test_breadth_handles_missing_attributes_duplicate_tickers_and_empty_input(spark):
    day = date(2023, 1, 1)
    bars = bars_from_moves(spark, {"A": [0.5], "B": [-0.25], "C": [0], None: [1]}, day)
    ticker_rows = [
        ("A", "X", ""),
        ("A", "X", ""),
        ("B", "X", None),
        (None, "Y", "energy"),
    ]
    tickers = spark.createDataFrame(ticker_rows, ["ticker", "exchange", "sector"])
    assert rows_of(market.market_breadth(bars, tickers)) == [
        (day, "exchange", "X", 2, 1, 0, 0.5),
        (day, "exchange", None, 1, 0, 1, 0.5),
        (day, "market", "all", 3, 1, 1, 0.5),
        (day, "sector", "", 2, 0, 0, 0.5),
        (day, "sector", None, 1, 1, 1, 0.0),
    ]
    assert rows_of(market.market_breadth(bars.limit(0), tickers)) == []


def test_market_beta_returns_null_for_undefined_statistics(spark):
    noise = np.random.default_rng(0).normal(0, 0.02, 60)
    constant_market = market.market_beta(
        bars_from_moves(spark, {"A": 0.1 + noise, "B": 0.2 - noise})
    )
    assert rows_of(constant_market) == [(name, 60, None, None, None) for name in "AB"]
    constant_ticker = market.market_beta(
        bars_from_moves(spark, {"A": [0.1] * 60, "B": noise})
    )
    assert rows_of(constant_ticker)[0] == (
        "A",
        60,
        pytest.approx(0),
        pytest.approx(0.1),
        None,
    )


@pytest.mark.parametrize("block_size", [2, 512])
def test_peer_correlations_are_independent_of_block_size(spark, block_size):
    rng = np.random.default_rng(1)
    moves = pd.DataFrame(rng.normal(0, 0.02, (100, 11)), columns=list("ABCDEFGHIJK"))
    moves["A"], moves["B"] = 0.01, 0.01 + moves["B"] * 1e-4
    moves = moves.mask(rng.random(moves.shape) < 0.2)
    moves.loc[100, ["A", "B"]] = 1e6
    tickers = spark.createDataFrame(
        [(name, "saws") for name in moves], ["ticker", "industry"]
    )
    actual = peers.peer_correlations(
        bars_from_moves(spark, moves), tickers, block_size=block_size
    )

    expected = []
    for a, b in combinations(moves, 2):
        overlap = moves[[a, b]].dropna()
        has_variance = overlap.nunique().min() > 1
        correlation = (
            pytest.approx(overlap[a].corr(overlap[b]), abs=1e-9)
            if has_variance
            else None
        )
        expected += [(a, b, "saws", len(overlap), correlation)] * (len(overlap) >= 60)
    assert rows_of(actual) == expected


def test_lsh_finds_near_threshold_pairs_and_handles_many_duplicates(spark):
    rng = np.random.default_rng(2)
    originals = rng.normal(size=(300, 60))
    perturbed = originals + rng.normal(0, 0.45, originals.shape)
    duplicates = [originals[0]] * 600
    vectors = np.vstack([originals, perturbed, duplicates])
    bars = bars_from_moves(spark, {f"{i:04}": moves for i, moves in enumerate(vectors)})
    actual = rows_of(peers.similar_tickers(bars), "ticker_a", "ticker_b")

    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = {
        (f"{a:04}", f"{b:04}")
        for a, b in np.argwhere(np.triu(normalized @ normalized.T >= 0.9, 1))
    }
    borderline = {pair for pair in expected if "0000" < pair[0] < "0300"}
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(borderline) > 150 and len(borderline & set(actual)) >= 0.98 * len(
        borderline
    )
    assert len(actual) >= 0.99 * len(expected)


def test_leading_factor_matches_svd_when_day_count_exceeds_single_pass_limit(spark):
    rng = np.random.default_rng(3)
    moves = rng.normal(size=(90, 1100)) + np.outer(
        rng.normal(size=90), rng.normal(0, 0.1, 1100)
    )
    bars = bars_from_moves(spark, {f"{i:02}": series for i, series in enumerate(moves)})
    loadings = [row[1] for row in rows_of(factor.leading_move_factor(bars))]
    expected = np.linalg.svd(moves).U[:, 0]
    np.testing.assert_allclose(loadings, expected * np.sign(expected.sum()), atol=1e-9)


def test_leading_factor_is_null_when_all_moves_are_zero(spark):
    flat_bars = bars_from_moves(spark, {"A": [0, 0]})
    assert rows_of(factor.leading_move_factor(flat_bars)) == [("A", None, None)]


def test_range_forecasts_have_no_lookahead_bias(spark, awkward_dir):
    bars = read_bars(spark, awkward_dir)
    cutoff = date(2023, 6, 1)
    changed_high = F.when(bars.trade_day < cutoff, bars.high).otherwise(bars.low + 3)

    def forecast_through_cutoff(input_bars):
        scored = forecasts.forecast_daily_range(input_bars, date(2023, 5, 1))
        return rows_of(scored.where(scored.trade_day <= cutoff).drop("actual"))

    original = forecast_through_cutoff(bars)
    changed = forecast_through_cutoff(
        bars.withColumn("high", changed_high).repartition(5)
    )
    assert original and original == changed


def test_range_forecasts_beat_baselines_with_wide_range_outlier_ticker(
    spark, sample_dir
):
    bars = read_bars(spark, sample_dir)
    training_end = date(2023, 5, 1)
    outlier_ticker = (
        bars.where(bars.trade_day >= training_end).agg(F.min("ticker")).first()[0]
    )
    high = F.when(bars.ticker == outlier_ticker, bars.low + 2 * bars.close).otherwise(
        bars.high
    )
    bars = bars.withColumn("high", high).selectExpr(
        "*", "double(abs(high - low) / close) AS range"
    )
    training_mean = (
        bars.where(bars.trade_day < training_end).agg(F.avg("range")).first()[0]
    )
    scored = forecasts.forecast_daily_range(bars, training_end).join(
        bars.withColumn("previous", previous("range")), ["ticker", "trade_day"]
    )
    predictions = F.col("forecast"), F.col("previous"), F.lit(training_mean)
    mse_exprs = [
        F.avg((prediction - F.col("actual")) ** 2) for prediction in predictions
    ]
    model_mse, *baseline_mses = scored.agg(*mse_exprs).first()
    assert model_mse <= 0.9**2 * min(baseline_mses)


def test_clustering_recovers_highly_imbalanced_clusters(spark):
    row_id = F.col("id")
    label = (
        F.when(row_id < 30, 0).when(row_id < 300, 1).when(row_id < 1500, 2).otherwise(3)
    )
    bars = spark.range(6000).select(
        F.concat(label, F.lit("-"), row_id).alias("ticker"),
        (label % 2 + F.rand(1) / 10).alias("move"),
        F.exp(F.floor(label / 2) + F.rand(2) / 10).alias("close"),
        F.lit(1).alias("difference"),
    )
    actual = clusters.cluster_tickers(bars, min_bars=1)
    pairs = {
        (ticker[0], cluster) for ticker, cluster in rows_of(actual, "ticker", "cluster")
    }
    assert len(pairs) == len({cluster for _, cluster in pairs}) == 4


def test_injected_anomalies_rank_above_market_crashes_and_recurring_patterns(spark):
    rng, rows = np.random.default_rng(4), []
    for ticker in "ABCDEF":
        for day in range(60):
            close = 100 * np.exp(rng.normal(0, 0.01))
            open_price = close * np.exp(rng.normal(0.05 * (day == 40), 0.004))
            prices = {
                "open": open_price,
                "high": close * 1.06,
                "low": close * 0.94,
                "close": close,
            }
            volume = int(rng.lognormal(10, 0.3))
            trade_day = date(2023, 5, 1) + timedelta(days=day)
            rows.append(
                landed(len(rows), str(trade_day), ticker=ticker, v=volume, **prices)
            )
    for zero_volume_row in rows[300::5]:
        zero_volume_row["v"] = 0
    rows[10].update({name: rows[10][name] * 100 for name in schemas.PRICE_COLUMNS})
    rows[80]["v"] *= 1000
    rows[150]["high"] *= 1.5
    rows[200]["open"] = rows[200]["close"] * 1.055
    rows += [
        rows[10],
        landed(900, None),
        landed(901, close=float("nan")),
        landed(902, v=None),
    ]
    tickers = spark.createDataFrame(
        [(name, "tools") for name in "ABCDEF"], ["ticker", "sector"]
    )

    scored = anomalies.score_bar_anomalies(
        make_df(spark, rows, schemas.RAW_PRICES), tickers
    )
    assert scored.dropna().count() == 361
    expected = [(10, "level"), (80, "volume"), (150, "range"), (200, "peer_move")]
    assert rows_of(scored.where("review_rank <= 4"), "row_id", "reason") == expected


def test_stock_split_between_fetches_does_not_mask_price_spike(spark):
    closes = 100 * np.exp(np.random.default_rng(5).normal(0, 0.01, 120))
    rows = [
        landed(
            1000 * fetch_id + day,
            str(date(2023, 3, 1) + timedelta(days=day)),
            fetch_id=fetch_id,
            **dict.fromkeys(schemas.PRICE_COLUMNS, close / fetch_id),
        )
        for fetch_id in (1, 2)
        for day, close in enumerate(closes)
    ]
    rows[180].update(dict.fromkeys(schemas.PRICE_COLUMNS, rows[180]["close"] * 1.3))
    raw_df = make_df(spark, rows, schemas.RAW_PRICES)
    tickers = make_df(spark, [], schemas.TICKERS)
    scored = rows_of(
        anomalies.score_bar_anomalies(raw_df, tickers), "review_rank", "row_id", "score"
    )
    assert scored[0][:2] == (1, 2060)
    assert all(
        rank == 1 + sum(other[2] > score for other in scored)
        for rank, _, score in scored
    )
    assert len({score for _, _, score in scored}) > 110
