"""Forecasting models that train on bars before a cutoff date and score bars on or after it."""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barledger.functions.money import money_ratio
from barledger.operators.bars import ticker_day_window, previous
from barledger.scratch import materialize

_RANGE_WINDOWS = (1, 5, 20)
# Round weights so that forecasts do not depend on the order in which partitions are summed.
_WEIGHT_DIGITS = 8
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    weights: dict[str, float]

    def score(self) -> Column:
        terms = (F.col(feature) * weight for feature, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))


def forecast_daily_range(bars: DataFrame, training_end: date) -> DataFrame:
    """Forecast each bar's range, |high - low| / close, from the preceding bars.

    Fits one linear model across all tickers on the mean range of the last day, week and month,
    following Corsi, "A Simple Approximate Long-Memory Model of Realized Volatility" (2009).
    """
    features = {
        f"mean_{span}": F.avg("actual").over(ticker_day_window().rowsBetween(-span, -1))
        for span in _RANGE_WINDOWS
    }
    features_df = materialize(
        bars.withColumn(
            "actual", money_ratio(F.abs(F.col("high") - F.col("low")), F.col("close"))
        )
        .select("ticker", "trade_day", "actual")
        .withColumns({**features, "place": F.row_number().over(ticker_day_window())})
        .filter(F.col("place") > max(_RANGE_WINDOWS)),
        "examples",
    )
    is_training = F.col("trade_day") < training_end
    model = _fit_least_squares(features_df.filter(is_training), list(features))
    forecast = F.greatest(model.score(), F.lit(0.0)).alias("forecast")
    return features_df.filter(~is_training).select(
        "ticker", "trade_day", "actual", forecast
    )


def predict_move_direction(
    bars: DataFrame, training_end: date, lags: int = 3
) -> DataFrame:
    """Predict the probability that a bar closes above its open from lagged return signs."""
    sign = F.signum("difference").cast("byte")
    features = {f"sign_{lag}": previous(sign, lag) for lag in range(1, lags + 1)}
    labelled_df = bars.withColumns({**features, "went_up": F.col("difference") > 0})
    features_df = materialize(
        labelled_df.select("ticker", "trade_day", "went_up", *features).dropna(),
        "examples",
    )
    is_training = F.col("trade_day") < training_end
    model = _fit_logistic(features_df.filter(is_training), list(features))
    probability = (1 / (1 + F.exp(-model.score()))).alias("probability")
    return features_df.filter(~is_training).select(
        "ticker", "trade_day", "went_up", probability
    )


def _fit_least_squares(train_df: DataFrame, features: list[str]) -> LinearModel:
    """Fit a linear regression by solving the normal equations, built in a single aggregation.

    Rows with a range greater than the price are scaled down by that range to limit the influence
    of outliers. Underdetermined weights default to an equal-weight average of the features.
    """
    scale = F.greatest(F.lit(1.0), "actual", *features)
    *terms, label = (
        value / scale for value in (F.lit(1.0), *map(F.col, [*features, "actual"]))
    )
    products = [F.sum(left * right) for left in terms for right in [*terms, label]]
    sums = np.nan_to_num(np.array(train_df.agg(*products).first(), float)).reshape(
        len(terms), -1
    )
    gram, moments = sums[:, :-1], sums[:, -1]
    baseline_weights = np.array([0, *[1 / len(features)] * len(features)])
    correction = np.linalg.lstsq(gram, moments - gram @ baseline_weights, rcond=1e-12)[
        0
    ]
    intercept, *weights = np.round(
        baseline_weights + correction, _WEIGHT_DIGITS
    ).tolist()
    return LinearModel(intercept, dict(zip(features, weights)))


def _fit_logistic(train_df: DataFrame, features: list[str]) -> LinearModel:
    """Fit a logistic regression by maximum likelihood using Newton's method.

    Only the counts per feature combination, at most 3 ** lags rows, are collected to the driver.
    """
    counts = (
        train_df.groupBy(*features).agg(F.count("*"), F.count_if("went_up")).collect()
    )
    table = np.array(sorted(counts), float).reshape(-1, len(features) + 2)
    design = np.insert(table[:, :-2], 0, 1, axis=1)
    trials = table[:, -2]
    successes = table[:, -1]
    coefs = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ coefs / 2)) / 2
        hessian = design.T * (trials * probs * (1 - probs)) @ design
        coefs += np.linalg.lstsq(
            hessian, design.T @ (successes - trials * probs), rcond=None
        )[0]
    intercept, *weights = coefs.tolist()
    return LinearModel(intercept, dict(zip(features, weights)))
