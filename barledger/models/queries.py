"""Queries that run the models against a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from barledger.defaults import TRAINING_END
from barledger.functions.dates import parse_date
from barledger.models import anomalies, clusters, factor, forecasts, volatility
from barledger.sources.files import read_bars, read_table


def leading_move_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's loading on the leading factor of daily returns."""
    return factor.leading_move_factor(read_bars(spark, data_dir))


def forecast_daily_range(
    spark: SparkSession, data_dir: str, training_end: str = TRAINING_END
) -> DataFrame:
    """Return the forecast and actual price range of each bar after the training period."""
    return forecasts.forecast_daily_range(
        read_bars(spark, data_dir), parse_date(training_end)
    )


def predict_move_direction(
    spark: SparkSession, data_dir: str, training_end: str = TRAINING_END
) -> DataFrame:
    """Predict the probability of closing above the open for each bar after the training period."""
    return forecasts.predict_move_direction(
        read_bars(spark, data_dir), parse_date(training_end)
    )


def fit_volatility_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a volatility model per ticker and forecast its next-day volatility."""
    return volatility.fit_volatility_models(read_bars(spark, data_dir))


def cluster_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers into four clusters by trading behaviour."""
    return clusters.cluster_tickers(read_bars(spark, data_dir))


def score_bar_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank raw bars by how anomalous they are for their ticker."""
    raw_df = read_table(spark, data_dir, "raw_prices")
    return anomalies.score_bar_anomalies(raw_df, read_table(spark, data_dir, "tickers"))
