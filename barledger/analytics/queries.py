"""Named market analytics queries that run on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barledger.analytics import (
    backtests,
    indicators,
    market,
    peers,
    sketches,
    summaries,
)
from barledger.defaults import PROCESS_DATE
from barledger.functions.dates import day_in_window, parse_date
from barledger.sources.files import read_bars, read_table


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars."""
    return summaries.resample_bars(read_bars(spark, data_dir))


def ticker_year_summary(
    spark: SparkSession, data_dir: str, as_of: str = PROCESS_DATE
) -> DataFrame:
    """Compute each ticker's high, low, return and maximum drawdown over the trailing year."""
    return summaries.ticker_year_summary(read_bars(spark, data_dir), parse_date(as_of))


def move_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's longest streaks of up, down and flat days."""
    return summaries.move_streaks(read_bars(spark, data_dir))


def corporate_action_summary(
    spark: SparkSession, data_dir: str, as_of: str = PROCESS_DATE
) -> DataFrame:
    """Summarise each ticker's dividends and splits over the trailing year."""
    raw_prices = read_table(spark, data_dir, "raw_prices")
    return summaries.corporate_action_summary(raw_prices, parse_date(as_of))


def returns_and_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily return, overnight gap and rolling 20-bar volatility."""
    return indicators.returns_and_volatility(read_bars(spark, data_dir))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which the 20- and 50-bar moving averages of the close cross."""
    return indicators.moving_average_crossovers(read_bars(spark, data_dir))


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and RSI over each ticker's full history."""
    return indicators.exponential_averages(read_bars(spark, data_dir))


def top_daily_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and losers."""
    return market.top_daily_movers(read_bars(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute advance/decline counts and the median move by day, exchange and sector."""
    return market.market_breadth(
        read_bars(spark, data_dir), read_table(spark, data_dir, "tickers")
    )


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an equal-weight daily price index for each sector."""
    return market.sector_index(
        read_bars(spark, data_dir), read_table(spark, data_dir, "tickers")
    )


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's beta, alpha and correlation against the market."""
    return market.market_beta(read_bars(spark, data_dir))


def peer_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of daily moves within each industry."""
    tickers = read_table(spark, data_dir, "tickers")
    return peers.peer_correlations(read_bars(spark, data_dir), tickers)


def approx_similar_tickers(
    spark: SparkSession, data_dir: str, as_of: str = PROCESS_DATE
) -> DataFrame:
    """Find ticker pairs with highly similar daily moves over the trailing year."""
    in_trailing_year = day_in_window(F.col("trade_day"), parse_date(as_of))
    return peers.similar_tickers(read_bars(spark, data_dir).filter(in_trailing_year))


def approx_difference_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of close minus open for each snapshot."""
    return sketches.difference_quantiles(read_table(spark, data_dir, "price_snapshots"))


def approx_distinct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-snapshot and cumulative distinct bar counts to measure duplication."""
    return sketches.distinct_bars(read_table(spark, data_dir, "price_snapshots"))


def backtest_momentum_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest five momentum portfolios, rebalanced monthly by trailing three-month return."""
    return backtests.momentum_portfolios(read_bars(spark, data_dir))
