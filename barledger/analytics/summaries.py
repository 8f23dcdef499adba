"""Per-ticker summaries: resampled bars, trailing-year statistics, streaks and corporate actions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barledger.functions.dates import day_in_window
from barledger.functions.money import money_difference, money_ratio
from barledger.operators.bars import ticker_day_window, previous
from barledger.operators.prices import (
    get_daily_corporate_actions,
    filter_trailing_window,
)


def resample_bars(
    bars: DataFrame, periods: tuple[str, ...] = ("week", "month")
) -> DataFrame:
    """Resample daily bars to longer periods. Weeks start on Monday; partial periods are kept."""
    period_starts = [
        F.struct(
            F.lit(period).alias("period"),
            F.trunc("trade_day", period).alias("period_start"),
        )
        for period in periods
    ]
    first_open = F.min_by("openn", "trade_day")
    last_close = F.max_by("close", "trade_day")
    return (
        bars.select("*", F.inline(F.array(*period_starts)))
        .groupBy("ticker", "period", "period_start")
        .agg(
            first_open.alias("openn"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            last_close.alias("close"),
            money_difference(last_close, first_open).alias("difference"),
            F.count("*").alias("bars"),
        )
    )


def ticker_year_summary(bars: DataFrame, as_of: date) -> DataFrame:
    """Compute each ticker's high, low, return and maximum drawdown for the year up to `as_of`."""
    day = F.col("trade_day")
    close = F.col("close")
    peak = F.col("peak")
    first_close = F.min_by(close, day)
    last_close = F.max_by(close, day)
    return (
        bars.filter(day_in_window(day, as_of))
        .withColumn("peak", F.max(close).over(ticker_day_window()))
        .groupBy("ticker")
        .agg(
            F.count("*").alias("bars"),
            F.max("high").alias("year_high"),
            F.min_by(day, F.struct(-F.col("high"), day)).alias("high_day"),
            F.min("low").alias("year_low"),
            F.min_by(day, F.struct("low", day)).alias("low_day"),
            last_close.alias("last_close"),
            money_ratio(last_close - first_close, first_close).alias("year_return"),
            F.max(money_ratio(peak - close, peak)).alias("max_drawdown"),
        )
    )


def move_streaks(bars: DataFrame) -> DataFrame:
    """Return the streak count and longest streak (earliest on ties) per ticker and direction."""
    difference = F.col("difference")
    direction = (
        F.when(difference > 0, "up").when(difference < 0, "down").otherwise("flat")
    )
    streaks = (
        bars.withColumn("direction", direction)
        .withColumn("turns", F.col("direction") != previous("direction"))
        .withColumn("streak", F.count_if("turns").over(ticker_day_window()))
        .groupBy("ticker", "direction", "streak")
        .agg(
            F.count("*").alias("bars"),
            F.min("trade_day").alias("first_day"),
            F.max("trade_day").alias("last_day"),
            F.sum(difference).alias("total_difference"),
        )
    )
    streak = F.struct("bars", "first_day", "last_day", "total_difference")
    longest = F.max_by(streak, F.struct("bars", -F.col("streak")))
    return (
        streaks.groupBy("ticker", "direction")
        .agg(F.count("*").alias("streaks"), longest.alias("longest"))
        .select("ticker", "direction", "streaks", "longest.*")
    )


def corporate_action_summary(raw_prices: DataFrame, as_of: date) -> DataFrame:
    """Summarise dividends and splits for the year up to `as_of`. Only raw prices retain them."""
    day, dividend, split, close = map(F.col, ("trade_day", "d", "s", "close"))
    total = F.coalesce(F.sum(dividend), F.lit(0.0))
    return (
        get_daily_corporate_actions(filter_trailing_window(raw_prices, as_of))
        .groupBy("ticker")
        .agg(
            F.count(dividend).alias("dividends"),
            F.count(split).alias("splits"),
            total.alias("dividend_total"),
            F.coalesce(F.product(split), F.lit(1.0)).alias("split_factor"),
            F.max(F.when(F.coalesce(dividend, split).isNotNull(), day)).alias(
                "last_action_day"
            ),
            (total / F.max_by(close, F.when(close.isNotNull(), day))).alias(
                "dividend_yield"
            ),
        )
        .filter(F.col("last_action_day").isNotNull())
    )
