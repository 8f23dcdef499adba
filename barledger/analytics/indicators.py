"""Per-ticker technical indicators. All take the output of `daily_bars`."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barledger.functions.money import money_difference, money_ratio, to_cents
from barledger.operators.bars import ticker_day_window, previous, ticker_series
from barledger.operators.series import flatten_array_column

TRADING_DAYS_PER_YEAR = 252
_AVERAGES_SCHEMA = (
    "ticker string, trade_day date, ema_12 double, ema_26 double, strength double"
)


def returns_and_volatility(bars: DataFrame, span: int = 20) -> DataFrame:
    """Compute the overnight gap, daily return and annualised volatility over `span` returns."""
    close = F.col("close")
    prev_close = F.col("previous_close")
    returns = bars.withColumn("previous_close", previous(close)).select(
        "ticker",
        "trade_day",
        money_difference(F.col("openn"), prev_close).alias("overnight_gap"),
        money_ratio(close - prev_close, prev_close).alias("daily_return"),
    )
    stddev = F.stddev_samp("daily_return").over(
        ticker_day_window().rowsBetween(1 - span, 0)
    )
    has_full_window = F.row_number().over(ticker_day_window()) > span
    annualised = stddev * math.sqrt(TRADING_DAYS_PER_YEAR)
    return returns.withColumn("volatility", F.when(has_full_window, annualised))


def moving_average_crossovers(
    bars: DataFrame, fast: int = 20, slow: int = 50
) -> DataFrame:
    """Find the days on which the `fast` moving average of the close crosses the `slow` one.

    The averages are compared as sums of integer cents, so rounding never breaks a tie.
    """

    def rolling_sum(span: int) -> Column:
        return F.col("total") - F.coalesce(previous("total", span), F.lit(0))

    is_above = F.col("fast_sum") * slow > F.col("slow_sum") * fast
    return (
        bars.withColumn(
            "total", F.sum(to_cents(F.col("close"))).over(ticker_day_window())
        )
        .withColumns({"fast_sum": rolling_sum(fast), "slow_sum": rolling_sum(slow)})
        .withColumn(
            "above", F.when(F.row_number().over(ticker_day_window()) >= slow, is_above)
        )
        .withColumn("crossed", F.col("above") != previous("above"))
        .filter("crossed")
        .select(
            "ticker",
            "trade_day",
            F.when(F.col("above"), "up").otherwise("down").alias("direction"),
            (F.col("fast_sum") / (100 * fast)).alias(f"mean_{fast}"),
            (F.col("slow_sum") / (100 * slow)).alias(f"mean_{slow}"),
        )
    )


def exponential_averages(bars: DataFrame) -> DataFrame:
    """Compute the 12- and 26-bar EMAs of the close and the 14-bar relative strength index (RSI).

    Each value depends on the previous one, which window functions cannot express. The recurrence
    runs in NumPy, vectorised across all tickers in an Arrow batch.
    """
    return ticker_series(bars, "close").mapInArrow(
        _compute_ema_batches, _AVERAGES_SCHEMA
    )


def _compute_ema_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        closes, lengths = flatten_array_column(batch, "values")
        starts = np.cumsum(lengths) - lengths
        changes = np.diff(np.rint(closes * 100), prepend=0)
        gain = _smooth_exponentially(
            np.maximum(changes, 0), starts + 1, lengths - 1, 1 / 14
        )
        loss = _smooth_exponentially(
            np.maximum(-changes, 0), starts + 1, lengths - 1, 1 / 14
        )
        is_flat = gain + loss == 0
        yield pa.record_batch(
            {
                "ticker": batch["ticker"].take(
                    np.repeat(np.arange(len(lengths)), lengths)
                ),
                "trade_day": batch["days"].flatten().cast(pa.date32()),
                "ema_12": _smooth_exponentially(closes, starts, lengths, 2 / 13),
                "ema_26": _smooth_exponentially(closes, starts, lengths, 2 / 27),
                "strength": pa.array(
                    100 * gain / np.where(is_flat, 1, gain + loss), mask=is_flat
                ),
            }
        )


def _smooth_exponentially(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, alpha: float
) -> np.ndarray:
    """Compute the EMA of each segment, seeded with its first value. Other positions stay zero."""
    ema = np.zeros_like(values)
    for step in range(lengths.max(initial=0)):
        idx = starts[lengths > step] + step
        ema[idx] = (
            alpha * values[idx] + (1 - alpha) * ema[idx - 1] if step else values[idx]
        )
    return ema
