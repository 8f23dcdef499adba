"""Cleaned, deduplicated daily bars, the input to all market analysis.

A ticker has at most one bar per calendar day, regardless of duplicates in the snapshots. A ticker's
bars, and any table with one row per day, are therefore bounded by the number of days rather than
by data volume. This makes per-ticker windows and arrays safe downstream.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barledger.functions.money import money_ratio
from barledger.operators.rows import dedup_by_key
from barledger.schemas import AMOUNT_COLUMNS, DATE, PRICE_SNAPSHOTS

# Deduplication keeps each bar's first stored row in descending order of these columns.
STORED_ORDER = ("process_date", "close", "openn", "high", "low", "difference")


def daily_bars(snapshots: DataFrame) -> DataFrame:
    """Return one bar per `ticker` and `trade_day`, with the five amounts and `move`.

    `move` is the open-to-close return, difference / open. Rows with a null or a non-positive price
    are dropped before deduplication.
    """
    not_null_checks = [F.col(name).isNotNull() for name in PRICE_SNAPSHOTS.names]
    positive_checks = [F.col(name) > 0 for name in ("openn", "high", "low", "close")]
    valid_df = snapshots.filter(reduce(and_, not_null_checks + positive_checks))
    dated_df = valid_df.withColumn("trade_day", F.col("date").cast(DATE))
    return dedup_by_key(dated_df, ["ticker", "trade_day"], STORED_ORDER).select(
        "ticker",
        "trade_day",
        *AMOUNT_COLUMNS,
        money_ratio(F.col("difference"), F.col("openn")).alias("move"),
    )


def ticker_day_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by trade day."""
    return Window.partitionBy("ticker").orderBy("trade_day")


def previous(column: str | Column, offset: int = 1) -> Column:
    return F.lag(column, offset).over(ticker_day_window())


def ticker_series(bars: DataFrame, value: str | Column) -> DataFrame:
    """Collect each ticker's bars into date-sorted arrays: `days` (epoch days), `values` (double)."""
    points = bars.select("ticker", F.unix_date("trade_day"), value).toDF(
        "ticker", "day", "value"
    )
    point = F.struct("day", F.col("value").cast("double").alias("value"))
    series = points.groupBy("ticker").agg(
        F.sort_array(F.collect_list(point)).alias("points")
    )
    return series.select(
        "ticker",
        F.col("points.day").alias("days"),
        F.col("points.value").alias("values"),
    )
