"""Combine price histories across ticker symbol changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barledger.operators.graph import follow_links


def stitch_renamed_tickers(bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return each company's closes under its current ticker, the last in its successor chain.

    A ticker whose chain reaches a cycle maps to itself. If several symbols traded on the same day,
    keep the one with the fewest `hops`, breaking ties by the smallest symbol.
    """
    edges = tickers.select(
        F.col("ticker").alias("node"), F.col("successor").alias("target")
    )
    ticker_mapping = follow_links(edges.dropna()).withColumnRenamed("node", "ticker")
    candidate = F.struct(
        F.coalesce("hops", F.lit(0)).cast("int").alias("hops"),
        F.col("ticker").alias("source_ticker"),
        "close",
    )
    return (
        bars.join(ticker_mapping, "ticker", "left")
        .groupBy(F.coalesce("target", "ticker").alias("current_ticker"), "trade_day")
        .agg(F.min(candidate).alias("best"))
        .select(
            "current_ticker",
            "trade_day",
            "best.source_ticker",
            "best.hops",
            "best.close",
        )
    )
