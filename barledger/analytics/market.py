"""Daily cross-sectional market analytics. All take the output of `daily_bars`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barledger.functions.money import money_ratio
from barledger.operators.bars import previous
from barledger.operators.median import exact_median
from barledger.operators.partitioning import join_summary
from barledger.scratch import materialize

# Tolerance for floating-point error from summation order, relative to the magnitude of the terms.
_SUMMATION_TOLERANCE = 1e-13


def top_daily_movers(bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top gainers and losers, breaking ties by ticker in ascending order.

    Spark keeps only the top rows of each partition before shuffling by day.
    """
    difference = F.col("difference")
    # Distinct ratios of amounts can differ by as little as 1e-20, which a double may not resolve.
    exact_magnitude = F.abs(difference).cast("decimal(20,12)") / F.col("openn")
    rank_window = Window.partitionBy("trade_day", "side").orderBy(
        F.abs("move").desc(), exact_magnitude.desc(), "ticker"
    )
    return (
        bars.filter(difference != 0)
        .withColumn("side", F.when(difference > 0, "gainer").otherwise("loser"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("trade_day", "side", "place", "ticker", "difference", "move")
    )


def market_breadth(bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Compute daily advance/decline counts and exact median move by market, exchange and sector."""
    scopes = F.create_map(
        F.lit("market"),
        F.lit("all"),
        F.lit("exchange"),
        "exchange",
        F.lit("sector"),
        "sector",
    )
    move = F.col("move")
    moves = bars.join(tickers, "ticker", "left").select(
        "trade_day", move, "exchange", "sector"
    )
    moves_by_scope = materialize(moves, "moves").select(
        "trade_day", move, F.explode(scopes).alias("scope", "name")
    )
    counts = [
        F.count_if(move > 0).alias("risers"),
        F.count_if(move < 0).alias("fallers"),
        F.count_if(move == 0).alias("unchanged"),
    ]
    group_keys = ["trade_day", "scope", "name"]
    return exact_median(
        moves_by_scope, group_keys, "move", also=counts, few_groups=True
    )


def sector_index(bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Build equal-weight sector indices (base 100) by chaining geometric means of close ratios."""
    sectors = tickers.select("ticker", "sector").dropna()
    log_return = F.log(money_ratio(F.col("close"), previous("close")))
    sector_returns = (
        bars.withColumn("growth", log_return)
        .filter(F.col("growth").isNotNull())
        .join(sectors, "ticker")
        .groupBy("sector", "trade_day")
        .agg(F.count("*").alias("members"), F.avg("growth").alias("growth"))
    )
    cumulative_window = Window.partitionBy("sector").orderBy("trade_day")
    return sector_returns.select(
        "sector",
        "trade_day",
        "members",
        F.exp("growth").alias("day_factor"),
        (100 * F.exp(F.sum("growth").over(cumulative_window))).alias("index_level"),
    )


def market_beta(bars: DataFrame, min_bars: int = 60) -> DataFrame:
    """Fit a least-squares regression of each ticker's move on the mean move of all tickers."""
    move, market = F.col("move"), F.col("market")
    daily_means = bars.groupBy("trade_day").agg(
        F.avg(move).alias("market"), F.avg(F.abs(move)).alias("size")
    )
    market_varies = F.max(market) - F.min(market) > _SUMMATION_TOLERANCE * F.max("size")
    both_vary = market_varies & (F.max(move) > F.min(move))
    correlation = F.try_divide(
        F.covar_pop(move, market), F.stddev_pop(move) * F.stddev_pop(market)
    )
    return (
        join_summary(bars, daily_means, "trade_day")
        .groupBy("ticker")
        .agg(
            F.count("*").alias("bars"),
            F.when(market_varies, F.regr_slope(move, market)).alias("beta"),
            F.when(market_varies, F.regr_intercept(move, market)).alias("alpha"),
            F.when(both_vary, correlation).alias("correlation"),
        )
        .filter(F.col("bars") >= min_bars)
    )
