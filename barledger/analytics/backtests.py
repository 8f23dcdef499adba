"""Backtests of simple trading strategies, without look-ahead bias."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barledger.functions.money import money_ratio, to_cents
from barledger.operators.offsets import with_offsets
from barledger.operators.partitioning import join_summary
from barledger.scratch import materialize

# Distinct ratios of amounts under 10 ** 10 cents differ within 20 decimal places. Three groups of
# eight digits cover that precision, and each group can be computed without overflowing a long.
_DIGIT_GROUPS, _DIGIT_GROUP = 3, 10**8


def momentum_portfolios(
    bars: DataFrame, portfolios: int = 5, months: int = 3
) -> DataFrame:
    """Backtest portfolios rebalanced monthly by each ticker's return over the previous `months`.

    Portfolio 1 holds the worst performers. Returns one row per month and portfolio with `members`,
    `entrants` (members not in it the previous month), `month_factor` (the mean ratio of month-end
    closes, using 1 for a member without a close) and `growth` (the cumulative product of the
    factors). Transaction costs are ignored.
    """
    holdings = materialize(_monthly_returns(bars, months), "holdings")
    monthly_counts = holdings.groupBy("month").agg(F.count("*").alias("ranked"))
    unit_weighted = holdings.withColumn("one", F.lit(1))
    ranked = with_offsets(unit_weighted, "one", ["month"], ["past", "ticker"])
    ceil_numerator = (F.col("offset") + 1) * portfolios + F.col("ranked") - 1
    month = F.col("month")
    portfolio = F.col("portfolio")
    ticker_window = Window.partitionBy("ticker").orderBy(month)
    prev_month, prev_portfolio = (
        F.lag(col).over(ticker_window) for col in (month, portfolio)
    )
    is_retained = (prev_month == month - 1) & (prev_portfolio == portfolio)
    return (
        join_summary(ranked, monthly_counts, "month")
        .withColumn("portfolio", _int_div(ceil_numerator, F.col("ranked")).cast("int"))
        .withColumn("stayed", is_retained)
        .groupBy(
            F.add_months(F.lit("1970-01-01"), month).alias("month_start"), portfolio
        )
        .agg(
            F.count("*").alias("members"),
            (F.count("*") - F.count_if("stayed")).alias("entrants"),
            F.avg("factor").alias("month_factor"),
        )
        .withColumn(
            "growth",
            F.product("month_factor").over(
                Window.partitionBy(portfolio).orderBy("month_start")
            ),
        )
    )


def _monthly_returns(bars: DataFrame, months: int) -> DataFrame:
    """Return the lookback return (`past`) and gross return (`factor`) per ticker and traded month.

    `month` is the number of months since January 1970.
    """
    month = (F.year("trade_day") - 1970) * 12 + F.month("trade_day") - 1
    last_close = F.max_by("close", "trade_day").alias("close")
    closes = materialize(
        bars.groupBy("ticker", month.alias("month")).agg(last_close), "closes"
    )

    def close_at_offset(offset: int) -> Column:
        return F.max("close").over(
            Window.partitionBy("ticker").orderBy("month").rangeBetween(offset, offset)
        )

    endpoints = closes.withColumns(
        {"start": close_at_offset(-months), "end": close_at_offset(1)}
    )
    holdings = endpoints.dropna(subset="start").select(
        "ticker",
        (F.col("month") + 1).alias("month"),
        _fraction_sort_key(F.col("close"), F.col("start")).alias("past"),
        F.coalesce(money_ratio(F.col("end"), F.col("close")), F.lit(1.0)).alias(
            "factor"
        ),
    )
    return join_summary(
        holdings, closes.select("month").distinct(), "month", "left_semi"
    )


def _fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build an exact sort key for `numerator / denominator` from its long-division digits."""
    remainder = to_cents(numerator)
    divisor = to_cents(denominator)
    digits = []
    for _ in range(1 + _DIGIT_GROUPS):
        digits.append(_int_div(remainder, divisor))
        remainder = remainder % divisor * _DIGIT_GROUP
    return F.array(*digits)


def _int_div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
