"""Reconcile and explain the provider's price adjustments.

After a split or dividend the provider rescales all past prices, so consecutive snapshots differ.
The adjustment factor between two snapshots is estimated as the median ratio of their closes on
overlapping dates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barledger.functions.money import money_ratio
from barledger.history.revisions import adjacent_snapshots, deduplicate_closes
from barledger.operators.bars import ticker_day_window
from barledger.operators.median import exact_median
from barledger.operators.prices import get_daily_corporate_actions
from barledger.schemas import DATE, SNAPSHOT_KEYS
from barledger.scratch import materialize

_SNAPSHOT_PAIR_KEYS = [*SNAPSHOT_KEYS, "later"]
_HALF_CENT = 0.005


def splice_price_history(snapshots: DataFrame) -> DataFrame:
    """Build each ticker's full history, adjusting older closes to the latest snapshot's scale.

    Each date comes from the latest snapshot that contains it. That snapshot's `factor` is the
    cumulative product of all subsequent rescalings.
    """
    closes = _closes_with_next_ratio(snapshots)
    latest_first_window = Window.partitionBy("ticker").orderBy(F.desc("process_date"))
    factor = F.product(F.coalesce("median_ratio", F.lit(1.0))).over(latest_first_window)
    return (
        closes.filter(F.col("later").isNull())
        .join(
            _snapshot_pair_ratios(closes).select(
                *SNAPSHOT_KEYS, factor.alias("factor")
            ),
            SNAPSHOT_KEYS,
        )
        .select("ticker", "date", "process_date", "close", "factor")
        .withColumn("adjusted_close", F.col("close") * F.col("factor"))
    )


def explain_rescalings(
    snapshots: DataFrame, raw_prices: DataFrame, tolerance: float = 0.002
) -> DataFrame:
    """Find rescalings above `tolerance` between consecutive snapshots and their likely `cause`.

    An s-for-1 split scales earlier prices by 1 / s, and a dividend d by 1 - d / previous close.
    The cause is 'split' or 'dividend' if the corporate actions new to the later snapshot explain
    the ratio, within `tolerance` plus the error from rounding to cents. Otherwise it is
    'unexplained', e.g. when a feed changes its unit or is loaded under the wrong symbol.
    """
    closes = _closes_with_next_ratio(snapshots)
    rescalings = _snapshot_pair_ratios(closes).filter(
        F.abs(F.col("median_ratio") - 1) > tolerance
    )
    previous_close = F.last("close", ignorenulls=True).over(
        ticker_day_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    actions = (
        get_daily_corporate_actions(raw_prices.dropna(subset="date"))
        .withColumn("payout", F.col("d") / F.coalesce(previous_close, "close"))
        .dropna(how="all", subset=["d", "s"])
    )
    is_new_action = (F.col("trade_day") > F.col("known")) & (
        F.col("trade_day") <= F.col("known_later")
    )

    def combine_factors(factor: Column) -> Column:
        return F.coalesce(F.product(F.when(is_new_action, factor)), F.lit(1.0))

    split_factor = combine_factors(F.col("s"))
    dividend_count = F.count(F.when(is_new_action, F.col("d")))
    # The ingested previous close may or may not already be adjusted for the dividend.
    lower_bound = combine_factors(1 - F.col("payout"))
    upper_bound = combine_factors(1 / (1 + F.col("payout")))
    margin = tolerance + F.col("rounding")
    residual_ratio = F.col("median_ratio") * split_factor
    is_explained = residual_ratio.between(
        lower_bound * (1 - margin), upper_bound * (1 + margin)
    )
    cause = (
        F.when(is_explained & (split_factor != 1), "split")
        .when(is_explained & (dividend_count > 0), "dividend")
        .otherwise("unexplained")
    )
    return (
        rescalings.join(_action_cutoffs(closes), SNAPSHOT_KEYS)
        .join(actions, "ticker", "left")
        .groupBy(*_SNAPSHOT_PAIR_KEYS, "median_ratio", "rounding")
        .agg(split_factor, dividend_count, cause)
        .drop("rounding")
        .toDF(
            "ticker",
            "previous_process_date",
            "process_date",
            "ratio",
            "split_factor",
            "dividends",
            "cause",
        )
    )


def _action_cutoffs(closes: DataFrame) -> DataFrame:
    """Return the action cutoff dates of each snapshot and the next, and their `rounding` error.

    A snapshot reflects corporate actions through the day before its process date or the date of
    its last bar, whichever is later.
    """
    previous_day = F.date_sub(F.col("process_date").try_cast(DATE), 1)
    snapshots = closes.groupBy(*SNAPSHOT_KEYS).agg(
        F.greatest(F.max("date").cast(DATE), previous_day).alias("known"),
        (_HALF_CENT / F.median("close")).alias("rounding"),
    )
    ticker_window = Window.partitionBy("ticker").orderBy("process_date")
    return snapshots.withColumns(
        {
            "known_later": F.lead("known").over(ticker_window),
            "rounding": F.col("rounding") + F.lead("rounding").over(ticker_window),
        }
    )


def _closes_with_next_ratio(snapshots: DataFrame) -> DataFrame:
    """Return positive closes with the next snapshot for that date (`later`) and their `ratio`."""
    bar_window = Window.partitionBy("ticker", "date").orderBy("process_date")
    lead_columns = {
        "later": F.lead("process_date").over(bar_window),
        "ratio": money_ratio(F.lead("close").over(bar_window), F.col("close")),
    }
    closes = deduplicate_closes(snapshots.filter(F.col("close") > 0))
    return materialize(closes.withColumns(lead_columns), "closes")


def _snapshot_pair_ratios(closes: DataFrame) -> DataFrame:
    """Return the `median_ratio` of each consecutive snapshot pair, or null if no dates overlap."""
    ratios = exact_median(
        closes.filter(F.col("later").isNotNull()), _SNAPSHOT_PAIR_KEYS, "ratio"
    )
    return adjacent_snapshots(closes).join(ratios, _SNAPSHOT_PAIR_KEYS, "left")
