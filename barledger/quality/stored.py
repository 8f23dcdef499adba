"""Data quality checks for the stored snapshots."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barledger.functions.money import to_cents
from barledger.operators.bars import ticker_day_window
from barledger.operators.columns import require_schema
from barledger.operators.prices import build_snapshot_rows
from barledger.operators.reports import compare_row_counts
from barledger.schemas import AMOUNT_COLUMNS, DATE, PRICE_SNAPSHOTS, SNAPSHOT_KEYS, TEXT


def reconcile_load_counts(raw_prices: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compare the expected and actual row counts of each snapshot.

    `snapshots` must match the declared schema exactly.
    """
    require_schema(snapshots.schema, PRICE_SNAPSHOTS, "the snapshot table")
    return compare_row_counts(build_snapshot_rows(raw_prices), snapshots)


def audit_snapshots(snapshots: DataFrame) -> DataFrame:
    """Report each snapshot's date range and duplicate, future, incomplete and inconsistent rows."""
    has_nulls = reduce(
        or_, (F.col(name).isNull() for name in (*AMOUNT_COLUMNS, "date"))
    )
    counts_by_date = snapshots.groupBy(*SNAPSHOT_KEYS, "date").agg(
        F.count("*").alias("copies"),
        F.count_if(has_nulls).alias("incomplete"),
        F.count_if(F.col("difference") != F.col("close") - F.col("openn")).alias(
            "wrong"
        ),
    )
    is_future = F.col("date").cast(DATE).cast(TEXT) > F.col("process_date")
    return counts_by_date.groupBy(*SNAPSHOT_KEYS).agg(
        F.sum("copies").alias("row_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        (F.sum("copies") - F.count("*")).alias("repeated_rows"),
        F.sum(F.when(is_future, F.col("copies")).otherwise(0)).alias("future_rows"),
        F.sum("incomplete").alias("incomplete_rows"),
        F.sum("wrong").alias("wrong_differences"),
    )


def flag_price_spikes(
    bars: DataFrame, half_window: int = 5, factor: int = 2
) -> DataFrame:
    """Return bars whose close is more than `factor` times above or below the rolling median.

    The window covers the current bar and up to `half_window` bars on either side.
    """
    window = ticker_day_window().rowsBetween(-half_window, half_window)
    cents, closes = F.col("cents"), F.col("closes")
    size = F.array_size(closes)
    twice_median = F.get(closes, F.shiftright(size - 1, 1)) + F.get(
        closes, F.shiftright(size, 1)
    )
    return (
        bars.withColumn("cents", to_cents(F.col("close")))
        .withColumn("closes", F.sort_array(F.collect_list(cents).over(window)))
        .filter(
            (2 * cents > factor * twice_median) | (2 * factor * cents < twice_median)
        )
        .select(
            "ticker", "trade_day", "close", (twice_median / 200).alias("median_close")
        )
    )
