"""Data profiling and row count reconciliation reports for loads."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barledger.functions.money import is_finite
from barledger.schemas import PRICE_COLUMNS, SNAPSHOT_KEYS

# Sums of squares overflow for values above about 1e154. Scaling by a power of two is exact.
_HUGE, _SHRINK = 1e100, 2.0**-600


def describe_prices(raw_df: DataFrame, per_ticker: bool = True) -> DataFrame:
    """Compute count, mean, sample stddev, min and max of unrounded prices and close minus open.

    Returns one row per measure across all tickers and, with `per_ticker`, one per ticker and
    measure; the overall rows then have a null ticker. Non-finite values are counted in `skipped`.
    """
    measures = {name: F.col(name) for name in PRICE_COLUMNS}
    measures["difference"] = F.col("close") - F.col("open")
    values = [
        F.when(is_finite(value), value).alias(name) for name, value in measures.items()
    ]
    finite_df = raw_df.select("ticker", F.lit(True).alias("landed"), *values)
    profiles = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("value_count"),
            (F.count("landed") - F.count(name)).alias("skipped"),
            _overflow_safe_aggregate(F.avg, F.col(name)).alias("mean"),
            _overflow_safe_aggregate(F.stddev_samp, F.col(name)).alias("stddev"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
        )
        for name in measures
    ]
    if not per_ticker:
        return finite_df.agg(F.array(*profiles).alias("profiles")).select(
            F.inline("profiles")
        )
    # A rollup of empty input has no grand total, so add a placeholder row that is not counted.
    placeholder_df = raw_df.sparkSession.range(1, numPartitions=1).select()
    is_total_or_nonempty = (F.grouping("ticker") == 1) | (F.count("landed") > 0)
    return (
        finite_df.unionByName(placeholder_df, allowMissingColumns=True)
        .rollup("ticker")
        .agg(
            F.array(*profiles).alias("profiles"),
            is_total_or_nonempty.alias("is_wanted"),
        )
        .filter("is_wanted")
        .select("ticker", F.inline("profiles"))
    )


def _overflow_safe_aggregate(
    agg_func: Callable[[Column], Column], value: Column
) -> Column:
    needs_scaling = F.greatest(F.max(value), -F.min(value)) > _HUGE
    return F.when(needs_scaling, agg_func(value * _SHRINK) / _SHRINK).otherwise(
        agg_func(value)
    )


def compare_row_counts(
    expected_df: DataFrame, stored_df: DataFrame, keys: Sequence[str] = SNAPSHOT_KEYS
) -> DataFrame:
    """Compare row counts per key, returning `expected_rows`, `stored_rows` and a `status`.

    The status is ok, not_loaded, not_landed, short or surplus. Both sides are counted in a single
    aggregation, so the comparison is null-safe on the keys.
    """
    combined_df = expected_df.select(
        *keys, F.lit(False).alias("is_stored")
    ).unionByName(stored_df.select(*keys, F.lit(True).alias("is_stored")))
    counts = combined_df.groupBy(*keys).agg(
        F.count_if(~F.col("is_stored")).alias("expected_rows"),
        F.count_if("is_stored").alias("stored_rows"),
    )
    expected_rows = F.col("expected_rows")
    stored_rows = F.col("stored_rows")
    status = (
        F.when(stored_rows == expected_rows, "ok")
        .when(stored_rows == 0, "not_loaded")
        .when(expected_rows == 0, "not_landed")
        .when(stored_rows < expected_rows, "short")
        .otherwise("surplus")
    )
    return counts.withColumn("status", status)
