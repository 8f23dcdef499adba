"""Approximate snapshot statistics from single-pass mergeable sketches, without shuffling rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def difference_quantiles(
    snapshots: DataFrame, percents: Sequence[int] = PERCENTS, accuracy: int = 4_000
) -> DataFrame:
    """Estimate quantiles of close minus open per process date (rank error <= 1 / `accuracy`)."""
    estimates = F.percentile_approx(
        "difference", [percent / 100 for percent in percents], accuracy
    )
    by_percent = F.map_from_arrays(F.lit(list(percents)), "estimates")
    return (
        snapshots.filter(F.col("difference").isNotNull())
        .groupBy("process_date")
        .agg(F.count("*").alias("value_count"), estimates.alias("estimates"))
        .select(
            "process_date",
            "value_count",
            F.explode(by_percent).alias("percent", "estimate"),
        )
        .select("process_date", "percent", "value_count", "estimate")
    )


def distinct_bars(snapshots: DataFrame, precision: int = 15) -> DataFrame:
    """Estimate distinct bar counts per process date and cumulatively, using HyperLogLog.

    The standard error is 1.04 / sqrt(2 ** precision), 0.6% by default. The cumulative union runs
    in a single task, over one 16 KB sketch per process date.
    """
    sketches = (
        snapshots.dropna(subset=["ticker", "date", "process_date"])
        .groupBy("process_date")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("ticker", "date"), precision).alias("sketch"),
        )
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("process_date"))
    return sketches.select(
        "process_date",
        "row_count",
        F.hll_sketch_estimate("sketch").alias("distinct_bars"),
        F.hll_sketch_estimate(cumulative_sketch).alias("cumulative_bars"),
    )
