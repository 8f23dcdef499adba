"""Exact medians of groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barledger.operators.partitioning import join_summary
from barledger.scratch import create_scratch_folder

_SKETCH_ACCURACY = 10_000
# Five times the sketch's rank error, so the bounds are guaranteed to contain the median.
_QUANTILE_MARGIN = 5 / _SKETCH_ACCURACY


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    also: Sequence[Column] = (),
    few_groups: bool = False,
) -> DataFrame:
    """Return the keys, the aggregates in `also` and `median_<column>` per group. Scans `df` twice.

    Spark's `median` holds every distinct value of a group in one buffer, so a quantile sketch first
    bounds each median. Clamping values to those bounds preserves the median and leaves only about
    a thousandth of them to buffer.

    Set `few_groups` if key cardinality does not grow with the data. The bounds are then
    materialized so Spark knows their size and can avoid shuffling `df` when they are small.
    """
    # Use a struct as a null-safe join key: it equals itself even when its fields are null.
    group_key = F.struct(*keys).alias("_group")
    bounds = F.percentile_approx(
        column, [0.5 - _QUANTILE_MARGIN, 0.5 + _QUANTILE_MARGIN], _SKETCH_ACCURACY
    )
    value = F.col(column)
    lower = F.col("_bracket")[0]
    upper = F.col("_bracket")[1]
    clamped = F.when(value < lower, lower).when(value > upper, upper).otherwise(value)
    if not few_groups:
        keyed_df = df.withColumn("_group", group_key)
        bounds_df = keyed_df.groupBy("_group").agg(bounds.alias("_bracket"))
        groups = join_summary(keyed_df, bounds_df, "_group").groupBy(*keys)
        return groups.agg(*also, F.median(clamped).alias(f"median_{column}"))

    summary = df.groupBy(*keys).agg(*also, bounds.alias("_bracket"))
    bounds_df = _materialize_brackets(summary.select(group_key, "*").drop(*keys))
    joined_df = join_summary(df.select(group_key, column), bounds_df, "_group").select(
        "_group.*", "*"
    )
    # Pre-aggregate value counts; otherwise each task would sort all its rows for the percentile.
    output_cols = summary.drop("_bracket").columns
    counts = joined_df.groupBy(*output_cols, clamped.alias("_within")).agg(
        F.count("*").alias("_rows")
    )
    median = F.percentile("_within", 0.5, F.col("_rows"))
    return counts.groupBy(*output_cols).agg(median.alias(f"median_{column}"))


def _materialize_brackets(bounds_df: DataFrame) -> DataFrame:
    """Write the bounds to scratch storage and read them back.

    Unlike `materialize`, this does not pack more files into each task, since the sketches sort
    each task's rows.
    """
    path = create_scratch_folder(bounds_df.sparkSession, "brackets")
    bounds_df.hint("rebalance").write.mode("append").parquet(path)
    return bounds_df.sparkSession.read.schema(bounds_df.schema).parquet(path)
