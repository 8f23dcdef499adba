"""Collapse runs of consecutive observations with the same state into SCD Type 2 versions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barledger.scratch import materialize


def versions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    state_cols: Sequence[str],
) -> DataFrame:
    """Return one row per run of consecutive rows with the same state.

    The output has the keys, a 1-based `version`, the state columns, `valid_from`, `valid_to` and
    `sightings` (the observation count). Validity bounds come from the first `order_by` column.
    Each key is sorted in one task, so use `versions_by_time_slice` unless rows per key are bounded.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    state = F.struct(*state_cols)
    run_starts = df.withColumns(
        {
            "_place": F.row_number().over(window),
            "_end": F.count("*").over(full_window) + 1,
            "_starts": ~state.eqNullSafe(F.lag(state).over(window)),
        }
    ).filter("_starts")
    return run_starts.select(
        *keys,
        F.row_number().over(window).alias("version"),
        *state_cols,
        F.col(order_by[0]).alias("valid_from"),
        F.lead(order_by[0]).over(window).alias("valid_to"),
        (F.coalesce(F.lead("_place").over(window), "_end") - F.col("_place")).alias(
            "sightings"
        ),
    )


def versions_by_time_slice(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    state_cols: Sequence[str],
    time_slice: Column,
) -> DataFrame:
    """Compute `versions` for non-null keys that may be heavily skewed.

    Each `time_slice`, which must be non-decreasing in `order_by`, is processed independently. The
    per-key window sees only one summary row per slice, used to merge runs across slice boundaries
    and renumber them.
    """
    slice_keys = [*keys, "_slice"]
    slice_versions = versions(
        df.withColumn("_slice", time_slice), slice_keys, order_by, state_cols
    )
    slice_versions = materialize(slice_versions, "versions")
    slices = slice_versions.groupBy(*slice_keys).agg(
        F.max("version").alias("runs"),
        F.min("valid_from").alias("start"),
        F.min_by(F.struct(*state_cols), "version").alias("opening"),
        F.max_by(F.struct(*state_cols), "version").alias("closing"),
    )
    window = Window.partitionBy(*keys).orderBy("_slice")
    matches_prev = F.col("opening").eqNullSafe(F.lag("closing").over(window))
    matches_next = F.col("closing").eqNullSafe(F.lead("opening").over(window))
    boundaries = slices.withColumn(
        "new_runs", F.col("runs") - matches_prev.cast("int")
    ).select(
        *slice_keys,
        (F.sum("new_runs").over(window) - F.col("runs")).alias("_earlier_runs"),
        F.when(~matches_next, F.lead("start").over(window)).alias("_next_start"),
    )
    return (
        slice_versions.join(boundaries, slice_keys)
        .withColumn("version", (F.col("version") + F.col("_earlier_runs")).cast("int"))
        .groupBy(*keys, "version", *state_cols)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max(F.coalesce("valid_to", "_next_start")).alias("valid_to"),
            F.sum("sightings").alias("sightings"),
        )
    )
