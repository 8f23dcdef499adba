"""Row deduplication, previews, counts and completeness checks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barledger.errors import EmptyExtractError

_MAX_KEYS_IN_MESSAGE = 10


def dedup_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column] = ()
) -> DataFrame:
    """Keep the first row per key, sorted by `order_by` descending with nulls last.

    Without `order_by`, an arbitrary row is kept. Spark selects the top row in each input partition
    before the shuffle, so even a heavily skewed key shuffles only one row per partition.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by or keys))
    ranked_df = df.withColumn("_place", F.row_number().over(window))
    return ranked_df.filter(F.col("_place") == 1).drop("_place")


def preview(
    df: DataFrame, count: int, order_by: Sequence[str | Column], per: Sequence[str] = ()
) -> DataFrame:
    """Return the first `count` rows of each `per` group, numbered in `row_no`.

    `order_by` must be unique within a group: ties are treated as duplicates and count once. Each
    input partition is first reduced to its own top rows, which minimizes the shuffle and keeps
    large numbers of duplicates from reaching a single task.
    """
    partition_window = Window.partitionBy(*per, "_partition").orderBy(*order_by)
    sort_cols = [f"_order_{i}" for i in range(len(order_by))]
    candidates = (
        df.withColumn("_partition", F.spark_partition_id())
        .withColumn("_place", F.dense_rank().over(partition_window))
        .filter(F.col("_place") <= count)
        .select(*df.columns, *order_by)
        .toDF(*df.columns, *sort_cols)
        .dropDuplicates([*per, *sort_cols])
    )
    row_no = F.row_number().over(Window.partitionBy(*per).orderBy(*sort_cols))
    return candidates.select(*df.columns, row_no.alias("row_no")).filter(
        F.col("row_no") <= count
    )


def row_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with the total `row_count` and the `distinct_count` of `keys`."""
    key_counts = df.groupBy(*keys).count()
    return key_counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("row_count"),
        F.count("*").alias("distinct_count"),
    )


def find_missing_keys(df: DataFrame, expected_keys: DataFrame) -> DataFrame:
    """Return the distinct rows of `expected_keys` that have no match in `df`."""
    keys = expected_keys.columns
    return expected_keys.distinct().join(df.select(*keys).distinct(), keys, "left_anti")


def require_rows(
    df: DataFrame, label: str, expected_keys: DataFrame | None = None
) -> DataFrame:
    """Return `df`, or raise if it is empty or missing any of `expected_keys`."""
    if df.isEmpty():
        raise EmptyExtractError(f"{label} has no rows")
    if expected_keys is not None:
        missing_keys = find_missing_keys(df, expected_keys).take(_MAX_KEYS_IN_MESSAGE)
        if missing_keys:
            raise EmptyExtractError(
                f"{label} has no rows for keys such as {missing_keys}"
            )
    return df
