"""Running totals and ranks over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barledger.scratch import materialize

SortOrder = Sequence[str | Column]


def with_offsets(
    df: DataFrame, column: str, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add `offset`, the exclusive running sum of `column` within each group of `keys`.

    Rows are range-partitioned into similarly sized buckets and materialized, so that task retries
    see the same buckets. `order_by` must be unique within a group, and keys must not be null.
    """
    bucketed_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "bucket", F.spark_partition_id()
    )
    return with_offsets_by_bucket(
        materialize(bucketed_df, "ranges"), column, keys, order_by
    )


def with_offsets_by_bucket(
    df: DataFrame, column: str, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add `offset` as in `with_offsets`, ordering by an existing `bucket` column, then `order_by`.

    Each window partition holds only one bucket's rows or one group's bucket totals.
    """
    bucket_keys = [*keys, "bucket"]
    bucket_offset = _exclusive_running_sum(
        "total", Window.partitionBy(*keys).orderBy("bucket")
    )
    totals = df.groupBy(*bucket_keys).agg(F.sum(column).alias("total"))
    offsets = totals.select(*bucket_keys, bucket_offset.alias("offset"))
    local_offset = _exclusive_running_sum(
        column, Window.partitionBy(*bucket_keys).orderBy(*order_by)
    )
    return (
        df.join(offsets, bucket_keys)
        .withColumn("offset", F.col("offset") + local_offset)
        .drop("bucket")
    )


def _exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(column).over(running_window) - F.col(column)
