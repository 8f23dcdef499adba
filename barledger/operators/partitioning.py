"""Partitioning and join helpers for skewed data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cluster_for_write(
    df: DataFrame, distribute_by: Sequence[str], sort_by: Sequence[str]
) -> DataFrame:
    """Cluster rows by `distribute_by` and sort within each partition by `sort_by`.

    Rebalancing, unlike repartitioning, lets Spark split a skewed key across several files and
    coalesce small partitions. No shuffle occurs if `distribute_by` is empty.
    """
    if distribute_by:
        df = df.hint("rebalance", *distribute_by)
    return df.sortWithinPartitions(*sort_by) if sort_by else df


def join_summary(
    df: DataFrame, summary: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a summary with one row per join key.

    Spark broadcasts the summary if its runtime size is small. Otherwise it splits the skewed
    partition of `df`, but only if both sides come directly from a shuffle. An aggregate on the join
    key does not, so the summary gets an extra shuffle, hash-based to be deterministic on retry.
    """
    key_hash = F.xxhash64(on) if isinstance(on, str) else F.xxhash64(*on)
    shuffled_df = (
        summary.withColumn("_hash", key_hash).hint("rebalance", "_hash").drop("_hash")
    )
    return df.join(shuffled_df, on, how)


def repartition_for_parallelism(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition into a fixed number of partitions, for compute-heavy work on small inputs.

    Uses at least one partition per core and no fewer than `spark.sql.shuffle.partitions`.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )
