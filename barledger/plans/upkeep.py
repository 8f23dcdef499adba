"""Snapshot table maintenance: deletion, compaction and retention."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barledger.functions.dates import parse_date
from barledger.operators.partitioning import cluster_for_write
from barledger.schemas import SNAPSHOT_KEYS
from barledger.scratch import materialize
from barledger.sinks import ParquetTable, Table


def delete_snapshot(target: Table, process_date: str | date) -> DataFrame:
    """Delete one process date, if it exists, and return the remaining rows."""
    day = parse_date(process_date)
    target.ensure()
    target.delete_snapshot(day)
    return target.scan()


def compact_snapshots(
    target: ParquetTable, process_dates: Sequence[str | date] = ()
) -> DataFrame:
    """Drop exact duplicates and cluster rows by ticker for the given dates (default: all)."""
    requested_partitions = [parse_date(day).isoformat() for day in process_dates]
    target.ensure()
    partitions = requested_partitions or target.partitions()
    deduped = target.scan(partitions).distinct()
    target.rewrite(partitions, cluster_for_write(deduped, SNAPSHOT_KEYS, sort_by=()))
    return target.scan()


def expire_snapshots(target: ParquetTable, retain_last: int = 2) -> DataFrame:
    """Delete all but each ticker's latest `retain_last` snapshots and its last of every month.

    Rows with a null ticker or process date are always retained. Returns `rows_before` and
    `rows_after` for every original snapshot. Partitions with no expired rows are not rewritten.
    """
    target.ensure()
    row_counts = (
        target.scan().groupBy(*SNAPSHOT_KEYS).agg(F.count("*").alias("rows_before"))
    )
    before = materialize(_mark_expired(row_counts, retain_last), "snapshots")
    expired = before.filter("expired").select(*SNAPSHOT_KEYS)
    if partitions := target.partitions_of(expired):
        target.rewrite(
            partitions,
            target.scan(partitions).join(expired, SNAPSHOT_KEYS, "left_anti"),
        )

    after = target.scan().select(*SNAPSHOT_KEYS, F.lit(True).alias("remains"))
    return (
        before.unionByName(after, allowMissingColumns=True)
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            F.max("rows_before").alias("rows_before"),
            F.count("remains").alias("rows_after"),
        )
    )


def _mark_expired(snapshots: DataFrame, retain_last: int) -> DataFrame:
    latest_first = Window.partitionBy("ticker").orderBy(F.desc("process_date"))
    month = F.substring("process_date", 1, 7)
    is_superseded = month == F.lag(month).over(latest_first)
    is_old = F.row_number().over(latest_first) > retain_last
    return snapshots.withColumn(
        "expired", F.col("ticker").isNotNull() & is_old & is_superseded
    )
