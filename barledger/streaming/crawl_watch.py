"""Streaming jobs that maintain the repository catalog and crawl failure bursts."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barledger import schemas
from barledger.functions.dates import to_micros, time_bucket
from barledger.operators.partitioning import join_summary
from barledger.scratch import cached
from barledger.sinks import ParquetTable
from barledger.sinks.changelog import (
    read_current_rows,
    append_changes,
    changelog_layout,
)
from barledger.sinks.layouts import PARTITION_COLUMN, Layout, hash_bucket
from barledger.sinks.merge import append_missing
from barledger.sources.listings import flatten_repos
from barledger.sources.web import OK
from barledger.streaming.landing import StreamConfig


def _reduce_repo_records(logged: DataFrame) -> DataFrame:
    """Reduce the changelog to one row per id. Uses only min and max, so replays are idempotent."""
    value_columns = [name for name in schemas.REPOS.names if name != "id"]
    record = F.struct("last_seen", "response_id", "element", *value_columns, "batch")
    return (
        logged.groupBy("id")
        .agg(F.min("first_seen").alias("first_seen"), F.max(record).alias("record"))
        .select("id", "first_seen", "record.*")
    )


# `response_id` and `element` are stored as tiebreakers for picking the latest record across batches.
LIVE_CATALOG = changelog_layout(
    schemas.build_schema(
        schemas.REPOS,
        first_seen=schemas.TIMESTAMP,
        last_seen=schemas.TIMESTAMP,
        response_id=schemas.LONG,
        element=schemas.INT,
    ),
    keys=["id"],
    fold=_reduce_repo_records,
)
FAILURE_BURSTS = changelog_layout(
    schemas.build_schema(
        owner=schemas.TEXT,
        started_at=schemas.TIMESTAMP,
        ended_at=schemas.TIMESTAMP,
        failures=schemas.LONG,
        timeouts=schemas.LONG,
    ),
    keys=["owner"],
)
_FAILURES = Layout(
    schemas.build_schema(
        response_id=schemas.LONG,
        owner=schemas.TEXT,
        status=schemas.INT,
        fetched_at=schemas.TIMESTAMP,
    ),
    partition_by=hash_bucket("owner"),
    distribute_by=(PARTITION_COLUMN,),
)


def repo_catalog(landing: str, target: ParquetTable, run: StreamConfig) -> DataFrame:
    """Maintain the latest record for each repository, with first-seen and last-seen timestamps."""
    records = flatten_repos(run.read(target.spark, landing, schemas.REPO_RESPONSES))
    timestamped = records.withColumns(
        dict.fromkeys(["first_seen", "last_seen"], F.col("fetched_at"))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_changes(
            target, _reduce_repo_records(batch_df.withColumn("batch", F.lit(batch_id)))
        )

    run.for_each_batch(timestamped, write_batch)
    return read_current_rows(target).drop("response_id", "element")


def failure_bursts(
    landing: str,
    target: ParquetTable,
    run: StreamConfig,
    gap: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Maintain one row per burst: a sequence of an owner's failures at most `gap` apart.

    A late-arriving failure can merge two bursts, so each batch recomputes the bursts of its owners
    from their failure history, which is stored in the checkpoint directory.
    """
    failures = ParquetTable(target.spark, f"{run.checkpoint}/failures", _FAILURES)

    def recompute_bursts(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df.distinct()) as new_failures:
            append_missing(failures, new_failures, ["response_id"])
            history = failures.scan(failures.partitions_of(new_failures))
            owners = new_failures.select("owner").distinct()
            affected = join_summary(history, owners, "owner", "left_semi")
            append_changes(target, group_failures(affected, gap))

    responses = run.read(target.spark, landing, schemas.REPO_RESPONSES)
    failed = responses.filter(~F.col("status").eqNullSafe(OK))
    run.for_each_batch(failed.select(*failures.schema.names), recompute_bursts)
    return read_current_rows(target)


def group_failures(failures: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize deduplicated failures into bursts.

    All failures in a time bucket of width `gap` belong to the same burst. Pre-aggregating by bucket
    limits the window input to one row per owner and bucket, regardless of the failure count.
    """
    buckets = failures.groupBy("owner", time_bucket(F.col("fetched_at"), gap)).agg(
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("ended_at"),
        F.count("*").alias("failures"),
        F.count_if(F.col("status").isNull()).alias("timeouts"),
    )
    owner_window = Window.partitionBy("owner").orderBy("started_at")
    idle_micros = F.unix_micros("started_at") - F.unix_micros(
        F.lag("ended_at").over(owner_window)
    )
    return (
        buckets.withColumn("breaks", idle_micros > to_micros(gap))
        .withColumn("burst", F.count_if("breaks").over(owner_window))
        .groupBy("owner", "burst")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("failures").alias("failures"),
            F.sum("timeouts").alias("timeouts"),
        )
        .drop("burst")
    )
