"""Match load requests to subsequent price arrivals to detect overdue requests.

A stream-stream outer join requires watermarks, which would drop late rows and delay output for the
latest requests, and it emits every matching row per request. Instead, both streams are appended to
one timeline table, and each batch recomputes matches for the tickers and time ranges it affects.
"""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barledger import schemas
from barledger.functions.dates import to_micros, time_bucket, utc_day
from barledger.operators.partitioning import join_summary
from barledger.scratch import cached
from barledger.sinks import ParquetTable
from barledger.sinks.changelog import (
    read_current_rows,
    append_changes,
    changelog_layout,
)
from barledger.sinks.layouts import PARTITION_COLUMN, Layout
from barledger.streaming.landing import StreamConfig

REQUEST_STATUSES = changelog_layout(
    schemas.build_schema(
        run_id=schemas.LONG,
        ticker=schemas.TEXT,
        first_landed_at=schemas.TIMESTAMP,
        due_at=schemas.TIMESTAMP,
    ),
    keys=["run_id"],
)
# `run_id` is set for requests and null for price arrivals.
_TIMELINE = Layout(
    schemas.build_schema(
        ticker=schemas.TEXT, at=schemas.TIMESTAMP, run_id=schemas.LONG, day=schemas.DATE
    ),
    partition_by="day",
    distribute_by=(PARTITION_COLUMN,),
    sort_by=("at",),
)
_DAY = timedelta(days=1)


def overdue_requests(
    requests_landing: str,
    prices_landing: str,
    target: ParquetTable,
    run: StreamConfig,
    wait: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Maintain one status row per request, with its ticker's first price arrival within `wait`.

    Without a trigger interval, all deadlines are treated as expired once the input is exhausted.
    """
    if wait > _DAY:
        raise ValueError("the wait can be at most one day")
    spark = target.spark
    timeline = ParquetTable(spark, f"{run.checkpoint}/timeline", _TIMELINE)
    requests = run.read(spark, requests_landing, schemas.RUN_PARAMETERS)
    raw_prices = run.read(spark, prices_landing, schemas.RAW_PRICES)
    events = requests.select(
        "ticker", F.col("triggered_at").alias("at"), "run_id"
    ).unionByName(
        raw_prices.select("ticker", F.col("landed_at").alias("at")),
        allowMissingColumns=True,
    )

    def update_statuses(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(
            batch_df.distinct().withColumn("day", utc_day(F.col("at")))
        ) as new_events:
            timeline.append(new_events)
            # An event affects requests in its own time bucket and the previous one. Matching those
            # requests also requires the price arrivals in the next bucket.
            candidates = _filter_nearby_slots(
                _scan_time_range(timeline, new_events, 2 * wait),
                new_events,
                wait,
                [-1, 0, 1],
            )
            affected = _filter_nearby_slots(
                match_requests(candidates, wait), new_events, wait, [-1, 0]
            )
            due_at = F.timestamp_micros(F.unix_micros("at") + to_micros(wait))
            append_changes(target, affected.withColumn("due_at", due_at))

    run.for_each_batch(events, update_statuses)
    return read_request_statuses(
        target, datetime.now(timezone.utc) if run.interval else None
    )


def read_request_statuses(target: ParquetTable, now: datetime | None) -> DataFrame:
    """Return each request with an `overdue` flag, which is null if it is still pending at `now`."""
    is_unmatched = F.col("first_landed_at").isNull()
    is_pending = is_unmatched & (F.col("due_at") >= F.lit(now)) if now else F.lit(False)
    return (
        read_current_rows(target)
        .withColumn("overdue", F.when(~is_pending, is_unmatched))
        .drop("due_at")
    )


def match_requests(timeline: DataFrame, wait: timedelta) -> DataFrame:
    """Match each request on the timeline to its ticker's first price arrival within `wait`.

    Time buckets have width `wait`, so a match is in the request's bucket or the next. Even for a
    hot ticker, a window partition holds only that ticker's distinct timestamps from two buckets.
    """
    is_request = F.col("run_id").isNotNull()
    event_time = F.col("at")
    bucket = time_bucket(event_time, wait)
    buckets = F.when(F.col("asks"), F.array(bucket)).otherwise(
        F.array(bucket, bucket - 1)
    )
    lookahead_window = Window.partitionBy("ticker", "slot").orderBy(event_time.desc())
    matches = (
        timeline.select("ticker", event_time, is_request.alias("asks"))
        .withColumn("slot", F.explode(buckets))
        .distinct()
        .withColumn(
            "first_landed_at",
            F.min(F.when(~F.col("asks"), event_time)).over(lookahead_window),
        )
        .filter("asks")
        .filter(
            F.unix_micros("first_landed_at") - F.unix_micros(event_time)
            <= to_micros(wait)
        )
        .select("ticker", event_time, "first_landed_at")
    )
    return (
        timeline.filter(is_request).distinct().join(matches, ["ticker", "at"], "left")
    )


def _scan_time_range(
    timeline: ParquetTable, new_events: DataFrame, margin: timedelta
) -> DataFrame:
    """Read stored events within `margin` of the batch's time range, pruning other files."""
    min_micros, max_micros = new_events.agg(
        F.unix_micros(F.min("at")), F.unix_micros(F.max("at"))
    ).first()
    if min_micros is None:
        return timeline.scan([])
    days = map(date.fromisoformat, timeline.partitions_of(new_events))
    offsets = range(-margin.days - 1, margin.days + 2)
    candidates = timeline.scan(
        {str(day + offset * _DAY) for day in days for offset in offsets}
    )
    bounds = (
        F.timestamp_micros(F.lit(micros))
        for micros in (min_micros - to_micros(margin), max_micros + to_micros(margin))
    )
    return candidates.filter(F.col("at").between(*bounds))


def _filter_nearby_slots(
    events: DataFrame, new_events: DataFrame, wait: timedelta, offsets: list[int]
) -> DataFrame:
    """Keep events whose time bucket is at one of `offsets` from a new event for the same ticker."""

    def build_join_key(offset: int) -> Column:
        return F.struct(
            "ticker", (time_bucket(F.col("at"), wait) + offset).alias("slot")
        )

    affected_keys = new_events.select(
        F.explode(F.array(*map(build_join_key, offsets))).alias("place")
    ).distinct()
    keyed_events = events.withColumn("place", build_join_key(0))
    return join_summary(keyed_events, affected_keys, "place", "left_semi").drop("place")
