"""Backfill data missed by earlier loads without modifying existing rows."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barledger import schemas
from barledger.functions.dates import (
    day_end,
    day_in_window,
    parse_date,
    parse_date_or_today,
)
from barledger.operators import prices
from barledger.schemas import SNAPSHOT_KEYS
from barledger.scratch import materialize
from barledger.sinks import Table
from barledger.sources.files import Source, read_source

_MAX_DAYS_PER_YEAR = 366


def backfill_price_snapshots(
    source: Source, target: Table, start: str | date, end: str | date
) -> DataFrame:
    """Backfill each ticker's missing snapshots from `start` to `end` and return the added rows.

    Snapshots are built from the latest landed version of each bar and exclude bars after their
    process date. Existing files are not modified, and rerunning after an interruption leaves no
    partial snapshots.
    """
    start_date = parse_date(start)
    end_date = parse_date(end)
    if end_date < start_date:
        raise ValueError(f"the range from {start_date} to {end_date} is empty")
    day_offsets = range((end_date - start_date).days + 1)
    dates = [
        (start_date + timedelta(days=offset)).isoformat() for offset in day_offsets
    ]
    raw = read_source(target.spark, source, schemas.RAW_PRICES)

    target.ensure()
    existing = materialize(
        target.scan_snapshots(dates).select(*SNAPSHOT_KEYS).distinct(), "present"
    )
    missing = _snapshots_between(raw, start_date, end_date).join(
        existing, SNAPSHOT_KEYS, "left_anti"
    )
    target.append_whole(missing)
    stored = target.scan_snapshots(dates).filter(F.col("ticker").isNotNull())
    return stored.join(existing, SNAPSHOT_KEYS, "left_anti").select(
        *target.schema.names
    )


def resume_partial_load(
    source: Source, target: Table, process_date: str | date | None = None
) -> DataFrame:
    """Append the latest version of each bar missing from a snapshot and return the snapshot."""
    day = parse_date_or_today(process_date)
    raw = read_source(target.spark, source, schemas.RAW_PRICES)
    candidates = prices.to_price_rows(
        prices.get_latest_bars(prices.filter_for_snapshot(raw, day))
    )
    target.ensure()
    existing_keys = target.scan_snapshot(day).select("ticker", "date").distinct()
    missing = candidates.join(existing_keys, existing_keys.columns, "left_anti")
    target.append(prices.with_process_date(missing, day))
    return target.scan_snapshot(day)


def _snapshots_between(raw: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Explode each bar to the process dates in the range whose one-year lookback includes it."""
    start = F.lit(start_date)
    end = F.lit(end_date)
    bar_time = F.col("date")
    in_range = (bar_time >= day_end(F.add_months(start, -12))) & (
        bar_time < day_end(end)
    )
    history = prices.to_price_rows(prices.get_latest_bars(raw.filter(in_range)))
    day = F.col("date").cast(schemas.DATE)
    process_date = F.col("process_date")
    dates = F.sequence(
        F.greatest(start, day), F.least(end, F.date_add(day, _MAX_DAYS_PER_YEAR))
    )
    exploded = history.withColumn("process_date", F.explode(dates))
    return prices.with_process_date(
        exploded.filter(day_in_window(day, process_date)), process_date
    )
