"""Streaming jobs that incrementally update the price tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barledger import schemas
from barledger.folders import Folder
from barledger.functions.money import is_finite
from barledger.operators import prices
from barledger.operators.rows import dedup_by_key
from barledger.sinks import ParquetTable
from barledger.sinks.changelog import read_current_rows, changelog_layout
from barledger.sinks.layouts import Layout
from barledger.sinks.merge import append_missing, append_idempotent
from barledger.streaming.landing import StreamConfig

PRICE_LOG = Layout(
    schemas.build_schema(
        schemas.build_schema(row_id=schemas.LONG), schemas.PRICE_SNAPSHOTS
    ),
    partition_by="process_date",
    sort_by=("row_id",),
)
LATEST_BARS = changelog_layout(
    schemas.build_schema(
        schemas.PRICES, row_id=schemas.LONG, fetched_at=schemas.TIMESTAMP
    ),
    ["ticker"],
)


def load_snapshots_incrementally(
    landing: str, target: ParquetTable, run: StreamConfig
) -> DataFrame:
    """Keep each process date's snapshot in sync with all rows received for that date.

    A snapshot may arrive in parts, days apart. The first batch containing a date overwrites its
    partition and writes a marker in the checkpoint directory. Later batches only append, so late
    data does not trigger a partition rewrite. Source files may be archived once they are loaded.
    """
    marker_dir = Folder(target.spark, run.checkpoint) / "snapshots"
    process_date = F.col("process_date")
    target.ensure()

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        dates = set(target.partitions_of(batch_df))
        first_batch_by_date = dict(
            marker.split("_") for marker in (marker_dir / "begun").names()
        )
        new_dates = {
            day
            for day in dates
            if int(first_batch_by_date.get(day, batch_id)) == batch_id
        }
        price_rows = prices.to_price_rows(batch_df, keep=["process_date"])
        for day in new_dates:
            (marker_dir / "begun").mark(f"{day}_{batch_id}")
        if new_dates:
            target.replace_partitions(price_rows.filter(process_date.isin(new_dates)))
        if append_dates := dates - new_dates:
            batch_marker = marker_dir / f"batch-{batch_id}"
            append_idempotent(
                target,
                price_rows.filter(process_date.isin(append_dates)),
                append_dates,
                batch_marker,
            )

    raw_prices = run.read(target.spark, landing, schemas.RAW_PRICES)
    trailing_prices = prices.select_prices(
        prices.filter_trailing_window(raw_prices, process_date), ["process_date"]
    )
    run.for_each_batch(
        prices.with_process_date(trailing_prices, process_date), load_batch
    )
    return target.scan()


def append_prices(landing: str, target: ParquetTable, run: StreamConfig) -> DataFrame:
    """Append each price row exactly once, rounded to cents, despite duplicate or late delivery.

    Rows are deduplicated against the target table by `row_id`, so the stream is stateless.
    """
    raw_prices = run.read(target.spark, landing, schemas.RAW_PRICES)
    price_rows = prices.to_price_rows(raw_prices, keep=["row_id", "process_date"])

    def append_batch(batch_df: DataFrame, _batch_id: int) -> None:
        append_missing(target, dedup_by_key(batch_df, ["row_id"]), ["row_id"])

    run.for_each_batch(
        prices.with_process_date(price_rows, F.col("process_date")), append_batch
    )
    return target.scan()


def latest_bars(landing: str, target: ParquetTable, run: StreamConfig) -> DataFrame:
    """Maintain each ticker's latest bar with a finite close. State is one row per ticker."""
    raw_prices = run.read(target.spark, landing, schemas.RAW_PRICES)
    bar = F.struct("date", *prices.VERSION_ORDER, *schemas.PRICE_COLUMNS)
    latest = (
        raw_prices.filter(F.col("date").isNotNull() & is_finite(F.col("close")))
        .groupBy("ticker")
        .agg(F.max(bar).alias("bar"))
        .select("ticker", "bar.*")
    )
    run.mirror(prices.to_price_rows(latest, keep=["row_id", "fetched_at"]), target)
    return read_current_rows(target)
