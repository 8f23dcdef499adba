"""Streaming ingestion metrics and price move alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barledger import schemas
from barledger.functions.dates import to_micros, time_bucket, utc_day
from barledger.functions.money import positive_or_null, is_finite
from barledger.sinks import ParquetTable
from barledger.sinks.changelog import read_current_rows, changelog_layout
from barledger.sinks.layouts import PARTITION_COLUMN, Layout
from barledger.sinks.merge import append_missing
from barledger.streaming.landing import StreamConfig

HOURLY_LANDING_STATS = changelog_layout(
    schemas.build_schema(
        process_date=schemas.DATE,
        hour_start=schemas.TIMESTAMP,
        row_count=schemas.LONG,
        bad_closes=schemas.LONG,
        late_rows=schemas.LONG,
        max_delay_seconds=schemas.LONG,
    ),
    keys=["process_date", "hour_start"],
)
ALERTS = Layout(
    schemas.build_schema(
        ticker=schemas.TEXT,
        trade_day=schemas.DATE,
        direction=schemas.TEXT,
        company=schemas.TEXT,
        sector=schemas.TEXT,
    ),
    partition_by="year(trade_day)",
    distribute_by=(PARTITION_COLUMN,),
    sort_by=("trade_day", "ticker"),
)
_ALERT_KEYS = ["trade_day", "ticker", "direction"]
_HOUR = timedelta(hours=1)


def landing_monitor(
    landing: str, target: ParquetTable, run: StreamConfig, late_after: timedelta = _HOUR
) -> DataFrame:
    """Count rows, invalid closes and late arrivals by process date and UTC fetch hour."""
    raw_prices = run.read(target.spark, landing, schemas.RAW_PRICES)
    hour_start = F.timestamp_seconds(
        time_bucket(F.col("fetched_at"), _HOUR) * _HOUR.seconds
    )
    delay_micros = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
    hourly_stats = raw_prices.groupBy(
        "process_date", hour_start.alias("hour_start")
    ).agg(
        F.count("*").alias("row_count"),
        (F.count("*") - F.count_if(is_finite(F.col("close")))).alias("bad_closes"),
        F.count_if(delay_micros > to_micros(late_after)).alias("late_rows"),
        F.unix_seconds(F.timestamp_micros(F.max(delay_micros))).alias(
            "max_delay_seconds"
        ),
    )
    run.mirror(hourly_stats, target)
    return read_current_rows(target)


def move_alerts(
    landing: str,
    tickers: DataFrame,
    target: ParquetTable,
    run: StreamConfig,
    up_threshold: float = 1.05,
    down_threshold: float = 0.95,
) -> DataFrame:
    """Append one alert per ticker, day and direction when the close/open ratio reaches a threshold.

    Alerts are deduplicated against the target table, so the stream is stateless.
    """
    ratio = positive_or_null(F.col("close")) / positive_or_null(F.col("open"))
    direction = F.when(ratio >= up_threshold, "up").when(
        ratio <= down_threshold, "down"
    )
    ticker_lookup = tickers.select("ticker", "company", "sector")
    moves = run.read(target.spark, landing, schemas.RAW_PRICES).select(
        "ticker",
        utc_day(F.col("date")).alias("trade_day"),
        direction.alias("direction"),
    )

    def append_alerts(batch_df: DataFrame, _batch_id: int) -> None:
        append_missing(
            target,
            batch_df.distinct().join(ticker_lookup, "ticker", "left"),
            _ALERT_KEYS,
        )

    run.for_each_batch(moves.dropna(), append_alerts)
    return target.scan()
