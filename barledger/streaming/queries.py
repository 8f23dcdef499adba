"""Run each streaming job once over a dataset directory, treating all files as new input."""

from pyspark.sql import DataFrame, SparkSession

from barledger.scratch import create_scratch_folder
from barledger.sinks import ParquetTable, layouts
from barledger.sources.files import read_table, table_path
from barledger.streaming import crawl_watch, overdue, price_tables, price_watch
from barledger.streaming.landing import StreamConfig


def load_snapshots_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot table after loading every process date in the raw prices."""
    target = ParquetTable.copy_of(
        read_table(spark, data_dir, "price_snapshots"), layouts.SNAPSHOTS
    )
    landing = table_path(data_dir, "raw_prices")
    return price_tables.load_snapshots_incrementally(
        landing, target, _new_stream_config(spark)
    )


def stream_append_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all price rows, deduplicated and rounded to cents."""
    target = ParquetTable.scratch(spark, price_tables.PRICE_LOG)
    return price_tables.append_prices(
        table_path(data_dir, "raw_prices"), target, _new_stream_config(spark)
    )


def stream_latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest bar for each ticker."""
    target = ParquetTable.scratch(spark, price_tables.LATEST_BARS)
    landing = table_path(data_dir, "raw_prices")
    return price_tables.latest_bars(
        landing, target, _new_stream_config(spark, small_state=True)
    )


def stream_landing_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of rows, invalid closes and late arrivals by process date and fetch hour."""
    target = ParquetTable.scratch(spark, price_watch.HOURLY_LANDING_STATS)
    landing = table_path(data_dir, "raw_prices")
    return price_watch.landing_monitor(
        landing, target, _new_stream_config(spark, small_state=True)
    )


def stream_move_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per ticker, day and direction for price moves of at least 5%."""
    return price_watch.move_alerts(
        landing=table_path(data_dir, "raw_prices"),
        tickers=read_table(spark, data_dir, "tickers"),
        target=ParquetTable.scratch(spark, price_watch.ALERTS),
        run=_new_stream_config(spark),
    )


def stream_overdue_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with its ticker's first price arrival within five minutes, if any."""
    return overdue.overdue_requests(
        requests_landing=table_path(data_dir, "run_parameters"),
        prices_landing=table_path(data_dir, "raw_prices"),
        target=ParquetTable.scratch(spark, overdue.REQUEST_STATUSES),
        run=_new_stream_config(spark),
    )


def stream_repo_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently fetched record for each repository."""
    target = ParquetTable.scratch(spark, crawl_watch.LIVE_CATALOG)
    landing = table_path(data_dir, "repo_responses")
    return crawl_watch.repo_catalog(landing, target, _new_stream_config(spark))


def stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's failed requests, sessionized into bursts."""
    target = ParquetTable.scratch(spark, crawl_watch.FAILURE_BURSTS)
    landing = table_path(data_dir, "repo_responses")
    return crawl_watch.failure_bursts(landing, target, _new_stream_config(spark))


def _new_stream_config(spark: SparkSession, small_state: bool = False) -> StreamConfig:
    """Create a stream config with a new checkpoint directory.

    Each state partition writes a file per batch, so `small_state` uses just one partition per core.
    """
    cores = spark.sparkContext.defaultParallelism
    return StreamConfig(
        create_scratch_folder(spark, "checkpoint"),
        partitions=cores if small_state else None,
    )
