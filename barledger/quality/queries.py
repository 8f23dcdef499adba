"""Entry points for running the data quality checks on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from barledger.defaults import PROCESS_DATE
from barledger.functions.dates import parse_date
from barledger.quality import gaps, landed, stored
from barledger.sinks import ParquetTable
from barledger.sinks.layouts import PARTITION_COLUMN
from barledger.sources import extracts
from barledger.sources.files import read_bars, read_table, table_path


def check_extract_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each CSV extract's columns can be mapped by position, and if not, why."""
    return extracts.check_extract_columns(read_table(spark, data_dir, "price_extracts"))


def quarantine_bad_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every invalid raw row with all of its rejection reasons."""
    return landed.quarantine_bad_bars(
        source=table_path(data_dir, "raw_prices"),
        clean=ParquetTable.scratch(spark, landed.VALID_BARS),
        quarantine=ParquetTable.scratch(spark, landed.QUARANTINED_BARS),
    ).select("row_id", "ticker", "reasons")


def count_duplicate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows before and after deduplication, and the dates with conflicting prices."""
    return landed.count_duplicate_bars(read_table(spark, data_dir, "raw_prices"))


def compare_difference_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches in close minus open between the daily load and the full refresh."""
    return landed.compare_difference_rules(read_table(spark, data_dir, "raw_prices"))


def reconcile_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and stored row counts for every snapshot."""
    snapshots = spark.read.parquet(table_path(data_dir, "price_snapshots")).drop(
        PARTITION_COLUMN
    )
    return stored.reconcile_load_counts(
        read_table(spark, data_dir, "raw_prices"), snapshots
    )


def audit_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, future-dated, incomplete and inconsistent rows in every snapshot."""
    return stored.audit_snapshots(read_table(spark, data_dir, "price_snapshots"))


def flag_price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag closing prices that are outliers relative to their rolling median."""
    return stored.flag_price_spikes(read_bars(spark, data_dir))


def missing_trading_days(
    spark: SparkSession, data_dir: str, as_of: str = PROCESS_DATE
) -> DataFrame:
    """Find the ranges of trading days for which a ticker has no stored close."""
    return gaps.missing_trading_days(
        read_table(spark, data_dir, "price_snapshots"),
        read_table(spark, data_dir, "tickers"),
        read_table(spark, data_dir, "trading_days"),
        parse_date(as_of),
    )


def fill_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a close for each ticker and trading day, forward-filling any gaps."""
    return gaps.fill_price_gaps(
        read_bars(spark, data_dir),
        read_table(spark, data_dir, "tickers"),
        read_table(spark, data_dir, "trading_days"),
    )


def find_broken_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fetches that were truncated before returning a full year of trading days."""
    return gaps.find_broken_fetches(
        read_table(spark, data_dir, "raw_prices"),
        read_table(spark, data_dir, "tickers"),
        read_table(spark, data_dir, "trading_days"),
    )
