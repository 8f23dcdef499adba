"""Entry points that run the history queries against a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from barledger.history import as_of, renames, rescaling, revisions
from barledger.sinks import ParquetTable
from barledger.sources.files import read_bars, read_table


def diff_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed between each ticker's consecutive snapshots."""
    return revisions.diff_snapshots(read_table(spark, data_dir, "price_snapshots"))


def price_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each close with the range of process dates it was valid for."""
    target = ParquetTable.scratch(spark, revisions.REVISIONS)
    return revisions.price_revision_history(
        read_table(spark, data_dir, "price_snapshots"), target
    )


def splice_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each ticker's full price history, adjusted for later splits and dividends."""
    return rescaling.splice_price_history(
        read_table(spark, data_dir, "price_snapshots")
    )


def explain_rescalings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots with a fully rescaled history and check if a split or dividend explains it."""
    raw_prices = read_table(spark, data_dir, "raw_prices")
    return rescaling.explain_rescalings(
        read_table(spark, data_dir, "price_snapshots"), raw_prices
    )


def prices_as_of_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest close available as of each request's process date."""
    requests = read_table(spark, data_dir, "run_parameters")
    return as_of.prices_as_of(requests, read_table(spark, data_dir, "price_snapshots"))


def stitch_renamed_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's full history under its current ticker."""
    bars = read_bars(spark, data_dir)
    return renames.stitch_renamed_tickers(bars, read_table(spark, data_dir, "tickers"))
