"""Queries that run individual load steps on a dataset directory to show their effect on raw data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barledger.defaults import PROCESS_DATE
from barledger.functions.dates import parse_date
from barledger.operators import prices, reports, rows
from barledger.schemas import PRICE_COLUMNS
from barledger.sources import listings
from barledger.sources.files import read_table


def describe_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the unrounded prices, per ticker and overall."""
    return reports.describe_prices(read_table(spark, data_dir, "raw_prices"))


def dedup_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw record for each ticker and date."""
    latest_df = prices.get_latest_bars(read_table(spark, data_dir, "raw_prices"))
    return latest_df.select("ticker", "date", "row_id", *PRICE_COLUMNS)


def preview_prices(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first `count` rows of each fetch."""
    fetch_keys = ["ticker", "fetch_id"]
    value_cols = ["row_id", "date", *PRICE_COLUMNS]
    raw_df = read_table(spark, data_dir, "raw_prices").select(*fetch_keys, *value_cols)
    preview_df = rows.preview(
        raw_df, count, order_by=[F.isnull("date"), "date", "row_id"], per=fetch_keys
    )
    return preview_df.select(*fetch_keys, "row_no", *value_cols)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows before and after deduplicating by ticker and date."""
    return rows.row_count(read_table(spark, data_dir, "raw_prices"), ["ticker", "date"])


def require_rows(
    spark: SparkSession, data_dir: str, as_of: str = PROCESS_DATE
) -> DataFrame:
    """Return the known tickers missing from the daily extract; raise if the extract is empty."""
    extract = prices.filter_for_snapshot(
        read_table(spark, data_dir, "raw_prices"), parse_date(as_of)
    )
    known_tickers = read_table(spark, data_dir, "tickers").select("ticker")
    return rows.find_missing_keys(
        rows.require_rows(extract, f"the extract of {as_of}"), known_tickers
    )


def flatten_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw responses into distinct repository records with their source location."""
    return listings.flatten_repos(
        read_table(spark, data_dir, "repo_responses")
    ).distinct()
