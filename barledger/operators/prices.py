"""Transformations from raw provider prices to warehouse rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barledger.functions.dates import timestamp_in_window, utc_day, utc_wall_time
from barledger.functions.money import positive_or_null, money_difference, round_to_cents
from barledger.operators.columns import rename_columns
from barledger.operators.rows import dedup_by_key
from barledger.schemas import PRICE_COLUMNS, PRICES, TEXT

# Sort keys for selecting the latest bar version and the latest fetch (highest is latest).
VERSION_ORDER = ("fetched_at", "row_id")
FETCH_ORDER = ("fetched_at", "fetch_id")


def select_prices(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select ticker, OHLC prices, date and `keep`, dropping volume, dividends and splits."""
    return raw_df.select("ticker", *PRICE_COLUMNS, "date", *keep)


def to_money(df: DataFrame, columns: Sequence[str] = PRICE_COLUMNS) -> DataFrame:
    """Round double columns to cents."""
    return df.withColumns({name: round_to_cents(F.col(name)) for name in columns})


def with_price_difference(df: DataFrame) -> DataFrame:
    """Add `difference` (close minus open) from prices already rounded to cents."""
    return df.withColumn("difference", money_difference(F.col("close"), F.col("open")))


def with_raw_price_difference(df: DataFrame) -> DataFrame:
    """Add `difference` (close minus open), subtracting before rounding.

    The result can differ from `with_price_difference` by one cent.
    """
    return df.withColumn("difference", round_to_cents(F.col("close") - F.col("open")))


def to_price_rows(
    raw_df: DataFrame, keep: Sequence[str] = (), subtract_first: bool = False
) -> DataFrame:
    """Convert raw rows to the price table schema, followed by the columns in `keep`."""
    prices = select_prices(raw_df, keep)
    if subtract_first:
        amounts = to_money(with_raw_price_difference(prices))
    else:
        amounts = with_price_difference(to_money(prices))
    return to_price_schema(amounts, keep)


def to_price_schema(amounts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Conform rounded prices to the price table's column names, order and timezone-naive date."""
    renamed_df = rename_columns(amounts, {"open": "openn"})
    return renamed_df.withColumn("date", utc_wall_time(F.col("date"))).select(
        *PRICES.names, *keep
    )


def with_process_date(df: DataFrame, process_date: date | Column) -> DataFrame:
    """Set `process_date` to the given date as a yyyy-MM-dd string."""
    return df.withColumn("process_date", F.lit(process_date).cast(TEXT))


def filter_trailing_window(
    df: DataFrame, as_of: date | Column, months: int = 12, column: str = "date"
) -> DataFrame:
    """Keep rows whose UTC date is after `as_of` minus `months` and on or before `as_of`."""
    return df.filter(timestamp_in_window(F.col(column), as_of, months))


def filter_for_snapshot(raw_df: DataFrame, process_date: date) -> DataFrame:
    """Keep the raw rows that belong in the snapshot for `process_date`."""
    return filter_trailing_window(
        raw_df.filter(F.col("process_date") == process_date), process_date
    )


def build_snapshot_rows(raw_df: DataFrame) -> DataFrame:
    """Build snapshot rows from raw rows within the 12 months ending on their own process date."""
    as_of = F.col("process_date")
    return with_process_date(
        to_price_rows(filter_trailing_window(raw_df, as_of), ["process_date"]), as_of
    )


def get_latest_bars(
    raw_df: DataFrame, keys: Sequence[str] = ("ticker", "date")
) -> DataFrame:
    """Return the latest version of each raw bar."""
    return dedup_by_key(raw_df, keys, VERSION_ORDER)


def get_daily_corporate_actions(raw_df: DataFrame) -> DataFrame:
    """Return the latest dividend `d`, split `s` and close per ticker and UTC date.

    Non-positive values become null.
    """
    keys = ["ticker", "trade_day"]
    latest_df = get_latest_bars(
        raw_df.withColumn("trade_day", utc_day(F.col("date"))), keys
    )
    values = [positive_or_null(F.col(name)).alias(name) for name in ("d", "s", "close")]
    return latest_df.select(*keys, *values)


def get_latest_fetches(raw_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `fetched_at` and `fetch_id` of the latest fetch for each key."""
    return dedup_by_key(
        raw_df.select(*keys, *FETCH_ORDER).distinct(), keys, FETCH_ORDER
    )


def filter_by_fetches(raw_df: DataFrame, fetches: DataFrame) -> DataFrame:
    """Keep all raw rows, including duplicates, from the fetches selected by `get_latest_fetches`.

    If `fetches` is materialized, Spark knows its size and can broadcast it when small, which avoids
    shuffling `raw_df`.
    """
    return raw_df.join(fetches, fetches.columns, "left_semi")
