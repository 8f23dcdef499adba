"""Fetch daily prices for multiple tickers from any CSV history provider, one year by default."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barledger.functions.dates import parse_date_or_today
from barledger.operators.partitioning import join_summary
from barledger.operators.prices import filter_trailing_window
from barledger.scratch import materialize
from barledger.sources.extracts import bars_by_name
from barledger.sources.web import Service, fetch

# Maps requests (`ticker`, `first_day`, `last_day`) to rows in the `price_extracts` format.
Provider = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StoredProvider:
    """Serve price histories from previously ingested extracts."""

    extracts: DataFrame

    def __call__(self, wanted: DataFrame) -> DataFrame:
        return join_summary(
            self.extracts, wanted.select("ticker"), "ticker", "left_semi"
        )


@dataclass(frozen=True)
class WebProvider:
    """Fetch histories once from a URL template with `{ticker}`, `{first_day}` and `{last_day}`."""

    service: Service

    def __call__(self, wanted: DataFrame) -> DataFrame:
        responses_df = materialize(
            fetch(wanted, wanted.columns, self.service), "histories"
        )
        return responses_df.filter("ok").select(
            F.col("response_id").alias("extract_id"), "ticker", "fetched_at", "body"
        )


def get_price_history(
    tickers: DataFrame, as_of: str | date | None, provider: Provider, months: int = 12
) -> DataFrame:
    """Return bars for `tickers` over the trailing `months` ending on `as_of` (default: today)."""
    last_day = parse_date_or_today(as_of)
    extracts_df = provider(build_history_requests(tickers, last_day, months))
    return filter_trailing_window(bars_by_name(extracts_df), last_day, months)


def build_history_requests(
    tickers: DataFrame, last_day: date, months: int = 12
) -> DataFrame:
    """Build one provider request per distinct ticker, with the date range to fetch."""
    symbols_df = tickers.select("ticker").dropna().distinct()
    first_day = F.date_add(F.add_months(F.lit(last_day), -months), 1)
    return symbols_df.withColumns({"first_day": first_day, "last_day": F.lit(last_day)})
