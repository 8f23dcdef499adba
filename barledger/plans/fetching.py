"""Fetch data from web services and store the responses."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barledger import schemas
from barledger.operators.rows import find_missing_keys
from barledger.plans.outcomes import Loaded
from barledger.sinks import ParquetTable
from barledger.sinks.layouts import Layout
from barledger.sources.providers import Provider, get_price_history
from barledger.sources.web import NOT_FOUND, Service, fetch

log = logging.getLogger(__name__)

PAGE_KEYS = ["crawl_id", "owner", "page"]
LANDED_PAGES = Layout(
    schemas.build_schema(schemas.REPO_RESPONSES, tries=schemas.INT, ok=schemas.BOOLEAN)
)
FETCHED_BARS = Layout(
    schemas.build_schema(
        schemas.build_schema(extract_id=schemas.LONG), schemas.PROVIDER_BARS
    )
)


def fetch_repo_listings(
    requests: DataFrame, service: Service, landing: ParquetTable
) -> Loaded:
    """Fetch the pages in `requests` (one row per crawl, owner and page) and land the responses.

    Pages that previously succeeded or returned 404 are skipped. The report contains the failed
    responses for pages that still have no successful response.
    """
    landing.ensure()
    if landing.partitions():
        completed = landing.scan().filter(F.col("ok") | (F.col("status") == NOT_FOUND))
        requests = requests.join(completed.select(*PAGE_KEYS), PAGE_KEYS, "left_anti")
    landing.append(fetch(requests, PAGE_KEYS, service))
    landed = landing.scan()
    failed = landed.filter(~F.col("ok")).select(*PAGE_KEYS, "tries", "status")
    failed = failed.join(landed.filter("ok").select(*PAGE_KEYS), PAGE_KEYS, "left_anti")
    if failure_count := failed.count():
        log.warning(
            "%d requests failed; their last answers are in %s", failure_count, landing
        )
    return Loaded(landed, failed)


def fetch_price_history(
    tickers: DataFrame,
    as_of: str | date | None,
    provider: Provider,
    target: ParquetTable,
) -> Loaded:
    """Store a year of prices per ticker up to `as_of`, and report tickers that returned no rows."""
    bars = get_price_history(tickers, as_of, provider)
    target.ensure()
    target.replace(bars)
    stored = target.scan()
    missing_tickers = find_missing_keys(stored, tickers.select("ticker"))
    if missing_count := missing_tickers.count():
        log.warning("%d tickers gave no rows", missing_count)
    return Loaded(stored, missing_tickers)
