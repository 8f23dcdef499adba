"""Load and analyse daily prices and repository lists.

A source is a Parquet file or directory. A target is a table directory or, with --jdbc-url, a
database table name. Credentials are read from BARLEDGER_DB_USER, BARLEDGER_DB_PASSWORD and
BARLEDGER_API_TOKEN.
"""

import inspect
import os
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from barledger import schemas
from barledger.named_queries import named_queries
from barledger.plans import (
    catch_up,
    crawling,
    current_prices,
    migration,
    price_loads,
    release,
    repo_loads,
    requested_loads,
    upkeep,
)
from barledger.plans.landing import LANDED_PRICES, land_price_history
from barledger.sinks import Database, DatabaseTable, ParquetTable, Table, layouts
from barledger.sinks.changelog import read_current_rows
from barledger.sources.files import read_source
from barledger.sources.jdbc import read_jdbc
from barledger.sources.providers import WebProvider
from barledger.sources.web import Service
from barledger.streaming import crawl_watch, overdue, price_tables, price_watch
from barledger.streaming.landing import StreamConfig

_STREAMS = {
    "snapshots": (price_tables.load_snapshots_incrementally, layouts.SNAPSHOTS),
    "price-log": (price_tables.append_prices, price_tables.PRICE_LOG),
    "latest-bars": (price_tables.latest_bars, price_tables.LATEST_BARS),
    "landing-hours": (price_watch.landing_monitor, price_watch.HOURLY_LANDING_STATS),
    "repo-catalog": (crawl_watch.repo_catalog, crawl_watch.LIVE_CATALOG),
    "failure-bursts": (crawl_watch.failure_bursts, crawl_watch.FAILURE_BURSTS),
}


def query(
    spark: SparkSession,
    name: str,
    data: str,
    as_of: str | None = None,
    output: str | None = None,
) -> None:
    """Run a named query on a dataset directory, and preview the result or write it to Parquet."""
    query_fn = named_queries().get(name)
    if query_fn is None:
        raise ValueError(f"no query is called {name}; see `barledger list`")
    if as_of and "as_of" not in inspect.signature(query_fn).parameters:
        raise ValueError(f"{name} takes no --as-of")
    result = query_fn(spark, data, as_of=as_of) if as_of else query_fn(spark, data)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


def show(
    spark: SparkSession,
    target: str,
    rows: int = 20,
    jdbc_url: str | None = None,
    table: str | None = None,
) -> None:
    """Print a table's schema, first rows and row count.

    To see the current rows of a streaming table, set --table to its name or to "verdicts".
    """
    if jdbc_url:
        df = read_jdbc(_build_database(spark, jdbc_url), target)
    elif table:
        df = _read_stream_table(spark, table, target)
    else:
        df = spark.read.parquet(target).drop(layouts.PARTITION_COLUMN)
    df.printSchema()
    df.show(rows, truncate=40)
    print(f"{df.count()} rows")


def land_prices(
    spark: SparkSession,
    tickers: str,
    url_pattern: str,
    landing: str,
    as_of: str | None = None,
    rejects: str | None = None,
    connections: int | None = None,
) -> None:
    """Fetch a year of prices for a table of tickers into the landing zone for downstream loads.

    The URL pattern may use {ticker}, {first_day} and {last_day}.
    """
    provider = WebProvider(_build_service(url_pattern, "text/csv", connections))
    landing_table = ParquetTable(spark, landing, LANDED_PRICES)
    result = land_price_history(
        spark.read.parquet(tickers), provider, landing_table, as_of
    )
    if rejects:
        result.report.write.mode("append").parquet(rejects)


def fetch_snapshot(
    spark: SparkSession,
    tickers: Sequence[str],
    url_pattern: str,
    target: str,
    process_date: str | None = None,
    jdbc_url: str | None = None,
) -> None:
    """Fetch a year of prices as CSV and store it as the snapshot for one process date.

    The URL pattern may use {ticker}, {first_day} and {last_day}.
    """
    tickers_df = spark.createDataFrame(
        [(ticker,) for ticker in tickers], "ticker string"
    )
    table = _table(spark, target, layouts.SNAPSHOTS, jdbc_url)
    provider = WebProvider(_build_service(url_pattern, "text/csv"))
    price_loads.fetch_price_snapshot(tickers_df, provider, table, process_date)


def load_snapshot(
    spark: SparkSession,
    source: str,
    target: str,
    process_date: str | None = None,
    jdbc_url: str | None = None,
) -> None:
    """Load the landed prices for one process date (default: today) as its snapshot."""
    table = _table(spark, target, layouts.SNAPSHOTS, jdbc_url)
    price_loads.load_price_snapshot(source, table, process_date)


def import_snapshots(spark: SparkSession, source: str, target: str) -> None:
    """Import existing snapshots into a Parquet table, overwriting their process date partitions."""
    table = ParquetTable(spark, target, layouts.SNAPSHOTS)
    table.ensure()
    table.replace_partitions(read_source(spark, source, schemas.PRICE_SNAPSHOTS))


def refresh(
    spark: SparkSession, source: str, target: str, jdbc_url: str | None = None
) -> None:
    """Overwrite the price table with the latest fetch for each ticker."""
    price_loads.refresh_prices(source, _table(spark, target, layouts.PRICES, jdbc_url))


def append_extracts(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    jdbc_url: str | None = None,
) -> None:
    """Append landed CSV price histories to the snapshot table."""
    table = _table(spark, target, layouts.SNAPSHOTS, jdbc_url)
    quarantine_table = ParquetTable(spark, quarantine, price_loads.REJECTED_LINES)
    price_loads.append_price_snapshot(source, table, quarantine_table)


def load_requests(
    spark: SparkSession,
    requests: str,
    source: str,
    target: str,
    output: str,
    jdbc_url: str | None = None,
) -> None:
    """Process a table of load requests and write their outcomes."""
    table = _table(spark, target, layouts.SNAPSHOTS, jdbc_url)
    requested_loads.run_requested_loads(requests, source, table).write.parquet(output)


def release_prices(
    spark: SparkSession,
    source: str,
    tickers: str,
    trading_days: str,
    target: str,
    output: str,
    process_date: str | None = None,
    jdbc_url: str | None = None,
) -> None:
    """Publish tickers whose landed prices pass quality checks, and write a decision per ticker."""
    table = _table(spark, target, layouts.SNAPSHOTS, jdbc_url)
    decisions = release.release_checked_prices(
        source, tickers, trading_days, table, process_date
    )
    decisions.write.parquet(output)


def migrate(
    spark: SparkSession,
    repos: str,
    snapshots: str,
    jdbc_url: str,
    quarantine: str,
    repos_table: str = "repos",
    snapshots_table: str = "price_snapshots",
) -> None:
    """Overwrite the warehouse catalog and snapshots from files, and print a per-column report."""
    database = _build_database(spark, jdbc_url)
    quarantine_table = ParquetTable(spark, quarantine, migration.REJECTED_ROWS)
    migration.migrate_to_warehouse(
        repos, snapshots, database, quarantine_table, repos_table, snapshots_table
    ).rows.show(truncate=False)


def backfill(
    spark: SparkSession,
    source: str,
    target: str,
    first: str,
    last: str,
    jdbc_url: str | None = None,
) -> None:
    """Backfill missing snapshots for a range of process dates."""
    table = _table(spark, target, layouts.SNAPSHOTS, jdbc_url)
    catch_up.backfill_price_snapshots(source, table, first, last)


def resume(
    spark: SparkSession,
    source: str,
    target: str,
    process_date: str | None = None,
    jdbc_url: str | None = None,
) -> None:
    """Resume a partial snapshot load by adding the missing bars."""
    table = _table(spark, target, layouts.SNAPSHOTS, jdbc_url)
    catch_up.resume_partial_load(source, table, process_date)


def delete_snapshot(
    spark: SparkSession, target: str, process_date: str, jdbc_url: str | None = None
) -> None:
    """Delete the snapshot for one process date."""
    upkeep.delete_snapshot(
        _table(spark, target, layouts.SNAPSHOTS, jdbc_url), process_date
    )


def compact(
    spark: SparkSession, target: str, process_dates: Sequence[str] = ()
) -> None:
    """Compact the snapshot table, or selected process dates, removing exact duplicates."""
    upkeep.compact_snapshots(
        ParquetTable(spark, target, layouts.SNAPSHOTS), process_dates
    )


def expire(spark: SparkSession, target: str, keep_newest: int = 2) -> None:
    """Delete old snapshots, retaining each ticker's latest snapshots and one per month."""
    upkeep.expire_snapshots(ParquetTable(spark, target, layouts.SNAPSHOTS), keep_newest)


def upsert_prices(spark: SparkSession, source: str, target: str) -> None:
    """Upsert landed prices into the current prices table."""
    table = ParquetTable(spark, target, layouts.CURRENT_PRICES)
    current_prices.upsert_current_prices(source, table)


def crawl(
    spark: SparkSession,
    accounts: str,
    crawl_id: int,
    url_pattern: str,
    landing: str,
    connections: int | None = None,
) -> None:
    """Fetch all repository pages for the listed accounts and land the raw responses.

    The URL pattern may use {owner} and {page}. The command fails if any account's crawl is
    incomplete; rerun with the same crawl id to resume those accounts.
    """
    accounts_df = read_source(spark, accounts, schemas.ACCOUNTS)
    service = _build_service(url_pattern, "application/json", connections)
    landing_table = ParquetTable(spark, landing, crawling.CRAWL_ATTEMPTS)
    crawling.crawl_accounts(accounts_df, crawl_id, service, landing_table)


def load_repos(
    spark: SparkSession,
    accounts: str,
    source: str,
    target: str,
    quarantine: str,
    jdbc_url: str | None = None,
) -> None:
    """Append the landed repository records for the listed accounts."""
    table = _table(spark, target, layouts.REPOS, jdbc_url)
    quarantine_table = ParquetTable(spark, quarantine, repo_loads.REJECTED_RECORDS)
    repo_loads.load_repo_catalog(accounts, source, table, quarantine_table)


def upsert_repos(
    spark: SparkSession, source: str, target: str, buckets: int = 8
) -> None:
    """Upsert landed repository records into the catalog by id. Its bucket count cannot change."""
    table = ParquetTable(spark, target, layouts.current_repos_layout(buckets))
    repo_loads.upsert_repo_catalog(source, table)


def follow(
    spark: SparkSession,
    table: str,
    landing: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Stream newly landed files into a table, once or at a trigger interval such as "1 minute".

    Tables: snapshots, price-log, latest-bars, landing-hours, repo-catalog and failure-bursts.
    """
    job, layout = _get_stream_config(table)
    job(
        landing,
        ParquetTable(spark, target, layout),
        StreamConfig(checkpoint, interval=interval),
    )


def watch_moves(
    spark: SparkSession,
    landing: str,
    tickers: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Append an alert for each newly landed price move that reaches the five percent threshold."""
    metadata = read_source(spark, tickers, schemas.TICKERS)
    alerts = ParquetTable(spark, target, price_watch.ALERTS)
    price_watch.move_alerts(
        landing, metadata, alerts, StreamConfig(checkpoint, interval=interval)
    )


def watch_requests(
    spark: SparkSession,
    requests: str,
    landing: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Flag load requests as overdue if no prices land within five minutes."""
    statuses = ParquetTable(spark, target, overdue.REQUEST_STATUSES)
    overdue.overdue_requests(
        requests, landing, statuses, StreamConfig(checkpoint, interval=interval)
    )


ALL_COMMANDS = (
    query,
    show,
    land_prices,
    fetch_snapshot,
    load_snapshot,
    import_snapshots,
    refresh,
    append_extracts,
    load_requests,
    release_prices,
    migrate,
    backfill,
    resume,
    delete_snapshot,
    compact,
    expire,
    upsert_prices,
    crawl,
    load_repos,
    upsert_repos,
    follow,
    watch_moves,
    watch_requests,
)


def _table(
    spark: SparkSession, target: str, layout: layouts.Layout, url: str | None
) -> Table:
    if url is None:
        return ParquetTable(spark, target, layout)
    return DatabaseTable.of(_build_database(spark, url), target, layout)


def _get_stream_config(table: str) -> tuple[Callable[..., DataFrame], layouts.Layout]:
    if table not in _STREAMS:
        raise ValueError(f"--table must be one of {', '.join(_STREAMS)}")
    return _STREAMS[table]


def _read_stream_table(spark: SparkSession, table: str, target: str) -> DataFrame:
    if table == "verdicts":
        statuses = ParquetTable(spark, target, overdue.REQUEST_STATUSES)
        return overdue.read_request_statuses(statuses, datetime.now(timezone.utc))
    stream_table = ParquetTable(spark, target, _get_stream_config(table)[1])
    return (
        read_current_rows(stream_table)
        if stream_table.layout.fold
        else stream_table.scan()
    )


def _build_database(spark: SparkSession, url: str) -> Database:
    user = os.getenv("BARLEDGER_DB_USER")
    password = os.getenv("BARLEDGER_DB_PASSWORD")
    return Database(spark, url, user, password, os.getenv("BARLEDGER_JDBC_CLASS"))


def _build_service(
    url_pattern: str, accept: str, connections: int | None = None
) -> Service:
    headers = {"Accept": accept}
    if token := os.getenv("BARLEDGER_API_TOKEN"):
        headers["Authorization"] = f"Bearer {token}"
    return Service(url_pattern, headers, connections=connections)
