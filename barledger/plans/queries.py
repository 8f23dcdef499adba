"""Run the load jobs against a dataset directory, using scratch copies to leave it unchanged."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barledger import schemas
from barledger.defaults import BACKFILL_RANGE, PROCESS_DATE
from barledger.plans import (
    catch_up,
    crawling,
    current_prices,
    fetching,
    landing,
    release,
    repo_loads,
    upkeep,
)
from barledger.repos.owners import latest_repos
from barledger.scratch import materialize
from barledger.sinks import Database, DatabaseTable, ParquetTable, layouts
from barledger.sinks.database import TEXT_WIDTHS
from barledger.sources.files import read_table, table_path
from barledger.sources.jdbc import read_jdbc
from barledger.sources.providers import StoredProvider
from barledger.sources.replay import (
    recorded_crawls,
    recorded_requests,
    replay,
    replay_crawl,
)
from barledger.sources.web import Service

_REPLAY_URL_PATTERN = "replay:/users/{owner}/repos?page={page}"


def fetch_repo_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the listed accounts' landed responses and return the final response for each page."""
    service = Service(_REPLAY_URL_PATTERN, transport=replay)
    responses = _read_account_responses(spark, data_dir)
    requests = recorded_requests(responses, fetching.PAGE_KEYS, service.max_tries)
    pages_table = ParquetTable.scratch(spark, fetching.LANDED_PAGES)
    landed = fetching.fetch_repo_listings(requests, service, pages_table).rows
    return landed.select(
        *fetching.PAGE_KEYS, "tries", "response_id", "status", "body", "ok"
    )


def finish_repo_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's status after a run and a rerun, both replayed from landed responses."""
    service = Service(_REPLAY_URL_PATTERN, transport=replay_crawl)
    recorded = recorded_crawls(
        _read_account_responses(spark, data_dir), 2 * service.max_tries
    )
    crawls = materialize(recorded, "recording")
    attempts_table = ParquetTable.scratch(spark, crawling.CRAWL_ATTEMPTS)
    crawling.run_crawls(crawls, service, attempts_table)
    return crawling.run_crawls(crawls, service, attempts_table)


def land_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV price extracts into a landing table and return its raw price rows."""
    extracts = read_table(spark, data_dir, "price_extracts")
    landing_table = ParquetTable.scratch(spark, landing.LANDED_PRICES)
    return landing.land_price_history(
        extracts, StoredProvider(extracts), landing_table
    ).rows


def fetch_price_history(
    spark: SparkSession, data_dir: str, as_of: str = PROCESS_DATE
) -> DataFrame:
    """Return a year of unrounded prices for every known ticker, read from the CSV extracts."""
    provider = StoredProvider(read_table(spark, data_dir, "price_extracts"))
    target = ParquetTable.scratch(spark, fetching.FETCHED_BARS)
    tickers = read_table(spark, data_dir, "tickers")
    return fetching.fetch_price_history(tickers, as_of, provider, target).rows


def load_repo_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the listed accounts' valid records and return the repository table."""
    return repo_loads.load_repo_catalog(
        accounts=table_path(data_dir, "repo_owners"),
        source=table_path(data_dir, "repo_responses"),
        target=ParquetTable.copy_of(
            read_table(spark, data_dir, "repos"), layouts.REPOS
        ),
        quarantine=ParquetTable.scratch(spark, repo_loads.REJECTED_RECORDS),
    ).rows


def quarantine_repo_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and rejection reason of every invalid response and record."""
    quarantine = ParquetTable.scratch(spark, repo_loads.REJECTED_RECORDS)
    rejects = repo_loads.quarantine_repo_records(
        table_path(data_dir, "repo_responses"), quarantine
    )
    return rejects.drop("source_text")


def upsert_repo_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fetched records into the catalog and return one row per repository."""
    stored = latest_repos(read_table(spark, data_dir, "repos")).withColumn(
        "action", F.lit("kept")
    )
    target = ParquetTable.copy_of(stored, layouts.CURRENT_REPOS)
    return repo_loads.upsert_repo_catalog(
        table_path(data_dir, "repo_responses"), target
    )


def read_database_snapshots(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Copy the snapshots to a database (embedded by default) and read them back in parallel."""
    table = _copy_snapshots_to_database(spark, data_dir, database)
    return read_jdbc(
        table.database, f"SELECT * FROM {table.name}", table.schema, split_on="date"
    )


def release_checked_prices(
    spark: SparkSession, data_dir: str, as_of: str = PROCESS_DATE
) -> DataFrame:
    """Validate and publish a date's landed prices; return each ticker's status and reasons."""
    return release.release_checked_prices(
        source=table_path(data_dir, "raw_prices"),
        tickers=table_path(data_dir, "tickers"),
        trading_days=table_path(data_dir, "trading_days"),
        target=_copy_snapshots_to_parquet(spark, data_dir),
        process_date=as_of,
    )


def backfill_price_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the snapshot table and return the added rows."""
    source = table_path(data_dir, "raw_prices")
    target = _copy_snapshots_to_parquet(spark, data_dir)
    return catch_up.backfill_price_snapshots(source, target, *BACKFILL_RANGE)


def resume_partial_load(
    spark: SparkSession, data_dir: str, as_of: str = PROCESS_DATE
) -> DataFrame:
    """Append the missing bars to one process date's snapshot and return the snapshot."""
    target = _copy_snapshots_to_parquet(spark, data_dir)
    return catch_up.resume_partial_load(
        table_path(data_dir, "raw_prices"), target, as_of
    )


def upsert_current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed prices into the stored prices and return one bar per ticker and date."""
    stored = current_prices.current_from_snapshots(
        read_table(spark, data_dir, "price_snapshots")
    )
    target = ParquetTable.copy_of(stored, layouts.CURRENT_PRICES)
    return current_prices.upsert_current_prices(
        table_path(data_dir, "raw_prices"), target
    )


def delete_snapshot(
    spark: SparkSession, data_dir: str, as_of: str = PROCESS_DATE
) -> DataFrame:
    """Delete one process date and return the snapshot table."""
    return upkeep.delete_snapshot(_copy_snapshots_to_parquet(spark, data_dir), as_of)


def compact_snapshot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the snapshot table without exact duplicates and return it."""
    return upkeep.compact_snapshots(_copy_snapshots_to_parquet(spark, data_dir))


def expire_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire old snapshots and return each snapshot's row count before and after."""
    return upkeep.expire_snapshots(_copy_snapshots_to_parquet(spark, data_dir))


def _read_account_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return repo_loads.filter_by_accounts(
        read_table(spark, data_dir, "repo_responses"),
        read_table(spark, data_dir, "repo_owners"),
    )


def _copy_snapshots_to_parquet(spark: SparkSession, data_dir: str) -> ParquetTable:
    return ParquetTable.copy_of(
        read_table(spark, data_dir, "price_snapshots"), layouts.SNAPSHOTS
    )


def _copy_snapshots_to_database(
    spark: SparkSession, data_dir: str, database: Database | None
) -> DatabaseTable:
    """Copy the snapshots to a new table, widening text columns as needed so no row is dropped."""
    stored = read_table(spark, data_dir, "price_snapshots")
    landed = read_table(spark, data_dir, "raw_prices").select("ticker")
    widths = stored.unionByName(landed, allowMissingColumns=True).agg(
        *(
            F.greatest(F.max(F.length(key)), F.lit(TEXT_WIDTHS[key])).alias(key)
            for key in schemas.SNAPSHOT_KEYS
        )
    )
    table = DatabaseTable(
        database or Database.embedded(spark),
        f"snapshots_{uuid4().hex}",
        schemas.PRICE_SNAPSHOTS,
        widths=widths.first().asDict(),
    )
    table.create_from(stored)
    return table
