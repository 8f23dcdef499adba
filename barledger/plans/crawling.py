"""Resumable crawls of the paginated repository listings of many accounts.

Every attempt is written to the landing table, which is the only state: a rerun resumes each
unfinished crawl at the page after its last successful one.
"""

import json
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barledger import schemas
from barledger.errors import UnfinishedCrawlError
from barledger.plans.outcomes import Loaded
from barledger.sinks import ParquetTable
from barledger.sinks.layouts import Layout
from barledger.sources.web import NOT_FOUND, OK, Response, Service, fetch_on_executors

CRAWL_KEYS = ["owner", "crawl_id"]
_PAGE_KEYS = [*CRAWL_KEYS, "page"]

# `run` is the crawl's 1-based run number, and `attempt` numbers a page's attempts across runs.
# `elements` is the length of the response's JSON array, or null if the attempt failed.
CRAWL_ATTEMPTS = Layout(
    schemas.build_schema(
        schemas.REPO_RESPONSES,
        run=schemas.INT,
        attempt=schemas.INT,
        elements=schemas.LONG,
    )
)


def crawl_accounts(
    accounts: DataFrame, crawl_id: int, service: Service, landing: ParquetTable
) -> Loaded:
    """Start or resume each account's crawl, land the attempts, then raise if any is unfinished.

    The report comes from `run_crawls` and is also attached to the `UnfinishedCrawlError`.
    """
    owners = accounts.select("owner").dropna().distinct()
    crawls = owners.withColumn("crawl_id", F.lit(crawl_id).cast("long"))
    report = run_crawls(crawls, service, landing)
    unfinished = report.filter(F.col("outcome").isin("failed", "not_found"))
    if counts := dict(unfinished.groupBy("outcome").count().collect()):
        raise UnfinishedCrawlError(
            f"crawl {crawl_id} left {counts}; see {landing}", report
        )
    return Loaded(landing.scan(), report)


def run_crawls(crawls: DataFrame, service: Service, landing: ParquetTable) -> DataFrame:
    """Run each crawl once. `crawls` must be unique on `owner` and `crawl_id`.

    Extra columns are passed to the transport. An attempt succeeds if it returns status 200 and a
    valid JSON array. Status 404 ends a crawl permanently, and a run abandons a crawl after
    `service.max_tries` failures on one page.

    Returns each crawl's `outcome` (complete in its first run, recovered in a later one, not_found
    or failed) and, across all runs, its `tries`, successful `pages`, `elements` and `last_status`.
    """
    landing.ensure()
    start_cursors = (
        crawls.join(_get_crawl_progress(landing.scan()), CRAWL_KEYS, "left")
        .filter(F.col("outcome").isNull() | (F.col("outcome") == "failed"))
        .fillna(0, ["pages", "runs", "earlier_tries"])
        .select(
            *crawls.columns, (F.col("pages") + 1).alias("page"), "runs", "earlier_tries"
        )
    )
    attempts = fetch_on_executors(
        start_cursors,
        CRAWL_KEYS,
        service,
        lambda cursor: _crawl_pages(service, cursor),
        landing.schema,
    )
    landing.append(attempts)
    progress = _get_crawl_progress(landing.scan()).join(
        crawls.select(*CRAWL_KEYS), CRAWL_KEYS, "left_semi"
    )
    return progress.drop("runs", "earlier_tries")


def _get_crawl_progress(attempts: DataFrame) -> DataFrame:
    """Return each crawl's progress. `earlier_tries` counts attempts at the next page to fetch."""
    last_attempt = F.col("last")
    succeeded = last_attempt["elements"].isNotNull()
    outcome = (
        F.when(last_attempt["status"] == NOT_FOUND, "not_found")
        .when(~succeeded | last_attempt["has_next"], "failed")
        .when(last_attempt["run"] == 1, "complete")
        .otherwise("recovered")
    )
    totals = attempts.groupBy(*CRAWL_KEYS).agg(
        F.count("*").alias("tries"),
        F.count("elements").alias("pages"),
        F.coalesce(F.sum("elements"), F.lit(0)).alias("elements"),
        F.max(
            F.struct("page", "attempt", "run", "status", "elements", "has_next")
        ).alias("last"),
    )
    return totals.select(
        *CRAWL_KEYS,
        outcome.alias("outcome"),
        "tries",
        "pages",
        "elements",
        last_attempt["status"].alias("last_status"),
        last_attempt["run"].alias("runs"),
        F.when(succeeded, 0).otherwise(last_attempt["attempt"]).alias("earlier_tries"),
    )


def _crawl_pages(
    service: Service, start_cursor: Mapping[str, Any]
) -> Iterator[dict[str, Any]]:
    cursor, attempt = start_cursor, 1
    while attempt <= service.max_tries:
        response = service.try_once(cursor, _PAGE_KEYS, attempt) or Response(
            status=None, body=None
        )
        element_count = (
            _json_array_length(response.body) if response.status == OK else None
        )
        yield response.as_row(cursor, _PAGE_KEYS) | {
            "run": cursor["runs"] + 1,
            "attempt": cursor["earlier_tries"] + attempt,
            "elements": element_count,
        }
        if element_count is None and response.status != NOT_FOUND:
            attempt += 1
        elif element_count is not None and response.has_next:
            cursor = {**cursor, "page": cursor["page"] + 1, "earlier_tries": 0}
            attempt = 1
        else:
            return


def _json_array_length(body: str | None) -> int | None:
    """Return the array length, or None if `body` is not a valid JSON array.

    `parse_constant=int` rejects the NaN and Infinity literals.
    """
    try:
        parsed = json.loads(body or "", parse_int=str, parse_constant=int)
    except (ValueError, RecursionError):
        return None
    return len(parsed) if isinstance(parsed, list) else None
