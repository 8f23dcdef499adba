"""Replay recorded responses to rerun a crawl offline."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barledger.operators.rows import dedup_by_key
from barledger.sources.web import Response, Request


def recorded_requests(
    responses: DataFrame, keys: Sequence[str], max_tries: int
) -> DataFrame:
    """Group `responses` into one row per request, with the recorded response for each attempt.

    Each row carries its own responses, so no executor needs the full recording.
    """
    attempt_window = Window.partitionBy(*keys).orderBy("fetched_at", "response_id")
    response_struct = F.struct(
        "fetched_at", "response_id", "status", "body", "has_next"
    )
    return (
        dedup_by_key(responses, ["response_id"])
        .withColumn("attempt", F.row_number().over(attempt_window))
        .filter(F.col("attempt") <= max_tries)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(response_struct)).alias("recorded"))
    )


def replay(request: Request) -> Response | None:
    """Transport that replays responses from a `recorded_requests` row."""
    recorded = request.row["recorded"]
    return (
        Response(**recorded[request.attempt - 1])
        if request.attempt <= len(recorded)
        else None
    )


def recorded_crawls(responses: DataFrame, max_tries: int) -> DataFrame:
    """Group `responses` into one row per crawl, with the recorded responses for all its pages."""
    pages_df = recorded_requests(responses, ["owner", "crawl_id", "page"], max_tries)
    recorded_pages = F.collect_list(F.struct("page", "recorded")).alias(
        "recorded_pages"
    )
    return pages_df.groupBy("owner", "crawl_id").agg(recorded_pages)


def replay_crawl(request: Request) -> Response | None:
    """Transport that replays a `recorded_crawls` row, counting each page's attempts across runs."""
    row = request.row
    pages = (
        page["recorded"]
        for page in row["recorded_pages"]
        if page["page"] == row["page"]
    )
    attempt = row["earlier_tries"] + request.attempt
    return replay(replace(request, attempt=attempt, row={"recorded": next(pages, [])}))
