"""Analysis of crawl responses: complete listings, rename history and payload profiling."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barledger.functions.dates import time_bucket
from barledger.functions.json_values import json_type
from barledger.operators.partitioning import join_summary
from barledger.operators.rows import dedup_by_key
from barledger.operators.runs import versions_by_time_slice
from barledger.scratch import materialize
from barledger.sources.listings import (
    RECORD_ORDER,
    flatten_repos,
    explode_listings,
    parse_records,
)
from barledger.sources.web import OK

CRAWL_KEYS = ["owner", "crawl_id"]


def assemble_paged_listings(responses: DataFrame) -> DataFrame:
    """Return each account's repositories from its latest crawl with no missing pages.

    If pagination shifts mid-crawl and a repository appears twice, its first occurrence is kept.
    """
    records = _parse_listing_records(responses)
    first_occurrence = F.min(F.struct("page", "element", "crawl_id", "project_name"))
    return (
        _filter_records_by_pages(_latest_crawl_pages(records), records)
        .groupBy("owner", "id")
        .agg(first_occurrence.alias("first"))
        .select("owner", "id", "first.crawl_id", "first.page", "first.project_name")
    )


def vanished_repos(stored_repos: DataFrame, responses: DataFrame) -> DataFrame:
    """Find stored repositories (one row per id) missing from their owner's latest complete crawl.

    Loads never delete, so these remain in the catalog. `fate` is 'moved' if another account lists
    the id, with the minimum such account as `new_owner`, and 'gone' otherwise. Accounts without a
    complete crawl are skipped, since a missing page does not imply a deletion.

    An invalid id does not imply a deletion either. An element without a valid id is matched to
    stored repositories by name or URL. If there is no match, it could be any of the owner's
    repositories, so those that would be 'gone' are reported as 'uncertain'.
    """
    records = _parse_listing_records(responses)
    pages = materialize(_latest_crawl_pages(records), "pages")
    listed_repos = (
        _filter_records_by_pages(pages, records).select("owner", "id").distinct()
    )
    current_owners = listed_repos.groupBy("id").agg(F.min("owner").alias("new_owner"))
    matches = materialize(
        _match_invalid_elements(pages, records, stored_repos), "matches"
    )
    match_counts = matches.groupBy("owner", "place").agg(F.count("id").alias("matched"))
    unmatched = match_counts.filter(F.col("matched") == 0)
    uncertain_owners = unmatched.select(
        "owner", F.lit(True).alias("in_doubt")
    ).distinct()
    repo_status = (
        F.when(F.col("new_owner").isNotNull(), "moved")
        .when(F.col("in_doubt"), "uncertain")
        .otherwise("gone")
    )
    missing_repos = (
        join_summary(
            stored_repos, pages.select("owner").distinct(), "owner", "left_semi"
        )
        .join(
            listed_repos.union(matches.select("owner", "id")),
            ["owner", "id"],
            "left_anti",
        )
        .join(current_owners, "id", "left")
    )
    return join_summary(missing_repos, uncertain_owners, "owner", "left").select(
        "id", "owner", "project_name", repo_status.alias("fate"), "new_owner"
    )


def repo_name_history(responses: DataFrame) -> DataFrame:
    """Return one row per period in which a repository's owner and name were unchanged."""
    tracked_columns = ["owner", "project_name"]
    records = (
        flatten_repos(responses)
        .select("id", *tracked_columns, *RECORD_ORDER)
        .distinct()
    )
    minute_bucket = time_bucket(F.col("fetched_at"), timedelta(minutes=1))
    return versions_by_time_slice(
        records, ["id"], RECORD_ORDER, tracked_columns, minute_bucket
    )


def profile_payload_keys(responses: DataFrame) -> DataFrame:
    """Report record and owner counts and first/last seen times per top-level key and JSON type."""
    successful = responses.filter(F.col("status") == OK)
    deduped = successful.select(
        "response_id", "owner", "fetched_at", "status", "body"
    ).distinct()
    members = F.explode(F.col("value").try_cast("map<string,variant>"))
    return (
        explode_listings(deduped)
        .select("owner", "fetched_at", members.alias("field", "member"))
        .groupBy("field", json_type(F.col("member")).alias("json_type"), "owner")
        .agg(
            F.count("*").alias("records"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .groupBy("field", "json_type")
        .agg(
            F.sum("records").alias("records"),
            F.count("*").alias("owners"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _parse_listing_records(responses: DataFrame) -> DataFrame:
    """Parse and materialize the elements of all valid pages. Empty pages yield only element 0."""
    pages = responses.filter((F.col("status") == OK) & (F.col("page") >= 1))
    records = parse_records(explode_listings(pages)).select(
        *CRAWL_KEYS,
        "page",
        "has_next",
        "is_listing",
        *RECORD_ORDER,
        "id",
        "project_name",
        "url"
    )
    return materialize(records.distinct(), "records").filter("is_listing")


def _filter_records_by_pages(pages: DataFrame, records: DataFrame) -> DataFrame:
    valid_records = records.filter(F.col("id").isNotNull())
    return valid_records.join(pages.select("response_id"), "response_id", "left_semi")


def _match_invalid_elements(
    pages: DataFrame, records: DataFrame, repos: DataFrame
) -> DataFrame:
    """Return the `place` of each null-id element, with any stored `id` matching by name or URL."""
    match_keys = F.posexplode(F.array("project_name", "url")).alias("field", "mark")
    invalid = (
        records.filter(F.col("id").isNull() & (F.col("element") > 0))
        .join(pages.select("response_id"), "response_id", "left_semi")
        .select("owner", F.struct("response_id", "element").alias("place"), match_keys)
    )
    lookup = repos.select("owner", "id", match_keys)
    return invalid.join(lookup, ["owner", "field", "mark"], "left").select(
        "owner", "place", "id"
    )


def _latest_crawl_pages(records: DataFrame) -> DataFrame:
    """Return `owner` and `response_id` for every page of each account's latest complete crawl."""
    responses = records.filter(F.col("element") <= 1)
    latest_responses = dedup_by_key(
        responses, [*CRAWL_KEYS, "page"], ["fetched_at", "response_id"]
    )
    with_last_page = join_summary(
        latest_responses, _last_pages(latest_responses), CRAWL_KEYS
    )
    pages = with_last_page.filter(F.col("page") <= F.col("last_page"))
    latest_pages = pages.join(_latest_complete_crawls(pages), CRAWL_KEYS, "left_semi")
    return latest_pages.select("owner", "response_id")


def _last_pages(responses: DataFrame) -> DataFrame:
    """Return each crawl's last page: the first one where `has_next` is false or null."""
    terminal_page = F.when(~F.col("has_next").eqNullSafe(True), F.col("page"))
    return responses.groupBy(*CRAWL_KEYS).agg(F.min(terminal_page).alias("last_page"))


def _latest_complete_crawls(pages: DataFrame) -> DataFrame:
    crawls = pages.groupBy(*CRAWL_KEYS, "last_page").agg(
        F.count("*").alias("pages"), F.min_by("fetched_at", "page").alias("started_at")
    )
    complete_crawls = crawls.filter(F.col("pages") == F.col("last_page"))
    return dedup_by_key(complete_crawls, ["owner"], ["started_at", "crawl_id"])
