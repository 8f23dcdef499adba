"""Account-level analysis: activity, account list validation and grouping of related accounts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barledger.functions.text import ascii_lower
from barledger.operators.graph import connected_components
from barledger.operators.partitioning import join_summary
from barledger.operators.rows import dedup_by_key
from barledger.schemas import TIMESTAMP_NTZ
from barledger.scratch import materialize
from barledger.sources.listings import flatten_repos
from barledger.sources.web import NOT_FOUND, OK


def latest_repos(repos: DataFrame) -> DataFrame:
    """Return the most recently updated row for each repository."""
    order_by = ["updated", "owner", "project_name", "url", "created"]
    return dedup_by_key(repos.filter(F.col("id").isNotNull()), ["id"], order_by)


def owner_activity(repos: DataFrame, as_of: date) -> DataFrame:
    """Summarize each account's repository counts and most recently updated repository.

    A repository is active if it was updated no earlier than one year before `as_of`.
    """
    updated = F.col("updated")
    active_since = F.add_months(F.lit(as_of), -12).cast(TIMESTAMP_NTZ)
    return (
        latest_repos(repos)
        .groupBy("owner")
        .agg(
            F.count("*").alias("repo_count"),
            F.count_if(updated >= active_since).alias("active_count"),
            F.count_if(updated == F.col("created")).alias("untouched_count"),
            F.min("created").alias("first_created"),
            F.max(updated).alias("last_updated"),
            F.max(F.struct(updated, "id", "project_name")).alias("latest"),
        )
        .withColumns(
            {
                "latest_id": F.col("latest.id"),
                "latest_name": F.col("latest.project_name"),
            }
        )
        .drop("latest")
    )


def review_account_list(accounts: DataFrame, responses: DataFrame) -> DataFrame:
    """Validate the manually maintained account list against the crawl responses.

    Returns one row per account that is listed or has a successful response. Its `verdict` is 'ok',
    'repeated', 'unlisted', 'misspelt' if it differs only in case or padding from the successfully
    crawled account in `suggestion`, 'not_found' if the API returned 404, or otherwise 'unanswered'.
    """
    owner_records = accounts.select("owner", F.lit(1).alias("listed")).unionByName(
        responses.select("owner", "status"), allowMissingColumns=True
    )
    owners = (
        owner_records.groupBy("owner")
        .agg(
            F.count("listed").alias("times_listed"),
            (F.count_if(F.col("status") == OK) > 0).alias("answered"),
            (F.count_if(F.col("status") == NOT_FOUND) > 0).alias("denied"),
        )
        .withColumn("plain", ascii_lower(F.trim("owner")))
    )
    suggestions = (
        owners.filter("answered")
        .groupBy("plain")
        .agg(F.min("owner").alias("suggestion"))
    )
    answered, times_listed, suggestion = map(
        F.col, ("answered", "times_listed", "suggestion")
    )
    verdict = (
        F.when(times_listed == 0, "unlisted")
        .when(answered, F.when(times_listed == 1, "ok").otherwise("repeated"))
        .when(suggestion.isNotNull(), "misspelt")
        .when(F.col("denied"), "not_found")
        .otherwise("unanswered")
    )
    owners_to_review = owners.filter(answered | (times_listed > 0))
    return join_summary(owners_to_review, suggestions, "plain", "left").select(
        "owner",
        times_listed,
        verdict.alias("verdict"),
        F.when(~answered, suggestion).alias("suggestion"),
    )


def link_related_owners(repos: DataFrame, responses: DataFrame) -> DataFrame:
    """Group accounts into connected components, linking those that have owned the same repository.

    Each owner of a repository id is linked only to that id's minimum owner, so the number of edges
    is linear rather than quadratic in the number of owners.
    """
    stored = repos.select("owner", "id")
    fetched = flatten_repos(responses).select("owner", "id")
    ownerships = materialize(
        stored.dropna().unionByName(fetched).distinct(), "holdings"
    )
    min_owners = ownerships.groupBy("id").agg(F.min("owner").alias("first_holder"))
    owner_pairs = join_summary(ownerships, min_owners, "id")
    edges = materialize(owner_pairs.groupBy("owner", "first_holder").count(), "links")
    components = connected_components(edges.drop("count")).withColumnRenamed(
        "node", "owner"
    )

    self_edge_count = F.when(
        F.col("owner") == F.col("first_holder"), F.col("count")
    ).otherwise(0)
    members = (
        edges.groupBy("owner")
        .agg(F.sum(self_edge_count).alias("ids_first_held"))
        .join(components, "owner", "left")
        .withColumn("group_owner", F.coalesce("root", "owner"))
    )
    groups = members.groupBy("group_owner").agg(
        F.count("*").alias("group_size"), F.sum("ids_first_held").alias("group_repos")
    )
    return join_summary(members, groups, "group_owner").select("owner", *groups.columns)
