"""Entry points for running the repository queries on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from barledger.defaults import PROCESS_DATE
from barledger.functions.dates import parse_date
from barledger.repos import crawls, owners
from barledger.sources.files import read_table


def assemble_paged_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's latest complete repository list."""
    return crawls.assemble_paged_listings(read_table(spark, data_dir, "repo_responses"))


def repo_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's history of renames and ownership changes."""
    return crawls.repo_name_history(read_table(spark, data_dir, "repo_responses"))


def profile_payload_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payload's keys and their JSON types to detect schema drift."""
    return crawls.profile_payload_keys(read_table(spark, data_dir, "repo_responses"))


def owner_activity(
    spark: SparkSession, data_dir: str, as_of: str = PROCESS_DATE
) -> DataFrame:
    """Summarize the stored repository catalog by account."""
    return owners.owner_activity(
        read_table(spark, data_dir, "repos"), parse_date(as_of)
    )


def link_related_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are connected by renames and transfers."""
    responses = read_table(spark, data_dir, "repo_responses")
    return owners.link_related_owners(read_table(spark, data_dir, "repos"), responses)


def vanished_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored repositories that have since been deleted or moved to another account."""
    stored_repos = owners.latest_repos(read_table(spark, data_dir, "repos"))
    return crawls.vanished_repos(
        stored_repos, read_table(spark, data_dir, "repo_responses")
    )


def review_account_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the account list for duplicate, misspelled, unknown and missing entries."""
    responses = read_table(spark, data_dir, "repo_responses")
    return owners.review_account_list(
        read_table(spark, data_dir, "repo_owners"), responses
    )
