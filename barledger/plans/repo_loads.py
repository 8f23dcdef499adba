"""Load repository listings by appending or by upserting on the repository ID."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barledger import schemas
from barledger.operators.partitioning import join_summary
from barledger.operators.rows import dedup_by_key
from barledger.plans.outcomes import Loaded, store_rejects
from barledger.scratch import cached
from barledger.sinks import ParquetTable, Table
from barledger.sinks.layouts import Layout
from barledger.sinks.merge import upsert
from barledger.sources.files import Source, read_source
from barledger.sources.listings import RECORD_ORDER, check_repos, flatten_repos

REJECTED_RECORDS = Layout(
    schemas.build_schema(
        response_id=schemas.LONG,
        element=schemas.INT,
        owner=schemas.TEXT,
        field=schemas.TEXT,
        reason=schemas.TEXT,
        source_text=schemas.TEXT,
    )
)


def filter_by_accounts(responses: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the responses whose owner is in `accounts`."""
    return join_summary(
        responses, accounts.select("owner").distinct(), "owner", "left_semi"
    )


def load_repo_catalog(
    accounts: Source, source: Source, target: Table, quarantine: Table
) -> Loaded:
    """Append every valid record from the listed accounts' responses.

    Redelivered responses are deduplicated, but a repository that appears in three responses adds
    three rows. Invalid responses and elements go to `quarantine`, which is returned as the report.
    """
    owners = read_source(target.spark, accounts, schemas.ACCOUNTS)
    responses = read_source(target.spark, source, schemas.REPO_RESPONSES)
    # Deduplicate after parsing to shuffle five fields instead of entire response bodies.
    parsed = check_repos(filter_by_accounts(responses, owners))
    with cached(dedup_by_key(parsed, ["response_id", "element"])) as deduped:
        rejects = store_rejects(deduped.filter(F.col("reason").isNotNull()), quarantine)
        target.ensure()
        target.append(deduped.filter(F.col("reason").isNull()))
    return Loaded(target.scan(), rejects)


def quarantine_repo_records(source: Source, quarantine: Table) -> DataFrame:
    """Overwrite `quarantine` with all invalid responses and records, and return its contents."""
    parsed = check_repos(read_source(quarantine.spark, source, schemas.REPO_RESPONSES))
    rejects = parsed.filter(F.col("reason").isNotNull()).select(
        *quarantine.schema.names
    )
    quarantine.ensure()
    quarantine.replace(rejects.distinct())
    return quarantine.scan()


def upsert_repo_catalog(source: Source, target: ParquetTable) -> DataFrame:
    """Upsert each repository's last fetched record; return the table with each row's `action`."""
    records = flatten_repos(read_source(target.spark, source, schemas.REPO_RESPONSES))
    return upsert(
        target,
        dedup_by_key(records, ["id"], RECORD_ORDER),
        ["id"],
        _resolve_repo_action,
    )


def _resolve_repo_action(stored: Column, incoming: Column) -> Column:
    # Wrap in a struct so that null compares as the earliest timestamp.
    is_stale = F.struct(incoming["updated"].alias("at")) < F.struct(
        stored["updated"].alias("at")
    )
    return F.when(is_stale | (stored == incoming), "kept").otherwise("updated")
