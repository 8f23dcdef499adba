"""Ingest a provider's price histories into the raw landing table read by all price loads."""

import logging
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barledger import schemas
from barledger.functions.dates import parse_date_or_today, utc_day
from barledger.operators.rows import find_missing_keys
from barledger.plans.outcomes import Loaded
from barledger.scratch import materialize
from barledger.sinks import ParquetTable
from barledger.sinks.layouts import Layout
from barledger.sources.extracts import parse_histories_by_name, lines_rejected_by_name
from barledger.sources.providers import Provider, build_history_requests

log = logging.getLogger(__name__)

LANDED_PRICES = Layout(schemas.RAW_PRICES, partition_by="process_date")

# Row IDs are allocated from this many interleaved sequences, each incremented by a single task.
_NUM_ID_SEQUENCES = 16_384


def land_price_history(
    tickers: DataFrame,
    provider: Provider,
    landing: ParquetTable,
    as_of: str | date | None = None,
    refetch: bool = False,
) -> Loaded:
    """Fetch a year of prices per ticker up to `as_of` (default: today) and land all returned rows.

    Each run's rows are appended atomically. Unless `refetch` is set, a rerun requests only tickers
    with no rows fetched on or after `as_of`. The same extract is never landed twice.

    The report gives a `reason` for every input that produced no row: no_answer for a ticker;
    no_body, wrong_names or no_rows for an extract (line 0); and ragged for a line.
    """
    day = parse_date_or_today(as_of)
    landing.ensure()
    landed = landing.scan()
    to_fetch = tickers.select("ticker").dropna().distinct()
    if not refetch:
        recent_partitions = [
            name for name in landing.partitions() if name >= day.isoformat()
        ]
        to_fetch = find_missing_keys(landing.scan(recent_partitions), to_fetch)
    extracts = provider(build_history_requests(to_fetch, day))

    missing = find_missing_keys(extracts, to_fetch).withColumn(
        "reason", F.lit("no_answer")
    )
    report = lines_rejected_by_name(extracts).unionByName(
        missing, allowMissingColumns=True
    )
    report = materialize(report, "rejects")
    if counts := dict(report.groupBy("reason").count().collect()):
        log.warning("not landed in %s: %s", landing, counts)

    dated = extracts.withColumn("process_date", utc_day(F.col("fetched_at")))
    existing_ids = landing.scan(landing.partitions_of(dated)).select(
        F.col("fetch_id").alias("extract_id")
    )
    new_extracts = dated.join(existing_ids.distinct(), "extract_id", "left_anti")
    max_row_id = landed.agg(F.max("row_id")).first()[0] or 0
    landing.append_whole(_as_raw_rows(new_extracts, max_row_id))
    return Loaded(landing.scan(), report)


def _as_raw_rows(extracts: DataFrame, max_row_id: int) -> DataFrame:
    """Parse extracts into raw price rows with unique row IDs.

    Each extract reserves one ID per line in its sequence, so the parsed rows need no shuffle.
    """
    seq_id = F.col("series")
    newlines = F.col("breaks")
    id_offset = (
        F.sum(newlines).over(Window.partitionBy(seq_id).orderBy("extract_id"))
        - newlines
    )
    with_base_id = extracts.withColumns(
        {
            "series": F.pmod(F.xxhash64("extract_id"), F.lit(_NUM_ID_SEQUENCES)),
            "breaks": F.regexp_count("body", F.lit("\n")),
        }
    ).withColumn("base_id", max_row_id + seq_id + id_offset * _NUM_ID_SEQUENCES)
    passthrough_cols = ["extract_id", "ticker", "fetched_at", "process_date", "base_id"]
    return parse_histories_by_name(with_base_id, passthrough_cols).withColumns(
        {
            "row_id": F.col("base_id") + F.col("line").cast("long") * _NUM_ID_SEQUENCES,
            "fetch_id": F.col("extract_id"),
            "landed_at": F.current_timestamp(),
        }
    )
