"""Validate a day's landed prices before publishing them."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barledger import schemas
from barledger.functions.dates import parse_date_or_today
from barledger.history.rescaling import explain_rescalings
from barledger.operators import prices
from barledger.quality.gaps import find_broken_fetches
from barledger.scratch import materialize
from barledger.sinks import Table
from barledger.sources.files import Source, read_source

log = logging.getLogger(__name__)


def release_checked_prices(
    source: Source,
    tickers: Source,
    trading_days: Source,
    target: Table,
    process_date: str | date | None = None,
) -> DataFrame:
    """Publish each ticker's latest fetch for `process_date` as its snapshot, if it is valid.

    A ticker is rejected, leaving its stored data unchanged, for any of these `reasons`: no_rows in
    the year up to the date, a truncated_fetch, or an unexplained_rescaling relative to its previous
    snapshot. Returns one row per landed ticker with `released`, `landed_rows` (candidate row count)
    and `stored_rows` (current snapshot row count). The job is idempotent.
    """
    spark = target.spark
    day = parse_date_or_today(process_date)
    raw = read_source(spark, source, schemas.RAW_PRICES).filter(
        F.col("process_date") == day
    )
    fetches = materialize(prices.get_latest_fetches(raw, ["ticker"]), "fetches")
    latest = materialize(prices.filter_by_fetches(raw, fetches), "newest")
    candidates = prices.build_snapshot_rows(latest)
    target.ensure()

    truncated = find_broken_fetches(
        latest,
        read_source(spark, tickers, schemas.TICKERS),
        read_source(spark, trading_days, schemas.TRADING_DAYS),
    )
    rescalings = explain_rescalings(
        _get_previous_snapshots(target, day).unionByName(candidates), latest
    )
    failures = {
        "truncated_fetch": truncated,
        "unexplained_rescaling": rescalings.filter(F.col("cause") == "unexplained"),
    }
    report = materialize(
        _build_release_report(fetches.select("ticker"), candidates, failures),
        "decisions",
    )

    released = report.filter("released").select("ticker")
    target.replace_snapshots(
        prices.with_process_date(released, day),
        candidates.join(released, "ticker", "left_semi"),
    )
    if reject_counts := dict(
        report.filter(~F.col("released")).groupBy("reasons").count().collect()
    ):
        log.warning("held back from %s for %s: %s", target, day, reject_counts)
    row_counts = (
        target.scan_snapshot(day)
        .groupBy("ticker")
        .agg(F.count("*").alias("stored_rows"))
    )
    return report.join(row_counts, "ticker", "left").fillna(0, ["stored_rows"])


def _get_previous_snapshots(target: Table, day: date) -> DataFrame:
    earlier = target.scan().filter(F.col("process_date") < day.isoformat())
    latest_keys = earlier.groupBy("ticker").agg(
        F.max("process_date").alias("process_date")
    )
    return earlier.join(
        materialize(latest_keys, "last-snapshots"), schemas.SNAPSHOT_KEYS, "left_semi"
    )


def _build_release_report(
    tickers: DataFrame, candidates: DataFrame, failures: dict[str, DataFrame]
) -> DataFrame:
    row_counts = candidates.groupBy("ticker").agg(F.count("*").alias("landed_rows"))
    report = tickers.join(row_counts, "ticker", "left").fillna(0, ["landed_rows"])
    for reason, failed_tickers in failures.items():
        flagged = failed_tickers.select("ticker", F.lit(reason).alias(reason))
        report = report.join(flagged, "ticker", "left")
    reasons = F.concat_ws(",", F.when(F.col("landed_rows") == 0, "no_rows"), *failures)
    return report.select(
        "ticker",
        (reasons == "").alias("released"),
        reasons.alias("reasons"),
        "landed_rows",
    )
