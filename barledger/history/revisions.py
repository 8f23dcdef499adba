"""Compare a ticker's consecutive snapshots.

The input is first deduplicated to one close per ticker, date and process date, so later windows
hold one row per process date regardless of the number of duplicates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barledger import schemas
from barledger.operators.runs import versions
from barledger.schemas import SNAPSHOT_KEYS
from barledger.sinks import Table
from barledger.sinks.layouts import Layout

REVISIONS = Layout(
    schemas.build_schema(
        ticker=schemas.TEXT,
        date=schemas.TIMESTAMP_NTZ,
        version=schemas.INT,
        close=schemas.MONEY,
        valid_from=schemas.TEXT,
        valid_to=schemas.TEXT,
        sightings=schemas.LONG,
    ),
    sort_by=("ticker", "date", "version"),
)


def diff_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the bars each snapshot added, removed or changed since the ticker's previous one."""
    closes = deduplicate_closes(snapshots)
    process_date = F.col("process_date")
    prev_date = F.col("earlier")
    next_date = F.col("later")
    close = F.col("close")
    null_close = F.lit(None).cast(schemas.MONEY)
    field_names = ["process_date", "previous_process_date", "old_close", "new_close"]
    # Emit each close twice: as the new value in its snapshot's diff and the old value in the next.
    diff_sides = [
        F.struct(*(value.alias(name) for name, value in zip(field_names, side)))
        for side in (
            [process_date, prev_date, null_close, close],
            [next_date, process_date, close, null_close],
        )
    ]
    old, new = F.col("old_close"), F.col("new_close")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    keys = ["ticker", "process_date", "date", "previous_process_date"]
    return (
        closes.join(adjacent_snapshots(closes), SNAPSHOT_KEYS)
        .select("ticker", "date", F.inline(F.array(*diff_sides)))
        .dropna(subset=["process_date", "previous_process_date"])
        .groupBy(*keys)
        .agg(F.max(old).alias("old_close"), F.max(new).alias("new_close"))
        .filter(~old.eqNullSafe(new))
        .select(*keys, change_type.alias("change"), old, new)
    )


def price_revision_history(snapshots: DataFrame, target: Table) -> DataFrame:
    """Write and return one row per version of each close, with its validity range (SCD Type 2)."""
    history = versions(
        deduplicate_closes(snapshots), ["ticker", "date"], ["process_date"], ["close"]
    )
    target.ensure()
    target.replace(history)
    return target.scan()


def deduplicate_closes(snapshots: DataFrame) -> DataFrame:
    """Deduplicate to one row per snapshot and date, keeping the highest close."""
    keys = [*SNAPSHOT_KEYS, "date"]
    valid_rows = snapshots.dropna(subset=[*keys, "close"])
    return valid_rows.groupBy(*keys).agg(F.max("close").alias("close"))


def adjacent_snapshots(closes: DataFrame) -> DataFrame:
    """Return each snapshot with its previous (`earlier`) and next (`later`) process date."""
    ticker_window = Window.partitionBy("ticker").orderBy("process_date")
    snapshots = closes.select(*SNAPSHOT_KEYS).distinct()
    return snapshots.withColumns(
        {
            "earlier": F.lag("process_date").over(ticker_window),
            "later": F.lead("process_date").over(ticker_window),
        }
    )
