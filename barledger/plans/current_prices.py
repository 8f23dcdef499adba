"""Maintain a table with one current bar per ticker and date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barledger import schemas
from barledger.functions.dates import utc_wall_time
from barledger.operators import prices
from barledger.operators.bars import STORED_ORDER
from barledger.operators.rows import dedup_by_key
from barledger.sinks import ParquetTable
from barledger.sinks.merge import upsert
from barledger.sources.files import Source, read_source

BAR_KEYS = ["ticker", "date"]


def current_from_snapshots(snapshots: DataFrame) -> DataFrame:
    """Build the table's initial rows, taking each bar from the latest snapshot that contains it."""
    latest = dedup_by_key(snapshots.dropna(subset=BAR_KEYS), BAR_KEYS, STORED_ORDER)
    return latest.select(*schemas.PRICES.names, F.lit("kept").alias("action"))


def upsert_current_prices(source: Source, target: ParquetTable) -> DataFrame:
    """Upsert the latest landed version of each bar; return the table with each row's `action`."""
    raw = read_source(target.spark, source, schemas.RAW_PRICES)
    # Deduplicate on the date as stored in the target, so that the merge reuses the shuffle.
    dated = raw.filter(F.col("date").isNotNull()).withColumn(
        "wall", utc_wall_time(F.col("date"))
    )
    latest = prices.to_price_rows(
        prices.get_latest_bars(dated, ["ticker", "wall"]), keep=["wall"]
    )
    changes = latest.drop("date").withColumnRenamed("wall", "date")
    return upsert(target, changes, BAR_KEYS, _resolve_bar_action)


def _resolve_bar_action(stored: Column, incoming: Column) -> Column:
    return F.when(stored == incoming, "unchanged").otherwise("updated")
