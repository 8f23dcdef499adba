"""Point-in-time price lookups."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barledger.operators.requests import resolve_requests
from barledger.schemas import DATE, TEXT


def prices_as_of(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the last close of the latest snapshot available on each request's process date.

    A stored row is available from the later of its trade date and its process date. Prices and
    requests are reduced to one row per ticker and day and unioned, then the latest available price
    is forward-filled. This avoids joining each request to every row of its ticker.
    """
    resolved_requests = resolve_requests(requests).withColumnRenamed(
        "process_date", "as_of"
    )
    trade_day = F.col("date").cast(DATE)
    prices = (
        snapshots.dropna(subset=["ticker", "close", "date", "process_date"])
        .filter(trade_day <= date.max)
        .select(
            "ticker",
            F.greatest(trade_day.cast(TEXT), "process_date").alias("moment"),
            F.col("process_date").alias("snapshot_date"),
            "date",
            "close",
        )
        .groupBy("ticker", "moment")
        .agg(F.max(F.struct("snapshot_date", "date", "close")).alias("price"))
    )
    lookups = resolved_requests.select(
        "ticker", "as_of", F.col("as_of").cast(TEXT).alias("moment")
    )
    as_of_window = Window.partitionBy("ticker").orderBy("moment")
    as_of_prices = (
        prices.unionByName(lookups.dropna().distinct(), allowMissingColumns=True)
        .select("ticker", "as_of", F.max("price").over(as_of_window).alias("price"))
        .filter(F.col("as_of").isNotNull())
    )
    priced_requests = resolved_requests.join(as_of_prices, ["ticker", "as_of"], "left")
    return priced_requests.select("run_id", "ticker", "as_of", "price.*")
