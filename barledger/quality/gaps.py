"""Detect and fill trading days on which a ticker has no price."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barledger.functions.dates import day_in_window, utc_day
from barledger.operators.bars import ticker_day_window
from barledger.operators.partitioning import join_summary, repartition_for_parallelism
from barledger.operators.prices import FETCH_ORDER, get_latest_fetches
from barledger.schemas import DATE
from barledger.scratch import materialize

_SESSION_KEYS = ["exchange", "trade_day"]


def missing_trading_days(
    snapshots: DataFrame, tickers: DataFrame, trading_days: DataFrame, as_of: date
) -> DataFrame:
    """Find runs of consecutive sessions in the year up to `as_of` with no close in any snapshot.

    Only sessions between listing and delisting are expected. A gap is `stale` if it extends to
    the last expected session, which means that the feed has stopped or never started.
    """
    day = F.col("trade_day")
    in_year = day_in_window(day, as_of)
    days = F.sort_array(F.collect_set(day))
    # Each array holds at most 366 days, and only the missing days are exploded into rows.
    calendars = (
        trading_days.filter(in_year).groupBy("exchange").agg(days.alias("sessions"))
    )
    closes = snapshots.dropna(subset="close").withColumn(
        "trade_day", F.col("date").cast(DATE)
    )
    priced_days = closes.filter(in_year).groupBy("ticker").agg(days.alias("priced"))
    missing_days = F.array_except("expected", F.coalesce("priced", F.array()))
    session_index = F.array_position("expected", day)
    # Gaps and islands: session index minus row number is constant across consecutive missing days.
    return (
        repartition_for_parallelism(tickers.join(calendars, "exchange"), ["ticker"])
        .join(priced_days, "ticker", "left")
        .withColumn("expected", F.filter("sessions", _is_listed))
        .withColumn("trade_day", F.explode(missing_days))
        .withColumns(
            {"session": session_index, "is_last": day == F.element_at("expected", -1)}
        )
        .withColumn(
            "stretch", F.col("session") - F.row_number().over(ticker_day_window())
        )
        .groupBy("ticker", "stretch")
        .agg(
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            F.count("*").alias("missing_days"),
            F.bool_or("is_last").alias("stale"),
        )
        .drop("stretch")
    )


def fill_price_gaps(
    bars: DataFrame, tickers: DataFrame, trading_days: DataFrame
) -> DataFrame:
    """Forward-fill the close for every session between each ticker's first and last bar."""
    day = F.col("trade_day")
    fill_until = F.coalesce(F.date_sub(F.lead(day).over(ticker_day_window()), 1), day)
    intervals = bars.select(
        "ticker", "close", day.alias("source_day"), fill_until.alias("until")
    )
    # Clip intervals to the exchange calendar so that an outlier date generates no extra rows.
    bounds = trading_days.groupBy("exchange").agg(
        F.min(day).alias("opens"), F.max(day).alias("ends")
    )
    ticker_bounds = join_summary(
        tickers.select("ticker", "exchange"), bounds, "exchange"
    )
    start = F.greatest("source_day", "opens")
    end = F.least("until", "ends")
    return (
        intervals.join(ticker_bounds, "ticker")
        .withColumn(
            "trade_day", F.explode(F.when(start <= end, F.sequence(start, end)))
        )
        .join(trading_days, _SESSION_KEYS, "left_semi")
        .select(
            "ticker",
            day,
            "close",
            "source_day",
            (F.col("source_day") < day).alias("filled"),
        )
    )


def find_broken_fetches(
    raw: DataFrame,
    tickers: DataFrame,
    trading_days: DataFrame,
    min_coverage: float = 0.9,
) -> DataFrame:
    """Find fetches that cover less than `min_coverage` of the sessions in the preceding year.

    `is_newest` flags those that a full refresh would use, truncating the ticker's history. Unknown
    tickers and tickers on unknown exchanges are checked against sessions common to all exchanges.
    """
    fetch_keys = ["ticker", *FETCH_ORDER]
    sessions = materialize(_build_exchange_calendars(trading_days), "calendars")
    matched = tickers.join(
        trading_days.select("exchange").distinct(), "exchange", "left_semi"
    )
    ticker_info = tickers.drop("exchange").join(
        matched.select("ticker", "exchange"), "ticker", "left"
    )
    fetch_day = utc_day(F.col("fetched_at"))
    day = F.col("trade_day")
    bounds = {
        "since": F.greatest(F.date_add(F.add_months(fetch_day, -12), 1), "listed_on"),
        "until": F.least(F.date_sub(fetch_day, 1), "delisted_on"),
    }
    in_range = day.between(F.col("since"), F.col("until"))
    range_keys = ["exchange", *bounds]
    fetched_days = raw.select(
        *fetch_keys, utc_day(F.col("date")).alias("trade_day")
    ).distinct()
    session_flags = sessions.withColumn("traded", F.lit(True))
    enriched = fetched_days.join(ticker_info, "ticker", "left").withColumn(
        "exchange", F.struct("exchange")
    )
    fetches = materialize(
        enriched.join(session_flags, _SESSION_KEYS, "left")
        .withColumns(bounds)
        .groupBy(*fetch_keys, *range_keys)
        .agg(F.count_if(in_range & F.col("traded")).alias("fetched_sessions")),
        "fetches",
    )
    expected_days = (
        fetches.select(*range_keys)
        .distinct()
        .join(sessions, "exchange")
        .filter(in_range)
    )
    expected_counts = expected_days.groupBy(*range_keys).agg(
        F.count("*").alias("expected_sessions")
    )
    latest = get_latest_fetches(fetches, ["ticker"]).withColumn(
        "is_newest", F.lit(True)
    )
    return (
        join_summary(fetches, expected_counts, range_keys)
        .filter(F.col("fetched_sessions") < min_coverage * F.col("expected_sessions"))
        .join(latest, fetch_keys, "left")
        .select(*fetch_keys, "expected_sessions", "fetched_sessions", "is_newest")
        .fillna({"is_newest": False})
    )


def _build_exchange_calendars(trading_days: DataFrame) -> DataFrame:
    """Return each exchange's sessions, plus those common to all exchanges under a null exchange.

    `exchange` is wrapped in a struct to make it a null-safe join key.
    """
    sessions = trading_days.select(*_SESSION_KEYS).distinct()
    exchange_count = sessions.select("exchange").distinct().count()
    common = (
        sessions.groupBy("trade_day")
        .count()
        .filter(F.col("count") == exchange_count)
        .drop("count")
    )
    calendars = sessions.unionByName(common, allowMissingColumns=True)
    return calendars.withColumn("exchange", F.struct("exchange"))


def _is_listed(day: Column) -> Column:
    return day.between(F.coalesce("listed_on", day), F.coalesce("delisted_on", day))
