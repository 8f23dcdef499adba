"""Validation and duplicate detection for landed price rows."""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barledger.functions.dates import day_end
from barledger.functions.money import MONEY_LIMIT, is_finite, to_cents
from barledger.operators.prices import (
    with_price_difference,
    with_raw_price_difference,
    to_money,
)
from barledger.operators.rows import dedup_by_key
from barledger.schemas import MONEY_TOTAL, PRICE_COLUMNS, RAW_PRICES, TEXT, build_schema
from barledger.sinks import ParquetTable
from barledger.sinks.layouts import Layout
from barledger.sources.files import Source, read_source

VALID_BARS = Layout(RAW_PRICES)
QUARANTINED_BARS = Layout(build_schema(RAW_PRICES, reasons=TEXT))


def bar_error_conditions() -> dict[str, Column]:
    """Return the condition for each validation error, keyed by name in reporting order."""
    values = [F.col(name) for name in PRICE_COLUMNS]
    open_, high, low, close = values
    out_of_range = (F.least(open_, close) < low) | (F.greatest(open_, close) > high)
    return {
        "no_date": F.col("date").isNull(),
        "future_date": F.col("date") >= day_end(F.col("process_date")),
        "null_price": reduce(or_, (value.isNull() for value in values)),
        "not_finite": reduce(or_, (~is_finite(value) for value in values)),
        "overflow": reduce(
            or_, (is_finite(v) & (F.abs(v) >= MONEY_LIMIT) for v in values)
        ),
        "not_positive": reduce(
            or_, (is_finite(value) & (value <= 0) for value in values)
        ),
        "out_of_range": reduce(and_, map(is_finite, values)) & out_of_range,
    }


def quarantine_bad_bars(
    source: Source, clean: ParquetTable, quarantine: ParquetTable
) -> DataFrame:
    """Split landed rows into `clean` and `quarantine`; return the quarantined rows with `reasons`.

    Invalid rows are deduplicated by `row_id`. Valid rows, nearly all of the input, are written
    without a shuffle and keep their duplicates.
    """
    raw = read_source(clean.spark, source, RAW_PRICES)
    conditions = bar_error_conditions()
    is_invalid = reduce(or_, conditions.values()).eqNullSafe(True)
    reasons = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
    quarantine.ensure()
    quarantine.replace(
        dedup_by_key(raw.filter(is_invalid), ["row_id"]).withColumn("reasons", reasons)
    )
    clean.ensure()
    clean.replace(raw.filter(~is_invalid))
    return quarantine.scan()


def count_duplicate_bars(raw: DataFrame) -> DataFrame:
    """Count rows, distinct rows, distinct dates and conflicting dates per process date and ticker.

    A date is conflicting if it has more than one distinct set of prices.
    """
    group_keys = ["process_date", "ticker"]
    min_prices = [F.min(name) for name in PRICE_COLUMNS]
    max_prices = [F.max(name) for name in PRICE_COLUMNS]
    # Put all minima before all maxima: when they are equal, shuffle compression finds one long match.
    prices_differ = F.array(*min_prices) != F.array(*max_prices)
    # `min` ignores nulls, so a row with more nulls than the minima lacks a price another row has.
    nulls_differ = F.max(_count_nulls(PRICE_COLUMNS)) > _count_nulls(min_prices)
    row_id_counts = raw.groupBy(*group_keys, "row_id").count()
    dates = raw.groupBy(*group_keys, "date").agg(
        (prices_differ | nulls_differ).alias("conflicting")
    )
    return (
        row_id_counts.unionByName(dates, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("row_count"),
            F.count("count").alias("distinct_rows"),
            F.count("conflicting").alias("distinct_dates"),
            F.count_if("conflicting").alias("conflicting_dates"),
        )
    )


def compare_difference_rules(raw: DataFrame) -> DataFrame:
    """Compare, per ticker, the price differences from rounding before versus after subtracting."""
    subtracted_first = with_raw_price_difference(raw).withColumnRenamed(
        "difference", "raw_difference"
    )
    differences = with_price_difference(to_money(subtracted_first))
    daily_diff = F.col("difference")
    refresh_diff = F.col("raw_difference")
    deltas = differences.select(
        "ticker",
        (to_cents(daily_diff) - to_cents(refresh_diff)).alias("gap"),
        (daily_diff.isNull().cast("int") + refresh_diff.isNull().cast("int")).alias(
            "nulls"
        ),
    )
    delta_cents = F.col("gap")
    null_count = F.col("nulls")
    net_cents = F.coalesce(F.sum(delta_cents), F.lit(0)).cast("decimal(20,0)")
    return deltas.groupBy("ticker").agg(
        F.count_if(delta_cents == 0).alias("equal_rows"),
        F.count_if(delta_cents > 0).alias("above_rows"),
        F.count_if(delta_cents < 0).alias("below_rows"),
        F.count_if(null_count == 1).alias("one_null_rows"),
        F.count_if(null_count == 2).alias("both_null_rows"),
        (net_cents / 100).cast(MONEY_TOTAL).alias("net_gap"),
    )


def _count_nulls(columns: Sequence[str | Column]) -> Column:
    return sum(F.isnull(column).cast("int") for column in columns)
