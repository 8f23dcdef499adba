import math
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barledger import schemas
from barledger.functions import csv_text, dates, money
from tests.support import make_df, utc


def evaluate(spark, column_fn, values, data_type):
    df = make_df(
        spark, [{"x": value} for value in values], schemas.build_schema(x=data_type)
    )
    return df.select(column_fn(F.col("x"))).toArrow().column(0).to_pylist()


def reference_round_to_cents(value):
    if not math.isfinite(value) or abs(value) > 1e9:
        return None
    rounded = Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return rounded if abs(rounded) < 10**8 else None


half_cents = st.integers(-(10**10), 10**10).map(lambda cents: (2 * cents + 1) / 200)


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.one_of(half_cents, st.floats(), st.floats(-1e3, 1e3)), min_size=100))
def test_rounding_uses_shortest_decimal_representation(spark, values):
    values += [
        math.nextafter(value, limit)
        for value in values
        for limit in (-math.inf, math.inf)
    ]
    actual = evaluate(spark, money.round_to_cents, values, schemas.DOUBLE)
    assert actual == [reference_round_to_cents(value) for value in values]


def test_rounding_matches_decimal_cast_at_and_near_half_cents(spark):
    magnitude = F.pow(10, F.col("id") % 12 + 1).cast("long")
    perturbation = 1 + (F.xxhash64("id", F.lit(1)) % 2) * 2.0**-52
    value = F.xxhash64("id") % magnitude / 200 * perturbation
    matches_cast = money.round_to_cents(value).eqNullSafe(value.try_cast(schemas.MONEY))
    assert spark.range(2_000_000).filter(~matches_cast).count() == 0


def test_equivalent_fractions_give_equal_ratios(spark):
    amounts = [Decimal(cents) / 100 for cents in range(1, 500)]
    ratios = evaluate(
        spark, lambda x: money.money_ratio(x, x * 7), amounts, schemas.MONEY
    )
    assert set(ratios) == {1 / 7}


def test_utc_conversions_handle_dst_and_pre_epoch_timestamps(spark):
    texts = [
        "2022-11-06 08:30",
        "2022-11-06 09:30",
        "2023-03-12 02:30",
        "1969-12-31 23:59:59.500",
    ]
    instants = list(map(utc, texts))
    naive_times = list(map(datetime.fromisoformat, texts))
    assert (
        evaluate(spark, dates.utc_wall_time, instants, schemas.TIMESTAMP) == naive_times
    )
    assert evaluate(spark, dates.utc_day, instants, schemas.TIMESTAMP) == [
        t.date() for t in naive_times
    ]


VALID_DATES = {"2023-07-28": date(2023, 7, 28), "2023-7-9": date(2023, 7, 9)}
INVALID_DATES = [
    "2023-02-30",
    "28/07/2023",
    "2023-07",
    " 2023-07-28",
    "2023-07-28\n",
    "0000-01-01",
]


def test_date_parsing_is_consistent_for_columns_and_arguments(spark):
    default = date(2024, 1, 31)
    date_strings = [*VALID_DATES, None, "", *INVALID_DATES]
    actual = evaluate(
        spark,
        lambda x: dates.resolve_process_date(x, F.lit(default)),
        date_strings,
        schemas.TEXT,
    )
    assert actual == [
        *VALID_DATES.values(),
        default,
        default,
        *[None] * len(INVALID_DATES),
    ]
    assert {text: dates.parse_date(text) for text in VALID_DATES} == VALID_DATES
    for text in INVALID_DATES:
        with pytest.raises(ValueError):
            dates.parse_date_or_today(text)


def test_csv_amounts_are_rounded_from_exact_decimal_text(spark):
    amounts = {"1.005": "1.01", "1.00499999999999999999": "1", "-15e-3": "-0.02"}
    amounts |= {"0e99": "0", "1e-99999999": "0"}
    invalid = ["99999999.995", "1e999", "Infinity", "1.", ".5", "1 ", "١", ""]
    actual = evaluate(spark, csv_text.cell_money, [*amounts, *invalid], schemas.TEXT)
    assert actual == [*map(Decimal, amounts.values()), *[None] * len(invalid)]


def test_csv_timestamps_require_valid_values_and_exact_format(spark):
    times = [" 22:00:00-04:00", "T00:00:00-04:00", " 00:00:60-04:00", " 00:00:00+00:60"]
    cells = [f"2023-07-27{time}" for time in times]
    actual = evaluate(spark, csv_text.cell_instant, cells, schemas.TEXT)
    assert actual == [utc("2023-07-28 02:00"), None, None, None]
