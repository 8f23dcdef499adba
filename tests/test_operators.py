import random
import statistics
from datetime import datetime
from decimal import Decimal
from itertools import groupby, pairwise

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from barledger import schemas
from barledger.errors import EmptyExtractError, SchemaMismatchError
from barledger.operators import columns, graph, prices, rows, runs
from barledger.operators.median import exact_median
from tests.support import make_df, landed, rows_of


@pytest.mark.parametrize(
    ("opening", "close", "rounded_first", "subtracted_first"),
    [
        (10.004, 10.016, "0.02", "0.01"),
        (10.005, 10.014, "0.00", "0.01"),
        (1.0, 100_000_000.0, None, "99999999.00"),
        (-99_999_999.99, 99_999_999.99, None, None),
    ],
)
def test_price_difference_rounding_order(
    spark, opening, close, rounded_first, subtracted_first
):
    raw_df = make_df(spark, [landed(1, open=opening, close=close)], schemas.RAW_PRICES)
    for subtract_first, expected in [(False, rounded_first), (True, subtracted_first)]:
        actual = (
            prices.to_price_rows(raw_df, subtract_first=subtract_first)
            .first()
            .difference
        )
        assert actual == (expected and Decimal(expected))


def test_column_operators_reject_schema_mismatches(spark):
    df = spark.sql("SELECT 1 AS a, 2 AS b, 3 AS c")
    assert columns.rename_by_position(df, "xyz").columns == ["x", "y", "z"]
    with pytest.raises(SchemaMismatchError):
        columns.rename_by_position(df, "xy")
    with pytest.raises(SchemaMismatchError):
        columns.rename_columns(df, {"d": "e"})
    with pytest.raises(SchemaMismatchError, match="c:bigint"):
        expected_schema = schemas.build_schema(
            a=schemas.INT, b=schemas.INT, c=schemas.LONG
        )
        columns.require_schema(df.schema, expected_schema, "three")


def test_conform_types_casts_values_and_enforces_max_length(spark):
    raw_df = make_df(spark, [landed(1, close=1.005)], schemas.RAW_PRICES)
    schema = schemas.build_schema(
        date=schemas.TIMESTAMP_NTZ, close=schemas.MONEY, ticker=schemas.TEXT
    )
    conformed_df = columns.conform_types(raw_df, schema, {"ticker": 3})
    assert rows_of(conformed_df) == [(datetime(2023, 7, 27, 4), Decimal("1.01"), "AAA")]
    with pytest.raises(PySparkException, match="longer than 2"):
        columns.conform_types(raw_df, schema, {"ticker": 2}).collect()


def test_require_rows_reports_missing_keys(spark):
    raw_df = make_df(spark, [landed(1)], schemas.RAW_PRICES)
    expected_keys_df = spark.createDataFrame([("AAA",), ("BBB",)], "ticker string")
    with pytest.raises(EmptyExtractError, match="BBB"):
        rows.require_rows(raw_df, "raw", expected_keys_df)


def test_dedup_keeps_whole_rows(spark):
    df = spark.createDataFrame(
        [(1, 1, "b"), (1, 2, None), (1, None, "c")], ["k", "o", "v"]
    )
    assert rows_of(rows.dedup_by_key(df, ["k"], ["o"])) == [(1, 2, None)]
    assert rows.dedup_by_key(df, ["k"]).count() == 1


def test_medians_are_exact_in_small_and_large_groups(spark):
    rng = random.Random(3)
    groups = {
        str(size): [rng.gauss(0, 1) for _ in range(size)]
        for size in (1, 2, 3, 4, 60_001)
    }
    groups[None] = [rng.expovariate(1) for _ in range(120_000)]
    groups["two values"] = [0.0, 1.0] * 15_000
    records = [
        {"key": key, "x": x} for key, values in groups.items() for x in [*values, None]
    ]
    df = make_df(
        spark, records, schemas.build_schema(key=schemas.TEXT, x=schemas.DOUBLE)
    )
    medians_df = exact_median(df.repartition(5), ["key"], "x")
    expected = {key: statistics.median(values) for key, values in groups.items()}
    assert dict(medians_df.collect()) == pytest.approx(expected, rel=1e-14)


@pytest.mark.parametrize("slice_length", [1, 4, 1000])
def test_versions_are_independent_of_time_slice_boundaries(spark, slice_length):
    rng = random.Random(5)
    states = rng.choices(["a", "b", None], weights=[6, 1, 1], k=120)
    df = spark.createDataFrame(
        [(1, *pair) for pair in enumerate(states)], ["k", "at", "s"]
    )
    expected, start = [], 0
    for version, (state, run) in enumerate(groupby(states), start=1):
        end = start + len(list(run))
        expected.append(
            (1, version, state, start, end if end < len(states) else None, end - start)
        )
        start = end
    time_slice = F.floor(F.col("at") / slice_length)
    assert (
        rows_of(runs.versions_by_time_slice(df, ["k"], ["at"], ["s"], time_slice))
        == expected
    )


def test_follow_links_resolves_chains_and_excludes_cycles(spark):
    chain = list(pairwise(range(70)))
    cycles = [(100, 101), (101, 102), (102, 101), (200, 200)]
    resolved_df = graph.follow_links(
        spark.createDataFrame(chain + cycles, "node int, target int")
    )
    assert rows_of(resolved_df) == [(node, 69, 69 - node) for node in range(69)]


def test_connected_components_span_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    nodes = [f"n{i}" for i in range(150)]
    random.Random(2).shuffle(nodes)
    chain = nodes[:80]
    star = nodes[80:148]
    pair = nodes[148:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        tuple(pair),
        tuple(pair[::-1]),
    ]
    roots_df = graph.connected_components(
        session.createDataFrame(edges, "a string, b string")
    )
    expected = [
        (node, min(group))
        for group in (chain, star, pair)
        for node in sorted(group)[1:]
    ]
    assert rows_of(roots_df) == sorted(expected)
