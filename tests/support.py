"""Helpers for building test data and comparing results."""

import math
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from barledger import schemas
from barledger.sql_equivalents import equivalent_sql


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, rows, schema):
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def landed(row_id, day="2023-07-27", **changes):
    """Build a valid landing row for the 2023-07-28 snapshot, with optional field overrides."""
    return {
        "row_id": row_id,
        "fetch_id": 1,
        "ticker": "AAA",
        "process_date": date(2023, 7, 28),
        "open": 10.0,
        "high": 12.0,
        "low": 9.0,
        "close": 11.0,
        "v": 1000,
        "date": day and utc(f"{day} 04:00"),
        "fetched_at": utc("2023-07-28 06:00"),
        "landed_at": utc("2023-07-28 06:01"),
        **changes,
    }


def stored(
    process_date, day="2023-07-03", ticker="AAA", openn="10", close="11", **changes
):
    """Build a valid snapshot row, with optional field overrides."""
    openn, close = Decimal(openn), Decimal(close)
    return {
        "ticker": ticker,
        "openn": openn,
        "high": max(openn, close),
        "low": min(openn, close),
        "close": close,
        "date": datetime.fromisoformat(f"{day} 04:00"),
        "difference": close - openn,
        "process_date": process_date,
        **changes,
    }


def bars_from_moves(spark, moves_by_ticker, start_date=date(2023, 1, 1)):
    """Build daily bars from price moves on consecutive days, skipping days with a NaN move."""
    rows = [
        {
            "ticker": ticker,
            "trade_day": start_date + timedelta(days=day),
            "move": float(move),
        }
        for ticker, moves in moves_by_ticker.items()
        for day, move in enumerate(moves)
        if not math.isnan(move)
    ]
    schema = schemas.build_schema(
        ticker=schemas.TEXT, trade_day=schemas.DATE, move=schemas.DOUBLE
    )
    return make_df(spark, rows, schema)


def run_sql(data_dir, query_name):
    """Run a query's SQL equivalent in DuckDB against `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in schemas.TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(equivalent_sql(query_name)).to_arrow_table()


def rows_of(result, *columns):
    """Convert a DataFrame or Arrow table to a sorted list of tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    table = table.select(list(columns)) if columns else table
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    table = table.sort_by([(field.name, "ascending") for field in fields_floats_last])
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(result, expected):
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual = result.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(rows_of(actual), rows_of(expected)):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _is_close(left, right):
    if not (isinstance(left, float) and isinstance(right, float)):
        return left == right
    both_nan = math.isnan(left) and math.isnan(right)
    return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
