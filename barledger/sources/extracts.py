"""Parse price histories delivered as CSV text, one extract per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barledger.functions.csv_text import (
    cell_instant,
    parse_long,
    cell_money,
    parse_double,
    split_cells,
    parse_header,
    split_lines,
)
from barledger.functions.money import is_finite
from barledger.operators.columns import rename_by_position
from barledger.schemas import PRICE_COLUMNS

# The provider's usual columns, in order.
EXPECTED_HEADER = (
    "open",
    "high",
    "low",
    "close",
    "volume",
    "dividends",
    "splits",
    "date",
)
_REQUIRED_COLUMNS = [*PRICE_COLUMNS, "date"]


def check_extract_columns(extracts: DataFrame) -> DataFrame:
    """Return each extract's column and line counts and its `verdict` for parsing by position."""
    data = F.col("data")
    column_count = _array_size_or_zero(F.col("header"))
    ragged_lines = F.filter(
        data, lambda line: F.array_size(split_cells(line)) != column_count
    )
    stats_df = _split_lines(extracts).select(
        "extract_id",
        "ticker",
        column_count.alias("column_count"),
        _array_size_or_zero(data).alias("data_lines"),
        _array_size_or_zero(ragged_lines).alias("ragged_lines"),
        _header_error().alias("verdict"),
    )
    line_status = (
        F.when(F.col("data_lines") == 0, "no_rows")
        .when(F.col("ragged_lines") > 0, "ragged")
        .otherwise("ok")
    )
    return stats_df.withColumn("verdict", F.coalesce("verdict", line_status))


def bars_by_position(extracts: DataFrame) -> DataFrame:
    """Parse prices to the cent from extracts with the expected header, skipping ragged lines."""
    column_count = len(EXPECTED_HEADER)
    lines_df = _parse_data_cells(
        extracts, _header_error().isNull(), ["ticker", "fetched_at"]
    )
    cells_df = lines_df.select(
        "ticker", "fetched_at", *(F.get("cells", i) for i in range(column_count))
    )
    return rename_by_position(
        cells_df, ["ticker", "fetched_at", *EXPECTED_HEADER]
    ).select(
        "ticker",
        *(cell_money(F.col(name)).alias(name) for name in PRICE_COLUMNS),
        cell_instant(F.col("date")).alias("date"),
        "fetched_at",
    )


def unbound_lines(extracts: DataFrame) -> DataFrame:
    """Return the ragged lines and entire extracts (as line 0) rejected by `bars_by_position`."""
    return _rejected_lines(extracts, _header_error())


def bars_by_name(extracts: DataFrame) -> DataFrame:
    """Parse unrounded prices from extracts whose header has each required column exactly once."""
    indices = [_header_index(name).alias(name) for name in _REQUIRED_COLUMNS]
    return _parse_data_cells(
        extracts, _has_required_columns(), ["extract_id", "ticker", *indices]
    ).select(
        "extract_id",
        "ticker",
        *(
            parse_double(F.get("cells", F.col(name))).alias(name)
            for name in PRICE_COLUMNS
        ),
        cell_instant(F.get("cells", F.col("date"))).alias("date"),
    )


def parse_histories_by_name(extracts: DataFrame, keep_cols: list[str]) -> DataFrame:
    """Parse the same lines as `bars_by_name`, adding line number, volume, dividends and splits.

    The last three are returned as `v`, `d` and `s`, and are null unless they appear exactly once
    in the header. Values that overflow a double are also null.
    """
    indices = [_header_index(name).alias(name) for name in EXPECTED_HEADER]
    cells = {name: F.get("cells", F.col(name)) for name in EXPECTED_HEADER}
    amount_cols = {name: name for name in PRICE_COLUMNS} | {
        "d": "dividends",
        "s": "splits",
    }
    parsed_df = _parse_data_cells(
        extracts, _has_required_columns(), [*keep_cols, *indices]
    ).select(
        *keep_cols,
        "line",
        *(
            parse_double(cells[name]).alias(column)
            for column, name in amount_cols.items()
        ),
        parse_long(cells["volume"]).alias("v"),
        cell_instant(cells["date"]).alias("date"),
    )
    finite_cols = {
        name: F.when(is_finite(F.col(name)), F.col(name)) for name in amount_cols
    }
    return parsed_df.withColumns(finite_cols)


def lines_rejected_by_name(extracts: DataFrame) -> DataFrame:
    """Return rejects from parsing by name: ragged lines, and extracts yielding no rows (line 0)."""
    has_rows = F.exists(
        "data", lambda line: F.array_size(split_cells(line)) == F.array_size("header")
    )
    error = (
        F.when(F.col("header").isNull(), "no_body")
        .when(~_has_required_columns(), "wrong_names")
        .when(~has_rows, "no_rows")
    )
    return _rejected_lines(extracts, error)


def _rejected_lines(extracts: DataFrame, extract_error: Column) -> DataFrame:
    error = F.col("fault")
    numbered_lines = F.transform(
        "data", lambda line, i: F.struct((i + 1).alias("line"), line.alias("text"))
    )
    ragged_lines = F.filter(
        numbered_lines,
        lambda line: F.array_size(split_cells(line["text"])) != F.array_size("header"),
    )
    full_extract = F.array(
        F.struct(F.lit(0).alias("line"), F.col("body").alias("text"))
    )
    return (
        _split_lines(extracts)
        .withColumn("fault", extract_error)
        .select(
            "extract_id",
            "ticker",
            F.coalesce(error, F.lit("ragged")).alias("reason"),
            F.inline(F.when(error.isNull(), ragged_lines).otherwise(full_extract)),
        )
    )


def _has_required_columns() -> Column:
    matched_cols = F.filter("header", lambda name: name.isin(_REQUIRED_COLUMNS))
    return F.sort_array(matched_cols) == F.lit(sorted(_REQUIRED_COLUMNS))


def _header_index(name: str) -> Column:
    """Return the 0-based index of `name` in the header, or null if it is missing or duplicated."""
    occurs_once = (
        F.array_size("header") - F.array_size(F.array_remove("header", name)) == 1
    )
    return F.when(occurs_once, F.array_position("header", name) - 1).cast("int")


def _split_lines(extracts: DataFrame) -> DataFrame:
    """Split each body into `header` (column names, or null) and `data` (the remaining lines)."""
    return extracts.withColumn("lines", split_lines(F.col("body"))).withColumns(
        {
            "header": parse_header(F.get("lines", 0)),
            "data": F.slice("lines", 2, F.array_size("lines")),
        }
    )


def _array_size_or_zero(array: Column) -> Column:
    return F.coalesce(F.array_size(array), F.lit(0))


def _header_error() -> Column:
    header = F.col("header")
    return (
        F.when(header.isNull(), "no_body")
        .when(F.array_size(header) != len(EXPECTED_HEADER), "wrong_count")
        .when(header != F.lit(list(EXPECTED_HEADER)), "wrong_names")
    )


def _parse_data_cells(
    extracts: DataFrame, is_valid: Column, keep_cols: list[str | Column]
) -> DataFrame:
    """Explode valid extracts into `cells` with a 1-based `line` number, dropping ragged lines."""
    # Nulling out invalid extracts instead of filtering them lets Spark split each body only once.
    bodies_df = _split_lines(extracts).select(
        *keep_cols,
        _array_size_or_zero(F.col("header")).alias("width"),
        F.when(is_valid, F.col("data")).alias("data"),
    )
    lines_df = bodies_df.select("*", F.posexplode_outer("data").alias("place", "text"))
    cells_df = lines_df.withColumns(
        {"line": F.col("place") + 1, "cells": split_cells(F.col("text"))}
    )
    return cells_df.filter(F.array_size("cells") == F.col("width"))
