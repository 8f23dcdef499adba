"""Parsing for the provider's CSV dialect: comma-delimited, no quoting, no trimming."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barledger.functions.text import ascii_lower
from barledger.schemas import DOUBLE, TIMESTAMP, LONG, MONEY

_NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_OFFSET_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[+-]\d\d:\d\d\z"


def split_lines(body: Column) -> Column:
    """Split text on LF or CRLF and drop empty lines."""
    return F.array_remove(
        F.split(F.replace(body, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )


def split_cells(line: Column) -> Column:
    return F.split(line, ",")


def parse_header(line: Column) -> Column:
    return split_cells(ascii_lower(line))


def parse_double(cell: Column) -> Column:
    """Parse a cell as a double. Return null for non-numeric values such as `n/a` or `inf`."""
    return F.when(cell.rlike(_NUMBER_PATTERN), cell.try_cast(DOUBLE))


def parse_long(cell: Column) -> Column:
    """Parse a cell as a signed 64-bit integer. Return null for other values, such as `1.0`."""
    return F.when(cell.rlike(r"\A[+-]?[0-9]+\z"), cell.try_cast(LONG))


def cell_money(cell: Column) -> Column:
    """Parse a cell directly as a decimal rounded to cents, or null if invalid or out of range."""
    # The decimal cast fails or is very slow on zero values like 0e99 and 1e-99999999.
    has_exponent = cell.contains("e") | cell.contains("E")
    is_scientific_zero = has_exponent & (cell.try_cast(DOUBLE) == 0)
    return F.when(
        cell.rlike(_NUMBER_PATTERN),
        F.when(is_scientific_zero, "0").otherwise(cell).try_cast(MONEY),
    )


def cell_instant(cell: Column) -> Column:
    """A real time written exactly like 2023-07-27 00:00:00-04:00, else null."""
    return F.when(cell.rlike(_OFFSET_TIMESTAMP_PATTERN), cell.try_cast(TIMESTAMP))
