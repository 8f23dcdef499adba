"""Column renaming, type casting and schema validation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from barledger.errors import SchemaMismatchError
from barledger.functions.dates import utc_wall_time
from barledger.functions.money import round_to_cents
from barledger.schemas import DOUBLE, TIMESTAMP, MONEY, TIMESTAMP_NTZ


def rename_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename columns by position. Raise on a column count mismatch, which would misalign names."""
    if len(df.columns) != len(names):
        raise SchemaMismatchError(
            f"cannot bind {list(names)} to the columns {df.columns}"
        )
    return df.toDF(*names)


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns. Unlike `withColumnsRenamed`, raise if a source column is missing."""
    require_columns(df, list(new_names))
    return df.withColumnsRenamed(dict(new_names))


def conform_types(
    df: DataFrame, schema: StructType, max_lengths: Mapping[str, int] | None = None
) -> DataFrame:
    """Select columns by name, then order and cast them to match `schema`.

    Casts from TIMESTAMP to TIMESTAMP_NTZ use UTC, and doubles cast to MONEY are rounded to cents.
    A string over its limit in `max_lengths` fails the job instead of being truncated.
    """
    require_columns(df, schema.names)
    conversions = {
        field.name: _convert_type(F.col(field.name), source_type, field.dataType)
        for field in schema
        if (source_type := df.schema[field.name].dataType) != field.dataType
    }
    for name, limit in (max_lengths or {}).items():
        value = conversions.get(name, F.col(name))
        length_error = F.raise_error(f"{name} is longer than {limit} characters")
        conversions[name] = F.when(F.length(value) > limit, length_error).otherwise(
            value
        )
    converted_df = df.withColumns(conversions) if conversions else df
    return (
        converted_df
        if df.columns == schema.names
        else converted_df.select(*schema.names)
    )


def require_schema(actual: StructType, expected: StructType, label: str) -> None:
    """Raise unless both schemas have the same column names and types, in any order."""
    actual_columns = {field.simpleString() for field in actual}
    expected_columns = {field.simpleString() for field in expected}
    if actual_columns != expected_columns:
        raise SchemaMismatchError(
            f"{label} lacks {sorted(expected_columns - actual_columns)}"
            f" and has the undeclared {sorted(actual_columns - expected_columns)}"
        )


def require_columns(df: DataFrame, names: Sequence[str]) -> None:
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise SchemaMismatchError(f"{missing} not found among the columns {df.columns}")


def _convert_type(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    if (source_type, target_type) == (TIMESTAMP, TIMESTAMP_NTZ):
        return utc_wall_time(value)
    if (source_type, target_type) == (DOUBLE, MONEY):
        return round_to_cents(value)
    return value.cast(target_type)
