"""Read landed Parquet files, always with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barledger.operators.bars import daily_bars
from barledger.operators.columns import conform_types, require_columns
from barledger.schemas import TABLE_SCHEMAS

# A job input is either a path to a Parquet file or directory, or an existing DataFrame.
Source = str | DataFrame


def read_source(spark: SparkSession, source: Source, schema: StructType) -> DataFrame:
    """Read a job's input. Raise on missing columns, which Spark would otherwise load as nulls."""
    if isinstance(source, DataFrame):
        return conform_types(source, schema)
    require_columns(spark.read.parquet(str(source)), schema.names)
    return _read_with_schema(spark, str(source), schema)


def table_path(data_dir: str, table: str) -> str:
    """Return the path under `data_dir` of a table in `schemas.TABLE_SCHEMAS`."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return _read_with_schema(spark, table_path(data_dir, table), TABLE_SCHEMAS[table])


def read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's price snapshots and reduce them to one bar per ticker and day."""
    return daily_bars(read_table(spark, data_dir, "price_snapshots"))


def _read_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    df = spark.read.schema(schema).parquet(path)
    # Partition discovery on `key=value` directories can add or reorder columns.
    return df if df.columns == schema.names else df.select(*schema.names)
