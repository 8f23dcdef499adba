"""Table lookup and registration in the Spark catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barledger.errors import LoadError
from barledger.folders import Folder
from barledger.names import split_table_name


def find_table(spark: SparkSession, name: str) -> DataFrame:
    """Return a table's `namespace` and `table_name`, or no rows if it is not in the catalog."""
    schema, table = split_table_name(name)
    tables = spark.sql(f"SHOW TABLES IN `{schema}`" if schema else "SHOW TABLES")
    matches = tables.filter(
        (F.col("tableName") == table.lower()) & ~F.col("isTemporary")
    )
    return matches.select("namespace", F.col("tableName").alias("table_name"))


def register_table(
    spark: SparkSession, name: str, path: str, schema: StructType, partition_column: str
) -> None:
    """Register a Parquet directory as an external table and recover its current partitions.

    Raises `LoadError` if the name is already registered with a different location.
    """
    quoted_name = ".".join(f"`{part}`" for part in split_table_name(name) if part)
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quoted_name} ({schema.toDDL()}) USING parquet"
        f" PARTITIONED BY ({partition_column}) LOCATION '{escaped_path}'"
    )
    details = {
        row[0]: row[1]
        for row in spark.sql(f"DESCRIBE EXTENDED {quoted_name}").collect()
    }
    registered_path = details.get("Location")
    if (
        registered_path is None
        or Folder(spark, registered_path).uri() != Folder(spark, path).uri()
    ):
        raise LoadError(f"the catalog lists {name} at {registered_path}, not at {path}")
    spark.catalog.recoverPartitions(quoted_name)
