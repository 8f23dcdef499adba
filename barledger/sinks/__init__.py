"""Parquet and relational database sinks with a common load interface."""

from barledger.sinks.database import Database, DatabaseTable
from barledger.sinks.parquet import ParquetTable

Table = ParquetTable | DatabaseTable

__all__ = ["Database", "DatabaseTable", "ParquetTable", "Table"]
