"""Relational warehouse tables with atomic loads, so a failure leaves existing rows intact."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from barledger import schemas
from barledger.errors import VerificationError
from barledger.functions.dates import parse_date
from barledger.names import split_table_name
from barledger.operators.columns import conform_types
from barledger.sinks.layouts import Layout
from barledger.sources.jdbc import Database, Statement, read_jdbc

log = logging.getLogger(__name__)

_SQL_TYPES = {
    schemas.INT: "INTEGER",
    schemas.LONG: "BIGINT",
    schemas.DOUBLE: "DOUBLE PRECISION",
    schemas.BOOLEAN: "BOOLEAN",
    schemas.DATE: "DATE",
    schemas.TIMESTAMP_NTZ: "TIMESTAMP",
    schemas.MONEY: "DECIMAL(10,2)",
}
# Maximum lengths of the warehouse's text columns, in code points.
TEXT_WIDTHS = {
    "process_date": 10,
    "ticker": 255,
    "owner": 255,
    "project_name": 255,
    "url": 500,
}
_MAX_LOAD_ATTEMPTS = 3
# SQL ignores trailing spaces when comparing strings; the length check excludes padded values.
_SNAPSHOT_PREDICATE = '"process_date" IN ({}) AND LENGTH("process_date") = 10'


class DatabaseTable:
    """A table in a relational database, accessed over JDBC.

    `options` follows the column list in CREATE TABLE, for hints like distribution and sort keys.
    `split_on` is the timestamp or integer column used to partition parallel reads.
    `widths` overrides `TEXT_WIDTHS` for individual text columns, in code points.
    """

    def __init__(
        self,
        database: Database,
        name: str,
        schema: StructType,
        options: str = "",
        split_on: str | None = None,
        widths: Mapping[str, int] | None = None,
    ) -> None:
        self._namespace, self._table = split_table_name(name)
        self.spark = database.spark
        self.database = database
        self.name = name
        self.schema = schema
        self.options = options
        self.split_on = split_on
        declared_widths = {**TEXT_WIDTHS, **(widths or {})}
        text_columns = [
            field.name for field in schema if field.dataType == schemas.TEXT
        ]
        self.widths = {
            col: declared_widths.get(col, database.text_width) for col in text_columns
        }

    @classmethod
    def of(cls, database: Database, name: str, layout: Layout) -> DatabaseTable:
        """Build an instance from a layout, with its distribution and sort keys where supported."""
        options = layout.warehouse_keys if database.is_redshift else ""
        split_on = next(
            (key for key in ("date", "id") if key in layout.schema.names), None
        )
        return cls(database, name, layout.schema, options, split_on)

    def __str__(self) -> str:
        return self.name

    def exists(self) -> bool:
        return bool(self.declared_types())

    def declared_types(self) -> dict[str, str]:
        return self.database.column_types(self._namespace, self._table)

    def ensure(self) -> None:
        """Create the table with its declared types if it does not exist."""
        if not self.exists():
            self._create()

    def create_from(self, rows: DataFrame) -> None:
        """Create the table, which must not exist, and load it over parallel connections.

        Each task commits independently, so a task retried after its commit inserts duplicates.
        A row count check detects this, in which case the table is emptied and the load retried.
        """
        batches = self._writable_pieces(conform_types(rows, self.schema, self.widths))
        expected = sum(count for _, count in batches)
        self._create()
        for _ in range(_MAX_LOAD_ATTEMPTS):
            for batch, _count in batches:
                self.database.insert(self.name, batch)
            actual = read_jdbc(
                self.database, f"SELECT COUNT(*) AS n FROM {self.name}"
            ).first()[0]
            if actual == expected:
                return
            log.warning("%s got %d rows instead of %d", self, actual, expected)
            self.database.transact(Statement(f"DELETE FROM {self.name}"))
        raise VerificationError(f"{self} did not take exactly {expected} rows")

    def scan(self) -> DataFrame:
        return read_jdbc(self.database, self.name, self.schema, self.split_on)

    def stored_schema(self) -> StructType:
        return read_jdbc(self.database, self.name).schema

    def append(self, rows: DataFrame) -> None:
        self._swap_in(rows, [])

    def append_whole(self, rows: DataFrame) -> None:
        """Append atomically. Equivalent to `append`, which already uses a single transaction."""
        self.append(rows)

    def replace(self, rows: DataFrame, distributed: bool = False) -> None:
        """Overwrite the table. `distributed` is ignored, as the database manages distribution."""
        self._swap_in(rows, [Statement(f"DELETE FROM {self.name}")])

    def scan_snapshot(self, process_date: date) -> DataFrame:
        return self.scan_snapshots([process_date.isoformat()])

    def scan_snapshots(self, process_dates: Collection[str]) -> DataFrame:
        date_literals = (
            ", ".join(f"'{parse_date(day)}'" for day in sorted(process_dates)) or "''"
        )
        query = f"SELECT * FROM {self.name} WHERE {_SNAPSHOT_PREDICATE.format(date_literals)}"
        return read_jdbc(self.database, query, self.schema, self.split_on)

    def replace_snapshots(self, keys: DataFrame, rows: DataFrame) -> None:
        """Replace the snapshots in `keys` (distinct ticker and process date pairs) with `rows`."""
        keys = keys.select(*schemas.SNAPSHOT_KEYS)
        key_match = " AND ".join(
            f'k."{key}" = {self}."{key}" AND LENGTH(k."{key}") = LENGTH({self}."{key}")'
            for key in keys.columns
        )
        with self._staged(keys, keys.schema) as staging:
            if self.database.is_derby:
                # Without an index, Derby scans all keys once per target row.
                index_sql = f'CREATE INDEX {staging}_keys ON {staging} ("ticker", "process_date")'
                self.database.transact(Statement(index_sql))
            sql = f"DELETE FROM {self} WHERE EXISTS (SELECT 1 FROM {staging} k WHERE {key_match})"
            self._swap_in(rows, [Statement(sql)])

    def replace_snapshot(self, process_date: date, rows: DataFrame) -> None:
        snapshot = rows.withColumn("process_date", F.lit(process_date.isoformat()))
        self._swap_in(snapshot, [self._snapshot_deletion(process_date)])

    def delete_snapshot(self, process_date: date) -> None:
        self.database.transact(self._snapshot_deletion(process_date))

    def _snapshot_deletion(self, process_date: date) -> Statement:
        sql = f"DELETE FROM {self.name} WHERE {_SNAPSHOT_PREDICATE.format('?')}"
        return Statement(sql, (process_date.isoformat(),))

    def _swap_in(self, rows: DataFrame, delete_statements: Sequence[Statement]) -> None:
        """Stage `rows`, then delete and insert in one transaction."""
        columns = ", ".join(f'"{name}"' for name in self.schema.names)
        with self._staged(rows, self.schema) as staging:
            insert_sql = (
                f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging}"
            )
            self.database.transact(*delete_statements, Statement(insert_sql))

    @contextmanager
    def _staged(self, rows: DataFrame, schema: StructType) -> Iterator[DatabaseTable]:
        prefix = f"{self._namespace}." if self._namespace else ""
        name = f"{prefix}staging_{uuid4().hex}"
        staging = DatabaseTable(self.database, name, schema, widths=self.widths)
        try:
            staging.create_from(rows)
            yield staging
        finally:
            if staging.exists():
                self.database.transact(Statement(f"DROP TABLE {staging}"))

    def _create(self) -> None:
        columns = ", ".join(
            f'"{field.name}" {self._sql_type(field)}' for field in self.schema
        )
        self.database.transact(
            Statement(f"CREATE TABLE {self.name} ({columns}) {self.options}")
        )

    def _sql_type(self, field: StructField) -> str:
        if field.name in self.widths:
            return self.database.varchar(self.widths[field.name])
        return _SQL_TYPES[field.dataType]

    def _writable_pieces(self, rows: DataFrame) -> list[tuple[DataFrame, int]]:
        """Split `rows` into batches that the database accepts, each paired with its row count.

        Spark binds a null string as a CLOB, which Derby rejects for a VARCHAR column. For Derby,
        rows are therefore grouped by which text columns are null and written without those columns.
        """
        text_columns = list(self.widths) if self.database.is_derby else []
        batches = []
        for *null_flags, count in (
            rows.groupBy(*map(F.isnull, text_columns)).count().collect()
        ):
            batch = rows
            for name, is_null in zip(text_columns, null_flags):
                batch = batch.filter(F.isnull(name) == is_null)
                batch = batch.drop(name) if is_null else batch
            batches.append((batch, count))
        return batches
