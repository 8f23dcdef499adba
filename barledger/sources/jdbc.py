"""JDBC connections and parallel reads for relational databases."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from barledger.names import split_table_name
from barledger.operators.columns import require_schema

log = logging.getLogger(__name__)

_URL_CREDENTIALS_PATTERN = r"(?i)(password|pwd)\s*=|//[^/?;@]*:[^/?;@]*@"


class Statement(NamedTuple):
    """A parameterized SQL statement and the strings to bind to its `?` placeholders."""

    text: str
    values: tuple[str, ...] = ()


@dataclass(frozen=True)
class Database:
    """JDBC connection settings, including read and write parallelism.

    `text_width` is the default length, in code points, of text columns with no declared length.
    """

    spark: SparkSession = field(repr=False)
    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    jdbc_class: str | None = None
    readers: int = 8
    writers: int = 8
    batch_size: int = 10_000
    text_width: int = 500

    def __post_init__(self) -> None:
        if re.search(_URL_CREDENTIALS_PATTERN, self.url):
            raise ValueError(
                "pass the password on its own: URLs show up in plans and logs"
            )
        zone = self.spark._jvm.java.util.TimeZone.getDefault()
        if zone.getRawOffset() or zone.useDaylightTime():
            log.warning(
                "JDBC shifts timestamps by the JVM's zone, %s; run it in UTC",
                zone.getID(),
            )

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an in-memory Derby database for testing with a local session.

        No server is started. The database is visible only to this process, so remote executors
        cannot use it, and it is discarded when the process exits.
        """
        log.warning("using an embedded database that only this process can see")
        null_stream = "java.io.OutputStream.nullOutputStream"
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.method", null_stream
        )
        return cls(
            spark,
            f"jdbc:derby:memory:trial{uuid4().hex};create=true",
            readers=4,
            writers=1,
        )

    @property
    def is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    @property
    def is_redshift(self) -> bool:
        """Detect Redshift from the URL scheme, or from the hostname in a PostgreSQL URL."""
        return bool(
            re.match(r"jdbc:redshift:|[^/]*//[^/]*\.redshift(-serverless)?\.", self.url)
        )

    def varchar(self, code_points: int) -> str:
        """Return a VARCHAR type sized for `code_points`.

        Derby measures length in UTF-16 code units, and Redshift in bytes.
        """
        if self.is_derby:
            return f"VARCHAR({min(2 * code_points, 32_672)})"
        return f"VARCHAR({min(4 * code_points, 65_535) if self.is_redshift else code_points})"

    @property
    def properties(self) -> dict[str, str]:
        options = {
            "user": self.user,
            "password": self.password,
            "driver": self.jdbc_class,
        }
        return {key: value for key, value in options.items() if value is not None}

    def insert(self, table: str, df: DataFrame) -> None:
        """Insert in batches, with one transaction per task."""
        writer = df.write.options(batchsize=self.batch_size, numPartitions=self.writers)
        writer.jdbc(self.url, table, "append", self.properties)

    def transact(self, *statements: Statement) -> None:
        """Execute the statements in a single transaction, rolling back on failure."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for sql, values in statements:
                    with closing(connection.prepareStatement(sql)) as prepared:
                        for index, value in enumerate(values, start=1):
                            prepared.setString(index, value)
                        prepared.execute()
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def column_types(self, schema: str | None, table: str) -> dict[str, str]:
        """Map column names to SQL types in catalog order; empty if the table is not found."""
        columns = {}
        with self._connection() as connection:
            metadata = connection.getMetaData()
            escape = metadata.getSearchStringEscape()
            names = [schema or connection.getSchema(), table]
            if metadata.storesUpperCaseIdentifiers():
                names = [name.upper() for name in names]
            elif metadata.storesLowerCaseIdentifiers():
                names = [name.lower() for name in names]
            patterns = [name.replace("_", f"{escape}_") for name in names]
            with closing(metadata.getColumns(None, *patterns, None)) as result:
                while result.next():
                    if [
                        result.getString("TABLE_SCHEM"),
                        result.getString("TABLE_NAME"),
                    ] == names:
                        columns[result.getString("COLUMN_NAME")] = _format_sql_type(
                            result
                        )
        return columns

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        jvm = self.spark._jvm
        if self.jdbc_class:
            registry = (
                jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry
            )
            registry.register(self.jdbc_class)
        properties = jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection


def read_jdbc(
    database: Database,
    table_or_query: str,
    schema: StructType | None = None,
    split_on: str | None = None,
) -> DataFrame:
    """Read a table or a SELECT statement, validating its columns against `schema` if given.

    If `split_on` names a timestamp or integer column, the read is range-partitioned on it across
    parallel connections. Every row falls in exactly one partition, even if the column is null.
    Timestamps keep their wall-clock time.
    """
    if re.match(r"(?i)\s*(select|with)\s", table_or_query):
        relation = f"({table_or_query}) AS source_rows"
    else:
        split_table_name(table_or_query)
        relation = table_or_query
    properties = {**database.properties, "preferTimestampNTZ": "true"}
    properties["fetchsize"] = str(database.batch_size)
    df = database.spark.read.jdbc(database.url, relation, properties=properties)
    if schema is not None:
        require_schema(df.schema, schema, table_or_query)
    if split_on is None or database.readers == 1:
        return df
    is_integer = isinstance(df.schema[split_on].dataType, IntegralType)
    column = f'"{split_on}"'
    bounds = (_integer_partition_bounds if is_integer else _date_partition_bounds)(
        database, relation, column
    )
    return database.spark.read.jdbc(
        database.url,
        relation,
        predicates=_partition_predicates(column, bounds),
        properties=properties,
    )


def _format_sql_type(column: JavaObject) -> str:
    name = column.getString("TYPE_NAME").upper()
    size = column.getInt("COLUMN_SIZE")
    if name in ("DECIMAL", "NUMERIC"):
        return f"{name}({size},{column.getInt('DECIMAL_DIGITS')})"
    return f"{name}({size})" if "CHAR" in name else name


def _date_partition_bounds(database: Database, relation: str, column: str) -> list[str]:
    """Compute midnight boundaries for balanced partitions, fetching only daily row counts."""
    day = f"CAST({column} AS DATE)"
    query = (
        f'SELECT {day} AS "day", COUNT(*) AS "weight" FROM {relation} GROUP BY {day}'
    )
    fractions = [i / database.readers for i in range(1, database.readers)]
    quantiles = F.percentile(F.unix_date("day"), fractions, F.col("weight"))
    days = F.transform(
        quantiles, lambda x: F.date_from_unix_date(x.cast("int")).cast("string")
    )
    bounds = read_jdbc(database, query).agg(F.array_distinct(days)).first()[0]
    return [f"CAST('{bound} 00:00:00' AS TIMESTAMP)" for bound in bounds or []]


def _integer_partition_bounds(
    database: Database, relation: str, column: str
) -> list[str]:
    query = f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {relation}"
    min_value, max_value = read_jdbc(database, query).first()
    if min_value is None:
        return []
    span = max_value - min_value + 1
    readers = database.readers
    return list(
        map(str, sorted({min_value + span * i // readers for i in range(1, readers)}))
    )


def _partition_predicates(column: str, bounds: list[str]) -> list[str]:
    if not bounds:
        return ["1 = 1"]
    ranges = [
        f"{column} >= {lower} AND {column} < {upper}"
        for lower, upper in pairwise(bounds)
    ]
    return [
        f"{column} IS NULL",
        f"{column} < {bounds[0]}",
        *ranges,
        f"{column} >= {bounds[-1]}",
    ]
