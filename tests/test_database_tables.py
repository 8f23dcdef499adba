"""Tests for database tables, using an embedded database private to the test process."""

from dataclasses import replace
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from barledger import schemas
from barledger.errors import SchemaMismatchError
from barledger.sinks import Database, DatabaseTable, layouts
from barledger.sources.files import read_table
from barledger.sources.jdbc import Statement, read_jdbc
from tests.support import make_df, rows_of, stored


@pytest.fixture
def database(spark):
    return Database.embedded(spark)


@pytest.mark.parametrize(
    ("source", "column"), [("price_snapshots", "date"), ("repos", "id")]
)
def test_jdbc_read_is_independent_of_reader_count(
    spark, awkward_dir, database, source, column
):
    source_df = read_table(spark, awkward_dir, source)
    widths = dict.fromkeys(source_df.columns, 10_000)
    DatabaseTable(database, "copied", source_df.schema, widths=widths).create_from(
        source_df
    )
    for readers in (1, 2, 7):
        actual = read_jdbc(
            replace(database, readers=readers), "copied", source_df.schema, column
        )
        assert rows_of(actual) == rows_of(source_df)
        assert actual.select(F.spark_partition_id()).distinct().count() >= min(
            readers, 3
        )


def test_empty_table_supports_parallel_read_and_schema_validation(database):
    table = DatabaseTable(database, "a_b", schemas.PRICES, split_on="date")
    DatabaseTable(database, "axb", schemas.PRICES).ensure()
    assert not table.exists()
    table.ensure()
    assert table.scan().isEmpty()
    with pytest.raises(SchemaMismatchError, match="process_date"):
        read_jdbc(database, "a_b", schemas.PRICE_SNAPSHOTS)


def test_failed_insert_rolls_back_delete_and_drops_staging_table(spark, database):
    table = DatabaseTable(database, "snapshots", schemas.PRICE_SNAPSHOTS)
    table.create_from(make_df(spark, [stored("2023-07-28")], table.schema))
    database.transact(Statement('ALTER TABLE snapshots ADD CHECK ("close" < 50)'))
    with pytest.raises(Py4JJavaError, match="check constraint"):
        invalid_df = make_df(spark, [stored(None, close="99")], table.schema)
        table.replace_snapshot(date(2023, 7, 28), invalid_df)
    assert rows_of(table.scan(), "close") == [(11,)]
    tables = read_jdbc(
        database, "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    )
    assert rows_of(tables) == [("SNAPSHOTS",)]


def test_repeated_task_commit_does_not_duplicate_rows(spark, database, monkeypatch):
    original_insert = Database.insert
    insert_counts = [2, 1]

    def insert_twice_on_first_call(self, name, df):
        for _ in range(insert_counts.pop(0)):
            original_insert(self, name, df)

    monkeypatch.setattr(Database, "insert", insert_twice_on_first_call)
    table = DatabaseTable(database, "snapshots", schemas.PRICE_SNAPSHOTS)
    table.ensure()
    table.append(make_df(spark, [stored("2023-07-28")] * 2, table.schema))
    assert table.scan().count() == 2 and not insert_counts


def test_table_names_are_validated_and_passwords_are_not_exposed(spark, database):
    # The hosts and passwords are dummy values.
    for url in (
        "jdbc:postgresql://db.example/x?password=p4ss",
        "jdbc:mysql://me:p4ss@db.example",
    ):
        with pytest.raises(ValueError) as exc_info:
            Database(spark, url)
        assert "p4ss" not in str(exc_info.value)
    assert "p4ss" not in repr(
        Database(spark, "jdbc:postgresql://db.example:5439/x", "me", "p4ss")
    )
    for name in ("prices; DROP TABLE repos", "a.b.c", "", "prices\n"):
        with pytest.raises(ValueError):
            DatabaseTable(database, name, schemas.PRICES)


def test_dist_and_sort_keys_are_declared_only_where_supported(spark, database):
    warehouse = Database(spark, "jdbc:postgresql://made-up.redshift.example/market")
    options = DatabaseTable.of(warehouse, "snapshots", layouts.SNAPSHOTS).options
    assert options == 'DISTKEY("process_date") SORTKEY("process_date")'
    assert warehouse.varchar(10) == "VARCHAR(40)"
    assert DatabaseTable.of(database, "snapshots", layouts.SNAPSHOTS).options == ""
