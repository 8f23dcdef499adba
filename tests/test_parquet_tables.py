import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barledger import schemas
from barledger.errors import LoadError
from barledger.folders import Folder
from barledger.plans import upkeep
from barledger.scratch import create_scratch_folder, get_checkpoint_root
from barledger.session import temporarily
from barledger.sinks import ParquetTable, layouts
from barledger.sinks.catalog import find_table
from barledger.sinks.merge import append_idempotent
from barledger.sources.files import read_table
from tests.support import make_df, rows_of, stored


@pytest.fixture
def table(spark):
    rows = [
        stored("2023-07-27"),
        stored("2023-07-27"),
        stored("2023-07-28"),
        stored(None),
    ]
    return ParquetTable.copy_of(
        make_df(spark, rows, schemas.PRICE_SNAPSHOTS), layouts.SNAPSHOTS
    )


def data_files(table, partition="*"):
    return sorted(Path(table.path).glob(f"part={partition}/*.parquet"))


def assert_files_sorted(table, *columns):
    assert data_files(table)
    for path in data_files(table):
        keys = pq.read_table(path, columns=list(columns))
        sort_order = [(name, "ascending") for name in columns]
        assert keys == keys.sort_by(sort_order, null_placement="at_start")


def test_snapshot_writes_leave_other_partitions_untouched(spark, table):
    files_before = data_files(table, "2023-07-27")
    table.replace_snapshot(
        date(2023, 7, 28), make_df(spark, [stored(None)], table.schema)
    )
    table.delete_snapshot(date(2023, 7, 28))
    assert data_files(table, "2023-07-27") == files_before
    assert (
        spark.read.parquet(table.path).filter("process_date = '2023-07-28'").isEmpty()
    )
    assert len(table.scan_snapshot(date(2023, 7, 27)).inputFiles()) == len(files_before)


def test_replace_clears_partitions_missing_from_input(spark, table):
    df = make_df(spark, [stored("2023-07-28"), stored("2023-07-29")], table.schema)
    table.replace(df)
    assert rows_of(table.scan()) == rows_of(df)


def test_failed_write_preserves_existing_rows(table):
    rows_before = rows_of(table.scan())
    failing_df = table.scan().withColumn(
        "ticker", F.raise_error("made to fail").cast("string")
    )
    with pytest.raises(Exception, match="made to fail"):
        table.replace(failing_df)
    with pytest.raises(Exception, match="made to fail"):
        table.rewrite(table.partitions(), failing_df)
    table.ensure()
    assert rows_of(table.scan()) == rows_before


def test_interrupted_partition_swap_loses_no_rows(table, monkeypatch):
    expected = rows_of(table.scan().distinct())

    def fail_after_deleting_old_files(_partitions):
        shutil.rmtree(Path(table.path) / "part=2023-07-27")
        raise ConnectionError("made to fail")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(table, "_clear", fail_after_deleting_old_files)
        upkeep.compact_snapshots(table)
    assert rows_of(upkeep.compact_snapshots(table)) == expected

    upkeep.delete_snapshot(table, "2023-07-27")
    table.ensure()
    assert table.scan_snapshot(date(2023, 7, 27)).isEmpty()


@pytest.mark.parametrize("write", ["append_whole", "rewrite"])
def test_next_job_completes_interrupted_file_move(spark, table, monkeypatch, write):
    new_df = make_df(spark, map(stored, ["2023-07-27", "2023-07-28"]), table.schema)
    expected = rows_of(table.scan().union(new_df))
    original_move = Folder.move_into

    def fail_on_second_partition(source, target, name):
        if target.path.endswith("28"):
            raise ConnectionError("made to fail")
        original_move(source, target, name)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "move_into", fail_on_second_partition)
        if write == "rewrite":
            table.rewrite(table.partitions(), table.scan().union(new_df))
        else:
            table.append_whole(new_df)
    table.ensure()
    assert rows_of(table.scan()) == expected


def test_append_does_not_commit_orphan_files_from_killed_append(spark, table):
    count_before = table.scan().count()
    orphan_dir = Path(
        table.path, "_temporary/0/task_202307280600_0001_m_000000/part=2023-07-27"
    )
    orphan_dir.mkdir(parents=True)
    shutil.copy(data_files(table, "2023-07-27")[0], orphan_dir / "part-killed.parquet")
    table.append(make_df(spark, [stored("2023-07-27")], table.schema))
    assert table.scan().count() == count_before + 1


def test_retry_completes_partial_append_and_preserves_duplicates(
    spark, table, tmp_path
):
    days = ["2023-07-27", "2023-07-28"]
    files_before = data_files(table)
    df = make_df(spark, map(stored, days * 3), table.schema)
    expected = rows_of(table.scan().union(df))
    append_idempotent(table, df, days, Folder(spark, str(tmp_path)))
    min(set(data_files(table)) - set(files_before)).unlink()
    for _ in range(2):
        append_idempotent(table, df, days, Folder(spark, str(tmp_path)))
        assert rows_of(table.scan()) == expected


def test_compacted_files_are_sorted_by_ticker_and_date(spark, awkward_dir):
    df = read_table(spark, awkward_dir, "price_snapshots")
    table = ParquetTable.copy_of(df, layouts.SNAPSHOTS)
    upkeep.compact_snapshots(table)
    assert_files_sorted(table, "ticker", "date")
    assert not list(Path(table.path).glob("_staging/*"))


@pytest.mark.parametrize(
    ("source", "layout", "column"),
    [
        ("price_snapshots", layouts.PRICES, "date"),
        ("repos", layouts.REPOS, "project_name"),
    ],
)
def test_files_are_ordered_by_sort_key(spark, awkward_dir, source, layout, column):
    table = ParquetTable.copy_of(read_table(spark, awkward_dir, source), layout)
    assert_files_sorted(table, column)


def assert_file_ranges_disjoint(table):
    tables = [
        pq.read_table(path, columns=list(table.layout.sort_by))
        for path in data_files(table)
    ]
    keys_by_file = sorted(filter(None, map(rows_of, tables)))
    assert all(prev[-1] < curr[0] for prev, curr in zip(keys_by_file, keys_by_file[1:]))
    assert len(keys_by_file) > len({file_keys[0][0] for file_keys in keys_by_file}) > 1


def test_hot_key_spans_multiple_files_in_sorted_table(spark):
    rows = [
        {"project_name": "docs" if n % 2 else f"n{n}", "id": n} for n in range(2000)
    ]
    with temporarily(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        table = ParquetTable.copy_of(make_df(spark, rows, schemas.REPOS), layouts.REPOS)
    assert_file_ranges_disjoint(table)


def test_rejects_table_name_registered_at_another_location(spark, tmp_path):
    ParquetTable(spark, str(tmp_path / "old one"), layouts.PRICES, "taken").ensure()
    with pytest.raises(LoadError, match="old"):
        ParquetTable(spark, str(tmp_path / "new"), layouts.PRICES, "taken").ensure()


def test_named_table_can_be_queried_through_catalog(spark, tmp_path):
    named_table = ParquetTable(
        spark, str(tmp_path / "it's"), layouts.SNAPSHOTS, "default.Listed"
    )
    assert not named_table.exists()
    named_table.ensure()
    assert rows_of(find_table(spark, "listed")) == [("default", "listed")]
    for expected_count, day in enumerate(["2023-07-27", "2023-07-28"], start=1):
        named_table.append(make_df(spark, [stored(day)], named_table.schema))
        assert spark.table("listed").count() == expected_count


def test_rejects_table_location_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(LoadError):
        ParquetTable(spark, str(tmp_path), layouts.PRICES).ensure()


def test_scratch_uses_checkpoint_dir_and_requires_it_on_clusters(spark):
    assert create_scratch_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))
