"""Partitioned Parquet tables that support idempotent loads.

Each table supports one writer at a time. Existing rows are replaced only through Spark's overwrite
modes, and only within the table's own `part=` directories.
"""

from __future__ import annotations

import logging
import secrets
import zlib
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barledger.errors import LoadError
from barledger.folders import Folder, OwnedFolder
from barledger.names import split_table_name
from barledger.operators.columns import conform_types
from barledger.operators.partitioning import cluster_for_write
from barledger.schemas import SNAPSHOT_KEYS, TEXT, build_schema
from barledger.scratch import create_scratch_folder
from barledger.session import FILE_SPLIT_SETTINGS, temporarily
from barledger.sinks.catalog import find_table, register_table
from barledger.sinks.layouts import PARTITION_COLUMN, Layout

log = logging.getLogger(__name__)

# Readers skip names that start with an underscore.
_STAGING_DIR = "_staging"
_LAYOUT_MARKER = "_LAYOUT_"
# Commit states of a staged write: target partitions need clearing, files need moving, committed.
_PENDING = "_PENDING"
_MOVING = "_MOVING"
_INSTALLED = "_INSTALLED"
_OUTDATED = "_OUTDATED"


class ParquetTable:
    """A Parquet table at `path`, registered in the session catalog if `name` is given."""

    def __init__(
        self, spark: SparkSession, path: str, layout: Layout, name: str | None = None
    ) -> None:
        if name is not None:
            split_table_name(name)
        self.spark = spark
        self.layout = layout
        self.schema = layout.schema
        self.name = name
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    @classmethod
    def scratch(
        cls, spark: SparkSession, layout: Layout, name: str | None = None
    ) -> ParquetTable:
        """Create an empty temporary table that lasts until the application ends."""
        return cls(spark, create_scratch_folder(spark, "table"), layout, name)

    @classmethod
    def copy_of(cls, df: DataFrame, layout: Layout) -> ParquetTable:
        """Copy `df` to a scratch table so a job can run without modifying the original."""
        table = cls.scratch(df.sparkSession, layout)
        table.append(df)
        return table

    def __str__(self) -> str:
        return self.name or self.path

    def exists(self) -> bool:
        """Return whether the directory exists and the table, if named, is in the catalog."""
        is_registered = (
            self.name is None or not find_table(self.spark, self.name).isEmpty()
        )
        return is_registered and self._folder.exists()

    def ensure(self) -> None:
        """Create the table if it does not exist, and complete any interrupted commit."""
        names = self._folder.names()
        allowed_prefixes = (f"{PARTITION_COLUMN}=", "_", ".")
        if not all(name.startswith(allowed_prefixes) for name in names):
            raise LoadError(
                f"{self.path} holds other files; append their rows to a new table"
            )
        layout_marker = (
            f"{_LAYOUT_MARKER}{zlib.crc32(self.layout.partition_by.encode()):08x}"
        )
        if layout_marker not in names:
            if any(name.startswith(_LAYOUT_MARKER) for name in names):
                raise LoadError(
                    f"{self.path} is not partitioned by {self.layout.partition_by}"
                )
            self._folder.mark(layout_marker)
        staging_root = self._folder / _STAGING_DIR
        for staged in (staging_root / name for name in staging_root.names()):
            if {_PENDING, _MOVING} & set(staged.names()):
                self._install(staged)
                log.warning(
                    "finished an interrupted write; %s is no longer needed", staged.path
                )
        self._update_catalog()

    def partition_of_row(self) -> Column:
        return F.coalesce(F.expr(self.layout.partition_by).cast(TEXT), F.lit("other"))

    def partitions(self) -> list[str]:
        """List the partitions that have a directory."""
        return _list_partitions(self._folder)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values of `df`, bounded by date range or bucket count."""
        return sorted(
            row[0] for row in df.select(self.partition_of_row()).distinct().collect()
        )

    def scan(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table. If `partitions` is given, the rest are pruned before file listing."""
        selected = [
            name
            for name in self.partitions()
            if partitions is None or name in partitions
        ]
        if not selected:
            return self.spark.range(0).select().to(self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(
            *map(self._partition_path, selected)
        )

    def scan_with_files(self, partitions: Collection[str]) -> DataFrame:
        """Read `partitions`, adding each row's source `file_name`."""
        has_files = set(partitions) & set(self.partitions())
        file_name = F.col("_metadata.file_name") if has_files else F.lit("")
        return self.scan(partitions).withColumn("file_name", file_name)

    def stored_schema(self) -> StructType:
        """Return the merged schema of the stored files."""
        paths = [self._partition_path(name) for name in self.partitions()]
        return (
            self.spark.read.parquet(*paths, mergeSchema=True).schema
            if paths
            else self.schema
        )

    def append(self, df: DataFrame) -> None:
        self._write(df, self.path, "append")
        self._update_catalog()

    def append_whole(self, df: DataFrame) -> None:
        """Append via staging so that, after a crash, `ensure` leaves all of the rows or none."""
        staged = self._stage(df, _MOVING)
        self._install(staged)
        staged.remove()

    def replace(self, df: DataFrame, distributed: bool = False) -> None:
        """Overwrite the table, keeping the old rows until the new ones are fully written.

        Set `distributed` to skip the shuffle when `df` already has the layout's distribution.
        """
        old = {
            name: Folder(self.spark, self._partition_path(name))
            for name in self.partitions()
        }
        for folder in old.values():
            folder.mark(_OUTDATED)
        self._overwrite(df, distributed)
        self._clear(
            [name for name, folder in old.items() if (folder / _OUTDATED).exists()]
        )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, which must not be derived from them."""
        self._overwrite(df)

    def rewrite(self, partitions: Collection[str], df: DataFrame) -> None:
        """Overwrite `partitions` with a DataFrame derived from them.

        Spark swaps a partition in two steps, and a crash between them would lose rows that cannot
        be reloaded. The new files are therefore staged first and then moved into place, so
        `ensure` can complete an interrupted commit.
        """
        existing = set(partitions) & set(self.partitions())
        if not existing:
            self.replace_partitions(df)
            return
        staged = self._stage(df, _PENDING)
        self._install(staged)
        self._clear(existing - set(_list_partitions(staged)))
        staged.remove()

    def scan_snapshot(self, process_date: date) -> DataFrame:
        return self.scan([process_date.isoformat()])

    def scan_snapshots(self, process_dates: Collection[str]) -> DataFrame:
        return self.scan(process_dates)

    def replace_snapshots(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Replace the rows for the distinct (ticker, process date) pairs in `keys_df` with `df`."""
        affected_partitions = self.partitions_of(keys_df)
        unchanged_df = self.scan(affected_partitions).join(
            keys_df, SNAPSHOT_KEYS, "left_anti"
        )
        self.rewrite(affected_partitions, unchanged_df.unionByName(df))

    def replace_snapshot(self, process_date: date, df: DataFrame) -> None:
        """Overwrite the entire snapshot for `process_date` with `df`, which must not be empty."""
        self.replace_partitions(
            df.withColumn("process_date", F.lit(process_date.isoformat()))
        )

    def delete_snapshot(self, process_date: date) -> None:
        self._clear({process_date.isoformat()} & set(self.partitions()))

    def _partition_path(self, partition: str) -> str:
        return f"{self.path}/{PARTITION_COLUMN}={partition}"

    def _write(
        self, df: DataFrame, path: str, mode: str, distributed: bool = False
    ) -> None:
        output_df = conform_types(df, self.schema).withColumn(
            PARTITION_COLUMN, self.partition_of_row()
        )
        if self.layout.ordered and not distributed:
            output_df = output_df.repartitionByRange(*self.layout.sort_by)
        distribute_by = () if distributed else self.layout.distribute_by
        clustered_df = cluster_for_write(
            output_df, distribute_by, [PARTITION_COLUMN, *self.layout.sort_by]
        )
        options = {
            "partitionOverwriteMode": "dynamic",
            # Randomize the attempt ID: Hadoop commits all files under it, even from a killed job.
            "mapreduce.job.application.attempt.id": secrets.randbits(31),
        }
        with temporarily(df.sparkSession, FILE_SPLIT_SETTINGS):
            clustered_df.write.partitionBy(PARTITION_COLUMN).options(**options).mode(
                mode
            ).parquet(path)

    def _overwrite(self, df: DataFrame, distributed: bool = False) -> None:
        self._write(df, self.path, "overwrite", distributed)
        self._update_catalog()

    def _stage(self, df: DataFrame, state_marker: str) -> OwnedFolder:
        staged = OwnedFolder(self._folder / _STAGING_DIR, "write")
        try:
            self._write(df, staged.path, "append")
        except Exception:
            staged.remove()
            raise
        staged.mark(state_marker)
        return staged

    def _install(self, staged: Folder) -> None:
        """Commit staged files without rewriting them.

        Each step is safe to retry until its marker changes.
        """
        if (staged / _PENDING).exists():
            self._clear(set(_list_partitions(staged)) & set(self.partitions()))
            staged.change_mark(_PENDING, _MOVING)
        for partition in _list_partitions(staged):
            source, target = (
                root / f"{PARTITION_COLUMN}={partition}"
                for root in (staged, self._folder)
            )
            for name in source.names():
                source.move_into(target, name)
        staged.change_mark(_MOVING, _INSTALLED)
        self._update_catalog()

    def _clear(self, partitions: Collection[str]) -> None:
        empty_df = self.scan([])

        def truncate_partition(partition: str) -> None:
            empty_df.write.mode("overwrite").parquet(self._partition_path(partition))

        with ThreadPoolExecutor() as pool:
            list(pool.map(truncate_partition, partitions))
        if partitions:
            self._update_catalog()

    def _update_catalog(self) -> None:
        if self.name is not None:
            catalog_schema = build_schema(self.schema, **{PARTITION_COLUMN: TEXT})
            register_table(
                self.spark, self.name, self.path, catalog_schema, PARTITION_COLUMN
            )


def _list_partitions(folder: Folder) -> list[str]:
    prefix = f"{PARTITION_COLUMN}="
    return [
        name.removeprefix(prefix) for name in folder.names() if name.startswith(prefix)
    ]
