"""Keyed changelog tables that streams update by appending changes instead of rewriting data.

Each batch of changes is written to its own partition, and all partitions are merged on read into
the current rows. Every eight batches are compacted into one partition at the next level, and so on
recursively. A row is therefore written once per level, and a read scans at most eight partitions
per level. A compacted partition is later reused; until then its rows exist twice. The reducer
tolerates these duplicates, as well as a batch that is replayed after a restart.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barledger.folders import Folder
from barledger.schemas import LONG, TEXT, build_schema
from barledger.sinks.layouts import PARTITION_COLUMN, Reducer, Layout
from barledger.sinks.parquet import ParquetTable

_FAN_IN = 8


def changelog_layout(
    schema: StructType, keys: Sequence[str], fold: Reducer | None = None
) -> Layout:
    """Build a changelog layout. The default `fold` keeps each key's rows from its latest batch."""

    def keep_latest_batch(changelog: DataFrame) -> DataFrame:
        rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc("batch")))
        return (
            changelog.withColumn("age", rank)
            .filter(F.col("age") == 1)
            .drop("age")
            .distinct()
        )

    return Layout(
        build_schema(schema, batch=LONG, slot=TEXT),
        partition_by="slot",
        distribute_by=(PARTITION_COLUMN,),
        sort_by=tuple(keys),
        fold=fold or keep_latest_batch,
    )


def append_changes(target: ParquetTable, changes: DataFrame) -> None:
    """Append one batch. The batch counter is incremented only after the batch is fully written."""
    target.ensure()
    counter = Folder(target.spark, target.path) / "_batches"
    if not counter.names():
        counter.mark("0")
    batch_id = int(counter.names()[0])
    level, index = 0, batch_id
    rows = changes.withColumn("batch", F.lit(batch_id))
    while True:
        target.replace_partitions(
            rows.withColumn("slot", F.lit(f"{level}_{index % _FAN_IN}"))
        )
        if (index + 1) % _FAN_IN:
            break
        rows = _reduce_changelog(target, [f"{level}_{slot}" for slot in range(_FAN_IN)])
        level, index = level + 1, index // _FAN_IN
    counter.change_mark(str(batch_id), str(batch_id + 1))


def read_current_rows(target: ParquetTable) -> DataFrame:
    columns = [name for name in target.schema.names if name not in ("batch", "slot")]
    return _reduce_changelog(target, None).select(*columns)


def _reduce_changelog(target: ParquetTable, slots: Sequence[str] | None) -> DataFrame:
    return target.layout.fold(target.scan(slots).drop("slot"))
