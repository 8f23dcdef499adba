"""Upserts and idempotent appends for Parquet tables. Only changed partitions are written."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barledger.folders import Folder, OwnedFolder
from barledger.scratch import cached, materialize
from barledger.sinks.parquet import ParquetTable

MatchResolver = Callable[[Column, Column], Column]


def upsert(
    target: ParquetTable,
    changes: DataFrame,
    keys: Sequence[str],
    on_match: MatchResolver,
) -> DataFrame:
    """Upsert one change per key into a table with an `action` column and return the merged table.

    A new key is 'inserted' and a key without a change is 'kept'. For matched keys,
    `on_match(stored, incoming)` receives both sides' values as structs and returns the action; the
    incoming values are applied if it is 'updated'. Changes that were just deduplicated by `keys`
    are not shuffled again.
    """
    value_columns = [
        name for name in target.schema.names if name not in (*keys, "action")
    ]
    old, new = F.col("stored"), F.col("incoming")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .otherwise(on_match(old, new))
    )
    is_changed = F.col("action").isin("inserted", "updated")

    def apply_changes(stored: DataFrame) -> DataFrame:
        joined = stored.select(*keys, F.struct(*value_columns).alias("stored")).join(
            changes.select(*keys, F.struct(*value_columns).alias("incoming")),
            list(keys),
            "full",
        )
        with_action = joined.withColumn("action", action)
        merged_values = F.when(is_changed, new).otherwise(old)
        return with_action.withColumn("winner", merged_values).select(
            *keys, "winner.*", "action"
        )

    target.ensure()
    with cached(changes, keep_partitioning=True):
        candidate_partitions = target.partitions_of(changes)
        with cached(apply_changes(target.scan(candidate_partitions))) as merged:
            changed_partitions = target.partitions_of(merged.filter(is_changed))
            unchanged_rows = _scan_with_actions(
                target,
                set(candidate_partitions) - set(changed_partitions),
                merged,
                keys,
            )
            if changed_partitions:
                target.rewrite(
                    changed_partitions,
                    merged.filter(target.partition_of_row().isin(changed_partitions)),
                )
    unaffected_rows = target.scan(set(target.partitions()) - set(candidate_partitions))
    kept_rows = unaffected_rows.withColumn("action", F.lit("kept"))
    return (
        target.scan(changed_partitions)
        .unionByName(unchanged_rows)
        .unionByName(kept_rows)
    )


def _scan_with_actions(
    target: ParquetTable, partitions: set[str], merged: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Read partitions that were compared but not rewritten, taking their actions from `merged`."""
    stored = target.scan(partitions)
    if not partitions:
        return stored
    actions = merged.filter(
        target.partition_of_row().isin(partitions) & (F.col("action") != "kept")
    )
    actions = materialize(actions.select(*keys, "action"), "actions")
    return (
        stored.drop("action")
        .join(actions, list(keys), "left")
        .fillna({"action": "kept"})
    )


def append_missing(target: ParquetTable, rows: DataFrame, keys: Sequence[str]) -> None:
    """Append rows whose key is not yet in their partition, without rewriting existing files.

    The call is idempotent, even after a partial failure. Existing keys are only read within the
    min/max range of the first key column in `rows`, which skips most files if keys increase over
    time.
    """
    target.ensure()
    if not target.partitions():
        target.append(rows)
        return
    with cached(rows):
        partitions, min_key, max_key = rows.agg(
            F.collect_set(target.partition_of_row()), F.min(keys[0]), F.max(keys[0])
        ).first()
        existing = target.scan(partitions).filter(
            F.col(keys[0]).between(min_key, max_key)
        )
        target.append(
            rows.join(existing.select(*keys).distinct(), list(keys), "left_anti")
        )


def append_idempotent(
    target: ParquetTable,
    rows: DataFrame,
    partitions: Collection[str],
    checkpoint_dir: Folder,
) -> None:
    """Append keyless rows so that a retry with the same `checkpoint_dir` adds only missing rows.

    A manifest in `checkpoint_dir` lists the files in `partitions` before the first attempt. Rows
    in any other file were written by an interrupted attempt and are not appended again.
    """
    stored = target.scan_with_files(partitions)
    manifest = checkpoint_dir / "files"
    if manifest.exists():
        original_files = target.spark.read.schema("file_name string").parquet(
            manifest.path
        )
        appended = stored.join(original_files, "file_name", "left_anti").drop(
            "file_name"
        )
        rows = rows.select(*target.schema.names).exceptAll(appended)
    else:
        staging = OwnedFolder(checkpoint_dir, "draft")
        stored.select("file_name").distinct().write.mode("append").parquet(staging.path)
        checkpoint_dir.change_mark(staging.path.rpartition("/")[2], "files")
    target.append(rows)
