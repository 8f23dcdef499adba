"""Checkpointing and caching of intermediate results, tolerant of executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from barledger.folders import Folder, OwnedFolder
from barledger.session import FILE_SPLIT_SETTINGS, temporarily

_CACHED_PLAN_PARTITIONING_KEY = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)
# By default, shuffle files remain until the JVM garbage-collects the plan that wrote them.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="barledger-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    return _create_folder(spark, label).path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to shared storage and read them back.

    This truncates the lineage, isolates the result from later changes to its source, and gives
    Spark size statistics for deciding whether to broadcast it.
    """
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession, label))


@contextmanager
def latest_only(label: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of `materialize` that keeps disk usage bounded across loop iterations.

    Each checkpoint is deleted once the next is written. The last is deleted when the block exits.
    """
    folders: list[OwnedFolder] = []

    def checkpoint(rows: DataFrame) -> DataFrame:
        folders.append(_create_folder(rows.sparkSession, label))
        materialized = _write_and_read(rows, folders[-1].path)
        while len(folders) > 1:
            folders.pop(0).remove()
        return materialized

    try:
        yield checkpoint
    finally:
        for folder in folders:
            folder.remove()


@contextmanager
def cached(rows: DataFrame, keep_partitioning: bool = False) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the context. Lost cache blocks are recomputed.

    By default, small partitions are coalesced, so a later join has to shuffle the rows again. With
    `keep_partitioning`, a join on the keys of the last shuffle reuses the existing partitioning.
    """
    if rows.is_cached:
        yield rows
        return
    with temporarily(
        rows.sparkSession, {_CACHED_PLAN_PARTITIONING_KEY: not keep_partitioning}
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _create_folder(spark: SparkSession, label: str) -> OwnedFolder:
    folder = OwnedFolder(Folder(spark, get_checkpoint_root(spark)), label)
    folder.remove_on_exit()
    return folder


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    with temporarily(rows.sparkSession, FILE_SPLIT_SETTINGS):
        rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
