"""Pairwise comparison within groups, using block matrix products of bounded size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barledger.operators.partitioning import join_summary, repartition_for_parallelism


@dataclass(frozen=True)
class Tile:
    """A pair of blocks from the same group, or a block paired with itself.

    `members` is sorted by the ID column; `left` and `right` are the row indices of the two blocks.
    """

    members: pa.Table
    left: np.ndarray
    right: np.ndarray

    def pairs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices selected by a left-by-right `mask`, once per pair of members."""
        return np.nonzero(np.triu(mask, 1) if self.left is self.right else mask)

    def names(
        self, id_col: str, row_idx: np.ndarray, col_idx: np.ndarray
    ) -> list[pa.ChunkedArray]:
        """Return the smaller and the larger ID of each pair."""
        pair_indices = self.left[row_idx], self.right[col_idx]
        return [
            self.members[id_col].take(op(*pair_indices))
            for op in (np.minimum, np.maximum)
        ]


def compare_in_tiles(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    compare: Callable[[Tile], pa.Table],
    schema: str,
    block_size: int = 512,
) -> DataFrame:
    """Apply `compare` to tiles that cover each pair of rows in a group exactly once.

    Each group is hash-partitioned on the unique column `id_col` into blocks of about `block_size`
    rows, so a large group is split into many tasks of bounded size. Pairs exist only as matrix
    entries within a task; only those returned by `compare` become rows. `df` is read twice.
    """
    keys = list(group_cols)
    tile_keys = [*group_cols, "_left", "_right"]
    group_sizes = df.groupBy(*keys).count().filter(F.col("count") > 1)
    block_counts = group_sizes.select(
        *keys, F.ceil(F.col("count") / block_size).alias("_blocks")
    )
    tiled = (
        join_summary(df, block_counts, keys)
        .withColumn("_block", F.pmod(F.xxhash64(id_col), F.col("_blocks")))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("_left", F.least("_block", "_other"))
        .withColumn("_right", F.greatest("_block", "_other"))
    )

    def compare_tile(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        sorted_table = table.sort_by(id_col)
        block = sorted_table["_block"].to_numpy()
        left_block = key[-2]
        right_block = key[-1]
        left = np.flatnonzero(block == left_block.as_py())
        right = (
            left
            if left_block == right_block
            else np.flatnonzero(block == right_block.as_py())
        )
        return compare(Tile(sorted_table, left, right))

    return (
        repartition_for_parallelism(tiled, tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(compare_tile, schema)
    )
