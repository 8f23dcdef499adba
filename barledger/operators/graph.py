"""Path resolution and connected components on edge tables, in a logarithmic number of iterations."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barledger.operators.partitioning import join_summary
from barledger.scratch import materialize


def follow_links(edges: DataFrame) -> DataFrame:
    """Resolve each node to its terminal node by pointer jumping over (`node`, `target`) edges.

    Each node must have at most one outgoing edge. Returns `node`, the final `target` and `hops`,
    excluding nodes that lead into a cycle. Each iteration quadruples the distance covered and
    resolves at least one path, as long as any resolvable path remains.
    """
    paths = edges.withColumns({"hops": F.lit(1).cast("long"), "ended": F.lit(False)})
    prev_unresolved_count = None
    while True:
        paths = materialize(_extend_paths(_extend_paths(paths)), "walks")
        unresolved_count = paths.filter(~F.col("ended")).count()
        if unresolved_count in (0, prev_unresolved_count):
            return paths.filter("ended").drop("ended")
        prev_unresolved_count = unresolved_count


def connected_components(df: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge table to `root`, the minimum node in its component.

    Roots themselves get no row. This alternates the large-star and small-star steps of Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014). Both need only each node's minimum
    neighbour, so adjacency lists are never collected. Between steps, components are computed
    locally within each Arrow batch to reduce the number of iterations.
    """
    edges = df.select(
        F.greatest(*df.columns).alias("node"), F.least(*df.columns).alias("root")
    )
    edges = edges.filter(F.col("node") != F.col("root")).distinct()
    while True:
        edges = materialize(edges.mapInArrow(solve_batches, edges.schema), "links")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _extend_paths(paths: DataFrame) -> DataFrame:
    """Extend each path with the path starting at its target, or mark it ended if there is none."""
    next_paths = paths.select(
        F.col("node").alias("target"),
        F.struct("target", "hops", "ended").alias("onward"),
    )
    return paths.join(next_paths, "target", "left").select(
        "node",
        F.coalesce("onward.target", "target").alias("target"),
        (F.col("hops") + F.coalesce("onward.hops", F.lit(0))).alias("hops"),
        F.coalesce("onward.ended", F.lit(True)).alias("ended"),
    )


def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each non-root node to the minimum node of its connected component within each batch."""
    for batch in batches:
        endpoints = pa.concat_arrays(batch.columns)
        node_ids = pc.unique(endpoints).sort()
        edges = pc.index_in(endpoints, node_ids).to_numpy().reshape(2, -1)
        root = np.arange(len(node_ids))
        while np.ptp(root[edges], axis=0).any():
            np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
            while (root[root] != root).any():
                root = root[root]
        nodes = np.flatnonzero(root != np.arange(len(node_ids)))
        yield pa.record_batch(
            {"node": node_ids.take(nodes), "root": node_ids.take(root[nodes])}
        )


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    return min_neighbours.withColumnRenamed("node", join_key)


def _large_star(edges: DataFrame) -> DataFrame:
    joined_df = join_summary(edges, _min_neighbours(edges, "root"), "root", "left")
    return joined_df.select(
        "node", F.coalesce("least", "root").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    joined_df = join_summary(edges, _min_neighbours(edges, "node"), "node")
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(
        source_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    nodes = edges.select(F.posexplode(F.array("root", "node")).alias("points", "end"))
    degrees = nodes.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("links") > 1)).isEmpty()
