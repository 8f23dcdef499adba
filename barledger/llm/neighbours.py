"""Approximate nearest neighbours by inner product, using beam search on an NN-descent graph.

NN-descent (Dong, Charikar and Li, 2011) assumes that a neighbour's neighbour is a likely neighbour.
Each iteration joins every node's forward and reverse neighbours to their vectors, scores them
pairwise, and keeps each node's top candidates. A query then traverses the graph greedily, expanding
the highest-scoring unexpanded nodes in its beam until few remain.

Both stages process bounded blocks of nodes or queries, and vectors are partitioned into shards of
bounded size, so no task holds the whole index. A block of nodes fetches each vector it needs once.
A query visits thousands of nodes, so it is routed to their shards instead and only its top scores
are returned. Identical vectors are deduplicated into one node, and the reverse neighbours of a hub
node are resampled in each iteration.

An iteration or a search shuffles many times the size of the index, so it runs in batches. Each
batch's shuffle files and the state it supersedes are cleaned up before the next batch starts.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barledger.llm.neighbour_blocks import (
    merge_proposals,
    advance_beams,
    build_member_requests,
    pack_members,
    propose_neighbours,
    route_searches,
    score_requested_nodes,
    shard_of,
)
from barledger.llm.rows import column
from barledger.scratch import SHUFFLE_CLEANUP_SETTINGS, latest_only, materialize
from barledger.session import temporarily

DEFAULT_BEAM_WIDTH = 192

# Block size: number of nodes when building, or total beam width across queries when searching.
_BLOCK_NODES = 4096
_BLOCK_BEAM_PLACES = 128 * DEFAULT_BEAM_WIDTH
_SHARD_NODES = 16_384
# Shuffle budget per batch: a multiple of the index size or a vector count, whichever is larger.
_WAVE_COPIES, _WAVE_VECTORS = 8, 1 << 20
# Number of random node partitionings that initialise the graph, and their approximate group size.
_FIRST_SPLITS, _FIRST_GROUP = 2, 256
# Number of initial neighbours kept per node as long-range links between clusters.
_LONG_RANGE_LINKS = 8
_ENTRY_NODES = 64
_PROPOSAL_SCHEMA = "node long, neighbours array<long>, scores array<double>"
_MEMBER_REQUEST_SCHEMA = "block int, shard int, wanted array<long>"
_REPLY_SCHEMA = "query_id long, nodes array<long>, scores array<double>"


@dataclass(frozen=True)
class NeighbourGraph:
    """A graph index of three tables keyed by `node`, the smallest id among identical vectors.

    `nodes` holds each node's `vector`, `links` its adjacency list (`linked`), and `members` the
    `id` of each input row that maps to it.
    """

    nodes: DataFrame
    links: DataFrame
    members: DataFrame


def build_graph(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    degree: int = 32,
    settled: float = 0.35,
    seed: int = 0,
) -> NeighbourGraph:
    """Index all valid rows, iterating until the fraction of new links drops below `settled`.

    Rows are skipped if the id is null, or if the vector is null, all zeros or has a null or
    non-finite component. Shorter vectors are treated as zero-padded. Duplicate ids keep the
    lexicographically smallest vector.
    """
    if degree < 1 or not 0 < settled <= 1:
        raise ValueError("degree must be positive, and settled a share above 0")
    with temporarily(vectors.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        with latest_only("vectors") as checkpoint:
            valid_df = checkpoint(filter_valid_vectors(vectors, id_col, vector_col))
            nodes = materialize(
                valid_df.groupBy("vector").agg(F.min("id").alias("node")), "nodes"
            )
            members = materialize(
                valid_df.join(nodes, "vector").select("node", "id"), "members"
            )
        return NeighbourGraph(
            nodes, _run_nn_descent(nodes, degree, settled, seed), members
        )


def search_graph(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    beam: int = DEFAULT_BEAM_WIDTH,
    exclude_self: bool = False,
) -> DataFrame:
    """Return each query's approximate top `k` as `query_id`, `rank` (1-based), `vec_id`, `score`.

    The score is the double-precision inner product of the input vectors, and ties go to the
    smaller id. Invalid queries (see `build_graph`) produce no rows. A wider `beam` improves recall
    but takes longer. `exclude_self` excludes the indexed row with the same id as the query.
    """
    if not 0 < k < beam:
        raise ValueError("k must be positive and less than the beam")
    with temporarily(queries.sparkSession, SHUFFLE_CLEANUP_SETTINGS), latest_only(
        "entries"
    ) as checkpoint:
        initial_state = checkpoint(
            _init_search_state(graph, filter_valid_vectors(queries, id_col, vector_col))
        )
        num_queries = initial_state.count()
        num_nodes = graph.nodes.count()
        num_shards = _shard_count(graph.nodes, num_nodes)
        # The links of one beam entry are about the size of a vector and are shuffled twice.
        batches = _split_into_batches(
            initial_state, "query_id", num_queries * (2 * beam + num_shards), num_nodes
        )
        blocks = _block_count(
            initial_state, num_queries * beam // len(batches), _BLOCK_BEAM_PLACES
        )
        # Take k + 1 nodes, and k + 1 rows per node, so k remain after excluding the query itself.
        results = [
            _run_beam_search(graph, batch, beam, k + 1, blocks, num_shards)
            for batch in batches
        ]
    return rank_rows(
        graph, reduce(lambda acc, df: acc.union(df), results), k, exclude_self
    )


def rank_rows(
    graph: NeighbourGraph, scored_nodes: DataFrame, k: int, exclude_self: bool
) -> DataFrame:
    """Join scored nodes to their member rows and return the top `k` rows per `query_id`."""
    top_nodes = _top_k_per_key(
        scored_nodes, "query_id", [F.desc("score"), "node"], k + 1
    ).drop("rank")
    candidates = top_nodes.join(
        _top_k_per_key(graph.members, "node", ["id"], k + 1).drop("rank"), "node"
    )
    if exclude_self:
        candidates = candidates.filter(F.col("id") != F.col("query_id"))
    ranked = _top_k_per_key(candidates, "query_id", [F.desc("score"), "id"], k)
    return ranked.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return the `id` and `vector` of valid rows, deduplicated by id (see `build_graph`)."""
    df = df.select(
        column(id_col).cast("long").alias("id"), column(vector_col).alias("vector")
    )
    is_finite = F.forall(
        "vector", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return df.filter(is_valid).groupBy("id").agg(F.min("vector").alias("vector"))


def _top_k_per_key(
    df: DataFrame, key: str, order_by: list[str | Column], k: int
) -> DataFrame:
    """Return the top `k` rows per key with their `rank`. Each task prunes before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def _empty_array_columns(**element_types: str) -> list[Column]:
    return [
        F.array().cast(f"array<{dtype}>").alias(name)
        for name, dtype in element_types.items()
    ]


def _block_count(df: DataFrame, total_size: int, block_size: int) -> int:
    """Return a block count with an average size of at most `block_size` and two or more per core."""
    return max(
        math.ceil(total_size / block_size),
        2 * df.sparkSession.sparkContext.defaultParallelism,
    )


def _shard_count(nodes: DataFrame, num_nodes: int) -> int:
    return max(
        math.ceil(num_nodes / _SHARD_NODES),
        nodes.sparkSession.sparkContext.defaultParallelism,
    )


def _with_block_id(df: DataFrame, key: str, blocks: int) -> DataFrame:
    return df.withColumn("block", F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int"))


def _with_shard_id(nodes: DataFrame, num_shards: int) -> DataFrame:
    return nodes.withColumn("shard", shard_of(F.col("node"), num_shards).cast("int"))


def _split_into_batches(
    df: DataFrame, key: str, shuffle_size: int, num_nodes: int
) -> list[DataFrame]:
    """Split `df` into batches within the shuffle budget. `shuffle_size` is the total in vectors."""
    num_batches = max(
        1, math.ceil(shuffle_size / max(_WAVE_COPIES * num_nodes, _WAVE_VECTORS))
    )
    batch_id = F.pmod(F.xxhash64(key, F.lit("wave")), F.lit(num_batches))
    return [df.filter(batch_id == i) for i in range(num_batches)]


def _cogroup(
    left: DataFrame,
    right: DataFrame,
    key: str,
    num_partitions: int,
    combine: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup on `key` and apply `combine`, with one partition per block or shard.

    The key is used directly as the partition id, because rehashing so few keys would cause skew.
    """
    right = right.withColumnRenamed(key, f"for_{key}").repartitionById(
        num_partitions, f"for_{key}"
    )
    groups = left.repartitionById(num_partitions, key).groupBy(key)
    return groups.cogroup(right.groupBy(f"for_{key}")).applyInArrow(combine, schema)


def _run_nn_descent(
    nodes: DataFrame, degree: int, settled: float, seed: int
) -> DataFrame:
    """Run NN-descent to convergence and return the adjacency list (`linked`) of each `node`."""
    num_nodes = nodes.count()
    blocks = _block_count(nodes, num_nodes, _BLOCK_NODES)
    num_shards = _shard_count(nodes, num_nodes)
    graph = nodes.select(
        "node",
        *_empty_array_columns(neighbours="long", scores="double", is_new="boolean"),
    )
    with latest_only("graph") as checkpoint_graph, latest_only(
        "neighbourhoods"
    ) as checkpoint_neighbourhoods:
        graph = checkpoint_graph(
            _nn_descent_step(
                nodes,
                graph,
                _initial_neighbourhoods(nodes, num_nodes, seed),
                degree,
                blocks,
                num_shards,
            )
        )
        long_range_neighbours = F.slice("neighbours", 1, _LONG_RANGE_LINKS).alias("far")
        long_range_links = materialize(
            graph.select("node", long_range_neighbours), "long-links"
        )
        while _new_link_fraction(graph) >= settled:
            seed += 1
            neighbourhoods = checkpoint_neighbourhoods(
                _neighbourhoods(graph, degree, seed)
            )
            graph = graph.withColumn(
                "is_new", F.array_repeat(F.lit(False), F.size("is_new"))
            )
            batches = _split_into_batches(
                neighbourhoods, "pivot", num_nodes * min(blocks, 2 * degree), num_nodes
            )
            blocks_per_batch = _block_count(
                nodes, num_nodes // len(batches), _BLOCK_NODES
            )
            for batch in batches:
                graph = checkpoint_graph(
                    _nn_descent_step(
                        nodes, graph, batch, degree, blocks_per_batch, num_shards
                    )
                )

        neighbourhoods = _neighbourhoods(graph, degree, seed).withColumnRenamed(
            "pivot", "node"
        )
        links = neighbourhoods.join(long_range_links.hint("merge"), "node").select(
            "node", F.array_union("wanted", "far").alias("linked")
        )
        return materialize(links, "links")


def _initial_neighbourhoods(nodes: DataFrame, num_nodes: int, seed: int) -> DataFrame:
    num_groups = max(1, math.ceil(num_nodes / _FIRST_GROUP))
    pivots = [
        F.pmod(F.xxhash64("node", F.lit(seed), F.lit(split)), F.lit(num_groups))
        + split * num_groups
        for split in range(_FIRST_SPLITS)
    ]
    assignments = nodes.select("node", F.explode(F.array(*pivots)).alias("pivot"))
    return assignments.groupBy("pivot").agg(
        F.collect_list("node").alias("wanted"), F.count("*").cast("int").alias("n_new")
    )


def _neighbourhoods(graph: DataFrame, degree: int, seed: int) -> DataFrame:
    """Collect the forward and sampled reverse neighbours of each `pivot` into `wanted`.

    The first `n_new` entries are the newly linked neighbours.
    """
    edges = graph.select(
        "node",
        F.inline(F.arrays_zip(F.col("neighbours").alias("pivot"), F.col("is_new"))),
    )
    sampled_edges = _top_k_per_key(
        edges, "pivot", [F.xxhash64("node", "pivot", F.lit(seed))], degree
    )
    reverse_neighbours = sampled_edges.groupBy("pivot").agg(
        F.collect_list("node").alias("sources"),
        F.collect_list(F.when(F.col("is_new"), F.col("node"))).alias("new_sources"),
    )
    new_neighbours = F.array_union(
        F.filter("neighbours", lambda _, i: F.col("is_new")[i]),
        F.coalesce("new_sources", F.array()),
    )
    all_neighbours = F.array_distinct(
        F.concat("new", "neighbours", F.coalesce("sources", F.array()))
    )
    return (
        graph.select(F.col("node").alias("pivot"), "neighbours", "is_new")
        .join(reverse_neighbours, "pivot", "left")
        .withColumn("new", new_neighbours)
        .select("pivot", all_neighbours.alias("wanted"), F.size("new").alias("n_new"))
    )


def _nn_descent_step(
    nodes: DataFrame,
    graph: DataFrame,
    neighbourhoods: DataFrame,
    degree: int,
    blocks: int,
    num_shards: int,
) -> DataFrame:
    """Score member pairs within each neighbourhood and keep each node's top `degree` neighbours."""
    neighbourhood_blocks = _with_block_id(neighbourhoods, "pivot", blocks)
    requests = neighbourhood_blocks.repartitionById(blocks, "block").groupBy("block")
    requests = requests.applyInArrow(
        lambda block: build_member_requests(block, num_shards), _MEMBER_REQUEST_SCHEMA
    )
    threshold = F.coalesce(F.get("scores", degree - 1), F.lit(-math.inf)).alias(
        "to_beat"
    )
    members = _with_shard_id(
        nodes.join(graph.select("node", threshold).hint("merge"), "node"), num_shards
    )
    payloads = _cogroup(
        requests, members, "shard", num_shards, pack_members, "block int, parcel binary"
    )
    proposals = _cogroup(
        neighbourhood_blocks,
        payloads,
        "block",
        blocks,
        lambda block, block_payloads: propose_neighbours(block, block_payloads, degree),
        _PROPOSAL_SCHEMA,
    )
    return _cogroup(
        _with_block_id(graph, "node", num_shards),
        _with_block_id(proposals, "node", num_shards),
        "block",
        num_shards,
        lambda current, proposed: merge_proposals(current, proposed, degree),
        graph.schema.toNullable(),
    )


def _new_link_fraction(graph: DataFrame) -> float:
    flags = graph.select(F.explode("is_new").alias("is_new"))
    return flags.agg(F.avg(F.col("is_new").cast("int"))).first()[0] or 0.0


def _init_search_state(graph: NeighbourGraph, queries: DataFrame) -> DataFrame:
    """Start each query at fixed random entry nodes, plus its own node if its vector is indexed."""
    entry_nodes = (
        graph.nodes.select("node").orderBy(F.xxhash64("node")).take(_ENTRY_NODES)
    )
    initial_frontier = F.array(
        F.col("node"), *(F.lit(entry.node) for entry in entry_nodes)
    )
    return queries.join(graph.nodes, "vector", "left").select(
        F.col("id").alias("query_id"),
        "vector",
        *_empty_array_columns(beam="long", scores="double", expanded="long"),
        F.array_compact(initial_frontier).cast("array<long>").alias("frontier"),
    )


def _run_beam_search(
    graph: NeighbourGraph,
    state: DataFrame,
    beam: int,
    num_results: int,
    blocks: int,
    num_shards: int,
) -> DataFrame:
    """Run searches to completion and return each query's top `num_results` nodes with scores."""
    is_active = F.size("frontier") > 0
    with latest_only("beams") as checkpoint:
        while not state.filter(is_active).isEmpty():
            next_state = _expand_frontiers(
                graph, state.filter(is_active), beam, num_results, blocks, num_shards
            )
            state = checkpoint(next_state.unionByName(state.filter(~is_active)))
        scored_nodes = F.arrays_zip(
            F.col("beam").alias("node"), F.col("scores").alias("score")
        )
        return materialize(
            state.select("query_id", F.inline(F.slice(scored_nodes, 1, num_results))),
            "found",
        )


def _expand_frontiers(
    graph: NeighbourGraph,
    state: DataFrame,
    beam: int,
    num_results: int,
    blocks: int,
    num_shards: int,
) -> DataFrame:
    """Run one search step: score the nodes linked to each frontier and select the next frontier."""
    searches = _with_block_id(state, "query_id", blocks)
    frontiers = searches.select("block", F.explode("frontier").alias("node")).distinct()
    threshold = F.coalesce(F.get("scores", beam - 1), F.lit(-math.inf)).alias("to_beat")
    vector_type = state.schema["vector"].dataType.simpleString()
    requests = _cogroup(
        searches.select("block", "query_id", "vector", threshold, "frontier"),
        frontiers.join(graph.links.hint("merge"), "node"),
        "block",
        blocks,
        lambda block, links: route_searches(block, links, num_shards),
        f"query_id long, vector {vector_type}, to_beat double, shard int, wanted array<long>",
    )
    nodes = _with_shard_id(graph.nodes, num_shards)
    replies = _cogroup(
        requests,
        nodes,
        "shard",
        num_shards,
        lambda shard_requests, shard: score_requested_nodes(
            shard_requests, shard, beam
        ),
        _REPLY_SCHEMA,
    )
    return _cogroup(
        searches,
        _with_block_id(replies, "query_id", blocks),
        "block",
        blocks,
        lambda block, block_replies: advance_beams(
            block, block_replies, beam, num_results
        ),
        state.schema,
    )
