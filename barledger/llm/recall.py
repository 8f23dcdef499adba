"""Graph search with a target recall, measured against brute-force ground truth.

With a fixed beam width, recall drops as the index grows, by an amount that depends on the vectors.
A bounded sample of the queries (the probes) is therefore also scored against every node, in one
scan that does not shuffle vectors. These exact results are used only for evaluation and never
contribute rows to the output.
"""

import logging
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barledger.llm.neighbour_blocks import score_brute_force
from barledger.llm.neighbours import (
    DEFAULT_BEAM_WIDTH,
    NeighbourGraph,
    rank_rows,
    search_graph,
    filter_valid_vectors,
)
from barledger.scratch import materialize

log = logging.getLogger(__name__)

# Maps each probe's query id to {true neighbour id: score}.
ExactNeighbours = dict[int, dict[int, float]]


@dataclass(frozen=True)
class MeasuredSearch:
    """The results of `search_graph`, the beam width used, and the recall measured on the probes."""

    neighbours: DataFrame
    beam: int
    recall: float


def search_to_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    beam: int = DEFAULT_BEAM_WIDTH,
    exclude_self: bool = False,
    min_recall: float = 0.92,
    probes: int = 256,
) -> MeasuredSearch:
    """Run all queries, retrying with double the beam width until recall reaches `min_recall`.

    Recall is measured on at most `probes` queries, sampled by a hash of their ids. A row that ties
    with the last true neighbour counts as a hit, and recall is 1 if there are no true neighbours.
    If even a beam wide enough for every node misses the target, its result is returned with a
    warning: the graph then needs a higher degree. Invalid and duplicate rows are handled as in
    `search_graph`.
    """
    if probes < 1 or not 0 <= min_recall <= 1:
        raise ValueError("probes must be positive, and min_recall a share")

    def run_search(beam_width: int) -> DataFrame:
        results = search_graph(
            graph, queries, k, id_col, vector_col, beam_width, exclude_self
        )
        return materialize(results, "neighbours")

    results = run_search(beam)
    sample = (
        filter_valid_vectors(queries, id_col, vector_col)
        .orderBy(F.xxhash64("id"))
        .limit(probes)
    )
    ground_truth = _find_exact_neighbours(graph, sample.toArrow(), k, exclude_self)
    while (
        recall := _compute_recall(results, ground_truth)
    ) < min_recall and beam < graph.nodes.count():
        beam *= 2
        results = run_search(beam)
    level = logging.INFO if recall >= min_recall else logging.WARNING
    log.log(
        level,
        "recall is %.3f on %d probes with a beam of %d",
        recall,
        len(ground_truth),
        beam,
    )
    return MeasuredSearch(results, beam, recall)


def _find_exact_neighbours(
    graph: NeighbourGraph, probes: pa.Table, k: int, exclude_self: bool
) -> ExactNeighbours:
    if not probes.num_rows:
        return {}

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            score_brute_force(probes, nodes, k + 1)
            for nodes in batches
            if nodes.num_rows
        )

    scored_nodes = graph.nodes.mapInArrow(
        score_partition, "query_id long, node long, score double"
    )
    ground_truth = defaultdict(dict)
    for row in rank_rows(graph, scored_nodes, k, exclude_self).collect():
        ground_truth[row.query_id][row.vec_id] = row.score
    return ground_truth


def _compute_recall(results: DataFrame, ground_truth: ExactNeighbours) -> float:
    if not ground_truth:
        return 1.0
    hits = sum(
        row.vec_id in ground_truth[row.query_id]
        or row.score >= min(ground_truth[row.query_id].values())
        for row in results.filter(F.col("query_id").isin(list(ground_truth))).collect()
    )
    return hits / sum(map(len, ground_truth.values()))
