import math
import time
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from barledger.llm import neighbours
from barledger.llm.neighbours import NeighbourGraph, build_graph, search_graph
from barledger.llm.queries import nearest_embeddings
from barledger.llm.recall import search_to_recall
from barledger.scratch import get_checkpoint_root
from tests.llm.corpus import read_sample_table

VECTORS_SCHEMA = "vec_id long, embedding array<float>, node int, score int"


def make_vectors_df(spark, rows):
    return spark.createDataFrame([(*row, 0, 0) for row in rows], VECTORS_SCHEMA)


def recall(result_df, vectors, query_ids, k=20):
    """Validate ranks and scores, and return recall@k. IDs are row indices into `vectors`."""
    results_by_query, hits = defaultdict(list), 0
    for row in sorted(result_df.collect()):
        results_by_query[row.query_id].append(row)
    assert sorted(results_by_query) == list(query_ids)
    for query_id, rows in results_by_query.items():
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert [row.score for row in rows] == pytest.approx(
            scores[[r.vec_id for r in rows]], 1e-12
        )
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        exact_top_k = np.argsort(-scores.round(9), kind="stable")[:k]
        hits += len({row.vec_id for row in rows} & set(exact_top_k))
    return hits / (k * len(results_by_query))


def test_recall_with_clusters_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(12, 24))[np.arange(3000) % 12]
        + rng.normal(size=(3000, 24)) / 2
    )
    vectors = (
        (vectors * rng.lognormal(0, 0.4, (3000, 1))).astype(np.float32).astype(float)
    )
    vectors[::3] = vectors[0]
    df = make_vectors_df(spark, enumerate(vectors.tolist()))
    result_df = search_graph(
        build_graph(df), df.filter("vec_id % 20 = 0"), 20, exclude_self=True
    )
    assert recall(result_df, vectors, range(0, 3000, 20)) >= 0.95


def test_handles_edge_case_rows_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (3, [1.0, 5.0]),
        (4, [2.0]),
        (5, [-(2.0**100)]),
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    queries_df = make_vectors_df(
        spark, [valid_rows[1], (10, None), (99, [0.0, 1.0, 7.0])]
    )
    result_df = search_graph(
        build_graph(make_vectors_df(spark, rows)), queries_df, 20, exclude_self=True
    )
    assert sorted(result_df.collect()) == [
        *[(2, 1, 4, 2.0), (2, 2, 1, 1.0), (2, 3, 3, 1.0), (2, 4, 5, -(2.0**100))],
        *[
            (99, 1, 3, 5.0),
            (99, 2, 1, 0.0),
            (99, 3, 2, 0.0),
            (99, 4, 4, 0.0),
            (99, 5, 5, 0.0),
        ],
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "alone"])
def test_empty_or_single_row_input_returns_no_neighbours(spark, rows):
    df = make_vectors_df(spark, rows)
    result = search_to_recall(build_graph(df), df, 20, exclude_self=True)
    assert (result.neighbours.count(), result.recall) == (0, 1.0)


def test_widens_beam_until_min_recall_is_reached(spark):
    vectors = (
        np.random.default_rng(1)
        .normal(size=(2000, 32))
        .astype(np.float32)
        .astype(float)
    )
    df = make_vectors_df(spark, enumerate(vectors.tolist()))
    graph = build_graph(df, degree=8, settled=1)
    queries_df = df.filter("vec_id % 20 = 0")
    result = search_to_recall(
        graph, queries_df, 20, beam=24, exclude_self=True, min_recall=0.88
    )
    assert result.beam > 24 and result.recall >= 0.88
    assert result.recall == pytest.approx(
        recall(result.neighbours, vectors, range(0, 2000, 20))
    )


def test_ties_count_as_hits_and_low_recall_is_logged(spark, caplog):
    rows = [(1, [1.0, 1.0]), (2, [1.0, 2.0]), (3, [1.0, 3.0]), (4, [5.0])]
    nodes_df = spark.createDataFrame(rows, "node long, vector array<float>")
    members_df = nodes_df.selectExpr("node", "node AS id")
    links_df = nodes_df.selectExpr("node", "array(node) AS linked")
    queries_df = make_vectors_df(spark, [(9, [1.0]), (10, None)])
    result = search_to_recall(
        NeighbourGraph(nodes_df, links_df, members_df), queries_df, 2, min_recall=1
    )
    assert (sorted(result.neighbours.collect()), result.recall) == (
        [(9, 1, 4, 5), (9, 2, 1, 1)],
        1,
    )
    assert "WARNING" not in caplog.text
    no_links_result = search_to_recall(
        NeighbourGraph(nodes_df, links_df.limit(0), members_df), queries_df, 2
    )
    assert no_links_result.recall == 0 and "recall is 0.000 on 1 probes" in caplog.text


def test_nearest_embeddings_query_has_high_recall(spark, sample_dir):
    rows = sorted(
        read_sample_table(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        recall(nearest_embeddings(spark, sample_dir), vectors, range(0, len(rows), 20))
        >= 0.99
    )


def random_vectors(spark, ids):
    vectors = np.random.default_rng(2).normal(size=(len(ids), 8))
    return make_vectors_df(spark, zip(ids, vectors.tolist()))


def test_cleans_up_superseded_checkpoints_and_shuffle_files(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir) for local_dir in disk_manager.localDirsString()]

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    df = random_vectors(spark, range(300))
    checkpoint_root = Path(get_checkpoint_root(spark))
    shuffle_files_before = list_shuffle_files()
    markers_before = set(checkpoint_root.rglob("_SUCCESS"))
    result_df = search_graph(build_graph(df, degree=8, settled=1), df, 5, beam=16)
    new_markers = set(checkpoint_root.rglob("_SUCCESS")) - markers_before
    remaining_labels = sorted(
        marker.parent.name.rpartition("-")[0] for marker in new_markers
    )
    assert remaining_labels == ["found", "links", "long-links", "members", "nodes"]
    # Spark deletes shuffle files asynchronously.
    deadline = time.monotonic() + 10
    while list_shuffle_files() - shuffle_files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - shuffle_files_before
    assert result_df.count() == 300 * 5


def test_batching_and_sharding_do_not_change_graph_or_results(spark, monkeypatch):
    df = random_vectors(
        spark, [-(2**63), 2**63 - 1, *range(-150 << 32, 150 << 32, 1 << 32)]
    )

    def build_and_search():
        graph = build_graph(df, degree=8, settled=1)
        adjacency = {row.node: set(row.linked) for row in graph.links.collect()}
        queries_df = df.filter(f"vec_id BETWEEN 0 AND {79 << 32}")
        return adjacency, sorted(search_graph(graph, queries_df, 5, beam=16).collect())

    monkeypatch.setattr(neighbours, "_FIRST_GROUP", 16)
    baseline = build_and_search()
    monkeypatch.setattr(neighbours, "_WAVE_VECTORS", 1)
    monkeypatch.setattr(neighbours, "_SHARD_NODES", 28)
    assert build_and_search() == baseline
