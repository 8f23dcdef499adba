import random

import numpy as np
import pytest
import xxhash

from barledger.llm import simhash
from barledger.llm.queries import near_copies
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    generate_text,
    read_sample_table,
    to_sorted_tuples,
)

ARTICLE = generate_text(1, 3000)
ROWS = [
    *[
        (5, ARTICLE),
        (3, ARTICLE + " more"),
        (4, ARTICLE.replace(" ", "\t").replace("a", "A")),
    ],
    *[
        (6, generate_text(2)),
        (7, "one"),
        (8, "two words"),
        (9, "É é\u00a0e x"),
        (10, "a b c d"),
    ],
    *[(11, None), (12, ""), (13, " \n"), (14, generate_text(3, 70_000))],
    *[(15, generate_text(4)), (15, generate_text(4)), (None, "two  WORDS")],
]


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_component_labels(n_nodes, edges):
    labels, (left, right) = np.arange(n_nodes), edges
    while (labels[left] != labels[right]).any():
        np.minimum.at(labels, left, labels[right])
        np.minimum.at(labels, right, labels[left])
    return labels.tolist()


def pairs_within_distance(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    return np.nonzero(np.bitwise_count(values[:, None] ^ values) <= max_distance)


def reference_clusters(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    labels = reference_component_labels(
        len(rows), pairs_within_distance(fingerprints, 3)
    )
    return [
        (row[0], fp, rows[label][0])
        for row, fp, label in zip(rows, fingerprints, labels)
    ]


def test_groups_match_brute_force_on_edge_case_rows(spark):
    result_rows = simhash.simhash_groups(documents(spark, ROWS)).collect()
    unsigned_rows = [
        (doc_id, fp % 2**64, component) for doc_id, fp, component in result_rows
    ]
    assert sorted(unsigned_rows, key=repr) == sorted(reference_clusters(ROWS), key=repr)


def test_dedup_keeps_one_unchanged_row_per_group(spark):
    deduped_rows = simhash.drop_near_duplicates(documents(spark, ROWS)).collect()
    assert sorted(row.doc_id for row in deduped_rows) == [3, 6, 7, 8, 9, 10, 11, 14, 15]
    assert all(
        row[:2] in ROWS and row[3:] == CONFLICTING_COLUMNS for row in deduped_rows
    )


@pytest.mark.parametrize("distance, segments", [(3, 2), (5, 3)])
def test_preserves_connected_components_with_skewed_buckets(
    spark, monkeypatch, distance, segments
):
    monkeypatch.setattr(simhash, "_TILE_SIDE", 32)
    rng = random.Random(0)
    fingerprints = [rng.getrandbits(32) << 32 for _ in range(200)] + [2**64 - 1]
    for _ in range(600):
        flipped_bits = rng.sample(range(64), rng.randint(1, distance + 2))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = sorted(set(fingerprints))
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in signed_fingerprints], "fingerprint long"
    )

    edges = simhash.link_fingerprints(fingerprints_df, distance, segments).collect()
    actual = np.array(
        [[signed_fingerprints.index(fp) for fp in edge] for edge in edges]
    ).T
    expected = pairs_within_distance(fingerprints, distance)
    assert reference_component_labels(
        len(fingerprints), actual
    ) == reference_component_labels(len(fingerprints), expected)


def test_empty_input_returns_no_groups(spark):
    assert simhash.simhash_groups(documents(spark, [])).count() == 0


def test_near_copies_query_matches_brute_force(spark, sample_dir):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_sample_table(sample_dir, "documents")
    ]
    expected = [
        (doc_id, f"{fp:016x}", component)
        for doc_id, fp, component in reference_clusters(rows)
    ]
    assert to_sorted_tuples(near_copies(spark, sample_dir)) == sorted(
        expected, key=repr
    )


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture each materialized DataFrame's physical plan by label, as planned from size estimates."""
    plans = {}
    original_materialize = simhash.materialize

    def materialize_spy(df, label):
        plans[label] = get_spark_plan(df)
        return original_materialize(df, label)

    monkeypatch.setattr(simhash, "materialize", materialize_spy)
    return plans


def get_spark_plan(df):
    return df._jdf.queryExecution().sparkPlan().toString()


def test_probes_are_not_broadcast_despite_small_source_file(spark, stored_plans):
    fingerprints_df = simhash.materialize(
        spark.range(100).toDF("fingerprint"), "fingerprints"
    )
    edges_df = simhash.link_fingerprints(fingerprints_df, 3, 2)
    assert "Broadcast" not in stored_plans["probes"] + get_spark_plan(edges_df)


def test_group_assignment_avoids_broadcast_joins(spark, stored_plans):
    groups_df = simhash.simhash_groups(documents(spark, ROWS[:4]))
    assert "Broadcast" not in "".join(stored_plans.values()) + get_spark_plan(groups_df)
