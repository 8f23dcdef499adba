from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from barledger.llm import mixing
from barledger.llm.queries import source_mix, build_default_mix
from tests.llm.corpus import CONFLICTING_COLUMNS, documents, read_sample_table
from tests.support import get_executed_plan

# Every word is unique so it can be traced from the input to the mixed output.
DOC_SIZES_BY_SOURCE = {
    "a": [40] * 5,
    "B": [7, 130, 1, 62] * 10,
    "é": [20_000],
    None: [33] * 90,
    "zero": [0],
}
ROWS = [
    (
        1000 * source_idx + n,
        " \n".join(f"{source_idx}-{n}-{word_idx}" for word_idx in range(size)),
        source,
    )
    for source_idx, (source, sizes) in enumerate(DOC_SIZES_BY_SOURCE.items())
    for n, size in enumerate(sizes)
]
EDGE_ROWS = [ROWS[0], (9000, None, "a"), (None, "without id", "B")]


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets, remaining = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining -= targets[source]
            del weights[source]


def assert_targets_met(report, rows):
    sizes, sampled_counts = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    targets = reference_targets(sizes)
    assert Counter(row.doc_id for row in report) == Counter(row[0] for row in rows)
    for row in report:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        sampled_counts[row.source] += row.taken
    assert all(
        abs(sampled_counts[source] - target) <= 0.501
        for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def mix(spark):
    corpus = mixing.measure_corpus(documents(spark, ROWS + EDGE_ROWS))
    weights = mixing.assign_cyclic_weights(corpus, [5, 2, 1])
    return mixing.mix_sources(corpus, weights, 1.5, 2, block_words=64, shard_blocks=50)


def test_sources_meet_target_word_counts(mix):
    report_df = mix.report()
    assert_targets_met(report_df.collect(), ROWS + EDGE_ROWS[1:])
    assert "Python" not in get_executed_plan(
        report_df
    ) and "Arrow" not in get_executed_plan(report_df)


def test_mixed_documents_contain_exactly_the_sampled_words(mix):
    mixed_rows = mix.documents().collect()
    sampled_counts = Counter()
    for row in mixed_rows:
        sampled_counts[row.doc_id] += len(row.text.split())
        assert row[3:] == CONFLICTING_COLUMNS
    assert sampled_counts == {
        row.doc_id: row.taken for row in mix.report().collect() if row.taken
    }
    word_counts = Counter(
        word for row in mixed_rows if row.source == "é" for word in row.text.split()
    )
    assert len(word_counts) == 20_000 and set(word_counts.values()) == {1, 2}
    assert [row.text for row in mixed_rows if row.doc_id == 0] == [ROWS[0][1]] * 2


def test_blocks_and_shards_have_fixed_lengths(mix):
    slots = mix.pieces.groupBy("shard", "slot_order").sum("n_words").collect()
    length_counts = Counter(n_words for _, _, n_words in slots)
    assert max(length_counts) == 64 and len(slots) - length_counts[64] <= 2 * len(
        DOC_SIZES_BY_SOURCE
    )
    shard_sizes = [
        count for _, count in sorted(Counter(shard for shard, _, _ in slots).items())
    ]
    assert set(shard_sizes[:-1]) == {50} and shard_sizes[-1] <= 50


def test_shard_counts_have_multinomial_variance(spark):
    quotas_df = spark.createDataFrame(
        [("a", 30_000), ("b", 10_000)], "stream string, draws long"
    )
    shard_counts = mixing.draw_shard_counts(quotas_df, 100, seed=1).collect()
    counts = [row.slots for row in shard_counts if row.stream == "b"]
    assert sum(counts) == 10_000 and np.var(counts) == pytest.approx(
        100 * 0.25 * 0.75, rel=0.25
    )


def test_permutations_are_valid_for_any_size_and_differ_by_key(spark):
    indexes = F.sequence(F.lit(0), F.col("id") - 1)

    def build_permutation(key):
        return F.transform(
            indexes, lambda index: mixing.permute_index(index, F.col("id"), F.lit(key))
        )

    for size, first, second in (
        spark.range(1, 40)
        .select("id", build_permutation(1), build_permutation(2))
        .collect()
    ):
        assert sorted(first) == sorted(second) == list(range(size))
        assert size < 10 or first != second


def test_empty_input_returns_empty_mix(spark):
    assert build_default_mix(documents(spark, [])).report().count() == 0


def test_source_mix_query_meets_targets_regardless_of_row_order(spark, sample_dir):
    rows = [
        (d["doc_id"], d["text"], d["source"])
        for d in read_sample_table(sample_dir, "documents")
    ]
    report = source_mix(spark, sample_dir).collect()
    assert_targets_met(report, rows)
    assert sorted(
        build_default_mix(documents(spark, rows[::-1])).report().collect()
    ) == sorted(report)
