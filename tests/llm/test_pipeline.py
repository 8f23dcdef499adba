import os
from collections import Counter

import pytest

import corpus_pipeline
from barledger.scratch import materialize
from tests.llm.corpus import documents, generate_text

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR"
)

CLEAN_ROWS = [
    (n, generate_text(n, 100 + n), "a" if n % 4 else None) for n in range(600)
]
LONG_ROW = (600, generate_text(600, 8000), "a")
# Deliberately corrupted documents, plus one with null text.
LOW_QUALITY_ROWS = [
    (1000 + n, generate_text(-n).replace(" ", " | "), "a") for n in range(100)
] + [(1100, None, "a")]
EXACT_COPIES = [
    (2000, CLEAN_ROWS[1][1].replace(" ", "  ", 1), "a"),
    CLEAN_ROWS[2],
    (None, *CLEAN_ROWS[3][1:]),
]
NEAR_COPY = (3000, LONG_ROW[1] + " More.", "a")


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    labels = [(doc_id, 1) for doc_id, _, _ in [*CLEAN_ROWS, LONG_ROW]] + [
        (1000, None),
        (None, 1),
    ]
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    documents(spark, []).write.parquet(f"{corpus_dir}/documents.parquet")
    return corpus_dir


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    docs_df = documents(
        spark, [*CLEAN_ROWS, LONG_ROW, *LOW_QUALITY_ROWS, *EXACT_COPIES, NEAR_COPY]
    )
    docs_df = docs_df.selectExpr("*", "bigint(length(text)) AS n_chars")
    results = []
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        results.append(docs_df.collect())
    filtered, exact_deduped, near_deduped, mixed, encoded = (
        Counter(r.doc_id for r in rows) for rows in results
    )

    assert filtered == Counter([*range(601), 2000, 2, None, 3000])
    assert exact_deduped == Counter([*range(601), 3000])
    assert near_deduped == Counter(range(601))
    assert mixed == encoded and set(mixed.values()) == {1, 2}
    words_before_mix, words_after_mix = (
        sum(len(row.text.split()) for row in rows) for rows in results[2:4]
    )
    assert words_after_mix == pytest.approx(1.5 * words_before_mix, abs=1)
    assert all(row.n_chars == len(row.text) for row in results[3])
    assert all(len(row.token_ids) == 4 * row.n_tokens > 0 for row in results[4])


def test_pipeline_handles_empty_corpus(spark, data_dir):
    assert corpus_pipeline.run(spark, data_dir).count() == 0
