import numpy as np
import pytest

from barledger.llm import quality
from barledger.llm.queries import quality_scores, trusted_documents
from barledger.llm.text_features import extract_features
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    generate_text,
    read_sample_table,
)

# Three ways to deliberately corrupt prose into low-quality text.
TEXT_CORRUPTIONS = (
    lambda words: " | ".join(words),
    lambda words: "!! ".join(words).upper(),
    lambda words: " ".join(word for word in words[:8] for _ in range(15)),
)
HIGH_QUALITY_ROWS = [(doc_id, generate_text(doc_id)) for doc_id in range(900)] + [
    (900, generate_text(0, 20_000))
]
LOW_QUALITY_ROWS = [
    (1000 + n, TEXT_CORRUPTIONS[n % 3](generate_text(-n).split())) for n in range(300)
]
EDGE_ROWS = [
    (2000, None),
    (2001, " \n"),
    HIGH_QUALITY_ROWS[1],
    (None, HIGH_QUALITY_ROWS[1][1]),
]


@pytest.fixture(scope="module")
def trusted(spark):
    ids = [*range(0, 900, 2), 0, None, 99_999]
    return spark.createDataFrame([(doc_id,) for doc_id in ids], "doc_id long")


def test_drops_low_quality_documents_without_negative_labels(spark, trusted):
    filtered_rows = quality.drop_low_quality(
        documents(spark, HIGH_QUALITY_ROWS + LOW_QUALITY_ROWS + EDGE_ROWS), trusted
    ).collect()
    assert sorted((row[:2] for row in filtered_rows), key=repr) == sorted(
        HIGH_QUALITY_ROWS + EDGE_ROWS[2:], key=repr
    )
    assert all(row[3:] == CONFLICTING_COLUMNS for row in filtered_rows)


def test_rejects_only_blank_text_when_no_documents_are_trusted(spark, trusted):
    scores_df = quality.score_quality(
        documents(spark, [LOW_QUALITY_ROWS[0], *EDGE_ROWS[:2]]), trusted
    )
    assert dict(scores_df.collect()) == {1000: 0.5, 2000: 0.0, 2001: 0.0}
    assert quality.score_quality(documents(spark, []), trusted).count() == 0


@pytest.mark.parametrize("prior", [0.3, 0.6, 0.9])
def test_class_prior_is_slightly_underestimated(prior):
    rng = np.random.default_rng(0)
    bin_edges = np.linspace(-9, 9, 200)
    unlabelled_scores = np.where(rng.random(200_000) < prior, 2, -2) + rng.normal(
        size=200_000
    )
    counts = [
        np.histogram(scores, bin_edges)[0]
        for scores in (rng.normal(2, size=50_000), unlabelled_scores)
    ]
    assert prior - 0.03 < quality.estimate_prior(np.array(counts)) < prior


def test_risk_stays_non_negative_when_unbiased_estimate_would_be_negative():
    features = np.array(
        [
            extract_features(text.encode())
            for _, text in HIGH_QUALITY_ROWS + LOW_QUALITY_ROWS
        ]
    )
    is_positive = np.arange(len(features)) < 400
    overestimated_prior = 0.9
    penalty = np.full(features.shape[1] + 1, 1e-3)

    def compute_risks(weights):
        loss_as_positive, loss_as_negative, unlabelled_loss = quality.loss_sums(
            features, is_positive, weights
        )
        scale = overestimated_prior / is_positive.sum()
        return (
            scale * loss_as_positive,
            unlabelled_loss / len(features) - scale * loss_as_negative,
        )

    def objective(weights):
        positive_risk, negative_risk = compute_risks(weights)
        return positive_risk[0] + max(0, negative_risk[0]) + penalty @ weights**2 / 2

    weights = quality.minimise_risk(compute_risks, np.zeros(len(penalty)), penalty)
    assert compute_risks(weights)[1][0] == pytest.approx(0, abs=0.01)
    perturbations = np.random.default_rng(0).normal(scale=0.05, size=(50, len(weights)))
    assert all(
        objective(weights + delta) > objective(weights) - 1e-3
        for delta in perturbations
    )


def test_held_out_labels_are_predicted_and_excluded_from_training(spark, sample_dir):
    scores = {row.doc_id: row for row in quality_scores(spark, sample_dir).collect()}
    assert len(scores) == len(read_sample_table(sample_dir, "documents"))
    for row in scores.values():
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    training_rows = trusted_documents(spark, sample_dir).collect()
    assert not any(scores[row.doc_id].held_out for row in training_rows)
    labels = [
        row
        for row in read_sample_table(sample_dir, "labels")
        if scores[row["doc_id"]].held_out
    ]
    for label in (0, 1):
        predictions = [
            scores[row["doc_id"]].predicted for row in labels if row["quality"] == label
        ]
        assert predictions.count(label) >= 0.95 * len(predictions) > 0
