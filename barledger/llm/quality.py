"""A text quality classifier trained only on trusted positives and unlabelled text (PU learning).

The model is a logistic regression on a few text features. It minimises the non-negative risk of
Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017):

    prior * R(positives as good) + max(0, R(unlabelled as bad) - prior * R(positives as bad))

The class prior, the fraction of good texts in the corpus, comes from best bin estimation on an
initial positive-vs-unlabelled classifier (Garg et al., "Mixture Proportion Estimation and PU
Learning", 2021).

Training does not sample. Texts are read once; each Newton step is then one Spark pass over the
materialized features of all documents, which returns a few hundred sums.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barledger.llm.rows import column, text_of
from barledger.llm.text_features import FEATURES, text_features
from barledger.operators.partitioning import join_summary
from barledger.scratch import materialize

_NUM_WEIGHTS = len(FEATURES) + 1
_SCORE_BINS = 1000
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """Fitted weights (one per text feature, then the intercept) and the class prior used to fit."""

    weights: tuple[float, ...]
    prior: float

    def score(self, features: Column) -> Column:
        """Return the probability that a text is good, or 0 if it has no words (null features)."""
        terms = (features[i] * weight for i, weight in enumerate(self.weights[:-1]))
        return F.coalesce(
            1 / (1 + F.exp(-sum(terms, F.lit(self.weights[-1])))), F.lit(0.0)
        )


def score_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id` and a `score` from 0 to 1 for every input row, including duplicates.

    `trusted_ids` lists the documents known to be good; duplicate, null and unknown ids in it have
    no effect. All documents are used as unlabelled examples. A score depends only on the text, and
    null or blank texts score 0. With no trusted text the model cannot be trained: all other texts
    then score 0.5, so that a filter keeps them.
    """
    examples = build_training_table(docs, trusted_ids, id_col, text_col)
    return examples.select(
        "doc_id", fit(examples).score(F.col("features")).alias("score")
    )


def drop_low_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows whose `score_quality` score is at least `min_score`, without shuffling texts."""
    model = fit(build_training_table(docs, trusted_ids, id_col, text_col))
    return docs.filter(model.score(text_features(text_of(text_col))) >= min_score)


def build_training_table(
    docs: DataFrame,
    trusted_ids: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Build and materialize the training table: `doc_id`, `features` and `trusted`."""
    features_df = docs.select(
        column(id_col).alias("doc_id"),
        text_features(text_of(text_col)).alias("features"),
    )
    labels_df = trusted_ids.select(
        column(id_col).alias("doc_id"), F.lit(True).alias("trusted")
    ).distinct()
    examples = join_summary(features_df, labels_df, "doc_id", "left").fillna(
        False, ["trusted"]
    )
    return materialize(examples.hint("rebalance"), "text-features")


def fit(examples: DataFrame, ridge: float = 30.0) -> QualityModel:
    """Estimate the class prior, then minimise the non-negative risk.

    Each weight's L2 penalty is `ridge` times the variance of its feature's mean over the positives,
    which is the sampling noise that the model could otherwise overfit.
    """
    examples = examples.filter(F.col("features").isNotNull()).select(
        "features", "trusted"
    )
    positive_features = F.when(F.col("trusted"), F.col("features"))
    variances = [F.var_pop(positive_features[i]) for i in range(len(FEATURES))]
    stats = examples.agg(F.count_if("trusted"), F.count("*"), F.array(*variances))
    num_positives, num_unlabelled, variances = stats.first()
    if not num_positives:
        return QualityModel((0.0,) * _NUM_WEIGHTS, 1.0)
    # The floors keep the fit well posed if a feature is constant or the classes are separable.
    penalty = np.append(
        np.maximum(variances, 1e-3) * max(ridge / num_positives, 5e-3), 1e-6
    )

    def compute_mean_losses(weights: np.ndarray) -> _Losses:
        sums = _sum_losses(examples, weights)
        return _Losses(
            sums[0] / num_positives, sums[1] / num_positives, sums[2] / num_unlabelled
        )

    def compute_naive_risks(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        losses = compute_mean_losses(weights)
        return losses.positives_as_good, losses.unlabelled_as_bad

    initial_weights = minimise_risk(
        compute_naive_risks, np.zeros(_NUM_WEIGHTS), penalty
    )
    prior = estimate_prior(
        _score_histogram(examples, QualityModel(tuple(initial_weights.tolist()), 1.0))
    )

    def compute_unbiased_risks(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        losses = compute_mean_losses(weights)
        neg_risk = losses.unlabelled_as_bad - prior * losses.positives_as_bad
        return prior * losses.positives_as_good, neg_risk

    return QualityModel(
        tuple(minimise_risk(compute_unbiased_risks, initial_weights, penalty).tolist()),
        prior,
    )


def estimate_prior(histogram: np.ndarray) -> float:
    """Estimate the class prior from counts of positives and of all texts by ascending score bin.

    Above a threshold that no bad text reaches, the fraction of all texts divided by the fraction of
    positives equals the prior; at lower thresholds the ratio is higher. Select the threshold with
    the smallest upper confidence bound and return its lower bound: overestimating the prior lets
    bad texts pass, while slightly underestimating it only lowers the scores of good texts.
    """
    tail_counts = np.cumsum(histogram[:, ::-1], axis=1)
    positive_fraction, unlabelled_fraction = (tail_counts / tail_counts[:, -1:])[
        :, tail_counts[0] > 0
    ]
    ratio = unlabelled_fraction / positive_fraction
    margin = (0.01 + 1 / math.sqrt(tail_counts[0, -1])) / positive_fraction
    best_bin = np.argmin(ratio + margin)
    return float(np.clip(ratio[best_bin] - margin[best_bin] / 2, 0.01, 0.99))


def minimise_risk(
    risk_fn: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    weights: np.ndarray,
    penalty: np.ndarray,
) -> np.ndarray:
    """Minimise `pos_risk + max(0, neg_risk)` plus a ridge penalty, by backtracking Newton steps.

    `risk_fn` returns both risks, each as value, gradient and Hessian packed into one flat array.
    """
    current_risk = math.inf
    multiplier = 0.0
    trial_weights = weights
    for _ in range(_MAX_ITERATIONS):
        pos_risk, neg_risk = risk_fn(trial_weights)
        pos_risk = pos_risk + _pack_derivatives(
            penalty @ trial_weights**2 / 2, penalty * trial_weights, np.diag(penalty)
        )
        if pos_risk[0] + multiplier * neg_risk[0] <= current_risk:
            weights, (multiplier, step, predicted_risk) = trial_weights, _newton_step(
                pos_risk, neg_risk
            )
            if pos_risk[0] + max(0.0, neg_risk[0]) - predicted_risk < _TOLERANCE:
                return weights
            current_risk = pos_risk[0] + multiplier * neg_risk[0]
        else:
            step /= 2
        trial_weights = weights + step
    raise ArithmeticError(
        f"the quality model did not converge in {_MAX_ITERATIONS} passes"
    )


class _Losses(NamedTuple):
    positives_as_good: np.ndarray
    positives_as_bad: np.ndarray
    unlabelled_as_bad: np.ndarray


def _pack_derivatives(
    value: float, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    return np.concatenate([[value], gradient, hessian.ravel()])


def _newton_step(
    pos_risk: np.ndarray, neg_risk: np.ndarray
) -> tuple[float, np.ndarray, float]:
    """Return the multiplier on `neg_risk`, the Newton step and the predicted minimum risk.

    The objective is the maximum of `pos_risk + multiplier * neg_risk` over multipliers in [0, 1],
    each of which is convex under the logistic loss. Its minimum is therefore the largest of their
    minima, found by bisecting for the multiplier whose step brings `neg_risk` closest to zero.
    """
    low, high = 0.0, 1.0
    while high - low > 1e-9:
        multiplier = (low + high) / 2
        _, gradient, hessian = np.split(
            pos_risk + multiplier * neg_risk, [1, 1 + _NUM_WEIGHTS]
        )
        step = -np.linalg.solve(hessian.reshape(_NUM_WEIGHTS, _NUM_WEIGHTS), gradient)
        taylor_terms = _pack_derivatives(1, step, np.outer(step, step) / 2)
        low, high = (
            (multiplier, high) if neg_risk @ taylor_terms > 0 else (low, multiplier)
        )
    return multiplier, step, (pos_risk + multiplier * neg_risk) @ taylor_terms


def loss_sums(
    features: np.ndarray, is_trusted: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Sum the three logistic losses in `_Losses` and their derivatives over a batch of examples."""

    def compute_negative_class_loss(inputs: np.ndarray) -> np.ndarray:
        logits = inputs @ weights
        losses = np.logaddexp(0, logits)
        probs = np.exp(logits - losses)
        return _pack_derivatives(
            losses.sum(), probs @ inputs, (inputs.T * probs * (1 - probs)) @ inputs
        )

    inputs = np.column_stack([features, np.ones(len(features))])
    return np.stack(
        [
            compute_negative_class_loss(-inputs[is_trusted]),
            compute_negative_class_loss(inputs[is_trusted]),
            compute_negative_class_loss(inputs),
        ]
    )


def _sum_losses(examples: DataFrame, weights: np.ndarray) -> np.ndarray:
    def sum_partition_losses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, 1 + _NUM_WEIGHTS + _NUM_WEIGHTS**2))
        for batch in batches:
            features = batch["features"].flatten().to_numpy().reshape(-1, len(FEATURES))
            sums += loss_sums(
                features, batch["trusted"].to_numpy(zero_copy_only=False), weights
            )
        yield pa.record_batch({"place": np.arange(sums.size), "part": sums.ravel()})

    partial_sums = examples.mapInArrow(sum_partition_losses, "place long, part double")
    totals = sorted(partial_sums.groupBy("place").sum("part").collect())
    return np.array([total for _, total in totals]).reshape(3, -1)


def _score_histogram(examples: DataFrame, model: QualityModel) -> np.ndarray:
    score_bin = F.floor(model.score(F.col("features")) * _SCORE_BINS)
    counts = examples.groupBy(score_bin).agg(F.count_if("trusted"), F.count("*"))
    histogram = np.zeros((2, _SCORE_BINS + 1))
    for bin_index, *bin_counts in counts.collect():
        histogram[:, bin_index] = bin_counts
    return histogram
