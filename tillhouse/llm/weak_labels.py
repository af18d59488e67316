"""Train a classifier from noisy labeler votes, without ground-truth labels.

See Raykar et al., "Learning From Crowds" (2010). Expectation-maximisation alternates between
inferring a soft label for each candidate (E-step) and refitting both the labeler reliabilities and
a logistic model of the candidate's kind and traits (M-step).

A vote is 1, -1 or 0 (abstain), and a trait is a binary feature. Candidates with the same kind,
votes and traits are indistinguishable to the model, so Spark aggregates them to one count per
combination. The number of possible combinations is independent of corpus size.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exp, when

# Prior on labeler reliability, and its strength as a pseudo-count of votes.
_PRIOR_RELIABILITY = 0.85
_PRIOR_VOTES = 30.0
# L2 penalty that shrinks the logistic weights towards their prior values.
_RIDGE_PENALTY = 8.0
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SpanClassifier:
    """Fitted per-kind intercepts and trait weights (in log-odds), and labeler reliabilities."""

    intercepts: Mapping[str, float]
    trait_weights: Mapping[str, float]
    reliabilities: Mapping[str, float]

    def probability(self) -> Column:
        """Return the probability that a candidate is a true span."""
        intercept_cases = (
            when(col("kind") == kind, bias) for kind, bias in self.intercepts.items()
        )
        vote_weights = {
            labeler: float(_logit(reliability))
            for labeler, reliability in self.reliabilities.items()
        }
        terms = (
            col(name) * weight
            for name, weight in {**self.trait_weights, **vote_weights}.items()
        )
        return 1 / (1 + exp(-sum(terms, coalesce(*intercept_cases))))


def train(
    candidates: DataFrame,
    priors: Mapping[str, float],
    labelers: Sequence[str],
    traits: Sequence[str],
) -> SpanClassifier:
    """Fit a classifier to all ``candidates``, iterating until the parameters converge.

    ``priors`` maps each candidate ``kind`` to its prior probability of being a true span.
    If there are no candidates, the classifier falls back to the priors.
    """
    pattern_counts = sorted(
        candidates.groupBy("kind", *traits, *labelers).count().collect()
    )
    rows = [
        [*(row["kind"] == kind for kind in priors), *row[1:]] for row in pattern_counts
    ]
    num_features = len(priors) + len(traits)
    matrix = np.array(rows, float).reshape(-1, num_features + len(labelers) + 1)
    features = matrix[:, :num_features]
    votes = matrix[:, num_features:-1]
    counts = matrix[:, -1]

    prior_weights = np.concatenate(
        [_logit(np.array(list(priors.values()))), np.zeros(len(traits))]
    )
    weights = prior_weights
    reliabilities = np.full(len(labelers), _PRIOR_RELIABILITY)
    max_delta = np.inf
    while max_delta > _TOLERANCE:
        labels = _sigmoid(features @ weights + votes @ _logit(reliabilities))
        step = _newton_step(features, labels, counts, weights, prior_weights)
        new_reliabilities = _estimate_reliabilities(votes, labels, counts)
        max_delta = np.abs(
            np.concatenate([step, new_reliabilities - reliabilities])
        ).max()
        weights = weights + step
        reliabilities = new_reliabilities
    return SpanClassifier(
        dict(zip(priors, weights[: len(priors)].tolist(), strict=True)),
        dict(zip(traits, weights[len(priors) :].tolist(), strict=True)),
        dict(zip(labelers, reliabilities.tolist(), strict=True)),
    )


def _estimate_reliabilities(
    votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return each labeler's smoothed accuracy, floored at 0.5 so its votes are never inverted."""
    correct_votes = (counts * labels) @ (votes > 0) + (counts * (1 - labels)) @ (
        votes < 0
    )
    total_votes = counts @ np.abs(votes)
    return np.maximum(
        (correct_votes + _PRIOR_VOTES * _PRIOR_RELIABILITY)
        / (total_votes + _PRIOR_VOTES),
        0.5,
    )


def _newton_step(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    weights: np.ndarray,
    prior_weights: np.ndarray,
) -> np.ndarray:
    """Return a Newton step for the logistic regression on ``labels``, with max norm capped at 1."""
    predicted = _sigmoid(features @ weights)
    gradient = features.T @ (counts * (labels - predicted)) + _RIDGE_PENALTY * (
        prior_weights - weights
    )
    hessian = (features.T * counts * predicted * (1 - predicted)) @ features
    step = np.linalg.solve(
        hessian + _RIDGE_PENALTY * np.eye(len(prior_weights)), gradient
    )
    return step / max(np.abs(step).max(), 1)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
