"""Train models from labeling function votes, without ground-truth labels.

Both models are fitted to a table of *patterns*: the distinct combinations of votes and features,
each with its item count. Spark aggregates these counts over all items, and the number of patterns
is bounded by the labeling functions and features, not by the size of the data.
"""

from dataclasses import dataclass

import numpy as np

# Probability that an item is positive when all labeling functions abstain.
CLASS_PRIOR = 0.3

# Prior reliability of a labeling function, and its weight as a pseudo-count of votes. Estimates are
# clipped so that no function is perfect, or worse than random, which would invert its votes.
PRIOR_RELIABILITY = 0.85
PRIOR_VOTES = 20
RELIABILITY_RANGE = (0.55, 0.99)

L2_PENALTY = 5.0
NUM_ITERATIONS = 200


@dataclass(frozen=True)
class Classifier:
    """Logistic regression on votes and categorical features. Features share one index space."""

    reliabilities: np.ndarray
    bias: float
    vote_weights: np.ndarray
    feature_weights: np.ndarray


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeling function's accuracy when it votes, by expectation-maximisation.

    ``votes`` has a row of 1, 0 and -1 for each pattern. Patterns with a single vote are ignored,
    since a vote that no other confirms or contradicts carries no information about accuracy.
    """
    counts = counts * (np.abs(votes).sum(axis=1) > 1)
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(NUM_ITERATIONS):
        posterior = _posterior(votes, reliabilities)
        n_correct = (counts * posterior) @ (votes > 0) + (counts * (1 - posterior)) @ (
            votes < 0
        )
        n_votes = counts @ np.abs(votes)
        estimate = (n_correct + PRIOR_RELIABILITY * PRIOR_VOTES) / (
            n_votes + PRIOR_VOTES
        )
        reliabilities = estimate.clip(*RELIABILITY_RANGE)
    return reliabilities


def train_classifier(
    votes: np.ndarray, features: np.ndarray, counts: np.ndarray, n_features: int
) -> Classifier:
    """Fit a classifier to soft labels derived from the weighted votes.

    Each pattern is used twice, once with its votes and once with them masked, so that the features
    alone can classify items on which all labeling functions abstain.
    """
    reliabilities = estimate_reliabilities(votes, counts)
    labels = np.tile(_posterior(votes, reliabilities), 2)
    counts = np.tile(counts, 2)
    votes, features = np.vstack([votes, np.zeros_like(votes)]), np.vstack(
        [features, features]
    )

    def sum_by_feature(values: np.ndarray) -> np.ndarray:
        return sum(np.bincount(column, values, n_features) for column in features.T)

    # Dividing the gradient by an upper bound on the curvature ensures every step reduces the loss.
    bound = counts * (np.abs(votes).sum(axis=1) + features.shape[1]) / 4
    vote_scale = bound @ np.abs(votes) + L2_PENALTY
    feature_scale = sum_by_feature(bound) + L2_PENALTY
    bias = _log_odds(CLASS_PRIOR)
    prior_weights = _log_odds(reliabilities)
    vote_weights = prior_weights.copy()
    feature_weights = np.zeros(n_features)
    for _ in range(NUM_ITERATIONS):
        margins = bias + votes @ vote_weights + feature_weights[features].sum(axis=1)
        errors = counts * (logistic(margins) - labels)
        vote_weights -= (
            errors @ votes + L2_PENALTY * (vote_weights - prior_weights)
        ) / vote_scale
        feature_weights -= (
            sum_by_feature(errors) + L2_PENALTY * feature_weights
        ) / feature_scale
    return Classifier(reliabilities, float(bias), vote_weights, feature_weights)


def logistic(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -margins))


def _posterior(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    return logistic(_log_odds(CLASS_PRIOR) + votes @ _log_odds(reliabilities))


def _log_odds(probability):
    return np.log(probability / (1 - probability))
