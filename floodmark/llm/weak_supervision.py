"""Train a span classifier by weak supervision, using only the counts of labelers' vote patterns.

A vote is 1, -1 or 0 (abstain). Following Dawid and Skene (1979), labelers are assumed to make
independent errors, each with its own reliability. The number of distinct patterns stays small
regardless of the number of spans.
"""

from dataclasses import dataclass

import numpy as np

# Prior on labeler reliability, and its strength as a pseudo-count of votes.
_PRIOR_RELIABILITY = 0.85
_PRIOR_VOTES = 20.0
_RELIABILITY_RANGE = (0.55, 0.99)

# Log-odds threshold that votes must exceed, so a span with no positive vote is not classified as PII.
_DOUBT = 1.0
_L2_PENALTY = 2.0
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class SpanClassifier:
    """Linear classifier: a span is PII if its votes and features dotted with ``weights``, plus ``bias``, exceed 0."""

    reliabilities: np.ndarray
    weights: np.ndarray
    bias: float


def train_classifier(
    votes: np.ndarray, features: np.ndarray, counts: np.ndarray
) -> SpanClassifier:
    """Fit a logistic regression to soft labels derived from the votes, regularized towards the weighted vote.

    Each pattern is weighted by the log of its count so that very frequent patterns do not dominate.
    """
    reliabilities = estimate_reliabilities(votes, counts)
    design = np.column_stack([votes, features, np.ones(len(votes))])
    prior = np.concatenate(
        [_logit(reliabilities), np.zeros(features.shape[1]), [-_DOUBT]]
    )
    labels = _sigmoid(design @ prior) * (votes > 0).any(axis=1)
    sample_weights = np.log1p(counts)
    # This is a global upper bound on the Hessian, so every step decreases the loss.
    hessian_bound = design.T * sample_weights @ design / 4 + _L2_PENALTY * np.eye(
        len(prior)
    )
    weights, step = prior.copy(), np.inf
    while np.abs(step).max() > _TOLERANCE:
        gradient = design.T @ (
            sample_weights * (_sigmoid(design @ weights) - labels)
        ) + _L2_PENALTY * (weights - prior)
        weights -= (step := np.linalg.solve(hessian_bound, gradient))
    return SpanClassifier(reliabilities, weights[:-1], float(weights[-1]))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy when it does not abstain, using expectation-maximization.

    Only spans with at least two votes are used, since a single vote says nothing about reliability.
    """
    has_multiple_votes = np.count_nonzero(votes, axis=1) > 1
    votes = votes[has_multiple_votes]
    counts = counts[has_multiple_votes]
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    previous = np.inf
    while np.abs(reliabilities - previous).max() > _TOLERANCE:
        pii_probs = _sigmoid(votes @ _logit(reliabilities))
        expected_correct = (counts * pii_probs) @ (votes > 0) + (
            counts * (1 - pii_probs)
        ) @ (votes < 0)
        estimate = (expected_correct + _PRIOR_VOTES * _PRIOR_RELIABILITY) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        reliabilities, previous = estimate.clip(*_RELIABILITY_RANGE), reliabilities
    return reliabilities


def _logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
