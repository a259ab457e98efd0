"""Weak supervision: learn from noisy labelers without ground truth.

Both models are fitted on counts per distinct combination of votes and features. Spark aggregates
these over all candidates. The number of combinations is bounded by the labelers and features, not
by the data size.
"""

import numpy as np

# Prior accuracy of each labeler, and the weight of that prior as a pseudo-count of votes.
PRIOR_RELIABILITY, _PRIOR_VOTES = 0.8, 20
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-7


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximization.

    Labeler errors are assumed to be independent. A single vote gives no information about its
    labeler's accuracy, so only candidates with multiple votes are counted.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(_MAX_ITERATIONS):
        soft_labels = compute_soft_labels(votes, reliabilities)
        correct_votes = (counts * soft_labels) @ (votes > 0) + (
            counts * (1 - soft_labels)
        ) @ (votes < 0)
        total_votes = counts @ (votes != 0)
        updated = (correct_votes + PRIOR_RELIABILITY * _PRIOR_VOTES) / (
            total_votes + _PRIOR_VOTES
        )
        # Clip at 0.5, since a worse-than-chance reliability would invert the labeler's votes.
        previous = reliabilities
        reliabilities = np.maximum(updated, 0.5)
        if np.abs(reliabilities - previous).max() < _TOLERANCE:
            break
    return reliabilities


def compute_soft_labels(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the probability that each candidate is positive, given its votes."""
    return _sigmoid(votes @ log_odds(reliabilities))


def fit_classifier(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights on soft labels, L2-regularized towards ``prior``."""
    # A global upper bound on the Hessian, so no step can overshoot.
    hessian_bound = (features.T * counts) @ features / 4 + np.eye(len(prior))
    weights = prior.astype(float)
    for _ in range(_MAX_ITERATIONS):
        gradient = (
            features.T @ (counts * (_sigmoid(features @ weights) - labels))
            + weights
            - prior
        )
        step = np.linalg.solve(hessian_bound, gradient)
        weights -= step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
