"""Estimate voter reliability from agreement alone, using expectation-maximisation.

Implements the one-coin model of Dawid and Skene (1979) with abstentions: given the true label, each
voter has its own probability of being correct when it votes. Votes are 1, -1, or 0 to abstain.
"""

from __future__ import annotations

import numpy as np

from paytide.llm.logistic import sigmoid

# Prior accuracy of each voter, and the strength of that prior as a pseudo-count of votes.
_PRIOR_RELIABILITY = 0.85
_PRIOR_VOTES = 20
# Agreement cannot distinguish all voters being correct from all being wrong, so constrain each
# voter to be better than chance.
_RELIABILITY_RANGE = (0.51, 0.99)
_MAX_STEPS = 500
_TOLERANCE = 1e-7


def estimate_reliabilities(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each voter's accuracy from the distinct vote patterns and their counts."""
    # A pattern with a single vote carries no information about that voter's accuracy.
    is_informative = np.count_nonzero(patterns, axis=1) > 1
    patterns = patterns[is_informative]
    counts = counts[is_informative]
    n_votes = counts @ np.abs(patterns) + _PRIOR_VOTES
    reliabilities = np.full(patterns.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_MAX_STEPS):
        posterior = compute_posterior(patterns, reliabilities)
        n_correct = (counts * posterior) @ (patterns > 0) + (
            counts * (1 - posterior)
        ) @ (patterns < 0)
        updated = (n_correct + _PRIOR_RELIABILITY * _PRIOR_VOTES) / n_votes
        previous = reliabilities
        reliabilities = np.clip(updated, *_RELIABILITY_RANGE)
        if np.abs(reliabilities - previous).max() < _TOLERANCE:
            break
    return reliabilities


def compute_posterior(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the posterior probability that the true label is 1 for each row of votes."""
    return sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))
