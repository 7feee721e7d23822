"""Unsupervised record linkage, based on Fellegi and Sunter, "A Theory for Record Linkage", 1969.

Each comparison assigns a pair a level starting at 0 (most similar), or null if it can't be evaluated.
Expectation-maximization (EM) uses the level counts to estimate their distributions among matches and non-matches.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Strength of the prior, as a pseudocount of observed pairs.
_PRIOR_PAIRS = 20
_EM_STEPS = 100


def fit_match_probability(
    comparisons: DataFrame, initial_m_probabilities: Mapping[str, Sequence[float]]
) -> Column:
    """Fit the linkage model and return an expression for the match probability of each row of `comparisons`.

    `initial_m_probabilities` maps each comparison column to initial estimates of P(level | match). The
    u-probabilities (non-matches) start from the same values reversed. Spark counts the pairs per comparison
    pattern, so EM needs only a few dozen counts on the driver.
    """
    patterns = comparisons.groupBy(*initial_m_probabilities).count().collect()
    n_pairs = np.array([pattern["count"] for pattern in patterns], dtype=float)
    priors = {
        name: np.array(probabilities)
        for name, probabilities in initial_m_probabilities.items()
    }
    has_level = {
        name: np.array(
            [
                [pattern[name] == level for pattern in patterns]
                for level in range(len(prior))
            ],
            dtype=float,
        )
        for name, prior in priors.items()
    }

    prior_log_odds, weights = 0.0, {
        name: np.log(prior / prior[::-1]) for name, prior in priors.items()
    }
    for _ in range(_EM_STEPS):
        n_matches = n_pairs / (
            1
            + np.exp(
                -prior_log_odds
                - sum(weights[name] @ has_level[name] for name in priors)
            )
        )
        n_non_matches = n_pairs - n_matches
        prior_log_odds = np.log((n_matches.sum() + 1) / (n_non_matches.sum() + 1))
        weights = {
            name: np.log(
                _smoothed_proportions(has_level[name] @ n_matches, prior)
                / _smoothed_proportions(has_level[name] @ n_non_matches, prior[::-1])
            )
            for name, prior in priors.items()
        }
    match_weight = sum(
        F.zeroifnull(F.get(F.lit(weight.tolist()), name))
        for name, weight in weights.items()
    )
    return 1 / (1 + F.exp(-float(prior_log_odds) - match_weight))


def _smoothed_proportions(counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
    return (counts + _PRIOR_PAIRS * prior) / (counts.sum() + _PRIOR_PAIRS)
