"""Shared training utilities for small models: bounded-size sampling and an optimiser."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit


def hash_sample_condition(df: DataFrame, hash_col: Column, sample_size: int) -> Column:
    """Return a filter condition that selects the ``sample_size`` smallest distinct hash values in ``df``.

    This bottom-k sample is uniform and independent of partitioning, and only the hashes are shuffled.
    """
    bottom_k_df = (
        df.select(hash_col.alias("hash")).distinct().orderBy("hash").limit(sample_size)
    )
    return hash_col <= lit(bottom_k_df.agg(F.max("hash")).first()[0])


def minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    steps: int,
    rate: float,
) -> np.ndarray:
    """Run full-batch Adam (Kingma and Ba, 2015), decaying the learning rate linearly from ``rate`` toward 0."""
    weights = initial_weights.copy()
    first_moment = np.zeros_like(initial_weights)
    second_moment = np.zeros_like(initial_weights)
    for step in range(1, steps + 1):
        gradient = gradient_fn(weights)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights -= rate * (1 - (step - 1) / steps) * direction
    return weights


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities in a numerically stable way."""
    return np.exp(-np.logaddexp(0, -log_odds))
