"""Deterministic random sampling, where each value is a pure function of its keys.

Results are therefore reproducible across task retries and changes in partitioning.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_POISSON_BITS = 12


def random_bits(*keys: int | np.ndarray) -> np.ndarray:
    """Return 64 random bits for each combination of the integer keys, following NumPy broadcasting rules."""
    state = np.zeros(1, np.uint64)
    for key in keys:
        state = state + _INCREMENT + np.asarray(key, np.int64).view(np.uint64)
        state = (state ^ (state >> 30)) * _MULTIPLIERS[0]
        state = (state ^ (state >> 27)) * _MULTIPLIERS[1]
        state ^= state >> 31
    return state


def uniform(*keys: int | np.ndarray) -> np.ndarray:
    """Sample uniformly from [0, 1)."""
    return (random_bits(*keys) >> 11) * 2.0**-53


@lru_cache(maxsize=1024)
def _poisson_quantiles(mean: int) -> np.ndarray:
    half_width = 8 * math.isqrt(mean) + 8
    counts = np.arange(max(mean - half_width, 0), mean + half_width)
    log_mass = np.concatenate([[0.0], np.cumsum(np.log(mean / counts[1:]))])
    cumulative_mass = np.cumsum(np.exp(log_mass - log_mass.max()))
    quantile_levels = (np.arange(2**_POISSON_BITS) + 0.5) / 2**_POISSON_BITS
    return counts[
        np.searchsorted(cumulative_mass, quantile_levels * cumulative_mass[-1])
    ]


def poisson(mean: int, *keys: int | np.ndarray) -> np.ndarray:
    """Sample the total Poisson bootstrap weight of ``mean`` rows. ``mean`` must be at least 1."""
    return _poisson_quantiles(mean)[
        (random_bits(*keys) >> (64 - _POISSON_BITS)).view(np.int64)
    ]
