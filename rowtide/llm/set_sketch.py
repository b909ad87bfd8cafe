"""SetSketch registers (Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog", 2021).

Each set element generates a sequence of exponentially spaced points, each assigned to a register.
A register stores its minimum point, quantized to a decreasing 16-bit logarithmic scale. The sketch
of a union is therefore the register-wise maximum, and the fraction of equal registers in two
sketches approximates the Jaccard similarity of their sets.
"""

import numpy as np

from rowtide.llm.arrays import GOLDEN_GAMMA, RaggedArray, combine_hashes, mix64

# The paper's b, a and q + 1 for two-byte registers, sufficient for sets of up to 10^18 elements.
BASE = 1.001
RATE = 20.0
MAX_REGISTER_VALUE = 2**16 - 1

_MAX_POINTS_PER_STEP = 64
_SIMILARITY_GRID = np.linspace(0, 1, 41)


def compute_sketches(sets: RaggedArray, n_registers: int) -> np.ndarray:
    """Return one row of registers per set of 64-bit hashes. An empty set has all-zero registers."""
    min_points = np.full((len(sets), n_registers), np.inf)
    elements = sets.values
    set_indices = sets.owners()
    last_points = np.zeros(len(sets.values))
    n_drawn = 0
    while len(elements):
        n_points = min(max(n_drawn // 2, 1), _MAX_POINTS_PER_STEP)
        draws = mix64(
            elements
            + GOLDEN_GAMMA
            * np.arange(n_drawn, n_drawn + n_points, dtype=np.uint64)[:, None]
        )
        points = last_points - np.cumsum(
            np.log(((draws >> 16).view(np.int64) + 0.5) * 2.0**-48), axis=0
        )
        registers = (draws & 0xFFFF).view(np.int64) * n_registers >> 16
        np.minimum.at(
            min_points.ravel(),
            (set_indices * n_registers + registers).ravel(),
            points.ravel(),
        )
        # Drop an element once its points are too large to update any register of its set.
        active = np.flatnonzero(points[-1] < min_points.max(axis=1)[set_indices])
        elements = elements[active]
        set_indices = set_indices[active]
        last_points = points[-1][active]
        n_drawn += n_points
    values = np.floor(1 - np.log(min_points / (RATE * n_registers)) / np.log(BASE))
    return np.clip(values, 0, MAX_REGISTER_VALUE).astype(np.uint16)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


def band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one signed 64-bit hash per LSH band of consecutive registers in each sketch."""
    bands = sketches.reshape(len(sketches), n_bands, -1)
    keys = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for register in range(bands.shape[2]):
        keys = combine_hashes(keys, bands[:, :, register])
    return keys.view(np.int64)


def log_likelihoods(
    left: np.ndarray,
    right: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
    similarities: np.ndarray,
) -> np.ndarray:
    """Return the log-likelihood of each sketch pair (rows) under each candidate Jaccard similarity (columns).

    Uses the counts of greater, smaller and equal registers. Combined with the set cardinalities,
    these are more informative than MinHash's match count alone.
    """
    left_share = (left_sizes / (left_sizes + right_sizes))[:, None]
    n_greater, n_less = (
        np.count_nonzero(mask, axis=1)[:, None] for mask in (left > right, left < right)
    )

    def probability_greater(share: np.ndarray) -> np.ndarray:
        exclusive_share = np.maximum(share - (1 - share) * similarities, 1e-12)
        return -np.log1p(-exclusive_share * (BASE - 1) / BASE) / np.log(BASE)

    p_greater = probability_greater(left_share)
    p_less = probability_greater(1 - left_share)
    p_equal = np.maximum(1 - p_greater - p_less, 1e-12)
    log_probs = (
        n_greater * np.log(p_greater)
        + n_less * np.log(p_less)
        + (left.shape[-1] - n_greater - n_less) * np.log(p_equal)
    )
    size_ratios = np.minimum(left_sizes, right_sizes) / np.maximum(
        left_sizes, right_sizes
    )
    return np.where(similarities <= size_ratios[:, None] + 1e-9, log_probs, -np.inf)


def estimate_similarity(
    left: np.ndarray,
    right: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's maximum-likelihood Jaccard similarity and a log-likelihood ratio, in nats.

    The ratio compares the estimate with the most likely similarity at or above ``threshold``.
    """
    similarities = np.append(_SIMILARITY_GRID, threshold)
    log_probs = log_likelihoods(left, right, left_sizes, right_sizes, similarities)
    log_likelihood_ratios = log_probs.max(axis=1) - log_probs[
        :, similarities >= threshold
    ].max(axis=1)
    return similarities[log_probs.argmax(axis=1)], log_likelihood_ratios
