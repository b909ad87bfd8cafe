"""Cross-polytope hashing (Andoni et al., "Practical and optimal LSH for angular distance", 2015).

A unit vector is randomly rotated and hashed to the nearest signed axis. The rotation is approximated
by three rounds of random sign flips, each followed by a fast Hadamard transform.
"""

from dataclasses import dataclass

import numpy as np

_ROUNDS = 3
_SCORES_PER_BATCH = 2_000_000


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """Hashes vectors into tables of ``2 ** bits`` buckets. The vector ``width`` must be a power of two.

    A bucket ID concatenates the axis indices of several polytopes. The last polytope uses only as
    many dimensions as the remaining bits can encode.
    """

    width: int
    bits: int
    seed: int = 0

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return the bucket ID of each vector."""
        buckets = np.zeros(len(vectors), np.int64)
        for projections in self._closeness(vectors, table):
            buckets = buckets * projections.shape[1] + projections.argmax(axis=1)
        return buckets

    def probes(self, vectors: np.ndarray, table: int, n_probes: int) -> np.ndarray:
        """Return the ``n_probes`` buckets whose axes are nearest to each vector, nearest first."""
        n_probes = min(n_probes, 2**self.bits)
        probes = np.empty((len(vectors), n_probes), np.int64)
        batch_size = max(
            1, _SCORES_PER_BATCH // (n_probes * min(n_probes, 2 * self.width))
        )
        for start in range(0, len(vectors), batch_size):
            batch = vectors[start : start + batch_size]
            scores = np.zeros((len(batch), 1))
            buckets = np.zeros((len(batch), 1), np.int64)
            for projections in self._closeness(batch, table):
                axis_scores, axes = _top_k(projections, n_probes)
                scores, top_indices = _top_k(
                    (scores[:, :, None] + axis_scores[:, None]).reshape(len(batch), -1),
                    n_probes,
                )
                candidates = (
                    buckets[:, :, None] * projections.shape[1] + axes[:, None]
                ).reshape(len(batch), -1)
                buckets = np.take_along_axis(candidates, top_indices, axis=1)
            probes[start : start + batch_size] = buckets
        return probes

    def _closeness(self, vectors: np.ndarray, table: int) -> list[np.ndarray]:
        """Return the inner products of the rotated vectors with the signed axes of each polytope in a table."""
        bits_per_polytope = self.width.bit_length()
        projections = []
        for bit_offset in range(0, self.bits, bits_per_polytope):
            signs = np.random.default_rng([self.seed, table, bit_offset]).choice(
                [-1, 1], (_ROUNDS, self.width, 1)
            )
            rotated = np.array(vectors.T, np.float32, order="C")
            for sign_flips in signs.astype(np.float32):
                rotated = hadamard_transform(rotated * sign_flips)
            coordinates = rotated[
                : 2 ** (min(bits_per_polytope, self.bits - bit_offset) - 1)
            ].T
            projections.append(np.hstack([coordinates, -coordinates]))
        return projections


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column."""
    width, n_columns = columns.shape
    for level in range(width.bit_length() - 1):
        halves = columns.reshape(width >> level + 1, 2, n_columns << level)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(width, n_columns) * width**-0.5


def _top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    indices = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(scores, indices, axis=1), indices
