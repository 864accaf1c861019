"""Cross-polytope locality-sensitive hashing (LSH) with fast pseudo-rotations and multiprobe.

See Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, "Practical and optimal LSH for angular
distance" (2015). A vector is rotated by three rounds of random signs and a Hadamard transform, and
hashed to the nearest signed axis. A table's bucket id concatenates several such hashes; the last
one uses fewer axes, so that the number of buckets can be any power of two.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_ROUNDS = 3


def bits_per_polytope(dimension: int) -> int:
    """Return the bits needed to encode a signed axis, after padding vectors to a power of two."""
    return (dimension - 1).bit_length() + 1


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Compute the orthonormal Walsh-Hadamard transform of each column in ``O(n log n)`` time."""
    size, n_columns = columns.shape
    result = np.ascontiguousarray(columns / size**0.5)
    for level in range(size.bit_length() - 1):
        pairs = result.reshape(size >> (level + 1), 2, n_columns << level)
        difference = pairs[:, 0] - pairs[:, 1]
        pairs[:, 0] += pairs[:, 1]
        pairs[:, 1] = difference
    return result


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Hashes a vector's direction into ``n_tables`` independent tables of ``2 ** n_bits`` buckets."""

    dimension: int
    n_bits: int
    n_tables: int
    seed: int = 0

    @property
    def n_buckets(self) -> int:
        return 1 << self.n_bits

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket id of each non-zero vector in each table."""
        unit_vectors = self._unit_columns(vectors)
        buckets = np.zeros((len(vectors), self.n_tables), np.int64)
        for table in range(self.n_tables):
            for cosines in self._closeness(unit_vectors, table):
                buckets[:, table] = buckets[:, table] * len(cosines) + cosines.argmax(
                    axis=0
                )
        return buckets + self._first_buckets()

    def probes(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the top ``n_probes`` buckets per vector and table, ranked by axis similarity."""
        unit_vectors = self._unit_columns(vectors)
        probes = []
        for table in range(self.n_tables):
            top_scores = np.zeros((len(vectors), 1))
            buckets = np.zeros((len(vectors), 1), np.int64)
            for cosines in self._closeness(unit_vectors, table):
                scores = (top_scores[:, :, None] + cosines.T[:, None, :]).reshape(
                    len(vectors), -1
                )
                top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :n_probes]
                prefix_idx, axis = np.divmod(top_idx, len(cosines))
                top_scores = np.take_along_axis(scores, top_idx, axis=1)
                buckets = (
                    np.take_along_axis(buckets, prefix_idx, axis=1) * len(cosines)
                    + axis
                )
            probes.append(buckets)
        return np.stack(probes, axis=1) + self._first_buckets()[:, None]

    def _first_buckets(self) -> np.ndarray:
        """Return each table's bucket offset, which makes bucket ids unique across tables."""
        return np.arange(self.n_tables, dtype=np.int64) << self.n_bits

    def _unit_columns(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        padded = np.zeros(
            (1 << (bits_per_polytope(self.dimension) - 1), len(vectors)), np.float32
        )
        padded[: self.dimension] = scaled.T / np.linalg.norm(scaled, axis=1)
        return padded

    def _closeness(self, unit_vectors: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """Yield the cosine similarities of signed axes and vectors for each polytope in a table."""
        rng = np.random.default_rng([self.seed, table])
        polytope_bits = bits_per_polytope(self.dimension)
        for used_bits in range(0, self.n_bits, polytope_bits):
            rotated = unit_vectors
            for signs in rng.choice(
                np.float32([-1, 1]), (_ROUNDS, len(unit_vectors), 1)
            ):
                rotated = hadamard_transform(rotated * signs)
            axes = rotated[: 1 << (min(self.n_bits - used_bits, polytope_bits) - 1)]
            yield np.concatenate([axes, -axes])
