"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn, Schmidt, 2015).

Each hash function rotates a vector and returns the nearest signed axis. The random rotation is
approximated by three rounds of random sign flips and a fast Hadamard transform.
"""

from dataclasses import dataclass

import numpy as np

from rollbook.llm.arrays import splitmix64

# Use a fixed number of rotated coordinates so that recall is nearly independent of the dimension.
_AXES = 64
_ROTATION_ROUNDS = 3


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to columns of power-of-two length."""
    dimension, num_vectors = columns.shape
    for level in range(dimension.bit_length() - 1):
        halves = columns.reshape(-1, 2, num_vectors << level)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(dimension, num_vectors) / dimension**0.5


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH with `tables` tables, each using `hashes` hash functions and `probes` buckets per vector.

    Each extra hash function multiplies the bucket count by 128. Add tables or probes to recover
    the lost recall.
    """

    tables: int = 6
    hashes: int = 3
    probes: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            1 <= self.tables <= 128
            and 1 <= self.hashes <= 8
            and 1 <= self.probes <= _AXES
        ):
            raise ValueError(
                f"up to 128 tables, 8 hashes and {_AXES} probes are possible"
            )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each row's bucket and its neighbours' most likely buckets in every table."""
        num_vectors, dimension = vectors.shape
        padded = np.zeros(
            (max(_AXES, 1 << (dimension - 1).bit_length()), num_vectors), np.float32
        )
        padded[:dimension] = vectors.T
        return np.hstack([self._probe(padded, table) for table in range(self.tables)])

    def _probe(self, padded: np.ndarray, table: int) -> np.ndarray:
        """Return the `probes` lowest-cost bucket keys for each vector in one table.

        A key's cost is the sum of squared magnitude gaps between its axes and the nearest axes.
        """
        num_vectors = padded.shape[1]
        keys = np.full((num_vectors, 1), table)
        costs = np.zeros((num_vectors, 1))
        for hash_index in range(table * self.hashes, (table + 1) * self.hashes):
            rotated = self._rotate(padded, hash_index)[:_AXES].T
            axes = np.argsort(-abs(rotated), kind="stable")[:, : self.probes]
            values = np.take_along_axis(rotated, axes, 1)
            vertices = 2 * axes + (values < 0)
            gaps = abs(values[:, :1]) - abs(values)
            keys = (keys[:, :, None] * 2 * _AXES + vertices[:, None]).reshape(
                num_vectors, -1
            )
            costs = (costs[:, :, None] + gaps[:, None] ** 2).reshape(num_vectors, -1)
            best = np.argsort(costs, kind="stable")[:, : self.probes]
            keys = np.take_along_axis(keys, best, 1)
            costs = np.take_along_axis(costs, best, 1)
        return keys

    def _rotate(self, columns: np.ndarray, hash_index: int) -> np.ndarray:
        counters = np.arange(_ROTATION_ROUNDS * len(columns), dtype=np.uint64)
        sign_bits = (
            splitmix64(counters + ((self.seed << 12) + hash_index + 1 << 32)) & 1
        )
        for signs in (1 - 2 * sign_bits.astype(np.float32)).reshape(
            _ROTATION_ROUNDS, -1, 1
        ):
            columns = hadamard_transform(columns * signs)
        return columns
