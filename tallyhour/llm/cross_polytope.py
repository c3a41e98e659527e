"""Cross-polytope locality-sensitive hashing (LSH) with multi-probe ordering (Andoni et al., 2015)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MIN_DIMENSIONS = 32
_BUCKETS_PER_BATCH = 1 << 18

# Three rounds of sign flips, each followed by a Hadamard transform, approximate a random rotation.
_NUM_TRANSFORMS = 3


@dataclass(frozen=True)
class CrossPolytopeTables:
    """LSH tables that bucket a vector by its nearest signed axes after pseudo-random rotations."""

    # Shape: (hash functions, transforms, tables, dimensions).
    signs: np.ndarray
    # Number of axes used by each hash function in a table.
    axes: tuple[int, ...]

    @classmethod
    def draw(
        cls, dimensions: int, tables: int, bits: int, seed: int
    ) -> CrossPolytopeTables:
        """Sample tables of `2**bits` buckets, using at least one full hash function. The last may use fewer axes."""
        padded_dims = max(1 << (dimensions - 1).bit_length(), _MIN_DIMENSIONS)
        num_full_hashes, remaining_bits = divmod(
            max(bits, padded_dims.bit_length()), padded_dims.bit_length()
        )
        axes = (padded_dims,) * num_full_hashes + (
            (1 << remaining_bits - 1,) if remaining_bits else ()
        )
        shape = len(axes), _NUM_TRANSFORMS, tables, padded_dims
        return cls(np.random.default_rng(seed).choice(np.float32([-1, 1]), shape), axes)

    @property
    def count(self) -> int:
        return self.signs.shape[2]

    @property
    def total_buckets(self) -> int:
        return self.count * int(np.prod([2 * num_axes for num_axes in self.axes]))

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's bucket in every table. Bucket ids are unique across tables."""
        buckets = np.tile(np.arange(self.count), (len(vectors), 1))
        for projection in self._nearness(vectors):
            buckets = buckets * projection.shape[2] + projection.argmax(axis=2)
        return buckets

    def probes(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return the `k` buckets across all tables most likely to hold each unit vector's neighbours, best first.

        A bucket's cost increases as the vector's projection onto its axes decreases.
        """
        batch_size = max(_BUCKETS_PER_BATCH // (self.count * k), 1)
        return np.vstack(
            [
                self._best_buckets(vectors[i : i + batch_size], k)
                for i in range(0, len(vectors), batch_size)
            ]
        )

    def _best_buckets(self, vectors: np.ndarray, k: int) -> np.ndarray:
        shape = len(vectors), self.count, -1
        buckets = np.tile(np.arange(self.count), (len(vectors), 1)).reshape(shape)
        costs = np.zeros(buckets.shape, np.float32)
        for projection in self._nearness(vectors):
            vertices = np.broadcast_to(np.arange(projection.shape[2]), projection.shape)
            vertex_costs, vertices = _select_lowest_cost(
                projection.max(axis=2, keepdims=True) - projection, vertices, k
            )
            # The combination of the i-th and j-th best candidates is dominated by i * j - 1 others.
            min_ranks = np.outer(
                np.arange(costs.shape[2]) + 1, np.arange(vertex_costs.shape[2]) + 1
            )
            prefix_idx, vertex_idx = np.nonzero(min_ranks <= k)
            candidates = (
                buckets[..., prefix_idx] * projection.shape[2]
                + vertices[..., vertex_idx]
            )
            costs, buckets = _select_lowest_cost(
                costs[..., prefix_idx] + vertex_costs[..., vertex_idx], candidates, k
            )
        return _select_lowest_cost(
            costs.reshape(len(vectors), -1), buckets.reshape(len(vectors), -1), k
        )[1]

    def _nearness(self, vectors: np.ndarray) -> list[np.ndarray]:
        """For each hash function, project each rotated vector onto every signed axis in every table."""
        projections = []
        for signs, num_axes in zip(self.signs, self.axes):
            rotated = np.zeros((signs.shape[2], self.count, len(vectors)), np.float32)
            rotated[: vectors.shape[1]] = vectors.T[:, None, :]
            for flips in signs:
                rotated = hadamard_transform(rotated * flips.T[:, :, None])
            projections.append(
                np.concatenate([rotated[:num_axes], -rotated[:num_axes]]).T
            )
        return projections


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform along axis 0, whose length must be a power of two."""
    size, result = len(values), values.copy()
    for level in range(size.bit_length() - 1):
        pairs = result.reshape(1 << level, 2, -1)
        pairs[:, 0], pairs[:, 1] = pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]
    return result / size**0.5


def _select_lowest_cost(
    costs: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(costs, axis=-1, kind="stable")[..., :k]
    return np.take_along_axis(costs, order, -1), np.take_along_axis(ids, order, -1)
