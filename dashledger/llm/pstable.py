"""P-stable LSH (Datar et al., 2004) with query-directed multiprobe (Lv et al., 2007)."""

import heapq
from dataclasses import dataclass

import numpy as np

# Candidate perturbations generated per probe. They are ordered by expected score, then reranked for each query.
_CHOICE = 3


@dataclass(frozen=True)
class HashTables:
    """LSH tables that each bucket points by several hashes ``floor((a . x + b) / width)`` with Gaussian ``a``.

    The arrays are indexed by table, then by hash. A bucket key is a random linear combination of its hash values.
    """

    directions: np.ndarray
    shifts: np.ndarray
    key_factors: np.ndarray

    @classmethod
    def draw(
        cls, dimension: int, tables: int, hashes: int, width: float, seed: int
    ) -> "HashTables":
        """Generate random hash tables. The result is deterministic for the given arguments."""
        rng = np.random.default_rng(seed)
        return cls(
            rng.standard_normal((tables, hashes, dimension)) / width,
            rng.random((tables, hashes)),
            rng.integers(-(1 << 63), 1 << 63, (tables, hashes)),
        )

    def _positions(self, points: np.ndarray) -> np.ndarray:
        return np.einsum("pd,thd->pth", points, self.directions) + self.shifts

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """Return the bucket keys, indexed by point and table."""
        return (
            np.floor(self._positions(points)).astype(np.int64) * self.key_factors
        ).sum(axis=2)

    def probes(
        self, points: np.ndarray, perturbations: np.ndarray, num_probes: int
    ) -> np.ndarray:
        """Return up to ``num_probes`` bucket keys per point and table, most likely to contain a neighbour first.

        That probability decreases with the sum of squared distances to the boundaries that a perturbation crosses.
        """
        fractional_parts = self._positions(points) % 1
        distances = np.minimum(fractional_parts, 1 - fractional_parts)
        order = np.argsort(distances, axis=2)
        distances = np.take_along_axis(distances, order, axis=2)
        key_steps = np.take_along_axis(
            np.where(fractional_parts < 0.5, -1, 1) * self.key_factors, order, axis=2
        )
        scores = (
            np.concatenate([distances, 1 - distances[..., ::-1]], axis=2) ** 2
            @ perturbations.T
        )
        key_deltas = (
            np.concatenate([key_steps, -key_steps[..., ::-1]], axis=2) @ perturbations.T
        )
        top_probes = np.argsort(scores, axis=2, kind="stable")[..., :num_probes]
        return self.buckets(points)[..., None] + np.take_along_axis(
            key_deltas, top_probes, axis=2
        )

    def perturbations(self, num_probes: int) -> np.ndarray:
        """Generate candidate perturbation sets for ``num_probes`` probes, starting with the empty set.

        Each row is a 0/1 mask of the bucket boundaries to cross. Boundaries are numbered from nearest to farthest, so
        ``j`` and ``2 * num_hashes - 1 - j`` are opposite each other and cannot both be crossed. Applying shift and
        expand to the lowest-scoring set on a min-heap enumerates all sets in score order.
        """
        num_hashes = self.shifts.shape[1]
        ranks = np.arange(1, num_hashes + 1)
        near_scores = ranks * (ranks + 1) / (4 * (num_hashes + 1) * (num_hashes + 2))
        expected = np.concatenate(
            [near_scores, (1 - ranks / (num_hashes + 1) + near_scores)[::-1]]
        )
        valid_sets, heap = [()], [(expected[0], (0,))]
        while heap and len(valid_sets) < _CHOICE * num_probes:
            score, boundaries = heapq.heappop(heap)
            if not any(2 * num_hashes - 1 - j in boundaries for j in boundaries):
                valid_sets.append(boundaries)
            if (next_idx := boundaries[-1] + 1) < 2 * num_hashes:
                heapq.heappush(
                    heap,
                    (
                        score + expected[next_idx] - expected[boundaries[-1]],
                        (*boundaries[:-1], next_idx),
                    ),
                )
                heapq.heappush(
                    heap, (score + expected[next_idx], (*boundaries, next_idx))
                )
        return np.array(
            [
                [j in boundaries for j in range(2 * num_hashes)]
                for boundaries in valid_sets
            ],
            dtype=np.int64,
        )
