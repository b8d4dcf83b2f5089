"""NumPy k-means routines for the points within a single task, stored one point per row."""

import numpy as np

# `cost` is a cluster's sum of squared distances; `reach` is the squared distance to `farthest`.
CLUSTER_STATS_SCHEMA = """
    cluster int, size bigint, cost double, sums array<double>, reach double, farthest array<double>
"""

# A distance matrix with this many entries fits in the CPU cache.
_DISTANCES_PER_BATCH = 1 << 16


class ClusterStats:
    """Running statistics for the points assigned to each cluster centre."""

    def __init__(self, centres: np.ndarray):
        self._centres = centres
        self._sizes = np.zeros(len(centres), np.int64)
        self._costs, self._reach = np.zeros((2, len(centres)))
        self._sums, self._farthest = np.zeros((2, *centres.shape))

    def add(self, points: np.ndarray) -> None:
        """Update the statistics with a non-empty batch of points."""
        k = len(self._centres)
        labels, sq_distances = nearest_centres(points, self._centres)
        member_costs = np.where(labels == np.arange(k)[:, None], sq_distances, 0)
        self._sizes += np.bincount(labels, minlength=k)
        self._costs += member_costs.sum(axis=1)
        self._sums += _sums(points, labels, k)
        is_farther = member_costs.max(axis=1) > self._reach
        self._farthest[is_farther] = points[member_costs.argmax(axis=1)[is_farther]]
        self._reach[is_farther] = member_costs.max(axis=1)[is_farther]

    def rows(self) -> list[tuple]:
        """Return one `CLUSTER_STATS_SCHEMA` row per centre."""
        stats = self._sizes, self._costs, self._sums, self._reach, self._farthest
        return list(zip(range(len(self._centres)), *stats))


def nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and the squared distance to it."""
    batches = np.array_split(
        points, len(points) * len(centres) // _DISTANCES_PER_BATCH + 1
    )
    labels = np.concatenate(
        [_squared_distances(centres, batch).argmin(axis=1) for batch in batches]
    )
    return labels, ((points - centres[labels]) ** 2).sum(axis=1)


def init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Seed centres from weighted points with greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
    centre_indices = [rng.choice(len(weights), p=weights / weights.sum())]
    min_sq_distances = _squared_distances(points, points[centre_indices])[0]
    while len(centre_indices) < k:
        sampling_weights = (
            weights * min_sq_distances if min_sq_distances.any() else weights
        )
        candidates = rng.choice(
            len(weights),
            2 + int(np.log(k)),
            p=sampling_weights / sampling_weights.sum(),
        )
        candidate_sq_distances = np.minimum(
            min_sq_distances, _squared_distances(points, points[candidates])
        )
        best = (candidate_sq_distances @ weights).argmin()
        centre_indices.append(candidates[best])
        min_sq_distances = candidate_sq_distances[best]
    return points[centre_indices]


def run_lloyd_iterations(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Run Lloyd's algorithm on weighted points until convergence or `max_iterations`."""
    k = len(centres)
    weighted_points = points * weights[:, None]
    for _ in range(max_iterations):
        labels = _squared_distances(points, centres).argmin(axis=0)
        new_centres = means(
            _sums(weighted_points, labels, k), np.bincount(labels, weights, k), centres
        )
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    return centres


def means(sums: np.ndarray, sizes: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the mean of each cluster. Empty clusters keep their current centre."""
    return np.divide(sums, sizes[:, None], out=centres.copy(), where=sizes[:, None] > 0)


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, with one row per centre and one column per point."""
    return sum(
        (coords - centre_coords[:, None]) ** 2
        for coords, centre_coords in zip(points.T, centres.T)
    )


def _sums(points: np.ndarray, labels: np.ndarray, k: int) -> np.ndarray:
    return np.column_stack([np.bincount(labels, coords, k) for coords in points.T])
