"""Vector index centroids: balanced clustering and graph-based nearest-centroid search.

All points are L2-normalized, so the largest dot product corresponds to the smallest distance.
"""

from __future__ import annotations

import numpy as np

from staywatch.llm.arrays import distinct

# Each centroid links to its NEAR_LINKS nearest neighbours, and to FAR_LINKS in each successively downsampled subset.
NEAR_LINKS, FAR_LINKS, THINNING = 32, 3, 4

# Maximum number of search entry points, and the beam width.
ENTRIES, BEAM = 128, 16

# Distance ratios are relative to the centroid at this rank. The nearest one may cover just a few near-duplicates of
# the query, and a ratio large enough for such queries would make all other queries scan most inverted lists.
LOCAL_SCALE_RANK = 4

# Lower bound on distances. Smaller values are rounding noise and would inflate distance ratios.
MIN_DISTANCE = 1e-3

# Limit on the number of dot products held in memory at once.
MAX_MATRIX_CELLS = 1 << 22


def l2_normalize(points: np.ndarray) -> np.ndarray:
    """Scale each row to unit length. Zero rows stay zero."""
    return points / np.maximum(np.linalg.norm(points, axis=-1, keepdims=True), 1e-30)


def cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, MIN_DISTANCE**2))


def local_scale(distances: np.ndarray) -> np.ndarray:
    """Return the :data:`LOCAL_SCALE_RANK`-th smallest distance in each row."""
    return np.sort(distances, axis=1)[:, :LOCAL_SCALE_RANK][:, -1]


def fit_balanced_centroids(
    points: np.ndarray, n_clusters: int, seed: int
) -> np.ndarray:
    """Fit up to ``n_clusters`` centroids with similar cluster sizes, ordered so that close ones tend to be adjacent.

    Clusters are initialized by recursive bisection with balanced 2-means, then refined by a few
    k-means iterations that penalize oversized clusters.
    """
    centroids = np.array(
        _bisect_points(points, n_clusters, np.random.default_rng(seed))
    )
    penalty = np.ones(len(centroids), np.float32)
    for _ in range(4):
        chunks = np.array_split(
            points, len(points) * len(centroids) // MAX_MATRIX_CELLS + 1
        )
        assignments = np.concatenate(
            [((1 - chunk @ centroids.T) * penalty).argmin(axis=1) for chunk in chunks]
        )
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        sizes = np.bincount(assignments, minlength=len(centroids))
        centroids, penalty = l2_normalize(sums[sizes > 0]), (
            penalty * (sizes / sizes.mean()) ** 0.03
        )[sizes > 0].astype("f4")
    return centroids


def _bisect_points(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    if n_clusters == 1:
        return [l2_normalize(points.mean(axis=0))]
    split_index = len(points) * (n_clusters // 2) // n_clusters
    direction = rng.standard_normal(points.shape[1], np.float32)
    for _ in range(4):
        lower, upper = np.split(
            points[np.argpartition(points @ direction, split_index)], [split_index]
        )
        direction = upper.mean(axis=0) - lower.mean(axis=0)
    return _bisect_points(lower, n_clusters // 2, rng) + _bisect_points(
        upper, n_clusters - n_clusters // 2, rng
    )


class CentroidGraph:
    """A navigable graph over the centroids. Queries are searched in batches, so each hop is vectorized."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        subset = np.arange(len(centroids))
        # Link the centroids in a ring so that every one is reachable.
        links = [
            np.roll(subset, -1)[:, None],
            self._nearest_among(subset, NEAR_LINKS + 1),
        ]
        while len(subset) > ENTRIES:
            subset = subset[::THINNING]
            links.append(self._nearest_among(subset, FAR_LINKS))
        self.entries = subset
        self.links = np.sort(np.hstack(links), axis=1).astype(np.int32)
        # Replace duplicate links with self-loops, which the search always skips as already seen.
        rows, columns = np.nonzero(np.diff(self.links, axis=1) == 0)
        self.links[rows, columns] = rows

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's :data:`BEAM` approximate nearest centroids and distances, using best-first search."""
        beam_width = min(BEAM, len(self.centroids))
        seen = np.zeros((len(points), len(self.centroids)), bool)
        beam = np.zeros((len(points), beam_width), np.int64)
        cosines = np.full((len(points), beam_width), -np.inf, np.float32)
        unexpanded = np.zeros((len(points), beam_width), bool)
        active = np.arange(len(points))
        candidates = np.tile(self.entries, (len(points), 1))
        while len(active):
            is_new = ~seen[active[:, None], candidates]
            seen[active[:, None], candidates] = True
            candidate_cosines = np.full(candidates.shape, -np.inf, np.float32)
            candidate_cosines[is_new] = self._cosines(
                points, active[np.nonzero(is_new)[0]], candidates[is_new]
            )
            top_k = np.argsort(
                -np.hstack([cosines[active], candidate_cosines]), axis=1, kind="stable"
            )[:, :beam_width]
            for state, update in (
                (beam, candidates),
                (cosines, candidate_cosines),
                (unexpanded, is_new),
            ):
                state[active] = np.take_along_axis(
                    np.hstack([state[active], update]), top_k, axis=1
                )
            active = active[unexpanded[active].any(axis=1)]
            next_index = unexpanded[active].argmax(axis=1)
            unexpanded[active, next_index] = False
            candidates = self.links[beam[active, next_index]]
        return beam, cosine_to_euclidean(cosines)

    def within(self, points: np.ndarray, ratio: float) -> np.ndarray:
        """Return a point-by-centroid mask of the centroids within ``ratio`` times each point's :func:`local_scale`."""
        beam, distances = self.nearest(points)
        n_centroids = len(self.centroids)
        radius = local_scale(distances) * ratio
        seen, in_range = np.zeros((2, len(points) * n_centroids), bool)
        frontier = (np.arange(len(points))[:, None] * n_centroids + beam).ravel()
        seen[frontier], in_range[frontier] = (
            True,
            (distances <= radius[:, None]).ravel(),
        )
        while len(frontier):
            candidates = (
                (frontier - frontier % n_centroids)[:, None]
                + self.links[frontier % n_centroids]
            ).ravel()
            candidates = distinct(candidates[~seen[candidates]])
            point_ids, centroid_ids = np.divmod(candidates, n_centroids)
            frontier = candidates[
                cosine_to_euclidean(self._cosines(points, point_ids, centroid_ids))
                <= radius[point_ids]
            ]
            seen[candidates] = in_range[frontier] = True
        return in_range.reshape(len(points), n_centroids)

    def _cosines(
        self, points: np.ndarray, point_ids: np.ndarray, centroid_ids: np.ndarray
    ) -> np.ndarray:
        chunks = np.array_split(
            np.arange(len(point_ids)),
            len(point_ids) * points.shape[1] // MAX_MATRIX_CELLS + 1,
        )
        return np.concatenate(
            [
                np.vecdot(points[point_ids[chunk]], self.centroids[centroid_ids[chunk]])
                for chunk in chunks
            ]
        )

    def _nearest_among(self, subset: np.ndarray, k: int) -> np.ndarray:
        k, targets = min(k, len(subset)), self.centroids[subset].T
        chunks = np.array_split(
            self.centroids, len(self.centroids) * len(subset) // MAX_MATRIX_CELLS + 1
        )
        return subset[
            np.vstack(
                [
                    np.argpartition(-chunk @ targets, k - 1)[:, :k].copy()
                    for chunk in chunks
                ]
            )
        ]
