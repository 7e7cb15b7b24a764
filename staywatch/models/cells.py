"""Spatial partitioning of a feature space into k-d tree cells, used to prune nearest neighbour search."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np

# Conservative bound on the relative rounding error from rotating a point or expanding a squared distance.
ROUNDING_TOLERANCE = 1e-12

# Squaring values above HUGE may overflow. Multiplying by SHRINK is exact and scales any finite value below HUGE.
HUGE, SHRINK = 1e150, 2.0**-530


class KDTreeCells:
    """A k-d tree whose leaf cells cover the whole space and hold roughly equal numbers of training points.

    Built by recursively splitting at the median of the principal axis with the largest spread (Bentley, 1975).
    Coordinates beyond :data:`HUGE` are clipped. Clipping can only reduce the distance to a cell,
    so a radius search never misses one.
    """

    def __init__(self, points: np.ndarray, min_cells: float) -> None:
        self.count = 2 ** math.ceil(math.log2(max(min_cells, 1)))
        self._centre = np.array(
            [np.median(column.clip(-HUGE, HUGE)) for column in points.T]
        )
        self._rotation = self._principal_axes(points)
        self._axis, self._cut = np.zeros(self.count, int), np.zeros(self.count)
        stack = [(1, self._rotate(points))]
        while stack:
            node, node_points = stack.pop()
            if node < self.count and len(node_points):
                self._axis[node] = axis = _widest_axis(node_points)
                self._cut[node] = np.median(node_points[:, axis])
                is_above = node_points[:, axis] > self._cut[node]
                stack += [
                    (2 * node, node_points[~is_above]),
                    (2 * node + 1, node_points[is_above]),
                ]

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the cell that contains each point."""
        rotated = self._rotate(points)
        rows = np.arange(len(points))
        node = np.ones(len(points), int)
        for _ in range(self.count.bit_length() - 1):
            node = 2 * node + (rotated[rows, self._axis[node]] > self._cut[node])
        return node - self.count

    def within(
        self, points: np.ndarray, radius: np.ndarray, probes: int | None = None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield cell ids, each with the indices of the points that are within their ``radius`` of the cell.

        If ``probes`` is set, a point with a finite radius is limited to that many cells, approximately the closest.
        """
        rotated = self._rotate(points)
        rows = np.arange(len(points))
        with np.errstate(over="ignore"):
            sq_radius = np.square(
                radius + ROUNDING_TOLERANCE * (radius + np.abs(rotated).sum(axis=1))
            )
        if probes is not None:
            probe_rows = rows[np.isfinite(radius)]
            rows = rows[~np.isfinite(radius)]
            cells, lower_bounds = self._closest(rotated[probe_rows], probes)
            point_idx, probe_idx = np.nonzero(
                lower_bounds <= sq_radius[probe_rows, None]
            )
            yield from (
                (cell, probe_rows[point_idx[indices]])
                for cell, indices in group_indices_by_key(
                    cells[point_idx, probe_idx]
                ).items()
            )
        stack = [(1, rows, np.zeros_like(rotated[rows]))] if len(rows) else []
        while stack:
            node, rows, axis_dists = stack.pop()
            if node >= self.count:
                yield node - self.count, rows
                continue
            axis = self._axis[node]
            split_offset = rotated[rows, axis] - self._cut[node]
            parent_dist = axis_dists[:, axis].copy()
            for child, child_dist in (
                (2 * node, split_offset),
                (2 * node + 1, -split_offset),
            ):
                axis_dists[:, axis] = np.maximum(parent_dist, child_dist)
                in_range = (
                    np.einsum("ij,ij->i", axis_dists, axis_dists) <= sq_radius[rows]
                )
                if in_range.any():
                    stack.append((child, rows[in_range], axis_dists[in_range]))

    def _closest(
        self, rotated: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Beam-search for the cells with the lowest split-crossing cost. Also return squared distance lower bounds."""
        nodes, costs, lower_bounds = np.ones((len(rotated), 1), int), *np.zeros(
            (2, len(rotated), 1)
        )
        for _ in range(self.count.bit_length() - 1):
            split_offset = (
                np.take_along_axis(rotated, self._axis[nodes], axis=1)
                - self._cut[nodes]
            )
            nodes = np.hstack(
                [2 * nodes + (split_offset > 0), 2 * nodes + (split_offset <= 0)]
            )
            costs = np.hstack([costs, costs + split_offset**2])
            lower_bounds = np.hstack(
                [lower_bounds, np.maximum(lower_bounds, split_offset**2)]
            )
            top_idx = np.argsort(costs, axis=1, kind="stable")[:, :beam_width]
            nodes, costs, lower_bounds = (
                np.take_along_axis(values, top_idx, axis=1)
                for values in (nodes, costs, lower_bounds)
            )
        return nodes - self.count, lower_bounds

    def _principal_axes(self, points: np.ndarray) -> np.ndarray:
        directions = self._offsets(points)
        directions /= np.maximum(directions.max(axis=1), -directions.min(axis=1)).clip(
            np.finfo(float).tiny
        )[:, None]
        return np.linalg.eigh(directions.T @ directions)[1]

    def _offsets(self, points: np.ndarray) -> np.ndarray:
        offsets = points.clip(-HUGE, HUGE)
        offsets -= self._centre
        return offsets

    def _rotate(self, points: np.ndarray) -> np.ndarray:
        return self._offsets(points) @ self._rotation


def _widest_axis(points: np.ndarray) -> int:
    deviations = points - points.mean(axis=0)
    return np.abs(deviations, out=deviations).sum(axis=0).argmax()


def group_indices_by_key(keys: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct key to the indices at which it occurs."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return dict(zip(unique_keys.tolist(), np.split(order, starts[1:])))


class SearchBlock:
    """A searchable block of reference points that fits in one task's memory.

    Pairs in which either side exceeds :data:`HUGE` are searched separately, on scaled-down coordinates.
    """

    QUERIES_AT_ONCE = 2_048

    # Maximum number of queries whose candidate pairs are buffered together, and of pairs buffered before pruning.
    QUERIES_PER_PASS = 10_000
    WAITING_PAIRS = 500_000

    def __init__(self, points: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        self.points = points
        self.ids = ids
        self.labels = labels
        self._by_size = group_indices_by_key(_is_huge(points))
        self._spaces = {
            (is_huge, is_huge): _CellIndex(points, indices, is_huge)
            for is_huge, indices in self._by_size.items()
        }

    def nearest(
        self, queries: np.ndarray, k: int, radius: np.ndarray, probes: int | None = None
    ) -> tuple[np.ndarray, ...]:
        """Find the ``k`` nearest points to each query, limited to its ``radius`` and its ``probes`` cells.

        Returns the query index, point index, squared distance and overflow of each pair, sorted by query, distance
        and id. The overflow is a tie-breaker for pairs whose squared distance is infinite, and is 0 otherwise.
        """
        results = [self._best(queries, np.zeros(0, int), np.zeros(0, int), k)]
        for is_huge_query, query_rows in group_indices_by_key(
            _is_huge(queries)
        ).items():
            # All ordinary points may tie in distance from a huge query, so process huge queries in small batches.
            for rows in np.array_split(
                query_rows,
                math.ceil(
                    len(query_rows) / (8 if is_huge_query else self.QUERIES_PER_PASS)
                ),
            ):
                cell_indexes = [
                    self._space(is_huge, is_huge or is_huge_query)
                    for is_huge in self._by_size
                ]
                pairs = chain.from_iterable(
                    cell_index.pairs(queries[rows], k, radius[rows], probes)
                    for cell_index in cell_indexes
                )
                results.append(
                    self._best_so_far(
                        queries,
                        (
                            (rows[query_idx], point_idx)
                            for query_idx, point_idx in pairs
                        ),
                        k,
                    )
                )
        results = list(map(np.concatenate, zip(*results)))
        order = np.argsort(results[0], kind="stable")
        return tuple(column[order] for column in results)

    def _space(self, is_huge: bool, downscale: bool) -> _CellIndex:
        if (is_huge, downscale) not in self._spaces:
            self._spaces[is_huge, downscale] = _CellIndex(
                self.points, self._by_size[is_huge], downscale
            )
        return self._spaces[is_huge, downscale]

    def _best_so_far(
        self,
        queries: np.ndarray,
        pairs: Iterable[tuple[np.ndarray, np.ndarray]],
        k: int,
    ) -> tuple[np.ndarray, ...]:
        """Apply :meth:`_best` incrementally to bound memory, since a distant query may pair with every point."""
        buffer = [(np.zeros(0, int), np.zeros(0, int))]
        n_pending = 0
        for query_idx, point_idx in pairs:
            buffer.append((query_idx, point_idx))
            if (n_pending := n_pending + len(point_idx)) > self.WAITING_PAIRS:
                buffer = [
                    self._best(queries, *map(np.concatenate, zip(*buffer)), k)[:2]
                ]
                n_pending = 0
        return self._best(queries, *map(np.concatenate, zip(*buffer)), k)

    def _best(
        self, queries: np.ndarray, query_idx: np.ndarray, point_idx: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        sq_dists, overflow = np.zeros((2, len(query_idx)))
        with np.errstate(over="ignore"):
            for axis in range(queries.shape[1]):
                sq_dists += np.square(
                    queries[query_idx, axis] - self.points[point_idx, axis]
                )
        is_inf = np.isinf(sq_dists)
        overflow[is_inf] = np.square(
            queries[query_idx[is_inf]] * SHRINK
            - self.points[point_idx[is_inf]] * SHRINK
        ).sum(axis=1)
        order = np.lexsort((self.ids[point_idx], overflow, sq_dists, query_idx))
        top_idx = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < k
        ]
        return (
            query_idx[top_idx],
            point_idx[top_idx],
            sq_dists[top_idx],
            overflow[top_idx],
        )


def _is_huge(points: np.ndarray) -> np.ndarray:
    return np.abs(points).max(axis=1) > HUGE


class _CellIndex:
    """A k-d tree index with small cells over a subset of a block's points."""

    CELL_POINTS = 256

    # Maximum distances per matrix product. Points that no split separates, e.g. due to a fill value, can skew a cell.
    DISTANCES_AT_ONCE = SearchBlock.QUERIES_AT_ONCE * CELL_POINTS

    def __init__(
        self, points: np.ndarray, indices: np.ndarray, downscale: bool
    ) -> None:
        self._chosen = indices
        self._scale = SHRINK if downscale else 1.0
        self.points = (
            points[indices] * self._scale
            if downscale or len(indices) < len(points)
            else points
        )
        self._cells = KDTreeCells(self.points, len(indices) / self.CELL_POINTS)
        self._members = group_indices_by_key(self._cells.home(self.points))

    def pairs(
        self, queries: np.ndarray, k: int, radius: np.ndarray, probes: int | None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate (query, point) index pairs, searching each query's own cell first to tighten its radius."""
        queries = queries * self._scale
        query_cells = self._cells.home(queries)
        sq_radius = np.square(radius * self._scale) * (1 + ROUNDING_TOLERANCE)
        for cell, rows in group_indices_by_key(query_cells).items():
            yield from self._candidates(cell, queries, rows, k, sq_radius)
        for cell, rows in self._cells.within(
            queries, np.sqrt(sq_radius + np.finfo(float).tiny), probes
        ):
            yield from self._candidates(
                cell, queries, rows[query_cells[rows] != cell], k, sq_radius
            )

    def _candidates(
        self,
        cell: int,
        queries: np.ndarray,
        query_rows: np.ndarray,
        k: int,
        sq_radius: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a cell's candidate pairs, found by matrix multiplication. Tightens ``sq_radius`` in place."""
        if cell not in self._members:
            return
        members = self._members[cell]
        origin = self.points[members[0]]
        points = self.points[members] - origin
        point_sq_norms = np.square(points).sum(axis=1)
        batch_size = min(
            SearchBlock.QUERIES_AT_ONCE,
            math.ceil(self.DISTANCES_AT_ONCE / len(members)),
        )
        for start in range(0, len(query_rows), batch_size):
            rows = query_rows[start : start + batch_size]
            shifted_queries = queries[rows] - origin
            query_sq_norms = np.square(shifted_queries).sum(axis=1)
            partial_dists = shifted_queries @ (-2 * points.T)
            partial_dists += point_sq_norms
            tolerance = (
                ROUNDING_TOLERANCE * (query_sq_norms + point_sq_norms.max())
                + np.finfo(float).tiny
            )
            is_candidate = (
                partial_dists <= (sq_radius[rows] + tolerance - query_sq_norms)[:, None]
            )
            if len(
                prune_idx := np.flatnonzero(np.count_nonzero(is_candidate, axis=1) >= k)
            ):
                kth_dist = (
                    np.partition(partial_dists[prune_idx], k - 1, axis=1)[:, k - 1]
                    + tolerance[prune_idx]
                )
                sq_radius[rows[prune_idx]] = np.minimum(
                    sq_radius[rows[prune_idx]],
                    np.maximum(kth_dist + query_sq_norms[prune_idx], 0),
                )
                is_candidate[prune_idx] &= (
                    partial_dists[prune_idx]
                    <= (kth_dist + tolerance[prune_idx])[:, None]
                )
            query_idx, point_idx = np.divmod(np.flatnonzero(is_candidate), len(members))
            yield rows[query_idx], self._chosen[members[point_idx]]
