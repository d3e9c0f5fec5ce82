"""A cover tree that assigns integer points to their nearest codebook centroids, whole subtrees at a time.

A node is a ball around one of its points. Its children cover it with balls that are smaller by a constant factor,
their centres are more than that radius apart, and the first shares the parent's centre. Each subtree's points are
stored in a contiguous range, so their sum is the difference of two prefix sums. See Lang and Schubert,
"Accelerating k-Means Clustering with Cover Trees", 2023. Operations are vectorised over all nodes of a level.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from velotide.llm.batches import lengths_to_offsets

LEAF_SIZE = 32

_SHRINK_FACTOR = 1.3
# Points still uncovered after this many children are too scattered to assign together. They form one overflow leaf.
_MAX_CHILDREN = 24
_POINT_BATCH_SIZE = 512
# Well above the relative rounding error of a distance.
_TOLERANCE = 1e-9


class TreeLevel(NamedTuple):
    """One level's nodes as point ranges, each centred on its first point, with parent indexes into the level above."""

    starts: np.ndarray
    ends: np.ndarray
    parents: np.ndarray
    radii: np.ndarray
    is_leaf: np.ndarray


class CoverTree:
    """A cover tree over the rows of a non-empty integer matrix. Squared distances must fit in 63 bits."""

    def __init__(self, points: np.ndarray, leaf_points: int = LEAF_SIZE):
        values = points.astype(np.float64)
        order = np.arange(len(points))
        starts = np.array([0])
        ends = np.array([len(points)])
        parents = np.array([0])
        is_overflow = np.array([False])
        self.levels: list[TreeLevel] = []
        while len(starts):
            positions, nodes = _expand_ranges(starts, ends)
            members = values[order[positions]]
            sq_distances = _squared_norms(members - values[order[starts]][nodes])
            radii = np.sqrt(
                np.maximum.reduceat(
                    sq_distances, lengths_to_offsets(ends - starts)[:-1]
                )
            )
            is_leaf = is_overflow | (ends - starts <= leaf_points) | (radii == 0)
            self.levels.append(TreeLevel(starts, ends, parents, radii, is_leaf))

            is_internal = ~is_leaf[nodes]
            positions = positions[is_internal]
            nodes = nodes[is_internal]
            children = nodes * (_MAX_CHILDREN + 1) + _assign_children(
                members[is_internal], nodes, radii[nodes] / _SHRINK_FACTOR
            )
            order[positions] = order[positions[np.argsort(children, kind="stable")]]
            children, sizes = np.unique(children, return_counts=True)
            parents, child_indexes = np.divmod(children, _MAX_CHILDREN + 1)
            starts = positions[lengths_to_offsets(sizes)[:-1]]
            ends = starts + sizes
            is_overflow = child_indexes == _MAX_CHILDREN
        self.order = order.astype(np.int32)
        self.points = points[order].astype(
            np.min_scalar_type(-int(np.abs(points).max(initial=0)) - 1)
        )

    def nearest(self, centroids: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centroid, in input order. Ties go to the lowest index."""
        indexes = np.empty(len(self.order), np.int64)
        for starts, ends, labels in self.assign(centroids):
            positions, range_ids = _expand_ranges(starts, ends)
            indexes[self.order[positions]] = labels[range_ids]
        return indexes

    def totals(self, centroids: np.ndarray) -> np.ndarray:
        """Return one row per centroid: the sum of its assigned points, followed by their count."""
        prefix_sums = np.pad(
            np.cumsum(self.points, axis=0, dtype=np.int64), [(1, 0), (0, 1)]
        )
        prefix_sums[:, -1] = np.arange(len(prefix_sums))
        starts, ends, labels = map(np.concatenate, zip(*self.assign(centroids)))
        by_label = np.argsort(labels)
        used_labels, offsets = np.unique(labels[by_label], return_index=True)
        totals = np.zeros((len(centroids), prefix_sums.shape[1]), np.int64)
        totals[used_labels] = np.add.reduceat(
            prefix_sums[ends[by_label]] - prefix_sums[starts[by_label]], offsets
        )
        return totals

    def assign(
        self, centroids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (starts, ends, labels) for ranges that partition the points, each sharing one nearest centroid.

        By the triangle inequality, a centroid can be pruned if its distance from a ball's centre exceeds the nearest
        centroid's by more than the diameter. Children inherit the remaining candidates, and a subtree with only one
        candidate is assigned as a whole.
        """
        candidates = np.zeros((1, len(centroids)), bool)
        candidates[0, np.unique(centroids, axis=0, return_index=True)[1]] = True
        ambiguous_nodes = np.array([0])
        for level in self.levels:
            nodes = np.flatnonzero(np.isin(level.parents, ambiguous_nodes))
            if not len(nodes):
                return
            starts, ends, parents, radii, is_leaf = (field[nodes] for field in level)
            candidates = candidates[np.searchsorted(ambiguous_nodes, parents)]
            candidate_ids = np.flatnonzero(candidates.any(axis=0))
            sq_distances = _squared_distances(
                self.points[starts], centroids[candidate_ids]
            )
            upper_bounds = (np.sqrt(sq_distances.min(axis=1)) + 2 * radii) * (
                1 + _TOLERANCE
            )
            candidates[:, candidate_ids] &= (
                sq_distances <= np.square(upper_bounds)[:, None]
            )

            is_resolved = (radii == 0) | (np.count_nonzero(candidates, axis=1) == 1)
            yield starts[is_resolved], ends[is_resolved], candidate_ids[
                sq_distances[is_resolved].argmin(axis=1)
            ]
            leaf_mask = ~is_resolved & is_leaf
            internal_mask = ~is_resolved & ~is_leaf
            yield from self._compare(
                starts[leaf_mask], ends[leaf_mask], candidates[leaf_mask], centroids
            )
            ambiguous_nodes = nodes[internal_mask]
            candidates = candidates[internal_mask]

    def _compare(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        candidates: np.ndarray,
        centroids: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Assign the points of ambiguous leaves individually, comparing each batch with its leaves' candidates."""
        positions, leaves = _expand_ranges(starts, ends)
        for start in range(0, len(positions), _POINT_BATCH_SIZE):
            batch = positions[start : start + _POINT_BATCH_SIZE]
            leaf_ids = leaves[start : start + _POINT_BATCH_SIZE]
            candidate_ids = np.flatnonzero(
                candidates[leaf_ids[0] : leaf_ids[-1] + 1].any(axis=0)
            )
            yield batch, batch + 1, candidate_ids[
                _squared_distances(self.points[batch], centroids[candidate_ids]).argmin(
                    axis=1
                )
            ]


def _assign_children(
    points: np.ndarray, nodes: np.ndarray, child_radii: np.ndarray
) -> np.ndarray:
    """Return each point's child index within its node. The first uncovered point becomes the next child's centre."""
    children = np.full(len(points), _MAX_CHILDREN)
    uncovered = np.arange(len(points))
    for child in range(_MAX_CHILDREN):
        if not len(uncovered):
            break
        is_first = np.diff(nodes[uncovered], prepend=-1) != 0
        centres = uncovered[is_first][np.cumsum(is_first) - 1]
        is_covered = _squared_norms(points[uncovered] - points[centres]) <= np.square(
            child_radii[uncovered]
        )
        children[uncovered[is_covered]] = child
        uncovered = uncovered[~is_covered]
    return children


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return every position in the given ranges, and the index of the range each belongs to."""
    range_ids = np.repeat(np.arange(len(starts)), ends - starts)
    return (
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(ends - starts)[:-1])[range_ids],
        range_ids,
    )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute exact pairwise squared distances, using float64 for speed when every intermediate fits in 53 bits."""
    max_abs = max(
        int(np.abs(points).max(initial=0)), int(np.abs(centroids).max(initial=0))
    )
    dtype = np.float64 if points.shape[1] * (2 * max_abs) ** 2 < 2**53 else np.int64
    points = points.astype(dtype)
    centroids = centroids.astype(dtype)
    sq_distances = points @ (-2 * centroids.T)
    sq_distances += _squared_norms(points)[:, None]
    sq_distances += _squared_norms(centroids)
    return sq_distances
