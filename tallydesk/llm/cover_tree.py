"""Cover trees over unit vectors, with a dual-tree traversal that finds all close pairs.

Each node is a ball centered on one of the points. Its children cover it with balls of half the
radius, whose centers are separated by more than that half radius; the first child shares the
parent's center. A pair of nodes can be pruned if the distance between their centers exceeds the
search radius plus both covering radii (Beygelzimer, Kakade and Langford, 2006; Curtin et al.,
2013). Each tree indexes the points of a single task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from tallydesk.llm.batches import concat_ranges

# Upper bound on the floating-point error of a distance computed from a cosine similarity.
TOLERANCE = 1e-6

_NODE_BATCH_SIZE = 128


def cosine_to_euclidean(cosines: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarities between unit vectors to Euclidean distances."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


class CoverTree:
    """An array-backed cover tree, rooted at node 0.

    Node ``n`` covers a ball of radius ``radii[n]`` around point ``centers[n]``. Its children are
    the ``fanouts[n]`` nodes starting at index ``firsts[n]``. A leaf has itself as its only child.
    """

    def __init__(self, points: np.ndarray) -> None:
        self.points = points
        nodes, radii, first_child_ids, fanouts = [np.arange(len(points))], [], [], []
        for node_id, members in enumerate(nodes):
            radius, children = self._split(members) if len(members) > 1 else (0.0, [])
            radii.append(radius)
            first_child_ids.append(len(nodes) if children else node_id)
            fanouts.append(len(children) or 1)
            nodes += children
        self.centers = np.array([members[0] for members in nodes])
        self.radii, self.firsts, self.fanouts = map(
            np.array, (radii, first_child_ids, fanouts)
        )

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the children of the given nodes as a flat array."""
        return concat_ranges(self.firsts[nodes], self.fanouts[nodes])

    def _split(self, members: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Return the covering radius around ``members[0]`` and each child's members, center first.

        Levels at which the node would have itself as its only child are skipped.
        """
        points = self.points[members]
        min_distances = cosine_to_euclidean(points @ points[0])
        radius = float(min_distances.max())
        if radius < TOLERANCE:
            return radius, list(members[:, None])
        child_radius = 2.0 ** (math.ceil(math.log2(radius) - TOLERANCE) - 1)
        assignments = np.zeros(len(members), np.int64)
        while len(
            centers := np.flatnonzero(min_distances > child_radius)[:_NODE_BATCH_SIZE]
        ):
            is_too_close = np.tril(
                cosine_to_euclidean(points[centers] @ points[centers].T)
                <= child_radius,
                -1,
            ).any(axis=1)
            centers = centers[~is_too_close]
            cosines = points @ points[centers].T
            distances = cosine_to_euclidean(cosines.max(axis=1))
            assignments = np.where(
                distances < min_distances, centers[cosines.argmax(axis=1)], assignments
            )
            min_distances = np.minimum(min_distances, distances)
        order = np.lexsort((assignments != np.arange(len(members)), assignments))
        return radius, np.split(
            members[order], np.flatnonzero(np.diff(assignments[order])) + 1
        )


def find_close_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of ``(left point indices, right point indices, cosine similarities)``.

    Each pair with a similarity of at least ``min_cosine`` appears exactly once.
    """
    search_radius = cosine_to_euclidean(min_cosine) + TOLERANCE
    stack = [(np.array([0]), np.array([0]))]
    while stack:
        left_nodes, right_nodes = stack.pop()
        left_centers = left.centers[left_nodes]
        right_centers = right.centers[right_nodes]
        cosines = left.points[left_centers] @ right.points[right_centers].T
        rows, columns = _find_overlapping_balls(
            cosines, left.radii[left_nodes], search_radius + right.radii[right_nodes]
        )
        is_left_leaf = (left.fanouts[left_nodes] == 1)[rows]
        is_leaf_pair = is_left_leaf & (right.fanouts[right_nodes] == 1)[columns]
        cosines = cosines[rows, columns]
        is_match = is_leaf_pair & (cosines >= min_cosine)
        yield left_centers[rows[is_match]], right_centers[columns[is_match]], cosines[
            is_match
        ]

        # Batch the left leaves. This is safe: a leaf cannot match the children of a node it pruned.
        if (needs_descent := is_left_leaf & ~is_leaf_pair).any():
            right_children = right.children(
                right_nodes[np.bincount(columns[needs_descent]).nonzero()]
            )
            stack.append(
                (left_nodes[np.bincount(rows[needs_descent]).nonzero()], right_children)
            )
        internal_rows, group_starts = np.unique(rows[~is_left_leaf], return_index=True)
        for row, candidates in zip(
            internal_rows,
            np.split(right_nodes[columns[~is_left_leaf]], group_starts[1:]),
        ):
            left_children = left.children(left_nodes[row : row + 1])
            right_children = right.children(candidates)
            left_children = left_children[np.argsort(left.radii[left_children])]
            for start in range(0, len(left_children), _NODE_BATCH_SIZE):
                stack.append(
                    (left_children[start : start + _NODE_BATCH_SIZE], right_children)
                )


def _find_overlapping_balls(
    cosines: np.ndarray, row_radii: np.ndarray, column_radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of overlapping balls, given the cosines between centers."""
    radius_sums = row_radii[:, None] + column_radii if row_radii.any() else column_radii
    return np.divmod(
        np.flatnonzero(cosines >= 1 - radius_sums**2 / 2), len(column_radii)
    )
