"""A balanced k-d tree over distinct 2D points, backed by NumPy arrays.

Nodes use binary heap indexing: the root is 1, and node n has children 2n and 2n + 1.
"""

from dataclasses import dataclass

import numpy as np


def norms(vectors: np.ndarray) -> np.ndarray:
    """Return the Euclidean norms along the last axis."""
    return np.sqrt(
        vectors[..., 0] * vectors[..., 0] + vectors[..., 1] * vectors[..., 1]
    )


def _bounds(low: np.ndarray, high: np.ndarray, node: np.ndarray, num_nodes: int):
    mins = np.full((num_nodes, 2), np.inf)
    maxs = np.full((num_nodes, 2), -np.inf)
    for axis in (0, 1):
        np.minimum.at(mins[:, axis], node, low[:, axis])
        np.maximum.at(maxs[:, axis], node, high[:, axis])
    return mins, maxs


@dataclass(frozen=True)
class BoundingBoxes:
    """The axis-aligned bounding box of each node's subtree."""

    depth: int
    low: np.ndarray
    high: np.ndarray

    def within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired point and leaf indices where the leaf's box is within the search radius."""
        index = np.arange(len(points))
        node = np.ones(len(points), dtype=np.int64)
        for _ in range(self.depth):
            index = np.repeat(index, 2)
            node = (2 * node[:, None] + [0, 1]).ravel()
            gaps = np.maximum(
                self.low[node] - points[index], points[index] - self.high[node]
            )
            in_range = norms(np.maximum(gaps, 0)) <= radii[index]
            index, node = index[in_range], node[in_range]
        return index, node - 2**self.depth


@dataclass(frozen=True)
class KdTree:
    """Stores each internal node's split axis and pivot, the first point of its right subtree."""

    depth: int
    axis: np.ndarray
    pivot: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, min_leaf_size: int) -> "KdTree":
        """Split at the median of the widest axis while leaves keep `min_leaf_size` or more points."""
        depth = max(0, (len(points) // min_leaf_size).bit_length() - 1)
        tree = cls(depth, np.zeros(2**depth, dtype=np.int64), np.zeros((2**depth, 2)))
        node = np.ones(len(points), dtype=np.int64)
        for level in range(depth):
            level_nodes = np.arange(2**level, 2 ** (level + 1))
            low, high = _bounds(points, points, node - level_nodes[0], len(level_nodes))
            tree.axis[level_nodes] = (high - low).argmax(axis=1)
            primary, secondary = tree._turned(points, node)
            order = np.lexsort((secondary, primary, node))
            sizes = np.bincount(node)[level_nodes]
            tree.pivot[level_nodes] = points[order[np.cumsum(sizes) - (sizes + 1) // 2]]
            node = tree._children(points, node)
        return tree

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based leaf index of each point."""
        node = np.ones(len(points), dtype=np.int64)
        for _ in range(self.depth):
            node = self._children(points, node)
        return node - 2**self.depth

    def boxes(
        self, leaf: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> BoundingBoxes:
        """Compute every node's bounding box from the points or boxes in the given leaves."""
        low, high = _bounds(low, high, leaf + 2**self.depth, 2 ** (self.depth + 1))
        for level in reversed(range(self.depth)):
            level_nodes = np.arange(2**level, 2 ** (level + 1))
            low[level_nodes] = np.minimum(
                low[2 * level_nodes], low[2 * level_nodes + 1]
            )
            high[level_nodes] = np.maximum(
                high[2 * level_nodes], high[2 * level_nodes + 1]
            )
        return BoundingBoxes(self.depth, low, high)

    def _turned(self, points: np.ndarray, node: np.ndarray) -> np.ndarray:
        """Return each point's coordinates, reordered so that its node's split axis comes first."""
        return np.where(self.axis[node, None] == 0, points, points[:, ::-1]).T

    def _children(self, points: np.ndarray, node: np.ndarray) -> np.ndarray:
        # Break ties on the secondary coordinate so that collinear points still split evenly.
        primary, secondary = self._turned(points, node)
        split, tiebreak = self._turned(self.pivot[node], node)
        return 2 * node + (
            (primary > split) | ((primary == split) & (secondary >= tiebreak))
        )
