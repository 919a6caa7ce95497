"""A task-local spatial index for exact nearest-neighbour search."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lotwise.session import register_pickle_by_value

register_pickle_by_value(__name__)

_FAN_OUT = 8
_NODES_PER_BATCH = 1 << 12
_NO_RANK = np.iinfo(np.int64).max


class _Level(NamedTuple):
    """One tree level: box corners indexed by (axis, node, child), and each child's minimum rank."""

    low: np.ndarray
    high: np.ndarray
    rank: np.ndarray


class BoxTree:
    """A balanced bounding-box tree with vectorized queries.

    Uses weighted Manhattan (L1) distance, with ties going to the lower rank. A point is stored as
    a zero-size box. Coordinates are passed as one array per axis.
    """

    def __init__(
        self, low: np.ndarray, high: np.ndarray, rank: np.ndarray, weights: np.ndarray
    ):
        self._weights, self._count = weights, len(rank)
        self._slots = _spatial_order(
            np.clip(low / 2 + high / 2, -1e100, 1e100) * weights[:, None]
        )
        box_idx = self._slots % self._count
        low, high, rank = low[:, box_idx], high[:, box_idx], rank[box_idx]
        self._levels: list[_Level] = []
        while not self._levels or len(rank) > 1:
            shape = (len(weights), -1, min(_FAN_OUT, len(rank)))
            corners = (
                np.ascontiguousarray(corner).reshape(shape) for corner in (low, high)
            )
            level = _Level(*corners, rank.reshape(shape[1:]))
            self._levels.insert(0, level)
            low, high, rank = (
                level.low.min(axis=2),
                level.high.max(axis=2),
                level.rank.min(axis=1),
            )

    @classmethod
    def of_points(cls, points: np.ndarray, weights: np.ndarray) -> "BoxTree":
        """Build a tree over points, using each point's index as its rank."""
        return cls(points, points, np.arange(points.shape[1]), weights)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distance and rank of the box nearest to each query point."""
        distance, rank = self.near(points)
        for point_idx, _, leaf_distance, leaf_rank in self._leaves_within(
            points, distance, rank
        ):
            rank[point_idx[leaf_distance < distance[point_idx]]] = _NO_RANK
            np.minimum.at(distance, point_idx, leaf_distance)
            is_nearest = leaf_distance == distance[point_idx]
            np.minimum.at(rank, point_idx[is_nearest], leaf_rank[is_nearest])
        return distance, rank

    def near(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Approximate ``nearest`` with a single greedy descent, without backtracking."""
        node_idx = np.zeros(points.shape[1], dtype=np.int64)
        for level in self._levels:
            distances, ranks = self._to_children(level, node_idx, points)
            distance = distances.min(axis=1)
            ranks[distances > distance[:, None]] = _NO_RANK
            node_idx = node_idx * ranks.shape[1] + ranks.argmin(axis=1)
        return distance, ranks.min(axis=1)

    def within(
        self, points: np.ndarray, max_distance: np.ndarray, max_rank: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (point, box) index batches for boxes within each point's (distance, rank) bound."""
        for point_idx, leaf_idx, _, _ in self._leaves_within(
            points, max_distance, max_rank
        ):
            not_padding = self._slots[leaf_idx] < self._count
            yield point_idx[not_padding], self._slots[leaf_idx[not_padding]]

    def _leaves_within(
        self, points: np.ndarray, max_distance: np.ndarray, max_rank: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (point, leaf, distance, rank) batches. Bounds may be tightened between batches."""
        stack = _split_into_batches(
            0, np.arange(len(max_rank)), np.zeros(len(max_rank), dtype=np.int64)
        )
        while stack:
            depth, point_idx, node_idx = stack.pop()
            distances, ranks = self._to_children(
                self._levels[depth], node_idx, points[:, point_idx]
            )
            bound = max_distance[point_idx, None]
            row, child = np.nonzero(
                (distances < bound)
                | ((distances == bound) & (ranks <= max_rank[point_idx, None]))
            )
            point_idx = point_idx[row]
            node_idx = node_idx[row] * ranks.shape[1] + child
            if depth + 1 < len(self._levels):
                stack += _split_into_batches(depth + 1, point_idx, node_idx)
            else:
                yield point_idx, node_idx, distances[row, child], ranks[row, child]

    def _to_children(
        self, level: _Level, node_idx: np.ndarray, points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower bounds on distance and rank for each child subtree of the given nodes."""
        ranks = level.rank.take(node_idx, axis=0)
        distances = np.zeros(ranks.shape)
        with np.errstate(over="ignore"):
            for axis, weight in enumerate(self._weights):
                value = points[axis, :, None]
                low, high = level.low[axis].take(node_idx, axis=0), level.high[
                    axis
                ].take(node_idx, axis=0)
                distances += weight * np.abs(
                    np.minimum(np.maximum(value, low), high) - value
                )
        return distances, ranks


def coordinates(table: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Return the given columns as one array of doubles per axis."""
    return np.array([table[name].to_numpy() for name in columns], dtype=float)


def with_nearest(
    probes: pa.Table, points: pa.Table, tree: BoxTree, axes: Sequence[str]
) -> pa.Table:
    """Return each ``probe`` with the ``distance`` and ``point`` of its nearest neighbour."""
    distance, rank = tree.nearest(coordinates(probes, axes))
    matches = {
        "probe": probes["probe"],
        "distance": distance,
        "point": points["point"].take(rank),
    }
    return pa.table(matches)


def _spatial_order(centres: np.ndarray) -> np.ndarray:
    """Order boxes by repeated median splits along the highest-variance axis, as in a k-d tree.

    The boxes are first padded to a power of two, with slot n mapping to box n modulo the box count.
    """
    count = centres.shape[1]
    depth = (count - 1).bit_length()
    slots = np.arange(1 << depth)
    for level in range(depth):
        nodes = slots.reshape(1 << level, -1)
        if nodes.shape[1] <= _FAN_OUT:
            break
        values = centres.take(nodes % count, axis=1)
        split_values = values[values.std(axis=2).argmax(axis=0), np.arange(len(nodes))]
        split_order = split_values.argpartition(nodes.shape[1] // 2, axis=1)
        slots = np.take_along_axis(nodes, split_order, axis=1).ravel()
    return slots


def _split_into_batches(
    depth: int, point_idx: np.ndarray, node_idx: np.ndarray
) -> list[tuple]:
    starts = range(0, len(point_idx), _NODES_PER_BATCH)
    return [
        (depth, point_idx[s : s + _NODES_PER_BATCH], node_idx[s : s + _NODES_PER_BATCH])
        for s in starts
    ]
