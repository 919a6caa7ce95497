"""Cover tree index for a block of vectors, with dual-tree traversal for similarity search.

Vectors are normalized and compared by Euclidean distance, which is a metric and decreases as cosine
similarity increases. Each level covers the points with balls of half the previous level's radius.
Levels are nested: a node's point is also its first child. The leaf level contains every point.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from lotwise.llm.batches import run_starts, span_positions
from lotwise.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Covering radius of each level between the root (radius 2) and the leaves.
RADII = (1.0, 0.5, 0.25, 0.125)

_NODES_PER_BATCH = 128


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows in double precision, rescaling first to avoid overflow."""
    vectors = vectors.astype(np.float64)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    vectors = np.ldexp(vectors, -exponents)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


@dataclass(frozen=True)
class Level:
    """The nodes of one tree level.

    Node ``i`` is centred on point ``starts[i]`` and covers the points up to the next node's start.
    """

    starts: np.ndarray
    radii: np.ndarray


class CoverTree:
    """A cover tree whose points are stored in depth-first order, each with a row of ``labels``."""

    def __init__(self, vectors: np.ndarray, labels: np.ndarray, depths: np.ndarray):
        """``depths`` holds the first level at which each point is a node."""
        self._vectors = vectors
        self.labels = labels
        self._depths = depths
        self.units = normalize_vectors(vectors)
        self.levels = [self._level(depth) for depth in range(len(RADII) + 2)]

    @classmethod
    def build(cls, vectors: np.ndarray, labels: np.ndarray) -> "CoverTree":
        """Build the tree, splitting each node into children further apart than the next radius."""
        units = normalize_vectors(vectors)
        order = np.arange(len(units))
        depths = np.full(len(units), len(RADII) + 1, np.int8)
        depths[0] = 0
        for depth, radius in enumerate(RADII, 1):
            for start, stop in pairwise([*np.flatnonzero(depths < depth), len(units)]):
                if stop - start > 1:
                    children = _greedy_cover(units[order[start:stop]], radius)
                    child_order = np.argsort(children, kind="stable")
                    order[start:stop] = order[start:stop][child_order]
                    depths[start + run_starts(children[child_order])[1:]] = depth
        return cls(vectors[order], labels[order], depths)

    @classmethod
    def from_bytes(cls, data: bytes) -> "CoverTree":
        """Deserialize a tree written by ``to_bytes``."""
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize the tree as a NumPy archive."""
        stream = io.BytesIO()
        np.savez(stream, vectors=self._vectors, labels=self.labels, depths=self._depths)
        return stream.getvalue()

    def children(self, depth: int, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of the given nodes' children in the next level."""
        bounds = np.append(self.levels[depth].starts, len(self.units))
        child_starts = self.levels[depth + 1].starts
        starts = child_starts.searchsorted(bounds[nodes])
        stops = child_starts.searchsorted(bounds[nodes + 1])
        return span_positions(starts, stops - starts)

    def _level(self, depth: int) -> Level:
        is_node = self._depths <= depth
        starts = np.flatnonzero(is_node)
        covered = np.flatnonzero(~is_node)
        ancestors = starts.searchsorted(covered) - 1
        distances = np.linalg.norm(
            self.units[covered] - self.units[starts[ancestors]], axis=1
        )
        radii = np.zeros(len(starts))
        np.maximum.at(radii, ancestors, distances)
        return Level(starts, radii)


def threshold_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (left indices, right indices, cosines) batches for all pairs at or above the threshold.

    Both trees are traversed together. A node pair is pruned when its centres are further apart
    than the threshold distance plus both covering radii. Adjacent left nodes are processed as a
    batch against the union of their candidate right nodes. A self-join yields each pair only
    once.
    """
    max_distance = float(cosine_to_distance(threshold))
    stack = [(0, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        depth, left_nodes, right_nodes = stack.pop()
        left_level = left.levels[depth]
        right_level = right.levels[depth]
        right_units = right.units[right_level.starts[right_nodes]]
        right_balls = _as_columns(right_units, right_level.radii[right_nodes])
        for start in range(0, len(left_nodes), _NODES_PER_BATCH):
            left_batch = left_nodes[start : start + _NODES_PER_BATCH]
            left_units = left.units[left_level.starts[left_batch]]
            if depth > len(RADII):
                cosines = left_units @ right_units.T
                dedup_mask = (
                    left_batch[:, None] < right_nodes if left is right else True
                )
                rows, columns = np.nonzero((cosines >= threshold) & dedup_mask)
                yield left_batch[rows], right_nodes[columns], cosines[rows, columns]
                continue
            overlaps = _touching(
                left_units, left_level.radii[left_batch] + max_distance, right_balls
            )
            if left is right:
                overlaps &= left_batch[:, None] <= right_nodes
            if (has_overlap := overlaps.any(axis=1)).any():
                right_children = right.children(
                    depth, right_nodes[overlaps[has_overlap].any(axis=0)]
                )
                stack.append(
                    (
                        depth + 1,
                        left.children(depth, left_batch[has_overlap]),
                        right_children,
                    )
                )


def all_within(left: CoverTree, right: CoverTree, threshold: float) -> bool:
    """Check whether the covering radii alone guarantee that every pair exceeds the threshold."""
    root_distance = np.linalg.norm(left.units[0] - right.units[0])
    upper_bound = root_distance + left.levels[0].radii[0] + right.levels[0].radii[0]
    return upper_bound < cosine_to_distance(threshold) - 1e-6


def _as_columns(units: np.ndarray, radii: np.ndarray) -> np.ndarray:
    return np.column_stack([units, radii, radii**2 / 2]).astype(np.float32).T


def _touching(
    units: np.ndarray, radii: np.ndarray, other_balls: np.ndarray
) -> np.ndarray:
    """Return a boolean matrix indicating which pairs of balls intersect.

    |u - v| <= r + s is equivalent to u.v + r*s + s^2/2 >= 1 - r^2/2, a single matrix product.
    Single precision is sufficient because the margin exceeds the worst-case rounding error.
    """
    balls = np.column_stack([units, radii, np.ones(len(units))]).astype(np.float32)
    margin = 16 * balls.shape[1] * np.finfo(np.float32).eps
    return (
        balls @ other_balls >= (1 - radii**2 / 2 - margin).astype(np.float32)[:, None]
    )


def _greedy_cover(units: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to the first centre within ``radius``, or make it a new centre."""
    assignments = np.full(len(units), -1)
    for start in range(0, len(units), _NODES_PER_BATCH):
        points = start + np.flatnonzero(
            assignments[start : start + _NODES_PER_BATCH] < 0
        )
        within_radius = units[points] @ units[start:].T >= 1 - radius**2 / 2
        remaining = assignments[start:]
        for point, cover_mask in zip(points, within_radius, strict=True):
            if assignments[point] < 0:
                remaining[cover_mask & (remaining < 0)] = point
    return assignments
