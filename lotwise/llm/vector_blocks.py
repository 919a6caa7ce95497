"""Executor-side operations on blocks of vectors: cell assignment, indexing and similarity joins."""

import io
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa

from lotwise.llm.batches import Batches, run_starts
from lotwise.llm.cover_tree import (
    CoverTree,
    all_within,
    cosine_to_distance,
    threshold_pairs,
    normalize_vectors,
)
from lotwise.llm.storage import create_file, open_file
from lotwise.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The root cell contains all points. Child cells are named "<parent name>.<child index>".
ROOT = "0"

_ROWS_PER_BATCH = 1024
_NEIGHBOURS_PER_ROW = 8
_ROUNDING_TOLERANCE = 1e-6


def as_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Convert the vectors to matrix rows, right-padding shorter vectors with zeros."""
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), dimensions), values.dtype)
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = values
    return matrix


def select_farthest_centres(unit_vectors: np.ndarray, count: int) -> np.ndarray:
    """Select up to ``count`` centres by farthest-point sampling, forming one cover tree level."""
    selected = []
    max_cosines = np.full(len(unit_vectors), -np.inf)
    for _ in range(min(count, len(unit_vectors))):
        selected.append(max_cosines.argmin())
        max_cosines = np.maximum(max_cosines, unit_vectors @ unit_vectors[selected[-1]])
    return unit_vectors[selected]


@dataclass(frozen=True)
class Forest:
    """A hierarchy of cells with cover trees at the leaves, stored in a folder shared by executors.

    Each split cell has a file with its children's centres, covering radii and ``parts``, the number
    of blocks per child. Each block has one tree file. A child with 0 parts is split further.
    """

    folder: str
    dimensions: int
    threshold: float

    def store_centres(self, sample: pa.Table) -> pa.Table:
        """Select and save up to ``wanted`` centres from a sample of one ``cell``."""
        cell = sample["cell"][0].as_py()
        num_centres = sample["wanted"][0].as_py()
        vectors = as_matrix(
            sample.sort_by("node")["embedding"].combine_chunks(), self.dimensions
        )
        self._store_arrays(
            f"{cell}-centres",
            centres=select_farthest_centres(normalize_vectors(vectors), num_centres),
        )
        return pa.table({"cell": [cell]})

    def place_in_children(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Add the nearest ``child`` of each row's ``cell``, and the ``distance`` to its centre."""
        for batch in batches:
            cells = batch.column("cell").dictionary_encode()
            for start, stop in pairwise(
                [*run_starts(cells.indices.to_numpy()), len(batch)]
            ):
                centres = self._arrays(f"{cells[start].as_py()}-centres")["centres"]
                for offset in range(start, stop, _ROWS_PER_BATCH):
                    rows = batch[offset : min(offset + _ROWS_PER_BATCH, stop)]
                    vectors = as_matrix(rows.column("embedding"), self.dimensions)
                    cosines = normalize_vectors(vectors) @ centres.T
                    rows = rows.append_column(
                        "child", pa.array(cosines.argmax(axis=1), pa.int64())
                    )
                    yield rows.append_column(
                        "distance", pa.array(cosine_to_distance(cosines.max(axis=1)))
                    )

    def store_children(self, children: pa.Table) -> pa.Table:
        """Save traversal metadata for one ``cell``'s children and return the input unchanged."""
        cell = children["cell"][0].as_py()
        columns = {
            name: children[name].to_numpy() for name in ("child", "radius", "parts")
        }
        centres = self._arrays(f"{cell}-centres")["centres"][columns["child"]]
        self._store_arrays(f"{cell}-children", centres=centres, **columns)
        return children

    def index_block(self, rows: pa.Table) -> pa.Table:
        """Save a block's cover tree and list candidate blocks that sort at or after it by name."""
        block = rows["block"][0].as_py()
        rows = rows.sort_by("node")
        vectors = as_matrix(rows["embedding"].combine_chunks(), self.dimensions)
        tree = CoverTree.build(vectors, np.column_stack([rows["node"], rows["copies"]]))
        self._write(block, tree.to_bytes())
        candidates = (
            other for other in self._blocks_in_reach(ROOT, tree.units) if other >= block
        )
        chunks = list(iter(lambda: list(islice(candidates, _NEIGHBOURS_PER_ROW)), []))
        return pa.table({"block": [block] * len(chunks), "partners": chunks})

    def list_pairs(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield nodes ``a`` and ``b`` and their ``cosine`` for pairs at or above the threshold."""
        for left, right in self._meetings(batches):
            for left_idx, right_idx, cosines in threshold_pairs(
                left, right, self.threshold
            ):
                endpoints = {
                    "a": left.labels[left_idx, 0],
                    "b": right.labels[right_idx, 0],
                }
                yield pa.record_batch({**endpoints, "cosine": cosines})

    def sum_up_pairs(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield ``n_links`` and the component ``root`` of each linked ``node``, per block pair."""
        for left, right in self._meetings(batches):
            nodes, copies = np.concatenate([left.labels, right.labels]).T
            offset = 0 if left is right else len(left.labels)
            degrees = np.zeros(len(nodes), np.int64)
            roots = np.arange(len(nodes))
            if offset and all_within(left, right, self.threshold):
                degrees[:offset], degrees[offset:] = (
                    copies[offset:].sum(),
                    copies[:offset].sum(),
                )
                roots[:] = 0
            else:
                for left_idx, right_idx, _ in threshold_pairs(
                    left, right, self.threshold
                ):
                    np.add.at(degrees, left_idx, copies[right_idx + offset])
                    np.add.at(degrees, right_idx + offset, copies[left_idx])
                    roots = _union_components(roots, left_idx, right_idx + offset)
            summary = pa.record_batch(
                {"node": nodes, "n_links": degrees, "root": nodes[roots]}
            )
            yield summary.filter(degrees > 0)

    def _blocks_in_reach(self, cell: str, unit_vectors: np.ndarray) -> Iterator[str]:
        """Yield candidate blocks. A child is pruned if a point is too far outside its covering radius
        to match, or so much closer to another child's centre that all its matches must be too.
        """
        children = self._arrays(f"{cell}-children")
        masks = []
        search_radius = cosine_to_distance(self.threshold) + _ROUNDING_TOLERANCE
        for start in range(0, len(unit_vectors), _ROWS_PER_BATCH):
            distances = cosine_to_distance(
                unit_vectors[start : start + _ROWS_PER_BATCH] @ children["centres"].T
            )
            nearest = distances.min(axis=1, keepdims=True)
            masks.append(
                distances
                <= search_radius
                + np.minimum(children["radius"], nearest + search_radius)
            )
        for child, parts, in_range in zip(
            children["child"], children["parts"], np.vstack(masks).T
        ):
            if not in_range.any():
                continue
            if parts:
                yield from (f"{cell}.{child}-{part}" for part in range(parts))
            else:
                yield from self._blocks_in_reach(
                    f"{cell}.{child}", unit_vectors[in_range]
                )

    def _meetings(self, batches: Batches) -> Iterator[tuple[CoverTree, CoverTree]]:
        for batch in batches:
            for row in batch.to_pylist():
                tree = self._load(row["block"])
                for candidate in row["partners"]:
                    yield tree, (
                        tree if candidate == row["block"] else self._load(candidate)
                    )

    def _load(self, block: str) -> CoverTree:
        return CoverTree.from_bytes(self._read(block))

    def _arrays(self, name: str) -> dict[str, np.ndarray]:
        return dict(np.load(io.BytesIO(self._read(name))))

    def _store_arrays(self, name: str, **arrays: np.ndarray) -> None:
        stream = io.BytesIO()
        np.savez(stream, **arrays)
        self._write(name, stream.getvalue())

    def _read(self, name: str) -> bytes:
        with open_file(f"{self.folder}/{name}.npz") as file:
            return file.read()

    def _write(self, name: str, data: bytes) -> None:
        with create_file(f"{self.folder}/{name}.npz") as file:
            file.write(data)


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Union the given pairs and return each point's root, the smallest index in its component."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
