"""Executor-side shingle operations: MinHash sketching, collision counting and pair verification."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lotwise.llm.batches import (
    Batches,
    lengths_to_bounds,
    run_starts,
    iter_sorted_groups,
    span_positions,
    span_sums,
    iter_text_batches,
)
from lotwise.llm.words import splitmix64, split_words, window_hashes
from lotwise.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A bitmask of signature coordinates fits in one 64-bit long.
SIGNATURE_LENGTH = 64

_SHINGLES_PER_BATCH = 2048
_ROWS_PER_BATCH = 64


def shingle_sets(texts: pa.StringArray, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words has one shingle, and a text with no words has none.
    """
    words, bounds = split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    counts = np.diff(bounds)
    vocabulary = encoded.dictionary.cast(pa.binary()).to_pylist()
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
    # Zero-pad each text so that a short one still fills a window.
    starts = bounds[:-1] + width * np.arange(len(texts))
    padded = np.zeros(len(words) + width * len(texts), np.uint64)
    padded[span_positions(starts, counts)] = word_hashes[encoded.indices.to_numpy()]
    windows = splitmix64(window_hashes(padded, width))
    for start, count in zip(starts.tolist(), counts.tolist(), strict=True):
        hashes = np.sort(windows[start : start + max(count - width + 1, min(count, 1))])
        yield hashes[run_starts(hashes)]


def compute_sketches(
    batches: Batches, width: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with ``n_shingles``, a 128-bit set ``digest`` and a MinHash ``signature``.

    Each signature entry is the set's minimum under one permutation, with the coordinate index in
    its lowest bits, so the entry also serves as its posting list key.
    """
    coordinates = np.arange(SIGNATURE_LENGTH, dtype=np.uint64)
    multipliers = (
        splitmix64(splitmix64(np.array([seed])) + coordinates) | np.uint64(1)
    )[:, None]
    for batch, texts in iter_text_batches(batches):
        sets = list(shingle_sets(texts, width))
        minhashes = np.full(
            (len(sets), SIGNATURE_LENGTH), np.iinfo(np.uint64).max, np.uint64
        )
        for row, hashes in zip(minhashes, sets, strict=True):
            for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
                permuted = multipliers * hashes[start : start + _SHINGLES_PER_BATCH]
                np.minimum(row, permuted.min(axis=1), out=row)
        entries = (
            (minhashes * np.uint64(SIGNATURE_LENGTH) + coordinates)
            .view(np.int64)
            .ravel()
        )
        signatures = pa.FixedSizeListArray.from_arrays(entries, SIGNATURE_LENGTH)
        yield (
            batch.drop_columns("text")
            .append_column("n_shingles", pa.array(map(len, sets), pa.int64()))
            .append_column(
                "digest", pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
            )
            .append_column("signature", signatures.cast(pa.list_(pa.int64())))
        )


def serialize_sets(batches: Batches, width: int) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with ``shingles``, its shingle set serialized as bytes."""
    for batch, texts in iter_text_batches(batches):
        sets = pa.array(
            [hashes.tobytes() for hashes in shingle_sets(texts, width)], pa.binary()
        )
        yield batch.drop_columns("text").append_column("shingles", sets)


def count_collisions(batches: Batches, needed: int) -> Iterator[pa.RecordBatch]:
    """Find the nodes in each tile that collide with another in at least ``needed`` coordinates.

    Yields ``tile``, ``node``, ``component`` and ``partners``, the candidates to verify the node
    against. Pairs within a component are skipped. A pair that appears in several posting lists is
    assigned to the one with the lowest coordinate; ``own`` is a bitmask of the lists that the tile
    covers.
    """
    for batch, tiles in iter_sorted_groups(batches, "tile"):
        signatures = (
            batch.column("signature").flatten().to_numpy().reshape(-1, SIGNATURE_LENGTH)
        )
        nodes, components, prefixes, owned_masks, on_left, on_right = (
            batch.column(name).to_numpy(zero_copy_only=False)
            for name in ("node", "component", "prefix", "own", "on_left", "on_right")
        )
        is_candidate = np.zeros(len(batch), bool)
        candidates = [nodes[:0]] * len(batch)
        for tile in tiles:
            all_left = tile.start + np.flatnonzero(on_left[tile])
            right = tile.start + np.flatnonzero(on_right[tile])
            for start in range(0, len(all_left), _ROWS_PER_BATCH):
                left = all_left[start : start + _ROWS_PER_BATCH, None]
                equal = signatures[left] == signatures[right]
                collisions = np.packbits(equal, axis=2, bitorder="little").view("<i8")[
                    :, :, 0
                ]
                shared_lists = collisions & prefixes[left] & prefixes[right]
                matches = (
                    (np.bitwise_count(collisions.view(np.uint64)) >= needed)
                    & ((shared_lists & -shared_lists & owned_masks[left]) != 0)
                    & (components[left] != components[right])
                    & (~on_right[left] | (left < right))
                )
                is_candidate[right[matches.any(axis=0)]] = True
                for row in np.flatnonzero(matches.any(axis=1)):
                    is_candidate[left[row, 0]], candidates[left[row, 0]] = (
                        True,
                        nodes[right[matches[row]]],
                    )
        rows = batch.select(["tile", "node", "component"])
        rows = rows.append_column(
            "partners", pa.array(candidates, pa.list_(pa.int64()))
        )
        yield rows.filter(is_candidate)


def confirm_links(batches: Batches, threshold: Fraction) -> Iterator[pa.RecordBatch]:
    """Yield edges (``a``, ``b``) between components, verified by exact Jaccard similarity.

    Candidates that are already connected transitively are skipped, so each tile yields a forest.
    """
    for batch, tiles in iter_sorted_groups(batches, "tile"):
        nodes = batch.column("node").to_numpy()
        components = batch.column("component").to_numpy()
        candidates = batch.column("partners").to_numpy(zero_copy_only=False)
        sets = [
            np.frombuffer(value.as_buffer(), np.uint64)
            for value in batch.column("shingles")
        ]
        edges = []
        for rows in tiles:
            edges += _build_spanning_forest(
                nodes[rows], components[rows], candidates[rows], sets[rows], threshold
            )
        endpoints = np.array(edges, np.int64).reshape(-1, 2)
        yield pa.record_batch({"a": endpoints[:, 0], "b": endpoints[:, 1]})


def _build_spanning_forest(
    nodes: np.ndarray,
    components: np.ndarray,
    candidates: np.ndarray,
    sets: list[np.ndarray],
    threshold: Fraction,
) -> Iterator[tuple[int, int]]:
    components = components.copy()
    for row, row_candidates in enumerate(candidates):
        pending = np.searchsorted(nodes, row_candidates)
        batch_size = 1
        while len(pending := pending[components[pending] != components[row]]):
            batch, pending = pending[:batch_size], pending[batch_size:]
            batch_size = min(4 * batch_size, 256)
            is_similar = _meets_jaccard_threshold(
                sets[row], [sets[other] for other in batch], threshold
            )
            for matched_component in set(components[batch[is_similar]].tolist()):
                yield components[row], matched_component
                components[components == matched_component] = components[row]


def _meets_jaccard_threshold(
    query: np.ndarray, candidates: list[np.ndarray], threshold: Fraction
) -> np.ndarray:
    sizes = np.array(list(map(len, candidates)))
    hashes = np.concatenate(candidates)
    overlap = span_sums(
        query.take(query.searchsorted(hashes), mode="clip") == hashes,
        lengths_to_bounds(sizes),
    )
    return threshold.denominator * overlap >= threshold.numerator * (
        len(query) + sizes - overlap
    )
