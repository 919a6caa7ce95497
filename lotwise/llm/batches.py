"""Executor-side helpers for slicing Arrow batches by byte size or at group boundaries."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotwise.session import register_pickle_by_value

register_pickle_by_value(__name__)

Batches = Iterable[pa.RecordBatch]

_TEXT_BYTES_PER_BATCH = 4 << 20


def iter_text_batches(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, pa.StringArray]]:
    """Yield slices of a few megabytes, each with its ``text`` column (nulls as empty strings).

    Texts are never split, so a slice exceeds the target size by at most one text.
    """
    for batch in batches:
        texts = batch.column("text").cast(pa.string()).fill_null("")
        byte_ends = np.cumsum(pc.binary_length(texts).to_numpy())
        for start, stop in pairwise(
            [*run_starts(byte_ends // _TEXT_BYTES_PER_BATCH), len(batch)]
        ):
            yield batch[start:stop], texts[start:stop]
        # Arrow would otherwise hold its peak memory allocation for the lifetime of the worker.
        pa.default_memory_pool().release_unused()


def iter_sorted_groups(
    batches: Batches, key: str
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Realign batches sorted by ``key`` to group boundaries and yield each with its group slices.

    For many small groups this is far cheaper than ``applyInArrow``, which sends each separately.
    """
    pending_group = None
    for batch in filter(len, batches):
        if pending_group is not None:
            batch = pa.concat_batches([pending_group, batch])
        starts = run_starts(batch.column(key).to_numpy()).tolist()
        pending_group = batch[starts[-1] :]
        if len(starts) > 1:
            yield batch[: starts[-1]], [slice(*bounds) for bounds in pairwise(starts)]
    if pending_group is not None:
        yield pending_group, [slice(0, len(pending_group))]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def lengths_to_bounds(lengths: Iterable[int]) -> np.ndarray:
    """Convert consecutive span lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def span_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the values in each span using a 64-bit accumulator. Empty spans sum to 0."""
    sums = np.zeros(
        len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = bounds[:-1] < bounds[1:]
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=sums.dtype)
    return sums


def span_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges of the given spans."""
    bounds = lengths_to_bounds(lengths)
    positions = np.repeat(starts - bounds[:-1], lengths)
    positions += np.arange(bounds[-1], dtype=np.min_scalar_type(-bounds[-1] - 1))
    return positions


def utf8_bytes(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes and the offsets that delimit each string."""
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def strings_from_utf8_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.StringArray:
    """Build a string array from bytes and offsets. This is the inverse of ``utf8_bytes``."""
    offsets = pa.py_buffer(bounds.astype(np.int32))
    return pa.StringArray.from_buffers(len(bounds) - 1, offsets, pa.py_buffer(data))
