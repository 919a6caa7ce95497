"""Executor-side logic for ``peers.compute_peer_stats``: one pass over a sorted slice of events."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from lotwise.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Event kinds, in tie-breaking order for equal values.
SUMMARY, BELOW_EDGE, FROM_EDGE, POINT = range(4)


def sweep(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Yield probe results per (block, slice), holding one batch and three arrays per block."""
    current_key = None
    for batch in batches:
        columns = {name: batch[name].to_numpy() for name in batch.schema.names}
        key_changed = (np.diff(columns["block"]) != 0) | (
            np.diff(columns["slice"]) != 0
        )
        for start, stop in pairwise(
            [0, *(np.flatnonzero(key_changed) + 1), len(batch)]
        ):
            events = {name: values[start:stop] for name, values in columns.items()}
            if (key := (events["block"][0], events["slice"][0])) != current_key:
                current_key, block = key, _Block(width)
            yield block.answer(events)


class _Block:
    """Sweep state for a block: total point count, value sum and running point count per offset."""

    def __init__(self, width: int):
        self.counts, self.passed = np.zeros((2, width), dtype=np.int64)
        self.sums = np.zeros(width)

    def answer(self, events: dict[str, np.ndarray]) -> pa.RecordBatch:
        kinds, offsets = events["kind"], events["offset"]
        is_summary = kinds == SUMMARY
        self.counts[offsets[is_summary]] = events["points"][is_summary]
        self.sums[offsets[is_summary]] = events["value_sum"][is_summary]
        self.passed[offsets[is_summary]] = events["passed"][is_summary]

        is_probe = (kinds == BELOW_EDGE) | (kinds == FROM_EDGE)
        edges = offsets[is_probe]
        is_prefix = kinds[is_probe] == BELOW_EDGE

        def sum_probe_ranges(per_offset: np.ndarray) -> np.ndarray:
            with np.errstate(over="ignore", invalid="ignore"):
                prefix_sums = np.append(0, per_offset.cumsum())
                suffix_sums = np.append(per_offset[::-1].cumsum()[::-1], 0)
            return np.where(is_prefix, prefix_sums[edges], suffix_sums[edges])

        weights = np.where(kinds == POINT, events["points"], 0)
        local_prefix_counts = sum_preceding_lower_weights(offsets, weights)[is_probe]
        local_lower_peers = np.where(
            is_prefix,
            local_prefix_counts,
            weights.cumsum()[is_probe] - local_prefix_counts,
        )
        results = {
            "id": events["id"][is_probe],
            "peers": sum_probe_ranges(self.counts),
            "lower_peers": sum_probe_ranges(self.passed) + local_lower_peers,
            "value_sum": sum_probe_ranges(self.sums),
        }
        np.add.at(self.passed, offsets[kinds == POINT], weights[kinds == POINT])
        return pa.record_batch(results)


def sum_preceding_lower_weights(offsets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each element, sum the weights of the preceding elements with a lower offset.

    Two offsets are ordered by their highest differing bit. One pass per bit, within groups that
    share all higher bits, therefore counts every pair once without enumerating the pairs.
    """
    totals = np.zeros(len(offsets), dtype=np.int64)
    for bit in range(int(offsets.max()).bit_length()):
        order = np.argsort(offsets >> (bit + 1), kind="stable")
        group_ids = offsets[order] >> (bit + 1)
        is_bit_set = (offsets[order] >> bit) & 1
        low_weights = weights[order] * (1 - is_bit_set)
        prefix_sums = low_weights.cumsum() - low_weights
        totals[order] += is_bit_set * (
            prefix_sums - prefix_sums[np.searchsorted(group_ids, group_ids)]
        )
    return totals
