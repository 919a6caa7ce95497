"""Deduplication operators that keep one complete row per key."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, xxhash64

_HASH = "_key_hash"
_CHOSEN = "_chosen"


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key when sorted by ``order_by``, with nulls first and NaN last.

    Null is a valid key. The remaining columns break ties, so the result never depends on
    partitioning. Partial aggregation before the shuffle keeps hot keys from causing skew.
    ``aggregates`` are computed over all rows of each key. Also supports streaming DataFrames.
    """
    return _row_per_key(F.min, df, keys, order_by, aggregates)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Like ``min_row_per_key``, but return the last row in sort order."""
    return _row_per_key(F.max, df, keys, order_by, aggregates)


def deduplicate(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame, assuming rows with the same key are identical.

    Spark drops duplicates before the shuffle in batch queries but not in streaming ones, where a
    burst of one message would land on a single task. Streams are therefore deduplicated within
    each Arrow batch first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), value_set=batch[key]))

    pre_deduped_df = (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    )
    return pre_deduped_df.dropDuplicates([key])


def _row_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    columns = df.columns
    other_cols = [name for name in columns if name not in (*keys, *order_by)]
    aggregated_df = _group_by_key_hash(df, keys).agg(
        agg_func(struct(*order_by, *other_cols)).alias(_CHOSEN),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    return aggregated_df.select(
        *[name if name in keys else f"{_CHOSEN}.{name}" for name in columns],
        *aggregates,
    )


def _group_by_key_hash(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    # Spark uses sort-based aggregation for structs, which is fast only when keys differ in their
    # first eight bytes. Identifiers often share that prefix; their hashes don't.
    return df.groupBy(xxhash64(*keys).alias(_HASH), *keys)
