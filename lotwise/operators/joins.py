"""Equi-joins with size-checked broadcasts and skew handling for hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    octet_length,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from lotwise.functions.columns import all_of
from lotwise.scratch import materialize

BROADCAST_SETTING = "spark.lotwise.broadcastBytes"

_DEFAULT_BROADCAST_BYTES = 64 << 20
_MAX_FREQUENT_KEYS = 1000
_HASH = "_key_hash"


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum uncompressed size, in bytes, that an operator may broadcast."""
    broadcast_disabled = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    default = 0 if broadcast_disabled else _DEFAULT_BROADCAST_BYTES
    return int(spark.conf.get(BROADCAST_SETTING, str(default)))


def size_in_memory(df: DataFrame) -> Column:
    """Return an aggregate expression estimating the uncompressed size of ``df`` in bytes."""
    sizes = [_value_bytes(col(field.name), field.dataType) for field in df.schema]
    return coalesce(F.sum(sum(sizes, lit(8).cast("bigint"))), lit(0))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    skewed: bool = True,
) -> DataFrame:
    """Join ``df`` to a lookup table with one or a few rows per key, using null-safe equality.

    The lookup is materialized and sized first. If it is small, it is broadcast and ``df`` is not
    shuffled. Otherwise only the lookup rows for the 1,000 most frequent keys are broadcast, and
    the remaining, unskewed rows use a sort-merge join. That scans ``df`` three times, so
    materialize it first if it is expensive to compute. With ``skewed=False``, ``df`` is scanned
    once and any skew is left to adaptive query execution.
    """
    lookup_df = materialize(lookup_df)
    if lookup_df.agg(size_in_memory(lookup_df)).first()[0] <= broadcast_limit(
        df.sparkSession
    ):
        return _null_safe_join(df, broadcast(lookup_df), keys, how)
    # Without the hint, Spark would choose the join strategy from each side's compressed size.
    if not skewed:
        return _null_safe_join(df, lookup_df.hint("merge"), keys, how)

    key_hash = xxhash64(*[col(key).cast(df.schema[key].dataType) for key in keys])
    df = df.withColumn(_HASH, key_hash)
    is_hot_key = _has_frequent_hash(df)
    hot_lookup_df = lookup_df.withColumn(_HASH, key_hash).filter(is_hot_key).drop(_HASH)
    broadcast_joined_df = _null_safe_join(
        df.filter(is_hot_key), broadcast(hot_lookup_df), keys, how
    )
    merge_joined_df = _null_safe_join(
        df.filter(~is_hot_key), lookup_df.hint("merge"), keys, how
    )
    return broadcast_joined_df.union(merge_joined_df).drop(_HASH)


def anti_join_by_key(left_df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Return the null-safe left anti join on ``key``. Both sides must be unique by key."""
    return _null_safe_join(left_df, right_df.select(key), [key], "left_anti")


def left_join_by_key(left_df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Return the null-safe left join on ``key``. Both sides must be unique by key."""
    return _null_safe_join(left_df, right_df, [key], "left")


def left_join_large_table(df: DataFrame, large_df: DataFrame, key: str) -> DataFrame:
    """Like ``left_join_by_key``, for a small ``df`` (scanned twice) and a much larger right side.

    A left join can't broadcast its left side, so it would shuffle ``large_df``. Pre-filtering with
    a semi join avoids that shuffle, provided Spark finds the keys small enough to broadcast.
    """
    return left_join_by_key(
        df, _null_safe_join(large_df, df.select(key), [key], "left_semi"), key
    )


def _has_frequent_hash(df: DataFrame) -> Column:
    counts_df = df.groupBy(_HASH).count().filter("count > 1")
    most_frequent = counts_df.orderBy(desc("count")).take(_MAX_FREQUENT_KEYS)
    hashes = ", ".join(str(row[_HASH]) for row in most_frequent)
    return expr(f"{_HASH} IN ({hashes})") if hashes else lit(False)


def _null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_other_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return left_df.join(right_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _value_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, (StringType, BinaryType)):
        return 16 + coalesce(octet_length(value), lit(0))
    if isinstance(data_type, StructType):
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in data_type), 16
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return 24 + 8 * coalesce(array_size(value), lit(0)).cast("bigint")
    if isinstance(data_type, (ArrayType, MapType)):
        raise TypeError(f"can't measure a column of type {data_type.simpleString()}")
    return 8
