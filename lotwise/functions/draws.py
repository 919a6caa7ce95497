"""Deterministic hash-based sampling by key, independent of row order and partitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, conv, lit, md5, substring

from lotwise.functions.columns import ColumnOrName


def hash_bucket(key: ColumnOrName, seed: int, num_buckets: int) -> Column:
    """Return the key's bucket: the first 32 bits of MD5('<seed>:<key>') modulo ``num_buckets``.

    A null key is treated as an empty string. MD5 makes the result reproducible in any SQL engine.
    """
    digest = md5(concat(lit(f"{seed}:"), coalesce(key, lit(""))))
    return (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % num_buckets).cast(
        "int"
    )
