"""Join narrow per-document decision tables back to their source documents.

Operators compute decisions from a few numeric columns, without shuffling the text. Decisions
are keyed by ``DOC_KEY``: the ID and a content hash. This distinguishes rows with a null or
duplicate ID, so only rows with the same ID, text, language and source are interchangeable.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from lotwise.functions.columns import ColumnOrName
from lotwise.operators.joins import lookup_join
from lotwise.operators.ordered import ordered_scan, position
from lotwise.scratch import materialize

DOC_KEY = ["doc_id", "row_hash"]

_CONTENT_COLUMNS = ("text", "lang", "source")


def doc_id() -> Column:
    """Return ``doc_id`` cast to a long."""
    return col("doc_id").cast("bigint").alias("doc_id")


def valid_text() -> Column:
    """Return ``text`` with invalid UTF-8 sequences replaced by U+FFFD."""
    return make_valid_utf8(col("text").cast("string")).alias("text")


def select_with_key(docs_df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select ``DOC_KEY`` and the given columns, dropping all others."""
    content_cols = [name for name in _CONTENT_COLUMNS if name in docs_df.columns]
    row_hash = xxhash64(lit(0), *content_cols, *map(isnull, content_cols))
    return docs_df.select(doc_id(), row_hash.alias("row_hash"), *columns)


def join_decisions(docs_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Left join documents to their decisions on ``DOC_KEY``.

    Each document is nested in a ``row`` struct to avoid column name collisions.
    """
    return lookup_join(
        select_with_key(docs_df, struct("*").alias("row")),
        decisions_df,
        DOC_KEY,
        skewed=False,
    )


def replicate_rows(
    docs_df: DataFrame, decisions_df: DataFrame, target_count: Column
) -> DataFrame:
    """Drop or replicate documents to reach the target row count for each key.

    ``decisions_df`` has one row per document. ``target_count`` is an aggregate expression over the
    decisions for one ``DOC_KEY`` and gives the number of output rows for that key.
    """
    counts_df = decisions_df.groupBy(*DOC_KEY).agg(
        count("*").alias("given"), target_count.cast("bigint").alias("wanted")
    )
    changes_df = materialize(counts_df.filter("given != wanted"))
    joined_df = join_decisions(docs_df, changes_df).fillna(1, ["given", "wanted"])
    is_divisible = expr("wanted % given = 0")
    copies_df = joined_df.filter(is_divisible).select(
        "row", expr("wanted div given").alias("copies")
    )
    if not changes_df.filter(~is_divisible).isEmpty():
        uneven_df = joined_df.filter(~is_divisible).withColumn(
            "tie", monotonically_increasing_id()
        )
        ranked_df = ordered_scan(uneven_df, DOC_KEY, ["tie"], place=position())
        copies_df = copies_df.union(
            ranked_df.select("row", expr("(wanted + given - place) div given"))
        )
    replicated_df = copies_df.select(
        "row", explode(expr("array_repeat(0, int(copies))"))
    )
    return replicated_df.select("row.*")
