"""Queries with a plain SQL equivalent return the same rows as that SQL in DuckDB."""

from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from lotwise.llm import queries, queries_sql


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.quality_outliers, queries_sql.BASE_QUALITY_STATISTICS),
        (queries.embedding_duplicates, queries_sql.COSINE_COMPONENTS),
        (queries.minhash_duplicates, queries_sql.SHINGLE_COMPONENTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_sql_on_sample_tables(spark, sample_dir, query, statement):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.register(table, pq.read_table(f"{sample_dir}/{table}.parquet"))
    expected = connection.sql(statement)
    actual = query(spark, sample_dir).select(*expected.columns)
    assert Counter(actual.collect()) == Counter(expected.fetchall())
