"""Queries that run each operator with production settings on a full table in a data directory.

The directory contains ``documents``, ``pages`` and ``embeddings``, each as ``NAME.parquet``. The
tokenizer is loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, length, size

from lotwise.llm import web_archives
from lotwise.llm.embedding_dedup import find_near_duplicate_vectors
from lotwise.llm.line_dedup import dedup_lines
from lotwise.llm.masked_lm import score_documents, train_masked_model
from lotwise.llm.minhash_dedup import find_near_duplicates
from lotwise.llm.mixing import plan_mix, round_robin_weights
from lotwise.llm.packing import pack_documents
from lotwise.llm.quality import evaluate_quality
from lotwise.llm.token_counts import count_tokens
from lotwise.llm.token_store import read_token_store, write_token_store
from lotwise.llm.tokenizing import TokenizerFile
from lotwise.scratch import new_scratch_folder
from lotwise.sources.tables import table_path

TOKENIZER = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (1, 2, 3)
TOKEN_LIMIT = 1024
PACKED_END_ID = 1
STORED_END_ID = 2


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word contribution to a mix with round-robin source weights 1, 2, 3."""
    plan = plan_mix(
        _read(spark, data_dir, "documents"), round_robin_weights(SOURCE_WEIGHTS)
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and quality filter result for its language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    quality_results = evaluate_quality(_read(spark, data_dir, "documents"))
    distance = F.round("distance", 6).alias("distance")
    return quality_results.select(
        "doc_id", *count_cols, "base_failed", "kept", distance
    )


def packaged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to web archive packages and read back each page's record."""
    pages = _read(spark, data_dir, "pages")
    folder = new_scratch_folder(spark, "packages")
    packages = web_archives.write_packages(pages, folder, datetime.now(timezone.utc))
    records = web_archives.read_records(web_archives.read_index(packages)).select(
        "page_id",
        length("payload").cast("bigint").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "record_id",
        "original_id",
    )
    return web_archives.with_originals(records, "page_id", "payload_bytes").select(
        "page_id",
        coalesce("payload_bytes", "original.payload_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than 1,024 tokens."""
    counts = count_tokens(
        _read(spark, data_dir, "documents"), TokenizerFile.read(TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def pseudo_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the full corpus."""
    docs = _read(spark, data_dir, "documents")
    return score_documents(docs, train_masked_model(docs))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the 2,048-token training sequences."""
    return packed(_read(spark, data_dir, "documents")).drop("ids")


def packed(docs: DataFrame) -> DataFrame:
    """Pack the documents and return each piece with its token ids and their CRC32 checksum."""
    pieces = pack_documents(docs, TokenizerFile.read(TOKENIZER), PACKED_END_ID)
    checksum = crc32("ids").alias("ids_crc32")
    placement_cols = ["doc_tokens", "sequence_id", "offset", "size_class"]
    return pieces.select("doc_id", "start", "length", checksum, *placement_cols, "ids")


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    deduped_docs = dedup_lines(
        _read(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_removed = size("removed_lines").cast("bigint").alias("n_removed")
    return deduped_docs.select("doc_id", "n_lines", n_removed, "removed_lines", "text")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compressed token store and read back each document's offset and checksum."""
    docs = _read(spark, data_dir, "documents")
    folder = new_scratch_folder(spark, "tokens")
    write_token_store(docs, folder, TokenizerFile.read(TOKENIZER), STORED_END_ID)
    checksum = crc32("ids").alias("ids_crc32")
    stored_docs = read_token_store(spark, folder)
    return stored_docs.select("doc_id", "start", "n_tokens", checksum, "stored_bytes")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component at cosine similarity >= 0.95."""
    return find_near_duplicate_vectors(
        _read(spark, data_dir, "embeddings"), threshold=0.95
    )


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at Jaccard similarity >= 0.85 on five-word shingles."""
    return find_near_duplicates(
        _read(spark, data_dir, "documents"), threshold=0.85
    ).drop("row_hash")


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))
