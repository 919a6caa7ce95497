"""Storage for token ids, compressed per document with one shared Zstandard dictionary.

One frame per document allows random access, and the dictionary gives short documents the
compression context that a longer frame would provide. A store is a folder containing:

    dictionary.zdict   the dictionary; empty if there was too little training data
    frames/*.zst       shards of frames in ascending ``doc_id``; each frame holds one document's
                       ids as little-endian unsigned integers, and a checksum
    index/             Parquet: each document's shard, byte range and token range in the shard
    shards/            Parquet: the global token offset of each shard
    manifest.json      written last: the id dtype, the end token id, and the SHA-256 of the
                       dictionary and of the tokenizer
"""

import hashlib
import uuid
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from lotwise.llm.batches import (
    Batches,
    lengths_to_bounds,
    run_starts,
    iter_text_batches,
)
from lotwise.llm.documents import doc_id, valid_text
from lotwise.llm.storage import (
    create_file,
    require_empty_folder,
    open_file,
    read_ranges,
)
from lotwise.llm.tokenizing import Encoder, TokenizerFile, cache_per_worker
from lotwise.session import register_pickle_by_value
from lotwise.sources.filesystem import Location

register_pickle_by_value(__name__)

SHORT_TEXT_BYTES = 4096

_INDEX_SCHEMA = "doc_id bigint, shard string, offset bigint, length bigint, start bigint, n_tokens bigint"
_SHARD_SCHEMA = "shard string, tokens_before bigint"
_DOCUMENT_SCHEMA = (
    "doc_id bigint, start bigint, stored_bytes bigint, n_tokens bigint, ids binary"
)
_TOKENS_PER_BATCH = 1 << 21


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer: TokenizerFile,
    end_id: int,
    dictionary_bytes: int = 110 << 10,
    sample_size: int = 4096,
    level: int = 3,
) -> None:
    """Tokenize every row, append ``end_id`` and store the ids in a new or empty ``folder``.

    The dictionary is trained on at most ``sample_size`` randomly sampled documents of up to
    ``SHORT_TEXT_BYTES``. It affects the size of the store, never its content. The texts are
    shuffled once, to range-partition them by ``doc_id``. Only shards listed in the index are read,
    so orphan files from failed tasks are ignored.

    A null or empty text is stored as just ``end_id``, and long texts are not truncated. Duplicate
    rows are all stored, rows with the same id are ordered by text, and null ids come first. Empty
    input produces an empty store. Extra columns are ignored.
    """
    spark = docs.sparkSession
    folder = require_empty_folder(spark, folder)
    id_type = (
        "<u2"
        if max(end_id, *tokenizer.load().get_vocab().values()) < 1 << 16
        else "<u4"
    )
    texts = docs.select(doc_id(), valid_text())
    get_encoder = cache_per_worker(spark, lambda: Encoder(tokenizer, end_id))
    samples = _sample_token_ids(texts, sample_size, get_encoder, id_type)
    dictionary = _train_dictionary(samples, dictionary_bytes, level)
    with create_file(f"{folder}/dictionary.zdict") as file:
        file.write(dictionary)

    def write_shard(batches: Batches) -> Iterator[pa.RecordBatch]:
        text_batches = iter_text_batches(batches)
        if (first := next(text_batches, None)) is None:
            return
        shard = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.zst"
        compressor = zstandard.ZstdCompressor(
            level, _load_dictionary(dictionary), write_checksum=True
        )
        token_offset = 0
        with create_file(f"{folder}/frames/{shard}") as file:
            for batch, strings in chain([first], text_batches):
                documents = get_encoder().encode(strings)
                frames = [
                    compressor.compress(ids.astype(id_type).tobytes())
                    for ids in documents
                ]
                byte_offsets = file.tell() + lengths_to_bounds(list(map(len, frames)))
                token_starts = token_offset + lengths_to_bounds(
                    list(map(len, documents))
                )
                file.write(b"".join(frames))
                token_offset = token_starts[-1]
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id"),
                        "shard": pa.repeat(shard, len(batch)),
                        "offset": byte_offsets[:-1],
                        "length": np.diff(byte_offsets),
                        "start": token_starts[:-1],
                        "n_tokens": np.diff(token_starts),
                    }
                )

    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    sorted_texts.mapInArrow(write_shard, _INDEX_SCHEMA).write.parquet(f"{folder}/index")
    _shard_token_offsets(_read_index(spark, folder)).write.parquet(f"{folder}/shards")
    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "tokenizer_sha256": hashlib.sha256(tokenizer.definition.encode()).hexdigest(),
    }
    Location(spark, f"{folder}/manifest.json").create_json(manifest)


def read_token_store(
    spark: SparkSession, folder: str, where: Column | None = None
) -> DataFrame:
    """Read documents as ``doc_id``, ``start``, ``stored_bytes``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian unsigned
    32-bit integers. ``where`` is a predicate on ``doc_id``, ``start`` or ``n_tokens``; it is pushed
    down to the index, so only the frames of matching documents are read. A dictionary that does
    not match the manifest, or a corrupt frame, raises an error.
    """
    folder = Location(spark, folder).qualified()
    manifest = Location(spark, f"{folder}/manifest.json").read_json()
    with open_file(f"{folder}/dictionary.zdict") as file:
        dictionary = file.read()
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(f"the dictionary in {folder} is not that of its frames")

    def read_frames(batches: Batches) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor(_load_dictionary(dictionary)).decompress
        for entries in _split_batches_by_tokens(batches):
            ranges = zip(
                *entries.select(["path", "offset", "length"]).to_pydict().values()
            )
            documents = [
                np.frombuffer(decompress(frame), manifest["id_type"]).astype("<u4")
                for frame in read_ranges(ranges)
            ]
            yield pa.record_batch(
                {
                    "doc_id": entries.column("doc_id"),
                    "start": entries.column("start"),
                    "stored_bytes": entries.column("length"),
                    "n_tokens": pa.array(map(len, documents), pa.int64()),
                    "ids": pa.array([ids.tobytes() for ids in documents], pa.binary()),
                }
            )

    # Small enough to broadcast: one row per task that wrote the store.
    shards = broadcast(spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards"))
    index = _read_index(spark, folder).join(shards, "shard")
    index = index.withColumn("start", col("tokens_before") + col("start"))
    index = index.withColumn("path", concat(lit(f"{folder}/frames/"), "shard"))
    return (index if where is None else index.filter(where)).mapInArrow(
        read_frames, _DOCUMENT_SCHEMA
    )


def _sample_token_ids(
    texts: DataFrame, size: int, get_encoder: Callable[[], Encoder], id_type: str
) -> list[bytes]:
    def serialize(batches: Batches) -> Iterator[pa.RecordBatch]:
        for _, strings in iter_text_batches(batches):
            arrays = [
                ids.astype(id_type).tobytes() for ids in get_encoder().encode(strings)
            ]
            yield pa.record_batch({"ids": pa.array(arrays, pa.binary())})

    row_hash = xxhash64("doc_id", "text")
    is_sampled = pmod(row_hash, lit(max(texts.count(), 1))) < 2 * size
    sample = texts.filter(is_sampled & (octet_length("text") <= SHORT_TEXT_BYTES))
    serialized = (
        sample.orderBy(row_hash).limit(size).mapInArrow(serialize, "ids binary")
    )
    return [bytes(row.ids) for row in serialized.collect()]


def _train_dictionary(samples: list[bytes], size: int, level: int) -> bytes:
    """Train a Zstandard dictionary. Return empty bytes if training fails, e.g. too few samples."""
    try:
        return zstandard.train_dictionary(
            size, samples, k=256, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def _shard_token_offsets(index: DataFrame) -> DataFrame:
    totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    token_offset = F.sum("tokens").over(Window.orderBy("shard")) - col("tokens")
    return totals.select("shard", token_offset.alias("tokens_before"))


def _split_batches_by_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = run_starts(
            np.cumsum(batch.column("n_tokens").to_numpy()) // _TOKENS_PER_BATCH
        )
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch[start:stop]
