"""Token encoding, counting and storage match the tokenizers library applied to whole texts."""

import json
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from lotwise.llm import queries, tokenizing
from lotwise.llm.__main__ import main
from lotwise.llm.token_counts import MergeCounter, count_merges, count_tokens
from lotwise.llm.token_store import read_token_store, write_token_store
from lotwise.llm.tokenizing import Encoder, TokenizerFile
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_executed_plan,
    random_text,
    read_table_rows,
    with_clashing_columns,
)

FRAGMENTS = [*" \n\t\r \u0085 　\x1f'sa1.é日😀", "  ", "'ll", " the", "<|endoftext|>"]
PIECES = st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")
TEXTS = st.lists(PIECES, max_size=25).map("".join)
LONG_TEXTS = [random_text(1, 60_000, 40), "a" * 100_001, " " * 5000 + "x"]


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer, end_id=7)


@pytest.fixture(scope="module")
def counter(tokenizer):
    return MergeCounter(tokenizer)


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_token_ids_and_counts_match_tokenizers_library(encoder, counter, ids_of, texts):
    encoded = encoder.encode(pa.array(["sliced off", *texts])[1:])
    assert [ids.tolist() for ids in encoded] == [[*ids_of(text), 7] for text in texts]
    assert list(map(counter.count, texts)) == [len(ids_of(text)) for text in texts]


def test_encoder_returns_same_ids_after_cache_eviction(tokenizer, ids_of, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 2000)
    small_cache_encoder = Encoder(tokenizer, end_id=7)
    for text in (random_text(seed, 100) for seed in range(8)):
        assert small_cache_encoder.encode(pa.array([text]))[0].tolist() == [
            *ids_of(text),
            7,
        ]


def test_merges_lowest_rank_first_and_leftmost_pair_on_ties():
    assert (
        count_merges(list("abcd"), {("b", "c"): 0, ("a", "b"): 1, ("c", "d"): 2}) == 1
    )
    assert count_merges(list("aaab"), {("a", "a"): 0, ("a", "b"): 1}) == 2
    assert count_merges(["a"], {}) == 0


def test_count_tokens_handles_edge_case_long_and_duplicate_rows(
    spark, tokenizer, ids_of
):
    rows = [*enumerate(EDGE_CASE_TEXTS + LONG_TEXTS), (4, "one"), (None, "no id")]
    counts_df = count_tokens(
        with_clashing_columns(make_documents(spark, rows)), tokenizer
    )
    expected = [
        (doc_id, len((text or "").encode()), len(ids_of(text))) for doc_id, text in rows
    ]
    assert sorted(map(tuple, counts_df.collect()), key=str) == sorted(expected, key=str)
    assert count_tokens(make_documents(spark, []), tokenizer).isEmpty()


def test_supports_tokenizer_with_normalizer_and_end_of_word_suffix(spark):
    word_bpe = TokenizerFile.read("word_bpe_49k.json")
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [random_text(2, 200, 9)]
    expected = [
        enc.ids for enc in word_bpe.load().encode_batch(texts, add_special_tokens=False)
    ]
    assert not word_bpe.splits_at_spaces
    assert [
        ids[:-1].tolist() for ids in Encoder(word_bpe, 0).encode(pa.array(texts))
    ] == expected
    counts = count_tokens(make_documents(spark, enumerate(texts)), word_bpe).collect()
    assert [row.n_tokens for row in sorted(counts)] == list(map(len, expected))


def test_count_tokens_rejects_unsupported_tokenizer_options(spark, tokenizer):
    definition = json.loads(tokenizer.definition)
    definition["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="options"):
        count_tokens(
            make_documents(spark, []), TokenizerFile(json.dumps(definition), False)
        )


def test_token_counts_query(spark, sample_dir, ids_of):
    result_df = queries.token_counts(spark, sample_dir)
    expected = [
        (
            row["doc_id"],
            len(row["text"].encode()),
            count := len(ids_of(row["text"])),
            count > 1024,
        )
        for row in read_table_rows(sample_dir, "documents")
    ]
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)
    assert "Exchange" not in get_executed_plan(result_df)


def test_query_runs_from_cli(spark, sample_dir, tmp_path):
    main(["token_counts", sample_dir, f"{tmp_path}/counts.parquet"])
    assert len(read_table_rows(tmp_path, "counts")) == len(
        read_table_rows(sample_dir, "documents")
    )


def read_stored_tokens(spark, folder, predicate=None) -> list[tuple]:
    rows = sorted(
        read_token_store(spark, str(folder), predicate).collect(),
        key=lambda row: row.start,
    )
    return [
        (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ]


def test_store_round_trips_edge_case_long_and_duplicate_rows_in_order(
    spark, tmp_path, tokenizer, ids_of, as_if_large
):
    rows = [
        (None, "no id"),
        (-1, "a"),
        (-1, "b"),
        (-1, "b"),
        *enumerate(EDGE_CASE_TEXTS + LONG_TEXTS),
    ]
    folder = tmp_path / "a store"
    docs_df = with_clashing_columns(make_documents(spark, rows[::-1]))
    write_token_store(docs_df, str(folder), tokenizer, end_id=70_000)
    ids_per_doc = [[*ids_of(text), 70_000] for _, text in rows]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (doc_id, offset, ids)
        for (doc_id, _), offset, ids in zip(rows, offsets, ids_per_doc)
    ]
    assert len(list(folder.glob("frames/*.zst"))) > 1
    assert read_stored_tokens(spark, folder) == expected
    assert read_stored_tokens(spark, folder, col("doc_id").isin(4, 8)) == [
        expected[8],
        expected[12],
    ]


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path, tokenizer):
    write_token_store(make_documents(spark, []), str(tmp_path), tokenizer, end_id=2)
    assert read_stored_tokens(spark, tmp_path) == []
    with pytest.raises(FileExistsError):
        write_token_store(make_documents(spark, []), str(tmp_path), tokenizer, end_id=2)


def test_dictionary_compresses_short_documents_and_corruption_is_detected(
    spark, tmp_path, tokenizer, ids_of
):
    rows = [(i, f"{random_text(i % 7, 30)} {random_text(i, 5)}") for i in range(600)]
    write_token_store(
        make_documents(spark, rows), str(tmp_path), tokenizer, 2, dictionary_bytes=8192
    )
    payloads = [np.array(ids_of(text), "<u2").tobytes() for _, text in rows]
    size_without_dictionary = sum(
        len(zstandard.compress(payload)) for payload in payloads
    )
    shards = list(tmp_path.glob("frames/*.zst"))
    assert sum(shard.stat().st_size for shard in shards) < size_without_dictionary / 2

    # Deliberately corrupted for the test.
    shards[0].write_bytes(shards[0].read_bytes()[:-4] + b"oops")
    assert len(read_stored_tokens(spark, tmp_path, col("doc_id") == 0)) == 1
    with pytest.raises(PythonException, match="checksum"):
        read_stored_tokens(spark, tmp_path)
    (tmp_path / "dictionary.zdict").write_bytes(b"another")
    with pytest.raises(ValueError, match="dictionary"):
        read_stored_tokens(spark, tmp_path)


def test_stored_token_ids_query(spark, sample_dir, ids_of):
    expected, offset = [], 0
    for row in sorted(
        read_table_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array([*ids_of(row["text"]), 2], "<u4")
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    actual = queries.stored_token_ids(spark, sample_dir).collect()
    assert sorted(row[:4] for row in actual) == expected
