"""Line deduplication matches a brute-force comparison of all line pairs."""

import random
import re
import time
from collections import Counter
from itertools import combinations, pairwise
from pathlib import Path

from pyspark.sql.functions import lit, transform, xxhash64

from lotwise import scratch
from lotwise.llm import buckets, line_dedup, queries
from lotwise.llm.line_dedup import (
    BLOCK_RANGES,
    block_keys,
    dedup_lines,
    drop_duplicate_lines,
    build_posting_parts,
    with_simhash,
    with_sketches,
)
from lotwise.llm.line_keys import can_align
from lotwise.sources.tables import create_small_df
from tests.conftest import session_settings
from tests.llm.made_up import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    least_reachable,
    get_executed_plan,
    random_text,
    read_table_rows,
    with_clashing_columns,
)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def collect_simhashes(spark, lines: list[str]) -> list:
    df = create_small_df(
        spark, [(line.split(),) for line in lines], "words array<string>"
    )
    df = df.withColumn("hashes", transform("words", lambda word: xxhash64(word)))
    return with_simhash(df).withColumn("keys", block_keys()).collect()


def test_simhash_block_is_bitwise_majority_of_word_hashes(spark):
    for row in collect_simhashes(
        spark, [random_text(n_words, n_words) for n_words in (1, 4, 30, 800, 5000)]
    ):
        for block, (low, high) in enumerate(pairwise(BLOCK_RANGES)):
            block_hashes = {value for value in row.hashes if low < value < high}
            bit_positions = [8 * byte + bit for byte in range(8) for bit in (0, 1)]
            bit_counts = [
                sum(value >> pos & 1 for value in block_hashes) for pos in bit_positions
            ]
            bits = sum(
                (2 * count > len(block_hashes)) << bit
                for bit, count in enumerate(bit_counts)
            )
            assert row[f"block_{block}"] == bits | min(len(block_hashes), 3) << 16


def test_one_word_variants_share_a_block_key_and_unrelated_lines_do_not(spark):
    lines = [random_text(seed, 12 + seed % 40) for seed in range(300)]
    variants = [replace_random_words(line, seed, 1) for seed, line in enumerate(lines)]
    keys = [
        set(row.keys) - {None} for row in collect_simhashes(spark, lines + variants)
    ]
    assert sum(bool(left & right) for left, right in zip(keys, keys[300:])) >= 297
    assert not any(left & right for left, right in combinations(keys[:300], 2))


def test_removes_similar_lines_with_many_changed_words(spark):
    lines = [random_text(seed, 15 + seed % 60) for seed in range(120)]
    pairs = [
        (x, replace_random_words(x, seed, len(x.split()) // 6))
        for seed, x in enumerate(lines)
    ]
    control_lines = [random_text(seed, 20) for seed in range(200, 220)]
    pairs += [
        (x, replace_random_words(x, seed, 8)) for seed, x in enumerate(control_lines)
    ]
    similar_ids = {
        i for i, x in enumerate(pairs) if 5 * edit_distance(*x) <= max(map(len, x))
    }
    cleaned = dedup_lines(
        make_documents(spark, enumerate(map("\n".join, pairs)))
    ).collect()
    assert 80 < len(similar_ids) < len(pairs)
    assert {row.doc_id for row in cleaned if row.removed_lines} == similar_ids


def test_short_and_unspaced_lines_match_brute_force(spark):
    # Synthetic footers and letter sequences.
    lines = [
        "page 1",
        "page 2",
        "copyright 2023",
        "copyright 2024",
        "menu",
        "menus",
        "mend",
    ]
    lines += [f"last updated {year}" for year in (1999, 2019)]
    lines += [f"この文章は試験のために作られた架空の例です第{n}版" for n in (1, 22)]
    rng = random.Random(1)
    lines += ["".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(120)]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(lines), 2)
        if 5 * edit_distance(x, y) <= max(len(x), len(y))
    ]
    deduped = drop_duplicate_lines(make_documents(spark, enumerate(lines))).collect()
    assert {row.doc_id for row in deduped} == set(
        least_reachable(range(len(lines)), edges).values()
    )


def test_skewed_buckets_match_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(line_dedup, "_LINES_PER_TILE_SIDE", 1)
    lines = [
        replace_random_words(random_text(1, 9), seed, 1 + seed % 2)
        for seed in range(70)
    ]
    lines += [
        f"{random_text(2, 8)} {'xyz'[seed % 3] * (20 + seed)}" for seed in range(24)
    ]
    lines.append(random_text(3, 14))
    for seed in range(15):
        lines.append(replace_random_words(lines[-1], seed, 1))
    lines += [random_text(seed, 10) for seed in range(10, 40)]
    lines += [f"  {line.upper()}!" for line in lines[::9]]

    normalised = [" ".join(re.findall(r"\w+", line.lower())) for line in lines]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(normalised), 2)
        if x == y or 10 * edit_distance(x, y) <= max(len(x), len(y))
    ]
    components = least_reachable(range(len(lines)), edges)
    assert 40 < len(set(components.values())) < len(lines) - 40

    starts = range(0, len(lines), 4)
    docs = make_documents(
        spark, [(start, "\n".join(lines[start : start + 4])) for start in starts]
    )
    for row in dedup_lines(docs, min_similarity=0.9).collect():
        line_ids = range(row.doc_id, min(row.doc_id + 4, len(lines)))
        assert row.removed_lines == [
            i - row.doc_id for i in line_ids if components[i] != i
        ]
        assert row.text == "\n".join(lines[i] for i in line_ids if components[i] == i)


def test_lines_with_shared_passage_fetch_text_once_without_missing_matches(
    spark, monkeypatch
):
    tile_inputs, in_tiles = [], line_dedup.in_tiles
    monkeypatch.setattr(
        line_dedup,
        "in_tiles",
        lambda *args: tile_inputs.append(args[0]) or in_tiles(*args),
    )
    monkeypatch.setattr(line_dedup, "_LINES_PER_TILE_SIDE", 30)
    lines = [
        f"{random_text(100 + seed, 9 + seed % 6)} {random_text(1, 20)}"
        for seed in range(200)
    ]
    docs = make_documents(spark, enumerate(lines))
    sketches = scratch.materialize(
        with_sketches(docs.selectExpr("doc_id", "text line"), 0.8)
    )
    columns = ["doc_id", "line", "length", "gaps"]
    gram_postings, word_postings = (
        part.select("bucket", *columns) for part in build_posting_parts(sketches, 0.8)
    )
    postings = scratch.materialize(gram_postings.union(word_postings))
    candidates = postings.join(
        postings.selectExpr("bucket", *[f"{x} other_{x}" for x in columns]), "bucket"
    )
    pairs = candidates.where(can_align(0.8)).select(
        "doc_id", "other_doc_id", "line", "other_line"
    )
    match_condition = "5 * levenshtein(line, other_line) <= greatest(length(line), length(other_line))"
    edges = (
        scratch.materialize(pairs.distinct())
        .where(match_condition)
        .select("doc_id", "other_doc_id")
    )
    components = least_reachable(range(len(lines)), edges.collect())
    assert 40 < len(set(components.values())) < len(lines) - 20
    assert {row.doc_id for row in drop_duplicate_lines(docs).collect()} == set(
        components.values()
    )
    assert len(lines) / 2 < sum(df.count() for df in tile_inputs) < 2 * len(lines)


def test_skips_comparison_when_shared_text_offsets_are_too_far_apart(
    spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "is_similar", lambda *_: lit(True))
    # Synthetic strings of CJK ideographs.
    a, b, c = ("".join(chr(0x4E00 + 200 * n + i) for i in range(200)) for n in range(3))
    lines = [a + b[:70], c[:70] + a, c[100:110] + a + b[100:160]]
    deduped = drop_duplicate_lines(make_documents(spark, enumerate(lines))).collect()
    assert {row.doc_id for row in deduped} == {0, 1}


def test_groups_sharing_keys_at_different_offsets_are_not_tiled(spark, monkeypatch):
    tile_inputs, in_tiles = [], buckets.in_tiles
    monkeypatch.setattr(
        buckets,
        "in_tiles",
        lambda *args: tile_inputs.append(args[0]) or in_tiles(*args),
    )
    # Rotations of a synthetic string of CJK ideographs.
    text = "".join(chr(0x4E00 + i) for i in range(300))
    lines = [
        text[shift:] + text[:shift] + suffix
        for shift in (0, 100, 200)
        for suffix in "xyz"
    ]
    deduped = drop_duplicate_lines(make_documents(spark, enumerate(lines))).collect()
    assert {row.doc_id for row in deduped} == {0, 3, 6}
    assert sum(df.count() for df in tile_inputs) == 0


def test_keys_align_when_shifted_by_max_edit_distance(spark):
    # Synthetic strings of CJK ideographs. The last padding character takes two UTF-16 code units.
    rng, rows = random.Random(1), []
    cases = [(size, "x") for size in (40, 120, 400, 1600, 6400, 280_000)] + [
        (400, "𠀀")
    ]
    for case, (size, padding) in enumerate(cases):
        line = "".join(chr(0x4E00 + rng.randrange(9000)) for _ in range(size))
        rows += [(case, False, line), (case, True, padding * (size // 4) + line)]
    lines = create_small_df(spark, rows, "pair int, padded boolean, line string")
    sketches = scratch.materialize(with_sketches(lines, 0.8))
    actual = set()
    for postings in build_posting_parts(sketches, 0.8, parts=2):
        right_cols = ["pair", "bucket", "length other_length", "gaps other_gaps"]
        candidates = postings.where("padded").join(
            postings.where("NOT padded").selectExpr(*right_cols), right_cols[:2]
        )
        actual.update(candidates.select("pair", can_align(0.8)).distinct().collect())
    assert actual == {(case, True) for case in range(len(cases))}


def test_split_postings_and_hot_key_sampling_miss_no_duplicates(spark, monkeypatch):
    for name, value in {
        "_LINES_PER_PART": 40,
        "_THINNING": 2,
        "_CROWD_IN_DRAW": 3,
    }.items():
        monkeypatch.setattr(line_dedup, name, value)
    lines = [random_text(seed, 12 + 9 * seed) for seed in range(40)]
    lines += [
        replace_random_words(line, seed, 1 + seed // 2)
        for seed, line in enumerate(lines)
    ]
    lines += [replace_random_words(lines[2], seed, 1) for seed in range(30)]
    deduped = drop_duplicate_lines(make_documents(spark, enumerate(lines))).collect()
    assert {row.doc_id for row in deduped} == set(range(40))


def test_each_posting_part_is_shuffled_once(spark, monkeypatch):
    written_dfs, write_table = [], scratch.write_table
    monkeypatch.setattr(
        scratch,
        "write_table",
        lambda *args: written_dfs.append(args[0]) or write_table(*args),
    )
    monkeypatch.setattr(line_dedup, "_LINES_PER_PART", 1)
    dedup_lines(
        make_documents(spark, [(seed, random_text(seed, 60)) for seed in range(2)])
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plans = [get_executed_plan(df) for df in written_dfs]
    semi_join_plans = [
        plan for plan in plans if re.search(r"SortMergeJoin \[bucket.*LeftSemi", plan)
    ]
    assert [plan.count("ReusedExchange") for plan in semi_join_plans] == [1, 1, 1]


def test_posting_parts_are_small_and_read_one_gram_width(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_LINES_PER_PART", 1)
    rows = [(seed, random_text(seed, (4, 12, 60)[seed % 3])) for seed in range(300)]
    sketches = with_sketches(
        create_small_df(spark, rows, "node bigint, line string"), 0.8
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(sketches)
    )
    sketches = scratch.write_table(
        sketches, scratch.new_scratch_folder(spark, "lines"), "gram_bytes"
    )
    columns = ["node", "bucket", "gram_bytes"]
    parts = [
        part.select(columns).collect()
        for part in line_dedup._build_postings_by_width(sketches, 0.8)
    ]
    all_postings = [
        row
        for part in build_posting_parts(sketches, 0.8)
        for row in part.select(columns).collect()
    ]
    assert Counter(row for part in parts for row in part) == Counter(all_postings)
    assert sum(len({x.bucket for x in part}) for part in parts) == len(
        {x.bucket for x in all_postings}
    )
    assert 10 * max(map(len, parts)) < len(all_postings)
    assert all(len({row.gram_bytes for row in part}) == 1 for part in parts[:-1])


def test_handles_edge_case_long_and_duplicate_rows(spark):
    footer = random_text(1, 20)
    long_line = random_text(2, 4000)
    multiline_text = random_text(3, 120_000, 8)
    unchanged = [(doc_id, text, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    cases = [
        *unchanged,
        (None, f"{footer}\n---", f"{footer}\n---"),
        (20, f"{long_line}\n\n---\n{footer}\r", f"{long_line}\n\n---"),
        (21, f"{replace_random_words(long_line, 1, 1)}\nOne!\nnew\nNEW", "new"),
        *[(22, f"twice\n{replace_random_words(footer, 1, 1)}", "twice")] * 2,
        (23, f"{multiline_text}\n{multiline_text}", multiline_text),
        (24, footer, ""),
    ]
    docs = make_documents(spark, [case[:2] for case in cases]).withColumn(
        "n_lines", lit("theirs")
    )
    cleaned = dedup_lines(with_clashing_columns(docs)).collect()
    assert Counter(row[:2] for row in cleaned) == Counter(
        (doc_id, text) for doc_id, _, text in cases
    )
    assert {row.doc_id: row.n_lines for row in cleaned}.items() >= {
        0: 0,
        1: 1,
        21: 4,
    }.items()
    assert list(cleaned[0][5:-1]) == CLASHING_COLUMNS


def test_drops_documents_left_blank_by_deduplication(spark):
    docs = make_documents(
        spark, [(1, "a b\nc"), (2, "A, b\n\nC."), (3, ""), (4, None), (5, "c\nd")]
    )
    deduped = drop_duplicate_lines(docs)
    assert deduped.columns == docs.columns
    assert dict(row[:2] for row in deduped.collect()) == {
        1: "a b\nc",
        3: "",
        4: None,
        5: "d",
    }


def test_query_removes_duplicate_lines_without_python_udfs(
    spark, sample_dir, monkeypatch
):
    written_dfs, write_table = [], scratch.write_table
    monkeypatch.setattr(
        scratch,
        "write_table",
        lambda *args: written_dfs.append(args[0]) or write_table(*args),
    )
    result = queries.fuzzy_line_dedup(spark, sample_dir)
    input_lines = {
        row["doc_id"]: row["text"].split("\n")
        for row in read_table_rows(sample_dir, "documents")
    }
    line_counts = Counter()
    for row in result.collect():
        lines = enumerate(input_lines.pop(row.doc_id))
        retained_lines = [
            line for number, line in lines if number not in row.removed_lines
        ]
        assert (
            row.text == "\n".join(retained_lines)
            and row.n_lines == len(retained_lines) + row.n_removed
        )
        line_counts.update(line for line in retained_lines if re.search(r"\w", line))
    assert not input_lines and set(line_counts.values()) == {1}
    forbidden_operators = re.compile("Python|Arrow|Pandas|Cartesian|NestedLoop")
    assert not any(
        forbidden_operators.search(get_executed_plan(df))
        for df in [*written_dfs, result]
    )


def test_shuffle_files_are_cleaned_up_after_each_write(spark, monkeypatch):
    manager = spark._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = list(manager.localDirsString())
    write_table = scratch.write_table
    leaked_files = []

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    def write_and_record_leaks(df, path):
        existing_files = list_shuffle_files()
        written_df = write_table(df, path)
        deadline = time.monotonic() + (0 if leaked_files else 5)
        while list_shuffle_files() - existing_files and time.monotonic() < deadline:
            time.sleep(0.01)
        leaked_files.extend(list_shuffle_files() - existing_files)
        return written_df

    monkeypatch.setattr(scratch, "write_table", write_and_record_leaks)
    docs = make_documents(
        spark,
        [
            (seed, replace_random_words(random_text(1, 30), seed, 1))
            for seed in range(3)
        ],
    )
    assert line_dedup.find_duplicate_lines(docs).count() == 2 and not leaked_files


def test_handles_empty_input(spark):
    assert dedup_lines(make_documents(spark, [])).isEmpty()
