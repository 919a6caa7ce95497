"""Remove exact and near-duplicate lines across a corpus.

Only DataFrame operations are used, so no Python runs on the executors.

Each line is normalised to lower-case alphanumeric words. Its SimHash has five 16-bit blocks. The
projections are sparse: each distinct word votes on the bits of a single block, chosen by its hash.
With dense projections, changing one word in ten flips a seventh of the bits, across all blocks.
Here a changed word affects at most two blocks, so by the pigeonhole principle three stay equal, and
each combination of three blocks is used as a join key. Lines that differ in more words are matched
on the many small blocks from ``line_keys``. Candidate pairs are then verified by edit distance.
"""

import math
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    array_join,
    array_min,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lotwise.llm.buckets import connect_within_buckets, in_tiles
from lotwise.llm.components import min_per_component
from lotwise.llm.documents import DOC_KEY, join_decisions, select_with_key
from lotwise.llm.edit_similarity import (
    CHAR_COUNT_COLUMNS,
    allowed_edits,
    is_similar,
    let,
    passes_char_count_filter,
    with_char_counts,
)
from lotwise.llm.line_keys import (
    any_can_align,
    can_align,
    deletion_keys,
    gram_keys_per_line,
    with_gram_keys,
    with_gram_tables,
)
from lotwise.llm.words import WORD_PATTERN
from lotwise.operators.joins import lookup_join
from lotwise.scratch import materialize, new_scratch_folder, temporary_scratch
from lotwise.session import LOW_DISK_SETTINGS, session_defaults, get_shuffle_partitions
from lotwise.sources.tables import write_table

BLOCKS = 5
EQUAL_BLOCKS = 3
BLOCK_BITS = 16
BLOCK_RANGES = [-(2**63) + i * (2**64 - 1) // BLOCKS for i in range(BLOCKS + 1)]
# With fewer words in the matching blocks, all lines containing "of the" would share a bucket.
# Lines left without a word-level key are matched on their character-level keys.
MIN_VOTES = 3

_BLOCK_COLUMNS = [f"block_{i}" for i in range(BLOCKS)]
_DIGEST_COLUMNS = ["digest_0", "digest_1"]
_POSITION_COLUMNS = ["length", "gaps"]
_IS_NEW_PAIR_SQL = (
    "component != other_component AND (node < other_node OR NOT on_right)"
)
_LINES_PER_TILE_SIDE = 256
_CHARS_PER_TILE_SIDE = 1 << 23
# A line's keys are over ten times the size of the line, so they are shuffled in parts. No part
# should need more disk space than shuffling the lines themselves.
_MAX_PARTS = 18
_LINES_PER_PART = 1 << 15
# A bucket is hot if it holds at least _CROWD_IN_DRAW lines from a 1-in-_THINNING sample.
_THINNING = 256
_CROWD_IN_DRAW = 16


def dedup_lines(docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Deduplicate lines in ``text``, keeping the first occurrence of each group of similar lines.

    Two normalised lines are linked if they are equal, or if they share a key at positions that can
    be aligned within the edit budget and 1 - edit distance / longer length is at least
    ``min_similarity``. In each connected component, the occurrence with the lowest ``doc_id`` and
    line number is kept unchanged. Adds ``n_lines`` (the original line count) and ``removed_lines``
    (the zero-based indices of the removed lines). Existing columns with these names are replaced,
    and all others are passed through.

    Text is split on line feeds. Lines without a letter or digit are always kept. Null text stays
    null and has no lines, empty text stays empty, and long texts and lines are compared without
    truncation. Rows with a null id sort first. Duplicate rows count as one document and get the
    same result. Empty input returns no rows.
    """
    lines = split(col("row.text").cast("string"), "\n")
    return _unpack_rows(
        _with_deduplicated_text(docs, min_similarity),
        text=col("text"),
        n_lines=coalesce(array_size(lines), lit(0)).cast("bigint"),
        removed_lines=coalesce("removed", array().cast("array<int>")),
    )


def drop_duplicate_lines(docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Deduplicate as in ``dedup_lines``, but add no columns and drop documents that become blank."""
    retained_df = _with_deduplicated_text(docs, min_similarity).filter(
        isnull("removed") | col("text").rlike(WORD_PATTERN)
    )
    return _unpack_rows(retained_df, text=col("text"))


def find_duplicate_lines(docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Return ``doc_id``, ``row_hash`` and ``line_no`` for each duplicate line, along with the
    ``original`` occurrence that is kept."""
    raw_lines = split("text", "\n")
    normalised = transform(
        raw_lines, lambda line: array_join(normalised_words(line), " ")
    )
    lines = select_with_key(docs, "text").select(
        *DOC_KEY, posexplode(normalised).alias("line_no", "line")
    )
    lines = lines.filter("line != ''")
    position = struct(*DOC_KEY, "line_no")
    digest = [
        xxhash64(lit(seed), "line").alias(name)
        for seed, name in enumerate(_DIGEST_COLUMNS)
    ]
    distinct_df = lines.groupBy("line").agg(
        F.min(position).alias("first"), count("*").alias("copies")
    )
    distinct_df = distinct_df.select(
        "*", *digest, monotonically_increasing_id().alias("node")
    )
    with session_defaults(docs.sparkSession, LOW_DISK_SETTINGS):
        distinct_df, texts, entries = _materialize_candidates(
            distinct_df, min_similarity
        )
        labels = _find_line_components(texts, entries, min_similarity)
        first_occurrences = min_per_component(distinct_df, labels, "first")
        originals = (
            lookup_join(distinct_df, first_occurrences, ["node"], skewed=False)
            .filter("copies > 1 OR least != first")
            .select(*_DIGEST_COLUMNS, coalesce("least", "first").alias("original"))
        )
        occurrences = materialize(lines.select(*DOC_KEY, "line_no", *digest))
        matched_df = lookup_join(occurrences, originals, _DIGEST_COLUMNS, "inner")
    return matched_df.filter(position != col("original")).select(
        *DOC_KEY, "line_no", "original"
    )


def normalised_words(line: Column) -> Column:
    """Tokenise a line into lower-case alphanumeric words."""
    return regexp_extract_all(lower(line), lit(r"[\p{javaLetterOrDigit}\p{M}]+"), 0)


def with_simhash(df: DataFrame) -> DataFrame:
    """Add the SimHash of the word ``hashes``, with one column per block.

    Each block covers one hash range. Its high bits store the number of words that voted on it,
    capped at ``MIN_VOTES``. Spark interprets lambdas, so they are used only for counting.
    """
    # Sort the range boundaries together with the hashes to locate each block's slice.
    boundaries = [f"bigint('{bound}')" for bound in BLOCK_RANGES]
    sorted_hashes = f"sort_array(array_union(hashes, array({', '.join(boundaries)})))"
    sorted_df = df.selectExpr("*", f"{sorted_hashes} line_up")
    positions = [
        f"int(array_position(line_up, {bound})) end_{n}"
        for n, bound in enumerate(boundaries)
    ]
    block_hashes = [
        f"slice(line_up, end_{n} + 1, end_{n + 1} - end_{n} - 1) {name}"
        for n, name in enumerate(_BLOCK_COLUMNS)
    ]
    narrow_counters, blocks = [], []
    for name in _BLOCK_COLUMNS:
        fits_in_byte = f"size({name}) < 128"
        narrow_counters += [
            f"if({fits_in_byte}, {_bit_counters_sql(name, 8, bit)}, 0) {name}_{bit}"
            for bit in (0, 1)
        ]
        narrow_bits = [
            _majority_bits_sql(f"{name}_{bit}", name, 8, bit) for bit in (0, 1)
        ]
        wide_bits = [
            _majority_bits_sql(_bit_counters_sql(name, 32, shift), name, 32, shift)
            for shift in (byte + bit for byte in range(0, 32, 8) for bit in (0, 1))
        ]
        votes = f"shiftleft(least(size({name}), {MIN_VOTES}), {BLOCK_BITS})"
        blocks.append(
            f"if({fits_in_byte}, {' + '.join(narrow_bits)}, {' + '.join(wide_bits)}) + {votes} {name}"
        )
    counts_df = (
        sorted_df.selectExpr("*", *positions)
        .selectExpr("*", *block_hashes)
        .selectExpr("*", *narrow_counters)
    )
    return counts_df.selectExpr(*df.columns, *blocks)


def block_keys() -> Column:
    """Return a join key per combination of ``EQUAL_BLOCKS`` blocks, null if it has too few votes."""
    width = BLOCK_BITS + MIN_VOTES.bit_length()
    keys = []
    for combination_id, names in enumerate(combinations(_BLOCK_COLUMNS, EQUAL_BLOCKS)):
        votes = " + ".join(f"shiftright({name}, {BLOCK_BITS})" for name in names)
        parts = [
            f"shiftleft(bigint({x}), {width * i})"
            for i, x in enumerate([*names, combination_id])
        ]
        keys.append(f"if({votes} >= {MIN_VOTES}, {' | '.join(parts)}, NULL)")
    return expr(f"array({', '.join(keys)})")


def with_sketches(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Add each normalised line's ``length`` and SimHash blocks, then apply ``with_gram_tables``."""
    hashes = transform(split("line", " "), lambda word: xxhash64(word))
    hashed_df = with_simhash(
        lines.withColumns({"length": length("line"), "hashes": hashes})
    )
    return with_gram_tables(hashed_df.drop("hashes"), min_similarity)


def build_posting_parts(
    sketches: DataFrame, min_similarity: float, parts: int = 1
) -> list[DataFrame]:
    """Explode sketches into postings, with one row per line and key.

    Returns ``parts`` DataFrames of n-gram keys, followed by one of SimHash and deletion keys. The
    key column is ``bucket``, and ``gaps`` is null for keys without positional information.
    """
    keys = concat(block_keys(), deletion_keys(col("line"), min_similarity))
    non_gram_df = sketches.filter("is_first").withColumn("bucket", explode(keys))
    non_gram_df = non_gram_df.filter("bucket IS NOT NULL").withColumn(
        "gaps", lit(None).cast("bigint")
    )
    return [
        *(with_gram_keys(sketches, part, parts) for part in range(parts)),
        non_gram_df,
    ]


def _bit_counters_sql(hashes: str, width: int, shift: int) -> str:
    """Build SQL that counts set bits at every ``width``-th position, starting at ``shift``.

    The counters are packed into one long. Narrow counters need fewer passes, while wide ones
    cannot overflow.
    """
    mask = sum(1 << offset for offset in range(0, 64, width))
    return f"aggregate({hashes}, 0L, (sums, h) -> sums + (shiftright(h, {shift}) & {mask}L))"


def _majority_bits_sql(counters: str, hashes: str, width: int, shift: int) -> str:
    """Build SQL that converts packed counters to block bits by majority vote.

    A block uses the two lowest bits of each hash byte.
    """
    return " + ".join(
        f"if(2 * (shiftright({counters}, {offset}) & {(1 << width) - 1}L) > size({hashes}), "
        f"{1 << ((offset + shift) // 8 * 2 + shift % 8)}, 0)"
        for offset in range(0, 64, width)
    )


def _build_postings_by_width(
    sketches: DataFrame, min_similarity: float
) -> list[DataFrame]:
    """Return the rows of ``build_posting_parts``, split so each part reads only its n-gram widths.

    Keys of different widths never match. Each width gets parts in proportion to its share of the
    keys, rounded up. Widths with too few keys to fill a part are combined.
    """
    line_counts = dict(
        sketches.filter("gram_bytes IS NOT NULL")
        .groupBy("gram_bytes")
        .count()
        .collect()
    )
    target_parts = min(
        math.ceil(sum(line_counts.values()) / _LINES_PER_PART), _MAX_PARTS
    )
    key_counts = {
        size: line_counts[size] * gram_keys_per_line(size)
        for size in sorted(line_counts)
    }
    total_keys = sum(key_counts.values())
    postings = []
    rare_sizes = [
        size for size in key_counts if target_parts * key_counts[size] < total_keys
    ]
    for sizes in [
        *([size] for size in key_counts if size not in rare_sizes),
        rare_sizes,
    ]:
        parts = math.ceil(
            target_parts * sum(key_counts[size] for size in sizes) / max(total_keys, 1)
        )
        filtered_df = sketches.filter(col("gram_bytes").isin(sizes))
        postings += [with_gram_keys(filtered_df, part, parts) for part in range(parts)]
    return [*postings, *build_posting_parts(sketches, min_similarity, parts=0)]


def _candidate_postings(sketches: DataFrame, min_similarity: float) -> DataFrame:
    """Return postings that can align with another line, plus all postings in hot buckets.

    Sampling only avoids filtering a hot bucket in a single task. It does not affect which lines
    are linked.
    """
    sample = sketches.filter(f"pmod(xxhash64(node), {_THINNING}) = 0")
    bucket_sizes = (
        reduce(DataFrame.union, build_posting_parts(sample, min_similarity))
        .groupBy("bucket")
        .count()
    )
    hot_buckets = materialize(
        bucket_sizes.filter(f"count >= {_CROWD_IN_DRAW}").select("bucket")
    )
    parts, candidates = _build_postings_by_width(sketches, min_similarity), []
    if not hot_buckets.isEmpty():
        all_postings = build_posting_parts(sketches, min_similarity)
        candidates = [
            postings.join(hot_buckets, "bucket", "left_semi")
            for postings in all_postings
        ]
        parts = [
            postings.join(hot_buckets, "bucket", "left_anti") for postings in parts
        ]

    # Keep the columns in their original order so both sides of the self-join reuse one shuffle.
    columns = ["node", "length", "bucket", "gaps"]
    join_condition = expr("ours.bucket = theirs.bucket AND ours.node != theirs.node")
    join_condition &= can_align(min_similarity, "ours.", "theirs.")
    for postings in parts:
        left, right = (
            postings.select(columns).alias(side) for side in ("ours", "theirs")
        )
        candidates.append(
            materialize(left.join(right.hint("merge"), join_condition, "left_semi"))
        )
    return reduce(
        DataFrame.union, [postings.select(columns) for postings in candidates]
    )


def _materialize_candidates(
    distinct_df: DataFrame, min_similarity: float
) -> tuple[DataFrame, ...]:
    """Write and return three tables: metadata for all lines, candidate texts and their postings.

    The much larger intermediate sketches are deleted as soon as these are written.
    """
    spark = distinct_df.sparkSession
    folders = {
        label: new_scratch_folder(spark, label)
        for label in ("lines", "texts", "entries")
    }
    with temporary_scratch(spark):
        sketches = with_sketches(distinct_df, min_similarity)
        sketches = write_table(
            sketches, new_scratch_folder(spark, "sketches"), "gram_bytes"
        )
        lines, postings = sketches.filter("is_first"), _candidate_postings(
            sketches, min_similarity
        )
        texts, candidate_nodes = (
            lines.select("node", "copies", "line"),
            postings.select("node").distinct(),
        )
        texts = lookup_join(texts, candidate_nodes, ["node"], "left_semi", skewed=False)
        texts = write_table(texts, folders["texts"])
        centrality = texts.selectExpr("node", "copies centrality")
        entries = lookup_join(postings, centrality, ["node"], "inner", skewed=False)
        entries = write_table(entries, folders["entries"])
        lines = write_table(
            lines.select("node", "first", "copies", *_DIGEST_COLUMNS), folders["lines"]
        )
    load = 1 / _LINES_PER_TILE_SIDE + col("length") / _CHARS_PER_TILE_SIDE
    return lines, texts, entries.withColumn("load", load)


def _find_line_components(
    texts: DataFrame, entries: DataFrame, min_similarity: float
) -> DataFrame:
    """Find the connected components of the distinct lines.

    In small buckets, texts are joined to the candidate pairs. In hot buckets, they are joined to
    the members and pairs are verified within each tile, so only matches are emitted. A character
    count filter discards chance collisions between short lines before they become candidate pairs.
    """
    char_counts = with_char_counts(texts).select("node", *CHAR_COUNT_COLUMNS)
    entries = materialize(
        lookup_join(entries, char_counts, ["node"], "inner", skewed=False)
    )
    is_candidate = can_align(min_similarity) & passes_char_count_filter(min_similarity)
    is_match = is_similar(col("line"), col("other_line"), min_similarity)
    # Force sort-merge joins, or Spark would broadcast the texts based on their compressed size.
    left_texts = texts.select("node", "line").hint("merge")
    right_texts = texts.selectExpr("node other_node", "line other_line").hint("merge")

    def verify_pivot_pairs(pivot_pairs: DataFrame) -> DataFrame:
        pairs = pivot_pairs.withColumnRenamed("pivot", "other_node").join(
            left_texts, "node"
        )
        return (
            pairs.join(right_texts, "other_node")
            .filter(is_match)
            .selectExpr("node a", "other_node b")
        )

    def verify_hot_buckets(members: DataFrame) -> DataFrame:
        keys = col("keys")
        position_cols = {
            "length": keys[0]["length"],
            "buckets": keys["bucket"],
            "gaps": keys["gaps"],
        }
        tiles = in_tiles(
            members.join(left_texts, "node").withColumns(position_cols),
            ["line", "own", *position_cols],
        )
        # Tiles are compute-heavy relative to their size, so partitions must not be coalesced.
        tiles = tiles.repartition(get_shuffle_partitions(texts.sparkSession), "tile")
        right_cols = [
            f"{name} other_{name}"
            for name in ("node", "component", "line", *position_cols)
        ]
        right = tiles.filter("on_right").selectExpr("tile", *right_cols).hint("merge")
        max_edits = allowed_edits(greatest("length", "other_length"), min_similarity)
        first_shared_bucket = array_min(array_intersect("buckets", "other_buckets"))
        is_link = (
            when(~expr(_IS_NEW_PAIR_SQL), False)
            .when(expr("abs(length - other_length)") > max_edits, False)
            .when(
                array_contains("own", first_shared_bucket),
                any_can_align(min_similarity) & is_match,
            )
        )
        pairs = tiles.filter("on_left").join(right, "tile").filter(is_link)
        return pairs.selectExpr("component a", "other_component b").distinct()

    detail_cols = [*_POSITION_COLUMNS, *CHAR_COUNT_COLUMNS]
    return connect_within_buckets(
        entries,
        verify_pivot_pairs,
        details=detail_cols,
        worth_trying=is_candidate,
        try_crowds=verify_hot_buckets,
    )


def _with_deduplicated_text(docs: DataFrame, min_similarity: float) -> DataFrame:
    removed_lines = find_duplicate_lines(docs, min_similarity).groupBy(*DOC_KEY)
    removed_lines = removed_lines.agg(
        sort_array(collect_set("line_no")).alias("removed")
    )
    text = col("row.text").cast("string")
    deduped_text = when(
        isnotnull("removed"), let(split(text, "\n"), _join_remaining_lines)
    )
    return join_decisions(docs, removed_lines).withColumn(
        "text", deduped_text.otherwise(text)
    )


def _unpack_rows(df: DataFrame, **overrides: Column) -> DataFrame:
    """Flatten the ``row`` struct; each override replaces the field of its name or is appended."""
    names = df.schema["row"].dataType.names
    fields = [
        overrides.pop(name.lower(), col("row")[name]).alias(name) for name in names
    ]
    return df.select(
        *fields, *[column.alias(name) for name, column in overrides.items()]
    )


def _join_remaining_lines(lines: Column) -> Column:
    retained_indices = array_except(sequence(lit(0), F.size(lines) - 1), "removed")
    return array_join(transform(retained_indices, lambda i: get(lines, i)), "\n")
