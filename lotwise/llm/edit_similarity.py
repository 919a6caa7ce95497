"""Edit similarity as a column expression, optimized for long, similar lines."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    coalesce,
    expr,
    flatten,
    floor,
    greatest,
    length,
    levenshtein,
    lit,
    log2,
    octet_length,
    position,
    sequence,
    split,
    substr,
    transform,
    when,
    zip_with,
)

_ANCHOR_CHARS = 12
_SHORT_CHARS = 48
_LONG_CHARS = 256
_DRIFT_CHARS = 256
_EXTRA_STEPS = 2
_FAST_PATH_MAX_EDITS = 400

CHAR_COUNT_COLUMNS = [f"tally_{i}" for i in range(4)]
_CHAR_CLASSES = 8 * len(CHAR_COUNT_COLUMNS)
# For longer lines the edit budget exceeds the character count difference, so nothing is pruned.
_MAX_COUNTED_CHARS = 320


def is_similar(line: Column, other: Column, min_similarity: float) -> Column:
    """Check whether 1 - edit distance / max length >= ``min_similarity``. The result is exact.

    Spark's ``levenshtein`` is quadratic regardless of its threshold, so two upper bounds are tried
    first. One compares the lines word by word. The other repeatedly bisects long lines at shared
    substrings and compares the segments. The full distance is computed only if both bounds exceed
    the edit budget. Almost all unrelated lines are rejected earlier by a prefix or suffix check,
    since trimming the same number of characters from the same end of both lines never increases
    their distance. These checks are also quadratic, so if the prefixes or suffixes share a
    substring, that check is deferred until the upper bounds have failed.
    """
    max_len = _max_length(line, other)
    max_edits = allowed_edits(max_len, min_similarity)
    trim_len = greatest(max_len - (max_edits * 1.6).cast("int") - 4, lit(0))
    prefixes = [F.left(text, length(text) - trim_len) for text in (line, other)]
    suffixes = [substr(text, trim_len + 1) for text in (line, other)]
    prefix_mismatch, suffix_mismatch = (
        levenshtein(*pair) > max_edits for pair in (prefixes, suffixes)
    )
    check_prefix_early, check_suffix_early = (
        (max_edits <= _FAST_PATH_MAX_EDITS) & ~_shares_substring(*pair)
        for pair in (prefixes, suffixes)
    )

    def is_within_budget(pieces: Column) -> Column:
        def sum_distances(distance_fn: Callable[[Column, Column], Column]) -> Column:
            return aggregate(
                pieces, lit(0), lambda acc, pair: acc + distance_fn(pair[0], pair[1])
            )

        return (sum_distances(_max_length) <= max_edits) | (
            sum_distances(_segment_distance_bound) <= max_edits
        )

    steps = sequence(lit(0), ceil(log2(max_len / _SHORT_CHARS)) + _EXTRA_STEPS)
    segments_match = aggregate(
        steps, array(array(line, other)), _bisect_segments, is_within_budget
    )
    return (
        when(F.abs(length(line) - length(other)) > max_edits, False)
        .when(check_prefix_early & prefix_mismatch, False)
        .when(_wordwise_distance(line, other) <= max_edits, True)
        .when(check_suffix_early & suffix_mismatch, False)
        .when((max_len > _LONG_CHARS) & segments_match, True)
        .when(
            (~check_prefix_early & prefix_mismatch)
            | (~check_suffix_early & suffix_mismatch),
            False,
        )
        .otherwise(call_function("levenshtein", line, other, max_edits) >= 0)
    )


def allowed_edits(max_len: Column, min_similarity: float) -> Column:
    """Return the maximum edit distance between similar lines, given the longer line's length."""
    return floor(max_len * (1 - min_similarity) + 1e-6).cast("int")


def with_char_counts(lines_df: DataFrame) -> DataFrame:
    """Add ``CHAR_COUNT_COLUMNS``, packing one byte per character class count of a short ``line``.

    Each byte is a Johnson counter: it fills with ones and then with zeros. Each increment flips one
    bit, so the Hamming distance between two bytes never exceeds the difference in their counts.
    """
    char_map_sql = (
        f"transform(split(line, ''), one -> char(ascii(one) % {_CHAR_CLASSES}))"
    )
    classes_sql = f"if(length(line) < {_MAX_COUNTED_CHARS}, array_join({char_map_sql}, ''), NULL) classes"
    count_sql = "octet_length(classes) - octet_length(replace(classes, char(number)))"
    pack_sql = (
        f"(bits, number) -> (bits << 8) | (((255 << (({count_sql}) % 16)) >> 8) & 255)"
    )
    count_exprs = [
        f"aggregate(sequence({8 * i}, {8 * i + 7}), 0L, {pack_sql}) {name}"
        for i, name in enumerate(CHAR_COUNT_COLUMNS)
    ]
    return lines_df.selectExpr("*", classes_sql).selectExpr(
        *lines_df.columns, *count_exprs
    )


def passes_char_count_filter(min_similarity: float) -> Column:
    """Check that character count differences fit the edit budget. Similar lines always pass.

    Reads ``CHAR_COUNT_COLUMNS``, ``length`` and their ``other_``-prefixed counterparts. Each edit
    changes either two counts, or one count and the length, by one. Lines with null counts pass.
    """
    hamming_sql = " + ".join(
        f"bit_count({name} ^ other_{name})" for name in CHAR_COUNT_COLUMNS
    )
    max_edits = allowed_edits(greatest("length", "other_length"), min_similarity)
    return (
        expr(f"coalesce(abs(length - other_length) + {hamming_sql}, 0)")
        <= 2 * max_edits
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is used inside a lambda."""
    return transform(array(value), func)[0]


def _max_length(line: Column, other: Column) -> Column:
    return greatest(length(line), length(other))


def _shares_substring(line: Column, other: Column) -> Column:
    # Use interior anchors: edits elsewhere could shift one near an edge out of the other string.
    starts = [(length(line) * thirds / 3).cast("int") for thirds in (1, 2)]
    first_anchor, second_anchor = (
        substr(line, start, lit(_ANCHOR_CHARS)) for start in starts
    )
    return other.contains(first_anchor) | other.contains(second_anchor)


def _segment_distance_bound(piece: Column, other: Column) -> Column:
    """Return an upper bound on edit distance, exact for short segments even if words have moved."""
    is_short = _max_length(piece, other) <= 2 * _SHORT_CHARS
    return when(is_short, levenshtein(piece, other)).otherwise(
        _wordwise_distance(piece, other)
    )


def _bisect_segments(pieces: Column, step: Column) -> Column:
    def bisect_pair(pair: Column) -> Column:
        left, right = pair[0], pair[1]
        # Vary the anchor position between steps in case the previous anchor overlapped an edit.
        anchor_pos = (length(left) * (4 + step % 3) / 11).cast("int")
        search_start = (
            anchor_pos - greatest(length(left) - length(right), lit(0)) - _DRIFT_CHARS
        )
        anchor = substr(left, anchor_pos, lit(_ANCHOR_CHARS))

        def split_at(match_pos: Column) -> Column:
            prefixes = array(F.left(left, anchor_pos - 1), F.left(right, match_pos - 1))
            suffixes = array(substr(left, anchor_pos), substr(right, match_pos))
            return when(match_pos > 0, array(prefixes, suffixes)).otherwise(array(pair))

        split_pairs = let(
            position(anchor, right, greatest(search_start, lit(1))), split_at
        )
        return when(octet_length(left) > _SHORT_CHARS, split_pairs).otherwise(
            array(pair)
        )

    return F.filter(
        flatten(transform(pieces, bisect_pair)), lambda pair: pair[0] != pair[1]
    )


def _wordwise_distance(line: Column, other: Column) -> Column:
    def count_edits(word: Column, other_word: Column) -> Column:
        gap_cost = length(coalesce(word, other_word)) + 1
        return coalesce(
            when(word == other_word, 0), levenshtein(word, other_word), gap_cost
        )

    word_distances = zip_with(split(line, " "), split(other, " "), count_edits)
    return aggregate(word_distances, lit(0), lambda acc, distance: acc + distance)
