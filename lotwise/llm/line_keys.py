"""Keys on the characters of a line, under which lines within a share of edits meet.

A table puts a line's distinct character n-grams into the order of a hash. Every four neighbours in
that order are a block. Its key also says in which order they stand in the line, which edits keep
and chance seldom does. Two lines with the share J of their n-grams in common agree in a block with
a probability of about J ** 4, however long they are and however many words differ. One equal block
is enough.

Unrelated lines agree in a block now and then, and such pairs grow with the square of the corpus.
So a key comes with the gaps between its n-grams. An edit changes one gap by one character at most,
which tells nearly all chance meetings from real ones before any text is fetched.

In the shortest lines two edits can spoil most n-grams, so these meet under their subsequences.
"""

import math
from functools import reduce
from itertools import pairwise
from operator import sub

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_position,
    array_repeat,
    coalesce,
    col,
    exists,
    flatten,
    get,
    greatest,
    lit,
    overlay,
    posexplode_outer,
    sequence,
    shiftleft,
    shiftright,
    transform,
    when,
    xxhash64,
)

from lotwise.llm.edit_similarity import allowed_edits, let

_GRAMS_PER_BLOCK = 4
# The n-gram width for pairs whose longer line has at least so many characters. Narrow n-grams
# survive more edits, but unrelated long lines have too many of them in common.
_GRAM_WIDTH_BY_LENGTH = {0: 3, 50: 4, 150: 5, 2000: 7, 8000: 9}
# The blocks for each width. Replacing a fifth of a line, word by word, leaves J near 0.5, and such
# pairs share several. Edits spoil more of the widest n-grams, which further blocks make up for.
_BLOCKS_BY_GRAM_WIDTH = {3: 104, 4: 104, 5: 112, 7: 1024, 9: 6144}
# From here on a similarity of 0.8 allows a third edit.
_SHORT_CHARS = 15
_GAP_BITS = 16
_GAP_MASK = (1 << _GAP_BITS) - 1
_PLACE_MASK = (1 << 32) - 1

# In UTF-16 a position is found without a scan.
_PADDING_SQL = "repeat(char(10), gram_bytes div 2 - 1)"
_PADDED_BYTES_SQL = f"encode(concat({_PADDING_SQL}, line, {_PADDING_SQL}), 'UTF-16BE')"


def with_gram_tables(lines: DataFrame, min_similarity: float) -> DataFrame:
    """A row for each n-gram width of each ``line``, or one with nulls; one of them ``is_first``.

    Reads the line's ``length`` too, and adds ``gram_bytes`` and ``tables``. A table lists only
    where its n-grams first occur, so it takes a fraction of the room of its keys. A line with too
    few n-grams for its blocks gets further, independent tables.
    """

    def ranked(items: str, gram_hash: str, place: str) -> str:
        # A place rides in the low half of its hash. As a lambda's argument, bytes aren't copied.
        each = f"transform({items}, item -> ({gram_hash} & {~_PLACE_MASK}L) | {place})"
        return f"sort_array(transform(array({_PADDED_BYTES_SQL}), data -> {each})[0])"

    def firsts(count: str) -> str:
        is_new = f"(gram, before) -> gram > (grams[before] | {_PLACE_MASK}L)"
        return f"concat(slice(grams, 1, 1), filter(slice(grams, 2, {count}), {is_new}))"

    sizes = transform(
        _gram_widths(col("length"), min_similarity), lambda width: 2 * width
    )
    rows = lines.select("*", posexplode_outer(sizes).alias("nth", "gram_bytes"))
    kept = rows.columns
    starts = "sequence(1, length(data) - gram_bytes + 1, 2)"
    rows = rows.selectExpr(
        "*", ranked(starts, f"xxhash64({_gram_sql('item')})", "item") + " grams"
    )

    by_size = " ".join(
        f"WHEN {2 * width} THEN {blocks}"
        for width, blocks in _BLOCKS_BY_GRAM_WIDTH.items()
    )
    wanted = f"CASE gram_bytes {by_size} END"
    # Lambdas are interpreted, so all n-grams are sifted only where the lowest ones are too few.
    rows = rows.selectExpr("*", f"{firsts(f'2 * {wanted}')} lowest")
    enough = f"size(grams) <= 2 * {wanted} OR {_block_count_sql('lowest')} >= {wanted}"
    rows = rows.selectExpr(
        *kept, f"if({enough}, lowest, {firsts('size(grams)')}) firsts"
    )

    seeds = f"sequence(0, ({wanted} - 1) div {_block_count_sql('firsts')})"
    place = f"(item & {_PLACE_MASK}L)"
    reranked = ranked("firsts", f"xxhash64(seed, xxhash64({_gram_sql(place)}))", place)
    used = (
        f"slice(if(seed = 0, firsts, {reranked}), 1, {wanted} + {_GRAMS_PER_BLOCK - 1})"
    )
    tables = (
        f"transform({seeds}, seed -> transform({used}, item -> int({place}))) tables"
    )
    return rows.selectExpr(
        *lines.columns, "coalesce(nth, 0) = 0 is_first", "gram_bytes", tables
    )


def with_gram_keys(lines: DataFrame, part: int = 0, parts: int = 1) -> DataFrame:
    """A row for each block of the lines' ``tables``, with its key as ``bucket`` and its ``gaps``.

    The keys can be had in ``parts``; equal keys are in the same one. Gaps count characters, so
    they are null where the line's ``length`` shows that some take two units of UTF-16.
    """
    # Coming out of a generator, the bytes are not encoded again for every block.
    rows = lines.selectExpr("*", f"explode(array({_PADDED_BYTES_SQL})) data")
    rows = rows.selectExpr("*", "posexplode(tables) AS (seed, places)")
    rows = rows.selectExpr(
        "*", f"explode(sequence(0, {_block_count_sql('places')} - 1)) start"
    )
    a, b, c, d = (f"get(places, start + {step})" for step in range(_GRAMS_PER_BLOCK))
    # In an array the number stays out of the generated code, so all parts share one compilation.
    rows = rows.filter(
        f"array_contains(array({part}L), pmod(xxhash64({_gram_sql(a)}), {parts}))"
    )
    rows = rows.selectExpr("*", f"{a} a", f"{b} b", f"{c} c", f"{d} d")
    middle = "greatest(least(a, b), least(c, d)), least(greatest(a, b), greatest(c, d))"
    in_line = {
        "place_0": "least(a, b, c, d)",
        "place_1": f"least({middle})",
        "place_2": f"greatest({middle})",
        "place_3": "greatest(a, b, c, d)",
    }
    rows = rows.selectExpr("*", *[f"{place} {name}" for name, place in in_line.items()])
    gaps = " | ".join(
        f"shiftleft(shiftright({place} - {before}, 1) & {_GAP_MASK}L, {_GAP_BITS * at})"
        for at, (before, place) in enumerate(pairwise(["1", *in_line]))
    )
    return rows.selectExpr(
        *lines.columns,
        f"xxhash64(seed, {', '.join(map(_gram_sql, in_line))}) bucket",
        f"if(length(data) = 2 * (length + gram_bytes - 2), {gaps}, NULL) gaps",
    )


def gram_keys_per_line(gram_bytes: int) -> int:
    """About how many keys a line has for n-grams of this size."""
    return _BLOCKS_BY_GRAM_WIDTH[gram_bytes // 2]


def can_align(min_similarity: float, ours: str = "", theirs: str = "other_") -> Column:
    """Whether the allowed edits can bring the common key of two lines to the same places.

    Reads ``length`` and ``gaps`` under each of the two prefixes. Without gaps the lengths alone
    decide. Gaps wrap around, which can only make their differences smaller.
    """
    lengths, gaps = (
        [col(side + name) for side in (ours, theirs)] for name in ("length", "gaps")
    )
    return _within_edit_budget(*lengths, *gaps, min_similarity)


def any_can_align(min_similarity: float) -> Column:
    """``can_align`` for any common key, where lines have arrays of ``buckets`` and of ``gaps``."""
    lengths = col("length"), col("other_length")

    def aligns(bucket: Column) -> Column:
        def gaps(side: str) -> Column:
            return get(
                f"{side}gaps", array_position(f"{side}buckets", bucket).cast("int") - 1
            )

        both = array(gaps(""), gaps("other_"))
        return let(
            both,
            lambda pair: _within_edit_budget(
                *lengths, pair[0], pair[1], min_similarity
            ),
        )

    return exists(array_intersect("buckets", "other_buckets"), aligns)


def deletion_keys(line: Column, min_similarity: float) -> Column:
    """For a short line, hashes of what is left after as many deletions as it may have edits, up to
    two. Similar short lines that are at most two edits apart always have one in common.
    """

    def shortened(text: Column) -> Column:
        places = sequence(lit(1), F.length(text) + 1)
        return transform(places, lambda at: overlay(text, lit(""), at, 1))

    def delete(texts: Column, _: Column) -> Column:
        return array_distinct(flatten(transform(texts, shortened)))

    edits = F.least(allowed_edits(F.length(line), min_similarity), lit(2))
    rests = aggregate(array_repeat(lit(0), edits), array(line), delete)
    keys = transform(rests, lambda rest: xxhash64(rest))
    return when(F.length(line) < _SHORT_CHARS, keys).otherwise(array())


def _within_edit_budget(
    length: Column,
    other_length: Column,
    gaps: Column,
    other_gaps: Column,
    min_similarity: float,
) -> Column:
    def gap(packed: Column, at: int) -> Column:
        return shiftright(packed, _GAP_BITS * at).bitwiseAND(_GAP_MASK)

    def wrapped(number: Column) -> Column:
        return F.abs(shiftright(shiftleft(number, 64 - _GAP_BITS), 64 - _GAP_BITS))

    growth = length - other_length
    changes = [gap(gaps, at) - gap(other_gaps, at) for at in range(_GRAMS_PER_BLOCK)]
    to_the_end = reduce(sub, changes, growth)
    least_edits = coalesce(sum(map(wrapped, changes), wrapped(to_the_end)), lit(0))
    allowed = allowed_edits(greatest(length, other_length), min_similarity)
    return (F.abs(growth) <= allowed) & (least_edits <= allowed)


def _gram_sql(place: str) -> str:
    return f"substring(data, {place}, gram_bytes)"


def _block_count_sql(grams: str) -> str:
    return f"greatest(size({grams}) - {_GRAMS_PER_BLOCK - 1}, 1)"


def _gram_widths(length: Column, min_similarity: float) -> Column:
    """The n-gram widths that a line of this length, or a longer similar line, calls for.

    There are none where ``deletion_keys`` is sure to find every similar line.
    """
    widths = []
    covered = allowed_edits(lit(_SHORT_CHARS - 1), min_similarity) <= 2
    for least, beyond in pairwise([*_GRAM_WIDTH_BY_LENGTH, math.inf]):
        longer = when(covered, max(least, _SHORT_CHARS)).otherwise(least)
        shortest = longer - allowed_edits(longer, min_similarity)
        widths.append(
            when((length >= shortest) & (length < beyond), _GRAM_WIDTH_BY_LENGTH[least])
        )
    return array_compact(array(*widths))
