"""Near-duplicate document detection using an inverted index on MinHash signature coordinates.

Each distinct shingle set is indexed under every (coordinate, value) pair of its signature. Two
sets become a candidate pair if they collide in enough posting lists. Prefix filtering limits the
work: a set that needs t collisions and shares s lists with other sets must collide in one of the
s - t + 1 shortest, its prefix. Only prefix lists are merged. Long lists, caused by common passages,
are skipped, and their collisions are counted from the candidates' signatures instead. Candidates
are then verified against their full shingle sets.
"""

from fractions import Fraction
from functools import partial
from itertools import accumulate
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
)

from lotwise.llm import shingles
from lotwise.llm.buckets import connect_within_buckets, in_tiles
from lotwise.llm.components import min_per_component
from lotwise.llm.documents import DOC_KEY, replicate_rows, select_with_key
from lotwise.llm.shingles import SIGNATURE_LENGTH
from lotwise.operators.joins import lookup_join
from lotwise.scratch import materialize

_SKETCH_SCHEMA = "doc_id bigint, row_hash bigint, n_shingles bigint, digest binary, signature array<bigint>"
_CANDIDATE_SCHEMA = "tile bigint, node bigint, component bigint, partners array<bigint>"
_SETS_PER_BLOCK = 256
_SHINGLES_PER_BLOCK = 1 << 20


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    miss_rate: float = 1e-6,
    seed: int = 42,
) -> DataFrame:
    """Return ``doc_id``, ``row_hash``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Two documents are linked if the Jaccard similarity of their ``width``-word shingle sets is at
    least ``threshold``. ``component_id`` is the minimum id in the connected component, and that
    document is kept. Pairs below the threshold are never linked. The false negative probability is
    under ``miss_rate`` for a pair exactly at the threshold, and much lower above it. Neither
    posting list length nor the number of matches per document is capped.

    A text that is null or has no words has no shingles, is never linked and is kept. A row without
    an id is also unlinked and kept, with a null ``component_id``. A text of fewer than ``width``
    words forms a single shingle, and long texts are not truncated. Duplicate rows get the same
    result, and texts that share an id are evaluated separately. Empty input returns no rows, and
    extra columns are ignored.
    """
    texts = select_with_key(docs, col("text").cast("string"))
    sketches = texts.mapInArrow(
        partial(shingles.compute_sketches, width=width, seed=seed), _SKETCH_SCHEMA
    )
    sketches = materialize(sketches)
    is_linkable = expr("n_shingles > 0 AND doc_id IS NOT NULL")
    representative = F.min(struct(*DOC_KEY, "n_shingles", "signature")).alias("first")
    shingle_sets = (
        sketches.filter(is_linkable)
        .groupBy("digest")
        .agg(representative, count("*").alias("copies"))
    )
    node_id = monotonically_increasing_id().alias("node")
    shingle_sets = materialize(
        shingle_sets.select(node_id, "digest", "copies", "first.*")
    )

    min_collisions = collisions_needed(threshold, miss_rate)
    candidate_sets = _with_prefixes(shingle_sets, min_collisions)
    labels = _link_sets(
        candidate_sets, texts, Fraction(str(threshold)), min_collisions, width
    )
    components = shingle_sets.join(
        min_per_component(shingle_sets, labels, "doc_id"), "node", "left"
    )
    components = components.select("digest", coalesce("least", "doc_id").alias("least"))
    component_id = when(is_linkable, col("least")).otherwise(col("doc_id"))
    return sketches.join(components, "digest", "left").select(
        *DOC_KEY,
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Return one copy of each row kept by ``find_near_duplicates``, with all its columns."""
    dedup_results = find_near_duplicates(docs, threshold, width)
    return replicate_rows(docs, dedup_results, F.max("kept"))


def collisions_needed(threshold: float, miss_rate: float) -> int:
    """Return the highest collision cutoff that meets ``miss_rate`` for pairs at the threshold."""
    if not 0 < threshold <= 1 or (1 - threshold) ** SIGNATURE_LENGTH > miss_rate:
        raise ValueError(
            f"{SIGNATURE_LENGTH} coordinates can't find a similarity of {threshold}"
        )
    probabilities = (
        comb(SIGNATURE_LENGTH, k)
        * threshold**k
        * (1 - threshold) ** (SIGNATURE_LENGTH - k)
        for k in range(SIGNATURE_LENGTH)
    )
    return sum(
        cumulative_prob <= miss_rate for cumulative_prob in accumulate(probabilities)
    )


def _with_prefixes(shingle_sets: DataFrame, needed: int) -> DataFrame:
    """Keep sets in at least ``needed`` shared posting lists and add their prefix as ``buckets``."""
    postings = shingle_sets.select("node", explode("signature").alias("bucket"))
    list_lengths = (
        postings.groupBy("bucket").agg(count("*").alias("length")).filter("length > 1")
    )
    prefix = F.slice("lists.bucket", 1, size("lists") - needed + 1)
    node_prefixes = (
        postings.join(materialize(list_lengths), "bucket")
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct("length", "bucket"))).alias("lists"),
            F.sum("length").alias("collisions"),
        )
        .filter(size("lists") >= needed)
        .select("node", "collisions", prefix.alias("buckets"))
    )
    return materialize(
        lookup_join(shingle_sets, node_prefixes, ["node"], "inner", skewed=False)
    )


def _link_sets(
    candidate_sets: DataFrame,
    texts: DataFrame,
    threshold: Fraction,
    needed: int,
    width: int,
) -> DataFrame:
    candidate_texts = lookup_join(
        texts, candidate_sets.select(*DOC_KEY, "node"), DOC_KEY, "inner", skewed=False
    )
    candidate_texts = candidate_texts.select("node", "text").dropDuplicates(["node"])
    serialize = partial(shingles.serialize_sets, width=width)
    full_sets = materialize(
        candidate_texts.mapInArrow(serialize, "node bigint, shingles binary")
    )
    threshold = threshold.limit_denominator(1_000_000)
    signatures = candidate_sets.select(
        "node", "signature", _coordinate_bitmask("buckets").alias("prefix")
    )

    def verify_candidates(candidates: DataFrame) -> DataFrame:
        confirm_links = partial(shingles.confirm_links, threshold=threshold)
        rows = _by_tile(candidates.join(full_sets, "node"))
        return rows.mapInArrow(confirm_links, "a bigint, b bigint")

    def link_to_pivots(pivot_pairs: DataFrame) -> DataFrame:
        # A pivot has at most collisions / needed candidates.
        n_blocks = ceil(col("collisions") / needed * _load()).alias("blocks")
        pivots = candidate_sets.select(
            col("node").alias("pivot"), expr("signature theirs"), n_blocks
        )
        pairs = pivot_pairs.join(
            candidate_sets.select("node", "signature"), "node"
        ).join(pivots, "pivot")
        endpoints = pairs.filter(
            size(array_intersect("signature", "theirs")) >= needed
        ).selectExpr(
            "xxhash64(pivot, pmod(xxhash64(node), blocks)) tile",
            "stack(2, node, array(pivot), pivot, array_repeat(pivot, 0)) AS (node, partners)",
        )
        return verify_candidates(
            endpoints.distinct().withColumn("component", col("node"))
        )

    def find_links(tiles: DataFrame) -> DataFrame:
        count_collisions = partial(shingles.count_collisions, needed=needed)
        return verify_candidates(
            _by_tile(tiles).mapInArrow(count_collisions, _CANDIDATE_SCHEMA)
        )

    def link_within_tiles(tiles: DataFrame) -> DataFrame:
        rows = tiles.join(signatures, "node")
        return find_links(rows.withColumn("own", _coordinate_bitmask("array(bucket)")))

    def link_within_bucket_groups(members: DataFrame) -> DataFrame:
        rows = members.join(signatures, "node").withColumn(
            "own", _coordinate_bitmask("own")
        )
        return find_links(in_tiles(rows, ["signature", "prefix", "own"]))

    bucket_entries = candidate_sets.select(
        explode("buckets").alias("bucket"),
        "node",
        struct("collisions", "copies").alias("centrality"),
        _load().alias("load"),
    )
    return connect_within_buckets(
        bucket_entries,
        link_to_pivots,
        link_within_tiles,
        try_crowds=link_within_bucket_groups,
    )


def _coordinate_bitmask(buckets: str) -> Column:
    """Return a bigint bitmask of the signature coordinates of the given posting lists."""
    bit = f"shiftleft(1L, pmod(list, {SIGNATURE_LENGTH}))"
    return expr(f"aggregate({buckets}, 0L, (bits, list) -> bits | {bit})")


def _load() -> Column:
    return 1 / _SETS_PER_BLOCK + col("n_shingles") / _SHINGLES_PER_BLOCK


def _by_tile(rows: DataFrame) -> DataFrame:
    return rows.repartition("tile").sortWithinPartitions("tile", "node")
