"""Exact near-duplicate detection for embeddings using dual-tree traversal of cover trees.

Identical vectors are deduplicated first. The upper levels of the index are nested cells: centres
are selected from a bounded sample of each cell, every vector is assigned to its nearest centre, and
oversized child cells are split recursively. Leaf cells are hash-partitioned into a few blocks, each
with a cover tree in the shared folder. Each pair of blocks is compared in a task unless it can be
pruned by covering radius.

Pruning never drops a matching pair, but its effectiveness depends on the data: for uniformly
distributed high-dimensional directions nothing can be pruned early, and the cost is quadratic in
the number of vectors.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    concat_ws,
    exists,
    expr,
    first,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from lotwise.llm.components import connected_components, min_per_component
from lotwise.llm.cover_tree import cosine_to_distance
from lotwise.llm.vector_blocks import ROOT, Forest
from lotwise.operators.joins import lookup_join
from lotwise.scratch import materialize, new_scratch_folder
from lotwise.session import get_shuffle_partitions

_POINT_COLUMNS = ["node", "copies", "embedding"]
_SAMPLES_PER_CENTRE = 8
_MIN_SAMPLE_SIZE = 64
_MAX_PARTS = 4
_MOST_LEVELS = 4


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    block_rows: int = 4096,
    max_centres: int = 2048,
) -> DataFrame:
    """Group near-duplicate vectors into connected components and flag the rows to keep.

    Reads ``vec_id`` and ``embedding``, and returns ``vec_id``, ``n_links``, ``component_id`` and
    ``kept`` for each input row.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``.
    ``n_links`` is the row's degree, ``component_id`` is the minimum id in its component, and the row
    with that id is kept. Tasks emit counts and spanning trees, so duplicate groups are never
    expanded into all their pairs.

    ``block_rows`` and ``max_centres`` tune the index and do not affect the result. A cell has at
    most ``max_centres`` children, chosen from a sample of about eight vectors per child plus 64.

    A vector that is null, empty or zero, or has a null or non-finite element, has no links and is
    kept. Shorter vectors are treated as zero-padded. Duplicate rows link to each other and get the
    same result. A row with a null id links like any other, but never supplies the component id.
    Empty input returns no rows, and extra columns are ignored.
    """
    hashed_df = _with_digests(vectors)
    points = _distinct_points(hashed_df)
    forest, block_pairs = _index(points, threshold, block_rows, max_centres)
    link_stats = block_pairs.mapInArrow(
        forest.sum_up_pairs, "node bigint, n_links bigint, root bigint"
    )
    link_stats = materialize(link_stats)
    labels = connected_components(link_stats.selectExpr("node a", "root b"))
    results = (
        points.join(
            link_stats.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        )
        .join(min_per_component(points, labels, "vec_id"), "node", "left")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(n_links, 0) n_links",
            "coalesce(least, vec_id) least",
        )
    )
    component_id = coalesce("least", "vec_id")
    return hashed_df.join(results, "digest", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def find_similar_pairs(
    vectors: DataFrame,
    threshold: float = 0.95,
    block_rows: int = 4096,
    max_centres: int = 2048,
) -> DataFrame:
    """Return one row per pair of distinct vectors linked by ``find_near_duplicate_vectors``.

    The columns are ``vec_id``, ``other_id`` and ``cosine``. Identical vectors are represented by
    their minimum id.
    """
    points = _distinct_points(_with_digests(vectors))
    forest, block_pairs = _index(points, threshold, block_rows, max_centres)
    return (
        block_pairs.mapInArrow(forest.list_pairs, "a bigint, b bigint, cosine double")
        .join(points.selectExpr("node a", "vec_id a_id"), "a")
        .join(points.selectExpr("node b", "vec_id b_id"), "b")
        .selectExpr("sort_array(array(a_id, b_id)) ids", "cosine")
        .selectExpr("ids[0] vec_id", "ids[1] other_id", "cosine")
    )


def _with_digests(vectors: DataFrame) -> DataFrame:
    """Add a 128-bit ``digest`` of each embedding for exact deduplication."""
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    embedding = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    df = vectors.select(col("vec_id").cast("bigint"), embedding)
    hashes = [xxhash64(lit(seed), size("embedding"), "embedding") for seed in (1, 2)]
    return df.withColumn(
        "digest", struct(hashes[0].alias("high"), hashes[1].alias("low"))
    )


def _distinct_points(df: DataFrame) -> DataFrame:
    points = df.filter(_is_finite_nonzero(col("embedding"))).groupBy("digest")
    points = points.agg(
        F.min("vec_id").alias("vec_id"),
        F.count("*").alias("copies"),
        first("embedding").alias("embedding"),
    )
    return materialize(points.withColumn("node", monotonically_increasing_id()))


def _is_finite_nonzero(vector: Column) -> Column:
    """Check that the vector is non-zero and has no null or non-finite elements.

    Spark orders NaN above infinity, so the minimum and maximum reveal any non-finite element.
    """
    max_abs = greatest(array_max(vector), -array_min(vector))
    return ~exists(vector, isnull) & (max_abs > 0) & (max_abs < math.inf)


def _index(
    points: DataFrame, threshold: float, block_rows: int, max_centres: int
) -> tuple[Forest, DataFrame]:
    """Build the index and return it with the candidate block pairs, repartitioned across tasks."""
    spark = points.sparkSession
    count, dimensions = points.agg(F.count("*"), F.max(size("embedding"))).first()
    forest = Forest(new_scratch_folder(spark, "trees"), dimensions or 1, threshold)
    # Below this radius, the covering radii prove that all pairs match, so splitting gains nothing.
    exceeds_min_radius = col("radius") > float(cosine_to_distance(threshold)) / 8
    parts = ceil(col("size") / block_rows)

    pending_df = points.select(
        *_POINT_COLUMNS, lit(ROOT).alias("cell"), lit(count).alias("size")
    )
    leaf_dfs = []
    for level in range(1, _MOST_LEVELS + 1):
        assigned_df = _assign_child_cells(pending_df, forest, block_rows, max_centres)
        should_split = (
            exceeds_min_radius & (parts > _MAX_PARTS) & lit(level < _MOST_LEVELS)
        )
        children = _materialize_child_cells(
            assigned_df, forest, when(should_split, 0).otherwise(parts)
        )
        df = lookup_join(assigned_df, children, ["cell", "child"], "inner")
        df = df.withColumn("cell", concat_ws(".", "cell", "child"))
        block_id = expr("concat_ws('-', cell, pmod(xxhash64(node), parts)) block")
        leaf_dfs.append(df.filter("parts > 0").select(*_POINT_COLUMNS, block_id))
        if children.filter("parts = 0").isEmpty():
            break
        pending_df = df.filter("parts = 0")

    blocks = reduce(DataFrame.union, leaf_dfs).repartition(
        get_shuffle_partitions(spark), "block"
    )
    block_pairs = blocks.groupBy("block").applyInArrow(
        lambda block: forest.index_block(block), "block string, partners array<string>"
    )
    return forest, materialize(block_pairs).repartition(
        get_shuffle_partitions(spark), "block", "partners"
    )


def _assign_child_cells(
    df: DataFrame, forest: Forest, block_rows: int, max_centres: int
) -> DataFrame:
    """Split each ``cell`` of ``size`` rows, adding each point's ``child`` and ``distance``."""
    # Target an average child size slightly below one block, so few children need a second block.
    num_centres = least(ceil(1.25 * col("size") / block_rows), lit(max_centres))
    sample_hash = pmod(xxhash64("cell", "node"), "size")
    sample = df.filter(
        sample_hash < _SAMPLES_PER_CENTRE * num_centres + _MIN_SAMPLE_SIZE
    )
    by_cell = sample.select(
        "cell", "node", "embedding", num_centres.alias("wanted")
    ).groupBy("cell")
    materialize(
        by_cell.applyInArrow(lambda cell: forest.store_centres(cell), "cell string")
    )

    points = df.select(*_POINT_COLUMNS, "cell").sortWithinPartitions("cell")
    schema = f"{points.schema.toDDL()}, child bigint, distance double"
    return materialize(points.mapInArrow(forest.place_in_children, schema))


def _materialize_child_cells(
    assigned_df: DataFrame, forest: Forest, parts: Column
) -> DataFrame:
    """Store each child's covering ``radius``, ``size`` and ``parts`` in the forest and return them."""
    children = assigned_df.groupBy("cell", "child").agg(
        F.max("distance").alias("radius"), F.count("*").alias("size")
    )
    by_cell = children.withColumn("parts", parts).groupBy("cell")
    schema = "cell string, child bigint, radius double, size bigint, parts bigint"
    return materialize(
        by_cell.applyInArrow(lambda cell: forest.store_children(cell), schema)
    )
