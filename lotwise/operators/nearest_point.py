"""An exact multidimensional nearest-neighbour join.

Points that fit the broadcast limit are indexed once and sent to every task. Otherwise they are
spatially partitioned into compact cells of equal size. A few sample points from each cell give
every probe an upper bound on its nearest-neighbour distance, and the probe is routed only to cells
whose bounding box is within that bound. Each cell is searched independently, and the closest match
per probe is kept.
"""

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, pmod, struct, xxhash64
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from lotwise.operators.bins import with_bin
from lotwise.operators.box_tree import BoxTree, coordinates, with_nearest
from lotwise.operators.dedup import min_row_per_key
from lotwise.operators.joins import broadcast_limit, size_in_memory
from lotwise.operators.ordered import SLICE, assign_range_slices
from lotwise.operators.sketches import column_cuts
from lotwise.schemas import extend_schema
from lotwise.scratch import materialize

ROWS_PER_CELL = 50_000

_MAX_SLICES = 1 << 18
_MAX_BOUNDING_BOXES = 1 << 19
_MAX_BOXES_PER_CELL = 256
_QUANTILES = 256
# An index is larger than its rows, and every Python worker of an executor holds its own copy.
_INDEX_OVERHEAD = 8


def nearest_point_join(
    probes_df: DataFrame,
    points_df: DataFrame,
    weights: Mapping[str, float],
    payload_cols: Sequence[str],
    rows_per_cell: int = ROWS_PER_CELL,
) -> DataFrame:
    """Add the ``distance`` and ``point`` of the nearest neighbour to each row of ``probes_df``.

    Probes must be distinct, and both inputs must have finite values in the ``weights`` columns.
    ``distance`` is the weighted Manhattan distance, summed in the order of ``weights``. ``point``
    is a struct of ``payload_cols``, and ties go to the smallest struct. Both columns are null if
    ``points_df`` is empty.
    """
    axes = [f"axis_{i}" for i in range(len(weights))]
    axis_exprs = [
        col(name).cast("double").alias(axis) for name, axis in zip(weights, axes)
    ]
    axis_weights = np.array(list(weights.values()), dtype=float)
    points_df = points_df.select(*axis_exprs, struct(*payload_cols).alias("point"))
    points_df = materialize(min_row_per_key(points_df, axes, ["point"]))
    probes_df = probes_df.select(*axis_exprs, struct(*probes_df.columns).alias("probe"))
    output_schema = StructType(
        [
            probes_df.schema["probe"],
            StructField("distance", DoubleType()),
            points_df.schema["point"],
        ]
    ).toNullable()

    num_points, size_bytes = points_df.agg(
        count("*"), size_in_memory(points_df)
    ).first()
    if num_points == 0:
        matches_df = probes_df.select("probe").to(output_schema)
    elif size_bytes * _INDEX_OVERHEAD <= broadcast_limit(points_df.sparkSession):
        matches_df = _broadcast_search(
            probes_df, points_df, axes, axis_weights, output_schema
        )
    else:
        parallelism = points_df.sparkSession.sparkContext.defaultParallelism
        num_slices = min(
            max(math.ceil(num_points / rows_per_cell), 2 * parallelism), _MAX_SLICES
        )
        cells_df = _with_cells(points_df, axes, axis_weights, num_slices)
        routed_df = materialize(
            _route_probes(
                probes_df,
                _collect_bounding_boxes(cells_df, axes, num_slices),
                axes,
                axis_weights,
            )
        )
        candidates_df = _search_cells(
            routed_df, cells_df, axes, axis_weights, output_schema, rows_per_cell
        )
        matches_df = min_row_per_key(candidates_df, ["probe"], ["distance", "point"])
    return matches_df.select("probe.*", "distance", "point")


def _broadcast_search(
    probes_df: DataFrame,
    points_df: DataFrame,
    axes: list[str],
    weights: np.ndarray,
    output_schema: StructType,
) -> DataFrame:
    sorted_points = points_df.toArrow().sort_by("point").combine_chunks()
    tree = BoxTree.of_points(coordinates(sorted_points, axes), weights)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from with_nearest(
                pa.table(batch), sorted_points, tree, axes
            ).to_batches()

    return probes_df.mapInArrow(search_batches, output_schema)


def _with_cells(
    points_df: DataFrame, axes: list[str], weights: np.ndarray, num_slices: int
) -> DataFrame:
    """Assign cells by tiling the narrower axes by quantile, then range-partitioning on the widest.

    Each axis is split in proportion to its weighted spread, so that cells are roughly cubic.
    """
    quantiles_df = column_cuts(points_df, axes, _QUANTILES, sketch_size=4 * _QUANTILES)
    quantiles = np.array(quantiles_df.select(*axes).first())
    spread = weights * (quantiles[:, -_QUANTILES // 8] - quantiles[:, _QUANTILES // 8])
    bins_per_axis = np.ones(len(axes), dtype=int)
    while bins_per_axis.prod() < num_slices:
        bins_per_axis[(spread / bins_per_axis).argmax()] += 1

    widest, *narrower = np.argsort(-bins_per_axis)
    tiled_df = points_df.withColumn("tile", lit(0).cast("bigint"))
    for axis in narrower:
        num_bins = int(bins_per_axis[axis])
        cuts = quantiles[axis, np.arange(1, num_bins) * (_QUANTILES - 1) // num_bins]
        tiled_df = with_bin(tiled_df, "bin", axes[axis], cuts, cut_in_bin_below=True)
        tiled_df = tiled_df.withColumn(
            "tile", col("tile") * num_bins + col("bin")
        ).drop("bin")
    sliced_df = assign_range_slices(
        tiled_df, ["tile", *[axes[axis] for axis in (widest, *narrower)]], num_slices
    )
    return sliced_df.select(
        *axes, "point", (col("tile") * num_slices + col(SLICE)).alias("cell")
    )


def _collect_bounding_boxes(
    cells_df: DataFrame, axes: list[str], num_slices: int
) -> pa.Table:
    """Collect a bounding box and minimum point for each of a cell's capped number of hash buckets."""
    num_buckets = min(_MAX_BOUNDING_BOXES // num_slices, _MAX_BOXES_PER_CELL)
    samples_df = cells_df.groupBy(
        "cell", pmod(xxhash64(*axes), lit(num_buckets)).alias("lot")
    ).agg(
        F.min(struct("point", *axes)).alias("scout"),
        *[F.min(axis).alias(f"low_{axis}") for axis in axes],
        *[F.max(axis).alias(f"high_{axis}") for axis in axes],
    )
    return samples_df.select("*", "scout.*").drop("scout").toArrow().sort_by("point")


def _route_probes(
    probes_df: DataFrame, samples: pa.Table, axes: list[str], weights: np.ndarray
) -> DataFrame:
    """Return one row per probe and candidate cell that could contain its nearest neighbour."""
    ranked_samples = samples.append_column("rank", pa.array(np.arange(len(samples))))
    cell_boxes = ranked_samples.group_by("cell").aggregate(
        [("rank", "min")]
        + [(f"low_{axis}", "min") for axis in axes]
        + [(f"high_{axis}", "max") for axis in axes]
    )
    cell_ids = cell_boxes["cell"].to_numpy()
    sample_tree = BoxTree.of_points(coordinates(samples, axes), weights)
    cell_tree = BoxTree(
        coordinates(cell_boxes, [f"low_{axis}_min" for axis in axes]),
        coordinates(cell_boxes, [f"high_{axis}_max" for axis in axes]),
        cell_boxes["rank_min"].to_numpy(),
        weights,
    )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coords = coordinates(batch, axes)
            for probe_idx, cell_idx in cell_tree.within(
                coords, *sample_tree.nearest(coords)
            ):
                yield batch.take(probe_idx).append_column(
                    "cell", pa.array(cell_ids[cell_idx])
                )

    return probes_df.mapInArrow(
        route_batches, extend_schema(probes_df.schema, cell=LongType())
    )


def _search_cells(
    routed_df: DataFrame,
    cells_df: DataFrame,
    axes: list[str],
    weights: np.ndarray,
    output_schema: StructType,
    rows_per_cell: int,
) -> DataFrame:
    """Find each probe's nearest point per cell. Hot cells are replicated and their probes salted."""
    # Safe to collect: there is one row per cell, and the number of cells is capped.
    probe_counts = routed_df.groupBy("cell").count().toArrow()
    num_replicas = np.ceil(probe_counts["count"].to_numpy() / rows_per_cell).astype(
        np.int32
    )
    offsets = num_replicas.cumsum(dtype=np.int32) - num_replicas
    replica_map = pa.table(
        {"cell": probe_counts["cell"], "first": offsets, "copies": num_replicas}
    )
    replica_map = broadcast(routed_df.sparkSession.createDataFrame(replica_map))
    num_partitions = int(np.clip(num_replicas.sum(), 1, _MAX_SLICES))

    def group_by_replica(
        df: DataFrame, replica_sql: str, payload_col: str
    ) -> GroupedData:
        keyed_df = df.join(replica_map, "cell").selectExpr(
            f"{replica_sql} AS copy", *axes, payload_col
        )
        return keyed_df.repartitionById(num_partitions, "copy").groupBy("copy")

    def search_cell(probes: pa.Table, points: pa.Table) -> pa.Table:
        sorted_points = points.sort_by("point")
        tree = BoxTree.of_points(coordinates(sorted_points, axes), weights)
        return with_nearest(probes, sorted_points, tree, axes)

    probe_groups = group_by_replica(
        routed_df, "first + pmod(hash(probe), copies)", "probe"
    )
    point_groups = group_by_replica(
        cells_df, "explode(sequence(first, first + copies - 1))", "point"
    )
    return probe_groups.cogroup(point_groups).applyInArrow(search_cell, output_schema)
