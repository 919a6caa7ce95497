"""Nearest-value (as-of) join that matches each row to the closest lookup row in either direction."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
    width_bucket,
)

from lotwise.functions.columns import ColumnOrName, double_array_literal, as_column
from lotwise.functions.numbers import midpoint
from lotwise.operators.bins import with_bin
from lotwise.operators.joins import broadcast_limit, lookup_join, size_in_memory
from lotwise.operators.ordered import next_non_null, ordered_scan, previous_non_null
from lotwise.operators.sketches import approx_cuts
from lotwise.scratch import materialize

_SECTIONS = 64
_ROWS_PER_STEP = 4
_TARGET = "_target"


class NearestLookup:
    """A lookup table for nearest-value joins on a column of distinct, finite values.

    Each row matches the range between the midpoints with its two neighbours. If the table fits the
    broadcast limit, these ranges are broadcast and the probe side is not shuffled. Values are
    binned into equal-frequency sections, each split into equal-width steps, so a hash join on
    section and step leaves only a few candidate ranges per probe. Otherwise the distinct probe
    values are sorted together with the lookup rows to find the previous and next row for each.
    """

    def __init__(self, lookup_df: DataFrame, value: str):
        self._rows = materialize(lookup_df)
        self._value = value
        row_count, size_bytes, min_value, cuts, max_value = self._rows.agg(
            count("*"),
            size_in_memory(lookup_df),
            F.min(value),
            approx_cuts(value, _SECTIONS, accuracy=10 * _SECTIONS),
            F.max(value),
        ).first()
        self._edges = (
            [min_value, *sorted(set(cuts)), max_value] if row_count else [0, 0]
        )
        self._steps = 1 + row_count // (_SECTIONS * _ROWS_PER_STEP)
        self._is_small = size_bytes <= broadcast_limit(lookup_df.sparkSession)

    def join(
        self,
        probes_df: DataFrame,
        target: ColumnOrName,
        output_col: str,
        both_on_tie: bool = False,
    ) -> DataFrame:
        """Add the lookup row nearest to ``target`` as a struct column.

        The column is null if the target is null or the lookup is empty. A target halfway between
        two rows matches the lower one, or produces one output row for each if ``both_on_tie``.
        """
        probes_df = probes_df.withColumn(_TARGET, as_column(target).cast("double"))
        join_func = self._join_broadcast if self._is_small else self._join_sorted
        return join_func(probes_df, output_col, both_on_tie).drop(_TARGET)

    def _join_broadcast(
        self, probes_df: DataFrame, output_col: str, both_on_tie: bool
    ) -> DataFrame:
        binned_df = self._with_section(probes_df, _TARGET).withColumn(
            "_step", self._step(_TARGET, 0)
        )
        lower_op = ">=" if both_on_tie else ">"
        in_range = expr(
            "_section = _range_section AND _step = _range_step"
            f" AND (_from IS NULL OR {_TARGET} {lower_op} _from) AND (_to IS NULL OR {_TARGET} <= _to)"
        )
        joined_df = binned_df.join(broadcast(self._ranges()), in_range, "left")
        return joined_df.select(*probes_df.columns, col("_row").alias(output_col))

    def _ranges(self) -> DataFrame:
        """Return each lookup row with its match range, exploded to one row per overlapping step."""
        # Section boundaries are actual lookup values. A boundary row is assigned to both adjacent
        # sections, so the nearest row to any target is always in the target's own section.
        lookup_df = self._rows.select(
            col(self._value).alias("_value"), struct("*").alias("_row")
        )
        section = col("_section")
        on_edge = (section > 0) & (col("_value") == self._edge(section))
        section_window = Window.partitionBy("_section").orderBy("_value")
        steps = sequence(self._step("_from", 0), self._step("_to", self._steps + 1))
        return (
            self._with_section(lookup_df, "_value")
            .withColumn(
                "_section", explode(sequence(section - on_edge.cast("int"), section))
            )
            .select(
                "*",
                midpoint(lag("_value").over(section_window), "_value").alias("_from"),
                midpoint("_value", lead("_value").over(section_window)).alias("_to"),
            )
            .select(
                "_from", "_to", "_row", "_section", explode(steps).alias("_range_step")
            )
            .withColumnRenamed("_section", "_range_section")
        )

    def _with_section(self, df: DataFrame, value: str) -> DataFrame:
        return with_bin(
            df, "_section", value, self._edges[1:-1], cut_in_bin_below=False
        )

    def _edge(self, index: Column) -> Column:
        return get(double_array_literal(self._edges), index)

    def _step(self, value: str, default: int) -> Column:
        section = col("_section")
        # Scaling down keeps width_bucket from overflowing on the largest doubles.
        scaled = [
            column / (2 * self._steps)
            for column in (col(value), self._edge(section), self._edge(section + 1))
        ]
        return coalesce(width_bucket(*scaled, self._steps).cast("int"), lit(default))

    def _join_sorted(
        self, probes_df: DataFrame, output_col: str, both_on_tie: bool
    ) -> DataFrame:
        probes_df = materialize(probes_df)
        value = col(self._value)
        combined_df = self._rows.select(
            value.cast("double").alias(_TARGET),
            value.alias("_value"),
            struct("*").alias("_row"),
        ).unionByName(
            probes_df.select(_TARGET).dropna().distinct(), allowMissingColumns=True
        )
        targets_df = ordered_scan(
            combined_df,
            [],
            [_TARGET, "_value"],
            below=previous_non_null("_row"),
            above=next_non_null("_row"),
        ).filter(isnull("_row"))
        matches_df = targets_df.select(
            _TARGET, explode(self._nearer(both_on_tie)).alias(output_col)
        )
        return lookup_join(probes_df, matches_df, [_TARGET])

    def _nearer(self, both_on_tie: bool) -> Column:
        target = col(_TARGET)
        below = col("below")
        above = col("above")
        boundary = midpoint(below[self._value], above[self._value])
        matches_above = target >= boundary if both_on_tie else target > boundary
        return array_compact(
            array(
                when(above.isNull() | (target <= boundary), below),
                when(below.isNull() | matches_above, above),
            )
        )
