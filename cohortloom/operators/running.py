"""Running aggregates and ranks over groups that may be too large for one task.

A window function sends a whole group to one task. This module range-partitions large groups into slices, using
boundaries sampled from the sort key. The window runs within each slice and is combined with a carry aggregated from
the other slices. Sampling affects only how balanced the slices are, never the result.
"""

import enum
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.functions.values import ratio
from cohortloom.session import shuffle_partitions
from cohortloom.storage.folders import input_bytes, materialize

# Session config key for the minimum number of rows per slice.
MIN_SLICE_ROWS = "spark.cohortloom.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 100_000
# Slices are hash-partitioned across tasks, so the load is balanced only if each task gets several.
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 20
# Assumed row size, used to skip the row count when a table's files are smaller than one slice.
_ROW_BYTES = 64
_SLICE, _IS_CUT = "_slice", "_is_cut"


class WindowFrame(enum.Enum):
    BEFORE = enum.auto()
    AFTER = enum.auto()
    OVERALL = enum.auto()


class RunningAggregate(NamedTuple):
    """An ``F.sum``, ``F.min`` or ``F.max`` aggregate over a window frame within each row's group."""

    aggregate: Callable[[Column | str], Column]
    values: Column | str
    span: WindowFrame

    def over(
        self, values: Column | str, group_cols: Sequence[str], order: Sequence[str]
    ) -> Column:
        """Aggregate ``values`` with a standard window function."""
        window = Window.partitionBy(*group_cols)
        if self.span is not WindowFrame.OVERALL:
            # Spark computes a frame that ends at the current row in linear time, but not one that starts there.
            direction = F.asc if self.span is WindowFrame.BEFORE else F.desc
            window = window.orderBy(*map(direction, order)).rowsBetween(
                Window.unboundedPreceding, -1
            )
        return self.aggregate(values).over(window)

    def merge(self, slice_agg: Column, carry: Column) -> Column:
        """Combine the aggregate within the row's slice with the carry, the same aggregate over whole slices."""
        if self.span is WindowFrame.OVERALL:
            slice_agg = F.when(carry.isNull(), slice_agg)
        if self.aggregate is F.sum:
            return F.zeroifnull(slice_agg) + F.zeroifnull(carry)
        return (F.least if self.aggregate is F.min else F.greatest)(slice_agg, carry)


def before(
    aggregate: Callable[[Column | str], Column], values: Column | str
) -> RunningAggregate:
    """Define an aggregate over the rows preceding the current row in its group."""
    return RunningAggregate(aggregate, values, WindowFrame.BEFORE)


def after(
    aggregate: Callable[[Column | str], Column], values: Column | str
) -> RunningAggregate:
    """Define an aggregate over the rows following the current row in its group."""
    return RunningAggregate(aggregate, values, WindowFrame.AFTER)


def overall(
    aggregate: Callable[[Column | str], Column], values: Column | str
) -> RunningAggregate:
    """Define an aggregate over all rows in the group."""
    return RunningAggregate(aggregate, values, WindowFrame.OVERALL)


def assign_slices(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    slice_rows: int,
    most_slices: int,
) -> DataFrame:
    """Range-partition each group into numbered slices of about ``slice_rows`` rows, and flag groups that were split."""
    sort_key = F.struct(*order)
    sample_interval = max(1, slice_rows // _SAMPLES_PER_SLICE)
    stride = slice_rows // sample_interval
    # Across all groups there is about one boundary per slice, regardless of the row count.
    boundaries = (
        rows.where(F.xxhash64(*group_cols, *order) % sample_interval == 0)
        .groupBy(*group_cols)
        .agg(
            F.filter(
                F.sort_array(F.collect_set(sort_key)),
                lambda _, index: (index + 1) % stride == 0,
            ).alias("_cuts")
        )
        .where(F.array_size("_cuts") > 0)
    )
    sliced = rows.join(F.broadcast(boundaries), list(group_cols), "left").withColumn(
        _SLICE, F.lit(0)
    )
    # Binary search for the number of boundaries below the row's sort key, one bit at a time.
    slice_id = F.col(_SLICE)
    for bit in reversed(range(most_slices.bit_length())):
        probe = slice_id + (1 << bit)
        sliced = sliced.withColumn(
            _SLICE,
            F.when(F.try_element_at("_cuts", probe) < sort_key, probe).otherwise(
                slice_id
            ),
        )
    return sliced.withColumn(_IS_CUT, F.isnotnull("_cuts")).drop("_cuts")


def with_running_aggregates(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    is_stored: bool = False,
    min_slice_rows: int = _DEFAULT_MIN_SLICE_ROWS,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add one column per measure. For an empty frame, a sum is 0 and a minimum or maximum is null.

    ``group_cols`` must not contain nulls. Rows that tie on ``group_cols`` and ``order`` stay in one slice, so there
    should be few ties. The input is scanned several times, so it is materialized unless ``is_stored`` indicates that
    it is read directly from a table.
    """
    spark = rows.sparkSession
    materialized = rows if is_stored else materialize(rows)
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS, str(min_slice_rows)))
    row_count = (
        materialized.count() if input_bytes(materialized) > min_rows * _ROW_BYTES else 0
    )
    num_slices = min(
        row_count // min_rows, _SLICES_PER_TASK * shuffle_partitions(spark)
    )
    if num_slices < 2:
        # The whole table fits in one task, so no group needs to be split.
        return materialized.withColumns(
            {
                name: agg.merge(agg.over(agg.values, group_cols, order), F.lit(None))
                for name, agg in measures.items()
            }
        )
    sliced = assign_slices(
        materialized, group_cols, order, row_count // num_slices, num_slices
    )
    slice_key = [*group_cols, _SLICE]
    # One row per slice, only for groups that were split.
    carries = (
        sliced.where(_IS_CUT)
        .groupBy(*slice_key)
        .agg(*[agg.aggregate(agg.values).alias(name) for name, agg in measures.items()])
        .coalesce(1)
        .select(
            *slice_key,
            *[
                agg.over(name, group_cols, [_SLICE]).alias(f"_{name}")
                for name, agg in measures.items()
            ],
        )
    )
    return (
        sliced.withColumns(
            {
                name: agg.over(agg.values, slice_key, order)
                for name, agg in measures.items()
            }
        )
        .join(F.broadcast(carries), slice_key, "left")
        .select(
            *rows.columns,
            *[
                agg.merge(F.col(name), F.col(f"_{name}")).alias(name)
                for name, agg in measures.items()
            ],
        )
    )


def ranked_values(
    rows: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's distinct values with counts of the rows ``equal`` to each, ``below`` it and in ``total``."""
    counts = rows.groupBy(*group_cols, value_col).agg(F.count(value_col).alias("equal"))
    return with_running_aggregates(
        counts,
        group_cols,
        [value_col],
        below=before(F.sum, "equal"),
        total=overall(F.sum, "equal"),
    )


def contains_rank(rank: Column) -> Column:
    """Check whether a ``ranked_values`` row covers the given zero-based rank in ascending order."""
    return (F.col("below") <= rank) & (rank < F.col("below") + F.col("equal"))


def exact_median(value_col: str) -> Column:
    """Aggregate ``ranked_values`` rows into the exact median as a double, averaging the two middle values if needed."""
    lower = F.shiftright(F.col("total") - 1, 1)
    upper = F.shiftright("total", 1)
    middle = F.when(contains_rank(lower) | contains_rank(upper), F.col(value_col))
    return ratio(F.sum(middle), F.count(middle))
