"""Skew-tolerant window calculations over ordered groups of any size.

A standard window sorts each group in one task, which fails when a workspace or a job holds a third of
the table, or when the whole table is one group. This module uses a small sample to detect large groups and
range-partition them into slices. The window runs per slice, and each slice's result is combined with
aggregates from the group's other slices. Small groups are never split and cost the same as a standard window.

Sampling only affects load balancing; any boundaries give the same result. The boundaries are literals
in the query plan, so rows recomputed after a failure are assigned to the same slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from smeltery.functions.barriers import evaluate_once
from smeltery.functions.times import MICROSECOND_TIMESTAMP_OPTIONS
from smeltery.operators.merge import top_per_key
from smeltery.operators.skew import (
    LANE,
    estimate_task_count,
    join_null_safe,
    partition_salt,
    shuffle_by_key,
)
from smeltery.session import shuffle_partitions
from smeltery.sources.files import WriteResult

SLICE = "_slice"

# Target a few slices per task, provided they are neither tiny nor too large to sort in memory.
SLICES_PER_TASK = 4
MIN_SLICE_ROWS, MAX_SLICE_ROWS = 10_000, 4_000_000
MIN_SLICES, MAX_SLICES = 30, 16_384
SAMPLES_PER_SLICE = 32

MAX_MERGED_ROWS = 100_000


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation that can be evaluated per slice and then merged.

    ``gather`` is the window function, ``summarize`` aggregates a slice to a single value (given the
    values and their sort keys), and ``combine`` merges a row's result within its own slice with the
    result from the group's other slices.
    """

    value: Column
    gather: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column) -> WindowMeasure:
    """Return a measure for the sum of preceding rows, or 0 if there are none."""
    return _preceding_rows_measure(value, F.sum, _null_safe_add)


def count_before() -> WindowMeasure:
    """Return a measure for the number of preceding rows."""
    return sum_before(lit(1))


def max_before(value: Column) -> WindowMeasure:
    """Return a measure for the maximum of preceding rows, or null if there are none."""
    return _preceding_rows_measure(value, F.max, greatest)


def min_before(value: Column) -> WindowMeasure:
    """Return a measure for the minimum of preceding rows, or null if there are none."""
    return _preceding_rows_measure(value, F.min, least)


def sum_after(value: Column) -> WindowMeasure:
    """Return a measure for the sum of following rows, or 0 if there are none. ``value`` must be non-null."""

    # Subtract the running sum from the total, as Spark evaluates a frame of all following rows in quadratic time.
    def apply_window(values: Column, window: WindowSpec) -> Column:
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.sum(values).over(full_frame) - F.sum(values).over(running_frame)

    return WindowMeasure(
        value, apply_window, lambda values, _: F.sum(values), _null_safe_add
    )


def previous_row(*columns: str) -> WindowMeasure:
    """Return a measure for the previous row's columns as a struct, or null for a group's first row."""
    return WindowMeasure(
        struct(*columns), lambda rows, window: lag(rows).over(window), max_by, coalesce
    )


def next_row(*columns: str) -> WindowMeasure:
    """Return a measure for the next row's columns as a struct, or null for a group's last row."""
    return WindowMeasure(
        struct(*columns), lambda rows, window: lead(rows).over(window), min_by, coalesce
    )


class Ordering:
    """A range partitioning of rows grouped on ``by`` and sorted by ``order``, ascending with nulls first.

    The constructor samples ``rows``. The instance works on any DataFrame with the same columns, so prefer
    sampling a plain scan to an aggregate of it. ``order`` must be unique within each group.
    ``aim_for`` raises the target slice count beyond what the tasks need, for callers that prune most slices.
    """

    def __init__(
        self,
        rows: DataFrame | WriteResult,
        by: Sequence[str],
        order: Sequence[Column | str],
        aim_for: int = 0,
    ):
        self._by = list(by)
        self._order = [col(term) if isinstance(term, str) else term for term in order]
        self._group = struct(*by) if by else lit(0)
        self._position = struct(
            self._group.alias("group"),
            *(term.alias(f"term_{n}") for n, term in enumerate(self._order)),
        )
        rows, self._row_count = (
            (rows.rows, rows.count)
            if isinstance(rows, WriteResult)
            else (rows, rows.count())
        )
        sample = _sample(rows, self._row_count, aim_for).select(
            self._position.alias("position")
        )
        self._cuts, boundary_count, self._cut_groups = _choose_slice_boundaries(sample)
        self.slices: int = boundary_count + 1

    def colocate(self, rows: DataFrame) -> DataFrame:
        """Repartition by group if no group needs splitting, so that all later steps reuse one shuffle."""
        return (
            shuffle_by_key(rows, self._by, self._row_count)
            if self.slices == 1
            else rows
        )

    def slice(self, rows: DataFrame) -> DataFrame:
        """Add the ``SLICE`` column, which is non-decreasing in each group's sort order."""
        if self.slices == 1:
            return rows.withColumn(SLICE, lit(0))
        # Unroll the binary search into one projection per step; unlike lambdas, projections support codegen.
        slice_id = col(SLICE)
        position = col("_position")
        rows = rows.withColumns(
            {"_position": when(self._is_cut(), self._position), SLICE: lit(0)}
        )
        for bit in reversed(range((self.slices - 1).bit_length())):
            reached_boundary = position >= get(
                self._cuts, slice_id.bitwiseOR(2**bit - 1)
            )
            rows = rows.withColumn(
                SLICE, slice_id.bitwiseOR(when(reached_boundary, 2**bit).otherwise(0))
            )
        return rows.withColumn(SLICE, evaluate_once(slice_id)).drop("_position")

    def running(self, sliced_df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure to a DataFrame produced by ``slice``."""
        slice_window = Window.partitionBy(*self._by, SLICE).orderBy(*self._order)
        partial_df = sliced_df.withColumns(
            {name: m.gather(m.value, slice_window) for name, m in measures.items()}
        )
        if self.slices == 1:
            return partial_df.withColumns(
                {n: m.combine(col(n), lit(None)) for n, m in measures.items()}
            )
        # Each boundary creates at most two slices, so no more than 2 * MAX_SLICES rows are broadcast.
        cross_slice_df = broadcast(self._from_other_slices(sliced_df, measures))
        combined_cols = {
            n: m.combine(col(n), col("_carried")[n]) for n, m in measures.items()
        }
        joined_df = join_null_safe(
            partial_df, cross_slice_df, [*self._by, SLICE], "left"
        )
        return joined_df.withColumns(combined_cols).drop("_carried")

    def _is_cut(self) -> Column:
        return xxhash64(self._group).isin(self._cut_groups)

    def _from_other_slices(
        self, sliced_df: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        summaries_df = (
            sliced_df.filter(self._is_cut())
            .groupBy(*self._by, SLICE)
            .agg(
                *(
                    m.summarize(m.value, self._position).alias(name)
                    for name, m in measures.items()
                )
            )
        )
        group_window = Window.partitionBy(*self._by).orderBy(SLICE)
        window_cols = [
            m.gather(col(name), group_window).alias(name)
            for name, m in measures.items()
        ]
        return summaries_df.select(
            *self._by, SLICE, struct(*window_cols).alias("_carried")
        )


def with_running_measures(
    rows: DataFrame | WriteResult,
    by: Sequence[str],
    order: Sequence[Column | str],
    sample: DataFrame | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Slice the input and add running measures in one call.

    The input is scanned more than once. If it is expensive to compute, materialize it first, or pass a
    cheaper DataFrame as ``sample`` to derive the slice boundaries from.
    """
    ordering = Ordering(rows if sample is None else sample, by, order)
    sliced_df = ordering.slice(rows.rows if isinstance(rows, WriteResult) else rows)
    return ordering.running(sliced_df, **measures).drop(SLICE)


def top_n_rows(
    rows: DataFrame, order: Sequence[Column | str], limit: int, position: str
) -> DataFrame:
    """Return the first ``limit`` rows, with a 1-based row number in the ``position`` column.

    Each task keeps only ``limit`` rows. If the total is too large for one task to merge, they are merged by salt first.
    """
    if limit < 0:
        raise ValueError(f"limit must not be negative, got {limit}")
    if limit * estimate_task_count(rows) > MAX_MERGED_ROWS:
        salted_df = rows.select("*", partition_salt(rows.sparkSession))
        rows = top_per_key(salted_df, [LANE], order, limit, position).drop(
            LANE, position
        )
    row_number = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(limit).select(row_number.alias(position), "*")


def _sample(rows: DataFrame, row_count: int, aim_for: int) -> DataFrame:
    """Sample about ``SAMPLES_PER_SLICE`` rows per slice, choosing the slice count from the table size."""
    target_slices = min(
        max(SLICES_PER_TASK * shuffle_partitions(rows.sparkSession), aim_for),
        row_count // MIN_SLICE_ROWS,
    )
    num_slices = min(
        max(target_slices, row_count // MAX_SLICE_ROWS, MIN_SLICES), MAX_SLICES
    )
    return rows.sample(
        min(1.0, num_slices * SAMPLES_PER_SLICE / max(row_count, 1)), seed=0
    )


def _choose_slice_boundaries(sample: DataFrame) -> tuple[Column, int, list[int]]:
    """Return the sorted boundaries as a constant array, their count, and the hashes of their groups.

    Every ``SAMPLES_PER_SLICE``-th key of the sorted sample becomes a boundary if its group spans the whole interval.
    """

    def is_boundary(position: Column, index: Column) -> Column:
        slice_start = get("drawn", index - SAMPLES_PER_SLICE)
        return (index % SAMPLES_PER_SLICE == 0) & slice_start["group"].eqNullSafe(
            position["group"]
        )

    sorted_sample_df = sample.agg(sort_array(collect_list("position")).alias("drawn"))
    bounds_df = sorted_sample_df.select(
        array_distinct(F.filter("drawn", is_boundary)).alias("cuts")
    )
    group_hashes = array_distinct(
        transform("cuts", lambda boundary: xxhash64(boundary["group"]))
    )
    bounds_json, count, hashes = bounds_df.select(
        to_json("cuts", MICROSECOND_TIMESTAMP_OPTIONS), size("cuts"), group_hashes
    ).first()
    bounds = from_json(
        lit(bounds_json),
        bounds_df.schema["cuts"].dataType,
        MICROSECOND_TIMESTAMP_OPTIONS,
    )
    return sort_array(bounds), count, hashes


def _preceding_rows_measure(
    value: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> WindowMeasure:
    def apply_window(values: Column, window: WindowSpec) -> Column:
        return aggregate(values).over(window.rowsBetween(Window.unboundedPreceding, -1))

    return WindowMeasure(
        value, apply_window, lambda values, _: aggregate(values), combine
    )


def _null_safe_add(own: Column, carried: Column) -> Column:
    return zeroifnull(own) + zeroifnull(carried)
