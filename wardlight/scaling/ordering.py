"""Skew-aware ordered windows for groups that may be too large for one task.

Unskewed groups use a standard window. Hot groups are range-partitioned into slices by sort order; each
slice is windowed independently and then adjusted with carry-over values from the other slices.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from wardlight.scaling.scratch import materialize
from wardlight.scaling.skew import HotKeys, find_hot_keys

_SLICE, _GROUP = "_slice", "_group"


@dataclass(frozen=True)
class RunningTotal:
    """Cumulative sum of a count column through the current row, or the row number if no column is given."""

    column: str | None = None

    def summary(self, order: Sequence[str]) -> Column:
        return F.sum(self.column) if self.column else count("*")

    def within(self, window: WindowSpec) -> Column:
        return self.summary(()).over(window.rowsBetween(Window.unboundedPreceding, 0))

    def handed_over(self, summary_column: str, slice_window: WindowSpec) -> Column:
        return F.sum(summary_column).over(slice_window) - col(summary_column)

    def across(self, window: WindowSpec, carry_over: Column) -> Column:
        return self.within(window) + carry_over


@dataclass(frozen=True)
class AdjacentValue:
    """A column's value in the previous row (lag), or the next row (lead) with `after`; null at the group boundary."""

    column: str
    after: bool = False

    def _shifted(self, value: Column | str, window: WindowSpec) -> Column:
        return (lead if self.after else lag)(value).over(window)

    def summary(self, order: Sequence[str]) -> Column:
        return (min_by if self.after else max_by)(self.column, struct(*order))

    def within(self, window: WindowSpec) -> Column:
        return self._shifted(self.column, window)

    def handed_over(self, summary_column: str, slice_window: WindowSpec) -> Column:
        return self._shifted(summary_column, slice_window)

    def across(self, window: WindowSpec, carry_over: Column) -> Column:
        is_boundary = self._shifted(lit(True), window).isNull()
        return when(is_boundary, carry_over).otherwise(self.within(window))


Measures = Mapping[str, RunningTotal | AdjacentValue]


def ordered_window(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    measures: Measures,
    hot: HotKeys | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Add a column per measure, computed over each group in ascending order with nulls first.

    `order` must uniquely identify rows within a group. With `distinct`, rows are deduplicated, with no extra
    shuffle for unskewed groups. `rows` is read multiple times, so it should be materialized or cheap to compute.
    """
    hot = find_hot_keys(rows, group) if hot is None else hot
    unskewed = rows.filter(~hot.include(group))
    skewed = rows.filter(hot.include(group))
    if distinct:
        unskewed = unskewed.repartition(*group).distinct()
        skewed = skewed.distinct()
    window = Window.partitionBy(*group).orderBy(*order)
    unskewed = unskewed.withColumns(
        {name: measure.within(window) for name, measure in measures.items()}
    )
    if not hot:
        return unskewed
    # Materialize the slices because range boundaries can change between evaluations.
    partitioned = skewed.repartitionByRange(sum(hot.slices.values()), *group, *order)
    sliced = materialize(partitioned.withColumn(_SLICE, spark_partition_id()))
    return unskewed.unionByName(_compute_across_slices(sliced, group, order, measures))


def _compute_across_slices(
    sliced: DataFrame, group: Sequence[str], order: Sequence[str], measures: Measures
) -> DataFrame:
    # Wrap the group columns in a struct to make the join null-safe.
    group_key = struct(*group).alias(_GROUP)
    slice_window = Window.partitionBy(*group).orderBy(_SLICE)
    carry_overs = (
        sliced.groupBy(_SLICE, *group)
        .agg(
            *[measure.summary(order).alias(name) for name, measure in measures.items()]
        )
        .withColumns(
            {
                name: measure.handed_over(name, slice_window)
                for name, measure in measures.items()
            }
        )
        .select(_SLICE, group_key, *measures)
    )
    window = Window.partitionBy(_SLICE, *group).orderBy(*order)
    # Safe to broadcast: there are fewer carry-over rows than slices plus hot keys, regardless of data size.
    return (
        sliced.select("*", group_key)
        .join(broadcast(carry_overs), [_SLICE, _GROUP])
        .withColumns(
            {
                name: measure.across(window, col(name))
                for name, measure in measures.items()
            }
        )
        .drop(_SLICE, _GROUP)
    )
