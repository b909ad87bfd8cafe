"""Skew-tolerant window functions over groups of any size.

``Window.partitionBy(key)`` sends all rows for a key to one task, and change logs are skewed: one
hot row or table can account for a third of the events. :class:`OrderedGroups` splits such groups into
slices, evaluates the window within each slice, and joins each slice to a one-row summary of the
preceding or following slices. The result is identical to that of a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from rowtide.functions.columns import ColumnOrName, as_column
from rowtide.scaling.slices import SLICE_COLUMN, with_single_slice, slice_groups
from rowtide.storage.workspace import stage


@dataclass(frozen=True)
class _Reducer:
    """Defines how to aggregate over a window, aggregate a whole slice and merge two partial results."""

    in_window: Callable[[Column], Column]
    # Arguments: the value, the sort key, and whether the aggregate covers following rather than preceding rows.
    of_slice: Callable[[Column, Column, bool], Column]
    # Arguments: the partial result from the row's own slice, and the one from the preceding or following slices.
    merge: Callable[[Column, Column], Column]


_SUM = _Reducer(
    F.sum,
    lambda value, *_: F.sum(value),
    lambda local, other: coalesce(local + other, local, other),
)
_MIN = _Reducer(F.min, lambda value, *_: F.min(value), least)
_MAX = _Reducer(F.max, lambda value, *_: F.max(value), greatest)
_NEAREST_NON_NULL = _Reducer(
    lambda value: last(value, ignorenulls=True),
    lambda value, sort_key, ahead: (min_by if ahead else max_by)(
        value, when(value.isNotNull(), sort_key)
    ),
    coalesce,
)


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate computed for each row over the preceding or following rows in its group."""

    value: Column
    reducer: _Reducer
    ahead: bool = False
    includes_self: bool = False
    # True if ``value`` is never null, so the nearest value can be read from the adjacent row with lag or lead.
    adjacent: bool = False

    def over(self, partition_by: Sequence[str], order: Sequence[str]) -> Column:
        """Return the aggregate as a standard window expression."""
        window = Window.partitionBy(*partition_by)
        if self.adjacent:
            return (lead if self.ahead else lag)(self.value).over(
                window.orderBy(*order)
            )
        # Spark recomputes an UNBOUNDED FOLLOWING frame for every row, so aggregates over
        # following rows reverse the sort order instead.
        window = window.orderBy(
            *(desc(name) if self.ahead else asc(name) for name in order)
        )
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if self.includes_self else -1
        )
        return self.reducer.in_window(self.value).over(frame)


def previous_row(*columns: ColumnOrName) -> WindowAggregate:
    """Return a struct of the preceding row's columns, or null for a group's first row."""
    return WindowAggregate(struct(*columns), _NEAREST_NON_NULL, adjacent=True)


def next_row(*columns: ColumnOrName) -> WindowAggregate:
    """Return a struct of the following row's columns, or null for a group's last row."""
    return WindowAggregate(
        struct(*columns), _NEAREST_NON_NULL, ahead=True, adjacent=True
    )


def last_before(value: ColumnOrName) -> WindowAggregate:
    """Return the last non-null value in the preceding rows."""
    return WindowAggregate(as_column(value), _NEAREST_NON_NULL)


def first_after(value: ColumnOrName) -> WindowAggregate:
    """Return the first non-null value in the following rows."""
    return WindowAggregate(as_column(value), _NEAREST_NON_NULL, ahead=True)


def min_before(value: ColumnOrName) -> WindowAggregate:
    """Return the minimum value in the preceding rows."""
    return WindowAggregate(as_column(value), _MIN)


def max_before(value: ColumnOrName) -> WindowAggregate:
    """Return the maximum value in the preceding rows."""
    return WindowAggregate(as_column(value), _MAX)


def min_after(value: ColumnOrName) -> WindowAggregate:
    """Return the minimum value in the following rows."""
    return WindowAggregate(as_column(value), _MIN, ahead=True)


def max_after(value: ColumnOrName) -> WindowAggregate:
    """Return the maximum value in the following rows."""
    return WindowAggregate(as_column(value), _MAX, ahead=True)


def running_sum(value: ColumnOrName) -> WindowAggregate:
    """Sum ``value`` up to and including the current row. The value must never be null."""
    return WindowAggregate(as_column(value), _SUM, includes_self=True)


def running_count(condition: ColumnOrName) -> WindowAggregate:
    """Count rows matching ``condition`` up to and including the current row. The condition must never be null."""
    return running_sum(as_column(condition).cast("bigint"))


def position() -> WindowAggregate:
    """Return the 1-based row number within the group, as a bigint."""
    return running_count(lit(True))


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows, ordered without ties within each group. Created by :func:`group_and_order`."""

    _rows: DataFrame
    _by: tuple[str, ...]
    _order: tuple[str, ...]
    _is_sliced: bool
    _is_shuffled: bool = False

    @property
    def rows(self) -> DataFrame:
        """The rows, including all columns added so far."""
        return self._rows.drop(SLICE_COLUMN)

    def then(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        """Filter rows or add columns between two calls to :meth:`annotate`, without an extra shuffle."""
        return replace(self, _rows=transform(self._rows))

    def computed_once(self) -> Self:
        """Stage the rows if they are sliced, to avoid recomputing them for the slice summaries."""
        return self.then(stage) if self._is_sliced else self

    def annotate(self, **aggregates: WindowAggregate) -> Self:
        """Add one column per window aggregate."""
        if not self._is_sliced:
            window_columns = {
                name: agg.over(self._by, self._order)
                for name, agg in aggregates.items()
            }
            return replace(self, _rows=self._rows.withColumns(window_columns))

        # Partitioning by slice alone lets the window and the subsequent join share one shuffle.
        shuffled = (
            self._rows if self._is_shuffled else self._rows.repartition(SLICE_COLUMN)
        )
        partials = {
            name: agg.over((SLICE_COLUMN, *self._by), self._order)
            for name, agg in aggregates.items()
        }
        merged = {
            name: agg.reducer.merge(col(name), col("_far")[name])
            for name, agg in aggregates.items()
        }
        joined = shuffled.withColumns(partials).join(
            self._beyond_each_slice(aggregates), SLICE_COLUMN, "left"
        )
        return replace(
            self, _rows=joined.withColumns(merged).drop("_far"), _is_shuffled=True
        )

    def _beyond_each_slice(self, aggregates: dict[str, WindowAggregate]) -> DataFrame:
        """For each slice of a large group, compute every aggregate over the preceding or following slices."""
        summaries = [
            agg.reducer.of_slice(agg.value, struct(*self._order), agg.ahead).alias(name)
            for name, agg in aggregates.items()
        ]
        cross_slice_columns = [
            WindowAggregate(col(name), agg.reducer, agg.ahead)
            .over(self._by, [SLICE_COLUMN])
            .alias(name)
            for name, agg in aggregates.items()
        ]
        slices = (
            self._rows.where(col(SLICE_COLUMN) >= 0)
            .groupBy(SLICE_COLUMN, *self._by)
            .agg(*summaries)
        )
        return slices.select(SLICE_COLUMN, struct(*cross_slice_columns).alias("_far"))


def group_and_order(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    keys_like: DataFrame | None = None,
) -> OrderedGroups:
    """Group ``df`` by zero or more columns and order the rows within each group.

    The key columns are counted and sampled eagerly. If ``df`` is expensive to compute, stage it, or
    pass a cheaper DataFrame that contains all of its keys as ``keys_like``.
    """
    sliced = slice_groups(df, by, order, keys_like)
    if sliced is not None:
        return OrderedGroups(sliced, tuple(by), tuple(order), _is_sliced=True)
    if not by:
        df, by = with_single_slice(df), [SLICE_COLUMN]
    return OrderedGroups(df, tuple(by), tuple(order), _is_sliced=False)


def annotate(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    /,
    keys_like: DataFrame | None = None,
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Apply :func:`group_and_order` and add one column per window aggregate in a single call."""
    return group_and_order(df, by, order, keys_like).annotate(**aggregates).rows
