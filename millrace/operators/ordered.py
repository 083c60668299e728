"""Skew-tolerant window functions over ordered groups of any size.

A window function processes each group in a single task, which fails when one user or cart has a third of
all rows. :class:`OrderedRows` splits such groups into consecutive slices, evaluates the window within each
slice, and carries the result across slices using one summary row per slice. If no group is oversized, it
uses a plain window function::

    OrderedRows.of(deltas, by=["cart_id"], order=["proc_time"]).scan(
        delta_no=row_position(), balance=running_sum("delta")
    ).rows
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from millrace.operators.keyed import null_safe_join
from millrace.operators.slicing import SLICE, find_slice_boundaries, get_sort_task_count
from millrace.storage.scratch import materialize


@dataclass(frozen=True)
class Scan:
    """A window computation that can be evaluated slice by slice.

    ``within`` computes it over the ordered rows of a slice. ``summary`` aggregates a slice, given
    the rows' sort key. ``carry`` uses the ordered summaries to compute the value carried into a slice
    from the other slices, and ``merge`` combines that value with ``within``.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def _through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _entire_partition(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _null_safe_add(within: Column, carried: Column) -> Column:
    return F.coalesce(within + carried, within, carried)


def _running_scan(
    aggregate: Callable, merge: Callable, value: Column | str, inclusive: bool
) -> Scan:
    frame = _through_current_row if inclusive else _before_current_row
    return Scan(
        within=lambda window: aggregate(value).over(frame(window)),
        summary=lambda _: aggregate(value),
        carry=lambda summary, window: aggregate(summary).over(
            _before_current_row(window)
        ),
        merge=merge,
    )


def running_sum(value: Column | str) -> Scan:
    """Compute the cumulative sum of ``value`` up to and including the current row."""
    return _running_scan(F.sum, _null_safe_add, value, inclusive=True)


def row_position() -> Scan:
    """Compute the 1-based row number within each group."""
    return running_sum(F.lit(1))


def running_max(value: Column | str, inclusive: bool = True) -> Scan:
    """Compute the running maximum of ``value``. ``inclusive=False`` excludes the current row."""
    return _running_scan(F.max, F.greatest, value, inclusive)


def running_min(value: Column | str, inclusive: bool = True) -> Scan:
    """Compute the running minimum of ``value``. ``inclusive=False`` excludes the current row."""
    return _running_scan(F.min, F.least, value, inclusive)


def previous_row(*columns: str) -> Scan:
    """Get the given columns of the previous row as a struct, or null for a group's first row."""
    row = F.struct(*columns)
    return Scan(
        within=lambda window: F.lag(row).over(window),
        summary=lambda sort_key: F.max_by(row, sort_key),
        carry=lambda summary, window: F.lag(summary).over(window),
        merge=F.coalesce,
    )


def following(*columns: str) -> Scan:
    """Get the given columns of the next row as a struct, or null for a group's last row."""
    row = F.struct(*columns)
    return Scan(
        within=lambda window: F.lead(row).over(window),
        summary=lambda sort_key: F.min_by(row, sort_key),
        carry=lambda summary, window: F.lead(summary).over(window),
        merge=F.coalesce,
    )


def _neighbouring_time(shift: Callable, aggregate: Callable, time_col: str) -> Scan:
    return Scan(
        within=lambda window: shift(time_col).over(window),
        summary=lambda _: aggregate(time_col),
        carry=lambda summary, window: shift(summary).over(window),
        merge=F.coalesce,
    )


def lag_time(time_col: str) -> Scan:
    """Get the previous row's ``time_col``, which must be the first sort column and non-null. Summaries need no sort."""
    return _neighbouring_time(F.lag, F.max, time_col)


def lead_time(time_col: str) -> Scan:
    """Get the next row's ``time_col``, with the same requirements as :func:`lag_time`."""
    return _neighbouring_time(F.lead, F.min, time_col)


def forward_fill(value: Column) -> Scan:
    """Get the most recent non-null ``value`` up to and including the current row."""
    return Scan(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _through_current_row(window)
        ),
        summary=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        carry=lambda summary, window: F.last(summary, ignorenulls=True).over(
            _before_current_row(window)
        ),
        merge=F.coalesce,
    )


def last_in_group(value: Column) -> Scan:
    """Get the last non-null ``value`` in the entire group, whether before or after the current row."""
    return replace(
        forward_fill(value),
        within=lambda window: F.last(value, ignorenulls=True).over(
            _entire_partition(window)
        ),
        carry=lambda summary, window: F.last(summary, ignorenulls=True).over(
            _entire_partition(window)
        ),
        merge=lambda within, carried: F.coalesce(carried, within),
    )


def _repartition_by_key(
    df: DataFrame, key: Sequence[str], num_tasks: int | None
) -> DataFrame:
    # Partition by the key's hash: Spark drops constants from a window's key, so the raw key would cause a second shuffle.
    return df.repartition(num_tasks, F.xxhash64(*key)) if num_tasks else df


@dataclass(frozen=True)
class OrderedRows:
    """Rows grouped by the ``by`` columns (null-safe) and sorted by ``order`` (ascending, nulls first).

    Ties on ``order`` are broken nondeterministically, so tied rows must have the same scanned values.

    ``is_cut`` selects the rows of groups that are split into slices. If there are none, successive scans
    share one shuffle. Otherwise a scan reads its input twice, so a ``costly`` input is materialized first.
    ``tasks`` sets the sort parallelism for a large input and scales with its size.
    """

    frame: DataFrame
    by: Sequence[str]
    order: Sequence[str]
    is_cut: Column | None = None
    costly: bool = False
    tasks: int | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        sized_by: DataFrame | None = None,
    ) -> OrderedRows:
        """Order ``df``, using a sample to detect and split oversized groups.

        If ``df`` is expensive to compute, pass a cheaper DataFrame with a similar distribution as ``sized_by``.
        """
        sizing_df = df if sized_by is None else sized_by
        num_rows = sizing_df.count()
        boundaries = find_slice_boundaries(sizing_df, by, order, num_rows)
        num_tasks = get_sort_task_count(df.sparkSession, num_rows)
        if boundaries is None:
            return cls(
                _repartition_by_key(df, by, num_tasks), by, order, tasks=num_tasks
            )
        return cls(
            boundaries.apply(df),
            by,
            order,
            boundaries.applies,
            costly=sized_by is not None,
            tasks=num_tasks,
        )

    @classmethod
    def time_series(
        cls, df: DataFrame, time_col: str, by: Sequence[str] = ()
    ) -> OrderedRows:
        """Order a small, fixed number of series with one row per time window. Slices by day, so no sample is needed."""
        return cls(
            df.withColumn(SLICE, F.col(time_col).cast("date")),
            by,
            [time_col],
            is_cut=F.lit(True),
        )

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(SLICE)

    def where(self, condition: Column | str) -> OrderedRows:
        """Filter the rows by ``condition`` for subsequent scans."""
        return replace(self, frame=self.frame.where(condition))

    def following_order_of(self, column: str) -> OrderedRows:
        """Sort subsequent scans by a :func:`row_position` column, so that ties keep the same order."""
        return replace(self, order=[column])

    def scan(self, **scans: Scan) -> OrderedRows:
        """Add one column per scan."""
        if self.is_cut is None:
            group_window = self._window(self.by)
            scan_columns = {
                name: scan.within(group_window) for name, scan in scans.items()
            }
            return replace(self, frame=self.frame.withColumns(scan_columns))

        df = materialize(self.frame) if self.costly else self.frame
        slice_key = [*self.by, SLICE]
        slice_window = self._window(slice_key)
        scan_columns = {name: scan.within(slice_window) for name, scan in scans.items()}
        slice_results = _repartition_by_key(df, slice_key, self.tasks).withColumns(
            scan_columns
        )
        # Materializing the carried values gives Spark their actual size, so it broadcasts them exactly when they are small.
        joined = null_safe_join(
            slice_results, materialize(self._carries(df, scans)), slice_key, "left"
        )
        merged_columns = {
            name: scan.merge(F.col(name), F.col(f"_carried_{name}"))
            for name, scan in scans.items()
        }
        return replace(
            self,
            frame=joined.withColumns(merged_columns).select(*slice_results.columns),
            costly=True,
        )

    def _window(self, key: Sequence[str]) -> WindowSpec:
        hash_columns = [F.xxhash64(*key)] if self.tasks else []
        return Window.partitionBy(*hash_columns, *key).orderBy(*self.order)

    def _carries(self, df: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        """Compute the values carried into each slice of a split group from the group's other slices."""
        sort_key = F.struct(*self.order)
        summaries = (
            df.where(self.is_cut)
            .groupBy(SLICE, *self.by)
            .agg(*(scan.summary(sort_key).alias(name) for name, scan in scans.items()))
        )
        window = Window.partitionBy(*self.by).orderBy(SLICE)
        carried = (
            scan.carry(F.col(name), window).alias(f"_carried_{name}")
            for name, scan in scans.items()
        )
        return summaries.select(*self.by, SLICE, *carried)
