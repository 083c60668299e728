"""Row pattern matching: adjacent pairs that satisfy a condition, and consecutive runs of the same value."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import interval
from millrace.operators.ordered import (
    OrderedRows,
    following,
    forward_fill,
    row_position,
    previous_row,
    running_max,
    running_sum,
)


@dataclass(frozen=True)
class PairPattern:
    """SQL's ``MATCH_RECOGNIZE (PARTITION BY by ORDER BY time PATTERN (A B) WITHIN within DEFINE condition)``.

    Two adjacent rows match if they are less than ``within`` apart (or exactly that far, with
    ``within_inclusive``) and ``condition(A, B)`` is true. Matching resumes after ``B``, so matches never
    overlap. ``tie_break`` orders rows with the same time and must include every column that the
    condition reads. Set ``can_chain`` to false if no row can qualify as both ``A`` and ``B``,
    which saves a pass.
    """

    by: Sequence[str]
    time: str
    tie_break: Sequence[str]
    within: timedelta
    condition: Callable[[Column, Column], Column]
    within_inclusive: bool = False
    can_chain: bool = True

    @property
    def order(self) -> list[str]:
        return [self.time, *self.tie_break]

    def matches(self, df: DataFrame, sized_by: DataFrame | None = None) -> DataFrame:
        """Return one row per match: the ``by`` columns and the matched rows as structs ``first`` and ``second``."""
        return self._pair_up(df, sized_by, open_ends=False)

    def matches_and_open_ends(self, df: DataFrame) -> DataFrame:
        """Return the matches, plus each group's last row, if unmatched, as a partial match with a null ``second``."""
        return self._pair_up(df, None, open_ends=True)

    def _pair_up(
        self, df: DataFrame, sized_by: DataFrame | None, open_ends: bool
    ) -> DataFrame:
        ordered = OrderedRows.of(
            df.select(*self.by, *self.order), self.by, self.order, sized_by
        )
        row = F.struct(*self.order)
        second = F.col("second")
        is_candidate = self._fits(row, second) | (second.isNull() & F.lit(open_ends))
        if self.can_chain:
            # In a chain of overlapping candidate pairs, greedy matching takes the 1st, 3rd, 5th, ... pair.
            is_chain_start = ~self._fits(F.col("_before"), row)
            non_overlapping = (
                ordered.scan(
                    _place=row_position(),
                    _before=previous_row(*self.order),
                    second=following(*self.order),
                )
                .where(is_candidate)
                .following_order_of("_place")
                .scan(_chain_start=running_max(F.when(is_chain_start, F.col("_place"))))
                .where("(_place - _chain_start) % 2 = 0")
            )
        else:
            non_overlapping = ordered.scan(second=following(*self.order)).where(
                is_candidate
            )
        return non_overlapping.rows.select(*self.by, row.alias("first"), second)

    def _fits(self, first: Column, second: Column) -> Column:
        gap = second[self.time] - first[self.time]
        max_gap = interval(self.within)
        in_range = gap <= max_gap if self.within_inclusive else gap < max_gap
        return F.coalesce(self.condition(first, second) & in_range, F.lit(False))


def find_consecutive_runs(
    df: DataFrame, value_col: str, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same non-null ``value_col`` (gaps and islands).

    The result has the ``by`` columns, ``value_col``, a 1-based ``run_no``, the run's ``first`` and ``last`` rows as
    structs of ``order``, its ``row_count`` and the ``next_value`` that ends it. ``order`` must include ``value_col``.
    """
    is_run_start = ~F.col("_before")[value_col].eqNullSafe(F.col(value_col))
    is_run_end = ~F.col("_after")[value_col].eqNullSafe(F.col(value_col))
    start_row = F.when(is_run_start, F.struct("_place", F.struct(*order).alias("row")))
    last_rows = (
        OrderedRows.of(df.select(*by, *order), by, order)
        .scan(
            _place=row_position(),
            _before=previous_row(value_col),
            _after=following(value_col),
        )
        .where(is_run_start | is_run_end)
        .following_order_of("_place")
        .scan(
            run_no=running_sum(is_run_start.cast("int")), _start=forward_fill(start_row)
        )
        .where(is_run_end)
    )
    return last_rows.rows.select(
        *by,
        value_col,
        "run_no",
        F.col("_start.row").alias("first"),
        F.struct(*order).alias("last"),
        (F.col("_place") - F.col("_start._place") + 1).alias("row_count"),
        F.col("_after")[value_col].alias("next_value"),
    )
