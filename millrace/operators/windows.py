"""Tumbling, hopping and cumulative time windows for batch and streaming DataFrames.

Windows are epoch-aligned, start-inclusive and end-exclusive. Rows with a null timestamp belong to no window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import (
    MILLISECOND,
    floor_div,
    floor_time,
    from_micros,
    interval,
    is_instant,
    micros,
    column_to_micros,
    get_shift_micros,
)

WINDOW_COLUMNS = (
    "window_start timestamp_ntz, window_end timestamp_ntz, window_time timestamp_ntz"
)
_WINDOW_KEY = ("_period", "_steps_early")
# These set the number of hash buckets for a window's distinct values. Changing them invalidates existing streaming state.
_MIN_SETS = 64
_LENGTH_PER_SET = 250 * MILLISECOND


@dataclass(frozen=True)
class Windows:
    """A time window spec: periods of ``size`` start every ``slide``, with a window ending at each ``step`` of a period."""

    size: timedelta
    slide: timedelta
    step: timedelta

    def __post_init__(self) -> None:
        if min(self.size, self.slide, self.step) <= timedelta(0):
            raise ValueError("window lengths must be positive")
        if self.size % self.slide or self.size % self.step:
            raise ValueError(
                "a window's size must be a multiple of its slide and of its step"
            )

    def attach(self, df: DataFrame, time_col: str) -> DataFrame:
        """Return one row per input row and window, with ``window_start``, ``window_end`` and ``window_time``.

        ``window_time`` is the window's last millisecond, for use in ordering or chained windowing.
        """
        windowed_df = self._with_bounds(self._assign(df, time_col), df, time_col)
        return windowed_df.withColumn(
            "window_time", F.col("window_end") - interval(MILLISECOND)
        )

    def aggregate(
        self, df: DataFrame, time_col: str, *agg_exprs: Column, by: Sequence[str] = ()
    ) -> DataFrame:
        """Compute ``agg_exprs`` per window and ``by`` group, adding ``window_start`` and ``window_end``.

        If ``time_col`` has a watermark, Spark closes a period's windows once the watermark passes the period's end.
        """
        return self._with_bounds(
            self._assign(df, time_col).groupBy(*by, *_WINDOW_KEY).agg(*agg_exprs),
            df,
            time_col,
        )

    def count_distinct(
        self, df: DataFrame, time_col: str, column: str, by: Sequence[str] = ()
    ) -> DataFrame:
        """Like :meth:`aggregate`, but return exact counts of ``rows`` and of ``distinct`` non-null ``column`` values.

        Streaming does not support distinct aggregates, so this aggregates in two stages. A state row costs far more
        than a value within it, so the first stage collects values into buckets, using more for longer windows. Buckets
        are assigned by hash: they are disjoint, spread a hot window across tasks, and the second stage only sums their sizes.
        """
        bucket = F.pmod(
            F.xxhash64(column), F.lit(max(_MIN_SETS, self.size // _LENGTH_PER_SET))
        )
        # With many buckets Spark uses sort-based aggregation, which is fastest if the first key alone distinguishes them.
        bucket_id = F.xxhash64(bucket, *_WINDOW_KEY, *by)
        # collect_set does not deduplicate NaN values.
        distinct_values = F.array_distinct(F.collect_set(column))
        bucket_counts = (
            self._assign(df, time_col)
            .withColumn("_set_id", bucket_id)
            .groupBy("_set_id", *_WINDOW_KEY, *by)
            .agg(
                F.count("*").alias("_rows"), F.size(distinct_values).alias("_distinct")
            )
        )
        agg_exprs = F.sum("_rows").alias("rows"), F.sum("_distinct").alias("distinct")
        return self._with_bounds(
            bucket_counts.groupBy(*by, *_WINDOW_KEY).agg(*agg_exprs), df, time_col
        )

    def _assign(self, df: DataFrame, time_col: str) -> DataFrame:
        size = micros(self.size)
        slide = micros(self.slide)
        step = micros(self.step)
        period = F.window(
            time_col,
            *(
                f"{length} microseconds"
                for length in (size, slide, get_shift_micros(df, time_col) % slide)
            ),
        )
        steps_before_end = F.lit(0)
        if step < size:
            remaining_steps = floor_div(
                size - 1 - F.pmod(column_to_micros(df, time_col), F.lit(size)), step
            )
            steps_before_end = F.explode(F.sequence(F.lit(0), remaining_steps))
        return df.withColumn("_period", period).withColumn(
            "_steps_early", steps_before_end
        )

    def _with_bounds(
        self, windowed_df: DataFrame, source_df: DataFrame, time_col: str
    ) -> DataFrame:
        def get_bound(name: str) -> Column:
            return (
                from_micros(F.unix_micros(name) - get_shift_micros(source_df, time_col))
                if is_instant(source_df, time_col)
                else F.col(name)
            )

        window_end = get_bound("_period.end") - interval(self.step) * F.col(
            "_steps_early"
        )
        result_df = windowed_df.withColumns(
            {"window_start": get_bound("_period.start"), "window_end": window_end}
        )
        return result_df.drop(*_WINDOW_KEY)


def tumble(size: timedelta) -> Windows:
    """Define contiguous, non-overlapping windows of ``size``."""
    return Windows(size, slide=size, step=size)


def hop(slide: timedelta, size: timedelta) -> Windows:
    """Define hopping windows of ``size`` that start every ``slide``."""
    return Windows(size, slide=slide, step=size)


def cumulate(step: timedelta, size: timedelta) -> Windows:
    """Define cumulative windows that share a start, grow by ``step`` and reset after reaching ``size``."""
    return Windows(size, slide=size, step=step)


def expand_to_coarser_windows(
    windowed_df: DataFrame, lengths: Sequence[int], unit: timedelta, length_col: str
) -> DataFrame:
    """Replicate each tumbling window row per coarser window length, so that its aggregates can be rolled up.

    The new ``length_col`` holds the length in ``unit``, and ``window_start`` becomes the coarser window's start.
    """
    window_starts = (
        F.struct(
            F.lit(length).alias(length_col), floor_time("window_start", length * unit)
        )
        for length in lengths
    )
    other_cols = windowed_df.drop("window_start").columns
    return windowed_df.select(
        F.inline(F.array(*window_starts)).alias(length_col, "window_start"), *other_cols
    )
