"""As-of joins: look up the effective version, or cumulative or windowed totals, at each row's timestamp."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.columns import all_not_null, union_all
from millrace.functions.times import MICROSECOND, floor_div, interval, to_micros
from millrace.operators.ordered import (
    OrderedRows,
    Scan,
    following,
    last_in_group,
    forward_fill,
    running_sum,
)
from millrace.operators.slicing import max_unsplit_group_size
from millrace.storage.scratch import materialize_with_metrics

# Maximum event count and minimum row-to-event ratio for joining a timeline as a lookup table.
_MAX_LOOKUP_EVENTS = 200_000
_MIN_ROWS_PER_EVENT = 16
# Maximum number of periods a row is compared with in a lookup join.
_MAX_PERIODS_PER_BUCKET = 64


@dataclass(frozen=True)
class Timeline:
    """Events per key, and the values derived from a key's events up to a given timestamp.

    ``events`` contains the ``key`` column, ``_time``, a non-null ``_rank`` that breaks timestamp
    ties, and the input columns of the scans in ``values``.
    """

    events: DataFrame
    key: str
    values: Mapping[str, Scan]


def latest_version_as_of(
    versions_df: DataFrame,
    key_col: str,
    time_col: str,
    tiebreak_col: str,
    output_col: str,
    newest: str | None = None,
) -> Timeline:
    """Build a timeline of each key's latest row at or before a timestamp, as the struct ``output_col`` (null if none).

    ``newest`` optionally names a second struct holding the key's latest row overall.
    """
    events_df = versions_df.where(all_not_null(key_col, time_col)).select(
        key_col,
        F.col(time_col).alias("_time"),
        F.col(tiebreak_col).alias("_rank"),
        F.struct(
            *(column for column in versions_df.columns if column != key_col)
        ).alias("_version"),
    )
    scans = {output_col: forward_fill(F.col("_version"))}
    if newest:
        scans[newest] = last_in_group(F.col("_version"))
    return Timeline(events_df, key_col, scans)


def cumulative_totals(
    df: DataFrame, key_col: str, time_col: str, **totals: str
) -> Timeline:
    """Build a timeline of inclusive running sums per key (null if no rows). ``totals`` maps output names to columns."""
    events_df = df.where(all_not_null(key_col, time_col)).select(
        key_col,
        F.col(time_col).alias("_time"),
        F.lit(0).alias("_rank"),
        *totals.values(),
    )
    return Timeline(
        events_df,
        key_col,
        {name: running_sum(column) for name, column in totals.items()},
    )


def windowed_totals(
    df: DataFrame,
    key_col: str,
    time_col: str,
    totals: Mapping[timedelta, Mapping[str, Column]],
) -> Timeline:
    """Build a timeline of per-key sums over windows centred on a timestamp, with inclusive bounds.

    ``totals`` maps each window's half-width to the named values to sum. A row is added to a running sum at its window
    start and subtracted just after its window end, which avoids a range join. An empty window sums to null or 0.
    """
    names = [name for values in totals.values() for name in values]

    def build_delta_event(
        offset: timedelta, sign: int, values: Mapping[str, Column]
    ) -> Column:
        deltas = (
            (values[name] * sign if name in values else F.lit(None)).alias(f"_{name}")
            for name in names
        )
        return F.struct(
            (F.col(time_col) + interval(offset)).alias("_time"),
            F.lit(0).alias("_rank"),
            *deltas,
        )

    start_events = [
        build_delta_event(-bound, 1, values) for bound, values in totals.items()
    ]
    end_events = [
        build_delta_event(bound + MICROSECOND, -1, values)
        for bound, values in totals.items()
    ]
    events_df = df.where(all_not_null(key_col, time_col)).select(
        key_col, F.inline(F.array(*start_events, *end_events))
    )
    return Timeline(
        events_df, key_col, {name: running_sum(f"_{name}") for name in names}
    )


def as_of_join(df: DataFrame, time_col: str, *timelines: Timeline) -> DataFrame:
    """Add each timeline's values as of ``time_col`` to every row, without dropping or duplicating rows.

    A timeline with few enough events is joined as a lookup table to avoid shuffling the input.
    Otherwise, rows and events are unioned and sorted per key, with hot keys split into slices. This
    costs one shuffle, regardless of how many rows and events share a key.
    """
    row_count = df.count()
    is_small_input = row_count <= max_unsplit_group_size(df.sparkSession, row_count)
    max_events = min(_MAX_LOOKUP_EVENTS, row_count // _MIN_ROWS_PER_EVENT)
    joined_df = df
    for timeline in timelines:
        if lookup := None if is_small_input else _PeriodLookup.of(timeline, max_events):
            joined_df = lookup.look_up(joined_df, time_col)
        else:
            sizing_df = (
                None if joined_df is df else _union_with_events(df, time_col, timeline)
            )
            order_cols = ["_time", "_is_row", "_rank"]
            merged = OrderedRows.of(
                _union_with_events(joined_df, time_col, timeline),
                [timeline.key],
                order_cols,
                sizing_df,
            )
            joined_df = (
                merged.scan(**timeline.values)
                .rows.where("_is_row")
                .select(*joined_df.columns, *timeline.values)
            )
    return joined_df


def _union_with_events(df: DataFrame, time_col: str, timeline: Timeline) -> DataFrame:
    probe_df = df.withColumns({"_time": F.col(time_col), "_is_row": F.lit(True)})
    return union_all([probe_df, timeline.events.withColumn("_is_row", F.lit(False))])


@dataclass(frozen=True)
class _TimeBuckets:
    """Equal-width time buckets from ``first`` to ``last``, in microseconds. The outermost buckets are open-ended."""

    first: int
    last: int
    count: int

    def number(self, time_col: Column | str) -> Column:
        clamped = F.least(
            F.greatest(to_micros(time_col), F.lit(self.first)), F.lit(self.last)
        )
        return floor_div(
            clamped - self.first, (self.last - self.first) // self.count + 1
        )


@dataclass(frozen=True)
class _PeriodLookup:
    """A lookup table of timeline values per period between a key's events, with one row per overlapping bucket."""

    key: str
    table: DataFrame
    buckets: _TimeBuckets

    @classmethod
    def of(cls, timeline: Timeline, max_events: int) -> _PeriodLookup | None:
        """Build the lookup table, or return None if there are no events, or too many overall or in one bucket."""
        events_df = timeline.events
        key_col = timeline.key
        event_micros = to_micros("_time")
        event_count, key_count, min_time, max_time = events_df.agg(
            F.count("*"),
            F.approx_count_distinct(key_col),
            F.min(event_micros),
            F.max(event_micros),
        ).first()
        if not 0 < event_count <= max_events:
            return None
        buckets = _TimeBuckets(min_time, max_time, 2 * event_count // key_count + 1)
        # A sentinel row with a null timestamp sorts first and represents the period before the key's first event.
        ordered = OrderedRows(
            union_all([events_df, events_df.select(key_col).distinct()]),
            [key_col],
            ["_time", "_rank"],
        )
        periods = ordered.scan(_next=following("_time"), **timeline.values).where(
            "_next._time IS DISTINCT FROM _time"
        )
        last_bucket = F.when(
            all_not_null("_next"), buckets.number("_next._time")
        ).otherwise(buckets.count - 1)
        exploded_df = periods.rows.select(
            F.col(key_col).alias("_key"),
            F.explode(F.sequence(buckets.number("_time"), last_bucket)).alias(
                "_bucket"
            ),
            F.col("_time").alias("_from"),
            F.col("_next._time").alias("_until"),
            *timeline.values,
        )
        with_counts_df = exploded_df.withColumn(
            "_periods", F.count("*").over(Window.partitionBy("_key", "_bucket"))
        )
        lookup_df, metrics = materialize_with_metrics(
            with_counts_df, fullest=F.max("_periods")
        )
        return (
            cls(key_col, lookup_df.drop("_periods"), buckets)
            if metrics["fullest"] <= _MAX_PERIODS_PER_BUCKET
            else None
        )

    def look_up(self, df: DataFrame, time_col: str) -> DataFrame:
        """Join each row to its period. Spark broadcasts the lookup table if its materialized size is small enough."""
        has_started = F.col("_from").isNull() | (F.col("_from") <= F.col(time_col))
        is_before_end = F.coalesce(F.col(time_col) < F.col("_until"), F.lit(True))
        same_bucket = (F.col(self.key) == F.col("_key")) & (
            self.buckets.number(time_col) == F.col("_bucket")
        )
        joined_df = df.join(
            self.table, same_bucket & has_started & is_before_end, "left"
        )
        return joined_df.drop("_key", "_bucket", "_from", "_until")
