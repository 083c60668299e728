"""Replay a watermark over stored rows to identify those that a streaming job would have treated as late."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import all_not_null, union_all
from millrace.functions.times import SECOND, floor_time, interval
from millrace.operators.keyed import lookup_join
from millrace.operators.ordered import OrderedRows, running_max
from millrace.operators.slicing import max_unsplit_group_size
from millrace.storage.scratch import materialize_with_metrics


def mark_late_rows(
    df: DataFrame, event_time: str, arrival_time: str, delay: timedelta
) -> DataFrame:
    """Add ``watermark_ts``: the watermark at arrival for late rows, or null for on-time rows.

    A row's watermark is the maximum ``event_time`` of all rows with a strictly earlier ``arrival_time``,
    minus ``delay``. Rows with a null event time are dropped.

    No global sort is needed. The maximum event time per second of arrival shows that most rows can neither be
    late nor advance the watermark. Only the remaining rows are shuffled and sorted, partitioned by second.
    """
    events = df.where(all_not_null(event_time)).withColumn(
        "_second", floor_time(arrival_time, SECOND)
    )
    per_second = events.groupBy("_second").agg(
        F.max(event_time).alias("_newest"), F.count("*").alias("_rows")
    )
    progress = OrderedRows.time_series(per_second, "_second").scan(
        _newest_before=running_max("_newest", inclusive=False),
        _newest_after=running_max("_newest"),
    )
    bounds, metrics = materialize_with_metrics(
        progress.rows, total=F.sum("_rows"), largest=F.max("_rows")
    )
    with_bounds = lookup_join(events, bounds.drop("_newest", "_rows"), ["_second"])

    may_be_late = F.col(event_time) < F.col("_newest_after") - interval(delay)
    may_advance = F.coalesce(F.col(event_time) > F.col("_newest_before"), F.lit(True))
    # Break arrival ties by event time, so rows that arrive together cannot make each other late.
    ordered = OrderedRows(
        with_bounds.where(may_be_late | may_advance),
        ["_second"],
        [arrival_time, event_time],
    )
    if metrics["total"] and metrics["largest"] > max_unsplit_group_size(
        df.sparkSession, metrics["total"]
    ):
        ordered = OrderedRows.of(
            ordered.rows, ordered.by, ordered.order, sized_by=events
        )
    watermark = F.greatest("_newest_before", "_newest") - interval(delay)
    marked = ordered.scan(_newest=running_max(event_time)).rows.withColumn(
        "watermark_ts", F.when(F.col(event_time) < watermark, watermark)
    )
    return union_all([marked, with_bounds.where(~may_be_late & ~may_advance)]).select(
        *df.columns, "watermark_ts"
    )
