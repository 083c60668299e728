"""Per-key stream processing in event-time order, for which Spark has no built-in operator.

Spark's arbitrary stateful API sends all rows of a key to one task, which does not scale to hot keys.
:func:`process_in_event_order` instead buffers pending rows in a table between micro-batches and applies
ordinary DataFrame operators to the rest. Windows, sessions and joins do not need it; see
:mod:`millrace.streaming.watermarks`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import union_all
from millrace.functions.times import (
    MICROSECOND,
    clock_time,
    period_end,
    micros,
    to_micros,
)
from millrace.schemas import Table
from millrace.storage.store import Transaction
from millrace.streaming.clock import stream_heartbeats
from millrace.streaming.job import Job, Mode, ResultProvider, RunningJob
from millrace.streaming.watermarks import (
    EVENT_TIME,
    EventTime,
    check_resumable,
    store_late_rows,
)

BUFFERED_ROWS = "held_rows"
# Stream ID of the heartbeat rows, which advance time for all streams.
_CLOCK_STREAM_ID = -1


@dataclass(frozen=True)
class WatermarkAdvance:
    """A watermark advance from ``old`` to ``new``, both in microseconds and ``None`` until a watermark exists.

    ``rows`` contains the buffered rows and the newly arrived ones. Every row with an event time before the
    watermark has been seen. Once the input has ``ended``, all times are treated as behind the watermark.
    ``newest_time()`` returns the maximum event time across all input so far, in microseconds.
    """

    tables: Transaction
    rows: DataFrame
    old: int | None
    new: int | None
    ended: bool
    newest_time: Callable[[], int | None]

    def passed(self, time_col: Column | str) -> Column:
        """Return whether no more rows can arrive at or before ``time_col``."""
        return F.lit(True) if self.ended else _is_before_watermark(time_col, self.new)

    def just_passed(self, time_col: Column | str) -> Column:
        """Return whether the watermark first passed ``time_col`` in this advance."""
        return self.passed(time_col) & ~_is_before_watermark(time_col, self.old)

    def hold(self, df: DataFrame) -> None:
        """Buffer ``df`` for the next advance. Every handler calls this once."""
        if not self.ended:
            self.tables.replace(Table.like(BUFFERED_ROWS, self.rows), df)

    def shared(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame used for both output and state, unless the input has ended and no state is written."""
        return df if self.ended else self.tables.cache(df)


def process_in_event_order(
    job: Job,
    streams: Sequence[DataFrame],
    event_time: EventTime,
    handler: Callable[[WatermarkAdvance], None],
    result: Table | ResultProvider,
    window: timedelta | None = None,
    every: timedelta | None = None,
    admit_late: bool = False,
    view: str | None = None,
) -> RunningJob:
    """Call ``handler`` on micro-batches of the unioned ``streams``, using the slowest stream's watermark.

    A row is late if the watermark has already passed its event time or, given ``window``, the end of its
    tumbling window. Late rows go to the job's ``late_rows`` table. With ``admit_late`` they go to the handler
    like any other row, and since no data can be lost, the watermark follows the fastest stream.
    Rows with a null event time are dropped. Clock-based processing time advances even without input.

    The handler runs only when the watermark advances or, given ``every`` (which defaults to ``window``),
    enters a new period of that length. Batches in between are added to the buffer without rewriting it,
    so an idle stream only costs storage. A job that admits late rows runs the handler on every batch.

    The watermark is declared to Spark, which reports it in the query progress but does not expose it to
    ``foreachBatch``. The handler's watermark is therefore computed from the batch and committed with the output.
    """
    check_resumable(job)
    tagged_streams = [
        event_time.declare(job, df).withColumn("_stream_no", F.lit(i))
        for i, df in enumerate(streams)
    ]
    if job.source.clocked and event_time.column == "proc_time":
        tagged_streams.append(
            stream_heartbeats(job.spark).select(
                clock_time().alias("proc_time"),
                F.lit(_CLOCK_STREAM_ID).alias("_stream_no"),
            )
        )
    unioned = union_all(tagged_streams).drop(EVENT_TIME)
    idle_after = (
        timedelta(0) if admit_late and job.idle_after is None else job.idle_after
    )
    buffer_table = Table.like(BUFFERED_ROWS, unioned.drop("_stream_no"))
    deadline = (
        event_time.column if window is None else period_end(event_time.column, window)
    )
    every = every or window or (None if admit_late else MICROSECOND)

    def process_batch(txn: Transaction, batch: DataFrame, ended: bool) -> None:
        if txn.marks.get("ended"):
            raise RuntimeError(
                f"input arrived after {job.target} was finished by a final run"
            )
        if job.mode is Mode.CONTINUOUS:
            # The batch is read several times. Only a stored backlog is cheaper to re-read than to cache.
            batch = txn.cache(batch)
        old_watermark = txn.marks.get("watermark")
        max_event_times = txn.marks.setdefault("newest_times", [None] * len(streams))
        is_late = (
            F.lit(False)
            if admit_late
            else _is_before_watermark(deadline, old_watermark)
        )

        def scan_batch() -> int | None:
            if _update_max_event_times(
                max_event_times, batch, event_time.column, is_late
            ):
                store_late_rows(job, txn, buffer_table.conform(batch.where(is_late)))
            return _max_or_none(*max_event_times)

        # The final batch needs no watermark, so its event times are scanned only if the handler requests them.
        max_time = None if ended else scan_batch()
        new_watermark = (
            old_watermark
            if job.reads_backlog
            else _max_or_none(
                old_watermark,
                _compute_watermark(max_event_times, event_time.delay, idle_after),
            )
        )
        txn.marks.update(
            watermark=new_watermark, ended=ended, holds_backlog=job.reads_backlog
        )
        new_rows = buffer_table.conform(
            batch.where(~is_late & (F.col("_stream_no") != _CLOCK_STREAM_ID))
        )
        if not job.reads_backlog and (
            ended
            or every is None
            or _period_index(new_watermark, every)
            != _period_index(old_watermark, every)
        ):
            all_rows = new_rows.unionByName(txn.read(buffer_table))
            handler(
                WatermarkAdvance(
                    txn,
                    all_rows,
                    old_watermark,
                    new_watermark,
                    ended,
                    scan_batch if ended else lambda: max_time,
                )
            )
        else:
            txn.upsert(buffer_table, new_rows)

    def process_empty_batch(ended: bool) -> None:
        with job.store.transaction() as txn:
            process_batch(
                txn,
                buffer_table.empty(job.spark).withColumn("_stream_no", F.lit(0)),
                ended,
            )
        if view:
            job.offer_view(result, view)

    if (
        not job.reads_backlog
        and job.mode is not Mode.FINAL
        and job.store.snapshot().marks.get("holds_backlog")
    ):
        process_empty_batch(ended=False)
    is_single_batch = job.takes_one_batch()
    running_job = job.each_batch(
        unioned,
        lambda txn, batch: process_batch(txn, batch, ended=is_single_batch),
        result,
        view,
    )

    def wait_and_flush() -> None:
        running_job.wait()
        if not running_job.stopped.is_set() and not job.store.snapshot().marks.get(
            "ended"
        ):
            process_empty_batch(ended=True)

    return (
        replace(running_job, wait=wait_and_flush)
        if job.mode is Mode.FINAL
        else running_job
    )


def _update_max_event_times(
    max_event_times: list[int | None], batch: DataFrame, time_col: str, is_late: Column
) -> bool:
    """Update each stream's entry in ``max_event_times`` in place from the batch. Return whether any row is late."""
    stream_stats = (
        batch.groupBy("_stream_no")
        .agg(to_micros(F.max(time_col)), F.bool_or(is_late))
        .collect()
    )
    for stream_id, batch_max, _ in stream_stats:
        for i in (
            range(len(max_event_times))
            if stream_id == _CLOCK_STREAM_ID
            else [stream_id]
        ):
            max_event_times[i] = _max_or_none(max_event_times[i], batch_max)
    return any(has_late_rows for *_, has_late_rows in stream_stats)


def _compute_watermark(
    max_event_times: Sequence[int | None],
    delay: timedelta,
    idle_after: timedelta | None,
) -> int | None:
    """Return the slowest stream's max event time minus ``delay``. Lag behind the fastest is capped at ``idle_after``."""
    fastest_time = _max_or_none(*max_event_times)
    slowest_time = None if None in max_event_times else min(max_event_times)
    if idle_after is not None and fastest_time is not None:
        slowest_time = _max_or_none(slowest_time, fastest_time - micros(idle_after))
    return None if slowest_time is None else slowest_time - micros(delay)


def _period_index(watermark: int | None, period: timedelta) -> int | None:
    return None if watermark is None else watermark // micros(period)


def _max_or_none(*times: int | None) -> int | None:
    return max((time for time in times if time is not None), default=None)


def _is_before_watermark(time_col: Column | str, watermark: int | None) -> Column:
    return F.lit(False) if watermark is None else to_micros(time_col) < watermark
