"""Helpers that make Spark's native watermarks safe for backlogs, end of input and late data."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import all_not_null, union_all
from millrace.functions.times import (
    DAY,
    from_micros,
    micros,
    column_to_micros,
    shifted_instant,
)
from millrace.schemas import Table
from millrace.storage.paths import SharedPath
from millrace.storage.store import Transaction
from millrace.streaming.job import Job, Mode, RunningJob, BatchHandler

EVENT_TIME = "event_time"
LATE_ROWS = "late_rows"
# Arrival times are ordered unless one writer lags behind another, which a job's ``slack`` option accounts for.
NO_DELAY = timedelta(0)

# Longer than the range of all valid timestamps.
_UNBOUNDED_DURATION = 10_000_000 * DAY

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class EventTime:
    """Declares ``column`` as event time, with a watermark that trails its maximum value by ``delay``."""

    column: str
    delay: timedelta = timedelta(0)

    def declare(
        self, job: Job, df: DataFrame, output_col: str = EVENT_TIME
    ) -> DataFrame:
        """Add the event time as the watermarked column ``output_col``. Rows with a null event time are dropped."""
        other_cols = df.drop(output_col).columns
        timestamped = df.where(all_not_null(self.column)).select(
            *other_cols, shifted_instant(self.column, output_col)
        )
        return timestamped.withWatermark(
            output_col,
            f"{micros(_UNBOUNDED_DURATION if job.reads_backlog else self.delay)} microseconds",
        )

    def declare_with_end(
        self, job: Job, df: DataFrame, output_col: str = EVENT_TIME
    ) -> DataFrame:
        """Like :meth:`declare`, but a final run also flushes operators that emit only once the watermark passes.

        Spark has no end-of-stream signal. A final run therefore injects a marker row with a far-future
        timestamp, which is filtered out once it has advanced the watermark.
        """
        check_resumable(job)
        folder = _marker_folder(job)
        folder.make_folder()
        if job.mode is Mode.FINAL and not is_finalized(job):
            (folder / "marker").write_text("0\n")
        # Derive all marker values from the file. Nulls could be filtered out upstream of the watermark, and
        # literals would be constant-folded into the state schema in a batch with no other rows.
        zero = F.col("value")
        far_future = from_micros(zero.try_cast("bigint") + micros(_UNBOUNDED_DURATION))
        marker_cols = (
            (far_future if dtype == "timestamp_ntz" else zero.try_cast(dtype)).alias(
                name
            )
            for name, dtype in df.dtypes
        )
        watermarked = self.declare(
            job,
            df.unionByName(
                job.spark.readStream.text(folder.pattern).select(*marker_cols)
            ),
            output_col,
        )
        return watermarked.where(
            column_to_micros(watermarked, output_col) < micros(_UNBOUNDED_DURATION)
        )


def backlog_first(start: Callable[..., RunningJob]) -> Callable[..., RunningJob]:
    """Make a watermarked job's result independent of how a rate-limited source batches its backlog.

    Existing files are not ordered by event time, so those read first must not make the others late. The backlog
    is ingested first, committing each batch without advancing the watermark, and the call blocks until that
    completes. After that, each batch reads all available input.
    """

    @wraps(start)
    def start_after_backlog(job: Job, *args, **kwargs) -> RunningJob:
        unthrottled_source = job.source.unpaced()
        if unthrottled_source != job.source and not is_finalized(job):
            start(job.for_backlog(), *args, **kwargs).wait()
        return start(job.reading(unthrottled_source), *args, **kwargs)

    return start_after_backlog


def capture_late_rows(
    job: Job,
    output_df: DataFrame,
    handler: BatchHandler,
    input_df: DataFrame,
    deadline: Column,
) -> tuple[DataFrame, BatchHandler]:
    """Wrap a stream and its handler so that input rows dropped by Spark's watermark are written to ``late_rows``.

    ``input_df`` contains the input rows, or their IDs, and bypasses the stateful operators. A row is late if
    the watermark had already reached its ``deadline``.
    """
    passthrough = input_df.select(
        F.struct("*").alias("_arrival"),
        F.unix_micros(shifted_instant(deadline, "due")).alias("_due"),
    )

    def wrapped_handler(txn: Transaction, batch: DataFrame) -> None:
        if watermark_ms := job.late_limit(txn):
            batch = txn.cache(
                batch.where(f"_due IS NULL OR _due <= {1000 * watermark_ms}")
            )
            late_rows = batch.where("_due IS NOT NULL").select("_arrival.*")
            if not late_rows.isEmpty():
                store_late_rows(job, txn, late_rows)
        handler(txn, batch.where("_due IS NULL").select(*output_df.columns))

    return union_all([output_df, passthrough]), wrapped_handler


def store_late_rows(job: Job, txn: Transaction, df: DataFrame) -> None:
    logger.warning(
        "%s: rows came behind the watermark; see the table %s", job.name, LATE_ROWS
    )
    txn.append(Table.like(LATE_ROWS, df), df)


def is_finalized(job: Job) -> bool:
    """Return whether a final run has marked the job's input as complete."""
    return (_marker_folder(job) / "marker").exists() or job.store.snapshot().marks.get(
        "ended", False
    )


def check_resumable(job: Job) -> None:
    if job.mode is not Mode.FINAL and is_finalized(job):
        raise RuntimeError(
            f"{job.target} was finished by a final run and cannot be resumed"
        )


def _marker_folder(job: Job) -> SharedPath:
    return job.target / "end_of_input"
