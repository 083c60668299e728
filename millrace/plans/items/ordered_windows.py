"""Items ordered by processing-time window, then by id or price."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import shop
from millrace.functions.times import MINUTE, period_end
from millrace.operators.keyed import lookup_join
from millrace.operators.ordered import OrderedRows, row_position, running_sum
from millrace.operators.windows import WINDOW_COLUMNS, tumble
from millrace.schemas import Table
from millrace.sources.tables import ClockStamped, read_table
from millrace.streaming.event_time import WatermarkAdvance, process_in_event_order
from millrace.streaming.job import Job, RunningJob
from millrace.streaming.watermarks import NO_DELAY, EventTime, backlog_first

ORDERED_ITEMS = Table(
    "ordered_items", f"{shop.ALL_ITEMS.ddl}, {WINDOW_COLUMNS}, sort_no bigint"
)


def number_within_windows(items: DataFrame, size: timedelta, sort_by: str) -> DataFrame:
    """Add each item's window and row number ``sort_no`` in it, ordered by ``sort_by`` (nulls first) and ``msg_id``."""
    windowed = tumble(size).attach(items, "proc_time")
    return (
        OrderedRows.of(windowed, ["window_start"], [sort_by, "msg_id"])
        .scan(sort_no=row_position())
        .rows
    )


@backlog_first
def start_ordered_windows(
    job: Job,
    size: timedelta = 10 * MINUTE,
    sort_by: str = "id",
    view: str = "items_by_window",
    slack: timedelta = NO_DELAY,
) -> RunningJob:
    """Emit each window's items in sorted order once the window closes, since the order is not final until then."""

    def emit_windows(advance: WatermarkAdvance) -> None:
        is_closed = advance.passed(period_end("proc_time", size))
        numbered = number_within_windows(advance.rows.where(is_closed), size, sort_by)
        advance.tables.append(ORDERED_ITEMS, numbered.orderBy("window_time", "sort_no"))
        advance.hold(advance.rows.where(~is_closed))

    items = job.source.stream(shop.ALL_ITEMS)
    return process_in_event_order(
        job,
        [items],
        EventTime("proc_time", slack),
        emit_windows,
        ORDERED_ITEMS,
        window=size,
        view=view,
    )


def items_window_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all items with their 10-minute window, numbered by id within each window."""
    return start_ordered_windows(Job.once(spark, data_dir)).finish()


def start_wall_clock_view(
    job: Job,
    size: timedelta = 10 * MINUTE,
    sort_by: str = "id",
    view: str = "items_by_clock_window",
) -> RunningJob:
    """Timestamp items on ingestion, and emit each window in sorted order once wall-clock time passes its end.

    Windows close even if no new items arrive. A final run emits its last window without waiting.
    """
    return start_ordered_windows(
        job.reading(ClockStamped(job.source)), size, sort_by, view
    )


def items_wall_clock_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all items with their 10-minute ingestion-time window, numbered by id within each window."""
    return start_wall_clock_view(Job.once(spark, data_dir)).finish()


def number_across_windows(items: DataFrame, size: timedelta, sort_by: str) -> DataFrame:
    """Sort items by window and ``sort_by``, and assign global row numbers starting at 1.

    Each window is numbered independently, then offset by the item count of all preceding windows.
    """
    counts = tumble(size).aggregate(items, "proc_time", F.count("*").alias("items"))
    cumulative_counts = (
        OrderedRows.time_series(counts, "window_start")
        .scan(items_so_far=running_sum("items"))
        .rows
    )
    offsets = cumulative_counts.selectExpr(
        "window_start", "items_so_far - items AS items_before"
    )
    numbered = lookup_join(
        number_within_windows(items, size, sort_by), offsets, ["window_start"]
    )
    return ORDERED_ITEMS.conform(
        numbered.withColumn("sort_no", F.expr("items_before + sort_no"))
    ).orderBy("sort_no")


def items_window_by_price(
    spark: SparkSession, data_dir: str, *, size: timedelta = 10 * MINUTE
) -> DataFrame:
    """Return all items globally sorted by window (10 minutes by default) and price."""
    return number_across_windows(
        read_table(spark, data_dir, shop.ALL_ITEMS), size, "price"
    )
