"""Pageview counts per time window, updated incrementally as rows arrive.

Each job is a streaming aggregation in update mode that upserts changed windows into a table, so
open windows are visible too. Only views with a non-null URL are counted; a window containing only
null URLs has a count of 0.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import shop
from millrace.functions.times import MINUTE, SECOND, floor_time
from millrace.operators.keyed import semi_join
from millrace.operators.windows import (
    Windows,
    cumulate,
    hop,
    expand_to_coarser_windows,
    tumble,
)
from millrace.plans.pageviews import ARRIVAL_DELAY, WATERMARK_DELAY
from millrace.schemas import Table
from millrace.storage.store import Transaction
from millrace.streaming.job import Job, RunningJob
from millrace.streaming.watermarks import EVENT_TIME, EventTime, backlog_first

WINDOW_COUNTS = Table(
    "window_counts", "window_start timestamp_ntz, cnt bigint", key=("window_start",)
)
COUNTS_BY_START = Table(
    "window_counts", "window_start timestamp_ntz, cnt_url bigint", key=("window_start",)
)
COUNTS_BY_BOUNDS = Table(
    "window_counts",
    "window_start timestamp_ntz, window_end timestamp_ntz, cnt_url bigint",
    key=("window_start", "window_end"),
)
ROLLUP = Table(
    "rollup",
    "window_start timestamp_ntz, cnt bigint, active_seconds bigint, peak_cnt bigint, peak_second timestamp_ntz",
    key=("window_start",),
)


def count_views(
    job: Job, windows: Windows, time: str, output_col: str, delay: timedelta | None
) -> DataFrame:
    """Count the job's streaming views per window of ``time``, returning the count in ``output_col``.

    If ``delay`` is set, a watermark closes windows and evicts their state. Otherwise, late rows are never dropped.
    """
    views = job.source.stream(shop.PAGEVIEWS)
    if delay is not None:
        views = EventTime(time, delay).declare(job, views)
        time = EVENT_TIME
    return windows.aggregate(views, time, F.count("url").alias(output_col))


@backlog_first
def start_event_time_counts(
    job: Job, size: timedelta = SECOND, delay: timedelta = WATERMARK_DELAY
) -> RunningJob:
    """Count views per tumbling event-time window, dropping views whose window the watermark has already closed."""
    counts = count_views(job, tumble(size), "ts", "cnt", delay)
    return job.upsert(counts, WINDOW_COUNTS)


def pageviews_event_tumble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pageviews per second of event time."""
    return start_event_time_counts(Job.once(spark, data_dir)).finish()


def start_floor_counts(
    job: Job, time: str = "ts", unit: timedelta = SECOND
) -> RunningJob:
    """Count views per truncated timestamp. State is never evicted, and null timestamps form their own group."""
    groups = job.source.stream(shop.PAGEVIEWS).groupBy(
        floor_time(time, unit).alias("window_start")
    )
    return job.upsert(groups.agg(F.count("url").alias("cnt")), WINDOW_COUNTS)


def pageviews_floor_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pageviews per event timestamp truncated to the second."""
    return start_floor_counts(Job.once(spark, data_dir)).finish()


@backlog_first
def start_tumbling_counts(
    job: Job,
    time: str = "proc_time",
    window_seconds: Sequence[int] = (1, 5),
    delay: timedelta | None = ARRIVAL_DELAY,
) -> RunningJob:
    """Count views in tumbling windows of multiple sizes.

    The stream is aggregated once, at the greatest common divisor of the sizes, and rolled up on read.
    """
    base_windows = tumble(math.gcd(*window_seconds) * SECOND)
    running_job = job.upsert(
        count_views(job, base_windows, time, "cnt", delay), WINDOW_COUNTS
    )

    def roll_up_by_size() -> DataFrame:
        expanded = expand_to_coarser_windows(
            running_job.result(), window_seconds, SECOND, "window_seconds"
        )
        return expanded.groupBy("window_seconds", "window_start").agg(
            F.sum("cnt").alias("cnt")
        )

    return replace(running_job, result=roll_up_by_size)


def pageviews_proc_tumble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pageviews per 1-second and 5-second processing-time window."""
    return start_tumbling_counts(Job.once(spark, data_dir)).finish()


@backlog_first
def start_hopping_counts(
    job: Job,
    time: str = "proc_time",
    slide: timedelta = 5 * SECOND,
    size: timedelta = 10 * SECOND,
    delay: timedelta | None = ARRIVAL_DELAY,
) -> RunningJob:
    """Count views in hopping windows of length ``size`` that start every ``slide``."""
    counts = count_views(job, hop(slide, size), time, "cnt_url", delay)
    return job.upsert(counts, COUNTS_BY_START)


def pageviews_hop_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pageviews in 10-second processing-time windows that slide every 5 seconds."""
    return start_hopping_counts(Job.once(spark, data_dir)).finish()


@backlog_first
def start_cumulating_counts(
    job: Job,
    time: str = "proc_time",
    step: timedelta = 5 * SECOND,
    size: timedelta = 15 * SECOND,
    delay: timedelta | None = ARRIVAL_DELAY,
) -> RunningJob:
    """Count views in cumulative windows that grow by ``step`` and reset after ``size``."""
    counts = count_views(job, cumulate(step, size), time, "cnt_url", delay)
    return job.upsert(counts, COUNTS_BY_BOUNDS)


def pageviews_cumulate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative pageview counts at 5, 10 and 15 seconds into each 15-second processing-time period."""
    return start_cumulating_counts(Job.once(spark, data_dir)).finish()


def start_cumulating_counts_by_start(
    job: Job,
    time: str = "proc_time",
    step: timedelta = 5 * SECOND,
    size: timedelta = 15 * SECOND,
) -> RunningJob:
    """Count views in cumulative windows grouped only by start, so a view counts once per window containing it."""
    windowed = cumulate(step, size).attach(job.source.stream(shop.PAGEVIEWS), time)
    return job.upsert(
        windowed.groupBy("window_start").agg(F.count("url").alias("cnt_url")),
        COUNTS_BY_START,
    )


def pageviews_cumulate_by_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the 5-, 10- and 15-second counts of each 15-second period, which gives early views the most weight."""
    return start_cumulating_counts_by_start(Job.once(spark, data_dir)).finish()


@backlog_first
def start_minute_rollup(job: Job, delay: timedelta = WATERMARK_DELAY) -> RunningJob:
    """Upsert counts per second of event time and recompute the rollup for each affected minute."""
    minute_windows = tumble(MINUTE)

    def upsert_rollup(tables: Transaction, updates: DataFrame) -> None:
        updates = tables.cache(updates)
        tables.upsert(WINDOW_COUNTS, updates)
        all_seconds, updated_seconds = (
            minute_windows.attach(
                df.selectExpr("window_start AS second", "cnt"), "second"
            )
            for df in (tables.read(WINDOW_COUNTS), updates)
        )
        rollup = (
            semi_join(all_seconds, updated_seconds, ROLLUP.key)
            .groupBy(*ROLLUP.key)
            .agg(
                F.sum("cnt").alias("cnt"),
                F.count("*").alias("active_seconds"),
                F.max("cnt").alias("peak_cnt"),
                F.min_by("second", F.struct(-F.col("cnt"), "second")).alias(
                    "peak_second"
                ),
            )
        )
        tables.upsert(ROLLUP, rollup)

    per_second = count_views(job, tumble(SECOND), "ts", "cnt", delay)
    return job.each_batch(per_second, upsert_rollup, ROLLUP, output_mode="update")


def pageviews_window_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pageview counts per minute of event time, with each minute's peak second."""
    return start_minute_rollup(Job.once(spark, data_dir)).finish()
