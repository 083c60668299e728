"""Row-level pageview ingestion: window assignment, archiving and deduplication."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import shop
from millrace.functions.columns import all_not_null
from millrace.functions.times import (
    HOUR,
    SECOND,
    clock_time,
    from_micros,
    period_index,
    to_micros,
)
from millrace.operators.keyed import anti_join
from millrace.operators.windows import WINDOW_COLUMNS, tumble
from millrace.schemas import Table
from millrace.storage.store import Transaction
from millrace.streaming.job import Job, RunningJob

WINDOWED_VIEWS = Table("windowed_pageviews", f"{shop.PAGEVIEWS.ddl}, {WINDOW_COLUMNS}")
ARCHIVE = Table(
    "archive",
    f"{shop.PAGEVIEWS.ddl}, archived_at timestamp_ntz, event_date date, event_hour int",
)
UNIQUE_VIEWS = Table(
    "pageviews", shop.PAGEVIEWS.ddl, key=("url", "user_id", "browser", "ts")
)

_MAX_TIME_RANGES = 32


def start_window_rows(
    job: Job, time: str = "proc_time", size: timedelta = SECOND
) -> RunningJob:
    """Append every view with its tumbling window bounds. The job is stateless and emits rows immediately."""
    return job.append(
        tumble(size).attach(job.source.stream(shop.PAGEVIEWS), time), WINDOWED_VIEWS
    )


def pageviews_window_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pageview with its 1-second processing-time window."""
    return start_window_rows(Job.once(spark, data_dir)).finish()


def start_archive(job: Job) -> RunningJob:
    """Append every view, with a wall-clock timestamp, to an archive partitioned by event date and hour."""
    extra_columns = {
        "archived_at": clock_time(),
        "event_date": F.col("ts").cast("date"),
        "event_hour": F.hour("ts"),
    }
    views = job.source.stream(shop.PAGEVIEWS).withColumns(extra_columns)
    return job.append(views, ARCHIVE, partition_by=["event_date", "event_hour"])


def summarize_archive(archive: DataFrame) -> DataFrame:
    """Return the row count, URL count and arrival time range of each hourly archive partition."""
    return archive.groupBy("event_date", "event_hour").agg(
        F.count("*").alias("row_count"),
        F.count("url").alias("url_count"),
        F.min("proc_time").alias("first_arrival"),
        F.max("proc_time").alias("last_arrival"),
    )


def pageviews_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pageviews by event date and hour, and summarize each hour."""
    return summarize_archive(start_archive(Job.once(spark, data_dir)).finish())


def _build_time_range_filter(views: DataFrame) -> Column:
    """Build a ``ts`` predicate covering all views: one range per hour, the last open-ended if the limit is reached."""
    hours = views.groupBy(period_index("ts", HOUR).alias("hour")).agg(
        to_micros(F.min("ts")), to_micros(F.max("ts"))
    )
    bounds = hours.orderBy("hour").limit(_MAX_TIME_RANGES).collect()
    ranges = [
        F.col("ts").between(from_micros(min_ts), from_micros(max_ts))
        for _, min_ts, max_ts in bounds
    ]
    overflow_range = (
        F.col("ts") >= from_micros(bounds[-1][1])
        if len(bounds) == _MAX_TIME_RANGES
        else F.lit(False)
    )
    return reduce(or_, ranges, overflow_range)


def start_dedup(job: Job) -> RunningJob:
    """Deduplicate views, keeping the first arrival no matter how late a duplicate arrives.

    Deduplicating against the sink avoids unbounded streaming state. Each batch is compared only with
    stored views in its own event-time ranges, so Parquet statistics can be used to skip the rest.
    """

    def append_new_views(tables: Transaction, batch: DataFrame) -> None:
        views = batch.groupBy(*UNIQUE_VIEWS.key).agg(
            F.min("proc_time").alias("proc_time")
        )
        if tables.holds(UNIQUE_VIEWS):
            existing_views = tables.read(UNIQUE_VIEWS).where(
                _build_time_range_filter(batch)
            )
            views = anti_join(views, existing_views, UNIQUE_VIEWS.key)
        tables.append(UNIQUE_VIEWS, views)

    return job.each_batch(
        job.source.stream(shop.PAGEVIEWS).where(all_not_null("ts")),
        append_new_views,
        UNIQUE_VIEWS,
    )


def pageviews_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pageviews with resent and redelivered duplicates removed."""
    return start_dedup(Job.once(spark, data_dir)).finish()
