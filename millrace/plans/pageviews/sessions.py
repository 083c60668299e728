"""Sessionize each user's pageviews by inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import shop
from millrace.functions.columns import all_not_null
from millrace.functions.times import MILLISECOND, MINUTE, micros
from millrace.plans.pageviews import WATERMARK_DELAY
from millrace.schemas import Table
from millrace.streaming.job import Job, RunningJob
from millrace.streaming.watermarks import EVENT_TIME, EventTime, backlog_first

SESSIONS = Table(
    "sessions",
    "user_id string, session_start timestamp_ntz, last_view timestamp_ntz, view_count bigint, browser_count bigint",
)


@backlog_first
def start_sessions(
    job: Job, gap: timedelta = 10 * MINUTE, delay: timedelta = WATERMARK_DELAY
) -> RunningJob:
    """Append each session once the watermark closes it. A final run also flushes open sessions.

    An out-of-order pageview can merge two sessions. Each task pre-aggregates its pageviews before the
    shuffle, so a hot user key shuffles only one row per task and session.
    """
    views = (
        job.source.stream(shop.PAGEVIEWS)
        .where(all_not_null("user_id"))
        .select("user_id", "browser", "ts")
    )
    # Add 1 ms: Spark closes a session when the watermark reaches its end, but a view at that time still extends it.
    watermarked = EventTime("ts", delay + MILLISECOND).declare_with_end(job, views)
    sessions = watermarked.groupBy(
        "user_id", F.session_window(EVENT_TIME, f"{micros(gap)} microseconds")
    ).agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("last_view"),
        F.count("*").alias("view_count"),
        F.size(F.collect_set("browser")).alias("browser_count"),
    )
    return job.append(sessions, SESSIONS, closes_windows=True)


def pageview_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sessions, where a session ends after more than 10 minutes of inactivity."""
    return start_sessions(Job.once(spark, data_dir)).finish()
