"""Distinct user counts per window, exact or estimated from sketches, and rolling activity rates per user."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import shop
from millrace.functions.columns import all_not_null, union_all
from millrace.functions.times import (
    HOUR,
    MICROSECOND,
    MINUTE,
    SECOND,
    from_micros,
    interval,
    period_end,
    micros,
    to_micros,
)
from millrace.operators.ordered import OrderedRows, lead_time, lag_time, running_sum
from millrace.operators.windows import cumulate, hop, expand_to_coarser_windows, tumble
from millrace.plans.pageviews import WATERMARK_DELAY
from millrace.schemas import Table
from millrace.sources.tables import read_table
from millrace.storage.scratch import materialize
from millrace.streaming.event_time import WatermarkAdvance, process_in_event_order
from millrace.streaming.job import Job, RunningJob
from millrace.streaming.watermarks import EVENT_TIME, EventTime, backlog_first

ACTIVE_USERS = Table(
    "active_users",
    "window_start timestamp_ntz, browser string, view_count bigint, user_count bigint",
)
CUMULATIVE_USERS = Table(
    "users_so_far",
    "window_start timestamp_ntz, window_end timestamp_ntz, cnt_url bigint, user_count bigint",
)
ROLLING_RATES = Table(
    "rolling_rates",
    "user_id string, ts timestamp_ntz, view_count bigint, browser_count bigint",
)
USER_SKETCHES = Table(
    "user_sketches",
    "window_start timestamp_ntz, view_count bigint, users binary",
    key=("window_start",),
)
# 2^14 registers: at most about 16 KB per sketch, for a standard error of 0.8%.
SKETCH_BITS = 14


@backlog_first
def start_active_users(
    job: Job,
    slide: timedelta = 5 * SECOND,
    size: timedelta = 10 * SECOND,
    delay: timedelta = WATERMARK_DELAY,
) -> RunningJob:
    """Append view counts and exact distinct user counts per browser as each hopping window closes."""
    views = job.source.stream(shop.PAGEVIEWS).select("user_id", "browser", "ts")
    watermarked = EventTime("ts", delay).declare_with_end(job, views)
    counts = hop(slide, size).count_distinct(
        watermarked, EVENT_TIME, "user_id", by=["browser"]
    )
    renamed = counts.withColumnsRenamed(
        {"rows": "view_count", "distinct": "user_count"}
    )
    return job.append(renamed, ACTIVE_USERS, closes_windows=True)


def active_users_hop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct user counts per browser in 10-second windows that slide every 5 seconds."""
    return start_active_users(Job.once(spark, data_dir)).finish()


def to_user_activity(views: DataFrame) -> DataFrame:
    """Project each view to its user, timestamp and a ``views`` count: 1 if it has a URL, otherwise 0."""
    return views.select(
        "user_id", "ts", all_not_null("url").cast("bigint").alias("views")
    )


def count_cumulative_users(
    activity: DataFrame, step: timedelta, size: timedelta
) -> DataFrame:
    """Count views with a URL and exact distinct users in each cumulative window.

    A user is counted from the step of their first view in the period. Views and new users can therefore
    be pre-aggregated per step, and only those few rows are expanded into the cumulative windows.
    """
    identified = activity.where(all_not_null("user_id"))
    first_views = tumble(size).aggregate(
        identified, "ts", F.min("ts").alias("ts"), by=["user_id"]
    )
    events = union_all(
        [
            activity.select("ts", "views"),
            first_views.selectExpr("ts", "0L AS views", "user_id"),
        ]
    )
    steps = tumble(step).aggregate(
        events,
        "ts",
        F.sum("views").alias("views"),
        F.count("user_id").alias("newcomers"),
    )
    totals = cumulate(step, size).aggregate(
        steps.selectExpr("window_start AS ts", "views", "newcomers"),
        "ts",
        F.sum("views").alias("cnt_url"),
        F.sum("newcomers").alias("user_count"),
    )
    return totals.select(*CUMULATIVE_USERS.columns)


@backlog_first
def start_users_so_far(
    job: Job,
    step: timedelta = MINUTE,
    size: timedelta = HOUR,
    delay: timedelta = WATERMARK_DELAY,
) -> RunningJob:
    """Append each period's cumulative view and exact distinct user counts as the watermark passes each ``step``.

    Views behind the watermark contribute equally to all later windows of the period, so their state is
    compacted to one row per user.
    """

    def emit_windows(advance: WatermarkAdvance) -> None:
        just_closed = advance.just_passed(F.col("window_end") - interval(MICROSECOND))
        advance.tables.append(
            CUMULATIVE_USERS,
            count_cumulative_users(advance.rows, step, size).where(just_closed),
        )
        in_open_period = advance.rows.where(~advance.passed(period_end("ts", size)))
        is_final = advance.passed("ts")
        per_user = tumble(size).aggregate(
            in_open_period.where(is_final),
            "ts",
            F.min("ts").alias("ts"),
            F.sum("views").alias("views"),
            by=["user_id"],
        )
        advance.hold(union_all([in_open_period.where(~is_final), per_user]))

    activity = to_user_activity(job.source.stream(shop.PAGEVIEWS))
    return process_in_event_order(
        job,
        [activity],
        EventTime("ts", delay),
        emit_windows,
        CUMULATIVE_USERS,
        size,
        every=step,
    )


def active_users_cumulate(
    spark: SparkSession,
    data_dir: str,
    *,
    step: timedelta = MINUTE,
    size: timedelta = HOUR,
) -> DataFrame:
    """Return cumulative view and exact distinct user counts within each hour, at 1-minute steps."""
    return count_cumulative_users(
        to_user_activity(read_table(spark, data_dir, shop.PAGEVIEWS)), step, size
    )


def compute_rolling_rates(views: DataFrame, reach: timedelta) -> DataFrame:
    """Count views and distinct browsers over a trailing window of ``reach``, per user and view timestamp.

    A sliding window frame would be re-aggregated for every row. Both metrics are instead running sums of deltas
    as rows enter and exit the window, so a skewed user can be split across tasks however dense the views are.
    A browser enters with its first view after an inactivity gap, and exits with its last view before one.

    Few views share a timestamp, so grouping by it would fill each task's memory with a group per row. All deltas
    are scanned instead, and only the last row per timestamp is kept.
    """
    expiry_micros = micros(reach) + 1
    events = views.where(all_not_null("user_id", "ts")).select(
        "user_id", "browser", to_micros("ts").alias("at")
    )
    per_browser = OrderedRows.of(events, ["user_id", "browser"], ["at"])
    flagged = per_browser.scan(
        before=lag_time("at"), after=lead_time("at")
    ).rows.selectExpr(
        "user_id",
        "at",
        f"int(browser IS NOT NULL AND (before IS NULL OR at - before >= {expiry_micros})) AS enters",
        f"int(browser IS NOT NULL AND (after IS NULL OR after - at >= {expiry_micros})) AS leaves",
    )
    deltas = materialize(flagged).selectExpr(
        "user_id",
        f"stack(2, at, 1, enters, at + {expiry_micros}, -1, -leaves) AS (at, views, browsers)",
    )
    ordered = OrderedRows.of(deltas, ["user_id"], ["at", "views", "browsers"])
    running_totals = ordered.scan(
        view_count=running_sum("views"),
        browser_count=running_sum("browsers"),
        after=lead_time("at"),
    )
    last_per_timestamp = running_totals.rows.where(
        "views > 0 AND (after IS NULL OR after > at)"
    )
    return ROLLING_RATES.conform(
        last_per_timestamp.withColumn("ts", from_micros(F.col("at")))
    )


@backlog_first
def start_rolling_rates(
    job: Job, reach: timedelta = 10 * SECOND, delay: timedelta = WATERMARK_DELAY
) -> RunningJob:
    """Append each view's rolling counts once the watermark passes it. Views stay in state for another ``reach``."""

    def emit_rates(advance: WatermarkAdvance) -> None:
        rates = compute_rolling_rates(advance.rows.where(advance.passed("ts")), reach)
        advance.tables.append(ROLLING_RATES, rates.where(advance.just_passed("ts")))
        advance.hold(advance.rows.where(~advance.passed(F.col("ts") + interval(reach))))

    views = (
        job.source.stream(shop.PAGEVIEWS)
        .where(all_not_null("user_id"))
        .select("user_id", "browser", "ts")
    )
    return process_in_event_order(
        job, [views], EventTime("ts", delay), emit_rates, ROLLING_RATES
    )


def user_rolling_rate(
    spark: SparkSession, data_dir: str, *, reach: timedelta = 10 * SECOND
) -> DataFrame:
    """Count each user's views and browsers in the 10 seconds up to each view, to detect bots and shared accounts."""
    return compute_rolling_rates(read_table(spark, data_dir, shop.PAGEVIEWS), reach)


@backlog_first
def start_user_sketches(job: Job, delay: timedelta = WATERMARK_DELAY) -> RunningJob:
    """Upsert a HyperLogLog sketch of users and an exact view count per minute of event time."""
    views = EventTime("ts", delay).declare(
        job, job.source.stream(shop.PAGEVIEWS).where(all_not_null("user_id"))
    )
    # Hash the user ID because the sketch ignores empty strings.
    user_sketch = F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_BITS).alias("users")
    sketches = tumble(MINUTE).aggregate(
        views, EVENT_TIME, F.count("*").alias("view_count"), user_sketch
    )
    return job.upsert(sketches, USER_SKETCHES)


def estimate_users(
    sketches: DataFrame, window_minutes: Sequence[int] = (1, 10, 60)
) -> DataFrame:
    """Estimate distinct users per window of each size by merging the stored per-minute sketches."""
    expanded = expand_to_coarser_windows(
        sketches, window_minutes, MINUTE, "window_minutes"
    )
    return expanded.groupBy("window_minutes", "window_start").agg(
        F.sum("view_count").alias("view_count"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
    )


def distinct_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per 1-minute, 10-minute and 1-hour window."""
    return estimate_users(start_user_sketches(Job.once(spark, data_dir)).finish())
