"""Late-arriving pageviews: arrival lag, the effect of watermarks, and backfilling counts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import shop
from millrace.functions.columns import all_not_null
from millrace.functions.times import (
    MINUTE,
    SECOND,
    floor_time,
    interval,
    micros,
    millis_between,
    to_micros,
)
from millrace.operators.keyed import null_safe_join
from millrace.operators.lateness import mark_late_rows
from millrace.operators.ordered import OrderedRows, running_sum
from millrace.operators.windows import tumble
from millrace.plans.pageviews import ARRIVAL_DELAY, WATERMARK_DELAY
from millrace.schemas import Table
from millrace.sources.tables import read_table
from millrace.streaming.job import Job, Mode, RunningJob
from millrace.streaming.watermarks import EVENT_TIME, EventTime, backlog_first

LATE_VIEWS = Table(
    "late_pageviews",
    f"{shop.PAGEVIEWS.ddl}, watermark_ts timestamp_ntz, behind_ms bigint",
)
CLOSED_WINDOWS = Table(
    "closed_windows",
    "window_start timestamp_ntz, window_end timestamp_ntz, cnt bigint, dropped_rows bigint",
    key=("window_start",),
)
PAGE_COUNTS = Table(
    "page_counts",
    "window_start timestamp_ntz, url string, published_cnt bigint, cnt bigint, change_kind string",
    key=("window_start", "url"),
)
LAG_QUANTILES = Table(
    "lag_quantiles",
    "window_start timestamp_ntz, row_count bigint, p50_ms bigint, p95_ms bigint, p99_ms bigint, max_ms bigint",
    key=("window_start",),
)


def find_late_views(views: DataFrame, delay: timedelta) -> DataFrame:
    """Return views that arrived behind the watermark, with the watermark at arrival in ``watermark_ts``."""
    return mark_late_rows(views, "ts", "proc_time", delay).where(
        all_not_null("watermark_ts")
    )


def store_late_views(job: Job, delay: timedelta = WATERMARK_DELAY) -> DataFrame:
    """Write late views to a side table, with their lag behind the watermark in milliseconds."""
    late_views = find_late_views(job.source.read(shop.PAGEVIEWS), delay)
    return job.save(
        LATE_VIEWS,
        late_views.withColumn("behind_ms", millis_between("ts", "watermark_ts")),
    )


def late_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pageviews that arrived behind the 5-second watermark, with their lateness."""
    return store_late_views(Job.once(spark, data_dir))


def count_at_window_close(
    views: DataFrame, size: timedelta, delay: timedelta
) -> DataFrame:
    """Return each event-time window's count when the watermark closed it, with later arrivals as ``dropped_rows``."""
    windowed = tumble(size).attach(
        mark_late_rows(views, "ts", "proc_time", delay), "ts"
    )
    is_dropped = F.coalesce(F.col("window_end") <= F.col("watermark_ts"), F.lit(False))
    return windowed.groupBy("window_start", "window_end").agg(
        F.count_if(~is_dropped & all_not_null("url")).alias("cnt"),
        F.count_if(is_dropped).alias("dropped_rows"),
    )


def append_closed_windows(
    job: Job, size: timedelta = SECOND, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Append each window that has closed since the last run exactly once. A final run closes all windows."""
    views = job.source.read(shop.PAGEVIEWS)
    closed_windows = count_at_window_close(views, size, delay)
    if job.mode is not Mode.FINAL:
        [(watermark,)] = views.agg(to_micros(F.max("ts")) - micros(delay)).collect()
        closed_windows = closed_windows.where(
            to_micros("window_end") <= F.lit(watermark)
        )
    with job.store.transaction() as tables:
        tables.append_missing(CLOSED_WINDOWS, closed_windows)
    return job.store.read(CLOSED_WINDOWS)


def pageviews_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-second counts as finalized by the 5-second watermark, with the number of late rows dropped."""
    return append_closed_windows(Job.once(spark, data_dir))


def sweep_watermark_delays(views: DataFrame, delay_seconds: Sequence[int]) -> DataFrame:
    """Compute the count and fraction of views that would be late under each watermark delay, in a single replay."""
    min_delay = min(delay_seconds)
    flagged = mark_late_rows(
        views.select("ts", "proc_time"), "ts", "proc_time", min_delay * SECOND
    )

    def build_metrics(seconds: int) -> Column:
        late_rows = F.count_if(
            F.col("behind") > interval((seconds - min_delay) * SECOND)
        )
        return F.struct(
            F.lit(seconds).alias("delay_seconds"),
            F.count("*").alias("total_rows"),
            late_rows.alias("late_rows"),
            F.try_divide(late_rows, F.count("*")).alias("late_share"),
        )

    lateness = flagged.selectExpr("watermark_ts - ts AS behind")
    return lateness.agg(
        F.array(*map(build_metrics, delay_seconds)).alias("sweep")
    ).select(F.inline("sweep"))


def watermark_delay_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    delay_seconds: Sequence[int] = (0, 1, 2, 5, 10, 30, 60, 300),
) -> DataFrame:
    """Count the pageviews that would be late under watermark delays from 0 seconds to 5 minutes."""
    return sweep_watermark_delays(
        read_table(spark, data_dir, shop.PAGEVIEWS), delay_seconds
    )


def _count_views_by_lateness(
    job: Job, size: timedelta, grace: timedelta, on_time: bool
) -> DataFrame:
    views = tumble(size).attach(
        job.source.read(shop.PAGEVIEWS).where(all_not_null("url")), "ts"
    )
    is_within_grace = F.col("proc_time") <= F.col("window_end") + interval(grace)
    return (
        views.where(is_within_grace == on_time)
        .groupBy(*PAGE_COUNTS.key)
        .agg(F.count("*").alias("views"))
    )


def publish_page_counts(
    job: Job, size: timedelta = MINUTE, grace: timedelta = WATERMARK_DELAY
) -> None:
    """Write counts per window and page for views that arrived no later than ``grace`` after the window end."""
    counts = _count_views_by_lateness(job, size, grace, on_time=True)
    job.save(
        PAGE_COUNTS,
        counts.selectExpr(
            "*", "views AS published_cnt", "views AS cnt", "'kept' AS change_kind"
        ),
    )


def merge_late_page_counts(
    job: Job, size: timedelta = MINUTE, grace: timedelta = WATERMARK_DELAY
) -> None:
    """Upsert late views into the stored counts. Adding them to the published count makes this idempotent."""
    with job.store.transaction() as tables:
        late = tables.cache(_count_views_by_lateness(job, size, grace, on_time=False))
        corrections = null_safe_join(
            late, tables.lookup(PAGE_COUNTS, late), PAGE_COUNTS.key, "left"
        ).selectExpr(
            *PAGE_COUNTS.key,
            "coalesce(published_cnt, 0) AS published_cnt",
            "coalesce(published_cnt, 0) + views AS cnt",
            "IF(published_cnt > 0, 'updated', 'inserted') AS change_kind",
        )
        tables.upsert(PAGE_COUNTS, corrections)


def backfill_page_counts(
    job: Job, size: timedelta = MINUTE, grace: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Publish the on-time page counts, merge in the late views, and return the table."""
    publish_page_counts(job, size, grace)
    merge_late_page_counts(job, size, grace)
    return job.store.read(PAGE_COUNTS)


def window_counts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view counts per minute and page, both as first published and after backfilling late arrivals."""
    return backfill_page_counts(Job.once(spark, data_dir))


def compare_time_domains(views: DataFrame, size: timedelta) -> DataFrame:
    """Count views in each window by event time, by processing time and by both, plus the backlog at window end."""
    window_pairs = (
        views.where(all_not_null("url"))
        .groupBy(
            floor_time("ts", size).alias("happened"),
            floor_time("proc_time", size).alias("arrived"),
        )
        .agg(F.count("*").alias("views"))
    )
    unpivoted = window_pairs.selectExpr(
        "*", "stack(2, happened, true, arrived, false) AS (window_start, is_origin)"
    )
    windows = (
        unpivoted.where(all_not_null("window_start"))
        .groupBy("window_start")
        .agg(
            F.expr("sum(IF(is_origin, views, 0)) AS event_cnt"),
            F.expr("sum(IF(is_origin, 0, views)) AS proc_cnt"),
            F.expr("sum(IF(is_origin AND happened = arrived, views, 0)) AS both_cnt"),
            F.expr(
                "sum(CASE WHEN is_origin THEN views WHEN happened IS NULL THEN 0 ELSE -views END) AS growth"
            ),
        )
    )
    return (
        OrderedRows.time_series(windows, "window_start")
        .scan(backlog=running_sum("growth"))
        .rows.drop("growth")
    )


def pageviews_time_domains(
    spark: SparkSession, data_dir: str, *, size: timedelta = 5 * SECOND
) -> DataFrame:
    """Compare 5-second counts by event time and by processing time to reveal stalls and backlogs."""
    return compare_time_domains(read_table(spark, data_dir, shop.PAGEVIEWS), size)


def lag_quantiles(
    views: DataFrame, size: timedelta, accuracy: int = 10_000, time: str = "proc_time"
) -> DataFrame:
    """Compute the p50, p95, p99 and maximum lag from event to arrival, per window of ``time``.

    The quantiles come from mergeable summaries and have a relative rank error of at most ``1 / accuracy``.
    """
    lags = views.where(all_not_null("ts")).withColumn(
        "lag_ms", millis_between("ts", "proc_time")
    )
    lag_stats = tumble(size).aggregate(
        lags,
        time,
        F.count("*").alias("row_count"),
        F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], accuracy).alias("quantiles"),
        F.max("lag_ms").alias("max_ms"),
    )
    quantiles = (
        "quantiles[0] AS p50_ms",
        "quantiles[1] AS p95_ms",
        "quantiles[2] AS p99_ms",
    )
    return lag_stats.selectExpr("window_start", "row_count", *quantiles, "max_ms")


@backlog_first
def start_lag_quantiles(
    job: Job, size: timedelta = 10 * MINUTE, delay: timedelta = ARRIVAL_DELAY
) -> RunningJob:
    """Upsert arrival lag statistics per processing-time window. State is one quantile summary per window."""
    views = EventTime("proc_time", delay).declare(
        job, job.source.stream(shop.PAGEVIEWS)
    )
    return job.upsert(lag_quantiles(views, size, time=EVENT_TIME), LAG_QUANTILES)


def arrival_lag_quantiles(
    spark: SparkSession, data_dir: str, *, size: timedelta = 10 * MINUTE
) -> DataFrame:
    """Return the median and tail quantiles of arrival lag per 10-minute window."""
    return lag_quantiles(read_table(spark, data_dir, shop.PAGEVIEWS), size)
