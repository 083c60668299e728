"""Page popularity metrics: top-N rankings, spike detection and heavy hitters."""

from __future__ import annotations

import math
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace import shop
from millrace.functions.columns import all_not_null, union_all
from millrace.functions.times import HOUR, MINUTE, SECOND, period_index
from millrace.operators.keyed import top_per_group, semi_join
from millrace.operators.windows import tumble
from millrace.plans.pageviews import ARRIVAL_DELAY, WATERMARK_DELAY
from millrace.schemas import Table
from millrace.storage.store import Transaction
from millrace.streaming.job import Job, RunningJob
from millrace.streaming.watermarks import EVENT_TIME, EventTime, backlog_first

TOP_PAGES = Table(
    "top_pages",
    "window_start timestamp_ntz, rank_no int, url string, cnt bigint",
    key=("window_start", "rank_no"),
)
SPIKES = Table(
    "spikes", "url string, window_start timestamp_ntz, cnt bigint, prior_cnt bigint"
)
RECENT_COUNTS = Table(
    "recent_counts", "url string, window_start timestamp_ntz, cnt bigint"
)
HEAVY_HITTER_PAGES = Table(
    "heavy_pages",
    "window_start timestamp_ntz, rank_no int, url string, approx_views bigint, total_views bigint",
    key=("window_start", "rank_no"),
)


@backlog_first
def start_top_pages(
    job: Job,
    size: timedelta = MINUTE,
    places: int = 5,
    delay: timedelta = WATERMARK_DELAY,
) -> RunningJob:
    """Maintain the most viewed pages per event-time window, breaking ties by ascending URL.

    Counts never decrease, so the new top N is always a subset of the stored top N and the top N updated counts.
    """

    def rank_pages(counts: DataFrame) -> DataFrame:
        return TOP_PAGES.conform(
            top_per_group(
                counts, ["window_start"], [F.desc("cnt"), F.asc("url")], places
            )
        )

    def upsert_rankings(txn: Transaction, updated_counts: DataFrame) -> None:
        top_pages = rank_pages(updated_counts)
        if txn.holds(TOP_PAGES):
            top_pages = txn.cache(top_pages)
            candidates = top_pages.unionByName(
                semi_join(txn.read(TOP_PAGES), top_pages, ["window_start"])
            )
            top_pages = rank_pages(
                candidates.groupBy("window_start", "url").agg(F.max("cnt").alias("cnt"))
            )
        txn.upsert(TOP_PAGES, top_pages)

    views = EventTime("ts", delay).declare(
        job, job.source.stream(shop.PAGEVIEWS).where(all_not_null("url"))
    )
    counts = tumble(size).aggregate(
        views, EVENT_TIME, F.count("*").alias("cnt"), by=["url"]
    )
    return job.each_batch(counts, upsert_rankings, TOP_PAGES, output_mode="update")


def top_urls_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed pages in each one-minute event-time window."""
    return start_top_pages(Job.once(spark, data_dir)).finish()


@backlog_first
def start_spike_alerts(
    job: Job,
    size: timedelta = 5 * SECOND,
    prior_windows: int = 12,
    factor: int = 3,
    min_views: int = 3,
    delay: timedelta = WATERMARK_DELAY,
) -> RunningJob:
    """Append an alert when a page's views in a closed window exceed ``factor`` times its trailing average.

    Spark aggregates and finalizes the windows. Counts are retained only while in a later window's lookback range.
    """
    window_index = period_index("window_start", size)

    def detect_spikes(txn: Transaction, closed_windows: DataFrame) -> None:
        closed_windows = txn.cache(closed_windows)
        [(latest_index,)] = closed_windows.agg(F.max(window_index)).collect()
        if latest_index is None:
            return
        counts = union_all(
            [closed_windows.withColumn("is_new", F.lit(True)), txn.read(RECENT_COUNTS)]
        )
        lookback_window = (
            Window.partitionBy("url")
            .orderBy(window_index)
            .rangeBetween(-prior_windows, -1)
        )
        with_baseline = counts.withColumn(
            "prior_cnt", F.coalesce(F.sum("cnt").over(lookback_window), F.lit(0))
        )
        is_spike = (F.col("cnt") >= min_views) & (
            F.col("cnt") * prior_windows > F.col("prior_cnt") * factor
        )
        txn.append(SPIKES, with_baseline.where(is_spike & F.col("is_new")))
        txn.replace(
            RECENT_COUNTS, counts.where(window_index > latest_index - prior_windows)
        )

    views = (
        job.source.stream(shop.PAGEVIEWS).where(all_not_null("url")).select("url", "ts")
    )
    watermarked = EventTime("ts", delay).declare_with_end(job, views)
    window_counts = tumble(size).aggregate(
        watermarked, EVENT_TIME, F.count("*").alias("cnt"), by=["url"]
    )
    return job.each_batch(
        RECENT_COUNTS.conform(window_counts), detect_spikes, SPIKES, closes_windows=True
    )


def pageview_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-second windows in which a page's views exceeded three times its trailing one-minute average."""
    return start_spike_alerts(Job.once(spark, data_dir)).finish()


@backlog_first
def start_heavy_pages(
    job: Job,
    size: timedelta = HOUR,
    share: float = 0.01,
    delay: timedelta = ARRIVAL_DELAY,
) -> RunningJob:
    """Track heavy hitters: pages with at least ``share`` of the views in each processing-time window.

    The state per window is one frequent-items sketch, whose size depends only on ``share``. Its error is
    less than 10% of that share, so the threshold is lowered to 90% of ``share`` to avoid false negatives.
    """
    max_tracked = math.ceil(30 / share)
    top_k = math.ceil(1.25 / share)
    views = EventTime("proc_time", delay).declare(
        job, job.source.stream(shop.PAGEVIEWS).where(all_not_null("url"))
    )
    summaries = tumble(size).aggregate(
        views,
        EVENT_TIME,
        F.count("*").alias("total_views"),
        F.expr(f"approx_top_k(url, {top_k}, {max_tracked}) AS top"),
    )
    # Emit every rank on each update so that pages that fall below the threshold are deleted from the table.
    ranked = summaries.withColumn(
        "rank_no", F.expr(f"explode(sequence(1, {top_k}))")
    ).selectExpr(
        "*",
        "get(top, rank_no - 1).item AS url",
        "coalesce(get(top, rank_no - 1).count, 0) AS approx_views",
    )
    running_job = job.upsert(
        ranked,
        HEAVY_HITTER_PAGES,
        delete_where=F.col("approx_views") < 0.9 * share * F.col("total_views"),
    )
    return replace(running_job, result=lambda: running_job.result().drop("rank_no"))


def heavy_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages with at least 1% of each hour's views, estimated without keeping a count for every page."""
    return start_heavy_pages(Job.once(spark, data_dir)).finish()
