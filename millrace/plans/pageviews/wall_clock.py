"""Count live pageviews in wall-clock windows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import shop
from millrace.functions.times import SECOND
from millrace.operators.windows import tumble
from millrace.schemas import Table
from millrace.sources.tables import ParquetTables
from millrace.streaming.clock import append_clock_windows
from millrace.streaming.job import Job, RunningJob

CLOCK_COUNTS = Table(
    "clock_counts",
    "window_start timestamp_ntz, window_end timestamp_ntz, row_count bigint, cnt bigint, closed_at timestamp_ntz",
)


def start_wall_clock_counts(job: Job, size: timedelta = SECOND) -> RunningJob:
    """Count pageviews by ingestion time, and append each window once the wall clock passes its end.

    ``row_count`` counts all views, ``cnt`` those with a non-null URL, and ``closed_at`` is the window's write time.
    """
    views = job.source.stream(shop.PAGEVIEWS).select("url")
    return append_clock_windows(
        job, views, tumble(size), [F.count("url").alias("cnt")], CLOCK_COUNTS
    )


def pageviews_wall_clock_windows(
    spark: SparkSession, data_dir: str, *, batches: int = 6
) -> DataFrame:
    """Replay all pageviews in batches and count them in one-second wall-clock windows.

    The windows depend on when rows are read, so the output is nondeterministic.
    """
    replay_source = ParquetTables(spark, data_dir).replayed(shop.PAGEVIEWS, batches)
    return start_wall_clock_counts(
        Job.once(spark, data_dir).reading(replay_source)
    ).finish()
