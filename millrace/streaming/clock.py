"""Processing-time windows that close on schedule, even when the input is idle.

Spark advances a watermark only when rows arrive, so the input is unioned with a heartbeat stream.
Heartbeats use the same clock and advance the watermark without affecting the aggregates. The clock
is read once per micro-batch, so the trigger interval should not exceed the window size.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.columns import union_all
from millrace.functions.times import clock_time
from millrace.operators.windows import Windows
from millrace.schemas import Table
from millrace.streaming.job import Job, Mode, RunningJob


def stream_heartbeats(spark: SparkSession) -> DataFrame:
    """Return a stream with one row per micro-batch, which forces a batch to run on every trigger."""
    return (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )


def append_clock_windows(
    job: Job,
    df: DataFrame,
    windows: Windows,
    aggregates: Sequence[Column],
    table: Table,
) -> RunningJob:
    """Append ``aggregates``, ``row_count`` and ``closed_at`` for each non-empty processing-time window of ``df``.

    Heartbeat rows are null in every column of ``df``, so ``aggregates`` must ignore nulls.
    Unless the job is continuous, it ends once the input is exhausted and its last window is written.
    """
    heartbeats = stream_heartbeats(job.spark).select(F.lit(False).alias("_is_input"))
    unioned = union_all([df.withColumn("_is_input", F.lit(True)), heartbeats])
    watermarked = unioned.withColumn("_read_at", F.current_timestamp()).withWatermark(
        "_read_at", "0 seconds"
    )
    aggregated = windows.aggregate(
        watermarked, "_read_at", F.count_if("_is_input").alias("row_count"), *aggregates
    )
    closed_windows = aggregated.where("row_count > 0").withColumn(
        "closed_at", clock_time()
    )
    running_job = job.append(closed_windows, table, closes_windows=True)

    def wait_and_flush() -> None:
        running_job.wait()
        seconds_left = (
            windows.size.total_seconds() - time.time() % windows.slide.total_seconds()
        )
        if not running_job.stopped.wait(seconds_left):
            job.append(closed_windows, table, closes_windows=True).wait()

    return (
        running_job
        if job.mode is Mode.CONTINUOUS
        else replace(running_job, wait=wait_and_flush)
    )
