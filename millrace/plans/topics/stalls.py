"""Detect stream stalls: idle periods that block every job waiting for the stream's watermark to advance."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import shop
from millrace.functions.columns import union_all
from millrace.functions.times import SECOND, interval, millis_between
from millrace.operators.ordered import OrderedRows, running_max
from millrace.operators.windows import tumble
from millrace.sources.tables import read_table
from millrace.storage.scratch import materialize

STREAMS = (shop.PAGEVIEWS, *shop.TOPIC_OF_TABLE)


def find_stalls(arrivals: DataFrame, longer_than: timedelta) -> DataFrame:
    """Find gaps exceeding ``longer_than`` between consecutive arrivals in each ``stream``.

    Such a gap cannot fit inside a window of that length, so only each window's first and last arrivals are sorted.
    """
    arrival_bounds = (
        F.min("proc_time").alias("first_arrival"),
        F.max("proc_time").alias("last_arrival"),
    )
    windows = materialize(
        tumble(longer_than).aggregate(
            arrivals, "proc_time", *arrival_bounds, by=["stream"]
        )
    )
    series = OrderedRows.time_series(windows, "window_start", by=["stream"])
    gaps = series.scan(silent_from=running_max("last_arrival", inclusive=False)).rows
    return gaps.where(
        F.col("first_arrival") - F.col("silent_from") > interval(longer_than)
    ).select(
        "stream",
        "silent_from",
        F.col("first_arrival").alias("silent_until"),
        millis_between("silent_from", "first_arrival").alias("silent_ms"),
    )


def stream_stalls(
    spark: SparkSession, data_dir: str, *, longer_than: timedelta = 30 * SECOND
) -> DataFrame:
    """Report stalls (over 30 seconds by default) in each input stream, to find outages and tune idle timeouts."""
    arrivals = union_all(
        read_table(spark, data_dir, table).select(
            F.lit(table.name).alias("stream"), "proc_time"
        )
        for table in STREAMS
    )
    return find_stalls(arrivals, longer_than)
