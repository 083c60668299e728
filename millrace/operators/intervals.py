"""Interval joins between tables or streams: match rows that have equal keys and are close in time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import all_not_null
from millrace.functions.times import (
    SECOND,
    floor_div,
    interval,
    micros,
    column_to_micros,
)
from millrace.operators.salting import SALT, Salting

# Spark ignores salt replication when deciding whether to broadcast a table, so keep the salt count low.
# Adaptive execution splits any partitions that are still too large.
_MAX_TABLE_SALTS = 8


def interval_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_time: str,
    right_time: str,
    before: timedelta,
    after: timedelta,
    how: str = "inner",
    salting: Salting | None = None,
) -> DataFrame:
    """Join rows with equal ``on`` columns and ``right_time`` in ``[left_time - before, left_time + after]``.

    Both bounds are inclusive and null keys never match. Apart from ``on``, the two sides must have different
    column names. For streams with watermarks on both time columns, Spark keeps rows in state only while they can match.

    A time bucket is added to the join key, so a row is compared only with rows close in time rather than
    with the key's entire history. ``salting`` also distributes a hot key's bucket across several tasks.
    This matters most for streams, because adaptive execution does not split stateful joins.
    """
    if how not in ("inner", "left"):
        raise ValueError("an interval join is 'inner' or 'left'")
    if before + after < timedelta(0):
        raise ValueError("the interval must not be empty")
    width = micros(max(2 * (before + after), SECOND))
    time_us = column_to_micros(right, right_time)
    buckets = F.sequence(
        floor_div(time_us - micros(after), width),
        floor_div(time_us + micros(before), width),
    )
    left_df = left.withColumn(
        "_bucket", floor_div(column_to_micros(left, left_time), width)
    )
    right_df = right.where(all_not_null(*on)).withColumn("_bucket", F.explode(buckets))
    key = [*on, "_bucket"]
    if salting:
        if not (left.isStreaming and right.isStreaming):
            salting = salting.at_most(_MAX_TABLE_SALTS)
        bucket_start = F.col("_bucket") * width
        left_df, right_df, key = (
            salting.spread(left_df, bucket_start),
            salting.copy(right_df, bucket_start),
            [*key, SALT],
        )
    right_aliases = {column: f"_right_{column}" for column in key}
    in_range = F.col(right_time).between(
        F.col(left_time) - interval(before), F.col(left_time) + interval(after)
    )
    condition = [
        *(F.col(column) == F.col(alias) for column, alias in right_aliases.items()),
        in_range,
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), condition, how
    ).drop("_bucket", SALT, *right_aliases.values())
