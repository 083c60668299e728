"""Offset management for stored topics: resume consumer groups, measure lag and audit offsets after failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import shop
from millrace.functions.times import MICROSECOND, clock_time, interval, millis_between
from millrace.operators.keyed import latest_per_group
from millrace.operators.ordered import OrderedRows, previous_row, running_max
from millrace.schemas import Table
from millrace.sources.tables import ParquetTables, read_table
from millrace.storage.scratch import materialize
from millrace.streaming.job import Job

DELIVERIES = Table(
    "deliveries", f"group_name string, {shop.MESSAGE_COLUMNS}, start_mode string"
)
START_MODES = ("group-offsets", "earliest", "latest")

_PARTITION_KEY = ["topic", "partition_no"]


def resolve_start_offsets(
    messages: DataFrame,
    commits: DataFrame,
    start: str,
    subscriptions: DataFrame | None = None,
) -> DataFrame:
    """Resolve each group's start offset per partition. ``subscriptions`` defaults to the topics it has committed to.

    ``group-offsets`` uses the group's latest commit, even if that commit is a rewind. If there is no commit,
    or it is beyond the partition's end offset, the group falls back to the earliest offset.
    """
    if start not in START_MODES:
        raise ValueError(f"start must be one of {', '.join(START_MODES)}")
    offset_ranges = messages.groupBy(*_PARTITION_KEY).agg(
        F.min("msg_offset").alias("first_offset"),
        (F.max("msg_offset") + 1).alias("end_offset"),
    )
    latest_commits = latest_per_group(
        commits, ["group_name", *_PARTITION_KEY], ["commit_time", "next_offset"]
    )
    group_topics = commits if subscriptions is None else subscriptions
    assignments = (
        group_topics.select("group_name", "topic")
        .distinct()
        .join(offset_ranges, "topic")
    )
    mode_from_commit = F.expr("IF(next_offset <= end_offset, 'committed', 'earliest')")
    offset_sql = "CASE start_mode WHEN 'committed' THEN next_offset WHEN 'latest' THEN end_offset ELSE first_offset END"
    return (
        assignments.join(latest_commits, ["group_name", *_PARTITION_KEY], "left")
        .withColumn(
            "start_mode", mode_from_commit if start == "group-offsets" else F.lit(start)
        )
        .withColumn("start_offset", F.expr(offset_sql))
    )


def get_unread_messages(messages: DataFrame, group_offsets: DataFrame) -> DataFrame:
    """Return each message once per consumer group that starts at or before it, joined with that group's offsets.

    Messages consumed by every group are filtered out first, so only the unread part of a topic is deduplicated.
    """
    start_offsets = group_offsets.selectExpr(
        "topic AS start_topic", "partition_no AS start_partition", "start_offset"
    )
    is_unread = F.expr(
        "topic = start_topic AND partition_no = start_partition AND msg_offset >= start_offset"
    )
    unread = messages.join(start_offsets, is_unread, "left_semi")
    return (
        unread.distinct()
        .join(group_offsets, _PARTITION_KEY)
        .where("msg_offset >= start_offset")
    )


def resume_groups(job: Job, start: str = "group-offsets") -> DataFrame:
    """Deliver each consumer group's unread messages, and return all deliveries so far.

    The new offsets are committed in the same transaction as the deliveries, and the next run resumes from them.
    """
    messages = job.source.read(shop.JSON_MESSAGES)
    with job.store.transaction() as txn:
        commits = job.source.read(shop.OFFSET_COMMITS).unionByName(
            txn.read(shop.OFFSET_COMMITS)
        )
        group_offsets = materialize(resolve_start_offsets(messages, commits, start))
        txn.append(DELIVERIES, get_unread_messages(messages, group_offsets))
        commit_time = F.greatest(
            clock_time(), F.col("commit_time") + interval(MICROSECOND)
        )
        new_commits = group_offsets.withColumns(
            {"next_offset": F.col("end_offset"), "commit_time": commit_time}
        )
        txn.append(shop.OFFSET_COMMITS, new_commits)
    return job.store.read(DELIVERIES)


def topic_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages each consumer group receives when it resumes from its committed offsets."""
    return resume_groups(Job.once(spark, data_dir)).drop("msg_key", "msg_value")


def compute_consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the resume offset, unread message count and time lag per consumer group and partition.

    Offsets can have gaps, so messages are counted instead of subtracting offsets. ``lag_ms`` is the time
    between the oldest and newest unread messages.
    """
    envelopes = messages.select(*shop.MESSAGE_ID, "msg_time")
    group_offsets = materialize(
        resolve_start_offsets(envelopes, commits, "group-offsets")
    )
    lag_metrics = (
        get_unread_messages(envelopes, group_offsets)
        .groupBy("group_name", *_PARTITION_KEY)
        .agg(
            F.count("*").alias("unread"),
            millis_between(F.min("msg_time"), F.max("msg_time")).alias("lag_ms"),
        )
    )
    return group_offsets.join(
        lag_metrics, ["group_name", *_PARTITION_KEY], "left"
    ).selectExpr(
        "group_name",
        *_PARTITION_KEY,
        "start_offset",
        "end_offset",
        "coalesce(unread, 0) AS unread_messages",
        "lag_ms",
    )


def reader_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer group lag, in messages and in time, for each partition of the JSON topics."""
    source = ParquetTables(spark, data_dir)
    return compute_consumer_lag(
        source.read(shop.JSON_MESSAGES), source.read(shop.OFFSET_COMMITS)
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report each partition's offset range, duplicate deliveries, offset gaps and out-of-order timestamps."""
    scanned = OrderedRows.of(
        messages.select(*shop.MESSAGE_ID, "msg_time"), _PARTITION_KEY, ["msg_offset"]
    ).scan(before=previous_row("msg_offset"), newest_time=running_max("msg_time"))
    gap_size = F.coalesce(
        F.col("msg_offset") - F.col("before.msg_offset") - 1, F.lit(0)
    )
    is_duplicate = gap_size < 0
    return scanned.rows.groupBy(*_PARTITION_KEY).agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count_if(~is_duplicate).alias("message_count"),
        F.count_if(is_duplicate).alias("redelivered_rows"),
        F.count_if(gap_size > 0).alias("gap_count"),
        F.sum(F.greatest(gap_size, F.lit(0))).alias("missing_offsets"),
        F.max(gap_size).alias("longest_gap"),
        F.count_if(~is_duplicate & (F.col("msg_time") < F.col("newest_time"))).alias(
            "out_of_order"
        ),
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, redelivered and out-of-order messages for each partition of the Avro topics."""
    return audit_offsets(read_table(spark, data_dir, shop.AVRO_MESSAGES))
