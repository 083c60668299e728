"""Audit the key distribution that consumers rely on: no partition skew, and a single partition per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace import shop
from millrace.sources.tables import read_table


def audit_key_distribution(messages: DataFrame) -> DataFrame:
    """Count each partition's messages, distinct keys, messages for its hottest key, and ``split_keys``.

    A split key also occurs in another partition of the topic, so offsets no longer order its messages.
    Keys are compared as raw bytes, as in a partitioner. Messages with a null key are counted separately.
    """
    key_counts = (
        messages.select(*shop.MESSAGE_ID, "msg_key")
        .distinct()
        .groupBy("topic", "partition_no", "msg_key")
        .agg(F.count("*").alias("messages"))
    )
    # After aggregation each key has one row per partition, so hot keys cannot skew this window.
    key_stats = key_counts.withColumn(
        "partitions", F.count("*").over(Window.partitionBy("topic", "msg_key"))
    )
    return key_stats.groupBy("topic", "partition_no").agg(
        F.sum("messages").alias("message_count"),
        F.expr("sum(IF(msg_key IS NULL, messages, 0)) AS keyless_messages"),
        F.count("msg_key").alias("key_count"),
        F.expr("max(IF(msg_key IS NULL, 0, messages)) AS busiest_key_messages"),
        F.expr("count(msg_key) FILTER (WHERE partitions > 1) AS split_keys"),
    )


def key_placement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hot keys and keys that span multiple partitions, for each partition of the Avro topics."""
    return audit_key_distribution(read_table(spark, data_dir, shop.AVRO_MESSAGES))
