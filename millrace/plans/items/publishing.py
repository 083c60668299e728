"""Write items from a populated source table to the items topic or table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import shop
from millrace.formats.codec import Codec
from millrace.formats.json_codec import JsonCodec
from millrace.plans.messages import DECLARED_AVRO, in_hex, publish_tables
from millrace.schemas import Table
from millrace.streaming.job import Job, RunningJob

_NUMBERED_ITEMS = Table("items", f"msg_id bigint, {shop.ITEM_COLUMNS}")


def publish_items(job: Job, codec: Codec = DECLARED_AVRO) -> DataFrame:
    """Publish every ``all_items`` row to the items topic, keyed by id."""
    return publish_tables(job, [shop.ALL_ITEMS], codec)


def items_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all items as framed Avro messages and return the written frames as hex."""
    return in_hex(publish_items(Job.once(spark, data_dir)))


def publish_items_as_json(job: Job, partition: int | None = None) -> DataFrame:
    """Publish every ``all_items`` row to the items topic as JSON, with its ``msg_id`` as a header.

    Messages are partitioned by key, unless ``partition`` specifies a single target partition.
    """
    raw_items = job.source.read_as_stored(shop.ALL_ITEMS)
    items = _NUMBERED_ITEMS.conform(raw_items).withColumnRenamed("msg_id", "origin_id")
    job.topics.publish(
        shop.ITEMS_TOPIC, JsonCodec().encode(items, shop.ITEMS_TOPIC), partition
    )
    return job.topics.read(shop.ITEMS_TOPIC)


def items_json_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all items as JSON messages and return them with their partition number."""
    return publish_items_as_json(Job.once(spark, data_dir)).select(
        F.col("origin_id").alias("msg_id"),
        F.col("partition_no").cast("int"),
        F.col("msg_key").cast("string").alias("key_json"),
        F.col("msg_value").cast("string").alias("value_json"),
    )


def start_filtered_copy(job: Job, condition: str = "id = 1") -> RunningJob:
    """Append the ``all_items`` rows that match a SQL ``condition`` to the items table.

    Unlike a one-off insert, the copy is checkpointed, so a retry neither loses nor duplicates rows.
    """
    return job.append(
        job.source.stream(shop.ALL_ITEMS).where(condition), shop.ITEMS_TOPIC
    )


def items_filtered_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy every version of item 1 into the items table and return the table."""
    return start_filtered_copy(Job.once(spark, data_dir)).finish()
