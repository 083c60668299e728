"""Repartition stored topics by copying them to topics with a different partition count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import shop
from millrace.operators.ordered import OrderedRows, row_position, running_max
from millrace.schemas import Table
from millrace.storage.scratch import materialize
from millrace.streaming.deliveries import deduplicate_messages
from millrace.streaming.job import Job

REPARTITIONED_MESSAGES = Table(
    "messages", f"{shop.MESSAGE_COLUMNS}, old_partition bigint, old_offset bigint"
)

_NEW_PARTITION_KEY = ["topic", "new_partition"]


def assign_partitions_and_offsets(
    messages: DataFrame, migrated: DataFrame, partitions: int
) -> DataFrame:
    """Assign ``new_partition`` and ``new_offset`` to each message not yet in ``migrated``. Payloads are not returned.

    Messages are hash-partitioned by key, and null keys are spread evenly. Offsets continue from the existing ones,
    ordered by *log time*: the running maximum timestamp within the source partition. This interleaves the source
    partitions by time while preserving message order within each of them.
    """
    partition_hash = F.when(
        F.col("msg_key").isNull(), F.hash(*shop.MESSAGE_ID)
    ).otherwise(F.hash("msg_key"))
    envelopes = messages.select(
        *shop.MESSAGE_ID,
        "msg_time",
        F.pmod(partition_hash, F.lit(partitions)).alias("new_partition"),
    )
    source_order = OrderedRows.of(
        materialize(envelopes.distinct()), ["topic", "partition_no"], ["msg_offset"]
    )
    migrated_ids = migrated.selectExpr(
        "topic", "old_partition AS partition_no", "old_offset AS msg_offset"
    )
    pending = source_order.scan(log_time=running_max("msg_time")).rows.join(
        migrated_ids, list(shop.MESSAGE_ID), "left_anti"
    )

    target_order = OrderedRows.of(
        materialize(pending),
        _NEW_PARTITION_KEY,
        ["log_time", "partition_no", "msg_offset"],
    )
    existing_counts = migrated.groupBy(
        "topic", F.col("partition_no").alias("new_partition")
    ).count()
    numbered = target_order.scan(place=row_position()).rows.join(
        existing_counts, _NEW_PARTITION_KEY, "left"
    )
    return numbered.selectExpr(
        *shop.MESSAGE_ID,
        "new_partition",
        "coalesce(count, 0) + place - 1 AS new_offset",
    )


def repartition_topics(
    job: Job, source: str = shop.AVRO_MESSAGES.name, partitions: int = 12
) -> DataFrame:
    """Copy each topic in the ``source`` table to its own target directory, with ``partitions`` partitions.

    Payloads are not decoded. Each run commits atomically, and later runs copy only new messages.
    """
    if partitions < 1:
        raise ValueError("a topic needs at least one partition")
    messages = job.source.read(Table(source, shop.MESSAGE_COLUMNS))
    with job.store.transaction() as txn:
        assignments = assign_partitions_and_offsets(
            messages, txn.read(REPARTITIONED_MESSAGES), partitions
        )
        assigned_messages = deduplicate_messages(messages).join(
            assignments, list(shop.MESSAGE_ID)
        )
        renamed = assigned_messages.withColumnsRenamed(
            {"partition_no": "old_partition", "msg_offset": "old_offset"}
        )
        repartitioned = renamed.withColumnsRenamed(
            {"new_partition": "partition_no", "new_offset": "msg_offset"}
        )
        txn.append(REPARTITIONED_MESSAGES, repartitioned, files_by="topic")
    return job.store.read(REPARTITIONED_MESSAGES)


def topic_repartition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition each Avro topic into 12 partitions, and return each message's old and new partition and offset."""
    return repartition_topics(Job.once(spark, data_dir)).selectExpr(
        "topic",
        "old_partition AS partition_no",
        "old_offset AS msg_offset",
        "msg_time",
        "hex(msg_key) AS key_hex",
        "hex(msg_value) AS value_hex",
        "int(partition_no) AS new_partition",
        "msg_offset AS new_offset",
    )
