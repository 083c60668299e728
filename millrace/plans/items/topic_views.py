"""Decode the raw items topic into typed rows: either every message or the latest per item."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import shop
from millrace.formats.codec import Codec, extract_topic_rows
from millrace.formats.json_codec import JsonCodec
from millrace.plans.messages import registered_avro, stream_topics
from millrace.schemas import Table
from millrace.storage.store import Transaction
from millrace.streaming.deliveries import deduplicate_across_batches
from millrace.streaming.job import Job, RunningJob

DECODED_ITEMS = Table(
    "items", f"partition_no bigint, msg_offset bigint, {shop.ITEM_COLUMNS}"
)
CURRENT_ITEMS = Table(
    "current_items", f"{shop.ITEM_COLUMNS}, msg_time timestamp_ntz", key=("id",)
)


def _start_decoding(
    job: Job, messages: Table, codec_factory: Callable[[], Codec], view: str
) -> RunningJob:
    def decode_batch(tables: Transaction, batch: DataFrame) -> None:
        decoded = codec_factory().decode(
            deduplicate_across_batches(tables, batch), shop.ITEMS_TOPIC
        )
        tables.append(
            DECODED_ITEMS,
            extract_topic_rows(decoded, shop.ITEMS_TOPIC, "partition_no", "msg_offset"),
        )

    return job.each_batch(
        stream_topics(job.source, messages, shop.ITEMS_TOPIC),
        decode_batch,
        DECODED_ITEMS,
        view,
    )


def start_avro_items_view(job: Job, view: str = "all_items_view") -> RunningJob:
    """Expose the Avro items topic as a view with one row per decodable message, across all writer schema versions."""
    return _start_decoding(
        job, shop.AVRO_MESSAGES, partial(registered_avro, job.source), view
    )


def all_items_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every decodable message in the Avro items topic, with key and value flattened into one row."""
    return start_avro_items_view(Job.once(spark, data_dir)).finish()


def start_json_items_view(job: Job, view: str = "json_items_view") -> RunningJob:
    """Expose the JSON items topic as a view with one row per decodable message."""
    return _start_decoding(job, shop.JSON_MESSAGES, JsonCodec, view)


def items_json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every decodable message in the JSON items topic, with key and value flattened into one row."""
    return start_json_items_view(Job.once(spark, data_dir)).finish()


def start_items_table(job: Job, changelog: bool = False) -> RunningJob:
    """Upsert each item's latest JSON message into a table; a tombstone deletes the item.

    Tombstones are retained in the job's state, so an older, out-of-order message cannot restore a deleted item.
    With ``changelog``, each batch's net changes are also written to the ``current_items_changes`` table.
    """
    decoded = JsonCodec().decode(
        stream_topics(job.source, shop.JSON_MESSAGES, shop.ITEMS_TOPIC),
        shop.ITEMS_TOPIC,
    )
    latest = (
        decoded.where("key.id IS NOT NULL AND (value IS NOT NULL OR msg_value IS NULL)")
        .groupBy(F.col("key.id").alias("id"))
        .agg(
            F.max(F.struct("msg_time", "partition_no", "msg_offset", "value")).alias(
                "newest"
            )
        )
        .select(
            "id",
            "newest.value.*",
            "newest.msg_time",
            F.col("newest.value").isNull().alias("is_tombstone"),
        )
    )
    return job.upsert(
        latest, CURRENT_ITEMS, delete_where=F.col("is_tombstone"), changelog=changelog
    )


def items_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current items after consuming the entire JSON items topic."""
    return start_items_table(Job.once(spark, data_dir)).finish()
