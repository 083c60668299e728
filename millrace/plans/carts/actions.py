"""Jobs that publish, merge and count cart add and remove events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import shop
from millrace.formats.codec import Codec, extract_topic_rows
from millrace.functions.columns import union_all
from millrace.functions.times import SECOND, period_end
from millrace.operators.windows import tumble
from millrace.plans.carts.deltas import LINE, read_cart_deltas, read_delta_streams
from millrace.plans.messages import (
    DECLARED_AVRO,
    in_hex,
    publish_tables,
    registered_avro,
    stream_topics,
)
from millrace.schemas import Table
from millrace.storage.store import Transaction
from millrace.streaming.deliveries import deduplicate_across_batches
from millrace.streaming.job import Job, RunningJob, make_append_handler
from millrace.streaming.watermarks import (
    EVENT_TIME,
    NO_DELAY,
    EventTime,
    backlog_first,
    capture_late_rows,
)

DELTA_TOPICS = (shop.ITEM_ADDED_TOPIC, shop.ITEM_REMOVED_TOPIC)

ITEMS_PER_CART = Table(
    "items_per_cart", "cart_id bigint, items_in_cart bigint", key=("cart_id",)
)
CART_ACTIVITY = Table(
    "cart_activity",
    "cart_id bigint, window_start timestamp_ntz, added_count bigint, removed_count bigint, net_change bigint",
)


def to_cart_actions(deltas: DataFrame) -> DataFrame:
    """Map each delta to an ``action`` of ``'ADD'`` or ``'REMOVE'``."""
    return deltas.selectExpr(*LINE, "IF(delta > 0, 'ADD', 'REMOVE') AS action")


def decode_deltas(txn: Transaction, messages: DataFrame, codec: Codec) -> DataFrame:
    """Decode a batch of raw add and remove messages into deltas, dropping redelivered and malformed messages."""
    decoded = codec.decode(deduplicate_across_batches(txn, messages), *DELTA_TOPICS)
    delta = F.when(F.col("topic") == shop.ITEM_ADDED_TOPIC.name, 1).otherwise(-1)
    return extract_topic_rows(decoded, shop.ITEM_ADDED_TOPIC, "topic").select(
        *LINE, delta.alias("delta")
    )


def publish_cart_deltas(job: Job, codec: Codec = DECLARED_AVRO) -> DataFrame:
    """Publish all add and remove events to their respective topics, keyed by cart."""
    return publish_tables(job, [shop.ITEM_ADDED, shop.ITEM_REMOVED], codec)


def cart_deltas_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish add and remove events as Avro and return the written messages in hex."""
    return in_hex(publish_cart_deltas(Job.once(spark, data_dir)), "topic")


def start_merged_actions(job: Job, view: str = "merged_cart_actions") -> RunningJob:
    """Register the union of the add and remove streams as a temp view, and append it to the actions table."""
    actions = to_cart_actions(read_cart_deltas(job.source.stream))
    actions.createOrReplaceTempView(view)
    return job.append(actions, shop.CART_ACTIONS_TOPIC)


def merged_cart_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of all add and remove events, tagged by action type."""
    return start_merged_actions(Job.once(spark, data_dir)).finish()


def start_merged_messages(job: Job) -> RunningJob:
    """Merge the raw Avro add and remove topics into the Avro actions topic, using the schema registry."""
    topic = shop.CART_ACTIONS_TOPIC

    def publish_actions(txn: Transaction, batch_df: DataFrame) -> None:
        codec = registered_avro(job.source)
        messages = codec.encode(
            to_cart_actions(decode_deltas(txn, batch_df, codec)), topic
        )
        job.topics.publish(topic, messages, delivery=job.delivery(txn))

    messages = stream_topics(job.source, shop.AVRO_MESSAGES, *DELTA_TOPICS)
    return job.each_batch(messages, publish_actions, lambda: job.topics.read(topic))


def merged_cart_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw cart topics into the actions topic and return the written messages in hex."""
    return in_hex(start_merged_messages(Job.once(spark, data_dir)).finish())


def count_adds(add_events: DataFrame) -> DataFrame:
    """Count the total units added to each cart."""
    return add_events.groupBy("cart_id").agg(F.count("*").alias("items_in_cart"))


def start_items_per_cart(
    job: Job, view: str = "items_per_cart", changelog: bool = False
) -> RunningJob:
    """Maintain a view of the running add count per cart. The count never resets and ignores removals.

    With ``changelog``, each batch's net changes are also written to the ``items_per_cart_changes`` table.
    """
    return job.upsert(
        count_adds(job.source.stream(shop.ITEM_ADDED)),
        ITEMS_PER_CART,
        view=view,
        changelog=changelog,
    )


def items_per_cart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of units added to each cart."""
    return start_items_per_cart(Job.once(spark, data_dir)).finish()


def activity_per_window(
    deltas: DataFrame, size: timedelta, time_col: str = "proc_time"
) -> DataFrame:
    """Compute each cart's add count, removal count and net change per tumbling window."""
    return tumble(size).aggregate(
        deltas,
        time_col,
        F.count_if(~F.col("is_removal")).alias("added_count"),
        F.count_if("is_removal").alias("removed_count"),
        F.sum("delta").alias("net_change"),
        by=["cart_id"],
    )


@backlog_first
def start_cart_activity(
    job: Job, size: timedelta = 5 * SECOND, slack: timedelta = NO_DELAY
) -> RunningJob:
    """Append each window's activity per cart once both streams are ``slack`` past the window's end.

    Late deltas for a window that was already emitted are written to the ``late_rows`` table.
    """
    streams = read_delta_streams(job.source.stream)
    watermarked_deltas = union_all(
        EventTime("proc_time", slack).declare_with_end(job, stream)
        for stream in streams
    )
    activity = CART_ACTIVITY.conform(
        activity_per_window(watermarked_deltas, size, EVENT_TIME)
    )
    window_end = period_end("proc_time", size)
    output_df, batch_handler = capture_late_rows(
        job,
        activity,
        make_append_handler(CART_ACTIVITY),
        union_all(streams),
        window_end,
    )
    return job.each_batch(output_df, batch_handler, CART_ACTIVITY, closes_windows=True)


def cart_activity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cart's add and removal counts per 5-second window."""
    return start_cart_activity(Job.once(spark, data_dir)).finish()
