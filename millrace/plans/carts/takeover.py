"""Resume the cart topic merge from a stopped consumer group's offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import shop
from millrace.formats.codec import Codec
from millrace.formats.json_codec import JsonCodec
from millrace.functions.columns import union_all
from millrace.functions.times import MICROSECOND, clock_time, interval
from millrace.plans.carts.actions import DELTA_TOPICS, to_cart_actions, decode_deltas
from millrace.plans.messages import DECLARED_AVRO, start_topic_reader, stream_topics
from millrace.plans.topics.offsets import resolve_start_offsets
from millrace.schemas import Table
from millrace.storage.store import Transaction
from millrace.streaming.job import Job, RunningJob

START_POSITIONS = Table(
    "start_positions",
    "topic string, partition_no bigint, start_offset bigint, commit_time timestamp_ntz",
)
# One row per partition, in the offset commit log's schema and timestamped after the commit it supersedes.
GROUP_POSITIONS = Table("group_positions", shop.OFFSET_COMMITS.ddl)

_PARTITION_KEY = ["topic", "partition_no"]


def start_cart_takeover(
    job: Job,
    group: str = "cart_service",
    start: str = "group-offsets",
    codec: Codec = DECLARED_AVRO,
    view: str = "merged_cart_topic",
) -> RunningJob:
    """Merge the JSON add and remove topics into the cart actions topic, resuming from the offsets of ``group``.

    ``start`` is ``group-offsets``, ``earliest`` or ``latest``, and applies only on the job's first run. Each
    batch records the group's offsets in the ``group_positions`` table. The merged topic is
    streamed back into ``view`` as typed rows.
    """
    if not job.store.snapshot().holds(START_POSITIONS):
        job.save(START_POSITIONS, _resolve_start_offsets(job, group, start))

    def merge_batch(txn: Transaction, batch: DataFrame) -> None:
        start_offsets = txn.read(START_POSITIONS)
        unread = batch.join(start_offsets, _PARTITION_KEY, "left").where(
            "start_offset IS NULL OR msg_offset >= start_offset"
        )
        actions = to_cart_actions(
            decode_deltas(txn, unread.select(*batch.columns), JsonCodec())
        )
        topic = shop.CART_ACTIONS_TOPIC
        job.topics.publish(
            topic, codec.encode(actions, topic), delivery=job.delivery(txn)
        )
        previous_offsets = [
            start_offsets.withColumnRenamed("start_offset", "next_offset"),
            txn.read(GROUP_POSITIONS),
        ]
        txn.replace(
            GROUP_POSITIONS, _advance_offsets(batch, union_all(previous_offsets), group)
        )

    messages = stream_topics(job.source, shop.JSON_MESSAGES, *DELTA_TOPICS)
    return start_topic_reader(
        job,
        job.each_batch(messages, merge_batch, GROUP_POSITIONS),
        shop.CART_ACTIONS_TOPIC,
        codec,
        view,
    )


def cart_group_takeover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a stopped consumer group's unread cart actions to the merged topic and read them back."""
    return start_cart_takeover(Job.once(spark, data_dir)).finish()


def _resolve_start_offsets(job: Job, group: str, start: str) -> DataFrame:
    """Return each partition's inclusive start offset, or null if the whole partition should be read."""
    topic_names = [topic.name for topic in DELTA_TOPICS]
    messages = job.source.read(shop.JSON_MESSAGES).where(
        F.col("topic").isin(topic_names)
    )
    commits = job.source.read(shop.OFFSET_COMMITS).where(F.col("group_name") == group)
    subscriptions = job.spark.range(1).select(
        F.lit(group).alias("group_name"), F.explode(F.lit(topic_names)).alias("topic")
    )
    offsets = resolve_start_offsets(messages, commits, start, subscriptions)
    return offsets.withColumn(
        "start_offset", F.expr("IF(start_mode = 'earliest', NULL, start_offset)")
    )


def _advance_offsets(
    messages: DataFrame, previous_offsets: DataFrame, group: str
) -> DataFrame:
    """Advance ``previous_offsets`` past all ``messages``, including invalid ones."""
    all_offsets = union_all(
        [
            messages.selectExpr(*_PARTITION_KEY, "msg_offset + 1 AS next_offset"),
            previous_offsets,
        ]
    )
    commit_time = F.greatest(clock_time(), F.max("commit_time") + interval(MICROSECOND))
    latest_offsets = all_offsets.groupBy(*_PARTITION_KEY).agg(
        F.max("next_offset").alias("next_offset"), commit_time.alias("commit_time")
    )
    return latest_offsets.where("next_offset IS NOT NULL").withColumn(
        "group_name", F.lit(group)
    )
