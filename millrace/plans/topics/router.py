"""Route a multiplexed stream of JSON topics to one typed table per topic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import shop
from millrace.formats.codec import extract_topic_rows
from millrace.formats.json_codec import JsonCodec
from millrace.functions.columns import union_all
from millrace.schemas import Table, Topic
from millrace.storage.store import Transaction
from millrace.streaming.deliveries import deduplicate_across_batches
from millrace.streaming.job import Job, RunningJob

UNROUTED = Table("quarantine", f"{shop.MESSAGE_COLUMNS}, outcome string")


def routed_table(topic: Topic) -> Table:
    """Return a topic's destination table: the message envelope columns followed by the topic's own columns."""
    return Table(topic.name, f"{shop.ENVELOPE_COLUMNS}, {topic.ddl}")


def _classify_outcome(topics: Sequence[Topic]) -> Column:
    return (
        F.when(~F.col("topic").isin([topic.name for topic in topics]), "unknown_topic")
        .when(F.col("msg_value").isNull(), "tombstone")
        .when(F.col("msg_key").isNotNull() & F.col("key").isNull(), "bad_key")
        .when(F.col("value").isNull(), "bad_value")
        .otherwise("routed")
    )


def start_router(job: Job, topics: Sequence[Topic] = shop.SOURCE_TOPICS) -> RunningJob:
    """Deduplicate and decode messages, then write each to its topic's table or quarantine it with a reason.

    The job result lists the routing outcome of every message, read back from those tables.
    """

    def route_batch(txn: Transaction, batch_df: DataFrame) -> None:
        decoded = JsonCodec().decode(deduplicate_across_batches(txn, batch_df), *topics)
        classified = txn.cache(decoded.withColumn("outcome", _classify_outcome(topics)))
        txn.append(UNROUTED, classified.where("outcome != 'routed'"))
        for topic in topics:
            topic_df = extract_topic_rows(
                classified.where(F.col("topic") == topic.name),
                topic,
                *shop.MESSAGE_ID,
                "msg_time",
            )
            txn.append(routed_table(topic), topic_df)

    def read_outcomes() -> DataFrame:
        snapshot = job.store.snapshot()
        routed_dfs = [
            snapshot.read(routed_table(topic)).withColumn("outcome", F.lit("routed"))
            for topic in topics
        ]
        return union_all(
            df.select(*shop.MESSAGE_ID, "outcome")
            for df in [*routed_dfs, snapshot.read(UNROUTED)]
        )

    return job.each_batch(
        job.source.stream(shop.JSON_MESSAGES), route_batch, read_outcomes
    )


def topic_router(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the JSON messages to their topic tables and return each message's outcome."""
    return start_router(Job.once(spark, data_dir)).finish()
