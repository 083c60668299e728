"""Shared helpers for jobs that read or write the shop's keyed messages."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace import shop
from millrace.formats.avro_codec import AvroCodec
from millrace.formats.codec import Codec, extract_topic_rows
from millrace.formats.registry import Registry
from millrace.functions.columns import union_all
from millrace.schemas import Table, Topic
from millrace.sources.tables import Source
from millrace.sources.topics import DeliveryId
from millrace.streaming.job import Job, Mode, RunningJob

# Reads and writes the first schema version of every topic without querying a schema registry table.
DECLARED_AVRO = AvroCodec(Registry.declared_by(shop.TOPICS))


def registered_avro(source: Source) -> AvroCodec:
    """Build a codec for all schemas currently in the source's schema registry table.

    Streaming jobs call this in every batch to pick up newly registered schemas without a restart.
    """
    return AvroCodec(Registry.load(source.read(shop.REGISTRY_SCHEMAS)))


def stream_topics(source: Source, messages: Table, *topics: Topic) -> DataFrame:
    """Stream the raw messages of the given topics from the earliest offset."""
    return source.stream(messages).where(
        F.col("topic").isin([topic.name for topic in topics])
    )


def insert_into_topics(
    job: Job, dfs_by_topic: Mapping[Topic, DataFrame], codec: Codec = DECLARED_AVRO
) -> DataFrame:
    """Append each DataFrame to its topic, one keyed message per row, and return the topics' messages.

    All inputs are validated against their topic's schema before anything is written. A failed write
    raises, and a retry on the same target skips the folder-backed topics that were already written.
    """
    messages = {
        topic: codec.encode(topic.conform(df), topic)
        for topic, df in dfs_by_topic.items()
    }
    with job.store.transaction() as txn:
        for topic, encoded in messages.items():
            job.topics.publish(
                topic,
                encoded,
                delivery=DeliveryId(str(job.target), txn.manifest.commit_no),
            )
    return union_all(job.topics.read(topic) for topic in dfs_by_topic)


def publish_tables(job: Job, tables: Iterable[Table], codec: Codec) -> DataFrame:
    """Publish the given source tables to their topics. A missing column or type mismatch fails the whole job."""
    dfs_by_topic = {
        shop.TOPIC_OF_TABLE[table]: job.source.read_as_stored(table) for table in tables
    }
    return insert_into_topics(job, dfs_by_topic, codec)


def start_topic_reader(
    job: Job,
    writer: RunningJob,
    topic: Topic,
    codec: Codec,
    view: str,
    *metadata_cols: str,
) -> RunningJob:
    """Stream the output topic of ``writer`` into ``view`` as typed rows, using only its persisted messages.

    The reader is a separate job in ``<target>/reader``. It runs concurrently with a continuous writer, and otherwise
    after the writer finishes. ``metadata_cols`` lists the message columns to include alongside the topic's own.
    """
    if job.mode is not Mode.CONTINUOUS:
        writer.wait()
    df = extract_topic_rows(
        codec.decode(job.topics.stream(topic), topic), topic, *metadata_cols
    ).select(*topic.columns, *metadata_cols)
    target = str(job.target / "reader")
    name = f"{job.name}-reader"
    reader_job = Job(job.source, target, job.mode, name, job.topics, job.trigger_every)
    reader = reader_job.extend(df, Table.like(topic.name, df), view)

    def await_termination() -> None:
        while not reader.query.awaitTermination(timeout=1):
            if writer_error := writer.query.exception():
                raise writer_error

    return replace(reader, wait=await_termination, upstream=(writer,))


def in_hex(messages: DataFrame, *keep: str) -> DataFrame:
    """Hex-encode messages for display, returning the ``keep`` columns, ``key_hex`` and ``value_hex``."""
    return messages.select(
        *keep, F.hex("msg_key").alias("key_hex"), F.hex("msg_value").alias("value_hex")
    )
