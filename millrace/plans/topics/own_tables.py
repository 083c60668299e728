"""Round-trip an arbitrary table through a dedicated topic, using only the table's declared schema."""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace import shop
from millrace.formats.avro_codec import AvroCodec
from millrace.formats.codec import Codec
from millrace.formats.json_codec import JsonCodec
from millrace.formats.registry import Registry
from millrace.plans.messages import start_topic_reader
from millrace.schemas import SchemaError, Table, Topic
from millrace.sources.literals import create_literal_df
from millrace.streaming.job import Job, RunningJob

EVENTS = Table(
    "events",
    "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
)

# Derived schema IDs start here, well above the sequential IDs that a registry assigns from 1.
_DERIVED_SCHEMA_ID_BASE = 1 << 30


def declare_topic(
    name: str, table: Table, key_fields: Sequence[str], partitions: int
) -> Topic:
    """Define a topic for ``table``. Schema IDs are hashed from the definition, so all consumers derive the same IDs."""
    if not key_fields or not set(key_fields) < set(table.columns):
        raise SchemaError(
            f"the key of {name} must be some, but not all, of the columns {table.columns}"
        )
    if partitions < 1:
        raise ValueError("a topic needs at least one partition")
    key_id = _DERIVED_SCHEMA_ID_BASE + zlib.crc32(
        repr((name, table.ddl, tuple(key_fields))).encode()
    ) % (_DERIVED_SCHEMA_ID_BASE - 1)
    return Topic(
        name,
        table.ddl,
        message_key=tuple(key_fields),
        schema_ids=(key_id, key_id + 1),
        partitions=partitions,
    )


def start_own_topic(
    job: Job,
    table: str = EVENTS.name,
    columns: str = EVENTS.ddl,
    key_fields: Sequence[str] = ("user_id",),
    topic: str = "user_events",
    partitions: int = 12,
    encoding: str = "avro",
    condition: str | None = None,
    view: str | None = None,
) -> RunningJob:
    """Publish the rows of ``table`` that match a SQL ``condition`` to ``topic``, and consume it as a typed view.

    The stored table is first validated against the declared ``columns``. ``encoding`` is ``avro`` or ``json``;
    Avro schemas are generated from the declaration and registered in the job's ``registry_schemas`` table. The view
    name defaults to the topic name unless ``view`` is given, and the view includes each row's ``partition_no``.
    """
    source_table = Table.declared(table, columns)
    target_topic = declare_topic(topic, source_table, key_fields, partitions)
    source_table.conform(job.source.read_as_stored(source_table))
    codec = _registered_codec(job, target_topic, encoding)
    source_df = job.source.stream(source_table)
    producer = job.publish(
        source_df.where(condition) if condition else source_df, target_topic, codec
    )
    return start_topic_reader(
        job, producer, target_topic, codec, view or topic, "partition_no"
    )


def own_table_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all events to a twelve-partition Avro topic keyed by user, and read them back."""
    events = start_own_topic(Job.once(spark, data_dir)).finish()
    return events.withColumn("partition_no", events["partition_no"].cast("int"))


def _registered_codec(job: Job, topic: Topic, encoding: str) -> Codec:
    if encoding not in ("avro", "json"):
        raise ValueError("the encoding must be avro or json")
    if encoding == "json":
        return JsonCodec()
    if not job.store.snapshot().holds(shop.REGISTRY_SCHEMAS):
        schemas = Registry.declared_by([topic]).rows()
        job.save(
            shop.REGISTRY_SCHEMAS,
            create_literal_df(job.spark, shop.REGISTRY_SCHEMAS, schemas),
        )
    return AvroCodec(Registry.load(job.store.read(shop.REGISTRY_SCHEMAS)))
