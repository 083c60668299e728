"""Report schema usage in the Avro topics, dead-letter malformed frames and transcode messages to JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import shop
from millrace.formats.avro_codec import AvroCodec, frame_schema_id, header_error
from millrace.functions.columns import with_computed_once
from millrace.plans.messages import registered_avro
from millrace.schemas import Table
from millrace.sources.tables import ParquetTables
from millrace.storage.store import Transaction
from millrace.streaming.deliveries import deduplicate_across_batches
from millrace.streaming.job import Job, RunningJob

DEAD_LETTERS = Table(
    "dead_letters",
    f"{shop.MESSAGE_COLUMNS}, side string, reason string",
    key=(*shop.MESSAGE_ID, "side"),
)
TRANSCODED = Table(
    "json_messages", f"{shop.ENVELOPE_COLUMNS}, key_json string, value_json string"
)
TRANSCODE_QUARANTINE = Table("quarantine", f"{shop.MESSAGE_COLUMNS}, reason string")

_UNPIVOT_KEY_VALUE_SQL = "stack(2, 'key', msg_key, 'value', msg_value) AS (side, frame)"


def count_frames(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Count keys and values and sum their sizes by topic, header status and schema ID, without decoding bodies.

    Headers are extracted before deduplication, so full payloads are never shuffled.
    """
    headers = [
        F.struct(
            F.lit(side).alias("side"),
            header_error(f"msg_{side}").alias("fault"),
            frame_schema_id(f"msg_{side}").alias("schema_id"),
            F.coalesce(F.length(f"msg_{side}"), F.lit(0)).alias("bytes"),
        ).alias(side)
        for side in ("key", "value")
    ]
    counts = (
        messages.select(*shop.MESSAGE_ID, *headers)
        .distinct()
        .select("topic", F.inline(F.array("key", "value")))
        .groupBy("topic", "side", "fault", "schema_id")
        .agg(F.count("*").alias("frame_count"), F.sum("bytes").alias("total_bytes"))
    )
    status = F.expr(
        "coalesce(fault, IF(subject IS NULL, 'unknown_schema', 'framed')) AS status"
    )
    return counts.join(registry, "schema_id", "left").select(
        "topic", "side", status, "schema_id", "subject", "frame_count", "total_bytes"
    )


def frame_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key and value schema usage for all Avro topics, including counts of frames without a valid header."""
    source = ParquetTables(spark, data_dir)
    return count_frames(
        source.read(shop.AVRO_MESSAGES), source.read(shop.REGISTRY_SCHEMAS)
    )


def start_dead_letters(job: Job) -> RunningJob:
    """Fully validate each non-null key and value, and dead-letter failures with the original message bytes.

    Only failures are deduplicated, so valid messages are never shuffled.
    """

    def write_dead_letters(txn: Transaction, messages: DataFrame) -> None:
        codec = registered_avro(job.source)
        frames = messages.selectExpr("*", _UNPIVOT_KEY_VALUE_SQL).where(
            "frame IS NOT NULL"
        )
        failures = frames.where(~codec.is_readable("frame")).withColumn(
            "reason", codec.fault_of_unreadable("frame")
        )
        txn.append_missing(DEAD_LETTERS, DEAD_LETTERS.conform(failures).distinct())

    return job.each_batch(
        job.source.stream(shop.AVRO_MESSAGES), write_dead_letters, DEAD_LETTERS
    )


def avro_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every Avro key or value that fails to decode, with the failure reason and its hex-encoded bytes."""
    dead_letters = start_dead_letters(Job.once(spark, data_dir)).finish()
    frame_hex = "hex(IF(side = 'key', msg_key, msg_value)) AS frame_hex"
    return dead_letters.selectExpr(*shop.MESSAGE_ID, "side", "reason", frame_hex)


def with_json(messages: DataFrame, codec: AvroCodec) -> DataFrame:
    """Add ``key_json``, ``value_json`` and a failure ``reason``, which is null if the message decodes."""
    bad_key, bad_value = (
        F.expr(f"msg_{side} IS NOT NULL AND {side}_json IS NULL")
        for side in ("key", "value")
    )
    key_error, value_error = map(codec.fault_of_unreadable, ("msg_key", "msg_value"))
    converted = with_computed_once(
        messages,
        key_json=codec.as_json("msg_key"),
        value_json=codec.as_json("msg_value"),
    )
    return converted.withColumn(
        "reason", F.when(bad_key, key_error).when(bad_value, value_error)
    )


def start_transcoding(job: Job) -> RunningJob:
    """Deduplicate Avro messages, write them as JSON partitioned by topic, and quarantine those that fail to decode.

    The conversion is driven entirely by the schema registry, so newly registered schemas need no code change.
    """

    def transcode_batch(txn: Transaction, messages: DataFrame) -> None:
        converted = txn.cache(
            with_json(
                deduplicate_across_batches(txn, messages), registered_avro(job.source)
            )
        )
        txn.append(TRANSCODED, converted.where("reason IS NULL"), files_by="topic")
        txn.append(TRANSCODE_QUARANTINE, converted.where("reason IS NOT NULL"))

    return job.each_batch(
        job.source.stream(shop.AVRO_MESSAGES), transcode_batch, TRANSCODED
    )


def avro_to_json_transcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all decodable Avro messages as JSON, each with the fields of its writer schema."""
    return start_transcoding(Job.once(spark, data_dir)).finish().drop("msg_time")
