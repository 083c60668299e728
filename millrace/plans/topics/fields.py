"""Detect schema drift in the JSON topics.

Decoding turns missing or mistyped fields into nulls and ignores unknown fields, so drift is otherwise silent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import shop
from millrace.formats.codec import merge_field_types
from millrace.formats.json_codec import JsonCodec, payload_field_map
from millrace.schemas import Topic
from millrace.sources.tables import read_table
from millrace.streaming.deliveries import deduplicate_messages

_FIELD_STATUS_SQL = """CASE WHEN NOT array_contains(declared, field) THEN 'undeclared'
                  WHEN NOT array_contains(sent, field) THEN 'missing'
                  WHEN NOT array_contains(filled, field) THEN 'null'
                  WHEN NOT array_contains(accepted, field) THEN 'unfit'
                  ELSE 'ok' END AS status"""


def _payload(side: str, topic_schemas: Mapping[str, Mapping[str, str]]) -> Column:
    """Build a struct for a decoded key or value: its ``content``, if parsable, and its declared and accepted fields."""
    field_types = merge_field_types(topic_schemas.values())
    accepted = F.array_compact(
        F.array(*(F.when(F.col(side)[name].isNotNull(), name) for name in field_types))
    )
    declared = (
        F.when(F.col("topic") == topic, F.lit(list(types)))
        for topic, types in topic_schemas.items()
    )
    return F.struct(
        F.lit(side).alias("side"),
        F.when(F.col(side).isNotNull(), payload_field_map(F.col(f"msg_{side}"))).alias(
            "content"
        ),
        F.coalesce(*declared).alias("declared"),
        accepted.alias("accepted"),
    )


def audit_fields(
    messages: DataFrame, topics: Sequence[Topic] = shop.SOURCE_TOPICS
) -> DataFrame:
    """Count parsable keys and values by topic, field and ``status``, with first-seen and last-seen timestamps.

    A declared field is ``ok``, ``null``, ``missing`` or ``unfit`` (type mismatch). Other fields are ``undeclared``.
    Messages are pre-aggregated by their field sets, so only a few aggregated rows are exploded into fields.
    """
    deduplicated = deduplicate_messages(
        messages.where(F.col("topic").isin([topic.name for topic in topics]))
    )
    payloads = F.array(
        _payload("key", {topic.name: topic.key_types for topic in topics}),
        _payload("value", {topic.name: topic.value_types for topic in topics}),
    )
    present_fields = F.map_keys("content").alias("sent")
    non_null_fields = F.map_keys(
        F.map_filter("content", lambda _, value: value.isNotNull())
    ).alias("filled")
    field_set_counts = (
        JsonCodec()
        .decode(deduplicated, *topics)
        .select("topic", "msg_time", F.inline(payloads))
        .where("content IS NOT NULL")
        .groupBy(
            "topic", "side", "declared", present_fields, non_null_fields, "accepted"
        )
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_time").alias("since"),
            F.max("msg_time").alias("until"),
        )
    )
    fields = field_set_counts.withColumn(
        "field", F.explode(F.array_union("declared", "sent"))
    )
    return fields.groupBy("topic", "side", "field", F.expr(_FIELD_STATUS_SQL)).agg(
        F.sum("messages").alias("message_count"),
        F.min("since").alias("first_seen"),
        F.max("until").alias("last_seen"),
    )


def json_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and when each field of the JSON topics was valid, null, missing, mistyped or undeclared."""
    return audit_fields(read_table(spark, data_dir, shop.JSON_MESSAGES))
