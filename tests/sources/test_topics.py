import json
from dataclasses import replace

import pytest
from pyspark.errors import SparkRuntimeException

from millrace import shop, sql
from millrace.formats.json_codec import JsonCodec
from millrace.plans.messages import DECLARED_AVRO
from millrace.sources.topics import (
    MESSAGES,
    DeliveryId,
    FolderTopics,
    KafkaTopics,
    TopicTables,
)
from tests.support.kafka import register_fake_kafka_format
from tests.support.tables import assert_same_rows, at, frame, collect_rows

TOPIC = shop.BRANDS_TOPIC


@pytest.fixture
def topics(spark, tmp_path) -> FolderTopics:
    return FolderTopics(spark, str(tmp_path))


def brands(spark, name_expr: str, count: int = 30):
    return JsonCodec().encode(
        spark.range(count, numPartitions=3).selectExpr("id", f"{name_expr} AS name"),
        TOPIC,
    )


def test_same_key_maps_to_same_partition_with_increasing_offsets(spark, topics):
    topics.publish(TOPIC, brands(spark, "'first'"))
    topics.publish(TOPIC, brands(spark, "'second'"))
    messages = collect_rows(
        topics.read(TOPIC).select("partition_no", "msg_offset", "msg_key", "msg_value")
    )

    assert len({message[:2] for message in messages}) == 60
    assert {partition for partition, *_ in messages} == {0, 1, 2}
    assert len({(partition, key) for partition, _, key, _ in messages}) == 30
    assert set({key: value for *_, key, value in sorted(messages)}.values()) == {
        b'{"name":"second"}'
    }


def test_offsets_stay_contiguous_across_many_tasks(spark, topics):
    one_row_per_task = spark.range(16, numPartitions=16).selectExpr("id", "'a' AS name")
    topics.publish(TOPIC, JsonCodec().encode(one_row_per_task, TOPIC))
    assert_same_rows(
        topics.read(TOPIC).select("msg_offset"), [(offset,) for offset in range(16)]
    )


def test_message_ids_stay_unique_with_more_partitions_and_overflow_raises(
    spark, topics
):
    topics.publish(replace(TOPIC, partitions=12), brands(spark, "'a'"))
    assert (
        TopicTables(topics, JsonCodec())
        .read(shop.BRANDS)
        .select("msg_id")
        .distinct()
        .count()
        == 30
    )
    topics.publish(
        replace(TOPIC, partitions=2000), brands(spark, "'a'"), partition=1024
    )
    with pytest.raises(SparkRuntimeException, match="more than 1024 partitions"):
        TopicTables(topics, JsonCodec()).read(shop.BRANDS).collect()


@pytest.mark.parametrize("topic", shop.SINK_TOPICS, ids=lambda topic: topic.name)
def test_sql_reads_sink_topic_as_typed_rows(spark, topics, topic):
    row = (7, *[None] * (len(topic.columns) - 1))
    topics.publish(topic, DECLARED_AVRO.encode(frame(spark, topic.ddl, [row]), topic))
    assert collect_rows(
        sql.select(TopicTables(topics, DECLARED_AVRO), f"SELECT * FROM {topic.name}")
    ) == [row]


def test_kafka_read_deduplicates_retried_batch(spark, tmp_path):
    kafka = KafkaTopics(
        spark,
        "broker.invalid:9092",
        connector=register_fake_kafka_format(spark, tmp_path),
    )
    sent = [(b"k", b"v"), (b"k", b"v"), (b"k", None), (None, b"k")]
    messages = frame(spark, "msg_key binary, msg_value binary", sent)
    kafka.publish(TOPIC, messages.limit(1), delivery=DeliveryId("job", 0))
    kafka.publish(TOPIC, messages.repartition(3), delivery=DeliveryId("job", 0))
    kafka.publish(TOPIC, messages, delivery=DeliveryId("job", 1))
    assert_same_rows(kafka.read(TOPIC).select("msg_key", "msg_value"), sent * 2)
    assert replace(kafka, drop_repeats=False).read(TOPIC).count() == 9


def test_publish_writes_all_messages_to_explicit_partition(spark, topics):
    topics.publish(TOPIC, brands(spark, "'a'"), partition=2)
    assert set(collect_rows(topics.read(TOPIC).select("partition_no"))) == {(2,)}
    with pytest.raises(ValueError, match="no partition 3"):
        topics.publish(TOPIC, brands(spark, "'a'"), partition=3)


def test_publish_is_idempotent_per_delivery_id(spark, topics):
    delivery_ids = [DeliveryId("one", 0), DeliveryId("one", 0), DeliveryId("other", 0)]
    accepted = [
        topics.publish(TOPIC, brands(spark, "'a'"), delivery=delivery_id)
        for delivery_id in delivery_ids
    ]
    assert accepted == [True, False, True]
    assert topics.read(TOPIC).count() == 60


def test_failed_publish_raises_and_writes_no_messages(spark, topics):
    with pytest.raises(SparkRuntimeException, match="made-up failure"):
        topics.publish(
            TOPIC, brands(spark, "IF(id = 29, raise_error('made-up failure'), 'a')")
        )
    assert topics.read(TOPIC).isEmpty()


def test_table_is_decoded_from_topic_messages(spark, topics):
    topics.publish(TOPIC, brands(spark, "'a'", count=2))
    topics.publish(
        TOPIC,
        frame(
            spark,
            "msg_key binary, msg_value binary",
            [(b'{"id":0}', None), (None, b"{}")],
        ),
    )
    df = TopicTables(topics, JsonCodec()).read(shop.BRANDS)
    assert df.dtypes == list(shop.BRANDS.types.items())
    assert_same_rows(df.select("id", "name"), [(0, "a"), (1, "a"), (None, None)])


def test_kafka_round_trips_messages_with_same_schema_as_folder_topics(spark, tmp_path):
    connector = register_fake_kafka_format(spark, tmp_path)
    kafka = KafkaTopics(
        spark,
        "broker.invalid:9092",
        options={"kafka.security.protocol": "SSL"},
        connector=connector,
    )
    sent = [(b"k", b"v", 41), (None, None, None)]
    kafka.publish(
        TOPIC,
        frame(
            spark, "msg_key binary, msg_value binary, origin_id bigint", sent
        ).coalesce(1),
        1,
    )

    received = collect_rows(MESSAGES.conform(kafka.read(TOPIC)))
    assert received == [
        ("brands", 1, offset, at(0), *message) for offset, message in enumerate(sent)
    ]
    assert json.loads((tmp_path / "options.json").read_text()) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.security.protocol": "SSL",
        "subscribe": "brands",
        "startingoffsets": "earliest",
        "includeheaders": "true",
    }
    assert replace(kafka, start="latest").read(TOPIC).isEmpty()


def test_max_offsets_per_trigger_marks_kafka_source_as_rate_limited(spark):
    assert not KafkaTopics(spark, "broker.invalid:9092").paced
    assert KafkaTopics(
        spark, "broker.invalid:9092", options={"maxOffsetsPerTrigger": "10"}
    ).paced


def test_missing_kafka_connector_error_names_required_package(spark):
    with pytest.raises(
        RuntimeError, match="--packages org.apache.spark:spark-sql-kafka"
    ):
        KafkaTopics(spark, "broker.invalid:9092").stream(TOPIC)
