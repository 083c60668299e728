"""Topics of keyed messages, backed by Kafka or the file system, and the tables decoded from them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from millrace import shop
from millrace.formats.codec import Codec, extract_topic_rows
from millrace.functions.columns import replicate_rows, union_all
from millrace.functions.times import clock_time, from_instant
from millrace.schemas import Table, Topic
from millrace.sources.tables import Source
from millrace.storage.store import Store

# ``origin_id`` is an optional header that identifies a message's source row.
MESSAGES = Table("messages", f"{shop.MESSAGE_COLUMNS}, origin_id bigint")
_MAX_PUBLISHING_TASKS = 2**21
# Message ids reserve space for this many partitions. A topic with more must declare its partition count.
_MAX_PARTITIONS = 1024
_RATE_LIMIT_OPTION = "maxoffsetspertrigger"


@dataclass(frozen=True)
class DeliveryId:
    """Idempotency key for a producer's micro-batch, used to detect retries."""

    producer: str
    batch_id: int


class Topics(Protocol):
    spark: SparkSession

    @property
    def paced(self) -> bool:
        """Whether reads are rate-limited, so that a backlog may span several micro-batches."""

    def unpaced(self) -> Topics:
        """Return these topics without a rate limit, so that each micro-batch reads all available messages."""

    def read(self, topic: Topic) -> DataFrame:
        """Batch-read the backlog that a new stream would consume, with the ``MESSAGES`` schema."""

    def stream(self, topic: Topic) -> DataFrame:
        """Read the topic's messages as a stream."""

    def publish(
        self,
        topic: Topic,
        messages: DataFrame,
        partition: int | None = None,
        delivery: DeliveryId | None = None,
    ) -> bool:
        """Append ``msg_key``, ``msg_value`` and the optional ``origin_id`` to the topic, raising on failure.

        Messages are partitioned by key, unless ``partition`` specifies a fixed partition.
        Returns ``False``, without evaluating ``messages``, if this ``delivery`` was already published.
        """


def _with_origin_id(messages: DataFrame) -> DataFrame:
    return (
        messages
        if "origin_id" in messages.columns
        else messages.withColumn("origin_id", F.lit(None).cast("bigint"))
    )


def _check_partition(topic: Topic, partition: int | None) -> None:
    if partition is not None and not 0 <= partition < topic.partitions:
        raise ValueError(f"{topic.name} has no partition {partition}")


def _interleave(
    offset: Column, partition: Column, max_partitions: int, error_msg: str
) -> Column:
    """Combine ``offset`` and ``partition`` into a unique id. Fails the job if ``partition >= max_partitions``."""
    return F.when(
        partition < max_partitions, offset * max_partitions + partition
    ).otherwise(F.raise_error(error_msg))


def _interleaved_row_no() -> Column:
    """Assign unique row numbers without a shuffle.

    ``monotonically_increasing_id`` reserves 2^33 ids per task, so a large cluster would exhaust offsets within hours.
    """
    row_index = F.monotonically_increasing_id() % 2**33
    return _interleave(
        row_index,
        F.spark_partition_id(),
        _MAX_PUBLISHING_TASKS,
        "a publish has too many tasks",
    )


@dataclass(frozen=True)
class FolderTopics:
    """Topics stored as Parquet under ``folder``. Publishing is atomic, and duplicate deliveries are ignored.

    If two writers publish to a topic concurrently, one fails. Offsets are increasing but not contiguous.
    """

    spark: SparkSession
    folder: str
    paced = False

    def unpaced(self) -> FolderTopics:
        return self

    def read(self, topic: Topic) -> DataFrame:
        return self._store(topic).read(MESSAGES)

    def stream(self, topic: Topic) -> DataFrame:
        return self._store(topic).follow(MESSAGES)

    def publish(
        self,
        topic: Topic,
        messages: DataFrame,
        partition: int | None = None,
        delivery: DeliveryId | None = None,
    ) -> bool:
        _check_partition(topic, partition)
        with self._store(topic).transaction() as txn:
            last_batch_ids = txn.marks.setdefault("delivered", {})
            if delivery:
                if delivery.batch_id <= last_batch_ids.get(delivery.producer, -1):
                    return False
                last_batch_ids[delivery.producer] = delivery.batch_id
            hash_partition = F.pmod(F.hash("msg_key"), F.lit(topic.partitions))
            metadata_columns = {
                "topic": F.lit(topic.name),
                "partition_no": (
                    hash_partition if partition is None else F.lit(partition)
                ),
                "msg_offset": _interleaved_row_no() + txn.marks.get("next_offset", 0),
                "msg_time": clock_time(),
            }
            txn.append(
                MESSAGES, _with_origin_id(messages).withColumns(metadata_columns)
            )
            [(last_offset,)] = txn.written(MESSAGES).agg(F.max("msg_offset")).collect()
            if last_offset is not None:
                txn.marks["next_offset"] = last_offset + 1
        return True

    def _store(self, topic: Topic) -> Store:
        return Store(self.spark, f"{self.folder}/{topic.name}")


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka topics accessed through Spark's ``spark-sql-kafka`` connector.

    ``start`` sets the starting offsets when there is no checkpoint: ``earliest``, ``latest`` or Spark's JSON
    offset format. ``options`` are passed through to the connector, for example ``kafka.security.protocol``.

    Spark's Kafka sink is at-least-once, so each message in a delivery gets a header that is stable across retries,
    and readers deduplicate on it. Streaming reads keep one state row per header value; consumers that
    tolerate duplicates can avoid this state with ``drop_repeats=False``.
    """

    spark: SparkSession
    servers: str
    start: str = "earliest"
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"
    drop_repeats: bool = True

    @property
    def paced(self) -> bool:
        return any(name.lower() == _RATE_LIMIT_OPTION for name in self.options)

    def unpaced(self) -> KafkaTopics:
        options = {
            name: value
            for name, value in self.options.items()
            if name.lower() != _RATE_LIMIT_OPTION
        }
        return replace(self, options=options)

    def read(self, topic: Topic) -> DataFrame:
        return (
            MESSAGES.empty(self.spark)
            if self.start == "latest"
            else self._load(self.spark.read, topic, self.start)
        )

    def stream(self, topic: Topic) -> DataFrame:
        return self._load(self.spark.readStream, topic, self.start)

    def publish(
        self,
        topic: Topic,
        messages: DataFrame,
        partition: int | None = None,
        delivery: DeliveryId | None = None,
    ) -> bool:
        _check_partition(topic, partition)
        options = self._connector_options(topic=topic.name)
        records = to_kafka_records(messages, partition, delivery)
        records.write.format(self.connector).options(**options).mode("append").save()
        return True

    def _connector_options(self, **options: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **options, **self.options}

    def _load(
        self,
        reader: DataFrameReader | DataStreamReader,
        topic: Topic,
        starting_offsets: str,
    ) -> DataFrame:
        options = self._connector_options(
            subscribe=topic.name,
            startingOffsets=starting_offsets,
            includeHeaders="true",
        )
        try:
            return from_kafka_records(
                reader.format(self.connector).options(**options).load(),
                self.drop_repeats,
            )
        except AnalysisException as error:
            if "Failed to find data source" not in str(error):
                raise
            package = f"org.apache.spark:spark-sql-kafka-0-10_2.13:{self.spark.version}"
            raise RuntimeError(
                f"Kafka topics need the connector: submit with --packages {package}"
            ) from error


def to_kafka_records(
    messages: DataFrame, partition: int | None, delivery: DeliveryId | None = None
) -> DataFrame:
    """Convert messages to the Kafka sink schema. If ``partition`` is null, Kafka partitions by key.

    The ``delivery`` header hashes the delivery id, the message content and its index among identical messages, so it
    does not depend on which task computes it.
    """
    content_columns = ["msg_key", "msg_value", "origin_id"]
    tagged_df = _with_origin_id(messages).withColumn("delivery", F.lit(None))
    if delivery:
        counts_df = tagged_df.groupBy(*content_columns).agg(
            F.count("*").alias("copies")
        )
        dedup_key = F.to_json(
            F.struct(
                F.lit(delivery.producer),
                F.lit(delivery.batch_id),
                "copy_no",
                *content_columns,
            )
        )
        tagged_df = replicate_rows(counts_df, "copies", "copy_no").withColumn(
            "delivery", F.md5(dedup_key)
        )
    headers = (
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in ("origin_id", "delivery")
    )
    return tagged_df.select(
        F.col("msg_key").alias("key"),
        F.col("msg_value").alias("value"),
        F.lit(partition).cast("int").alias("partition"),
        F.filter(F.array(*headers), lambda header: header["value"].isNotNull()).alias(
            "headers"
        ),
    )


def _get_header(name: str) -> Column:
    return F.get(F.filter("headers", lambda header: header["key"] == name), 0)[
        "value"
    ].cast("string")


def from_kafka_records(records: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Convert Kafka records to the ``MESSAGES`` schema, optionally deduplicating on the ``delivery`` header."""
    if deduplicate:
        tagged_df = records.withColumn("delivery", _get_header("delivery"))
        deduplicated_df = tagged_df.where("delivery IS NOT NULL").dropDuplicates(
            ["delivery"]
        )
        records = tagged_df.where("delivery IS NULL").unionByName(deduplicated_df)
    return records.select(
        "topic",
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        from_instant("timestamp").alias("msg_time"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        _get_header("origin_id").try_cast("bigint").alias("origin_id"),
    )


@dataclass(frozen=True)
class TopicTables(Source):
    """A source that decodes the shop's tables from their topics. Tables without a topic fall back to ``others``.

    ``proc_time`` is set to the message timestamp, so that replays are deterministic.
    Malformed messages and tombstones are skipped. Any declared :class:`Topic` can also be read as a table.
    """

    topics: Topics
    codec: Codec
    others: Source | None = None

    @property
    def spark(self) -> SparkSession:
        return self.topics.spark

    @property
    def paced(self) -> bool:
        return self.topics.paced or (self.others is not None and self.others.paced)

    def unpaced(self) -> TopicTables:
        return replace(
            self,
            topics=self.topics.unpaced(),
            others=self.others and self.others.unpaced(),
        )

    def read(self, table: Table) -> DataFrame:
        return self._open(table, streaming=False)

    def stream(self, table: Table) -> DataFrame:
        return self._open(table, streaming=True)

    def _open(self, table: Table, streaming: bool) -> DataFrame:
        read_messages = self.topics.stream if streaming else self.topics.read
        if topic := (
            table if isinstance(table, Topic) else shop.TOPIC_OF_TABLE.get(table)
        ):
            decoded_df = self.codec.decode(read_messages(topic), topic)
            max_partitions = max(topic.partitions, _MAX_PARTITIONS)
            error_msg = f"{topic.name} has more than {max_partitions} partitions; declare how many"
            derived_columns = {
                "msg_id": _interleave(
                    F.col("msg_offset"),
                    F.col("partition_no"),
                    max_partitions,
                    error_msg,
                ),
                "proc_time": F.col("msg_time"),
            }
            df = extract_topic_rows(
                decoded_df, topic, "partition_no", "msg_offset", "msg_time"
            )
            return table.conform(df.withColumns(derived_columns))
        if table in (shop.AVRO_MESSAGES, shop.JSON_MESSAGES):
            return table.conform(union_all(map(read_messages, shop.SOURCE_TOPICS)))
        if self.others is None:
            raise LookupError(
                f"{table.name} has no topic, and no other source was given"
            )
        return self.others.stream(table) if streaming else self.others.read(table)
