"""A file-backed fake Kafka connector that uses the real connector's columns and options."""

import json
import pickle
from datetime import UTC
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from tests.support.tables import START_TIME

_RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "headers array<struct<key: string, value: binary>>"
)


def register_fake_kafka_format(spark: SparkSession, data_dir: Path) -> str:
    """Register a data source that stores topic records and reader options in ``data_dir``, and return its name."""

    class FakeKafkaWriter(DataSourceWriter):
        def __init__(self, topic: str) -> None:
            self.topic = topic

        def write(self, iterator):
            (data_dir / f"{self.topic}-{uuid4().hex}").write_bytes(
                pickle.dumps(list(iterator))
            )
            return WriterCommitMessage()

    class FakeKafkaReader(DataSourceReader):
        def __init__(self, topic: str) -> None:
            self.topic = topic

        def read(self, partition):
            batches = (
                pickle.loads(path.read_bytes())
                for path in sorted(data_dir.glob(f"{self.topic}-*"))
            )
            for offset, row in enumerate(row for batch in batches for row in batch):
                yield row.key, row.value, self.topic, row.partition, offset, START_TIME.replace(
                    tzinfo=UTC
                ), row.headers

    class FakeKafkaDataSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return "kafka_stand_in"

        def schema(self) -> str:
            return _RECORD_SCHEMA

        def writer(self, schema, overwrite) -> FakeKafkaWriter:
            return FakeKafkaWriter(self.options["topic"])

        def reader(self, schema) -> FakeKafkaReader:
            (data_dir / "options.json").write_text(json.dumps(dict(self.options)))
            return FakeKafkaReader(self.options["subscribe"])

    spark.dataSource.register(FakeKafkaDataSource)
    return FakeKafkaDataSource.name()
