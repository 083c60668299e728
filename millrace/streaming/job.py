"""Job configuration (source, target and run mode) and the sinks a job can write to."""

from __future__ import annotations

import copy
import json
import logging
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import timedelta
from enum import Enum
from functools import partial
from threading import Event, Lock
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace.formats.codec import Codec
from millrace.functions.times import MILLISECOND, SECOND
from millrace.schemas import Table, Topic
from millrace.session import is_local, get_shuffle_parallelism
from millrace.sources.tables import ParquetTables, Source
from millrace.sources.topics import DeliveryId, FolderTopics, Topics
from millrace.storage.paths import SharedPath
from millrace.storage.scratch import create_scratch_folder
from millrace.storage.store import Store, Transaction
from millrace.streaming.upserts import upsert_batch

BatchHandler = Callable[[Transaction, DataFrame], None]
ResultProvider = Callable[[], DataFrame]

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
# Streaming query defaults, each applied only if not already set on the session.
_COMMON_SETTINGS = {
    # Sketches are kept for hundreds of windows at once; above this threshold Spark uses sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Merge sessions before the shuffle so that a hot user's views are not all sent to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
CLUSTER_SETTINGS = {
    # State is stored off-heap and can exceed available memory.
    _STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Joins use one RocksDB instance per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
_LOCAL_SETTINGS = {
    # On a local disk the default manager spawns several processes for every checkpoint file.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.artifact.isolation.enabled": "false",
}
_query_start_lock = Lock()

logger = logging.getLogger(__name__)


class Mode(Enum):
    CONTINUOUS = "continuous"
    """Process input as it arrives, until stopped."""

    CATCH_UP = "catch-up"
    """Process all available input and stop. The next run resumes from the checkpoint."""

    FINAL = "final"
    """Like ``CATCH_UP``, but the input is complete: anything waiting on a watermark is flushed."""


@dataclass(frozen=True)
class RunningJob:
    """A handle to a started job.

    ``result()`` reads the current output, even while the job is running. ``wait()`` blocks until the
    job terminates and raises if it failed. The ``upstream`` jobs feed this one and are stopped with it.
    """

    query: StreamingQuery
    result: ResultProvider
    wait: Callable[[], object]
    in_batch: Lock
    stopped: Event = field(default_factory=Event)
    upstream: tuple[RunningJob, ...] = ()

    def stop(self, timeout: timedelta = 30 * SECOND) -> None:
        """Stop after the current batch, or abort it after ``timeout``. Restarting on the same target resumes."""
        self.stopped.set()
        for upstream_job in self.upstream:
            upstream_job.stop(timeout)
        if self.in_batch.acquire(timeout=timeout.total_seconds()):
            self.in_batch.release()
        self.query.stop()

    def finish(self) -> DataFrame:
        """Wait for the job to terminate and return its output."""
        self.wait()
        return self.result()

    def recently_dropped(self) -> int:
        """Count rows dropped by Spark's native watermarks in recent batches. Aggregations count groups, not rows."""
        operators = (
            operator
            for progress in self.query.recentProgress
            for operator in progress.stateOperators
        )
        return sum(operator.numRowsDroppedByWatermark for operator in operators)


class Job:
    """The source and target of a single job.

    ``target`` is a shared folder owned exclusively by this job. It contains the job's tables, its
    checkpoint and, unless ``topics`` is given, the topics it publishes to. ``name`` appears in
    Spark's progress reports and in ``spark.streams.active``.

    A job that orders several streams by event time waits for the slowest. With ``idle_after``, it stops
    waiting for a stream whose latest event lags the others by that much, so that stream's rows may be late.
    """

    def __init__(
        self,
        source: Source,
        target: str,
        mode: Mode = Mode.CATCH_UP,
        name: str | None = None,
        topics: Topics | None = None,
        trigger_every: timedelta = SECOND,
        idle_after: timedelta | None = None,
    ) -> None:
        self.spark = source.spark
        self.source = source
        self.target = SharedPath(self.spark, target)
        self.mode = mode
        self.name = name or self.target.name
        self.topics = topics or FolderTopics(self.spark, str(self.target / "topics"))
        self.trigger_every = trigger_every
        self.idle_after = idle_after
        self.reads_backlog = False
        self.store = Store(self.spark, str(self.target))
        self._checkpoint = self.target / "_checkpoint"
        self._self_updating_views: set[str] = set()
        self._own_settings: dict[str, str] = {}

    @classmethod
    def once(cls, spark: SparkSession, data_dir: str) -> Job:
        """Create a one-off job over the full Parquet tables in ``data_dir``, writing to a new scratch folder."""
        return cls(
            ParquetTables(spark, data_dir),
            str(create_scratch_folder(spark)),
            Mode.FINAL,
        )

    def reading(self, source: Source) -> Job:
        """Return a copy of this job that reads another variant of its source."""
        job = copy.copy(self)
        job.source = source
        return job

    def for_backlog(self) -> Job:
        """Return a copy of this job that ingests the unordered backlog without advancing the watermark."""
        job = copy.copy(self)
        job.mode, job.reads_backlog = Mode.CATCH_UP, True
        return job

    def with_settings(self, settings: Mapping[str, str]) -> Job:
        """Return a copy of this job with extra query settings, each applied only if not set on the session."""
        job = copy.copy(self)
        job._own_settings = {**self._own_settings, **settings}
        return job

    def takes_one_batch(self) -> bool:
        """Return whether a run started now would get the job's entire input in its first micro-batch."""
        return (
            self.mode is Mode.FINAL
            and not self.source.paced
            and not self._checkpoint.exists()
        )

    def remember(self, name: str, value_factory: Callable[[], Any]) -> Any:
        """Return a small JSON value that is computed on the job's first run and persisted for all later runs."""
        if name not in self.store.snapshot().marks:
            with self.store.transaction() as txn:
                txn.marks[name] = value_factory()
        return self.store.snapshot().marks[name]

    def offer_view(self, table: Table, view: str) -> None:
        """Create or refresh a temporary view of ``table`` as of the latest commit."""
        if view in self._self_updating_views:
            return
        snapshot = self.store.snapshot()
        if self.mode is Mode.CONTINUOUS and table.name in snapshot.manifest.appended:
            # A SQL view lists the growing set of files at query time instead of after every batch.
            files = self.store.appended_files(table)
            self.spark.sql(
                f"CREATE OR REPLACE TEMPORARY VIEW `{view}` AS SELECT * FROM parquet.`{files}`"
            )
            self._self_updating_views.add(view)
        else:
            snapshot.read(table).createOrReplaceTempView(view)

    def save(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite ``table`` with the batch DataFrame ``df`` and return the stored copy."""
        with self.store.transaction() as txn:
            txn.replace(table, df)
        return self.store.read(table)

    def append(
        self,
        df: DataFrame,
        table: Table,
        partition_by: Sequence[str] = (),
        closes_windows: bool = False,
    ) -> RunningJob:
        """Append a stream to the Parquet folder ``<target>/<table>``, exactly once.

        Set ``closes_windows`` if rows are emitted only when the watermark advances, so that a non-continuous
        run writes the windows closed by its last advance before it terminates.
        """
        folder = self.target / table.name
        writer = (
            table.conform(df).writeStream.format("parquet").option("path", str(folder))
        )
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        read_result = partial(self.spark.read.schema(table.ddl).parquet, str(folder))
        return self._start(writer, read_result, Lock(), closes_windows)

    def extend(
        self, df: DataFrame, table: Table, view: str | None = None
    ) -> RunningJob:
        """Like :meth:`append`, but write to one of the job's transactional tables, which supports a ``view``."""
        return self.each_batch(
            table.conform(df), make_append_handler(table), table, view
        )

    def upsert(
        self,
        df: DataFrame,
        table: Table,
        delete_where: Column | None = None,
        view: str | None = None,
        changelog: bool = False,
    ) -> RunningJob:
        """Upsert a streaming aggregate into ``table``, writing only the groups that each batch changes.

        Spark emits no retraction when a group stops matching a filter, so pass the negation of a
        ``HAVING`` clause as ``delete_where``. With ``changelog``, each batch's net changes are
        also appended to the table ``<table>_changes``, as operations with their ``batch_id``.
        """

        def write_batch(txn: Transaction, updates: DataFrame) -> None:
            upsert_batch(txn, table, updates, delete_where, changelog)

        return self.each_batch(df, write_batch, table, view, "update")

    def publish(self, df: DataFrame, topic: Topic, codec: Codec) -> RunningJob:
        """Publish a stream to a topic as keyed messages. The job's result is the topic's messages."""
        messages = codec.encode(topic.conform(df), topic)
        return self.each_batch(
            messages, self.sending(topic), lambda: self.topics.read(topic)
        )

    def sending(self, topic: Topic) -> BatchHandler:
        """Return an idempotent handler that publishes each batch of messages once, even if it is retried."""

        def publish_batch(txn: Transaction, messages: DataFrame) -> None:
            if not self.topics.publish(topic, messages, delivery=self.delivery(txn)):
                _replay_into_state(messages)

        return publish_batch

    def late_limit(self, txn: Transaction) -> int:
        """Return the watermark, in milliseconds, at or before which Spark drops rows in this micro-batch.

        Spark does not expose it to ``foreachBatch``, but records it in the previous batch's offset log.
        """
        if not (batch_id := txn.marks["batch_id"]):
            return 0
        _, metadata, *_ = (
            (self._checkpoint / f"offsets/{batch_id - 1}").read_text().splitlines()
        )
        return json.loads(metadata)["batchWatermarkMs"]

    def delivery(self, txn: Transaction) -> DeliveryId:
        """Return the delivery ID of the micro-batch that ``txn`` belongs to."""
        query_id = json.loads((self._checkpoint / "metadata").read_text())["id"]
        return DeliveryId(query_id, txn.marks["batch_id"])

    def each_batch(
        self,
        df: DataFrame,
        handler: BatchHandler,
        result: Table | ResultProvider,
        view: str | None = None,
        output_mode: str = "append",
        closes_windows: bool = False,
    ) -> RunningJob:
        """Run ``handler`` on every micro-batch and commit its writes atomically, exactly once.

        ``result`` is the output table or a function that reads the output. If ``view`` is given, a
        temporary view of that name exposes the output table as of the latest batch. For
        ``closes_windows``, see :meth:`append`.
        """
        read_result = (
            (lambda: self.store.read(result)) if isinstance(result, Table) else result
        )
        last_committed_id = self.store.snapshot().marks.get("batch_id", -1)
        if last_committed_id >= 0 and not self._checkpoint.exists():
            raise RuntimeError(
                f"{self.target} holds output but no checkpoint; use a new target"
            )
        batch_lock = Lock()

        def refresh_view() -> None:
            if view:
                self.offer_view(result, view)

        def run_batch(batch: DataFrame, batch_id: int) -> None:
            if batch_id <= last_committed_id:
                _replay_into_state(batch)
                return
            start_time = time.monotonic()
            with batch_lock:
                with self.store.transaction() as txn:
                    txn.marks["batch_id"] = batch_id
                    handler(txn, batch)
                refresh_view()
            logger.info(
                "%s: committed batch %d in %.1f s",
                self.name,
                batch_id,
                time.monotonic() - start_time,
            )

        refresh_view()
        writer = df.writeStream.outputMode(output_mode).foreachBatch(run_batch)
        return self._start(writer, read_result, batch_lock, closes_windows)

    def _start(
        self,
        writer: DataStreamWriter,
        result: ResultProvider,
        batch_lock: Lock,
        closes_windows: bool = False,
    ) -> RunningJob:
        if self.mode is Mode.CONTINUOUS:
            writer = writer.trigger(
                processingTime=f"{self.trigger_every // MILLISECOND} milliseconds"
            )
        else:
            writer = writer.trigger(availableNow=True)
        with _query_start_lock, _temporary_conf_defaults(
            self.spark, self._default_settings(closes_windows)
        ):
            query = (
                writer.queryName(self.name)
                .option("checkpointLocation", str(self._checkpoint))
                .start()
            )
        return RunningJob(query, result, query.awaitTermination, batch_lock)

    def _default_settings(self, closes_windows: bool) -> dict[str, str]:
        settings = _COMMON_SETTINGS | self._own_settings
        if self.mode is not Mode.CONTINUOUS and not closes_windows:
            # A no-data micro-batch would only evict state, which the next run does anyway.
            settings["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
        # Adaptive query execution does not repartition state, so this partition count is permanent.
        settings["spark.sql.shuffle.partitions"] = str(
            get_shuffle_parallelism(self.spark)
        )
        if is_local(self.spark):
            return settings | _LOCAL_SETTINGS
        return (
            settings
            if self.spark.conf.get(_STATE_PROVIDER, None)
            else settings | CLUSTER_SETTINGS
        )


def make_append_handler(table: Table) -> BatchHandler:
    """Return a handler that appends each batch to ``table``."""
    return lambda txn, batch: txn.append(table, batch)


def _replay_into_state(batch: DataFrame) -> None:
    """Evaluate an already committed batch with a no-op write, since Spark's state store still needs its rows."""
    batch.write.format("noop").mode("append").save()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for unset session config keys, so that a starting query can copy them."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
