"""Run the enrichment as Spark stream-stream joins, which emit a row as soon as all matching sides have arrived.

Backlog and live rows use the same code path at any volume. Adaptive query execution cannot split a stateful join,
so join keys are salted. Up to the latest item stored when the job first starts, each key's salt count is based on
measured skew. After that any key may become hot, so the few tax statuses are spread across the whole cluster, and
each brand across at least ``brand_salts`` tasks. Join state is keyed by salt, so the salting is fixed across restarts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from millrace import shop
from millrace.formats.codec import Codec, extract_topic_rows
from millrace.functions.columns import union_all
from millrace.functions.times import MINUTE, clock_time, to_micros
from millrace.plans.enrichment.sides import (
    SIDE_TABLES,
    SaltingByKey,
    JoinSides,
    build_item_salting,
)
from millrace.plans.messages import stream_topics
from millrace.schemas import Table
from millrace.session import get_shuffle_parallelism
from millrace.streaming.job import (
    Job,
    Mode,
    ResultProvider,
    RunningJob,
    BatchHandler,
    make_append_handler,
)
from millrace.streaming.watermarks import EventTime, capture_late_rows

# How far a row's recorded arrival time may lag the latest one read from the slowest stream.
ARRIVAL_WATERMARK_DELAY = MINUTE
# The equivalent watermark delay for producer-assigned message timestamps.
MAX_OUT_OF_ORDERNESS = 10 * MINUTE
BRAND_SALTS = 8

# Up to five operators keep a RocksDB instance per partition, and each would preallocate megabytes of unused disk.
_STATE_SETTINGS = {"spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false"}
# Tracking the state row count, used only for the ``numRowsTotal`` metric, costs a lookup on every write and delete.
# That is worthwhile while a job's state can keep growing, but not for its final run.
_FINAL_STATE_SETTINGS = _STATE_SETTINGS | {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
}


@dataclass(frozen=True)
class JoinInput:
    """A job's watermarked ``streams`` and their ``salting``, with methods to write the join output to a sink.

    ``arrivals`` holds each input row's identifier and timestamp. Rows behind the watermark go to the ``late_rows`` table.
    """

    job: Job
    streams: JoinSides
    salting: SaltingByKey
    arrivals: DataFrame
    emits_unmatched: bool = False

    @classmethod
    def of_tables(
        cls,
        job: Job,
        watermark_delay: timedelta,
        brand_salts: int,
        tables: Sequence[Table] = SIDE_TABLES,
        emits_unmatched: bool = False,
    ) -> JoinInput:
        add_watermark = (
            EventTime.declare_with_end if emits_unmatched else EventTime.declare
        )
        streams = [job.source.stream(table) for table in tables]
        watermarked = (
            add_watermark(EventTime(time_col, watermark_delay), job, df, time_col)
            for df, time_col in JoinSides.of(*streams).with_times()
        )
        arrivals = (
            df.select(
                F.lit(table.name).alias("stream"),
                "msg_id",
                F.col("proc_time").alias("time"),
            )
            for table, df in zip(tables, streams)
        )
        salting = _resolve_salting(
            job, lambda: JoinSides.open(job.source.read, tables), brand_salts
        )
        return cls(
            job, JoinSides(*watermarked), salting, union_all(arrivals), emits_unmatched
        )

    @classmethod
    def of_messages(
        cls,
        job: Job,
        messages: Table,
        codec: Codec,
        watermark_delay: timedelta,
        brand_salts: int,
    ) -> JoinInput:
        """Read the three topics' valid messages, watermarking by message time and deduplicating redeliveries."""
        topics = [shop.TOPIC_OF_TABLE[table] for table in SIDE_TABLES]

        def decode(raw: DataFrame) -> JoinSides:
            decoded = (
                extract_topic_rows(
                    codec.decode(raw.where(F.col("topic") == topic.name), topic),
                    topic,
                    *shop.MESSAGE_POSITION,
                )
                for topic in topics
            )
            renames = {"msg_offset": "msg_id", "msg_time": "proc_time"}
            return JoinSides.of(*(df.withColumnsRenamed(renames) for df in decoded))

        def deduplicate(df: DataFrame, time_col: str) -> DataFrame:
            dedup_keys = df.columns[: len(shop.MESSAGE_POSITION)]
            return (
                EventTime(time_col, watermark_delay)
                .declare(job, df, time_col)
                .dropDuplicates(dedup_keys)
                .drop("partition_no")
            )

        stream = stream_topics(job.source, messages, *topics)
        watermarked = JoinSides(
            *(deduplicate(df, time_col) for df, time_col in decode(stream).with_times())
        )
        salting = _resolve_salting(
            job, lambda: decode(job.source.read(messages)), brand_salts
        )
        return cls(
            job,
            watermarked,
            salting,
            stream.select(*shop.MESSAGE_ID, F.col("msg_time").alias("time")),
        )

    def append(
        self, joined: DataFrame, table: Table, view: str | None = None
    ) -> RunningJob:
        return self._start(
            table.conform(joined), make_append_handler(table), table, view
        )

    def publish(self, joined: DataFrame, codec: Codec) -> RunningJob:
        """Publish the rows to the ``enriched_items`` topic, keyed by item id. The result is the topic's messages."""
        topic = shop.ENRICHED_ITEMS_TOPIC
        messages = codec.encode(topic.conform(joined), topic)
        return self._start(
            messages, self.job.sending(topic), lambda: self.job.topics.read(topic)
        )

    def _start(
        self,
        output: DataFrame,
        write_batch: BatchHandler,
        result: Table | ResultProvider,
        view: str | None = None,
    ) -> RunningJob:
        stream, handler = capture_late_rows(
            self.job, output, write_batch, self.arrivals, F.col("time")
        )
        job = self.job.with_settings(
            _FINAL_STATE_SETTINGS if self.job.mode is Mode.FINAL else _STATE_SETTINGS
        )
        return job.each_batch(
            stream, handler, result, view, closes_windows=self.emits_unmatched
        )


def _resolve_salting(
    job: Job, read_backlog: Callable[[], JoinSides], brand_salts: int
) -> SaltingByKey:
    def compute_salt_config() -> dict:
        min_salts = {
            "brand_id": brand_salts,
            "tax_status_id": get_shuffle_parallelism(job.spark),
        }
        sides = read_backlog()
        observation = Observation()
        item_time = F.col("item_time")
        # Ignore future-dated items so they do not extend the measured time range.
        measured_until = to_micros(
            F.max(F.when(item_time <= clock_time(), item_time))
        ).alias("measured_until")
        hot_keys = sides._replace(
            items=sides.items.observe(observation, measured_until)
        ).hot_keys()
        return {"hot_keys": hot_keys, "least": min_salts, **observation.get}

    return build_item_salting(**job.remember("salts", compute_salt_config))
