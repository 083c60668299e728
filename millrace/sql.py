"""Spark SQL over the shop's tables, as a batch query or a continuous ``INSERT INTO ... SELECT``.

Statements can use ``floor_time(time, unit)`` and the table-valued functions ``tumble(time, size)``,
``hop(time, slide, size)`` and ``cumulate(time, step, size)``. These return one row per window containing
the timestamp, with ``window_start``, ``window_end`` and ``window_time``::

    SELECT window_start, count(url) AS views
    FROM pageviews, LATERAL hop(proc_time, INTERVAL 5 SECONDS, INTERVAL 10 SECONDS)
    GROUP BY window_start
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import shop
from millrace.formats.codec import Codec
from millrace.plans.messages import DECLARED_AVRO, insert_into_topics
from millrace.schemas import Table, Topic
from millrace.sources.tables import Source
from millrace.sources.topics import TopicTables
from millrace.streaming.job import Job, RunningJob

RESULT_TABLE = "result"

_MICROSECOND = "INTERVAL 1 MICROSECOND"


def select(source: Source, statement: str, streaming: bool = False) -> DataFrame:
    """Run ``statement``, registering the source tables it references as batch or streaming temporary views.

    A topic source also exposes the sink topics ``enriched_items`` and ``merged_cart_actions``.
    """
    register_functions(source.spark)
    tokens = set(re.findall(r"\w+", statement.lower()))
    for table in (
        (*shop.INPUT_TABLES, *shop.SINK_TOPICS)
        if isinstance(source, TopicTables)
        else shop.INPUT_TABLES
    ):
        if table.name in tokens:
            (
                source.stream(table) if streaming else source.read(table)
            ).createOrReplaceTempView(table.name)
    return source.spark.sql(statement)


def insert_into_table(
    job: Job,
    statement: str,
    key_columns: Sequence[str] = (),
    delete_where: str | None = None,
    changelog: bool = False,
) -> RunningJob:
    """Run ``statement`` as a streaming query and write its output to the job's ``result`` table.

    Rows are appended by default. For an aggregation, pass the grouping keys as ``key_columns`` to upsert, and pass
    any ``HAVING`` condition negated as ``delete_where``, so that groups that no longer qualify are deleted.
    With ``changelog``, the aggregation's inserts, updates and deletes are also written to ``result_changes``.
    """
    df = select(job.source, statement, streaming=True)
    table = replace(Table.like(RESULT_TABLE, df), key=tuple(key_columns))
    if key_columns:
        return job.upsert(
            df,
            table,
            F.expr(delete_where) if delete_where else None,
            changelog=changelog,
        )
    return job.extend(df, table)


def insert_into_topic(
    job: Job, statement: str, topic: Topic, codec: Codec = DECLARED_AVRO
) -> RunningJob | DataFrame:
    """Publish the result of ``statement``: as a stream if it reads a table, as a batch if it only lists ``VALUES``."""
    df = select(job.source, statement, streaming=True)
    return (
        job.publish(df, topic, codec)
        if df.isStreaming
        else insert_into_topics(job, {topic: df}, codec)
    )


def register_functions(spark: SparkSession) -> None:
    """Register the time functions in this session. Catalyst inlines them, so they cost no more than built-ins."""
    _define_function(
        spark, "floor_time", ["unit"], f"TIMESTAMP_NTZ RETURN {_floor_time_sql('unit')}"
    )
    _define_window_function(
        spark,
        "tumble",
        ["size"],
        count="1",
        start=_floor_time_sql("size"),
        length="size",
    )
    _define_window_function(
        spark,
        "hop",
        ["slide", "size"],
        count="size div slide",
        start=f"{_floor_time_sql('slide')} - slide * n",
        length="size",
    )
    remaining_steps = f"size div step - (time - {_floor_time_sql('size')}) div step"
    _define_window_function(
        spark,
        "cumulate",
        ["step", "size"],
        count=remaining_steps,
        start=_floor_time_sql("size"),
        length="size - step * n",
    )


def _floor_time_sql(unit: str) -> str:
    epoch_micros = f"(time - TIMESTAMP_NTZ '1970-01-01 00:00:00') div {_MICROSECOND}"
    return f"(time - {_MICROSECOND} * pmod({epoch_micros}, {unit} div {_MICROSECOND}))"


def _define_window_function(
    spark: SparkSession,
    name: str,
    interval_params: list[str],
    count: str,
    start: str,
    length: str,
) -> None:
    """Register a function that returns ``count`` windows. ``start`` and ``length`` may use the window index ``n``."""
    end = f"{start} + ({length})"
    step_param = interval_params[0]
    checked_count = f"""CASE WHEN {step_param} * (size div {step_param}) != size
                             THEN raise_error('the size of a window must be a multiple of its {step_param}')
                             WHEN time IS NOT NULL THEN {count} END"""
    windows = f"transform(sequence(0, {checked_count} - 1), n -> ({start}, {end}, {end} - INTERVAL 1 MILLISECOND))"
    schema = "window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, window_time TIMESTAMP_NTZ"
    _define_function(
        spark,
        name,
        interval_params,
        f"TABLE ({schema}) RETURN SELECT inline({windows})",
    )


def _define_function(
    spark: SparkSession, name: str, interval_params: list[str], definition: str
) -> None:
    parameters = ", ".join(
        [
            "time TIMESTAMP_NTZ",
            *(f"{param} INTERVAL DAY TO SECOND" for param in interval_params),
        ]
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURNS {definition}"
    )
