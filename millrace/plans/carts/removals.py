"""Cart removal analysis: removals from empty lines, FIFO hold times and quick undos."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import shop
from millrace.functions.columns import union_all
from millrace.functions.times import MINUTE, millis_between
from millrace.operators.ordered import (
    OrderedRows,
    row_position,
    running_min,
    running_sum,
)
from millrace.operators.patterns import PairPattern
from millrace.plans.carts.deltas import (
    DELTA_ORDER,
    LINE,
    read_cart_deltas,
    read_delta_streams,
)
from millrace.schemas import Table
from millrace.sources.tables import ParquetTables
from millrace.streaming.event_time import WatermarkAdvance, process_in_event_order
from millrace.streaming.job import Job, RunningJob
from millrace.streaming.pair_matches import emit_finalized_matches
from millrace.streaming.watermarks import NO_DELAY, EventTime, backlog_first

QUICK_UNDOS = Table(
    "quick_undos",
    f"{shop.LINE_COLUMNS}, added_at timestamp_ntz, removed_at timestamp_ntz",
)
REPLAYED_LINES = Table(
    "replayed_lines",
    f"{shop.LINE_COLUMNS}, refused_count bigint, first_refused_at timestamp_ntz, quantity bigint, plain_sum bigint",
    key=LINE,
)


def replay_lines(deltas: DataFrame, previous_state: DataFrame) -> DataFrame:
    """Count the removals that arrived while each line was empty, and compute its quantity with those rejected.

    A removal is rejected exactly when it takes the raw balance to a new minimum below 0, so the rejected
    count is the magnitude of the lowest negative balance. The replay resumes from ``previous_state``,
    whose rows have no timestamp and therefore sort first.
    """
    combined = union_all(
        [deltas, previous_state.withColumnRenamed("plain_sum", "delta")]
    )
    replayed = (
        OrderedRows.of(combined, LINE, DELTA_ORDER)
        .scan(balance=running_sum("delta"))
        .rows
    )
    lines = replayed.groupBy(*LINE).agg(
        F.expr("greatest(max(refused_count), -min(balance), 0) AS refused_count"),
        F.expr(
            "coalesce(min(first_refused_at), min(proc_time) FILTER (WHERE balance < 0)) AS first_refused_at"
        ),
        F.sum("delta").alias("plain_sum"),
    )
    return REPLAYED_LINES.conform(
        lines.withColumn("quantity", F.expr("plain_sum + refused_count"))
    )


@backlog_first
def start_unbacked_removals(job: Job, slack: timedelta = NO_DELAY) -> RunningJob:
    """Replay each delta once both streams' watermarks have passed it. The result is the lines with a rejected removal.

    Empty lines with no rejected removals are not stored.
    """

    def replay_batch(advance: WatermarkAdvance) -> None:
        txn = advance.tables
        is_finalized = advance.passed("proc_time")
        deltas = advance.rows.where(is_finalized)
        previous_state = txn.cache(
            txn.lookup(REPLAYED_LINES, deltas.select(*LINE).distinct())
        )
        is_empty = F.expr("plain_sum = 0 AND refused_count = 0")
        txn.upsert(
            REPLAYED_LINES, replay_lines(deltas, previous_state), delete_where=is_empty
        )
        advance.hold(advance.rows.where(~is_finalized))

    def read_lines_with_rejections() -> DataFrame:
        return job.store.read(REPLAYED_LINES).where("refused_count > 0")

    streams = read_delta_streams(job.source.stream, identified=True)
    return process_in_event_order(
        job,
        streams,
        EventTime("proc_time", slack),
        replay_batch,
        read_lines_with_rejections,
    )


def cart_unbacked_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cart lines with removals that arrived while the line was empty."""
    deltas = read_cart_deltas(ParquetTables(spark, data_dir).read, identified=True)
    return replay_lines(deltas, REPLAYED_LINES.empty(spark)).where("refused_count > 0")


def compute_hold_times(deltas: DataFrame) -> DataFrame:
    """Return one row per added unit, matched to its removal (if any) in FIFO order.

    The *n*-th accepted removal matches the *n*-th add. Rejected removals are those that take the balance
    to a new minimum below 0, so both sequence numbers derive from running aggregates and no queue is needed.
    """
    replayed = (
        OrderedRows.of(deltas, LINE, DELTA_ORDER)
        .scan(delta_no=row_position(), balance=running_sum("delta"))
        .following_order_of("delta_no")
        .scan(lowest_before=running_min("balance", inclusive=False))
        .where("balance >= least(lowest_before, 0)")
    )
    cumulative_adds = "(delta_no + balance) div 2"
    accepted_removals = "(delta_no - balance) div 2 + least(lowest_before, 0)"
    units = replayed.rows.groupBy(
        *LINE,
        F.expr(f"IF(is_removal, {accepted_removals}, {cumulative_adds}) AS add_no"),
    ).agg(
        F.min("proc_time").alias("added_at"),
        F.expr("max(proc_time) FILTER (WHERE is_removal) AS removed_at"),
    )
    return units.withColumn("held_ms", millis_between("added_at", "removed_at"))


def cart_hold_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how long each added unit stayed in its cart."""
    return compute_hold_times(
        read_cart_deltas(ParquetTables(spark, data_dir).read, identified=True)
    )


def _is_undo(add: Column, removal: Column) -> Column:
    return (
        ~add["is_removal"]
        & removal["is_removal"]
        & (add["item_id"] == removal["item_id"])
    )


@backlog_first
def start_quick_undos(
    job: Job, within: timedelta = MINUTE, slack: timedelta = NO_DELAY
) -> RunningJob:
    """Append each add event where the cart's next action removes the same item less than ``within`` later."""
    pattern = PairPattern(
        ["cart_id"],
        "proc_time",
        ["is_removal", "item_id"],
        within,
        _is_undo,
        can_chain=False,
    )

    def append_matches(advance: WatermarkAdvance) -> None:
        undos = emit_finalized_matches(advance, pattern).selectExpr(
            "cart_id",
            "first.item_id",
            "first.proc_time AS added_at",
            "second.proc_time AS removed_at",
        )
        advance.tables.append(QUICK_UNDOS, undos)

    streams = [
        stream.drop("delta")
        for stream in read_delta_streams(job.source.stream, identified=True)
    ]
    return process_in_event_order(
        job, streams, EventTime("proc_time", slack), append_matches, QUICK_UNDOS
    )


def cart_quick_undo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the add events undone by the cart's next action within a minute."""
    return start_quick_undos(Job.once(spark, data_dir)).finish()
