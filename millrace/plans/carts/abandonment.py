"""Abandonment alerts for non-empty carts that exceed an inactivity timeout."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.columns import union_all
from millrace.functions.times import MINUTE, interval, period_index, to_micros
from millrace.operators.keyed import semi_join
from millrace.plans.carts.deltas import (
    BALANCES,
    LINE,
    read_delta_streams,
    compute_line_balances,
    with_holding_changes,
    with_period_balances,
)
from millrace.schemas import Table
from millrace.streaming.event_time import WatermarkAdvance, process_in_event_order
from millrace.streaming.job import Job, RunningJob
from millrace.streaming.totals import add_to_totals
from millrace.streaming.watermarks import NO_DELAY, EventTime, backlog_first

ALERTS = Table(
    "alerts",
    "cart_id bigint, idle_since timestamp_ntz, line_count bigint, units bigint",
)
PENDING_CARTS = Table("waiting_carts", f"{ALERTS.ddl}, first_action timestamp_ntz")


def aggregate_activity_periods(
    deltas: DataFrame, opening_balances: DataFrame, idle: timedelta
) -> DataFrame:
    """Return each cart's ``first_action``, last action (``idle_since``) and closing totals per period of length ``idle``.

    Only the last action in such a period can be followed by a long enough gap to time out. Deltas are
    therefore pre-aggregated per line and period, which leaves few rows even for the most active cart.
    """
    period_deltas = deltas.groupBy(
        *LINE, period_index("proc_time", idle).alias("period")
    ).agg(
        F.sum("delta").alias("net"),
        F.min("proc_time").alias("first_action"),
        F.max("proc_time").alias("idle_since"),
    )
    # Opening balances have a null period, so they sort first.
    period_deltas = union_all(
        [period_deltas, opening_balances.withColumnRenamed("balance", "net")]
    )
    changes = (
        with_holding_changes(with_period_balances(period_deltas, "period"))
        .groupBy("cart_id", "period")
        .agg(
            F.sum("lines_change").alias("lines_change"),
            F.sum("units_change").alias("units_change"),
            F.min("first_action").alias("first_action"),
            F.max("idle_since").alias("idle_since"),
        )
    )
    cart_window = Window.partitionBy("cart_id").orderBy("period")
    running_totals = {
        "line_count": F.sum("lines_change").over(cart_window),
        "units": F.sum("units_change").over(cart_window),
    }
    return PENDING_CARTS.conform(
        changes.withColumns(running_totals).where("period IS NOT NULL")
    )


@backlog_first
def start_abandoned_carts(
    job: Job, idle: timedelta = 30 * MINUTE, slack: timedelta = NO_DELAY
) -> RunningJob:
    """Append an alert whenever a non-empty cart has been inactive for ``idle``.

    A cart's latest activity period is buffered in a state table until the watermark passes its deadline.
    Any row from either stream can advance the watermark. Deadlines after the end of the input emit no alert.
    """

    def emit_alerts(advance: WatermarkAdvance) -> None:
        txn = advance.tables
        is_ready = advance.passed("proc_time")
        deltas = advance.rows.where(is_ready)
        balances = semi_join(
            txn.read(BALANCES), deltas.select("cart_id").distinct(), ["cart_id"]
        )
        activity_periods = aggregate_activity_periods(
            deltas, balances, idle
        ).unionByName(txn.read(PENDING_CARTS))

        next_action = F.lead("first_action").over(
            Window.partitionBy("cart_id").orderBy("idle_since")
        )
        with_deadlines = activity_periods.withColumns(
            {
                "next_action": next_action,
                "deadline": F.col("idle_since") + interval(idle),
            }
        )
        candidates = advance.shared(
            with_deadlines.where(
                "line_count > 0 AND (next_action IS NULL OR next_action > deadline)"
            )
        )
        is_expired = (
            to_micros("deadline") <= F.lit(advance.newest_time())
            if advance.ended
            else advance.passed("deadline")
        )
        txn.append(ALERTS, candidates.where(is_expired))
        advance.hold(advance.rows.where(~is_ready))
        if not advance.ended:
            txn.replace(PENDING_CARTS, candidates.where(~is_expired))
            add_to_totals(txn, BALANCES, compute_line_balances(deltas))

    streams = read_delta_streams(job.source.stream, identified=True)
    return process_in_event_order(
        job,
        streams,
        EventTime("proc_time", slack),
        emit_alerts,
        ALERTS,
        admit_late=True,
    )


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each time a non-empty cart was inactive for 30 minutes."""
    return start_abandoned_carts(Job.once(spark, data_dir)).finish()
