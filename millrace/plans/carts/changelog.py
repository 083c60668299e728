"""Cart changelogs, emitted per delta or as hourly net changes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import shop
from millrace.functions.columns import union_all
from millrace.functions.times import HOUR, from_micros, micros, period_index
from millrace.operators.changelog import change_rows
from millrace.operators.ordered import OrderedRows, running_sum
from millrace.plans.carts.deltas import (
    BALANCES,
    DELTA_ORDER,
    LINE,
    read_cart_deltas,
    read_delta_streams,
    with_period_balances,
)
from millrace.plans.carts.state import CART_STATE
from millrace.schemas import Table
from millrace.storage.scratch import materialize
from millrace.storage.store import Snapshot
from millrace.streaming.event_time import WatermarkAdvance, process_in_event_order
from millrace.streaming.job import Job, Mode, RunningJob
from millrace.streaming.totals import add_to_totals
from millrace.streaming.watermarks import NO_DELAY, EventTime, backlog_first

_CHANGE_COLUMNS = "delta_no bigint, op string, quantity bigint, proc_time timestamp_ntz"

CART_CHANGES = Table("cart_changes", f"{shop.LINE_COLUMNS}, {_CHANGE_COLUMNS}")
LINE_CHANGELOG_STATE = Table(
    "line_progress", f"{shop.LINE_COLUMNS}, deltas bigint, balance bigint", key=LINE
)
COUNT_CHANGES = Table("count_changes", f"cart_id bigint, {_CHANGE_COLUMNS}")
CART_CHANGELOG_STATE = Table(
    "cart_progress", "cart_id bigint, deltas bigint, balance bigint", key=("cart_id",)
)
NET_CHANGES = Table(
    "net_changes",
    f"batch_start timestamp_ntz, {shop.LINE_COLUMNS}, change_kind string, old_quantity bigint, new_quantity bigint",
)


def deltas_to_changelog(
    deltas: DataFrame, key_cols: Sequence[str], prior_state: DataFrame | None = None
) -> DataFrame:
    """Convert each delta to changelog operations on a table of positive balances keyed by ``key_cols``.

    ``prior_state`` holds each key's previous ``deltas`` count and ``balance``.
    Its rows have a null timestamp, so they sort first and seed the running sums.
    """
    increments = deltas.withColumn("deltas", F.lit(1))
    if prior_state is not None:
        increments = union_all(
            [increments, prior_state.withColumnRenamed("balance", "delta")]
        )
    ordered = OrderedRows.of(
        increments,
        key_cols,
        DELTA_ORDER,
        sized_by=None if prior_state is None else deltas,
    )
    running_totals = ordered.scan(
        delta_no=running_sum("deltas"), balance=running_sum("delta")
    ).where("proc_time IS NOT NULL")

    def to_row_image(balance: Column) -> Column:
        return F.when(balance > 0, F.struct(balance.alias("quantity")))

    before = to_row_image(F.col("balance") - F.col("delta"))
    after = to_row_image(F.col("balance"))
    return change_rows(
        running_totals.rows, [*key_cols, "delta_no", "proc_time"], before, after
    )


def _start_changelog(
    job: Job,
    streams: Sequence[DataFrame],
    changelog_table: Table,
    state_table: Table,
    wait_for_order: bool,
    slack: timedelta,
) -> RunningJob:
    def append_changes(advance: WatermarkAdvance) -> None:
        txn = advance.tables
        is_ready = advance.passed("proc_time") if wait_for_order else F.lit(True)
        deltas = advance.rows.where(is_ready)
        batch_totals = deltas.groupBy(*state_table.key).agg(
            F.count("*").alias("deltas"), F.sum("delta").alias("balance")
        )
        prior_state = (
            txn.lookup(state_table, batch_totals) if txn.holds(state_table) else None
        )
        txn.append(
            changelog_table, deltas_to_changelog(deltas, state_table.key, prior_state)
        )
        advance.hold(advance.rows.where(~is_ready))
        if not advance.ended:
            add_to_totals(txn, state_table, batch_totals)

    return process_in_event_order(
        job,
        streams,
        EventTime("proc_time", slack),
        append_changes,
        changelog_table,
        admit_late=True,
    )


@backlog_first
def start_cart_changelog(
    job: Job, wait_for_order: bool = False, slack: timedelta = NO_DELAY
) -> RunningJob:
    """Append each delta's changes as it arrives. Deltas within a batch or in the backlog are sorted first.

    With ``wait_for_order``, a delta is buffered until either stream is ``slack`` past its timestamp, so that
    out-of-order deltas can still be sorted before it. In both modes, replaying the changelog yields the cart state.
    """
    return _start_changelog(
        job,
        read_delta_streams(job.source.stream),
        CART_CHANGES,
        LINE_CHANGELOG_STATE,
        wait_for_order,
        slack,
    )


def cart_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cart state changelog: inserts, updates with retractions, and deletes, one change per delta."""
    return start_cart_changelog(Job.once(spark, data_dir)).finish()


@backlog_first
def start_count_changelog(job: Job) -> RunningJob:
    """Append changes to each cart's add count as events arrive. The count is written as ``quantity``.

    A cart's first add is an insert. Each subsequent add retracts the old count and emits the new one.
    """
    add_events, _ = read_delta_streams(job.source.stream)
    return _start_changelog(
        job,
        [add_events.drop("item_id")],
        COUNT_CHANGES,
        CART_CHANGELOG_STATE,
        False,
        NO_DELAY,
    )


def items_per_cart_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running add count per cart as inserts and updates with retractions, one change per add."""
    return start_count_changelog(Job.once(spark, data_dir)).finish()


def balances_per_period(
    deltas: DataFrame, snapshot: Snapshot, length: timedelta
) -> DataFrame:
    """Return the closing ``balance`` and ``quantity``, plus ``old_quantity``, for each line and ``period`` with a delta.

    All periods are computed in one pass, so balances are read from ``snapshot`` once regardless of backlog size.
    """
    net_deltas = deltas.groupBy(
        *LINE, period_index("proc_time", length).alias("period")
    ).agg(F.sum("delta").alias("net"))
    # Opening balances have a null period, so they sort first.
    opening_balances = snapshot.lookup(BALANCES, net_deltas).withColumnRenamed(
        "balance", "net"
    )
    period_balances = with_period_balances(
        union_all([net_deltas, opening_balances]), "period"
    ).where("period IS NOT NULL")
    return period_balances.selectExpr(
        *LINE,
        "period",
        "balance",
        "greatest(balance, 0) AS quantity",
        "greatest(balance - net, 0) AS old_quantity",
    )


def merge_cart_batches(job: Job, length: timedelta = HOUR) -> DataFrame:
    """Merge the deltas into the stored cart state one period at a time, and return all periods' net changes.

    Each period is one commit, and a run resumes after the last committed period. The latest period may
    be incomplete, so only a final run applies it.
    """
    snapshot = job.store.snapshot()
    deltas = read_cart_deltas(job.source.read)
    if "applied_until" in snapshot.marks:
        deltas = deltas.where(
            F.col("proc_time") >= from_micros(snapshot.marks["applied_until"])
        )
    balances = materialize(
        balances_per_period(deltas, snapshot, length), partition_by="period"
    )
    periods = sorted(
        row.period for row in balances.select("period").distinct().collect()
    )
    change_kind = F.expr(
        "CASE WHEN old_quantity = 0 THEN 'insert' WHEN quantity = 0 THEN 'delete' ELSE 'update' END"
    )

    for period in periods if job.mode is Mode.FINAL else periods[:-1]:
        batch_df = balances.where(F.col("period") == period)
        changed_lines = batch_df.where("quantity != old_quantity")
        change_cols = {
            "batch_start": from_micros(period * micros(length)),
            "change_kind": change_kind,
            "new_quantity": F.col("quantity"),
        }
        with job.store.transaction() as txn:
            txn.upsert(BALANCES, batch_df, delete_where=F.col("balance") == 0)
            txn.upsert(CART_STATE, changed_lines, delete_where=F.col("quantity") == 0)
            txn.append(NET_CHANGES, changed_lines.withColumns(change_cols))
            txn.marks["applied_until"] = (period + 1) * micros(length)
    return job.store.read(NET_CHANGES)


def cart_changelog_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes that each hour's deltas apply to the stored cart state."""
    return merge_cart_batches(Job.once(spark, data_dir))
