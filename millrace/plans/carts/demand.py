"""Item demand: the number of carts holding each item, currently and at the end of past windows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.columns import all_not_null, union_all
from millrace.functions.times import MINUTE, period_end
from millrace.operators.keyed import semi_join
from millrace.operators.windows import tumble
from millrace.plans.carts.deltas import (
    BALANCES,
    LINE,
    upsert_balances,
    read_cart_deltas,
    read_delta_streams,
    compute_line_balances,
    with_holding_changes,
    with_period_balances,
)
from millrace.schemas import Table
from millrace.sources.tables import ParquetTables
from millrace.storage.store import Transaction
from millrace.streaming.event_time import WatermarkAdvance, process_in_event_order
from millrace.streaming.job import Job, RunningJob
from millrace.streaming.totals import add_to_totals
from millrace.streaming.watermarks import NO_DELAY, EventTime, backlog_first

ITEM_DEMAND = Table(
    "item_demand",
    "item_id bigint, carts_holding bigint, units_held bigint, max_quantity bigint",
    key=("item_id",),
)
CARTS_BY_QUANTITY = Table(
    "carts_by_quantity",
    "item_id bigint, quantity bigint, carts bigint",
    key=("item_id", "quantity"),
)
DEMAND_HISTORY = Table(
    "demand_history",
    "item_id bigint, window_end timestamp_ntz, carts_holding bigint, units_held bigint",
)
DEMAND_TOTALS = Table(
    "demand_so_far",
    "item_id bigint, carts_holding bigint, units_held bigint",
    key=("item_id",),
)


def start_item_demand(job: Job, view: str = "item_demand") -> RunningJob:
    """Maintain each item's cart count, total units and maximum quantity in any one cart.

    A maximum cannot be recomputed from a retraction alone, so the job stores cart counts per item and
    quantity, and derives the totals for each batch's affected items from that small histogram.
    """
    deltas = read_cart_deltas(job.source.stream, identified=True).select(*LINE, "delta")
    return job.each_batch(deltas, _update_demand, ITEM_DEMAND, view)


def _update_demand(tables: Transaction, deltas: DataFrame) -> None:
    count_changes = (
        upsert_balances(tables, compute_line_balances(deltas))
        .selectExpr(
            "item_id", "stack(2, old_quantity, -1, quantity, 1) AS (level, carts)"
        )
        .where("level > 0")
        .groupBy("item_id", F.col("level").alias("quantity"))
        .agg(F.sum("carts").alias("carts"))
    )
    updated_counts = add_to_totals(tables, CARTS_BY_QUANTITY, count_changes)
    # Zero counts are deleted from the table; union them back in so that an item with no carts aggregates to 0.
    counts = semi_join(
        tables.read(CARTS_BY_QUANTITY), updated_counts, ["item_id"]
    ).unionByName(CARTS_BY_QUANTITY.conform(updated_counts.where("carts = 0")))
    totals = counts.groupBy("item_id").agg(
        F.sum("carts").alias("carts_holding"),
        F.expr("sum(carts * quantity) AS units_held"),
        F.expr("max(quantity) FILTER (WHERE carts > 0) AS max_quantity"),
    )
    tables.upsert(ITEM_DEMAND, totals, delete_where=F.col("carts_holding") == 0)


def item_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cart count and units per item, based on the final cart state."""
    return start_item_demand(Job.once(spark, data_dir)).finish()


def compute_demand_changes(
    deltas: DataFrame, opening_balances: DataFrame, size: timedelta
) -> DataFrame:
    """Compute the change in each item's cart count and units per window, starting from ``opening_balances``.

    Opening balances have a null window, so they sort first.
    """
    net_deltas = tumble(size).aggregate(
        deltas, "proc_time", F.sum("delta").alias("net"), by=LINE
    )
    window_balances = with_period_balances(
        union_all([net_deltas, opening_balances.withColumnRenamed("balance", "net")]),
        "window_end",
    )
    return (
        with_holding_changes(window_balances.where(all_not_null("window_end")))
        .groupBy("item_id", "window_end")
        .agg(
            F.sum("lines_change").alias("carts_holding"),
            F.sum("units_change").alias("units_held"),
        )
    )


def demand_per_window(changes: DataFrame) -> DataFrame:
    """Return each item's cart count and units at the end of every window in which it has a delta.

    A running sum of the changes accounts for idle carts without forward-filling them into every window.
    A change row with a null window holds the item's opening demand.
    """
    item_window = Window.partitionBy("item_id").orderBy("window_end")
    running_totals = {
        column: F.sum(column).over(item_window)
        for column in ("carts_holding", "units_held")
    }
    return changes.withColumns(running_totals).where(all_not_null("window_end"))


@backlog_first
def start_demand_history(
    job: Job, size: timedelta = 10 * MINUTE, slack: timedelta = NO_DELAY
) -> RunningJob:
    """Append the demand for items with deltas in a window, once both streams have passed the window's end."""

    def close_windows(advance: WatermarkAdvance) -> None:
        txn = advance.tables
        is_closed = advance.passed(period_end("proc_time", size))
        deltas = advance.rows.where(is_closed)
        opening_balances = add_to_totals(
            txn, BALANCES, compute_line_balances(deltas)
        ).selectExpr(*LINE, "old_balance AS balance")
        changes = txn.cache(compute_demand_changes(deltas, opening_balances, size))
        batch_totals = changes.groupBy("item_id").agg(
            F.sum("carts_holding").alias("carts_holding"),
            F.sum("units_held").alias("units_held"),
        )
        opening_demand = add_to_totals(txn, DEMAND_TOTALS, batch_totals).selectExpr(
            "item_id",
            "old_carts_holding AS carts_holding",
            "old_units_held AS units_held",
        )
        txn.append(
            DEMAND_HISTORY, demand_per_window(union_all([changes, opening_demand]))
        )
        advance.hold(advance.rows.where(~is_closed))

    streams = read_delta_streams(job.source.stream, identified=True)
    return process_in_event_order(
        job,
        streams,
        EventTime("proc_time", slack),
        close_windows,
        DEMAND_HISTORY,
        window=size,
    )


def item_demand_history(
    spark: SparkSession, data_dir: str, *, size: timedelta = 10 * MINUTE
) -> DataFrame:
    """Return the number of carts holding each item at the end of each window (10 minutes by default)."""
    deltas = read_cart_deltas(ParquetTables(spark, data_dir).read, identified=True)
    return demand_per_window(
        compute_demand_changes(deltas, BALANCES.empty(spark), size)
    )
