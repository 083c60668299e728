"""Current cart contents, maintained incrementally from deltas. Results do not depend on ordering or batching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import shop
from millrace.functions.columns import union_all
from millrace.plans.carts.actions import (
    DELTA_TOPICS,
    ITEMS_PER_CART,
    to_cart_actions,
    count_adds,
    decode_deltas,
)
from millrace.plans.carts.deltas import (
    LINE,
    upsert_balances,
    read_cart_deltas,
    compute_line_balances,
)
from millrace.plans.messages import registered_avro, stream_topics
from millrace.schemas import Table
from millrace.storage.store import Snapshot, Transaction
from millrace.streaming.job import Job, RunningJob
from millrace.streaming.totals import add_to_totals

CART_STATE = Table("cart_state", f"{shop.LINE_COLUMNS}, quantity bigint", key=LINE)


def start_cart_state(
    job: Job,
    cart_id: int | None = None,
    view: str = "cart_state",
    changelog: bool = False,
) -> RunningJob:
    """Maintain a table and view of cart contents, optionally filtered to ``cart_id``.

    A line whose quantity drops to 0 or below is deleted from the table, but its balance stays in Spark's state store.
    With ``changelog``, each batch's net changes are also written to the ``cart_state_changes`` table.
    """
    deltas = read_cart_deltas(job.source.stream)
    if cart_id is not None:
        deltas = deltas.where(F.col("cart_id") == cart_id)
    lines = compute_line_balances(deltas).withColumnRenamed("balance", "quantity")
    return job.upsert(
        lines,
        CART_STATE,
        delete_where=F.col("quantity") <= 0,
        view=view,
        changelog=changelog,
    )


def cart_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items and quantities in every cart."""
    return start_cart_state(Job.once(spark, data_dir)).finish()


def start_one_cart_state(
    job: Job, cart_id: int = 1234, view: str = "one_cart_state", changelog: bool = False
) -> RunningJob:
    """Maintain a table and view of the contents of ``cart_id``. Other carts' deltas are filtered out at the source."""
    return start_cart_state(job, cart_id, view, changelog)


def cart_state_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items and quantities in a single cart."""
    return start_one_cart_state(Job.once(spark, data_dir)).finish()


def _update_state(txn: Transaction, deltas: DataFrame) -> None:
    txn.upsert(
        CART_STATE,
        upsert_balances(txn, compute_line_balances(deltas)),
        delete_where=F.col("quantity") == 0,
    )


def start_cart_state_from_messages(job: Job) -> RunningJob:
    """Maintain the cart state table directly from the raw Avro topics, deduplicating redelivered messages."""

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        _update_state(txn, decode_deltas(txn, batch, registered_avro(job.source)))

    return job.each_batch(
        stream_topics(job.source, shop.AVRO_MESSAGES, *DELTA_TOPICS),
        process_batch,
        CART_STATE,
    )


def cart_state_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items and quantities in every cart, computed from the Avro add and remove topics."""
    return start_cart_state_from_messages(Job.once(spark, data_dir)).finish()


def start_cart_tables(job: Job) -> RunningJob:
    """Write the cart actions, per-cart add counts and cart state from a single job.

    Each batch commits all three tables atomically, so they always reflect the same input. The result reconciles them.
    """

    def process_batch(txn: Transaction, deltas: DataFrame) -> None:
        txn.append(shop.CART_ACTIONS_TOPIC, to_cart_actions(deltas))
        add_to_totals(txn, ITEMS_PER_CART, count_adds(deltas.where("delta > 0")))
        _update_state(txn, deltas)

    deltas = read_cart_deltas(job.source.stream).select(*LINE, "delta")
    return job.each_batch(
        deltas, process_batch, lambda: reconcile(job.store.snapshot())
    )


def reconcile(snapshot: Snapshot) -> DataFrame:
    """Return per-cart totals from the three tables.

    The totals satisfy ``state_lines <= state_units <= items_in_cart <= action_rows``.
    """
    metrics = union_all(
        [
            snapshot.read(shop.CART_ACTIONS_TOPIC).selectExpr(
                "cart_id", "1 AS action_rows"
            ),
            snapshot.read(ITEMS_PER_CART),
            snapshot.read(CART_STATE).selectExpr(
                "cart_id", "1 AS state_lines", "quantity AS state_units"
            ),
        ]
    )
    totals = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in metrics.drop("cart_id").columns
    )
    return metrics.groupBy("cart_id").agg(*totals)


def cart_multi_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the action, count and state tables in one job and return their per-cart reconciliation."""
    return start_cart_tables(Job.once(spark, data_dir)).finish()
