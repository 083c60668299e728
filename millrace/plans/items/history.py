"""Item change history, as a changelog and as price versions with validity periods (SCD Type 2)."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import shop
from millrace.functions.columns import all_not_null, union_all
from millrace.operators.changelog import change_rows
from millrace.operators.keyed import latest_per_group, lookup_join
from millrace.operators.ordered import (
    OrderedRows,
    following,
    row_position,
    previous_row,
)
from millrace.schemas import Table
from millrace.streaming.event_time import WatermarkAdvance, process_in_event_order
from millrace.streaming.job import Job, RunningJob
from millrace.streaming.watermarks import NO_DELAY, EventTime, backlog_first

ITEM_CHANGES = Table(
    "item_changes",
    f"msg_id bigint, op string, {shop.ITEM_COLUMNS}, proc_time timestamp_ntz",
)
LATEST_REVISIONS = Table("last_revisions", shop.ALL_ITEMS.ddl, key=("id",))
PRICE_HISTORY = Table(
    "price_history",
    "id bigint, version_no bigint, price decimal(10,2), valid_from timestamp_ntz, valid_to timestamp_ntz",
)


def build_item_changelog(items: DataFrame) -> DataFrame:
    """Emit an insert for each item's first row and an update for each row that differs from the previous one.

    A row with a null timestamp and ``msg_id`` sorts first. It seeds the item's prior state and emits no change itself.
    """
    value_columns = list(shop.ITEMS_TOPIC.value_types)
    revisions = OrderedRows.of(items, ["id"], shop.REVISION_ORDER).scan(
        before=previous_row(*value_columns)
    )
    messages = revisions.rows.where(all_not_null("msg_id"))
    return change_rows(
        messages,
        ["msg_id", "id", "proc_time"],
        F.col("before"),
        F.struct(*value_columns),
    )


def _filter_newer_revisions(stored: DataFrame, revisions: DataFrame) -> DataFrame:
    sort_key = F.struct(*shop.REVISION_ORDER)
    joined = lookup_join(
        revisions, stored.select("id", sort_key.alias("reached")), ["id"], "left"
    )
    return joined.where(F.col("reached").isNull() | (sort_key > F.col("reached"))).drop(
        "reached"
    )


@backlog_first
def start_item_changelog(job: Job, slack: timedelta = NO_DELAY) -> RunningJob:
    """Append each revision's changes once the watermark has passed it, at which point its order is final.

    A late revision is applied only if it is the item's latest, so replaying the changelog yields the current items.
    """

    def append_changes(advance: WatermarkAdvance) -> None:
        tables = advance.tables
        is_finalized = advance.passed("proc_time")
        revisions = advance.rows.where(is_finalized)
        stored = tables.lookup(LATEST_REVISIONS, revisions.select("id").distinct())
        if tables.holds(LATEST_REVISIONS):
            stored = tables.cache(stored)
            revisions = tables.cache(_filter_newer_revisions(stored, revisions))
        tables.append(
            ITEM_CHANGES,
            build_item_changelog(
                union_all([revisions, stored.drop(*shop.REVISION_ORDER)])
            ),
        )
        advance.hold(advance.rows.where(~is_finalized))
        if not advance.ended:
            tables.upsert(
                LATEST_REVISIONS,
                latest_per_group(revisions, ["id"], shop.REVISION_ORDER),
            )

    items = job.source.stream(shop.ALL_ITEMS).where(all_not_null("id"))
    return process_in_event_order(
        job,
        [items],
        EventTime("proc_time", slack),
        append_changes,
        ITEM_CHANGES,
        admit_late=True,
    )


def items_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the append-only items stream to inserts and before/after updates, skipping unchanged revisions."""
    return start_item_changelog(Job.once(spark, data_dir)).finish()


def build_price_history(items: DataFrame) -> DataFrame:
    """Return one row per item and price validity period. ``valid_to`` is exclusive, and null for the current version.

    If an item has several rows with the same timestamp, only the last is used, so no period is empty.
    """
    prices = items.where(all_not_null("id")).select("id", "price", *shop.REVISION_ORDER)
    versions = (
        OrderedRows.of(prices, ["id"], shop.REVISION_ORDER)
        .scan(next_row=following("proc_time"))
        .where("next_row.proc_time IS DISTINCT FROM proc_time")
        .scan(row_before=previous_row("price"))
        .where("row_before IS NULL OR row_before.price IS DISTINCT FROM price")
        .scan(version_no=row_position(), next_version=following("proc_time"))
    )
    return versions.rows.selectExpr(
        "id",
        "version_no",
        "price",
        "row_before.price AS old_price",
        "proc_time AS valid_from",
        "next_version.proc_time AS valid_to",
    )


def rebuild_price_history(job: Job) -> DataFrame:
    """Recompute and overwrite the price history table."""
    return job.save(PRICE_HISTORY, build_price_history(job.source.read(shop.ALL_ITEMS)))


def item_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every item's prices with their validity periods, for point-in-time lookups."""
    return rebuild_price_history(Job.once(spark, data_dir))
