"""Versioned enrichments that treat a repeated id as a new version, regardless of message age."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import shop
from millrace.functions.columns import all_not_null, union_all
from millrace.operators.as_of import as_of_join, latest_version_as_of
from millrace.operators.keyed import latest_per_group, lookup_join, semi_join, anti_join
from millrace.plans.enrichment.joins import ARRIVAL_WATERMARK_DELAY
from millrace.plans.enrichment.sides import SIDE_TABLES, JoinSides
from millrace.schemas import Table
from millrace.sources.tables import ParquetTables
from millrace.storage.store import Transaction
from millrace.streaming.event_time import WatermarkAdvance, process_in_event_order
from millrace.streaming.job import Job, RunningJob
from millrace.streaming.upserts import upsert_batch
from millrace.streaming.watermarks import EventTime, backlog_first

ENRICHED_AS_OF = Table(
    "enriched_as_of",
    f"msg_id bigint, {shop.ENRICHED_COLUMNS}, brand_msg_id bigint, tax_msg_id bigint",
)
CURRENT_ENRICHED = Table("enriched_items", shop.ENRICHED_COLUMNS, key=("id",))
_CURRENT_ROWS = {
    table: Table(f"current_{table.name}", table.ddl, key=("id",))
    for table in SIDE_TABLES
}


def enrich_as_of(sides: JoinSides) -> DataFrame:
    """Join each item message to the brand and tax status versions in effect at its arrival time, if any."""
    joined = as_of_join(
        sides.items,
        "item_time",
        latest_version_as_of(
            sides.brands, "brand_id", "brand_time", "brand_msg_id", "brand"
        ),
        latest_version_as_of(
            sides.statuses, "tax_status_id", "tax_time", "tax_msg_id", "status"
        ),
    )
    return joined.select(
        F.col("item_msg_id").alias("msg_id"),
        "id",
        "price",
        "name",
        "description",
        "brand.brand_name",
        "status.state_tax",
        "status.country_tax",
        "brand.brand_msg_id",
        "status.tax_msg_id",
    )


@backlog_first
def start_as_of_enrichment(
    job: Job, slack: timedelta = ARRIVAL_WATERMARK_DELAY
) -> RunningJob:
    """Append each item message with its brand and rates as of its arrival time, once all streams have passed that time.

    Behind the watermark, only the latest version per key is retained, since later items cannot match an older one.
    """

    def enrich(advance: WatermarkAdvance) -> None:
        tables = advance.tables
        is_finalized = advance.passed("proc_time")
        items, brands, statuses = (
            table.conform(
                advance.rows.where(is_finalized & (F.col("stream") == table.name))
            )
            for table in SIDE_TABLES
        )
        brands = _update_version_state(
            tables, shop.BRANDS, brands, items.selectExpr("brand_id AS id")
        )
        statuses = _update_version_state(
            tables, shop.TAX_STATUS, statuses, items.selectExpr("tax_status_id AS id")
        )
        tables.append(
            ENRICHED_AS_OF, enrich_as_of(JoinSides.of(items, brands, statuses))
        )
        advance.hold(advance.rows.where(~is_finalized))

    streams = [
        job.source.stream(table).withColumn("stream", F.lit(table.name))
        for table in SIDE_TABLES
    ]
    return process_in_event_order(
        job, streams, EventTime("proc_time", slack), enrich, ENRICHED_AS_OF
    )


def _update_version_state(
    tables: Transaction, table: Table, finalized: DataFrame, lookup_ids: DataFrame
) -> DataFrame:
    """Upsert the latest ``finalized`` version per id. Return ``finalized`` plus the prior state of ``lookup_ids``."""
    state_table = _CURRENT_ROWS[table]
    previous = tables.cache(tables.lookup(state_table, lookup_ids.distinct()))
    tables.upsert(
        state_table,
        latest_per_group(
            finalized.where(all_not_null("id")), ["id"], shop.REVISION_ORDER
        ),
    )
    return previous.unionByName(finalized)


def enriched_items_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every item message with its brand name and tax rates as of its arrival time."""
    return enrich_as_of(JoinSides.open(ParquetTables(spark, data_dir).read))


def start_current_enrichment(job: Job, changelog: bool = False) -> RunningJob:
    """Maintain one row per item with its current brand and rates, applying revisions from all three streams.

    An item is deleted when its current brand or status is unknown. With ``changelog``, each batch's
    net changes are also written to the ``enriched_items_changes`` table.
    """
    revisions = union_all(
        job.source.stream(table)
        .where(all_not_null("id"))
        .withColumn("stream", F.lit(table.name))
        for table in _CURRENT_ROWS
    )
    return job.each_batch(
        revisions, partial(_apply_revisions, changelog=changelog), CURRENT_ENRICHED
    )


def _apply_revisions(
    tables: Transaction, revisions: DataFrame, changelog: bool
) -> None:
    is_first_batch = not tables.holds(CURRENT_ENRICHED)
    latest = tables.cache(
        latest_per_group(revisions, ["stream", "id"], shop.REVISION_ORDER)
    )
    incoming = {
        table: table.conform(latest.where(F.col("stream") == table.name))
        for table in _CURRENT_ROWS
    }
    changed = JoinSides.of(
        *(
            _upsert_latest_revisions(tables, state_table, incoming[table])
            for table, state_table in _CURRENT_ROWS.items()
        )
    )
    current = (
        changed
        if is_first_batch
        else JoinSides.of(*map(tables.read, _CURRENT_ROWS.values()))
    )
    items = (
        current.items
        if is_first_batch
        else _find_affected_items(current.items, changed)
    )
    branded = lookup_join(items, current.brands, ["brand_id"], "left")
    enriched = lookup_join(branded, current.statuses, ["tax_status_id"], "left")
    is_unmatched = ~all_not_null("brand_msg_id", "tax_msg_id")
    upsert_batch(
        tables,
        CURRENT_ENRICHED,
        enriched,
        delete_where=is_unmatched,
        changelog=changelog,
    )


def _upsert_latest_revisions(
    tables: Transaction, state_table: Table, incoming: DataFrame
) -> DataFrame:
    """Upsert the latest revision per id and return those that change a value, so duplicates trigger no item updates."""
    if not tables.holds(state_table):
        tables.upsert(state_table, incoming)
        return incoming
    previous = tables.cache(tables.lookup(state_table, incoming))
    current = latest_per_group(
        incoming.unionByName(previous), ["id"], shop.REVISION_ORDER
    )
    tables.upsert(state_table, current)
    return anti_join(current, previous, previous.drop(*shop.REVISION_ORDER).columns)


def _find_affected_items(items: DataFrame, changed: JoinSides) -> DataFrame:
    """Return the items that changed, or whose brand or tax status changed."""
    changes_with_keys = zip(changed, ("id", "brand_id", "tax_status_id"))
    return union_all(
        semi_join(items, revisions, [join_key])
        for revisions, join_key in changes_with_keys
    ).distinct()


def enriched_items_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision of each item with its latest brand name and tax rates."""
    return start_current_enrichment(Job.once(spark, data_dir)).finish()
