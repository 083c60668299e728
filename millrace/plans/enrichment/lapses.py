"""Find gaps in the tax status stream that cause the enrichment join to drop items."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.columns import all_not_null, union_all
from millrace.functions.times import interval
from millrace.operators.as_of import as_of_join, latest_version_as_of
from millrace.operators.ordered import OrderedRows, following
from millrace.plans.enrichment.sides import MATCH_BOUND, JoinSides
from millrace.sources.tables import ParquetTables
from millrace.storage.scratch import materialize


def find_status_gaps(sides: JoinSides, bound: timedelta) -> DataFrame:
    """Find gaps longer than twice ``bound`` between a tax status's consecutive messages and count the unmatched items.

    An item is unmatched if it is more than ``bound`` away from both messages. ``lost_value`` sums those items' prices.
    """
    messages = sides.statuses.where(all_not_null("tax_status_id")).select(
        "tax_status_id", "tax_time", "tax_msg_id"
    )
    with_next = OrderedRows.of(
        messages, ["tax_status_id"], ["tax_time", "tax_msg_id"]
    ).scan(next=following("tax_time"))
    gaps = materialize(
        with_next.rows.where(
            F.col("next.tax_time") - F.col("tax_time") > interval(2 * bound)
        ).selectExpr(
            "tax_status_id",
            "tax_msg_id",
            "tax_time AS silent_from",
            "next.tax_time AS silent_until",
        )
    )
    items = sides.items.where(all_not_null("tax_status_id")).select(
        "tax_status_id", "item_time", "price"
    )
    items_with_gap = as_of_join(
        items,
        "item_time",
        latest_version_as_of(
            gaps, "tax_status_id", "silent_from", "tax_msg_id", "lapse"
        ),
    )
    distance = F.expr(
        "least(item_time - lapse.silent_from, lapse.silent_until - item_time)"
    )
    unmatched = items_with_gap.where(distance > interval(bound)).select(
        "tax_status_id", "lapse.*", "item_time", "price"
    )
    return (
        union_all([gaps, unmatched])
        .groupBy("tax_status_id", "silent_from", "silent_until")
        .agg(
            F.count("item_time").alias("lost_items"),
            F.coalesce(F.sum("price"), F.lit(0))
            .cast("decimal(38,2)")
            .alias("lost_value"),
        )
    )


def tax_status_lapses(
    spark: SparkSession, data_dir: str, *, bound: timedelta = MATCH_BOUND
) -> DataFrame:
    """Return the tax status gaps too long for the join bound (one minute by default), with dropped item totals."""
    return find_status_gaps(JoinSides.open(ParquetTables(spark, data_dir).read), bound)
