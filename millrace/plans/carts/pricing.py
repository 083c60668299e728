"""Cart valuation at current or add-time prices, and the impact of price changes on carts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import shop
from millrace.operators.as_of import as_of_join, cumulative_totals, latest_version_as_of
from millrace.operators.keyed import latest_per_group, lookup_join
from millrace.operators.ordered import OrderedRows, running_sum
from millrace.plans.carts.deltas import (
    DELTA_ORDER,
    LINE,
    read_cart_deltas,
    get_active_lines,
    with_holding_changes,
)
from millrace.plans.items.history import build_price_history
from millrace.sources.tables import ParquetTables
from millrace.storage.scratch import materialize


def compute_cart_totals(
    lines: DataFrame, items: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Compute each cart's unit count and net and gross totals from the latest item and tax status revisions.

    Units without a known price are also counted in ``unpriced_units``. Missing tax rates default to 0.
    """
    prices = latest_per_group(items, ["id"], shop.REVISION_ORDER).selectExpr(
        "id AS item_id", "price", "tax_status_id"
    )
    rates = latest_per_group(statuses, ["id"], shop.REVISION_ORDER).selectExpr(
        "id AS tax_status_id", "state_tax", "country_tax"
    )
    price_list = lookup_join(prices, rates, ["tax_status_id"], "left").selectExpr(
        "item_id",
        "price",
        "price * (1 + coalesce(state_tax, 0) + coalesce(country_tax, 0)) AS gross_price",
    )
    return (
        lookup_join(lines, price_list, ["item_id"], "left")
        .groupBy("cart_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.expr("sum(IF(price IS NULL, quantity, 0)) AS unpriced_units"),
            F.expr(
                "CAST(coalesce(sum(quantity * price), 0) AS decimal(38,2)) AS net_total"
            ),
            F.expr(
                "CAST(coalesce(sum(quantity * gross_price), 0) AS decimal(38,4)) AS gross_total"
            ),
        )
    )


def cart_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value of each cart's current contents at current prices, before and after tax."""
    source = ParquetTables(spark, data_dir)
    lines = get_active_lines(read_cart_deltas(source.read, identified=True))
    return compute_cart_totals(
        lines, source.read(shop.ALL_ITEMS), source.read(shop.TAX_STATUS)
    )


def enrich_adds_with_prices(add_events: DataFrame, items: DataFrame) -> DataFrame:
    """Enrich each add event with the item's revision and price as of the event, and its latest price."""
    prices = items.selectExpr("id AS item_id", "price", *shop.REVISION_ORDER)
    revisions = latest_version_as_of(
        prices, "item_id", "proc_time", "msg_id", "in_force", newest="newest"
    )
    return as_of_join(add_events, "proc_time", revisions).selectExpr(
        *add_events.columns,
        "in_force.msg_id AS price_msg_id",
        "in_force.price AS price_then",
        "newest.price AS price_now",
    )


def cart_adds_priced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each add event with the item's point-in-time and current prices."""
    source = ParquetTables(spark, data_dir)
    return enrich_adds_with_prices(
        source.read(shop.ITEM_ADDED), source.read(shop.ALL_ITEMS)
    )


def exposure_at_price_changes(items: DataFrame, deltas: DataFrame) -> DataFrame:
    """For each price change, count the carts holding the item at that time and compute their change in value.

    Changes are as-of joined to per-item running totals, which avoids joining them to individual carts.
    ``value_change`` is null if either price is null.
    """
    versions = build_price_history(items).where("version_no > 1")
    price_changes = versions.selectExpr(
        "id AS item_id", "valid_from AS changed_at", "old_price", "price AS new_price"
    )
    balances = (
        OrderedRows.of(deltas, LINE, DELTA_ORDER)
        .scan(balance=running_sum("delta"))
        .rows
    )
    line_changes = with_holding_changes(
        balances.withColumnRenamed("delta", "net")
    ).where("units_change != 0")
    holding_changes = materialize(
        line_changes.select("item_id", "proc_time", "lines_change", "units_change")
    )
    holdings = cumulative_totals(
        holding_changes,
        "item_id",
        "proc_time",
        carts="lines_change",
        units="units_change",
    )
    return as_of_join(materialize(price_changes), "changed_at", holdings).selectExpr(
        *price_changes.columns,
        "coalesce(carts, 0) AS carts_holding",
        "coalesce(units, 0) AS units_held",
        "CAST(coalesce(units, 0) * (new_price - old_price) AS decimal(38,2)) AS value_change",
    )


def price_change_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price change with the number of affected carts and the cost of honouring the old price."""
    source = ParquetTables(spark, data_dir)
    return exposure_at_price_changes(
        source.read(shop.ALL_ITEMS), read_cart_deltas(source.read, identified=True)
    )
