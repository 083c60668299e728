"""Read cart deltas and aggregate them into balances.

A *line* is one item in one cart. Its *balance* is its adds minus its removals and may be negative,
since a removal can arrive before its add. A line is *active* (the cart *holds* the item) while its balance is positive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace import shop
from millrace.functions.columns import all_not_null, union_all
from millrace.schemas import Table
from millrace.storage.store import Transaction
from millrace.streaming.totals import add_to_totals

LINE = ("cart_id", "item_id")
# Deltas are replayed in arrival order, with adds before removals when timestamps tie.
DELTA_ORDER = ("proc_time", "is_removal")

BALANCES = Table("balances", f"{shop.LINE_COLUMNS}, balance bigint", key=LINE)


def read_delta_streams(
    reader: Callable[[Table], DataFrame], identified: bool = False
) -> list[DataFrame]:
    """Read adds and removals using a source's ``read`` or ``stream``, adding ``is_removal`` and a ``delta`` of +1 or -1.

    With ``identified``, rows with a null cart or item ID are dropped; otherwise null is treated as a regular ID.
    """
    streams = [
        reader(table).withColumns(
            {"is_removal": F.lit(delta < 0), "delta": F.lit(delta)}
        )
        for table, delta in ((shop.ITEM_ADDED, 1), (shop.ITEM_REMOVED, -1))
    ]
    return (
        [stream.where(all_not_null(*LINE)) for stream in streams]
        if identified
        else streams
    )


def read_cart_deltas(
    reader: Callable[[Table], DataFrame], identified: bool = False
) -> DataFrame:
    """Return the union of both DataFrames from :func:`read_delta_streams`."""
    return union_all(read_delta_streams(reader, identified))


def compute_line_balances(deltas: DataFrame) -> DataFrame:
    """Compute each line's ``balance``. Partial aggregation runs before the shuffle, so hot carts do not cause skew."""
    return deltas.groupBy(*LINE).agg(F.sum("delta").alias("balance"))


def get_active_lines(deltas: DataFrame) -> DataFrame:
    """Return the lines with a positive balance, renaming it to ``quantity``."""
    return (
        compute_line_balances(deltas)
        .where("balance > 0")
        .withColumnRenamed("balance", "quantity")
    )


def upsert_balances(txn: Transaction, changes: DataFrame) -> DataFrame:
    """Add a batch's balances from :func:`compute_line_balances` to the stored balances.

    Returns the lines whose ``quantity`` differs from their ``old_quantity``.
    """
    updated_balances = add_to_totals(txn, BALANCES, changes)
    quantities = updated_balances.selectExpr(
        *LINE,
        "greatest(old_balance, 0) AS old_quantity",
        "greatest(balance, 0) AS quantity",
    )
    return quantities.where("quantity != old_quantity")


def with_holding_changes(line_balances: DataFrame) -> DataFrame:
    """Add the changes in cart contents, given each line's ``net`` delta and resulting ``balance``.

    ``lines_change`` is 1 if the line became active and -1 if it became inactive; ``units_change`` is its quantity change.
    """
    return line_balances.selectExpr(
        "*",
        "int(balance > 0) - int(balance - net > 0) AS lines_change",
        "greatest(balance, 0) - greatest(balance - net, 0) AS units_change",
    )


def with_period_balances(period_deltas: DataFrame, period_col: str) -> DataFrame:
    """Add each period's closing ``balance``, given one row per line and ``period_col`` with its ``net`` delta.

    A line has one row per period regardless of event volume, so a plain window function is safe from skew.
    """
    return period_deltas.withColumn(
        "balance", F.sum("net").over(Window.partitionBy(*LINE).orderBy(period_col))
    )
