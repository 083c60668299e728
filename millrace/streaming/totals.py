"""Per-key running totals stored in a job's table, for handlers that need the values before and after a batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.keyed import null_safe_join
from millrace.schemas import Table
from millrace.storage.store import Transaction


def add_to_totals(txn: Transaction, table: Table, deltas: DataFrame) -> DataFrame:
    """Add ``changes``, one row per key, to the table's other columns. Keys whose totals are all 0 are not stored.

    Returns the changed keys with each new total and, as ``old_<total>``, the one before.
    """
    total_cols = [column for column in table.columns if column not in table.key]
    deltas = txn.cache(deltas)
    stored = txn.lookup(table, deltas).withColumnsRenamed(
        {name: f"old_{name}" for name in total_cols}
    )

    def old_total(name: str) -> Column:
        return F.coalesce(f"old_{name}", F.lit(0))

    total_exprs = {name: old_total(name) + F.col(name) for name in total_cols} | {
        f"old_{name}": old_total(name) for name in total_cols
    }
    updated = null_safe_join(deltas, stored, table.key, "left").withColumns(total_exprs)
    if txn.holds(table):
        updated = txn.cache(updated)
    txn.upsert(
        table,
        updated,
        delete_where=F.expr(" AND ".join(f"{name} = 0" for name in total_cols)),
    )
    return updated
