"""Upserts with an optional changelog, so that a table can be consumed as a stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.changelog import upsert_changes
from millrace.schemas import Table
from millrace.storage.store import Transaction


def upsert_batch(
    txn: Transaction,
    table: Table,
    batch: DataFrame,
    delete_where: Column | None,
    changelog: bool,
) -> None:
    """Upsert a micro-batch into ``table``.

    With ``changelog``, its net changes are also appended to ``<table>_changes``, as operations with a ``batch_id``.
    """
    if changelog:
        batch = txn.cache(batch)
        changes = upsert_changes(txn.lookup(table, batch), batch, table, delete_where)
        changes = changes.withColumn(
            "batch_id", F.lit(txn.marks["batch_id"]).cast("bigint")
        )
        txn.append(Table.like(f"{table.name}_changes", changes), changes)
    txn.upsert(table, batch, delete_where, looked_up=changelog)
