"""Changelogs: a table's history as inserts (``+I``), updates (``-U`` old, ``+U`` new) and deletes (``-D``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.keyed import null_safe_join
from millrace.schemas import Table


def change_rows(
    df: DataFrame, keep_columns: Sequence[str], before: Column, after: Column
) -> DataFrame:
    """Return the changelog records that turn each row's ``before`` image into its ``after`` image.

    Both images are structs with the same fields, or null if the row does not exist. The result has
    ``keep_columns``, ``op`` and the struct's fields. Unchanged rows produce no records.
    """
    before_op = F.when(before.isNotNull(), F.when(after.isNull(), "-D").otherwise("-U"))
    after_op = F.when(after.isNotNull(), F.when(before.isNull(), "+I").otherwise("+U"))
    operations = F.array(
        F.struct(before_op.alias("op"), before.alias("_state")),
        F.struct(after_op.alias("op"), after.alias("_state")),
    )
    changes = df.where(~before.eqNullSafe(after)).select(
        *keep_columns, F.inline(operations)
    )
    return changes.where("op IS NOT NULL").select(*keep_columns, "op", "_state.*")


def upsert_changes(
    target: DataFrame,
    updates: DataFrame,
    table: Table,
    delete_where: Column | None = None,
) -> DataFrame:
    """Return the changelog for upserting ``updates`` into a keyed table whose current rows are ``target``."""
    row = F.struct(
        *(
            F.col(name).cast(data_type).alias(name)
            for name, data_type in table.types.items()
        )
    )
    after = row if delete_where is None else F.when(delete_where, None).otherwise(row)
    new = updates.select(*table.key, after.alias("_after"))
    old = target.select(*table.key, row.alias("_before"))
    return change_rows(
        null_safe_join(new, old, table.key, "left"),
        [],
        F.col("_before"),
        F.col("_after"),
    )


def materialize_changelog(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a keyed table's final state: the rows added more often than retracted, regardless of record order."""
    weight = F.when(F.col("op").startswith("+"), 1).otherwise(-1)
    return (
        changes.groupBy(*columns)
        .agg(F.sum(weight).alias("_weight"))
        .where("_weight > 0")
        .drop("_weight")
    )
