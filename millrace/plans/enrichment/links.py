"""Referential integrity check for ids that are referenced before they arrive in their parent stream."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace import shop
from millrace.functions.columns import all_not_null, union_all
from millrace.functions.times import millis_between
from millrace.schemas import Table
from millrace.sources.tables import ParquetTables, Source


class ForeignKey(NamedTuple):
    """A foreign key from ``column`` of ``table`` to the ``id`` column of ``target``."""

    table: Table
    column: str
    target: Table


FOREIGN_KEYS = (
    ForeignKey(shop.ITEM_ADDED, "item_id", shop.ALL_ITEMS),
    ForeignKey(shop.ITEM_REMOVED, "item_id", shop.ALL_ITEMS),
    ForeignKey(shop.ALL_ITEMS, "brand_id", shop.BRANDS),
    ForeignKey(shop.ALL_ITEMS, "tax_status_id", shop.TAX_STATUS),
    ForeignKey(shop.UNENRICHED_ITEMS, "brand_id", shop.BRANDS),
    ForeignKey(shop.UNENRICHED_ITEMS, "tax_status_id", shop.TAX_STATUS),
)


def find_dangling_ids(
    source: Source, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Return one row per referencing table and dangling id, with its total ``uses`` and first reference time.

    ``known_since`` and ``wait_ms`` are null if the parent row never arrived. References and definitions are
    aggregated to one row per id and table before they are compared, so hot keys do not cause skew.
    """

    def read_ids(
        table: Table, column: str, target: Table, used_in: str | None
    ) -> DataFrame:
        ids = (
            source.read(table)
            .where(all_not_null(column))
            .select(F.col(column).alias("id"), "proc_time")
        )
        return ids.withColumns(
            {"defined_in": F.lit(target.name), "used_in": F.lit(used_in)}
        )

    references = [read_ids(*fk, used_in=fk.table.name) for fk in foreign_keys]
    targets = dict.fromkeys(fk.target for fk in foreign_keys)
    definitions = [read_ids(target, "id", target, used_in=None) for target in targets]
    id_stats = (
        union_all([*references, *definitions])
        .groupBy("used_in", "defined_in", "id")
        .agg(F.count("*").alias("uses"), F.min("proc_time").alias("first_use"))
    )
    first_defined_at = F.min(F.when(F.col("used_in").isNull(), F.col("first_use")))
    return (
        id_stats.withColumn(
            "known_since", first_defined_at.over(Window.partitionBy("defined_in", "id"))
        )
        .where("known_since IS NULL OR first_use < known_since")
        .withColumn("wait_ms", millis_between("first_use", "known_since"))
    )


def dangling_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item, brand and tax status ids that arrive after they are first referenced, or never arrive."""
    return find_dangling_ids(ParquetTables(spark, data_dir))
