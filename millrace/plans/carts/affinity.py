"""Item affinity based on co-occurrence in carts (market basket analysis). Carts of all sizes are included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import shop
from millrace.functions.columns import all_not_null, union_all
from millrace.operators.cooccurrence import cooccurring_pairs
from millrace.operators.graph import connected_components
from millrace.operators.keyed import lookup_join
from millrace.plans.carts.deltas import LINE, read_cart_deltas, get_active_lines
from millrace.sources.tables import ParquetTables, read_table
from millrace.storage.scratch import materialize


def compute_pair_lift(lines: DataFrame) -> DataFrame:
    """Return item pairs found in at least two carts, with ``lift``: the ratio of observed to expected co-occurrence."""
    lines = materialize(lines.select(*LINE))
    cart_count = lines.select("cart_id").distinct().count()
    return cooccurring_pairs(lines, *LINE).selectExpr(
        "member_a AS item_a",
        "member_b AS item_b",
        "together AS carts_both",
        "groups_a AS carts_a",
        "groups_b AS carts_b",
        f"double(together) * {cart_count} / (double(groups_a) * groups_b) AS lift",
    )


def cart_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item pairs that co-occur in current carts, with their lift."""
    return compute_pair_lift(
        get_active_lines(
            read_cart_deltas(ParquetTables(spark, data_dir).read, identified=True)
        )
    )


def affinity_groups(add_events: DataFrame, one_cart_in: int) -> DataFrame:
    """Return each item's group ID (the group's minimum item ID), group size and edge count.

    Two items share an edge if at least two carts added both and the Jaccard similarity of their cart
    sets is at least ``1 / one_cart_in``. Each group is a connected component of that graph.
    """
    lines = materialize(add_events.where(all_not_null(*LINE)).select(*LINE).distinct())
    pairs = cooccurring_pairs(lines, *LINE, one_group_in=one_cart_in)
    edges = materialize(pairs.selectExpr("member_a AS a", "member_b AS b"))

    item_records = union_all(
        [
            lines.select("item_id"),
            edges.selectExpr("explode(array(a, b)) AS item_id", "1 AS link"),
            connected_components(edges).withColumnRenamed("node", "item_id"),
        ]
    )
    items = materialize(
        item_records.groupBy("item_id").agg(
            F.coalesce(F.max("component"), F.col("item_id")).alias("component"),
            F.count("link").alias("link_count"),
        )
    )
    groups = items.groupBy("component").agg(
        F.min("item_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup_join(items, groups, ["component"]).select(
        "item_id", "group_id", "group_size", "link_count"
    )


def item_affinity_groups(
    spark: SparkSession, data_dir: str, *, one_cart_in: int = 10
) -> DataFrame:
    """Group items that are connected, directly or transitively, by frequently being added to the same carts."""
    return affinity_groups(read_table(spark, data_dir, shop.ITEM_ADDED), one_cart_in)
