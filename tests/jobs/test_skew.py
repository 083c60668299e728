"""Data skew tests on synthetic hot-key inputs, checking that work is distributed and scales linearly."""

import pytest
from pyspark.sql import functions as F

from millrace import shop
from millrace.functions.times import SECOND
from millrace.operators.ordered import OrderedRows, running_sum
from millrace.operators.slicing import SLICE, TASK_ROWS_SETTING
from millrace.plans.carts.recommendations import (
    MAX_NEIGHBOUR_DISTANCE,
    RULES,
    train_recommender,
)
from millrace.plans.pageviews.audience import compute_rolling_rates
from tests.support.session import get_formatted_plan, settings
from tests.support.tables import assert_same_rows, at, frame

_MIDNIGHT = "TIMESTAMP_NTZ '2025-01-01 00:00:00'"


def test_large_identical_carts_get_recommendations_from_linear_size_model(feed):
    large_cart_adds = [
        (cart_id, item_id, at(item_id)) for cart_id in (1, 2) for item_id in range(2000)
    ]
    feed.add(
        shop.ITEM_ADDED,
        *large_cart_adds,
        *((item_id, item_id, at(0)) for item_id in range(5000, 5006)),
    )
    job = feed.job()
    recommendations_df = (
        train_recommender(job).where("cart_id = 1").select("rank_no", "item_id")
    )
    assert_same_rows(recommendations_df, enumerate(range(5000, 5005), 1))
    item_count, rule_count = (
        job.store.read(RULES).agg(F.count_distinct("item_id"), F.count("*")).first()
    )
    assert item_count == 1999 and rule_count <= 2 * MAX_NEIGHBOUR_DISTANCE * item_count


def test_recommends_lower_ranked_neighbours_when_cart_contains_top_ranked(feed):
    # Each cart's last item, 999, is held out.
    carts = (
        [[0, neighbour_id, 999] for neighbour_id in range(1, 31) for _ in range(2)]
        + [[500]] * 9
        + [[*range(21), 999]]
    )
    adds = [
        (cart_id, item_id, at(position))
        for cart_id, items in enumerate(carts, 1)
        for position, item_id in enumerate(items)
    ]
    feed.add(shop.ITEM_ADDED, *adds)
    recommendations_df = (
        train_recommender(feed.job())
        .where(F.col("cart_id") == len(carts))
        .select("item_id", "score")
    )
    assert_same_rows(
        recommendations_df,
        [(item_id, 2 * 10**6 // 61 / 1e6) for item_id in range(21, 26)],
    )


def test_rolling_rates_split_single_user_burst_across_slices(spark, monkeypatch):
    scanned_dfs, original_scan = [], OrderedRows.scan

    def recording_scan(ordered: OrderedRows, **scans) -> OrderedRows:
        scanned_dfs.append(ordered.frame)
        return original_scan(ordered, **scans)

    monkeypatch.setattr(OrderedRows, "scan", recording_scan)
    ts_expr = f"{_MIDNIGHT} + INTERVAL 1 MILLISECOND * id AS ts"
    rates_df = compute_rolling_rates(
        spark.range(20_000).selectExpr("'guest' AS user_id", "'X' AS browser", ts_expr),
        10 * SECOND,
    )
    assert rates_df.agg(F.count("*"), F.max("view_count")).first() == (20_000, 10_001)
    total_rows, max_slice_rows = (
        scanned_dfs[0]
        .groupBy(SLICE)
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    assert max_slice_rows < total_rows / 8


@pytest.mark.parametrize(
    "user", ["id % 500", "IF(id % 3 = 0, 0, id)"], ids=["even", "hot user"]
)
def test_rolling_rates_keep_rows_per_task_bounded(spark, monkeypatch, user):
    max_partition_sizes = []
    original_scan = OrderedRows.scan

    def measuring_scan(ordered: OrderedRows, **scans) -> OrderedRows:
        scanned = original_scan(ordered, **scans)
        partition_stats_df = scanned.rows.groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("rows"), *map(F.max, scans)
        )
        max_partition_sizes.append(
            max(partition.rows for partition in partition_stats_df.collect())
        )
        return scanned

    monkeypatch.setattr(OrderedRows, "scan", measuring_scan)
    ts_expr = f"{_MIDNIGHT} + INTERVAL 1 MILLISECOND * id AS ts"
    pageviews_df = spark.range(20_000).selectExpr(
        f"string({user}) AS user_id", "'X' AS browser", ts_expr
    )
    with settings(spark, {TASK_ROWS_SETTING: "500"}):
        assert compute_rolling_rates(pageviews_df, 10 * SECOND).count() == 20_000
    assert max(max_partition_sizes) < 4 * 500


def test_rolling_rates_count_ties_across_slices_with_inclusive_bounds(spark):
    pageviews = [
        ("guest", browser, at(second))
        for second in (0, 10, 20.000001)
        for browser in ("X", "", None)
    ]
    pageviews += [("guest", "Y", at(10))] * 200 + [("guest", None, at(40))]
    rates_df = compute_rolling_rates(
        frame(spark, "user_id string, browser string, ts timestamp_ntz", pageviews),
        10 * SECOND,
    )
    expected = [(at(0), 3, 2), (at(10), 206, 3), (at(20.000001), 3, 2), (at(40), 1, 0)]
    assert_same_rows(rates_df.drop("user_id"), expected)


def test_carry_over_between_slices_respects_broadcast_threshold(spark):
    days_df = spark.range(6).selectExpr(
        f"{_MIDNIGHT} + INTERVAL 1 DAY * id AS ts", "id"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert "Broadcast" not in get_formatted_plan(
            OrderedRows.time_series(days_df, "ts").scan(total=running_sum("id")).rows
        )
