"""Tests for when watermark-driven jobs emit results and what state they retain until then."""

from datetime import datetime
from decimal import Decimal

import pytest

from millrace import Mode, shop
from millrace.functions.times import SECOND
from millrace.plans.carts.abandonment import start_abandoned_carts
from millrace.plans.carts.actions import start_cart_activity
from millrace.plans.carts.changelog import start_cart_changelog
from millrace.plans.carts.demand import start_demand_history
from millrace.plans.enrichment.live import (
    start_brand_join,
    start_enriched_view,
    start_outer_enrichment,
)
from millrace.plans.items.history import start_item_changelog
from millrace.plans.items.ordered_windows import (
    start_ordered_windows,
    start_wall_clock_view,
)
from millrace.plans.pageviews.browsers import start_browser_switches
from millrace.plans.pageviews.counts import start_event_time_counts
from millrace.plans.pageviews.sessions import start_sessions
from millrace.streaming.event_time import BUFFERED_ROWS
from millrace.streaming.job import CLUSTER_SETTINGS
from millrace.streaming.watermarks import LATE_ROWS
from tests.support.session import wait_until, settings
from tests.support.tables import assert_same_rows, at, collect_rows


def view(second: float, browser: str = "safari", user: str = "u") -> tuple:
    return "/a", user, browser, at(second), at(second)


def make_item_row(msg_id: int, second: float) -> tuple:
    return msg_id, msg_id, Decimal("1.00"), "kite", None, 1, 1, at(second)


def test_window_is_emitted_after_both_watermarks_pass_its_end(feed):
    feed.add(shop.ITEM_ADDED, (7, 1, at(1)), (7, 1, at(60)))
    feed.add(shop.ITEM_REMOVED, (7, 1, at(2)))
    running_job = start_cart_activity(feed.job(Mode.CONTINUOUS))
    try:
        running_job.query.processAllAvailable()
        assert running_job.result().isEmpty()
        feed.add(shop.ITEM_REMOVED, (7, 1, at(4)), (7, 1, at(5)))
        wait_until(lambda: collect_rows(running_job.result()) == [(7, at(0), 1, 2, -1)])
    finally:
        running_job.stop()
    feed.add(shop.ITEM_ADDED, (7, 2, at(4.5)), (7, 3, at(5)))
    assert (
        start_cart_activity(feed.job(Mode.FINAL))
        .finish()
        .groupBy()
        .sum("added_count")
        .first()[0]
        == 3
    )
    assert collect_rows(feed.job().store.read(LATE_ROWS).select("item_id")) == [(2,)]


def test_continuous_job_emits_as_watermark_advances(feed):
    running_job = start_browser_switches(feed.job(Mode.CONTINUOUS))
    try:
        feed.add(shop.PAGEVIEWS, view(0, "chrome"), view(0.5))
        running_job.query.processAllAvailable()
        assert running_job.result().isEmpty()
        feed.add(shop.PAGEVIEWS, view(6))
        wait_until(lambda: running_job.result().count() == 1)
    finally:
        running_job.stop()


def test_idle_stream_does_not_block_watermark_after_timeout(feed):
    feed.add(shop.ITEM_ADDED, (7, 1, at(1)), (7, 1, at(31)), (7, 1, at(60)))
    assert collect_rows(
        start_demand_history(feed.job(idle_after=30 * SECOND), 5 * SECOND).finish()
    ) == [(1, at(5), 1, 1)]


@pytest.mark.parametrize(
    ("options", "changes"), [({"wait_for_order": True}, []), ({}, [("+I", 1)])]
)
def test_changelog_buffers_rows_only_with_wait_for_order(feed, options, changes):
    feed.add(shop.ITEM_ADDED, (7, 1, at(0)))
    assert (
        collect_rows(
            start_cart_changelog(feed.job(), **options)
            .finish()
            .select("op", "quantity")
        )
        == changes
    )


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_add_events_alone_trigger_abandonment_alert_regardless_of_file_order(
    feed, files_per_batch
):
    for row in ((8, 1, at(7200)), (7, 1, at(0)), (7, 2, at(60))):
        feed.add(shop.ITEM_ADDED, row)
    assert collect_rows(
        start_abandoned_carts(feed.job(files_per_batch=files_per_batch)).finish()
    ) == [(7, at(60), 2, 2)]


def test_ordered_window_closes_on_wall_clock_time_without_new_input(spark, feed):
    feed.add(shop.ALL_ITEMS, make_item_row(2, 0), make_item_row(1, 1))
    running_job = start_wall_clock_view(
        feed.job(Mode.CONTINUOUS), size=2 * SECOND, view="quiet_items"
    )
    try:
        wait_until(
            lambda: sorted(
                collect_rows(spark.table("quiet_items").select("sort_no", "id"))
            )
            == [(1, 1), (2, 2)]
        )
    finally:
        running_job.stop()


def test_windows_align_to_epoch_and_include_pre_epoch_timestamps(feed):
    feed.add(
        shop.PAGEVIEWS,
        *(
            ("/a", "u", None, datetime(1969, 12, 31, 23, 59, second), at(0))
            for second in (52, 53)
        ),
    )
    counts = start_event_time_counts(feed.job(), size=11 * SECOND).finish()
    assert collect_rows(counts) == [(datetime(1969, 12, 31, 23, 59, 49), 2)]


def test_join_started_on_empty_input_distributes_hot_key_and_records_late_rows(feed):
    start_brand_join(feed.job()).wait()
    feed.add(shop.UNENRICHED_ITEMS, *(make_item_row(i, 1000) for i in range(400)))
    feed.add(shop.BRANDS, (1, 1, "Breeze", at(1000)))
    rows_per_task = collect_rows(
        start_brand_join(feed.job())
        .finish()
        .groupBy("_metadata.file_path")
        .count()
        .select("count")
    )
    assert sum(count for count, in rows_per_task) == 400 and max(rows_per_task) < (200,)

    feed.add(shop.BRANDS, (2, 9, "Other", at(1000)))
    start_brand_join(feed.job()).wait()
    feed.add(shop.UNENRICHED_ITEMS, make_item_row(500, 940), make_item_row(501, 941))
    assert start_brand_join(feed.job()).finish().count() == 401
    assert collect_rows(feed.job().store.read(LATE_ROWS)) == [
        ("unenriched_items", 500, at(940))
    ]


def test_pattern_match_waits_for_out_of_order_rows_and_records_late_rows(feed):
    feed.add(
        shop.PAGEVIEWS, view(10, "chrome"), view(10.5, "safari"), view(14, user="other")
    )
    assert start_browser_switches(feed.job()).finish().isEmpty()

    feed.add(
        shop.PAGEVIEWS,
        view(10.25, "firefox"),
        view(8.5, "opera"),
        view(60, user="other"),
    )
    assert collect_rows(start_browser_switches(feed.job()).finish()) == [
        ("u", "chrome", "firefox", at(10), at(10.25))
    ]
    assert collect_rows(feed.job().store.read(LATE_ROWS).select("browser")) == [
        ("opera",)
    ]
    assert collect_rows(feed.job().store.read(BUFFERED_ROWS).select("ts")) == [
        (at(60),)
    ]


def test_out_of_order_pageview_merges_two_sessions(feed):
    feed.add(shop.PAGEVIEWS, view(0), view(602, "chrome"))
    running_job = start_sessions(feed.job())
    assert (
        running_job.finish().isEmpty()
        and running_job.query.lastProgress.stateOperators[0].numRowsTotal == 2
    )
    feed.add(shop.PAGEVIEWS, view(600), view(1208, user="other"))
    assert collect_rows(start_sessions(feed.job()).finish()) == [
        ("u", at(0), at(602), 3, 2)
    ]


def test_abandoned_cart_is_emitted_when_other_carts_advance_watermark(feed):
    feed.add(shop.ITEM_ADDED, (7, 1, at(0)), (7, 1, at(1)))
    assert start_abandoned_carts(feed.job()).finish().isEmpty()
    for table in (shop.ITEM_ADDED, shop.ITEM_REMOVED):
        feed.add(table, (8, 1, at(1802)))
    assert collect_rows(start_abandoned_carts(feed.job()).finish()) == [
        (7, at(1), 1, 2)
    ]


@pytest.mark.parametrize("state", [{}, CLUSTER_SETTINGS], ids=["memory", "rocksdb"])
def test_outer_join_emits_unmatched_item_after_join_interval_expires(
    spark, feed, state
):
    feed.add(shop.UNENRICHED_ITEMS, make_item_row(1, 0), make_item_row(2, 200))
    feed.add(shop.BRANDS, (1, 1, "Breeze", at(30)), (2, 9, "Other", at(200)))
    feed.add(shop.TAX_STATUS, (1, 9, None, None, at(200)))
    with settings(spark, state):
        running_job = start_outer_enrichment(feed.job())
    assert collect_rows(running_job.finish().select("id", "outcome")) == [(1, "no_tax")]
    final_df = start_outer_enrichment(feed.job(Mode.FINAL)).finish()
    assert_same_rows(final_df.select("id", "outcome"), [(1, "no_tax"), (2, "neither")])


@pytest.mark.parametrize(
    ("start", "state"),
    [(start_brand_join, {}), (start_enriched_view, CLUSTER_SETTINGS)],
)
def test_stream_join_evicts_expired_state(spark, feed, start, state):
    state_row_counts = []
    for hour in range(4):
        feed.add(shop.UNENRICHED_ITEMS, make_item_row(hour, 3600 * hour))
        feed.add(shop.BRANDS, (hour, 1, "Breeze", at(3600 * hour)))
        feed.add(shop.TAX_STATUS, (hour, 1, None, None, at(3600 * hour)))
        with settings(spark, state):
            running_job = start(feed.job())
        assert running_job.finish().count() == hour + 1
        state_row_counts.append(
            [
                operator.numRowsTotal
                for operator in running_job.query.lastProgress.stateOperators
            ]
        )
    assert state_row_counts[-1] == state_row_counts[-2]


def test_closed_window_is_written_in_sorted_order(spark, feed):
    feed.add(
        shop.ALL_ITEMS,
        *(make_item_row(i * 37 % 100, i) for i in range(100)),
        make_item_row(100, 600),
    )
    start_ordered_windows(feed.job()).wait()
    files = sorted(feed.target.glob("commits/*/ordered_items/*.parquet"))
    assert [
        row.id for path in files for row in spark.read.parquet(str(path)).collect()
    ] == list(range(100))


def test_open_window_rows_are_written_to_buffer_only_once(spark, feed):
    for i in range(4):
        feed.add(shop.ALL_ITEMS, make_item_row(i, i))
        start_ordered_windows(feed.job()).wait()
    assert spark.read.parquet(f"{feed.target}/commits/*/{BUFFERED_ROWS}").count() == 4
    feed.add(shop.ALL_ITEMS, make_item_row(4, 600))
    emitted_df = start_ordered_windows(feed.job()).finish()
    assert_same_rows(
        emitted_df.select("id", "sort_no"), [(0, 1), (1, 2), (2, 3), (3, 4)]
    )


def test_changelog_includes_late_revision_only_if_latest_for_item(feed):
    def make_revision(msg_id: int, item_id: int, name: str, second: int) -> tuple:
        return msg_id, item_id, None, name, None, None, None, at(second)

    feed.add(
        shop.ALL_ITEMS,
        make_revision(1, 1, "kite", 10),
        make_revision(2, 2, "mug", 30),
        make_revision(3, 3, "pen", 60),
    )
    start_item_changelog(feed.job()).wait()
    feed.add(
        shop.ALL_ITEMS,
        make_revision(4, 1, "box kite", 20),
        make_revision(5, 2, "cup", 20),
    )
    changes = start_item_changelog(feed.job()).finish().select("op", "name")
    assert_same_rows(
        changes, [("+I", "kite"), ("+I", "mug"), ("-U", "kite"), ("+U", "box kite")]
    )


@pytest.mark.parametrize("start", [start_sessions, start_browser_switches])
def test_job_cannot_resume_after_final_run(feed, start):
    feed.add(shop.PAGEVIEWS, view(0))
    start(feed.job(Mode.FINAL)).wait()
    with pytest.raises(RuntimeError, match="final run"):
        start(feed.job())
