from threading import Event

import pytest

from millrace import Job, Mode, shop
from millrace.functions.times import MILLISECOND
from millrace.plans.carts.actions import start_items_per_cart, start_merged_actions
from millrace.plans.carts.state import start_cart_state
from millrace.plans.enrichment.versioned import start_current_enrichment
from millrace.plans.items.topic_views import start_json_items_view
from millrace.plans.pageviews.counts import start_event_time_counts, start_floor_counts
from millrace.plans.pageviews.wall_clock import start_wall_clock_counts
from millrace.sources.generator import GeneratedPageviews
from tests.support.session import wait_until
from tests.support.tables import assert_same_rows, at, collect_rows

SHORT_INTERVAL = 100 * MILLISECOND


def make_pageview_row(second: float) -> tuple:
    return "/a", "u", "safari", at(second), at(100)


def test_named_job_refreshes_view_and_resumes_after_stop(spark, feed):
    job = feed.job(Mode.CONTINUOUS, name="live-cart", trigger_every=SHORT_INTERVAL)
    running = start_cart_state(job, cart_id=7, view="cart_seven")
    try:
        assert "live-cart" in [query.name for query in spark.streams.active]
        feed.add(shop.ITEM_ADDED, (7, 1, at(0)), (7, 2, at(0)), (8, 1, at(0)))
        wait_until(lambda: spark.table("cart_seven").count() == 2)
        feed.add(shop.ITEM_REMOVED, (7, 1, at(1)), (7, 1, at(1)))
        wait_until(lambda: collect_rows(spark.table("cart_seven")) == [(7, 2, 1)])
    finally:
        running.stop()

    feed.add(shop.ITEM_ADDED, *[(7, 1, at(2))] * 3)
    assert_same_rows(
        start_cart_state(feed.job(), cart_id=7).finish(), [(7, 1, 2), (7, 2, 1)]
    )


def test_stop_waits_for_current_batch_to_commit(feed):
    job = feed.job(Mode.CONTINUOUS)
    batch_started = Event()

    def append_batch(tables, batch_df) -> None:
        batch_started.set()
        tables.append(shop.ITEM_ADDED, batch_df)

    feed.add(shop.ITEM_ADDED, (7, 1, at(0)))
    running = job.each_batch(
        job.source.stream(shop.ITEM_ADDED), append_batch, shop.ITEM_ADDED
    )
    batch_started.wait(timeout=90)
    running.stop()
    assert collect_rows(running.finish()) == [(7, 1, at(0))]


def test_aggregate_changelog_records_net_changes_per_batch(feed):
    for table, units in (
        (shop.ITEM_ADDED, 3),
        (shop.ITEM_REMOVED, 1),
        (shop.ITEM_REMOVED, 3),
        (shop.ITEM_ADDED, 1),
    ):
        feed.add(table, *[(None, 1, at(0))] * units)
        start_cart_state(feed.job(), changelog=True).wait()
    changes_df = (
        feed.job().store.read("cart_state_changes").select("batch_id", "op", "quantity")
    )
    assert_same_rows(
        changes_df, [(0, "+I", 3), (1, "-U", 3), (1, "+U", 2), (2, "-D", 2)]
    )


def test_join_retracts_rows_when_brand_is_renamed_or_no_longer_matches(feed):
    feed.add(shop.TAX_STATUS, (1, 1, None, None, at(0)))
    feed.add(shop.UNENRICHED_ITEMS, (1, 5, None, "kite", None, 1, 1, at(0)))
    for table, row in (
        (shop.BRANDS, (1, 1, "Breeze", at(1))),
        (shop.BRANDS, (2, 1, "Gale", at(2))),
        (shop.UNENRICHED_ITEMS, (2, 5, None, "kite", None, 9, 1, at(3))),
    ):
        feed.add(table, row)
        start_current_enrichment(feed.job(), changelog=True).wait()
    changes_df = (
        feed.job()
        .store.read("enriched_items_changes")
        .select("batch_id", "op", "brand_name")
    )
    assert_same_rows(
        changes_df,
        [
            (0, "+I", "Breeze"),
            (1, "-U", "Breeze"),
            (1, "+U", "Gale"),
            (2, "-D", "Gale"),
        ],
    )


def test_unchanged_dimension_updates_do_not_rewrite_items(spark, feed):
    feed.add(shop.UNENRICHED_ITEMS, (1, 5, None, "kite", None, 1, 1, at(0)))
    for i in range(2):
        feed.add(shop.BRANDS, (i, 1, "Breeze", at(i)))
        feed.add(shop.TAX_STATUS, (i, 1, None, None, at(i)))
        start_current_enrichment(feed.job()).wait()
    assert spark.read.parquet(f"{feed.target}/commits/*/enriched_items").count() == 1


def test_view_reflects_appended_rows(spark, feed):
    running = start_json_items_view(
        feed.job(Mode.CONTINUOUS, trigger_every=SHORT_INTERVAL), view="growing_items"
    )
    try:
        feed.add(shop.JSON_MESSAGES, ("items", 0, 0, at(0), b'{"id":1}', b"{}"))
        wait_until(lambda: spark.table("growing_items").count() == 1)
        feed.add(shop.JSON_MESSAGES, ("items", 0, 1, at(0), b'{"id":1}', b"{}"))
        wait_until(lambda: spark.table("growing_items").count() == 2)
    finally:
        running.stop()


def test_downstream_job_can_consume_streaming_view(spark, feed, tmp_path):
    feed.add(shop.ITEM_ADDED, (7, 1, at(0)))
    feed.add(shop.ITEM_REMOVED, (7, 1, at(1)))
    start_merged_actions(feed.job(), view="both_actions").wait()
    removals_df = spark.sql("SELECT * FROM both_actions WHERE action = 'REMOVE'")
    downstream = Job(feed.job().source, str(tmp_path / "removals")).append(
        removals_df, shop.CART_ACTIONS_TOPIC
    )
    assert collect_rows(downstream.finish()) == [(7, 1, "REMOVE")]


def test_late_rows_are_dropped_only_with_watermark(feed, tmp_path):
    def run_both_jobs() -> tuple:
        floor_counts_df = start_floor_counts(
            Job(feed.job().source, str(tmp_path / "floor"))
        ).finish()
        return floor_counts_df, start_event_time_counts(feed.job())

    for second in (0, 20):
        feed.add(shop.PAGEVIEWS, make_pageview_row(second), make_pageview_row(20))
        run_both_jobs()[1].wait()
    feed.add(shop.PAGEVIEWS, make_pageview_row(0.5), make_pageview_row(15))
    floor_counts_df, watermarked_job = run_both_jobs()

    assert_same_rows(floor_counts_df, [(at(0), 2), (at(15), 1), (at(20), 3)])
    assert_same_rows(watermarked_job.finish(), [(at(0), 1), (at(15), 1), (at(20), 3)])
    assert watermarked_job.recently_dropped() == 1


def test_processing_time_window_closes_without_new_input(feed):
    running = start_wall_clock_counts(
        feed.job(Mode.CONTINUOUS, trigger_every=SHORT_INTERVAL)
    )
    try:
        feed.add(
            shop.PAGEVIEWS, make_pageview_row(0), (None, *make_pageview_row(0)[1:])
        )
        wait_until(
            lambda: collect_rows(running.result().select("row_count", "cnt"))
            == [(2, 1)]
        )
    finally:
        running.stop()


def test_job_consumes_generated_pageviews(spark, tmp_path):
    running = start_event_time_counts(
        Job(GeneratedPageviews(spark), str(tmp_path), Mode.CONTINUOUS)
    )
    try:
        wait_until(
            lambda: sum(count for _, count in collect_rows(running.result())) >= 100
        )
    finally:
        running.stop()


def test_uses_rocksdb_state_store_on_cluster(feed, monkeypatch):
    monkeypatch.setattr("millrace.streaming.job.is_local", lambda _: False)
    for _ in range(2):
        feed.add(shop.ITEM_ADDED, (7, 1, at(0)))
        running = start_items_per_cart(feed.job())
        counts_df = running.finish()
    assert collect_rows(counts_df) == [(7, 2)]
    assert (
        "rocksdbPutCount" in running.query.lastProgress.stateOperators[0].customMetrics
    )


def test_starting_job_leaves_session_config_unchanged(spark, feed):
    original_conf = spark.conf.getAll
    start_items_per_cart(feed.job()).wait()
    assert spark.conf.getAll == original_conf


def test_existing_output_without_checkpoint_raises(feed):
    with feed.job().store.transaction() as tables:
        tables.marks["batch_id"] = 3
    with pytest.raises(RuntimeError, match="no checkpoint"):
        start_items_per_cart(feed.job())


def test_remember_persists_value_across_runs(feed):
    assert [
        feed.job().remember("salts", factory) for factory in (lambda: 3, lambda: 4)
    ] == [3, 3]


def test_backlog_can_be_processed_one_file_per_batch(feed):
    for _ in range(3):
        feed.add(shop.ITEM_ADDED, (7, 1, at(0)))
    running = start_items_per_cart(feed.job(files_per_batch=1))
    assert collect_rows(running.finish()) == [(7, 3)]
    assert running.query.lastProgress.batchId == 2
