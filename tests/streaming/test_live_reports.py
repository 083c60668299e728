"""Tests for when streaming reports emit results and how much state they retain."""

from decimal import Decimal

from millrace import Mode, shop
from millrace.plans.carts.demand import start_demand_history
from millrace.plans.carts.removals import REPLAYED_LINES, start_unbacked_removals
from millrace.plans.enrichment.versioned import start_as_of_enrichment
from millrace.plans.pageviews.audience import start_rolling_rates, start_users_so_far
from millrace.plans.pageviews.browsers import start_browser_runs, start_switch_rates
from millrace.streaming.event_time import BUFFERED_ROWS
from tests.support.tables import assert_same_rows, at, collect_rows


def view(second: float, browser: str = "safari", user: str = "u") -> tuple:
    return "/a", user, browser, at(second), at(second)


def make_item_row(msg_id: int, second: float) -> tuple:
    return msg_id, msg_id, Decimal("1.00"), "kite", None, 1, 1, at(second)


def test_as_of_enrichment_uses_effective_brand_name_regardless_of_age(feed):
    feed.add(shop.UNENRICHED_ITEMS, make_item_row(1, 5), make_item_row(2, 9000))
    feed.add(
        shop.BRANDS,
        (1, 1, "Breeze", at(0)),
        (2, 1, "Gale", at(10)),
        (3, 1, "Storm", at(9001)),
    )
    feed.add(shop.TAX_STATUS, (1, 1, None, None, at(9000)))
    assert collect_rows(
        start_as_of_enrichment(feed.job()).finish().select("id", "brand_name")
    ) == [(1, "Breeze")]
    assert collect_rows(feed.job().store.read("current_brands").select("name")) == [
        ("Gale",)
    ]
    final_df = start_as_of_enrichment(feed.job(Mode.FINAL)).finish()
    assert_same_rows(final_df.select("id", "brand_name"), [(1, "Breeze"), (2, "Gale")])


def test_cumulative_counts_buffer_one_row_per_user_and_include_late_views_in_later_windows(
    feed,
):
    feed.add(
        shop.PAGEVIEWS, *(view(second) for second in range(50)), view(70, user="other")
    )
    assert collect_rows(start_users_so_far(feed.job()).finish()) == [
        (at(0), at(60), 50, 1)
    ]
    assert feed.job().store.read(BUFFERED_ROWS).count() == 2
    feed.add(shop.PAGEVIEWS, view(30, user="late"), view(130))
    assert_same_rows(
        start_users_so_far(feed.job()).finish(),
        [(at(0), at(60), 50, 1), (at(0), at(120), 52, 3)],
    )


def test_rolling_rates_evict_pageviews_outside_lookback_window(feed):
    feed.add(shop.PAGEVIEWS, view(0), view(20, "chrome"), view(30))
    assert_same_rows(
        start_rolling_rates(feed.job()).finish(),
        [("u", at(0), 1, 1), ("u", at(20), 1, 1)],
    )
    assert_same_rows(
        feed.job().store.read(BUFFERED_ROWS).select("ts"), [(at(20),), (at(30),)]
    )
    assert ("u", at(30), 2, 2) in collect_rows(
        start_rolling_rates(feed.job(Mode.FINAL)).finish()
    )


def test_switch_rates_count_user_once_per_window_across_batches(feed):
    feed.add(shop.PAGEVIEWS, view(10, "chrome"), view(10.5), view(20, user="other"))
    assert start_switch_rates(feed.job()).finish().isEmpty()
    feed.add(shop.PAGEVIEWS, view(30, "chrome"), view(30.5), view(70, user="other"))
    assert collect_rows(start_switch_rates(feed.job()).finish()) == [
        (at(0), "chrome", "safari", 2, 1)
    ]


def test_later_batch_extends_one_browser_run_and_closes_another(feed):
    feed.add(
        shop.PAGEVIEWS,
        view(0),
        view(0, user="other"),
        view(10),
        view(10, "chrome", "other"),
    )
    start_browser_runs(feed.job()).wait()
    expected_runs = [
        ("u", 1, "safari", at(0), at(10), 2, None),
        ("other", 1, "safari", at(0), at(0), 1, "chrome"),
        ("other", 2, "chrome", at(10), at(10), 1, None),
    ]
    assert_same_rows(start_browser_runs(feed.job(Mode.FINAL)).finish(), expected_runs)


def test_state_retains_rejected_removals_and_evicts_empty_cart_lines(feed):
    feed.add(shop.ITEM_ADDED, (8, 1, at(0)), (7, 1, at(10)), (7, 1, at(11)))
    feed.add(shop.ITEM_REMOVED, (7, 1, at(0)), (8, 1, at(1)), (7, 1, at(12)))
    start_unbacked_removals(feed.job()).wait()
    assert collect_rows(feed.job().store.read(REPLAYED_LINES)) == [
        (7, 1, 1, at(0), 1, 0)
    ]
    feed.add(shop.ITEM_REMOVED, (7, 1, at(13)), (7, 1, at(14)))
    assert collect_rows(start_unbacked_removals(feed.job(Mode.FINAL)).finish()) == [
        (7, 1, 2, at(0), 0, -2)
    ]


def test_demand_history_includes_carts_from_earlier_batches(feed):
    feed.add(
        shop.ITEM_ADDED, (7, 1, at(0)), (7, 1, at(1)), (8, 1, at(2)), (9, 2, at(600))
    )
    feed.add(shop.ITEM_REMOVED, (8, 1, at(600)))
    assert collect_rows(start_demand_history(feed.job()).finish()) == [
        (1, at(600), 2, 3)
    ]
    final_df = start_demand_history(feed.job(Mode.FINAL)).finish()
    assert_same_rows(
        final_df, [(1, at(600), 2, 3), (1, at(1200), 1, 2), (2, at(1200), 1, 1)]
    )
