"""Tests for physical plan properties that matter at scale but are not visible in results on small tables."""

import re

import pytest

from millrace import Job, Mode, shop
from millrace.catalog import CATALOG
from millrace.plans.carts.state import start_cart_state
from millrace.plans.enrichment.live import start_brand_join
from millrace.plans.pageviews.audience import start_active_users
from millrace.plans.pageviews.counts import start_hopping_counts
from tests.support.session import get_last_batch_plan, get_formatted_plan
from tests.support.tables import assert_same_rows, at


@pytest.fixture
def plan_of_stream(spark, awkward_dir):
    def run_and_get_plan(start_job, **options) -> str:
        running_job = start_job(Job.once(spark, str(awkward_dir)), **options)
        running_job.wait()
        return get_last_batch_plan(running_job.query)

    return run_and_get_plan


def get_scanned_columns(plan: str) -> set[str]:
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    return set(re.findall(r"(\w+)#", " ".join(scans)))


def test_cart_filter_is_pushed_down_to_both_scans(plan_of_stream):
    assert (
        plan_of_stream(start_cart_state, cart_id=1234).count("EqualTo(cart_id,1234)")
        == 2
    )


def test_window_counts_read_two_columns_and_shuffle_once(plan_of_stream):
    plan = plan_of_stream(start_hopping_counts)
    assert get_scanned_columns(plan) == {"url", "proc_time"}
    assert plan.count("Exchange") == 1
    assert "partial_count" in plan.partition("Exchange")[2]


def test_active_users_share_state_rows_and_are_deduplicated_across_restart(feed):
    def add_pageviews(user_ids: range) -> None:
        feed.add(
            shop.PAGEVIEWS,
            *(("/", f"user {user_id}", "X", at(1), at(2)) for user_id in user_ids),
        )

    add_pageviews(range(3000))
    running_job = start_active_users(feed.job())
    running_job.wait()
    assert (
        0
        < sum(
            operator.numRowsTotal
            for operator in running_job.query.lastProgress.stateOperators
        )
        < 300
    )
    add_pageviews(range(2000, 4000))
    feed.add(shop.PAGEVIEWS, ("/", None, None, at(1), at(2)))
    expected = [
        (at(start), *browser_counts)
        for start in (-5, 0)
        for browser_counts in [("X", 5000, 4000), (None, 1, 0)]
    ]
    assert_same_rows(start_active_users(feed.job(Mode.FINAL)).finish(), expected)


def test_stream_join_prunes_unused_columns_from_state(plan_of_stream):
    plan = plan_of_stream(start_brand_join)
    assert "StreamingSymmetricHashJoin" in plan
    assert get_scanned_columns(plan) == {
        "msg_id",
        "id",
        "brand_id",
        "name",
        "proc_time",
    }


@pytest.mark.parametrize(
    "name", ["topic_offset_audit", "reader_group_lag", "key_placement_audit"]
)
def test_audits_do_not_read_message_values(spark, awkward_dir, name):
    schemas = re.findall(
        r"ReadSchema: (.*)",
        get_formatted_plan(CATALOG[name].query(spark, str(awkward_dir))),
    )
    assert schemas and not any("msg_value" in schema for schema in schemas)
