"""Tests for rerunning batch jobs against the same target, with and without new input."""

import pytest

from millrace import Mode, shop
from millrace.catalog import CATALOG
from millrace.plans.topics.offsets import resume_groups
from tests.support.expectations import await_case, run_ahead
from tests.support.tables import (
    IncrementalJobHarness,
    assert_same_rows,
    at,
    collect_rows,
    write_tables,
)

REPEATABLE_JOBS = [
    "cart_changelog_merge",
    "item_price_history",
    "late_pageviews",
    "pageviews_closed_windows",
    "window_counts_backfill",
]


@pytest.fixture(scope="module")
def repeated_runs(request, spark, awkward, tmp_path_factory):
    root = tmp_path_factory.mktemp("reruns")

    def is_before_cutoff(table, row: tuple) -> bool:
        record = dict(zip(table.columns, row))
        return (record.get("proc_time") or record.get("msg_time") or at(0)) < at(
            4202.25
        )

    first_batch = {
        table: [row for row in rows if is_before_cutoff(table, row)]
        for table, rows in awkward.items()
    }
    second_batch = {
        table: [row for row in rows if not is_before_cutoff(table, row)]
        for table, rows in awkward.items()
    }

    def assert_reruns_match_single_run(name: str) -> None:
        run_job = CATALOG[name].job
        incremental = IncrementalJobHarness(spark, root / name)
        baseline = IncrementalJobHarness(spark, root / name)
        for batch, mode in (
            (first_batch, Mode.CATCH_UP),
            (second_batch, Mode.FINAL),
            ({}, Mode.FINAL),
        ):
            write_tables(incremental.inputs, batch)
            result_df = run_job(incremental.job(mode))
        assert_same_rows(result_df, run_job(baseline.job(Mode.FINAL)))

    with run_ahead(request, assert_reruns_match_single_run) as runs:
        yield runs


@pytest.mark.parametrize("name", REPEATABLE_JOBS)
def test_reruns_match_single_run(repeated_runs, name):
    await_case(repeated_runs, name=name)


@pytest.mark.parametrize(
    ("start", "offsets"),
    [("group-offsets", [6, 7]), ("earliest", [5, 6, 7]), ("latest", [7])],
)
def test_consumer_group_resumes_from_committed_offset(feed, start, offsets):
    feed.add(shop.OFFSET_COMMITS, ("billing", "items", 0, 6, at(0)))
    feed.add(
        shop.JSON_MESSAGES,
        *(("items", 0, offset, at(0), None, b"{}") for offset in (5, 6))
    )
    resume_groups(feed.job(), start)
    feed.add(shop.JSON_MESSAGES, ("items", 0, 7, at(1), None, b"{}"))
    delivered = collect_rows(
        resume_groups(feed.job()).select("msg_offset", "msg_value")
    )
    assert sorted(delivered) == [(offset, b"{}") for offset in offsets]
