"""Validate query results against reference SQL, brute-force implementations or property checks."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from millrace import shop
from millrace.catalog import CATALOG
from millrace.plans import get_reference_sql
from millrace.plans.messages import in_hex
from millrace.plans.pageviews.audience import estimate_users
from millrace.plans.pageviews.intake import summarize_archive
from tests.support import brute_force, promises
from tests.support.tables import assert_same_rows, read_tables, collect_rows, run_sql

# Final transformations for queries that post-process their job's output.
RESULT_FORMATTERS = {
    "avro_dead_letters": lambda df: df.selectExpr(
        *shop.MESSAGE_ID, "side", "reason", "hex(IF(side = 'key', msg_key, msg_value))"
    ),
    "avro_to_json_transcode": lambda df: df.drop("msg_time"),
    "distinct_users_approx": estimate_users,
    "enriched_items_publish": in_hex,
    "merged_cart_messages": in_hex,
    "pageviews_archive": summarize_archive,
}


def check_result(query_name: str, result_df: DataFrame, input_dir: Path) -> None:
    """Assert that ``result_df`` matches the expected result of ``query_name`` for the tables in ``input_dir``."""
    if reference_sql := get_reference_sql(CATALOG[query_name].query):
        columns, expected = run_sql(input_dir, reference_sql)
        assert result_df.columns == columns
        assert_same_rows(result_df, expected)
    elif hasattr(brute_force, query_name):
        assert_same_rows(
            result_df, getattr(brute_force, query_name)(read_tables(input_dir))
        )
    else:
        getattr(promises, query_name)(collect_rows(result_df), read_tables(input_dir))


def check_job_result(query_name: str, df: DataFrame, input_dir: Path) -> None:
    """Run :func:`check_result` on the output of the query's resumable job, formatting it first if needed."""
    check_result(
        query_name,
        RESULT_FORMATTERS[query_name](df) if query_name in RESULT_FORMATTERS else df,
        input_dir,
    )


@contextmanager
def run_ahead(
    request: pytest.FixtureRequest, scenario: Callable[..., None]
) -> Iterator[dict[tuple, Future]]:
    """Submit ``scenario`` with the parameters of each selected test that uses the requesting fixture.

    Query planning dominates Spark's runtime on tiny inputs, so running scenarios concurrently is much faster.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    try:
        yield {
            tuple(sorted(case.items())): pool.submit(scenario, **case) for case in cases
        }
    finally:
        pool.shutdown(cancel_futures=True)


def await_case(futures: dict[tuple, Future], **case: str) -> None:
    """Wait for a scenario submitted by :func:`run_ahead` and propagate any exception."""
    futures[tuple(sorted(case.items()))].result()
