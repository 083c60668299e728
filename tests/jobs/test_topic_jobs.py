"""Hand-computed test cases for the jobs that take over, declare, repartition and read back topics."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from millrace import Job, Mode, shop
from millrace.functions.times import MILLISECOND
from millrace.plans.carts.takeover import GROUP_POSITIONS, start_cart_takeover
from millrace.plans.topics.own_tables import EVENTS, start_own_topic
from millrace.plans.topics.repartitioning import repartition_topics
from millrace.schemas import SchemaError, Table
from millrace.streaming.deliveries import deduplicate_messages
from tests.support.session import wait_until, get_formatted_plan
from tests.support.tables import assert_same_rows, at, collect_rows

READINGS_TABLE = Table(
    "readings",
    "site string, day date, ok boolean, level float, mass double, cost decimal(10,2), raw binary, at timestamp_ntz",
)


def add(partition: int, offset: int, value: bytes | None = None) -> tuple:
    return (
        "item_added",
        partition,
        offset,
        at(0),
        b'{"cart_id":7}',
        value or b'{"item_id":%d}' % offset,
    )


@pytest.mark.parametrize(
    ("start", "items"),
    [
        ("group-offsets", [6, 8, 20, 30]),
        ("earliest", [5, 6, 8, 20, 30]),
        ("latest", [8]),
    ],
)
def test_takeover_respects_starting_offsets_and_commits_end_offsets(
    feed, tmp_path, start, items
):
    commits = [(0, 7, 0), (0, 6, 1), (1, 22, 0)]
    feed.add(
        shop.OFFSET_COMMITS,
        *(
            ("cart_service", "item_added", *position, at(time))
            for *position, time in commits
        )
    )
    feed.add(
        shop.JSON_MESSAGES, add(0, 5), add(0, 6), add(0, 6), add(1, 20), add(40, 30)
    )
    start_cart_takeover(feed.job(), start=start).wait()
    feed.add(shop.JSON_MESSAGES, add(0, 6), add(0, 8), add(0, 9, b"no JSON"))
    assert_same_rows(
        start_cart_takeover(feed.job()).finish(),
        [(7, item_id, "ADD") for item_id in items],
    )

    committed_offsets = collect_rows(feed.job().store.read(GROUP_POSITIONS))
    assert_same_rows(
        [row[2:4] for row in committed_offsets], [(0, 10), (1, 21), (40, 31)]
    )
    feed.add(shop.OFFSET_COMMITS, *committed_offsets)
    assert (
        start_cart_takeover(Job(feed.job().source, str(tmp_path / "next")))
        .finish()
        .isEmpty()
    )


@pytest.mark.parametrize("encoding", ["avro", "json"])
def test_custom_declared_table_round_trips_through_topic(spark, feed, encoding):
    rows = [
        (
            "north",
            date(1969, 1, 2),
            True,
            0.5,
            -1e-7,
            Decimal("-1.29"),
            b"\0\xff",
            datetime(1950, 1, 1, 0, 0, 0, 1),
        ),
        ("", None, False, None, 2.0**70, None, b"", at(0)),
        (None,) * 8,
    ]
    (feed.inputs / "readings.parquet").mkdir()
    feed.add(READINGS_TABLE, *rows, ("closed", *rows[0][1:]))
    schema_ddl = READINGS_TABLE.ddl.replace("decimal(10,2)", "DECIMAL(10, 2)")
    declaration = (
        "readings",
        schema_ddl,
        ["site", "day"],
        "site_readings",
        40,
        encoding,
        "NOT site <=> 'closed'",
    )
    start_own_topic(feed.job(), *declaration).wait()
    assert_same_rows(spark.table("site_readings").drop("partition_no"), rows)


def test_rejects_table_that_does_not_match_declared_schema(feed):
    feed.add(EVENTS, (1, at(0), 1, "click", 1.0, None))
    with pytest.raises(SchemaError, match="value is double, expected string"):
        start_own_topic(feed.job(), columns="user_id bigint, value string")


def test_continuous_writer_and_reader_run_and_stop_together(spark, feed):
    running_job = start_own_topic(
        feed.job(Mode.CONTINUOUS, trigger_every=100 * MILLISECOND), view="live_events"
    )
    try:
        feed.add(EVENTS, (1, at(0), 1, "click", 1.0, None))
        wait_until(lambda: spark.table("live_events").count() == 1)
    finally:
        running_job.stop()
    assert not any(job.query.isActive for job in (running_job, *running_job.upstream))
    assert feed.job().store.read("registry_schemas").count() == 2


def test_repartition_rerun_appends_only_new_messages(feed):
    def make_message(partition: int, offset: int, second: int) -> tuple:
        return "items", partition, offset, at(second), b"key", None

    feed.add(
        shop.AVRO_MESSAGES,
        make_message(0, 1, 30),
        make_message(0, 2, 10),
        make_message(1, 5, 20),
    )
    repartition_topics(feed.job())
    feed.add(shop.AVRO_MESSAGES, make_message(0, 2, 10), make_message(1, 6, 0))
    repartitioned_df = repartition_topics(feed.job()).select(
        "msg_offset", "old_partition", "old_offset"
    )
    assert_same_rows(repartitioned_df, [(0, 1, 5), (1, 0, 1), (2, 0, 2), (3, 1, 6)])


def test_deduplication_shuffles_only_payloads_of_duplicate_messages(feed):
    feed.add(shop.JSON_MESSAGES, add(0, 1), add(0, 2), add(0, 2))
    deduplicated_df = deduplicate_messages(feed.job().source.read(shop.JSON_MESSAGES))
    assert_same_rows(deduplicated_df, [add(0, 1), add(0, 2)])
    unique_branch_plan = get_formatted_plan(deduplicated_df.select("*")).partition(
        "HashAggregate"
    )[0]
    assert (
        "BroadcastHashJoin LeftAnti" in unique_branch_plan
        and " Exchange" not in unique_branch_plan
    )
