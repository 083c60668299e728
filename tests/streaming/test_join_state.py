"""Tests for the state store contents and overhead of the enrichment stream-stream joins."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from millrace import Job, Mode, ParquetTables, shop
from millrace.operators.salting import MAX_HOT_KEYS
from millrace.plans.enrichment.live import (
    start_brand_join,
    start_enriched_readback,
    start_enrichment_from_messages,
    start_outer_enrichment,
)
from millrace.plans.enrichment.sides import build_item_salting
from millrace.plans.messages import DECLARED_AVRO
from millrace.sources.topics import FolderTopics, TopicTables
from millrace.streaming.job import CLUSTER_SETTINGS
from tests.support import brute_force
from tests.support.session import settings
from tests.support.tables import assert_same_rows, at, collect_rows
from tests.support.wire import encode_json_record

PRICE = Decimal("1.00")


def make_item_row(
    msg_id: int, second: float, brand: int | None = 1, status: int | None = 1
) -> tuple:
    return msg_id, msg_id, PRICE, "kite", None, brand, status, at(second)


def test_small_state_does_not_preallocate_disk_space(spark, feed):
    feed.add(shop.UNENRICHED_ITEMS, make_item_row(1, 0))
    local_dir = Path(
        spark._jvm.org.apache.spark.util.Utils.getLocalDir(spark._jsc.sc().conf())
    )
    existing_manifests = set(local_dir.rglob("MANIFEST-*"))
    with settings(spark, CLUSTER_SETTINGS):
        start_brand_join(feed.job()).wait()
    allocated_bytes = [
        512 * path.stat().st_blocks
        for path in set(local_dir.rglob("MANIFEST-*")) - existing_manifests
    ]
    assert allocated_bytes and max(allocated_bytes) < 2**20


def test_existing_brands_and_statuses_are_not_replicated_without_hot_keys(feed):
    def make_message(topic: str, key_id: int, **fields: int) -> tuple:
        return (
            topic,
            0,
            key_id,
            at(120),
            encode_json_record({"id": key_id}).encode(),
            encode_json_record(fields).encode(),
        )

    ids = range(100)
    items = (
        make_message("unenriched_items", i, brand_id=i, tax_status_id=i) for i in ids
    )
    dimensions = (
        make_message(topic, i) for topic in ("brands", "tax_status") for i in ids
    )
    feed.add(shop.JSON_MESSAGES, *items, *dimensions)
    running = start_enrichment_from_messages(feed.job())
    assert_same_rows(running.finish().select("id"), [(i,) for i in ids])
    joins = (
        op
        for op in running.query.lastProgress.stateOperators
        if op.operatorName == "symmetricHashJoin"
    )
    assert [join.numRowsTotal for join in joins] == [200, 200]


def test_new_hot_brand_is_salted_despite_existing_future_dated_item(feed):
    future_item = (*make_item_row(99, 0, brand=99)[:-1], datetime(2999, 1, 1))
    feed.add(
        shop.UNENRICHED_ITEMS,
        future_item,
        *(make_item_row(i, 0, brand=100 + i) for i in range(99))
    )
    start_brand_join(feed.job()).wait()
    feed.add(shop.UNENRICHED_ITEMS, *(make_item_row(i, 1000) for i in range(100, 500)))
    feed.add(shop.BRANDS, (1, 1, "Breeze", at(1000)))
    rows_per_task = collect_rows(
        start_brand_join(feed.job())
        .finish()
        .groupBy("_metadata.file_path")
        .count()
        .select("count")
    )
    assert sum(count for count, in rows_per_task) == 400 and max(rows_per_task) < (200,)


@pytest.mark.parametrize("older_target", [False, True])
def test_existing_and_new_rows_join_exactly_once_with_null_keys_and_duplicates(
    feed, older_target
):
    if older_target:
        min_salts = {"brand_id": 8, "tax_status_id": 8}
        feed.job().remember(
            "salts",
            lambda: {"hot_keys": {key: [] for key in min_salts}, "least": min_salts},
        )
    other_items = [make_item_row(i, 0, brand=i, status=i) for i in range(100, 200)]
    initial_items = [
        make_item_row(1, 230),
        make_item_row(1, 230),
        make_item_row(2, 230, brand=None),
        make_item_row(3, 230, status=None),
    ]
    feed.add(shop.UNENRICHED_ITEMS, *initial_items, *other_items)
    feed.add(shop.BRANDS, (1, 1, None, at(220)), (2, None, "Keyless", at(220)))
    start_outer_enrichment(feed.job()).wait()
    new_ids = range(10, 30)
    feed.add(shop.UNENRICHED_ITEMS, *(make_item_row(i, 240) for i in new_ids))
    feed.add(
        shop.TAX_STATUS, (1, 1, None, None, at(290)), (2, None, None, None, at(290))
    )

    enriched_df = start_outer_enrichment(feed.job(Mode.FINAL)).finish()
    matched = [(i, 1, 1) for i in (1, 1, *new_ids)]
    unmatched = [
        (2, None, 1),
        (3, 1, None),
        *((msg_id, None, None) for msg_id, *_ in other_items),
    ]
    assert_same_rows(
        enriched_df.select("item_msg_id", "brand_msg_id", "tax_msg_id"),
        matched + unmatched,
    )


@pytest.mark.parametrize(
    ("listed", "measured", "copies"),
    [
        (2, {"measured_until": 0}, [20, 3, 1]),
        (MAX_HOT_KEYS, {"measured_until": 0}, [20, 3, 3]),
        (2, {}, [20, 8, 8]),
    ],
    ids=["all hot keys listed", "list is full", "target without a measured time"],
)
def test_salting_is_skipped_only_for_known_cold_keys(spark, listed, measured, copies):
    hot_keys = [(0, 20), *((brand, 3) for brand in range(1, listed))]
    salting = build_item_salting({"brand_id": hot_keys}, {"brand_id": 8}, **measured)[
        "brand_id"
    ]
    replicated_df = salting.copy(
        spark.sql("VALUES 0L, 1L, 1000L AS brands(brand_id)"), period_start=F.lit(0)
    )
    assert_same_rows(
        replicated_df.groupBy("brand_id").count(), zip([0, 1, 1000], copies)
    )


def test_only_final_mode_skips_state_row_count_lookups(
    spark, awkward, awkward_dir, tmp_path
):
    def measure_state_metrics(mode: Mode) -> tuple[int, int]:
        job = Job(
            ParquetTables(spark, str(awkward_dir)), str(tmp_path / mode.value), mode
        )
        with settings(spark, CLUSTER_SETTINGS):
            reader = start_enriched_readback(job)
        assert_same_rows(reader.finish(), brute_force.enriched_topic_readback(awkward))
        state_operators = reader.upstream[0].query.lastProgress.stateOperators
        lookups = sum(op.customMetrics["rocksdbGetCount"] for op in state_operators)
        return lookups, sum(op.numRowsTotal for op in state_operators)

    lookups, state_row_count = measure_state_metrics(Mode.CATCH_UP)
    final_lookups, _ = measure_state_metrics(Mode.FINAL)
    assert state_row_count > 0 and final_lookups < 0.9 * lookups


def test_final_outer_enrichment_replicates_only_hot_brand_and_evicts_all_state(feed):
    cold_ids, hot_ids = range(1, 81), range(81, 101)
    items = [
        make_item_row(i, 120, brand=0 if i in hot_ids else i, status=None)
        for i in (*cold_ids, *hot_ids)
    ]
    feed.add(shop.UNENRICHED_ITEMS, *items)
    feed.add(
        shop.BRANDS, *((brand, brand, "Breeze", at(120)) for brand in (0, *cold_ids))
    )
    running = start_outer_enrichment(feed.job(Mode.FINAL))
    expected = [(i, 0 if i in hot_ids else i, "no_tax") for i in (*cold_ids, *hot_ids)]
    assert_same_rows(running.finish().select("id", "brand_msg_id", "outcome"), expected)
    initial_count, final_count = (
        sum(join.numRowsTotal for join in batch.stateOperators)
        for batch in running.query.recentProgress
    )
    # Both joins keep every item in state. The hot brand has 20% of the items, so it needs four salts for eight tasks.
    assert (initial_count, final_count) == (2 * len(items) + len(cold_ids) + 4, 0)


def test_outer_enrichment_of_empty_topics_returns_no_rows(spark, tmp_path):
    source = TopicTables(FolderTopics(spark, str(tmp_path / "topics")), DECLARED_AVRO)
    assert (
        start_outer_enrichment(Job(source, str(tmp_path / "job"), Mode.FINAL))
        .finish()
        .isEmpty()
    )
