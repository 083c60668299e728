"""Small end-to-end scenarios that send synthetic rows or CSV files through topics and check the result."""

from decimal import Decimal
from uuid import uuid4

import pytest
from pyspark.errors import SparkRuntimeException

from millrace import Job, Mode, shop
from millrace.operators.changelog import materialize_changelog
from millrace.options import CODECS
from millrace.plans.carts.actions import start_merged_actions
from millrace.plans.carts.changelog import start_cart_changelog
from millrace.plans.carts.state import start_cart_state
from millrace.plans.enrichment.live import start_enriched_view
from millrace.plans.items.csv_loads import start_csv_load, start_strict_csv_load
from millrace.plans.messages import insert_into_topics
from millrace.sources.literals import create_literal_df
from millrace.sources.tables import ClockStamped
from millrace.sources.topics import FolderTopics, TopicTables
from tests.support.session import settings
from tests.support.tables import assert_same_rows, collect_rows

CSV_HEADER = ",".join(shop.ITEMS_TOPIC.columns)


class SharedTopicHarness:
    """Test harness that creates jobs reading from and writing to the same topics."""

    def __init__(self, spark, folder, codec) -> None:
        self.spark = spark
        self.folder = folder
        self.codec = codec
        self.topics = FolderTopics(spark, str(folder / "topics"))
        self.tables = TopicTables(self.topics, codec)

    def job(self, by_the_clock: bool = False) -> Job:
        source = ClockStamped(self.tables) if by_the_clock else self.tables
        return Job(
            source, str(self.folder / uuid4().hex), Mode.FINAL, topics=self.topics
        )

    def insert(self, topic, *rows: tuple) -> None:
        insert_into_topics(
            self.job(), {topic: create_literal_df(self.spark, topic, rows)}, self.codec
        )


@pytest.fixture(params=CODECS)
def shared(request, spark, tmp_path) -> SharedTopicHarness:
    return SharedTopicHarness(spark, tmp_path, CODECS[request.param])


def test_builds_cart_state_from_add_and_remove_events(shared):
    shared.insert(shop.ITEM_ADDED_TOPIC, (7, 10), (7, 10), (7, 11))
    shared.insert(shop.ITEM_REMOVED_TOPIC, (7, 10), (7, 11))

    actions_df = start_merged_actions(shared.job()).finish()
    assert_same_rows(actions_df.groupBy("action").count(), [("ADD", 3), ("REMOVE", 2)])
    assert collect_rows(start_cart_state(shared.job()).finish()) == [(7, 10, 1)]
    changelog_df = start_cart_changelog(shared.job()).finish()
    assert_same_rows(
        changelog_df.where("item_id = 11").select("op", "quantity"),
        [("+I", 1), ("-D", 1)],
    )
    assert collect_rows(
        materialize_changelog(changelog_df, ["cart_id", "item_id", "quantity"])
    ) == [(7, 10, 1)]


def test_enriches_items_from_three_topics_by_processing_time(shared):
    shared.insert(shop.BRANDS_TOPIC, (3, "Breeze"))
    shared.insert(shop.TAX_STATUS_TOPIC, (4, 0.07, 0.12))
    shared.insert(
        shop.UNENRICHED_ITEMS_TOPIC,
        (1, 24.5, "Kite", "Red", 3, 4),
        (2, 3, "Line", "Unbranded", 99, 4),
    )
    assert collect_rows(
        start_enriched_view(shared.job(by_the_clock=True)).finish()
    ) == [
        (1, Decimal("24.50"), "Kite", "Red", "Breeze", Decimal("0.07"), Decimal("0.12"))
    ]


def test_csv_load_publishes_each_file_once_including_header(shared, tmp_path):
    csv_dir, job = tmp_path / "csv", shared.job()
    csv_dir.mkdir()
    for filename, text in (
        ("a.csv", f"{CSV_HEADER}\r\n# note\r\n1,2.5,Kite,Red,3,4\r\n"),
        ("b.csv", "2,free,Line"),
    ):
        (csv_dir / filename).write_text(text)
        start_csv_load(job, str(csv_dir), shared.codec).wait()
    items_df = shared.tables.read(shop.ALL_ITEMS).select(
        "id", "price", "name", "tax_status_id"
    )
    assert_same_rows(
        items_df,
        [
            (None, None, "name", None),
            (1, Decimal("2.50"), "Kite", 4),
            (2, None, "Line", None),
        ],
    )


def test_strict_csv_load_preserves_line_numbers_across_file_splits(
    spark, feed, tmp_path
):
    lines = [
        CSV_HEADER,
        *(
            f"{line_no},{'1' if line_no % 100 else 'free'},Kite,Red,3,4"
            for line_no in range(2, 400)
        ),
    ]
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "items.csv").write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        report_df = start_strict_csv_load(feed.job(), str(tmp_path / "csv")).finish()
    assert report_df.where("id = line_no").count() == 395
    quarantined_df = feed.job().store.read("quarantine")
    assert_same_rows(
        quarantined_df,
        [
            ("items.csv", line_no, "bad_number", lines[line_no - 1])
            for line_no in (100, 200, 300)
        ],
    )


def test_multi_topic_insert_retry_is_idempotent(spark, feed):
    valid_df = spark.range(2).selectExpr("id AS cart_id", "id AS item_id")
    failing_df = valid_df.selectExpr(
        "cart_id", "IF(cart_id = 1, raise_error('made-up failure'), 0) AS item_id"
    )
    with pytest.raises(SparkRuntimeException):
        insert_into_topics(
            feed.job(),
            {shop.ITEM_ADDED_TOPIC: valid_df, shop.ITEM_REMOVED_TOPIC: failing_df},
        )
    messages_df = insert_into_topics(
        feed.job(), {shop.ITEM_ADDED_TOPIC: valid_df, shop.ITEM_REMOVED_TOPIC: valid_df}
    )
    assert_same_rows(
        messages_df.groupBy("topic").count(), [("item_added", 2), ("item_removed", 2)]
    )
