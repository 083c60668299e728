import pytest
from pyspark.errors import SparkRuntimeException

from millrace import ParquetTables, shop, sql
from millrace.formats.json_codec import JsonCodec
from millrace.functions.times import SECOND, floor_time
from millrace.operators.windows import cumulate, hop, tumble
from tests.support.tables import assert_same_rows, at, collect_rows


@pytest.fixture
def source(spark, awkward_dir) -> ParquetTables:
    return ParquetTables(spark, str(awkward_dir))


@pytest.mark.parametrize(
    ("call", "windows"),
    [
        ("tumble(ts, INTERVAL '7' SECOND)", tumble(7 * SECOND)),
        (
            "hop(ts, INTERVAL '5' SECONDS, INTERVAL '1' MINUTE)",
            hop(5 * SECOND, 60 * SECOND),
        ),
        (
            "cumulate(ts, INTERVAL 5 SECONDS, INTERVAL 15 SECONDS)",
            cumulate(5 * SECOND, 15 * SECOND),
        ),
    ],
)
def test_sql_window_functions_match_operators(source, call, windows):
    sql_df = sql.select(source, f"SELECT * FROM pageviews, LATERAL {call}")
    assert_same_rows(sql_df, windows.attach(source.read(shop.PAGEVIEWS), "ts"))


def test_sql_floor_time_matches_column_function(source):
    sql_df = sql.select(
        source, "SELECT floor_time(ts, INTERVAL 7 SECONDS) FROM pageviews"
    )
    assert_same_rows(
        sql_df, source.read(shop.PAGEVIEWS).select(floor_time("ts", 7 * SECOND))
    )


def test_hop_rejects_size_not_multiple_of_slide(source):
    with pytest.raises(SparkRuntimeException, match="multiple of its slide"):
        sql.select(
            source,
            "SELECT * FROM pageviews, LATERAL hop(ts, INTERVAL 4 SECONDS, INTERVAL 10 SECONDS)",
        ).count()


def test_streaming_aggregate_retracts_groups_matching_delete_condition(feed):
    statement = """SELECT item_id, sum(delta) AS units
                   FROM (SELECT item_id, 1 AS delta FROM item_added UNION ALL SELECT item_id, -1 FROM item_removed)
                   GROUP BY item_id"""
    feed.add(shop.ITEM_ADDED, (7, 1, at(0)), (7, 2, at(0)))
    sql.insert_into_table(feed.job(), statement, ["item_id"], "units <= 0").wait()
    feed.add(shop.ITEM_REMOVED, (7, 1, at(1)))
    assert collect_rows(
        sql.insert_into_table(feed.job(), statement, ["item_id"], "units <= 0").finish()
    ) == [(2, 1)]


def test_streaming_select_appends_to_table(feed):
    statement = "SELECT item_id, window_end FROM item_added, LATERAL tumble(proc_time, INTERVAL 5 SECONDS)"
    for item in (1, 2):
        feed.add(shop.ITEM_ADDED, (7, item, at(4 * item)))
        result_df = sql.insert_into_table(feed.job(), statement).finish()
    assert_same_rows(result_df, [(1, at(5)), (2, at(10))])


def test_streaming_select_publishes_to_topic_by_column_name(feed):
    feed.add(shop.ITEM_ADDED, (7, 1, at(0)))
    statement = "SELECT 'ADD' AS action, * FROM item_added"
    messages_df = sql.insert_into_topic(
        feed.job(), statement, shop.CART_ACTIONS_TOPIC, JsonCodec()
    ).finish()
    assert collect_rows(messages_df.select("msg_key", "msg_value")) == [
        (b'{"cart_id":7}', b'{"item_id":1,"action":"ADD"}')
    ]
