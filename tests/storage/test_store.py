import random

import pytest
from pyspark.sql import functions as F

from millrace.schemas import SchemaError, Table
from millrace.storage import store as store_module
from millrace.storage.store import Store
from tests.support.session import count_scanned_rows, settings
from tests.support.tables import assert_same_rows, frame

STOCK_TABLE = Table("stock", "id bigint, units bigint", key=("id",))
LOG_TABLE = Table("log", STOCK_TABLE.ddl)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "job [1]"))


def append(store: Store, *rows: tuple) -> None:
    with store.transaction() as txn:
        txn.append(LOG_TABLE, frame(store.spark, LOG_TABLE.ddl, rows))


def test_upserts_and_deletes_survive_segment_compaction_and_cleanup(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_SEGMENTS", 3)
    monkeypatch.setattr(store_module, "GRACE_COMMITS", 1)
    rng, expected = random.Random(0), {}
    batches = [{key: rng.randrange(1, 2**60) for key in range(20_000)}]
    batches += [
        {rng.choice([None, *range(5)]): rng.randrange(3) for _ in range(4)}
        for _ in range(7)
    ]
    for changes in batches:
        with store.transaction() as txn:
            txn.upsert(
                STOCK_TABLE,
                frame(spark, STOCK_TABLE.ddl, changes.items()),
                delete_where=F.col("units") == 0,
            )
        expected |= changes

    assert_same_rows(store.read("stock"), [row for row in expected.items() if row[1]])
    assert (
        store.snapshot().manifest.segments["stock"][0] == 1
    ), "small changes must not rewrite the large segment"
    assert len(list(tmp_path.glob("*/commits/*/stock"))) <= 4


def test_lists_superseded_segments_from_earlier_runs(spark, store):
    for _ in range(3):
        with Store(spark, str(store.folder)).transaction() as txn:
            txn.replace(STOCK_TABLE, frame(spark, STOCK_TABLE.ddl, [(1, 1)]))
            txn.append(LOG_TABLE, frame(spark, LOG_TABLE.ddl, [(1, 1)]))
    assert store.superseded() == [
        f"{store.commit_folder(commit_id)}/stock" for commit_id in (1, 2)
    ]


def test_small_lookup_scans_fraction_of_large_table(spark, store):
    small_page_conf = {"parquet.page.row.count.limit": "200"}
    with settings(spark, small_page_conf), store.transaction() as txn:
        txn.upsert(STOCK_TABLE, spark.range(100_000).selectExpr("id", "1 AS units"))
    with store.transaction() as txn:
        txn.upsert(
            STOCK_TABLE,
            frame(spark, STOCK_TABLE.ddl, [(0, 0), (1, 5), (None, 7)]),
            delete_where=F.col("units") == 0,
        )
    matched_df = store.snapshot().lookup(
        STOCK_TABLE, frame(spark, "id int", [(None,), *((key,) for key in range(9))])
    )
    assert_same_rows(
        matched_df.collect(), [(None, 7), (1, 5), *((key, 1) for key in range(2, 9))]
    )
    assert count_scanned_rows(matched_df) < 5000


def test_compaction_preserves_duplicates_in_unkeyed_table(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_SEGMENTS", 2)
    for _ in range(4):
        with store.transaction() as txn:
            txn.upsert(LOG_TABLE, frame(spark, LOG_TABLE.ddl, [(1, 1)]))
    assert_same_rows(store.read(LOG_TABLE), [(1, 1)] * 4)


def test_failed_transaction_rolls_back_and_removes_staged_files(spark, store, tmp_path):
    append(store, (1, 1))
    with pytest.raises(RuntimeError), store.transaction() as txn:
        txn.append(LOG_TABLE, frame(spark, LOG_TABLE.ddl, [(2, 2)]))
        txn.replace(STOCK_TABLE, frame(spark, STOCK_TABLE.ddl, [(2, 2)]))
        assert_same_rows(txn.read(STOCK_TABLE), [(2, 2)])
        raise RuntimeError("made-up failure")
    assert_same_rows(store.read(LOG_TABLE), [(1, 1)])
    assert store.read(STOCK_TABLE).isEmpty()
    assert not list(tmp_path.glob("*/_staging/*"))


def test_snapshot_is_isolated_from_later_commits(store):
    append(store, (1, 1))
    for _ in range(18):
        with store.transaction():
            pass
    append(store, (2, 2))
    append(store, (3, 3))
    snapshot = store.snapshot()
    append(store, (4, 4))
    assert_same_rows(snapshot.read(LOG_TABLE), [(1, 1), (2, 2), (3, 3)])


def test_one_of_two_concurrent_writers_fails(spark, store):
    with pytest.raises(FileExistsError), store.transaction() as txn:
        txn.append(LOG_TABLE, frame(spark, LOG_TABLE.ddl, [(1, 1)]))
        append(Store(spark, str(store.folder)), (2, 2))
    assert_same_rows(store.read(LOG_TABLE), [(2, 2)])


def test_append_rejects_schema_change(spark, store):
    append(store, (1, 1))
    with pytest.raises(SchemaError, match="other columns"), store.transaction() as txn:
        txn.append(Table("log", "id bigint"), spark.range(1))
