import hashlib
import re

import pyarrow.parquet as pq
import pytest

from millrace.llm.digest_index import DigestIndex
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support.session import get_formatted_plan
from tests.support.tables import assert_same_rows, frame, collect_rows


@pytest.fixture
def index(spark, tmp_path) -> DigestIndex:
    return DigestIndex(spark, str(tmp_path / "it's an index"), buckets=4)


def test_edge_case_dedup_decisions_match_group_by_text(spark, index):
    expected = []
    for doc_id, text in EDGE_CASE_DOCS:
        matching_ids = [
            other_id
            for other_id, other_text in EDGE_CASE_DOCS
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in matching_ids if other_id is not None),
            default=None,
        )
        expected.append(
            (
                doc_id,
                keep_id,
                len(matching_ids),
                doc_id == keep_id,
                hashlib.sha256((text or "").encode()).digest(),
            )
        )
    assert_same_rows(
        index.add(with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCS))),
        expected,
    )


def test_add_keeps_existing_entries_and_is_idempotent(spark, index, tmp_path):
    index.add(create_documents_df(spark, [(1, "a"), (2, "a"), (3, "b")]))
    second_batch_df = create_documents_df(
        spark, [(10, "a"), (11, "A"), (12, "c"), (13, "c")]
    )
    for _ in range(2):
        decisions_df = (
            DigestIndex(spark, str(tmp_path / "it's an index"))
            .add(second_batch_df)
            .drop("digest")
        )
        assert_same_rows(
            decisions_df,
            [
                (10, 2, 1, False),
                (11, 11, 1, True),
                (12, 13, 2, False),
                (13, 13, 2, True),
            ],
        )
        assert sorted(collect_rows(index.entries().select("keep_id"))) == [
            (2,),
            (3,),
            (11,),
            (13,),
        ]


def test_index_is_bucketed_sorted_and_not_shuffled_on_lookup(spark, index, tmp_path):
    index.add(
        create_documents_df(spark, [(doc_id, str(doc_id)) for doc_id in range(200)])
    )
    files = list((tmp_path / "it's an index").glob("*.parquet"))
    assert len(files) == 4
    for path in files:
        digests = pq.read_table(path)["digest"].to_pylist()
        assert digests == sorted(digests)
    plan = get_formatted_plan(index.unseen(frame(spark, "digest binary", [(b"new",)])))
    assert "SortMergeJoin LeftAnti" in plan and "Bucketed: true" in plan
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1


@pytest.mark.parametrize("buckets", [None, 6])
def test_compaction_writes_one_file_per_bucket_and_preserves_decisions(
    spark, index, tmp_path, buckets
):
    for start in (0, 100):
        index.add(
            create_documents_df(
                spark, [(doc_id, str(doc_id)) for doc_id in range(start, start + 100)]
            )
        )
    compacted_index = index.compacted(str(tmp_path / "copy"), buckets)
    assert len(list((tmp_path / "copy").glob("*.parquet"))) == (buckets or 4)
    assert_same_rows(compacted_index.entries(), index.entries())
    decisions_df = compacted_index.add(
        create_documents_df(spark, [(500, "7"), (501, "150"), (502, "new")])
    )
    assert_same_rows(
        decisions_df.select("doc_id", "keep_id"), [(500, 7), (501, 150), (502, 502)]
    )
    with pytest.raises(ValueError, match="already holds"):
        index.compacted(str(tmp_path / "copy"), buckets)


def test_deduplication_keeps_one_row_per_text_with_all_columns(spark, index):
    docs_df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCS))
    deduplicated_df = index.drop_copies(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df, docs_df.distinct().where("NOT doc_id <=> 1"))


def test_empty_batch_returns_no_rows(spark, index):
    assert index.add(create_documents_df(spark, [])).isEmpty()


def test_rejects_bucket_count_change(spark, index, tmp_path):
    with pytest.raises(ValueError, match="has 4 buckets"):
        DigestIndex(spark, str(tmp_path / "it's an index"), buckets=8)
