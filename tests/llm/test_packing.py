import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from millrace.llm.packing import fill_batches, optimal_bounds, pack, word_count
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support.session import settings
from tests.support.tables import assert_same_rows, frame, collect_rows


def count_padded_tokens(histogram, bounds) -> int:
    return sum(
        count * min(bound for bound in bounds if bound >= length)
        for length, count in histogram.items()
    )


@pytest.mark.parametrize("seed", range(40))
def test_optimal_bounds_minimize_padding(seed):
    rng = random.Random(seed)
    histogram = {
        rng.randint(1, 40): rng.choice([1, 1, 2, 7, 10**15])
        for _ in range(rng.randint(1, 12))
    }
    num_buckets = rng.randint(1, 6)
    *shorter_lengths, max_length = sorted(histogram)
    candidates = (
        [*split_points, max_length]
        for count in range(num_buckets)
        for split_points in combinations(shorter_lengths, count)
    )
    bounds = optimal_bounds(histogram, num_buckets)
    assert len(bounds) <= num_buckets
    assert count_padded_tokens(histogram, bounds) == min(
        count_padded_tokens(histogram, candidate) for candidate in candidates
    )


def test_fills_batches_within_token_budget_with_skewed_lengths(spark):
    rng = random.Random(0)
    lengths = {
        doc_id: 17 if doc_id % 3 == 0 else rng.randint(1, 150) for doc_id in range(900)
    }
    docs = frame(spark, "doc_id bigint, tokens int", lengths.items())
    rows = pack(
        docs, F.col("tokens"), max_length=64, buckets=5, token_budget=256
    ).collect()

    expected_chunks = [
        (doc_id, start, min(64, size - start))
        for doc_id, size in lengths.items()
        for start in range(0, size, 64)
    ]
    assert sorted(row[:3] for row in rows) == expected_chunks
    histogram = Counter(row.n_tokens for row in rows)
    assert sum(row.padded_length for row in rows) == count_padded_tokens(
        histogram, optimal_bounds(histogram, 5)
    )

    batches = defaultdict(list)
    for row in rows:
        batches[row.batch_id, row.padded_length].append(row.batch_row)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    assert all(
        sorted(row_indices) == list(range(len(row_indices)))
        for row_indices in batches.values()
    )
    assert all(
        len(row_indices) * length <= 256 for (_, length), row_indices in batches.items()
    )
    partial_batch_lengths = [
        length
        for (_, length), row_indices in batches.items()
        if len(row_indices) < 256 // length
    ]
    assert len(partial_batch_lengths) == len(set(partial_batch_lengths))


def test_preserves_token_counts_for_edge_case_rows(spark):
    packed = pack(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCS)),
        word_count(),
    )
    expected = Counter()
    for doc_id, text in EDGE_CASE_DOCS:
        expected[doc_id] += len((text or "").encode().split())
    assert_same_rows(packed.groupBy("doc_id").sum("n_tokens"), expected.items())


def test_layout_is_independent_of_partitioning(spark):
    docs = spark.range(300).selectExpr("id AS doc_id", "id * 7 % 90 - 5 AS tokens")
    expected = collect_rows(
        pack(docs, F.col("tokens"), max_length=32, token_budget=100)
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(
            pack(docs.repartition(5), F.col("tokens"), max_length=32, token_budget=100),
            expected,
        )


def test_fill_batches_returns_padded_token_ids(spark):
    rows = [(1, [1, 2, 3, 4, 5, 6]), (None, [7, 8, 9]), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, ids array<int>")
    layout = pack(docs, F.size("ids"), max_length=4, buckets=1, token_budget=12)
    batches = sorted(collect_rows(fill_batches(layout, docs, F.col("ids"), pad_id=0)))
    assert [(batch_id, len(matrix)) for batch_id, matrix, _ in batches] == [
        (0, 3),
        (1, 1),
    ]
    sequences = sorted(
        row for _, matrix, lengths in batches for row in zip(matrix, lengths)
    )
    assert sequences == [
        ([0, 0, 0, 0], 0),
        ([1, 2, 3, 4], 4),
        ([5, 6, 0, 0], 2),
        ([7, 8, 9, 0], 3),
    ]


def test_empty_input_returns_no_rows(spark):
    assert pack(create_documents_df(spark, []), word_count()).isEmpty()
