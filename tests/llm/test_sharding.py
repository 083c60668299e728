import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from millrace.llm.sharding import ShardLoads, assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, frame


def compute_greedy_shard_loads(sizes, num_shards: int) -> list[int]:
    loads = [0] * num_shards
    for size in sorted(sizes, reverse=True):
        loads[loads.index(min(loads))] += size
    return sorted(loads)


@pytest.mark.parametrize("seed", range(40))
def test_bulk_assignment_matches_sequential_greedy_assignment(seed):
    rng = random.Random(seed)
    num_shards = rng.randint(1, 9)
    size_counts = Counter(
        {
            rng.choice([0, 1, 2, 3, 7, 50, 999]): rng.choice([1, 2, 5, 300])
            for _ in range(5)
        }
    )
    heap = ShardLoads(num_shards)
    loads = [0] * num_shards
    for size, count in sorted(size_counts.items(), reverse=True):
        assigned_counts = heap.deal(size, count)
        assert assigned_counts.total() == count
        for shard, num_groups in assigned_counts.items():
            loads[shard] += num_groups * size
    assert sorted(loads) == compute_greedy_shard_loads(
        size_counts.elements(), num_shards
    )


def test_bulk_assignment_scales_to_a_trillion_groups_with_skewed_loads():
    heap = ShardLoads(3)
    heap.deal(10**15, 1)
    assert heap.deal(1, 10**12) == {1: 5 * 10**11, 2: 5 * 10**11}


@pytest.mark.parametrize("hot", [False, True])
def test_groups_are_colocated_and_loads_match_greedy_assignment(spark, hot):
    rng = random.Random(1)
    rows = [
        (
            doc_id,
            0 if hot and doc_id % 3 == 0 else rng.randrange(400),
            rng.randint(1, 9),
        )
        for doc_id in range(900)
    ]
    docs = frame(spark, "doc_id bigint, family int, bytes int", rows)
    group_sizes = Counter()
    loads = Counter()
    shards_by_group = defaultdict(set)
    slots_by_shard = defaultdict(list)
    for row in assign_shards(docs, F.col("family"), F.col("bytes"), 5).collect():
        group_sizes[row.family] += row.bytes
        loads[row.shard] += row.bytes
        shards_by_group[row.family].add(row.shard)
        slots_by_shard[row.shard].append(row.slot)
    assert sum(map(len, slots_by_shard.values())) == len(rows)
    assert sorted(loads.values()) == compute_greedy_shard_loads(group_sizes.values(), 5)
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_assigning_and_writing_shards_preserves_edge_case_rows(spark, tmp_path):
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCS))
    assigned = assign_shards(docs, F.col("text"), F.octet_length("text"), 3)
    assert_same_rows(assigned.drop("shard", "slot"), docs.drop("shard", "slot"))
    write_shards(assigned, str(tmp_path / "out"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")).select(*assigned.columns), assigned
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(
        create_documents_df(spark, []), F.col("text"), F.lit(1), 3
    ).isEmpty()
